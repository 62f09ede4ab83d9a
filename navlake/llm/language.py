"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled texts and aggregates the statistics needed for estimation. The models
are broadcast as sorted arrays of n-gram hashes, and each text is assigned the language whose model gives it the lowest
cross-entropy per character.

Rejection is calibrated by cross-validation on all labelled texts: each is scored by models that exclude its fold's
counts. Its cross-entropy under its own language represents a known language, and that under the best other language
simulates an unknown one. Spark computes exact quantiles of both. Together, the fold models are many times larger than
their compressed counts, so the counts are broadcast and the models are estimated on the executors.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    ceil,
    col,
    count_if,
    floor,
    get,
    inline,
    lit,
    log2,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from navlake.llm.arrays import (
    GOLDEN,
    representative_indices,
    factorize,
    find_sorted,
    list_array,
    lengths_to_offsets,
    run_sums,
    window_hashes,
)
from navlake.llm.frames import annotate, broadcast_model, sanitize_text
from navlake.llm.texts import (
    SLICE_BYTES,
    SPACE,
    CharacterFolder,
    release_memory,
    slice_by_bytes,
)
from navlake.operators.ranks import order_statistics
from navlake.operators.skew import prepare_for_skew_join
from navlake.session import checkpoint

UNDETERMINED = "und"

# Start-of-text padding symbol. Character folding never outputs this code point.
_START = 1
# The lowest order is interpolated with a uniform distribution over this many characters.
_ALPHABET_SIZE = 1 << 12
# Number of cross-validation folds. Texts are assigned by hash, so duplicates share a fold.
_CALIBRATION_FOLDS = 8
# A task flushes a language's partial counts once its buffer exceeds this size.
_MAX_BUFFERED_COUNTS = 200_000
# A task clears its n-gram cost cache once it exceeds this size.
_MAX_CACHED_COSTS = 2_000_000
# About twice the standard deviation of one character's cost.
_ENTROPY_NOISE_BITS = 4.0
# Beyond this many characters, more text does not increase confidence in the choice between similar languages.
_RELIABLE_TEXT_LENGTH = 50
_SLICE_BYTES = 1 << 20


def _extract_char_ngrams(
    texts: pa.Array, char_folder: CharacterFolder, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-grams as code point rows, the index of the n-gram ending at each character, and text offsets.

    Texts are normalized to their alphabetic words, each followed by a single space.
    """
    terminated = pc.binary_join_element_wise(
        texts, pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    code_points, offsets = char_folder.characters(terminated)
    keep_mask = code_points != SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    offsets = lengths_to_offsets(run_sums(keep_mask, offsets))
    pad_positions = np.repeat(offsets[:-1], order - 1)
    code_points = np.insert(code_points[keep_mask], pad_positions, _START)
    not_padding = code_points[order - 1 :] != _START
    distinct, codes = factorize(
        window_hashes(code_points.astype(np.uint64), order)[not_padding]
    )
    positions = representative_indices(codes, len(distinct))
    starts = positions + (order - 1) * (
        np.searchsorted(offsets, positions, "right") - 1
    )
    return code_points[starts[:, None] + np.arange(order)], codes, offsets


def _row_hashes(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes = hashes * GOLDEN + column.astype(np.uint64)
    return hashes


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of ``ngrams`` and the sum of ``counts`` for each."""
    distinct, codes = factorize(_row_hashes(ngrams))
    return ngrams[representative_indices(codes, len(distinct))], np.bincount(
        codes, counts
    ).astype(np.int64)


@dataclass(frozen=True)
class _NgramTotals:
    """Aggregate statistics over all n-grams of one order, including those pruned from the model.

    ``once`` and ``twice`` count the n-grams seen exactly once and twice. ``of_contexts`` is each entry's context total.
    ``continuations`` is the number of distinct characters seen before each lower-order n-gram in ``shorter``.
    """

    once: int
    twice: int
    of_contexts: np.ndarray
    shorter: np.ndarray
    continuations: np.ndarray

    @staticmethod
    def of(ngrams: np.ndarray, counts: np.ndarray) -> _NgramTotals:
        once = np.count_nonzero(counts == 1)
        twice = np.count_nonzero(counts == 2)
        _, context_codes = factorize(_row_hashes(ngrams[:, :-1]))
        return _NgramTotals(
            once,
            twice,
            np.bincount(context_codes, counts)[context_codes],
            *_sum_ngram_counts(ngrams[:, 1:], np.ones(len(ngrams))),
        )


@dataclass(frozen=True)
class _NgramOrder:
    """One order of a model: each n-gram's discounted probability and each context's back-off weight."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @staticmethod
    def estimate(
        ngrams: np.ndarray, counts: np.ndarray, totals: _NgramTotals
    ) -> _NgramOrder:
        discount = (totals.once + 1) / (totals.once + 2 * totals.twice + 2)
        contexts, first_indices, context_codes = np.unique(
            _row_hashes(ngrams[:, :-1]), return_index=True, return_inverse=True
        )
        hashes = _row_hashes(ngrams)
        sort_order = np.argsort(hashes)
        probs = (counts - discount) / totals.of_contexts
        context_totals = totals.of_contexts[first_indices]
        pruned_counts = context_totals - np.bincount(context_codes, counts)
        return _NgramOrder(
            hashes[sort_order],
            probs[sort_order],
            contexts,
            (discount * np.bincount(context_codes) + pruned_counts) / context_totals,
        )


class KneserNey:
    """An interpolated Kneser-Ney model, estimated from the distinct highest-order n-grams and their counts.

    If n-grams were pruned, ``totals`` still includes them, and their probability mass goes to the back-off weights.
    """

    def __init__(
        self, ngrams: np.ndarray, counts: np.ndarray, totals: _NgramTotals | None = None
    ) -> None:
        self._orders: list[_NgramOrder] = []
        while ngrams.shape[1]:
            totals = totals or _NgramTotals.of(ngrams, counts)
            self._orders.insert(0, _NgramOrder.estimate(ngrams, counts, totals))
            ngrams = totals.shorter
            counts = totals.continuations
            totals = None

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each row's last character given the preceding characters."""
        probs = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
        for width, order in enumerate(self._orders, 1):
            if not len(order.grams):
                break
            ngram_indices = find_sorted(order.grams, _row_hashes(ngrams[:, -width:]))
            context_indices = find_sorted(
                order.contexts, _row_hashes(ngrams[:, -width:-1])
            )
            probs *= np.where(context_indices < 0, 1, order.leftovers[context_indices])
            probs += np.where(ngram_indices < 0, 0, order.shares[ngram_indices])
        return probs


@dataclass(frozen=True)
class LanguageModel:
    """The character models for ``languages`` and their calibration parameters.

    ``typical`` is each language's median cross-entropy in bits per character. A long text that exceeds it by
    ``margin`` is as likely to be in an unknown language as in that one.
    """

    order: int
    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    typical: np.ndarray
    margin: float = 4.0


class _Scorer:
    """Scores texts within one task, caching each n-gram's cost (negative log2 probability) per language."""

    def __init__(self, model: LanguageModel) -> None:
        self.model = model
        self._folding = CharacterFolder("LM")
        self._hashes = np.empty(0, np.uint64)
        self._bits = np.empty((len(model.models), 0))

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language matrix of cross-entropies in bits per character, and each text's length."""
        ngrams, codes, offsets = _extract_char_ngrams(
            texts, self._folding, self.model.order
        )
        lengths = np.diff(offsets)
        totals = [
            run_sums(bits.take(codes), offsets, np.float64)
            for bits in self._bits_of(ngrams)
        ]
        return np.column_stack(totals) / np.maximum(lengths, 1)[:, None], lengths

    def _bits_of(self, ngrams: np.ndarray) -> np.ndarray:
        if self._bits.size > _MAX_CACHED_COSTS:
            self._hashes, self._bits = self._hashes[:0], self._bits[:, :0]
        hashes = _row_hashes(ngrams)
        sort_order = np.argsort(hashes)
        misses = sort_order[find_sorted(self._hashes, hashes[sort_order]) < 0]
        positions = np.searchsorted(self._hashes, hashes[misses])
        costs = [
            -np.log2(model.probabilities(ngrams[misses])) for model in self.model.models
        ]
        self._hashes, self._bits = np.insert(
            self._hashes, positions, hashes[misses]
        ), np.insert(self._bits, positions, costs, 1)
        cache_indices = np.empty_like(sort_order)
        cache_indices[sort_order] = np.searchsorted(self._hashes, hashes[sort_order])
        return self._bits.take(cache_indices, axis=1)


def _excess_entropy(
    entropies: np.ndarray, baselines: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the cross-entropy above ``baselines``, minus a length-dependent allowance for sampling noise."""
    return (
        entropies
        - baselines
        - _ENTROPY_NOISE_BITS / np.sqrt(np.maximum(lengths, 1))[:, None]
    )


def _count_partial_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield partial n-gram counts per language, with one count column per ``fold``."""
    char_folder = CharacterFolder("LM")
    n_folds = _CALIBRATION_FOLDS
    buffers = defaultdict(
        lambda: (np.empty((0, order), np.uint32), np.empty((0, n_folds), np.int64))
    )

    def accumulate(language: str, texts: pa.Array, fold_ids: np.ndarray) -> None:
        ngrams, codes, offsets = _extract_char_ngrams(texts, char_folder, order)
        buffered_ngrams, buffered_counts = buffers[language]
        ngrams = np.vstack((buffered_ngrams, ngrams))
        distinct, merged_codes = factorize(_row_hashes(ngrams))
        bins = (merged_codes[len(buffered_ngrams) :] * n_folds).take(codes) + np.repeat(
            fold_ids, np.diff(offsets)
        )
        counts = np.bincount(bins, minlength=len(distinct) * n_folds).reshape(
            -1, n_folds
        )
        counts[merged_codes[: len(buffered_ngrams)]] += buffered_counts
        buffers[language] = (
            ngrams[representative_indices(merged_codes, len(distinct))],
            counts,
        )

    def flush(language: str) -> pa.RecordBatch:
        ngrams, counts = buffers.pop(language)
        ngram_lists = list_array(
            ngrams.ravel().astype(np.int32), np.arange(len(ngrams) + 1) * order
        )
        columns = ["lang", "gram", *(f"fold_{fold}" for fold in range(n_folds))]
        return pa.record_batch(
            [pa.repeat(language, len(ngrams)), ngram_lists, *counts.T], columns
        )

    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], language))
            for chunk in slice_by_bytes(rows["text"], _SLICE_BYTES):
                accumulate(
                    language, rows["text"][chunk], rows["fold"][chunk].to_numpy()
                )
                if len(buffers[language][1]) > _MAX_BUFFERED_COUNTS:
                    yield flush(language)
    yield from map(flush, list(buffers))


def _aggregate_ngram_counts(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language. ``count`` is the total, and each ``without_<fold>`` column excludes one fold."""
    fold_columns = [f"fold_{fold}" for fold in range(_CALIBRATION_FOLDS)]
    schema = ", ".join(
        ["lang string", "gram array<int>", *(f"{name} bigint" for name in fold_columns)]
    )
    partial_counts = texts.mapInArrow(
        partial(_count_partial_ngrams, order=order), schema
    )
    total = sum(map(F.sum, fold_columns))
    training_counts = [
        (total - F.sum(name)).alias(f"without_{fold}")
        for fold, name in enumerate(fold_columns)
    ]
    return checkpoint(
        partial_counts.groupBy("lang", "gram").agg(
            total.alias("count"), *training_counts
        )
    )


def _select_top_ngrams(
    counts: DataFrame, order: int, max_ngrams: int, count_columns: Sequence[str]
) -> DataFrame:
    """Select up to ``max_ngrams`` n-grams by relative frequency in their language, with counts and context totals."""
    totals = prepare_for_skew_join(
        counts.groupBy("lang").agg(F.sum("count").alias("total"))
    )
    bucketed = counts.join(totals, "lang").withColumn(
        "rarity", floor(8 * log2(col("total") / col("count")))
    )
    # There are at most 8 * 64 rarity buckets, so a single-partition window is safe.
    sizes = (
        bucketed.groupBy("rarity")
        .count()
        .withColumn("size", F.sum("count").over(Window.orderBy("rarity")))
    )
    max_rarity = sizes.filter(col("size") <= max_ngrams).agg(F.max("rarity")).first()[0]
    context_window = Window.partitionBy("lang", F.slice("gram", 1, order - 1))
    context_totals = {
        f"{name}_context": F.sum(name).over(context_window) for name in count_columns
    }
    top_ngrams = bucketed.withColumns(context_totals).filter(
        col("rarity") <= lit(max_rarity)
    )
    return top_ngrams.select("lang", "gram", *count_columns, *context_totals)


def _lower_order_counts(
    counts: DataFrame, order: int, count_columns: Sequence[str]
) -> DataFrame:
    """For each (n-1)-character suffix, count the n-grams seen at least once, exactly once and exactly twice."""
    aggregations = [
        count_if(condition).alias(f"{name}_{frequency}")
        for name in count_columns
        for frequency, condition in {
            "seen": col(name) > 0,
            "once": col(name) == 1,
            "twice": col(name) == 2,
        }.items()
    ]
    return counts.groupBy("lang", F.slice("gram", 2, order - 1).alias("gram")).agg(
        *aggregations
    )


def _compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in pc.unique(batch["lang"]).to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], language))
            sink = pa.BufferOutputStream()
            feather.write_feather(
                pa.table(rows).drop_columns("lang"), sink, compression="zstd"
            )
            yield pa.record_batch(
                {"lang": [language], "part": [sink.getvalue().to_pybytes()]}
            )


def _collect_compressed_parts(df: DataFrame) -> defaultdict[str, list[bytes]]:
    """Collect each language's rows as Arrow files. Tasks compress them by column, as most counts are small."""
    parts = defaultdict(list)
    for language, part in df.mapInArrow(
        _compress, "lang string, part binary"
    ).collect():
        parts[language].append(part)
    return parts


def _read_parts(
    parts: Iterable[bytes], width: int, count_columns: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Read the n-grams whose first count column is nonzero, along with one row of values per count column."""
    ngrams = [np.empty((0, width), np.int32)]
    counts = [np.empty((len(count_columns), 0), np.int64)]
    for part in parts:
        table = feather.read_table(
            pa.BufferReader(part), ["gram", *count_columns], use_threads=False
        )
        values = np.array([table[name].to_numpy() for name in count_columns])
        is_observed = values[0] > 0
        ngrams.append(
            pc.list_flatten(table["gram"])
            .to_numpy()
            .reshape(len(table), width)[is_observed]
        )
        counts.append(values[:, is_observed])
    return np.vstack(ngrams), np.hstack(counts)


@dataclass(frozen=True)
class _LanguageCounts:
    """Compressed n-gram counts for one language, used to estimate its full model and its per-fold models."""

    order: int
    entries: list[bytes]
    shorter: list[bytes]

    def estimate(self, count_column: str = "count") -> KneserNey | None:
        """Estimate a model from ``count_column``, or return None if all its counts are zero."""
        stat_columns = [
            f"{count_column}_{frequency}" for frequency in ("seen", "once", "twice")
        ]
        suffixes, (continuations, once, twice) = _read_parts(
            self.shorter, self.order - 1, stat_columns
        )
        if not len(suffixes):
            return None
        ngrams, (counts, context_totals) = _read_parts(
            self.entries, self.order, [count_column, f"{count_column}_context"]
        )
        return KneserNey(
            ngrams,
            counts,
            _NgramTotals(
                once.sum(), twice.sum(), context_totals, suffixes, continuations
            ),
        )


def _collect_language_counts(
    counts: DataFrame, order: int, max_ngrams: int
) -> dict[str, _LanguageCounts]:
    """Collect the counts needed to estimate each language's models, sorted by language."""
    count_columns = counts.drop("lang", "gram").columns
    top_ngrams = _collect_compressed_parts(
        _select_top_ngrams(counts, order, max_ngrams, count_columns)
    )
    lower_order = _collect_compressed_parts(
        _lower_order_counts(counts, order, count_columns)
    )
    return {
        language: _LanguageCounts(order, top_ngrams[language], lower_order[language])
        for language in sorted(lower_order)
    }


@dataclass(frozen=True)
class _FoldModels:
    """Cross-validation models that each hold out one of ``folds``, estimated lazily on each Python worker."""

    order: int
    counts: dict[str, _LanguageCounts]
    folds: tuple[int, ...]

    @cached_property
    def models(self) -> dict[int, LanguageModel]:
        """The model for each held-out fold. A language with no data in other folds falls back to its full model."""
        models_by_fold = {}
        for fold in self.folds:
            models = tuple(
                counts.estimate(f"without_{fold}") or counts.estimate()
                for counts in self.counts.values()
            )
            models_by_fold[fold] = LanguageModel(
                self.order, tuple(self.counts), models, np.zeros(len(models))
            )
        release_memory()
        return models_by_fold


def _score_held_out_texts(fold_models: _FoldModels, texts: DataFrame) -> DataFrame:
    """Compute ``entropies`` and ``length`` for each distinct held-out text with letters, using its fold's model."""
    broadcast = broadcast_model(texts.sparkSession, fold_models)

    def score_batch(
        scorers: dict[int, _Scorer], batch_texts: pa.Array, folds: pa.Array
    ) -> dict:
        entropies = [None] * len(batch_texts)
        lengths = np.zeros(len(batch_texts), np.int64)
        for fold, scorer in scorers.items():
            rows = np.flatnonzero(folds.to_numpy() == fold)
            fold_texts = batch_texts.take(rows)
            for chunk in slice_by_bytes(fold_texts):
                chunk_entropies, lengths[rows[chunk]] = scorer.cross_entropies(
                    fold_texts[chunk]
                )
                for row, bits in zip(rows[chunk], chunk_entropies):
                    entropies[row] = bits
        return {"entropies": entropies, "length": lengths}

    scored = annotate(
        texts.filter(col("fold").isin(*fold_models.folds)).withColumn(
            "lot", xxhash64("text")
        ),
        lambda: partial(
            score_batch,
            {fold: _Scorer(model) for fold, model in broadcast.value.models.items()},
        ),
        "entropies array<double>, length bigint",
        col("fold"),
        slice_bytes=len(fold_models.folds) * SLICE_BYTES,
    )
    checkpointed = checkpoint(
        scored.filter(col("length") > 0)
        .drop("text", "fold")
        .dropDuplicates(["lang", "lot"])
    )
    broadcast.destroy()
    return checkpointed


def _cross_validate(
    counts: dict[str, _LanguageCounts],
    texts: DataFrame,
    order: int,
    folds_per_pass: int,
) -> DataFrame:
    """Compute out-of-fold scores for all texts, processing ``folds_per_pass`` folds in each scan."""
    passes = [
        _score_held_out_texts(_FoldModels(order, counts, folds), texts)
        for folds in batched(range(_CALIBRATION_FOLDS), folds_per_pass)
    ]
    return reduce(DataFrame.union, passes)


def _quantiles(df: DataFrame) -> dict[str, float]:
    """Compute the exact ``share`` quantile of ``bits`` for each ``kind``, interpolating linearly between ranks."""
    position = (col("n") - 1) * col("share") + 1
    ranks = {"lower": lambda _: floor(position), "upper": lambda _: ceil(position)}
    lower = col("lower.value")
    upper = col("upper.value")
    bounds = order_statistics(df, ["kind", "share"], "bits", ranks)
    return dict(
        bounds.select("kind", lower + (upper - lower) * (position % 1)).collect()
    )


def _calibrate_model(
    model: LanguageModel, scored: DataFrame, false_rejection_rate: float
) -> LanguageModel:
    label_index = (array_position(lit(list(model.languages)), col("lang")) - 1).cast(
        "int"
    )
    label_entropy = get("entropies", label_index)
    medians = _quantiles(
        scored.select("lang", lit(0.5), label_entropy).toDF("kind", "share", "bits")
    )
    baselines = [medians[language] for language in model.languages]

    baselines_col = lit(baselines)
    noise = _ENTROPY_NOISE_BITS / sqrt("length")
    # Fall back to a uniform distribution when there is no other language to compare against.
    uniform_entropy = float(np.log2(_ALPHABET_SIZE))
    other_excesses = transform(
        "entropies",
        lambda bits, i: when(i == label_index, uniform_entropy).otherwise(bits)
        - get(baselines_col, i),
    )
    excesses = {
        "own": (
            1.0 - false_rejection_rate,
            label_entropy - get(baselines_col, label_index),
        ),
        "other": (0.5, array_min(other_excesses)),
    }
    quantile_inputs = [
        struct(
            lit(kind).alias("kind"),
            lit(quantile).alias("share"),
            (excess - noise).alias("bits"),
        )
        for kind, (quantile, excess) in excesses.items()
    ]
    quantiles = _quantiles(scored.select(inline(array(*quantile_inputs))))
    # Texts that look like another language are mislabelled or mixed, and must not widen the margin without limit.
    tolerance = min(quantiles["own"], quantiles["other"])
    return replace(
        model,
        typical=np.array(baselines),
        margin=max(tolerance, quantiles["other"] / 2, 0.1),
    )


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = 2_000_000,
    *,
    false_rejection_rate: float = 0.001,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns. Rows with no language or no letters are ignored.

    Estimation uses all n-grams. ``max_ngrams`` limits the highest-order entries that are collected and broadcast:
    rarer ones are pruned and their probability mass backs off to the lower orders, which are never pruned.
    The rejection margin is calibrated on all distinct texts so that at most ``false_rejection_rate`` of them exceed
    it, excluding those that look like another language.
    """
    texts = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitize_text()
    )
    texts = texts.withColumn("fold", pmod(xxhash64("text"), _CALIBRATION_FOLDS))
    counts = _aggregate_ngram_counts(texts, order)
    counts_by_language = _collect_language_counts(counts, order, max_ngrams)
    models = tuple(
        language_counts.estimate() for language_counts in counts_by_language.values()
    )
    model = LanguageModel(
        order, tuple(counts_by_language), models, np.zeros(len(models))
    )
    if not models:
        return model
    # Score as many folds per pass as fit within a combined budget of ``max_ngrams`` entries.
    folds_per_pass = max(max_ngrams // counts.count(), 1)
    return _calibrate_model(
        model,
        _cross_validate(counts_by_language, texts, order, folds_per_pass),
        false_rejection_rate,
    )


def _predict(scorer: _Scorer, texts: pa.Array) -> dict:
    model = scorer.model
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": [0] * len(texts),
            "entropy": [None] * len(texts),
        }
    entropies, lengths = scorer.cross_entropies(texts)
    best_index = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    excess = _excess_entropy(entropies, model.typical, lengths)[
        np.arange(len(texts)), best_index
    ]
    known_language_prob = 1 / (
        1 + np.exp(np.minimum(8 * (excess / model.margin - 1), 700))
    )
    odds = np.exp2(
        np.minimum(lengths, _RELIABLE_TEXT_LENGTH)[:, None]
        * (min_entropy[:, None] - entropies)
    )
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return {
        "lang_pred": np.where(
            has_letter, np.array(model.languages)[best_index], UNDETERMINED
        ),
        "score": has_letter * known_language_prob / odds.sum(axis=1),
        "entropy": pa.array(min_entropy, mask=~has_letter),
    }


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.9
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the probability it is correct), ``entropy`` and ``rejected``, without a shuffle.

    A text is rejected if its score is below ``min_score``, but is still assigned the best known language, with ties
    broken alphabetically. Null texts, texts without letters, and all texts if the model has no languages get ``und``
    with score 0 and null entropy.
    """
    broadcast = broadcast_model(docs.sparkSession, model)
    schema = "lang_pred string, score double, entropy double"
    predictions = annotate(
        docs, lambda: partial(_predict, _Scorer(broadcast.value)), schema
    )
    return predictions.withColumn("rejected", col("score") < min_score)
