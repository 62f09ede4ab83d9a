"""Detect toxic passages as maximal scoring segments of token log-odds.

Tokens are words and their stems. Spark computes each token's document frequency per class, and tokens that are
significantly more frequent in toxic documents are scored by their log-odds under a Dirichlet prior. All other words
share a slightly negative background score. A linear scan then finds every maximal segment of a text.

In clean text of ``n`` words the maximum segment score follows an extreme-value distribution:
``K n exp(-decay * score)`` segments are expected to reach a score by chance (Karlin and Altschul, 1990). This gives
each passage a p-value adjusted for text length. Evidence is summed across passages and calibrated to a probability
with logistic regression. The distribution and the calibration are fitted on out-of-fold scores to avoid label leakage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, log, pmod, xxhash64

from navlake.llm.arrays import (
    HashFilter,
    representative_indices,
    factorize,
    find_sorted,
    run_sums,
)
from navlake.llm.frames import annotate, broadcast_model, sample_labelled_documents
from navlake.llm.segments import Segment, maximal_segments
from navlake.llm.texts import CharacterFolder, Words, split_batches

# Prefix lengths, in bytes, used as stems so that unseen forms of a word still match.
_STEM_BYTES = (4, 5, 6, 7, 8)
_FOLDS = 4
# Tokens are counted per (fold, label) pair, encoded as cell = 2 * fold + label.
_FOLD_LABEL_COLUMNS = [f"cell_{cell}" for cell in range(2 * _FOLDS)]
# Minimum likelihood-ratio statistic (about p = 0.0005) and log-odds for a token to be included in the lexicon.
_MIN_SIGNIFICANCE = 12.0
_MIN_LOG_ODDS = 2.0
# Pseudocount added to each token's document frequency, split between the classes in proportion to their sizes.
_PRIOR_DOCUMENTS = 1.0
# Soft cap on evidence in the logistic fit, so that a few mislabelled documents cannot flatten the curve.
_EVIDENCE_SOFT_CAP = 12.0
_COUNT_BATCH_BYTES = 4 << 20


def _extract_tokens(
    words: Words,
) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's vocabulary index, and an iterator of (vocabulary indices, token hashes) per token type."""
    vocab_hashes, codes = factorize(words.hashes())
    word_positions = representative_indices(codes, len(vocab_hashes))
    starts = words.starts[word_positions]
    ends = words.ends[word_positions]

    def iter_token_groups() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(vocab_hashes)), vocab_hashes
        for size in _STEM_BYTES:
            long_enough = np.flatnonzero(ends - starts >= size)
            yield long_enough, ~words.span_hashes(
                starts[long_enough], starts[long_enough] + size
            )

    return codes, iter_token_groups()


class Lexicon:
    """Toxic tokens and their log-odds, built from per-token ``clean`` and ``toxic`` counts and per-class totals."""

    def __init__(
        self,
        tokens: np.ndarray,
        clean: np.ndarray,
        toxic: np.ndarray,
        totals: np.ndarray,
    ) -> None:
        class_priors = ((totals + 1) / (totals + 1).sum())[:, None]
        counts = np.vstack((clean, toxic))
        log_rates = np.log(counts / class_priors + _PRIOR_DOCUMENTS)
        expected = np.maximum(clean + toxic, 1) * class_priors
        g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(
            axis=0
        )
        selected = np.flatnonzero(
            (g_statistic >= _MIN_SIGNIFICANCE)
            & (log_rates[1] - log_rates[0] >= _MIN_LOG_ODDS)
        )
        selected = selected[np.argsort(tokens[selected])]
        self.tokens = tokens[selected]
        self.log_odds = (log_rates[1] - log_rates[0])[selected]
        self._filter = HashFilter(self.tokens)

    def word_scores(self, words: Words) -> np.ndarray:
        """Return the highest log-odds among each word's tokens, or 0 if none is in the lexicon."""
        codes, token_groups = _extract_tokens(words)
        scores = np.zeros(codes.max(initial=-1) + 1)
        for vocab_indices, tokens in token_groups:
            candidates = np.flatnonzero(self._filter.may_hold(tokens))
            positions = find_sorted(self.tokens, tokens[candidates])
            np.maximum.at(
                scores,
                vocab_indices[candidates[positions >= 0]],
                self.log_odds[positions[positions >= 0]],
            )
        return scores[codes]


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the ``background`` score for other words, and the extreme-value and calibration parameters."""

    lexicon: Lexicon
    background: float = -0.05
    decay: float = 1.0
    log_k: float = -4.0
    slope: float = 1.0
    intercept: float = -5.0

    def segments(self, words: Words) -> Iterator[list[Segment]]:
        """Yield the maximal scoring segments of each text."""
        scores = self.lexicon.word_scores(words)
        hits = np.flatnonzero(scores)
        positions = hits.tolist()
        values = scores[hits].tolist()
        for start, stop in pairwise(np.searchsorted(hits, words.offsets).tolist()):
            yield maximal_segments(
                positions[start:stop], values[start:stop], self.background
            )

    def surprise(self, scores: list[float], n_words: int) -> np.ndarray:
        """Return ``-log(E)`` per score, where the E-value is the expected number of clean-text segments reaching it."""
        return self.decay * np.array(scores) - self.log_k - np.log(n_words)

    def evidence(self, scores: list[float], n_words: int) -> float:
        """Return the negative log of the combined p-value of a text's top-scoring segments."""
        if not scores:
            return 0.0
        sums = np.cumsum(self.surprise(sorted(scores, reverse=True), n_words))
        best = (sums - np.arange(len(sums)) * np.log1p(np.maximum(sums, 0))).max()
        return float(best if best > 30 else -np.log(_p_value(best)))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (
            1 + np.exp(-self.intercept - self.slope * _soft_cap_evidence(evidence))
        )


def _p_value(neg_log_e_value: np.ndarray) -> np.ndarray:
    return -np.expm1(-np.exp(-neg_log_e_value))


def _soft_cap_evidence(evidence: np.ndarray) -> np.ndarray:
    return np.minimum(evidence, _EVIDENCE_SOFT_CAP) + 0.1 * np.log1p(evidence)


def _count_partial_tokens(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial token counts by fold and label. A document counts once per distinct word containing the token."""
    folding = CharacterFolder()
    for batch in split_batches(batches, _COUNT_BATCH_BYTES):
        words = folding.words(batch["text"])
        (codes, token_groups), doc_indices = _extract_tokens(words), words.owners()
        word_doc_pairs, _ = factorize(codes * len(batch) + doc_indices)
        word_cells = (
            word_doc_pairs // len(batch) * 2 * _FOLDS
            + batch["cell"].to_numpy()[word_doc_pairs % len(batch)]
        )
        counts = np.bincount(
            word_cells, minlength=(codes.max(initial=-1) + 1) * 2 * _FOLDS
        ).reshape(-1, 2 * _FOLDS)
        for vocab_indices, tokens in token_groups:
            unique_tokens, token_codes = factorize(tokens.view(np.int64))
            sums = [
                np.bincount(token_codes, column).astype(np.int64)
                for column in counts[vocab_indices].T
            ]
            yield pa.record_batch(
                [unique_tokens, *sums], ["token", *_FOLD_LABEL_COLUMNS]
            )


def _collect_token_counts(
    sample: DataFrame, max_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect the tokens most associated with toxicity, their counts by (fold, label, token), and all-token totals."""
    sums = [coalesce(F.sum(cell), lit(0)).alias(cell) for cell in _FOLD_LABEL_COLUMNS]
    partial_counts = sample.mapInArrow(
        _count_partial_tokens,
        ", ".join(f"{name} bigint" for name in ["token", *_FOLD_LABEL_COLUMNS]),
    )
    totals = np.array(partial_counts.agg(*sums).first()).reshape(_FOLDS, 2)
    toxic_prior = float(np.clip(totals[:, 1].sum() / max(totals.sum(), 1), 1e-9, 1))

    def sum_columns(names: list[str]) -> Column:
        return expr(" + ".join(names))

    association = sum_columns(_FOLD_LABEL_COLUMNS[1::2]) * log(
        sum_columns(_FOLD_LABEL_COLUMNS[1::2])
        / (toxic_prior * sum_columns(_FOLD_LABEL_COLUMNS))
    )
    counts = (
        partial_counts.groupBy("token")
        .agg(*sums)
        .filter(association >= _MIN_SIGNIFICANCE / 3)
    )
    table = counts.orderBy(association.desc(), "token").limit(max_tokens).toArrow()
    fold_counts = np.array(
        [table[cell].to_numpy() for cell in _FOLD_LABEL_COLUMNS]
    ).reshape(_FOLDS, 2, len(table))
    return table["token"].to_numpy().view(np.uint64), fold_counts, totals


def _fit_extreme_values(
    max_scores: np.ndarray, n_words: np.ndarray
) -> tuple[float, float]:
    """Return the MAP estimate of ``decay, log_k`` from the maximum segment scores of clean texts.

    Texts without a segment are treated as left-censored observations. The fit tolerates a small amount of label noise.
    """
    observed = max_scores > 0
    max_scores, log_words, censored_words = (
        max_scores[observed],
        np.log(n_words[observed]),
        n_words[~observed].sum(),
    )

    def log_posterior(parameters: tuple[float, float]) -> float:
        decay, log_k = parameters
        log_expected = log_k + log_words - decay * max_scores
        densities = decay * np.exp(log_expected - np.exp(log_expected)) + 2e-4
        censored = -censored_words * np.exp(log_k - decay * _MIN_LOG_ODDS)
        return (
            np.log(densities).sum()
            + censored
            - 2 * np.log(decay) ** 2
            - (log_k + 4) ** 2 / 8
        )

    return max(
        product(np.geomspace(0.1, 3, 30).tolist(), np.linspace(-14, 2, 65).tolist()),
        key=log_posterior,
    )


def _fit_logistic(
    evidence: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> list[float]:
    """Fit ``slope, intercept``, weakly regularised towards ``prior``. A fixed Hessian bound keeps each step stable."""
    design = np.column_stack((_soft_cap_evidence(evidence), np.ones(len(evidence))))
    weights = prior
    step = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    for _ in range(300):
        weights = weights + step @ (
            design.T @ (labels - 1 / (1 + np.exp(-design @ weights)))
            - (weights - prior)
        )
    return weights.tolist()


def _cross_validate(sample: DataFrame, models: list[ToxicityModel]) -> DataFrame:
    """Return ``label, n_words, n_hits`` and the top segment ``scores`` for each text, scored out of fold."""
    models_broadcast = broadcast_model(sample.sparkSession, models)

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folding = CharacterFolder()
        for batch in split_batches(batches, _COUNT_BATCH_BYTES):
            for fold, model in enumerate(models_broadcast.value):
                held_out = batch.filter(batch["cell"].to_numpy() // 2 == fold)
                words = folding.words(held_out["text"])
                top_scores = [
                    sorted(segment.score for segment in segments)[-8:]
                    for segments in model.segments(words)
                ]
                hits = run_sums(model.lexicon.word_scores(words) > 0, words.offsets)
                columns = [
                    held_out["label"],
                    words.counts,
                    hits,
                    pa.array(top_scores, pa.list_(pa.float64())),
                ]
                yield pa.record_batch(columns, ["label", "n_words", "n_hits", "scores"])

    return sample.mapInArrow(
        score_batches, "label int, n_words bigint, n_hits bigint, scores array<double>"
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 20_000,
    max_tokens: int = 50_000,
) -> ToxicityModel:
    """Train on at most ``max_documents`` documents, labelled 1 (toxic) or 0 (clean) in ``labels``.

    ``max_tokens`` caps the lexicon size. If either class is missing, the lexicon is empty and no passages are detected.
    """
    cell = 2 * pmod(xxhash64("text"), _FOLDS) + col("label")
    sample = sample_labelled_documents(docs, labels, label, max_documents).withColumn(
        "cell", cell
    )
    tokens, counts, totals = _collect_token_counts(sample, max_tokens)
    all_counts = counts.sum(axis=0)
    all_totals = totals.sum(axis=0)
    folds = [
        ToxicityModel(Lexicon(tokens, *all_counts - counts[n], all_totals - totals[n]))
        for n in range(_FOLDS)
    ]

    miss_rate = 1 - F.sum("n_hits") / (F.sum("n_words") + 1)
    miss_rate_by_label = dict(
        _cross_validate(sample, folds).groupBy("label").agg(miss_rate).collect()
    )
    background = min(
        float(np.log(miss_rate_by_label.get(1, 1) / miss_rate_by_label.get(0, 1))),
        -0.005,
    )
    rows = sorted(
        _cross_validate(
            sample, [replace(fold, background=background) for fold in folds]
        ).collect()
    )

    clean = np.array(
        [(max(row.scores, default=0), row.n_words) for row in rows if not row.label]
    ).reshape(-1, 2)
    model = ToxicityModel(
        Lexicon(tokens, *all_counts, all_totals),
        background,
        *_fit_extreme_values(*clean.T),
    )
    evidence = np.array([model.evidence(row.scores, row.n_words) for row in rows])
    prior = np.array([model.slope, model.intercept])
    slope, intercept = _fit_logistic(
        evidence, np.array([row.label for row in rows]), prior
    )
    return replace(model, slope=slope, intercept=intercept)


def _score(
    model: ToxicityModel, significance: float, folding: CharacterFolder, texts: pa.Array
) -> dict:
    words = folding.words(texts)
    evidence = np.zeros(len(texts))
    passages = [[] for _ in range(len(texts))]
    for doc_index, segments in enumerate(model.segments(words)):
        if segments:
            scores, n_words = [segment.score for segment in segments], words.counts[
                doc_index
            ]
            evidence[doc_index] = model.evidence(scores, n_words)
            passages[doc_index] = [
                (
                    *words.character_span(doc_index, segment.first, segment.last + 1),
                    segment.score,
                    p_value,
                )
                for segment, p_value in zip(
                    segments, _p_value(model.surprise(scores, n_words)), strict=True
                )
                if p_value <= significance
            ]
    return {
        "score": model.probability(evidence) * (words.counts > 0),
        "passages": passages,
    }


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, significance: float = 0.01
) -> DataFrame:
    """Add each text's toxicity probability as ``score``, and all its significant ``passages``. Does not shuffle.

    Each passage has zero-based ``start`` and ``end`` character offsets, its ``log_odds``, and a ``p_value`` of at most
    ``significance``. Null texts and texts without words get a score of 0 and no passages.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)
    schema = "score double, passages array<struct<start: bigint, end: bigint, log_odds: double, p_value: double>>"
    return annotate(
        docs,
        lambda: partial(_score, model_broadcast.value, significance, CharacterFolder()),
        schema,
    )
