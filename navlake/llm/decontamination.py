"""Detect benchmark items in documents, allowing for word substitutions, insertions and deletions.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a sequence of words. Each step emits
the current word, and a random bit derived from the step and that word decides whether to advance. Walks over similar
sequences resynchronize after an edit, so a small edit distance becomes a small Hamming distance. Sampling a few
positions of the embedding then gives a locality-sensitive hashing (LSH) key.

Items are indexed under many LSH keys: walks are added until the target recall is reached on simulated copies with
scattered edits. Item-sized windows of the documents are embedded and looked up, after pruning those that share too few
word bigrams with the items to be within the distance threshold. Each candidate is verified by exact edit distance.

Clustered edits can change every key. Positions without an LSH collision are therefore also verified if they meet two
necessary conditions: an exact match of one of the item's seed n-grams, and sufficient bigram overlap. As a result there
are no false negatives, regardless of where the edits occur.
"""

from __future__ import annotations

import logging
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from navlake.llm.arrays import (
    GOLDEN,
    HashFilter,
    mix_hash,
    lengths_to_offsets,
    expand_ranges,
    run_sums,
    window_hashes,
)
from navlake.llm.frames import (
    ROW_KEY,
    ROW_KEY_BYTES,
    broadcast_model,
    join_by_row_key,
    temp_column_name,
    row_key,
    sanitize_text,
)
from navlake.llm.texts import CharacterFolder, Words, split_batches
from navlake.session import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Longer items are indexed in parts. If a whole item matches within the edit rate, so does at least one part.
_MAX_PART_WORDS = 64
# Parts are bucketed by length using this ratio, and each bucket has one window size.
_SIZE_RATIO = 1.25
_KEYS_PER_WALK, _SAMPLES_PER_KEY = 4, 3
_RECALL_TRIALS = 1000
_MAX_WALKS = 512
_WINDOW_BATCH_SIZE = 1024
# Each seed length costs one pass over the words, and longer seeds would be barely more selective.
_MAX_SEED_WORDS = 4
# Half-open code point ranges of the scripts written without spaces between words.
_UNSPACED_SCRIPT_RANGES = np.ravel(
    [
        (0x0E00, 0x0F00),  # Thai and Lao
        (0x1000, 0x10A0),  # Myanmar
        (0x1780, 0x1800),  # Khmer
        (0x3000, 0x3130),  # Kana and Bopomofo
        (0x3190, 0xA4D0),  # Han and Yi
        (0xF900, 0xFB00),  # Han variants
        (0xFF66, 0xFFA0),  # Half-width kana
        (0x20000, 0x40000),  # Rare Han
    ]
)


@dataclass(frozen=True)
class LeakSettings:
    """Leak detection settings. A leak is a passage that matches an item within ``max_edit_rate`` edits per item word.

    All leaks are found; ``target_recall`` is the recall of LSH alone on leaks with scattered edits. Items shorter than
    ``min_item_words`` use only the seed index. If they also have fewer than ``min_item_characters`` letters and digits,
    they would match clean text by chance, so they are skipped and logged in a warning. A benchmark with more than
    ``max_index_bytes`` of text is processed in multiple passes, to limit how much is collected and broadcast at once.
    """

    max_edit_rate: float = 0.2
    target_recall: float = 0.99
    min_item_words: int = 6
    max_index_bytes: int = 2 << 20
    min_item_characters: int = 8

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_edit_rate <= 0.3
            and 0 < self.target_recall < 1
            and self.min_item_words >= 2
        ):
            raise ValueError(
                "The edit rate must be from 0 to 0.3, the recall between 0 and 1, and items 2+ words."
            )

    def max_edits(self, num_words: int) -> int:
        return math.floor(self.max_edit_rate * num_words + 1e-9)


class CgkHasher:
    """Computes LSH keys for windows of ``width`` words by sampling each of ``num_walks`` embeddings several times."""

    def __init__(self, width: int, num_walks: int) -> None:
        rng = np.random.default_rng([width, num_walks])
        self.width, steps = width, 2 * width
        self._multipliers = rng.integers(
            1 << 64, size=(steps, num_walks, 1), dtype=np.uint64
        ) | np.uint64(1)
        # Stratify each key's samples across the walk, since adjacent steps mostly emit the same word.
        jitter = rng.random((_SAMPLES_PER_KEY, _KEYS_PER_WALK, num_walks))
        self._samples = (
            (np.arange(_SAMPLES_PER_KEY)[:, None, None] + jitter)
            * steps
            / _SAMPLES_PER_KEY
        ).astype(int)
        self._salts = rng.integers(
            1 << 64, size=(_KEYS_PER_WALK, num_walks, 1), dtype=np.uint64
        )

    def embed(
        self, tokens: np.ndarray, starts: np.ndarray, last_positions: np.ndarray
    ) -> np.ndarray:
        """Return CGK embeddings with shape ``(steps, walks, windows)``. Walks are clamped to ``last_positions``."""
        steps, num_walks, _ = self._multipliers.shape
        embedding = np.empty((steps, num_walks, len(starts)), np.uint64)
        positions = np.tile(starts, (num_walks, 1))
        for emitted, multipliers in zip(embedding, self._multipliers, strict=True):
            tokens.take(positions, out=emitted, mode="clip")
            positions += (emitted * multipliers >> np.uint64(63)).view(np.int64)
            np.minimum(positions, last_positions, out=positions)
        return embedding

    def keys(
        self, tokens: np.ndarray, starts: np.ndarray, stops: np.ndarray | int
    ) -> np.ndarray:
        """Return LSH keys with shape ``(hash tables, windows)``. Windows are truncated at ``stops``."""
        embedding = self.embed(
            tokens, starts, np.minimum(starts + self.width, stops) - 1
        )
        keys = self._salts
        for sampled_steps in self._samples:
            keys = (
                keys * GOLDEN
                + embedding[sampled_steps, np.arange(sampled_steps.shape[1])]
            )
        return keys.reshape(self._salts.size, len(starts))


def _calibrate_hasher(
    width: int, length: int, edits: int, target_recall: float
) -> CgkHasher:
    """Build a hasher with enough walks for ``target_recall`` on random ``length``-word items with ``edits`` edits."""
    rng = np.random.default_rng([width, length, edits])
    stride = length + 2 * edits
    items, copies = rng.integers(
        1 << 64, size=(2, _RECALL_TRIALS, stride), dtype=np.uint64
    )
    is_edited = rng.random((_RECALL_TRIALS, length)).argsort() < edits
    # Edit types: substitution (1), deletion (2), insertion before the word (3). Unfilled positions keep a random word.
    edit_types = rng.integers(1, 4, is_edited.shape) * is_edited
    positions = edits + np.cumsum(np.array([1, 1, 0, 2])[edit_types], axis=1) - 1
    trial_idx, word_idx = np.nonzero((edit_types == 0) | (edit_types == 3))
    copies[trial_idx, positions[trial_idx, word_idx]] = items[trial_idx, word_idx]

    trial_starts = np.arange(_RECALL_TRIALS) * stride
    num_walks = 1
    while num_walks <= _MAX_WALKS:
        hasher = CgkHasher(width, num_walks)
        num_missed = 0
        for starts in np.array_split(trial_starts, 4):
            item_keys = hasher.keys(items.ravel(), starts, items.size)
            for shift in sorted({0, -edits // 2, edits // 2}, key=abs):
                unmatched = (
                    hasher.keys(copies.ravel(), starts + edits + shift, copies.size)
                    != item_keys
                ).all(axis=0)
                starts = starts[unmatched]
                item_keys = item_keys[:, unmatched]
            num_missed += len(starts)
        if num_missed <= (1 - target_recall) * _RECALL_TRIALS:
            return hasher
        num_walks = math.ceil(1.5 * num_walks)
    raise ValueError(
        f"No practical number of walks reaches a recall of {target_recall} at this edit rate."
    )


class _LengthBucketIndex:
    """LSH index over item parts of similar length. A part is ``(item index, offset in the item, word hashes)``."""

    def __init__(
        self, parts: Sequence[tuple[int, int, np.ndarray]], settings: LeakSettings
    ) -> None:
        items, offsets, sequences = zip(*parts, strict=True)
        self._items = np.array(items)
        self._offsets = np.array(offsets)
        width = min(map(len, sequences))
        max_length = max(map(len, sequences))
        max_edits = settings.max_edits(max_length)
        self._hasher = _calibrate_hasher(
            width, max_length, max_edits, settings.target_recall
        )
        # Each edit changes at most two of a window's bigrams.
        self._bigrams_needed = max(width - 1 - 2 * max_edits, 1)
        self._bigrams = HashFilter(
            np.concatenate([_bigrams(words[:width]) for words in sequences])
        )

        tokens = np.concatenate([words[:width] for words in sequences])
        batches = np.array_split(
            np.arange(len(parts)) * width, len(parts) // _WINDOW_BATCH_SIZE + 1
        )
        keys = np.hstack(
            [self._hasher.keys(tokens, starts, len(tokens)) for starts in batches]
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._parts = (order % len(parts)).astype(np.int32)
        self._key_filter = HashFilter(keys)

    def _possible_windows(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the distinct start positions of windows that share enough bigrams with the indexed items."""
        hits = np.flatnonzero(self._bigrams.may_hold(bigrams))
        min_starts = hits[self._bigrams_needed - 1 :] - (self._hasher.width - 2)
        max_starts = hits[: len(min_starts)]
        min_starts = np.maximum(min_starts, np.concatenate(([0], max_starts + 1))[:-1])
        non_empty = min_starts <= max_starts
        return expand_ranges(
            min_starts[non_empty], (max_starts - min_starts + 1)[non_empty]
        )

    def collisions(
        self, words: Words, tokens: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, estimated start word)`` for windows that share an LSH key with an item."""
        window_starts = self._possible_windows(bigrams)
        for batch_start in range(0, len(window_starts), _WINDOW_BATCH_SIZE):
            starts = window_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            keys = self._hasher.keys(
                tokens, starts, words.offsets[text_idx + 1]
            ).ravel()
            candidates = np.flatnonzero(self._key_filter.may_hold(keys))
            lo, hi = (
                np.searchsorted(self._keys, keys[candidates], side)
                for side in ("left", "right")
            )
            pairs = np.repeat(candidates % len(starts), hi - lo) * len(self._items)
            window, part = np.divmod(
                np.unique(pairs + self._parts[expand_ranges(lo, hi - lo)]),
                len(self._items),
            )
            item_starts = starts[window] - self._offsets[part]
            yield from zip(
                text_idx[window].tolist(),
                self._items[part].tolist(),
                item_starts.tolist(),
                strict=True,
            )


class _SeedIndex:
    """Finds all candidate positions of ``parts`` by exact matching on seed n-grams of ``width`` words.

    A part that allows ``k`` edits has ``k + 1`` non-overlapping seeds, so any match contains at least one unchanged. A
    match also retains all but ``2 k`` of the part's bigrams, within ``k`` words of the span implied by that seed.
    """

    def __init__(
        self,
        parts: Sequence[tuple[int, int, np.ndarray]],
        width: int,
        settings: LeakSettings,
    ) -> None:
        items, offsets, sequences = zip(*parts, strict=True)
        self._width = width
        self._items = np.array(items)
        self._offsets = np.array(offsets)
        self._lengths = np.array([len(words) for words in sequences])
        self._edits = np.array([settings.max_edits(len(words)) for words in sequences])
        part_idx = np.arange(len(parts))
        counts = self._edits + 1
        self._salts = mix_hash(part_idx)
        bigrams = np.concatenate([_bigrams(words) for words in sequences])
        self._bigrams = HashFilter(bigrams ^ np.repeat(self._salts, self._lengths - 1))

        seed_parts = np.repeat(part_idx, counts)
        positions = (
            expand_ranges(np.zeros_like(counts), counts)
            * self._lengths[seed_parts]
            // counts[seed_parts]
        )
        keys = window_hashes(np.concatenate(sequences), width)[
            lengths_to_offsets(self._lengths)[seed_parts] + positions
        ]
        order = np.argsort(keys)
        self._keys = keys[order]
        self._parts = seed_parts[order]
        self._places = positions[order]
        self._key_filter = HashFilter(keys)

    def collisions(
        self, words: Words, tokens: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(text index, item index, estimated start word)`` for seed hits with sufficient bigram overlap."""
        for starts, seeds in self._hits(tokens):
            text_idx = np.searchsorted(words.offsets, starts, "right") - 1
            parts = self._parts[seeds]
            part_starts = starts - self._places[seeds]
            lengths = self._lengths[parts]
            max_edits = self._edits[parts]
            lo = np.maximum(part_starts - max_edits, words.offsets[text_idx])
            sizes = (
                np.minimum(
                    part_starts + lengths + max_edits, words.offsets[text_idx + 1]
                )
                - lo
                - 1
            )
            is_hit = self._bigrams.may_hold(
                bigrams[expand_ranges(lo, sizes)] ^ np.repeat(self._salts[parts], sizes)
            )
            is_candidate = (
                run_sums(is_hit, lengths_to_offsets(sizes))
                >= lengths - 1 - 2 * max_edits
            )
            columns = text_idx, self._items[parts], part_starts - self._offsets[parts]
            yield from zip(
                *(column[is_candidate].tolist() for column in columns), strict=True
            )

    def _hits(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and seed indices of exact seed matches, in batches of bounded size."""
        keys = window_hashes(tokens, self._width)
        candidates = np.flatnonzero(self._key_filter.may_hold(keys))
        lo, hi = (
            np.searchsorted(self._keys, keys[candidates], side)
            for side in ("left", "right")
        )
        offsets = lengths_to_offsets(hi - lo)
        for batch_start in range(0, offsets[-1], _WINDOW_BATCH_SIZE):
            hits = np.arange(
                batch_start, min(batch_start + _WINDOW_BATCH_SIZE, offsets[-1])
            )
            windows = np.searchsorted(offsets, hits, "right") - 1
            yield candidates[windows], lo[windows] + hits - offsets[windows]


def _bigrams(tokens: np.ndarray) -> np.ndarray:
    return mix_hash(window_hashes(tokens, 2))


def _split_unspaced(words: Words) -> None:
    """Split unspaced scripts into single-character words in place, since an item can start or end at any character."""
    lead_idx = np.flatnonzero(words.data >= 0xE0)
    byte1, byte2, byte3, byte4 = (
        words.data[lead_idx + offset].astype(np.int32) & 0x3F for offset in range(4)
    )
    is_4_byte = byte1 >= 0x30
    codes = (byte1 & 0x0F) << 12 | byte2 << 6 | byte3
    unspaced = (
        np.searchsorted(
            _UNSPACED_SCRIPT_RANGES,
            np.where(is_4_byte, codes << 6 | byte4, codes),
            "right",
        )
        % 2
        == 1
    )
    if unspaced.any():
        boundaries = np.concatenate(
            (lead_idx[unspaced], (lead_idx + 3 + is_4_byte)[unspaced])
        )
        boundaries = boundaries[
            words.in_word[boundaries - 1] & words.in_word[boundaries]
        ]
        words.starts, words.ends = np.union1d(words.starts, boundaries), np.union1d(
            words.ends, boundaries
        )
        words.offsets = np.searchsorted(words.starts, words.text_offsets)
        words.counts = np.diff(words.offsets)


def edit_distances(
    pattern: Sequence[int], text: Sequence[int], anywhere: bool
) -> list[int]:
    """Return the edit distance to ``pattern`` at each end position in ``text``, using Myers' bit-parallel algorithm.

    Matches are anchored to the start of the text unless ``anywhere`` is true.
    """
    match_masks: dict[int, int] = defaultdict(int)
    for position, token in enumerate(pattern):
        match_masks[token] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    # Standard notation: vp/vn and hp/hn are the vertical and horizontal +1/-1 deltas; d0 marks zero diagonal deltas.
    vp = full_mask
    vn = 0
    distance = len(pattern)
    distances = []
    for token in text:
        eq = match_masks.get(token, 0)
        d0 = ((eq & vp) + vp ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> last_bit & 1) - (hn >> last_bit & 1)
        distances.append(distance)
        hp = hp << 1 | (not anywhere)
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
    return distances


class _BenchmarkIndex:
    """Tokenized benchmark items with their LSH and seed indexes. ``skipped`` lists the ids of too-short items."""

    def __init__(self, items: pa.Table, settings: LeakSettings) -> None:
        words = CharacterFolder().words(items["text"].combine_chunks())
        self._settings = settings
        self._ids = items["item_id"].to_pylist()
        char_counts = run_sums(
            words.in_word & (words.data & 0xC0 != 0x80), words.text_offsets
        )
        too_short = (words.counts < settings.min_item_words) & (
            char_counts < max(settings.min_item_characters, 1)
        )
        self.skipped = [self._ids[item_idx] for item_idx in np.flatnonzero(too_short)]
        _split_unspaced(words)
        self._symbols = words.hashes()
        self._offsets = words.offsets
        length_buckets = defaultdict(list)
        seed_buckets = defaultdict(list)
        for item_idx in np.flatnonzero(~too_short).tolist():
            tokens = self._words_of(item_idx)
            boundaries = np.linspace(
                0, len(tokens), math.ceil(len(tokens) / _MAX_PART_WORDS) + 1
            ).astype(int)
            for start, stop in pairwise(boundaries.tolist()):
                part = (item_idx, start, tokens[start:stop])
                length = stop - start
                seed_buckets[
                    min(length // (settings.max_edits(length) + 1), _MAX_SEED_WORDS)
                ].append(part)
                if len(tokens) >= settings.min_item_words:
                    length_buckets[int(math.log(length, _SIZE_RATIO))].append(part)
        self._tables = [
            _LengthBucketIndex(parts, settings) for parts in length_buckets.values()
        ]
        self._tables += [
            _SeedIndex(parts, width, settings) for width, parts in seed_buckets.items()
        ]

    def leaks(self, words: Words) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield ``(text index, item id, edit distance, start word, exclusive end word)`` for each leak."""
        tokens = words.hashes()
        bigrams = _bigrams(tokens)
        candidates = sorted(
            {
                hit
                for index in self._tables
                for hit in index.collisions(words, tokens, bigrams)
            }
        )
        for (text_idx, item_idx), group in groupby(
            candidates, key=lambda candidate: candidate[:2]
        ):
            pattern = self._words_of(item_idx).tolist()
            regions = []
            for _, _, item_start in group:
                start = max(item_start - len(pattern), words.offsets[text_idx])
                start = (
                    regions.pop()[0] if regions and start <= regions[-1][1] else start
                )
                regions.append(
                    (
                        start,
                        min(item_start + 2 * len(pattern), words.offsets[text_idx + 1]),
                    )
                )
            for start, stop in regions:
                for distance, match_start, match_end in self._verify(
                    pattern, tokens[start:stop].tolist()
                ):
                    yield text_idx, self._ids[
                        item_idx
                    ], distance, start + match_start, start + match_end

    def _verify(
        self, pattern: list[int], region: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the best alignment's ``(distance, start, end)`` for each run of end positions within the edit limit."""
        max_edits = self._settings.max_edits(len(pattern))
        end_distances = enumerate(edit_distances(pattern, region, anywhere=True), 1)
        for is_match, group in groupby(
            end_distances, key=lambda pair: pair[1] <= max_edits
        ):
            if is_match:
                end, distance = min(group, key=lambda pair: pair[1])
                rev_span = region[max(end - len(pattern) - max_edits, 0) : end][::-1]
                yield distance, end - 1 - edit_distances(
                    pattern[::-1], rev_span, anywhere=False
                ).index(distance), end

    def _words_of(self, item_idx: int) -> np.ndarray:
        return self._symbols[self._offsets[item_idx] : self._offsets[item_idx + 1]]


def _search_benchmark_items(
    docs: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    index = _BenchmarkIndex(items.toArrow(), settings)
    if index.skipped:
        log.warning(
            "Skipped %d benchmark items as too short to search for: %s",
            len(index.skipped),
            index.skipped,
        )
    index_bc = broadcast_model(docs.sparkSession, index)
    schema = StructType.fromDDL(
        f"{ROW_KEY}, item_id bigint, edit_distance bigint, start bigint, end bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        char_folder = CharacterFolder()
        for batch in split_batches(batches):
            words = char_folder.words(batch["text"])
            _split_unspaced(words)
            leaks = [
                (row, *leak, *words.character_span(row, a, b))
                for row, *leak, a, b in index_bc.value.leaks(words)
            ]
            if leaks:
                row_indices, *columns = map(list, zip(*leaks, strict=True))
                yield pa.record_batch(
                    [batch["row_key"].take(row_indices).to_pylist(), *columns],
                    schema=arrow_schema,
                )

    return docs.select(row_key(), sanitize_text()).mapInArrow(search_partition, schema)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``row_key, item_id, edit_distance, start, end`` for each fuzzy match of a benchmark item's ``text``."""
    items = benchmark.select(col("item_id").cast("bigint"), sanitize_text()).distinct()
    items, (size_bytes,) = checkpoint_with_metrics(
        items, F.sum(octet_length("text") + 8)
    )
    num_shards = math.ceil((size_bytes or 1) / settings.max_index_bytes)
    shards = (
        items.where(pmod(xxhash64("item_id", "text"), num_shards) == i)
        for i in range(num_shards)
    )
    return reduce(
        DataFrame.union,
        (_search_benchmark_items(docs, shard, settings) for shard in shards),
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add a ``contaminated`` flag and a sorted ``leaks`` array of ``item_id, edit_distance, start, end`` structs.

    ``start`` and ``end`` are character offsets. Words are case-insensitive alphanumeric runs, or single characters in
    scripts without spaces. Null and empty texts are never flagged, null and empty items match nothing, and duplicate
    items or rows do not produce duplicate leaks. An item with a null id is reported with a null ``item_id``.
    """
    leaks_col = temp_column_name()
    leaks_agg = sort_array(
        collect_set(struct("item_id", "edit_distance", "start", "end"))
    ).alias(leaks_col)
    leaks_by_doc = (
        find_leaks(docs, benchmark, settings).groupBy("row_key").agg(leaks_agg)
    )
    checkpointed, (size_bytes,) = checkpoint_with_metrics(
        leaks_by_doc, F.sum(ROW_KEY_BYTES + 64 * size(leaks_col))
    )
    empty_array = array().cast(checkpointed.schema[leaks_col].dataType)
    output_columns = {
        "contaminated": col(leaks_col).isNotNull(),
        "leaks": coalesce(leaks_col, empty_array),
    }
    return (
        join_by_row_key(docs, checkpointed, size_bytes or 0)
        .withColumns(output_columns)
        .drop(leaks_col)
    )
