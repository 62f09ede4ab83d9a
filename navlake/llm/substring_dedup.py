"""Deduplicate passages across documents using prefix-partitioned, word-level suffix trees.

1. Sample the suffixes. Each window of ``min_words`` words selects one suffix starting inside it, using a minimizer
   that depends only on the window's words. Identical windows select the same suffix, so no repeat is missed, and
   only about one suffix in sixteen is needed. Each suffix is shuffled with only the words of its selecting windows.
2. Partition the suffixes by prefix. A prefix that occurs in only one document needs no subtree. A prefix whose
   suffix count exceeds the per-task limit is extended repeatedly until every group fits.
3. Build the subtrees in each task, to a depth of ``min_words``, as sorted suffixes with longest common prefix (LCP)
   lengths. The leaves under a deep internal node share its words, and a tree of their reversed left contexts gives
   how far that repeat extends to the left.
4. Remove the part of each leaf that shares a repeat of ``min_words`` words with a leaf of an earlier document.
   Adjacent leaves overlap, so merging them yields the maximal repeated spans, regardless of length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from navlake.llm.arrays import (
    factorize,
    list_array,
    list_values,
    mix_hash,
    lengths_to_offsets,
    run_offsets,
    run_sums,
    rebatch_by_group,
    window_hashes,
)
from navlake.llm.frames import (
    ROW_KEY,
    ROW_KEY_BYTES,
    annotate,
    join_by_row_key,
    temp_column_name,
    row_key,
    sanitize_text,
)
from navlake.llm.texts import WHITE_SPACE, Words, split_batches
from navlake.operators.skew import prepare_for_skew_join
from navlake.session import checkpoint, checkpoint_with_metrics

# A leaf's ``text`` begins at word index ``start`` of its document. Its suffix begins ``lead`` words later.
_LEAF_SCHEMA = f"{ROW_KEY}, start int, lead int, prefix bigint, text string"
_LEAVES_PER_BATCH = 20_000


def _max_anchor_offset(min_words: int) -> int:
    """Return a suffix's maximum offset in its window: a power of two minus one, under two thirds of the window."""
    return (1 << max(2 * min_words // 3, 1).bit_length() - 1) - 1


class _SparseSuffixes:
    """The minimizer-selected suffixes of a batch of texts. ``offsets`` delimits the suffixes of each text.

    Suffix ``i`` starts at word ``anchors[i]``, and its windows cover the word range ``[firsts[i], stops[i])``.
    """

    def __init__(self, words: Words, min_words: int) -> None:
        max_offset = _max_anchor_offset(min_words)
        prefix_hashes = mix_hash(window_hashes(words.hashes(), min_words - max_offset))
        # Pack the position into the low 32 bits so the sliding minimum picks the leftmost prefix on ties.
        minimizers = prefix_hashes << np.uint64(32) | np.arange(
            len(prefix_hashes), dtype=np.uint64
        )
        for power in range(max_offset.bit_length()):
            minimizers = np.minimum(
                minimizers[: -(1 << power)], minimizers[1 << power :]
            )
        window_starts, _ = words.windows(min_words)
        window_anchors = minimizers[window_starts].astype(np.uint32)
        runs = run_offsets(window_anchors)
        self.anchors = window_anchors[runs[:-1]].astype(np.int64)
        self.firsts = window_starts[runs[:-1]]
        self.stops = window_starts[runs[1:] - 1] + min_words
        self.prefixes = prefix_hashes[self.anchors].view(np.int64)
        self.offsets = np.searchsorted(self.anchors, words.offsets)


def _list_prefixes(texts: pa.Array, min_words: int) -> dict:
    suffixes = _SparseSuffixes(Words(texts), min_words)
    return {"prefixes": list_array(suffixes.prefixes, suffixes.offsets)}


def _extract_leaves(
    batches: Iterable[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = Words(batch["text"])
        suffixes = _SparseSuffixes(words, min_words)
        local_idx, offsets = list_values(batch["suffixes"])
        all_row_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
        for chunk in np.array_split(
            np.arange(len(local_idx)), len(local_idx) // _LEAVES_PER_BATCH + 1
        ):
            row_idx = all_row_idx[chunk]
            suffix_idx = suffixes.offsets[row_idx] + local_idx[chunk]
            starts = suffixes.firsts[suffix_idx]
            stops = suffixes.stops[suffix_idx]
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"].take(row_idx),
                    "start": (starts - words.offsets[row_idx]).astype(np.int32),
                    "lead": (suffixes.anchors[suffix_idx] - starts).astype(np.int32),
                    "prefix": suffixes.prefixes[suffix_idx],
                    "text": pa.array(
                        words.spans(words.starts[starts], words.ends[stops - 1]),
                        pa.string(),
                    ),
                }
            )


def _fetch_leaves(
    docs: DataFrame, wanted: DataFrame, size_bytes: int, min_words: int
) -> DataFrame:
    """Return the leaves for the suffixes in ``wanted``, which holds a list of suffix indices per document."""
    matched_docs = join_by_row_key(
        docs, wanted.filter(size("suffixes") > 0), size_bytes, "inner"
    )
    texts = matched_docs.select(row_key(), sanitize_text(), "suffixes")
    return texts.mapInArrow(partial(_extract_leaves, min_words=min_words), _LEAF_SCHEMA)


def _prefix_groups(suffixes: DataFrame, max_leaves: int) -> DataFrame:
    """Flag whether each prefix spans multiple documents (``shared``) and is too large for one task (``crowded``)."""
    is_shared = F.min("doc_id") < F.max("doc_id")
    is_skewed = count("*") > max_leaves
    return suffixes.groupBy("prefix").agg(
        is_shared.alias("shared"), is_skewed.alias("crowded")
    )


def _lengthen_prefixes(leaves: DataFrame, max_offset: int, min_words: int) -> DataFrame:
    """Extend the prefixes of leaves with a ``words`` column by halving the maximum anchor offset.

    Windows that start far before the suffix are reassigned to an earlier suffix; the others keep theirs.
    """
    lead = col("lead")
    last_window = size("words") - min_words
    step = (max_offset + 1) // 2
    far = (lit(0), least(lead - step, last_window), lead - step)
    near = (greatest(lead - step + 1, lit(0)), last_window, lead)
    halves = [
        struct(*(c.alias(n) for c, n in zip(half, ("first", "last", "anchor"))))
        for half in (far, near)
    ]
    first = col("first")
    last = col("last")
    anchor = col("anchor")
    split_leaves = leaves.select("*", inline(array(*halves))).filter(first <= last)
    return split_leaves.select(
        "row_key",
        (col("start") + first).alias("start"),
        (anchor - first).alias("lead"),
        xxhash64(F.slice("words", anchor + 1, min_words - max_offset // 2)).alias(
            "prefix"
        ),
        F.slice("words", first + 1, last - first + min_words).alias("words"),
    )


def _split_skewed_groups(
    leaves: DataFrame, min_words: int, max_leaves: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Extend prefixes until each has at most ``max_leaves`` leaves. Return the regrouped leaves and any repeats found.

    No prefix can separate identical leaves, so only those of the earliest document are kept. The rest are repeats.
    """
    leaf_dfs = []
    repeat_dfs = []
    max_offset = _max_anchor_offset(min_words)
    doc_id = col("row_key.doc_id")
    start = col("start")
    leaves = (
        checkpoint(leaves)
        .withColumn("words", split("text", f"{WHITE_SPACE}+"))
        .drop("text")
    )
    for _ in range(max_offset.bit_length() + 1):
        leaves = leaves.withColumn("content", xxhash64("lead", "words"))
        min_doc_ids = prepare_for_skew_join(
            leaves.groupBy("prefix", "content").agg(F.min(doc_id).alias("earliest"))
        )
        joined = leaves.join(min_doc_ids, ["prefix", "content"])
        is_duplicate = doc_id > col("earliest")
        repeat_dfs.append(
            joined.filter(is_duplicate).select(
                "row_key", start, (start + size("words")).alias("end")
            )
        )
        if not max_offset:
            break
        leaves = checkpoint(
            _lengthen_prefixes(joined.filter(~is_duplicate), max_offset, min_words)
        )
        max_offset = max_offset // 2
        oversized_groups = _prefix_groups(
            leaves.select("prefix", doc_id), max_leaves
        ).filter("crowded")
        skewed_prefixes, (any_shared,) = checkpoint_with_metrics(
            oversized_groups, F.max("shared")
        )
        unskewed_leaves = leaves.join(skewed_prefixes, "prefix", "left_anti")
        leaf_dfs.append(
            unskewed_leaves.withColumn("text", array_join("words", " ")).drop("words")
        )
        if not any_shared:
            break
        leaves = leaves.join(skewed_prefixes.filter("shared"), "prefix", "left_semi")
    return leaf_dfs, repeat_dfs


class SuffixTree:
    """A compacted trie over the rows of a symbol matrix, stored as their sort order and LCP array."""

    def __init__(self, symbols: np.ndarray) -> None:
        self.order = np.argsort(
            symbols.view(f"S{symbols.itemsize * symbols.shape[1]}").ravel(),
            kind="stable",
        )
        sorted_rows = symbols[self.order]
        differs = sorted_rows[1:] != sorted_rows[:-1]
        self.common = np.concatenate(
            (
                [-1],
                np.where(differs.any(axis=1), differs.argmax(axis=1), symbols.shape[1]),
            )
        )

    def nodes(self, depths: np.ndarray) -> np.ndarray:
        """For each leaf and depth, return the id of the shallowest node on the leaf's path with at least that depth."""
        node_ids = np.empty((len(self.order), len(depths)), np.int64)
        node_ids[self.order] = np.cumsum(self.common[:, None] < depths, axis=0) - 1
        return node_ids


def _subtree_repeats(leaves: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Return each leaf's word span covered by repeats of at least ``min_words`` words from an earlier document."""
    words = Words(leaves["text"])
    leads = leaves["lead"].to_numpy()[:, None]
    symbols = words.hashes()
    anchors = words.offsets[:-1, None] + leads
    suffix_lengths = words.counts[:, None] - leads
    right_steps = np.arange(min_words)
    left_steps = np.arange(_max_anchor_offset(min_words) + 1)
    subtree = SuffixTree(
        symbols.take(anchors + right_steps, mode="clip")
        * (right_steps < suffix_lengths)
    )
    left_contexts = SuffixTree(
        symbols.take(anchors - 1 - left_steps, mode="clip") * (left_steps < leads)
    )

    # A repeat is long enough if its node depth and left extension add up to ``min_words``.
    in_bounds = (left_steps <= leads) & (min_words - left_steps <= suffix_lengths)
    leaf_idx, extension = np.nonzero(in_bounds)
    nodes = (
        subtree.nodes(min_words - left_steps)[in_bounds] * len(leaves)
        + left_contexts.nodes(left_steps)[in_bounds]
    )
    unique_keys, group_ids = factorize(nodes * len(left_steps) + extension)
    doc_ids = leaves["row_key"].field("doc_id").to_numpy()[leaf_idx]
    min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, group_ids, doc_ids)

    is_duplicate = doc_ids > min_doc_ids[group_ids]
    leaf_idx = leaf_idx[is_duplicate]
    extension = extension[is_duplicate]
    runs = run_offsets(leaf_idx)
    matched_idx = leaf_idx[runs[:-1]]
    anchor_positions = leaves["start"].to_numpy()[matched_idx] + leads[matched_idx, 0]
    return pa.record_batch(
        {
            "row_key": leaves["row_key"].take(matched_idx),
            "start": (anchor_positions - extension[runs[1:] - 1]).astype(np.int32),
            "end": (anchor_positions - extension[runs[:-1]] + min_words).astype(
                np.int32
            ),
        }
    )


def find_repeats(
    docs: DataFrame, min_words: int = 50, max_leaves: int = 20_000
) -> DataFrame:
    """Return ``row_key, start, end`` for word spans that also occur in an earlier document. Spans may overlap.

    ``max_leaves`` limits the number of suffixes per prefix that a task receives. It does not affect the result.
    """
    if min_words < 1 or max_leaves < 1:
        raise ValueError("min_words and max_leaves must be positive.")
    docs = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    with_prefixes = annotate(
        docs,
        lambda: partial(_list_prefixes, min_words=min_words),
        "prefixes array<bigint>",
    )
    suffixes = checkpoint(with_prefixes.select(row_key(), "prefixes")).select(
        "row_key.doc_id",
        "row_key.variant",
        posexplode("prefixes").alias("number", "prefix"),
    )
    row_key_col = struct(lit(False).alias("anonymous"), "doc_id", "variant").alias(
        "row_key"
    )
    candidates = suffixes.join(
        prepare_for_skew_join(_prefix_groups(suffixes, max_leaves).filter("shared")),
        "prefix",
    )
    # Use collect_set so these arrays stay bounded by the length of one text, even if its row is duplicated.
    suffixes_by_doc = candidates.groupBy("doc_id", "variant").agg(
        sort_array(collect_set(when(~col("crowded"), col("number")))).alias("suffixes"),
        sort_array(collect_set(when(col("crowded"), col("number")))).alias("crowded"),
    )
    suffixes_to_fetch, (size_bytes, has_skew) = checkpoint_with_metrics(
        suffixes_by_doc.select(row_key_col, "suffixes", "crowded"),
        F.sum(2 * ROW_KEY_BYTES + 4 * (size("suffixes") + size("crowded"))),
        F.max(size("crowded")),
    )
    fetch_leaves = partial(
        _fetch_leaves, docs, size_bytes=size_bytes or 0, min_words=min_words
    )
    leaf_dfs = [fetch_leaves(suffixes_to_fetch.drop("crowded"))]
    repeat_dfs = []
    if has_skew:
        skewed_leaves = fetch_leaves(
            suffixes_to_fetch.select("row_key", col("crowded").alias("suffixes"))
        )
        split_leaf_dfs, repeat_dfs = _split_skewed_groups(
            skewed_leaves, min_words, max_leaves
        )
        leaf_dfs += split_leaf_dfs

    def search_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _subtree_repeats(group, min_words)
            for group in rebatch_by_group(batches, ["prefix"])
        )

    partitioned = (
        reduce(DataFrame.unionByName, leaf_dfs)
        .repartition("prefix")
        .sortWithinPartitions("prefix")
    )
    return reduce(
        DataFrame.union,
        repeat_dfs,
        partitioned.mapInArrow(search_subtrees, f"{ROW_KEY}, start int, end int"),
    )


def _remove_spans(texts: pa.Array, bounds: pa.Array) -> dict:
    """Remove word spans from each text. ``bounds`` holds a list of alternating start and end indices per text."""
    words = Words(texts)
    positions, offsets = list_values(bounds)
    positions = positions + np.repeat(words.offsets[:-1], np.diff(offsets))
    boundary_counts = [
        np.bincount(positions[side::2], minlength=len(words.starts) + 1)
        for side in (0, 1)
    ]
    is_removed = np.cumsum(boundary_counts[0] - boundary_counts[1])[:-1] > 0
    row_idx = words.owners()
    runs = run_offsets(is_removed, row_idx)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    row_idx = row_idx[starts]

    # Also remove each span's trailing whitespace and, if the span ends the text, its leading whitespace.
    at_end = stops == words.offsets[row_idx + 1]
    at_start = starts == words.offsets[row_idx]
    prev_ends = np.where(at_start, words.text_offsets[row_idx], words.ends[starts - 1])
    byte_starts = np.where(at_end, prev_ends, words.starts[starts])
    byte_ends = np.where(
        at_end,
        words.text_offsets[row_idx + 1] - 1,
        words.starts.take(stops, mode="clip"),
    )
    edges = np.concatenate(
        ([0], np.column_stack((byte_starts, byte_ends)).ravel(), [len(words.data)])
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    keep_mask[words.text_offsets[1:] - 1] = False

    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - run_sums(byte_ends - byte_starts, span_offsets)
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(sizes).astype(np.int32)),
        pa.py_buffer(words.data[keep_mask]),
    ]
    spans = pa.StructArray.from_arrays(
        [idx - words.offsets[row_idx] for idx in (starts, stops)], ["start", "end"]
    )
    return {
        "kept_text": pa.Array.from_buffers(pa.string(), len(texts), buffers),
        "n_words": words.counts,
        "n_removed": run_sums(stops - starts, span_offsets),
        "removed_spans": list_array(spans, span_offsets),
    }


def remove_repeats(
    docs: DataFrame, min_words: int = 50, max_leaves: int = 20_000
) -> DataFrame:
    """Add ``kept_text``, ``n_words``, ``n_removed`` and the maximal ``removed_spans`` (zero-based word indices).

    Words are delimited by ASCII whitespace. A word is removed if it is part of ``min_words`` consecutive words that
    also occur in a document with a smaller id. The remaining text keeps its spacing, and null text becomes empty.
    Repeats within one id are retained, so duplicate rows get identical results. Rows with a null id are excluded
    from matching: they have no words removed and cause no removals elsewhere.
    """
    bounds = temp_column_name()
    spans = flatten(collect_set(array("start", "end")))
    spans_by_doc = (
        find_repeats(docs, min_words, max_leaves)
        .groupBy("row_key")
        .agg(spans.alias(bounds))
    )
    repeats, (size_bytes,) = checkpoint_with_metrics(
        spans_by_doc, F.sum(2 * ROW_KEY_BYTES + 4 * size(bounds))
    )
    schema = "kept_text string, n_words bigint, n_removed bigint, removed_spans array<struct<start: bigint, end: bigint>>"
    return annotate(
        join_by_row_key(docs, repeats, size_bytes or 0),
        lambda: _remove_spans,
        schema,
        col(bounds),
    ).drop(bounds)
