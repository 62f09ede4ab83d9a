"""An exact Jaccard self-join on word n-grams using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). N-grams are
globally ordered by hash and range-partitioned into fragments, which splits each set into one segment per fragment.
Partial overlaps are computed independently in each fragment and then summed per pair.

Three filters prune the candidate pairs without introducing false negatives:

* Identical sets are deduplicated.
* A set is dropped if its exclusive n-grams in the first fragments alone outnumber those a match may be missing.
* Two sets must share one of their rarest n-grams, early enough for their sizes (the prefix and positional filter).

Candidate pairs are never materialized. Similar sets are grouped, groups are split into blocks of bounded size, and each
*tile* (a pair of blocks) is evaluated with one matrix product per fragment. When only connected components are needed,
a large group is first compared with a single pivot block, and the sets this connects are not compared again.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from navlake.llm.arrays import (
    representative_indices,
    factorize,
    group_offsets,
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
    ROW_KEY_BYTES,
    annotate,
    join_by_row_key,
    temp_column_name,
    row_key,
    sanitize_text,
)
from navlake.llm.texts import Words, split_batches
from navlake.operators.components import connected_components
from navlake.operators.skew import broadcast_if_small, prepare_for_skew_join
from navlake.session import checkpoint, checkpoint_with_metrics

# A set is identified by two independent 64-bit sums of its n-gram hashes.
_SET_KEY_COLUMNS = ["fingerprint", "checksum"]
_TILE_KEY_COLUMNS = ["left_group", "left_block", "right_group", "right_block"]
# Sentinel owner ID for an n-gram that occurs in more than one set.
_SHARED_OWNER_ID = 0
# Approximate number of n-grams a task buffers while probing for those exclusive to one set.
_PROBE_NGRAMS = 1 << 20
# The probed fragments cover this multiple of the fraction of n-grams that a matching set may be missing.
_PROBE_MARGIN = 1.6
# Approximate number of n-grams per block.
_BLOCK_NGRAMS = 1 << 18


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters: sets of ``shingle_words``-word n-grams match at a Jaccard similarity of at least ``threshold``.

    ``fragments`` (the fragment count) and ``block_sets`` (the average sets per block) never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    fragments: int = 8
    block_sets: int = 128

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.fragments, self.block_sets) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the other settings positive."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an integer ratio, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def may_lack(self, size: Column) -> Column:
        """Return the maximum number of n-grams in a set of this ``size`` that a matching set may be missing."""
        numerator = self.ratio.denominator - self.ratio.numerator
        denominator = self.ratio.denominator
        return call_function("div", size * numerator, lit(denominator))

    def fragment_of(self, ngrams: np.ndarray) -> np.ndarray:
        return (
            (ngrams >> np.uint64(32)) * np.uint64(self.fragments) >> np.uint64(32)
        ).view(np.int64)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct n-gram hashes as a flat array, along with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    hashes = words.hashes()
    windows = mix_hash(window_hashes(hashes, width))
    sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= width:
            sets.append(np.sort(windows[start : stop - width + 1]))
        else:
            sets.append(
                mix_hash(window_hashes(hashes[start:stop], max(stop - start, 1)))
            )
    ngrams, offsets = np.concatenate(sets), lengths_to_offsets(
        np.array([len(ngrams) for ngrams in sets])
    )
    is_first = np.ones(len(ngrams) + 1, bool)
    is_first[1:-1] = ngrams[1:] != ngrams[:-1]
    is_first[offsets] = True
    return ngrams[is_first[:-1]], lengths_to_offsets(run_sums(is_first[:-1], offsets))


def _fingerprint_sets(texts: pa.Array, settings: JoinSettings) -> dict:
    ngrams, offsets = _shingle_sets(texts, settings.shingle_words)
    sums = [
        run_sums(values.view(np.int64), offsets)
        for values in (ngrams, mix_hash(ngrams))
    ]
    return {
        "n_shingles": np.diff(offsets),
        **dict(zip(_SET_KEY_COLUMNS, sums, strict=True)),
    }


def _split_into_segments(texts: pa.Array, settings: JoinSettings) -> dict:
    ngrams, offsets = _shingle_sets(texts, settings.shingle_words)
    first_segments = np.arange(len(texts) + 1) * settings.fragments
    segment_ids = np.repeat(
        first_segments[:-1], np.diff(offsets)
    ) + settings.fragment_of(ngrams)
    bounds = np.searchsorted(segment_ids, np.arange(first_segments[-1] + 1))
    return {
        "segments": list_array(
            list_array(ngrams.view(np.int64), bounds), first_segments
        )
    }


def _resolve_ngram_owners(
    ngrams: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``ngrams`` and the owner of each, or ``_SHARED_OWNER_ID`` if it has several."""
    distinct, codes = factorize(ngrams)
    resolved_owners = owners[representative_indices(codes, len(distinct))]
    resolved_owners[codes[resolved_owners[codes] != owners]] = _SHARED_OWNER_ID
    return distinct, resolved_owners


def _pack_buckets(hashes: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """Pack ``hashes`` and ``values`` into two lists per bucket, which shuffle much faster than one row per hash."""
    bucket = (hashes & 0xFFFFFFFF) % buckets
    order = np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")
    offsets = run_offsets(bucket[order])
    list_columns = {
        "hashes": list_array(hashes[order], offsets),
        "values": list_array(values[order], offsets),
    }
    return pa.table({"bucket": bucket[order][offsets[:-1]], **list_columns})


def _unpack_buckets(table: pa.Table) -> list[np.ndarray]:
    return [pc.list_flatten(table[name]).to_numpy() for name in ("hashes", "values")]


def _probe_rows(
    batches: Iterable[pa.RecordBatch], settings: JoinSettings, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield the first fragments' n-grams and owners. A frequent n-gram is emitted once per flush, not once per set."""
    n_probe_fragments = math.ceil(
        _PROBE_MARGIN * (1 - settings.threshold) * settings.fragments
    )
    buffer: list[np.ndarray] = []
    for batch in split_batches(batches):
        ngrams, offsets = _shingle_sets(batch["text"], settings.shingle_words)
        in_probe = settings.fragment_of(ngrams) < n_probe_fragments
        ngrams = ngrams.view(np.int64)
        buffer.append(
            np.vstack(
                (
                    ngrams[in_probe],
                    np.repeat(run_sums(ngrams, offsets), run_sums(in_probe, offsets)),
                )
            )
        )
        if sum(chunk.shape[1] for chunk in buffer) >= _PROBE_NGRAMS:
            yield from _pack_buckets(
                *_resolve_ngram_owners(*np.hstack(buffer)), buckets
            ).to_batches()
            buffer = []
    if buffer:
        yield from _pack_buckets(
            *_resolve_ngram_owners(*np.hstack(buffer)), buckets
        ).to_batches()


def _count_exclusive_ngrams(ngrams: pa.Table, buckets: int) -> pa.Table:
    _, owners = _resolve_ngram_owners(*_unpack_buckets(ngrams))
    fingerprints, codes = factorize(owners[owners != _SHARED_OWNER_ID])
    return _pack_buckets(fingerprints, np.bincount(codes), buckets)


def _sum_exclusive_counts(counts: pa.Table) -> pa.Table:
    owners, partial_counts = _unpack_buckets(counts)
    fingerprints, codes = factorize(owners)
    return pa.table(
        {
            "fingerprint": fingerprints,
            "own": np.bincount(codes, partial_counts).astype(np.int64),
        }
    )


def _partial_overlaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the overlap matrix between the left and right blocks' segments for each tile and fragment."""
    for batch in rebatch_by_group(batches, [*_TILE_KEY_COLUMNS, "fragment"]):
        ngrams, offsets = list_values(batch["segment"])
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        is_right = batch["side"].to_numpy()
        group_bounds, matrices = (
            group_offsets(batch, [*_TILE_KEY_COLUMNS, "fragment"]),
            [],
        )
        for start, stop in pairwise(group_bounds.tolist()):
            group_slice = slice(offsets[start], offsets[stop])
            _, codes = factorize(ngrams[group_slice])
            is_shared = np.bincount(codes) > 1
            shared_mask = is_shared[codes]
            incidence = np.zeros((stop - start, np.count_nonzero(is_shared)))
            incidence[
                row_indices[group_slice][shared_mask] - start,
                (np.cumsum(is_shared) - 1)[codes[shared_mask]],
            ] = 1
            n_left = stop - start - np.count_nonzero(is_right[start:stop])
            right = incidence[n_left:] if n_left < stop - start else incidence
            matrices.append((incidence[:n_left] @ right.T).astype(np.int32).ravel())
        keys = batch.select([*_TILE_KEY_COLUMNS, "fragment"]).take(group_bounds[:-1])
        members = {
            name: list_array(batch[name], group_bounds)
            for name in ("side", "set_id", "n_shingles")
        }
        overlaps = list_array(
            np.concatenate(matrices),
            lengths_to_offsets(np.array([len(matrix) for matrix in matrices])),
        )
        yield pa.record_batch(
            {
                **dict(zip(keys.column_names, keys.columns)),
                **members,
                "overlaps": overlaps,
            }
        )


def _sum_overlaps(batch: pa.RecordBatch, ratio: Fraction) -> np.ndarray:
    """Return ``left set, right set, intersection, union`` for each matching pair in a batch of complete tiles."""
    partial_overlaps, offsets = list_values(batch["overlaps"])
    (sides, member_offsets), (ids, _), (sizes, _) = (
        list_values(batch[name]) for name in ("side", "set_id", "n_shingles")
    )
    matches = []
    for start, stop in pairwise(group_offsets(batch, _TILE_KEY_COLUMNS).tolist()):
        member_indices = np.arange(member_offsets[start], member_offsets[start + 1])
        left = member_indices[sides[member_indices] == 0]
        right = member_indices[sides[member_indices] == 1]
        within_block = not len(right)
        right = left if within_block else right
        overlap = (
            partial_overlaps[offsets[start] : offsets[stop]]
            .reshape(stop - start, len(left), len(right))
            .sum(axis=0)
        )
        union = sizes[left, None] + sizes[right] - overlap
        is_match = overlap * ratio.denominator >= union * ratio.numerator
        row, column = np.nonzero(
            is_match & (left[:, None] < right) if within_block else is_match
        )
        matches.append(
            np.column_stack(
                (
                    ids[left[row]],
                    ids[right[column]],
                    overlap[row, column],
                    union[row, column],
                )
            )
        )
    return np.vstack(matches)


def _spanning_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce ``edges`` to one edge per set, preserving the connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.column_stack((nodes, nodes[roots]))


class _JoinContext:
    """Intermediate DataFrames shared by the stages of a join.

    ``rows`` holds the set key and size of every document. ``sets`` has one row per distinct set, with a ``set_id`` and
    the smallest ``row_key`` among its documents.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings) -> None:
        self._settings = settings
        docs = docs.select("doc_id", "text")
        schema = "n_shingles bigint, fingerprint bigint, checksum bigint"
        fingerprinted = annotate(
            docs, lambda: partial(_fingerprint_sets, settings=settings), schema
        )
        self.rows, (ngram_count,) = checkpoint_with_metrics(
            fingerprinted.select(row_key(), "n_shingles", *_SET_KEY_COLUMNS),
            F.sum("n_shingles"),
        )

        distinct_sets = (
            self.rows.filter("n_shingles > 0")
            .groupBy(*_SET_KEY_COLUMNS, "n_shingles")
            .agg(F.min("row_key").alias("row_key"))
        )
        probed = distinct_sets.join(
            self._own_ngrams(docs, ngram_count or 0), "fingerprint", "left"
        )
        is_candidate = coalesce("own", lit(0)) <= settings.may_lack(col("n_shingles"))
        with_ids = probed.withColumns(
            {"hopeful": is_candidate, "set_id": monotonically_increasing_id()}
        ).drop("own")
        self.sets, (self._hopefuls,) = checkpoint_with_metrics(
            with_ids, F.count(when(col("hopeful"), True))
        )

        candidates = self.sets.filter("hopeful").select(
            "row_key", "set_id", "n_shingles"
        )
        texts = join_by_row_key(
            docs, candidates, self._hopefuls * ROW_KEY_BYTES, "inner"
        ).dropDuplicates(["set_id"])
        segmented = annotate(
            texts,
            lambda: partial(_split_into_segments, settings=settings),
            "segments array<array<bigint>>",
        )
        self._segments = checkpoint(
            segmented.select("set_id", "n_shingles", "segments")
        )
        self._prefixes = self._shared_prefixes()

    def _own_ngrams(self, docs: DataFrame, ngram_count: int) -> DataFrame:
        """Count the n-grams exclusive to each set in the first fragments, as ``fingerprint, own``."""
        buckets = ngram_count // (2 * _PROBE_NGRAMS) + 1
        schema = "bucket bigint, hashes array<bigint>, values array<bigint>"
        probe = partial(_probe_rows, settings=self._settings, buckets=buckets)
        rows = docs.select(sanitize_text()).mapInArrow(probe, schema)
        counts = rows.groupBy("bucket").applyInArrow(
            lambda bucket: _count_exclusive_ngrams(bucket, buckets), schema
        )
        return counts.groupBy("bucket").applyInArrow(
            _sum_exclusive_counts, "fingerprint bigint, own bigint"
        )

    def _shared_prefixes(self) -> DataFrame:
        """Return each set's prefix ``grams`` that also occur in another set's prefix, and its initial ``group``.

        A prefix holds a set's rarest n-grams. The group ID is the smallest ID of a set that shares any of ``grams``.
        """
        ngrams = flatten("segments")
        postings = self._segments.select("set_id", explode(ngrams).alias("gram"))
        # Treat n-grams in one or two sets as equally rare, to avoid ranking the many shared by a near-duplicate pair.
        frequent = prepare_for_skew_join(
            postings.groupBy("gram").count().filter(col("count") > 2)
        )
        by_rarity = sort_array(collect_list(struct("count", "gram")))["gram"]
        ranked = (
            postings.join(frequent, "gram")
            .groupBy("set_id")
            .agg(by_rarity.alias("frequent"))
        )
        frequent_ngrams = coalesce("frequent", array().cast("array<bigint>"))
        length = (self._settings.may_lack(col("n_shingles")) + 1).cast("int")
        prefix = F.slice(
            concat(array_except(ngrams, frequent_ngrams), frequent_ngrams), 1, length
        ).alias("prefix")
        prefixes = checkpoint(
            self._segments.join(ranked, "set_id", "left").select(
                "set_id", "n_shingles", prefix
            )
        )

        prefix_postings = prefixes.select(
            "set_id", "n_shingles", posexplode("prefix").alias("place", "gram")
        )
        ngram_stats = prefix_postings.groupBy("gram").agg(
            F.min("set_id").alias("least"),
            F.min("n_shingles").alias("smallest"),
            F.count("*").alias("sets"),
        )
        # Positional filter: the overlap of two sets cannot exceed the n-grams left from their first shared one onward.
        max_overlap = col("n_shingles") - col("place")
        ratio = self._settings.ratio
        can_match = (
            max_overlap * ratio.denominator
            >= (col("smallest") + col("place")) * ratio.numerator
        )
        candidates = prefix_postings.join(
            prepare_for_skew_join(ngram_stats.filter("sets > 1")), "gram"
        ).filter(can_match)
        per_set = candidates.groupBy("set_id", "n_shingles")
        return checkpoint(
            per_set.agg(
                collect_list("gram").alias("grams"), F.min("least").alias("group")
            )
        )

    def _blocks(self, members: DataFrame) -> tuple[DataFrame, int]:
        """Add each member's ``block`` and its group's block count, ``blocks``. Also return the maximum block count."""
        by_sets = F.count("*") / self._settings.block_sets
        by_ngrams = F.sum("n_shingles") / _BLOCK_NGRAMS
        sizes = prepare_for_skew_join(
            members.groupBy("group").agg(
                ceil(greatest(by_sets, by_ngrams)).alias("blocks")
            )
        )
        blocked = members.join(sizes, "group").withColumn(
            "block", pmod(xxhash64("set_id"), col("blocks"))
        )
        checkpointed, (max_blocks,) = checkpoint_with_metrics(blocked, F.max("blocks"))
        return checkpointed, max_blocks or 0

    def _candidate_tiles(self, members: DataFrame) -> DataFrame:
        """Return the block pairs that share a prefix n-gram, except within already connected groups (negative IDs)."""
        postings = members.select(
            explode("grams").alias("gram"), "group", "block"
        ).distinct()
        groups = postings.drop("block").distinct()
        left = col("left_group")
        right = col("right_group")
        block_pairs = (
            groups.toDF("gram", "left_group")
            .join(groups.toDF("gram", "right_group"), "gram")
            .filter((left < right) | (left == right) & (left >= 0))
            .join(postings.toDF("gram", *_TILE_KEY_COLUMNS[:2]), ["gram", "left_group"])
            .join(
                postings.toDF("gram", *_TILE_KEY_COLUMNS[2:]), ["gram", "right_group"]
            )
        )
        return (
            block_pairs.filter(
                (left < right) | (col("left_block") <= col("right_block"))
            )
            .select(*_TILE_KEY_COLUMNS)
            .distinct()
        )

    def _summed_tiles(self, members: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compute the partial overlaps of ``tiles`` per fragment, then repartition them by tile."""
        sides = [
            struct(col(g).alias("group"), col(b).alias("block"))
            for g, b in (_TILE_KEY_COLUMNS[:2], _TILE_KEY_COLUMNS[2:])
        ]
        blocks = tiles.select(
            *_TILE_KEY_COLUMNS,
            posexplode(array_distinct(array(*sides))).alias("side", "place"),
        )
        tile_members = blocks.select(*_TILE_KEY_COLUMNS, "side", "place.*").join(
            members, ["group", "block"]
        )
        tile_members, (count,) = checkpoint_with_metrics(
            tile_members.select(*_TILE_KEY_COLUMNS, "side", "set_id"), F.count("*")
        )
        segments = self._segments.join(
            broadcast_if_small(tile_members, count), "set_id"
        ).select(
            *_TILE_KEY_COLUMNS,
            "side",
            "set_id",
            "n_shingles",
            posexplode("segments").alias("fragment", "segment"),
        )
        fragments = segments.repartition(
            *_TILE_KEY_COLUMNS, "fragment"
        ).sortWithinPartitions(*_TILE_KEY_COLUMNS, "fragment", "side", "set_id")
        key_schema = ", ".join(f"{name} bigint" for name in _TILE_KEY_COLUMNS)
        array_schema = "side array<int>, set_id array<bigint>, n_shingles array<bigint>, overlaps array<int>"
        overlaps = fragments.mapInArrow(
            _partial_overlaps, f"{key_schema}, fragment int, {array_schema}"
        )
        return overlaps.repartition(*_TILE_KEY_COLUMNS).sortWithinPartitions(
            *_TILE_KEY_COLUMNS
        )

    def _links(self, members: DataFrame, tiles: DataFrame, spanning: bool) -> DataFrame:
        ratio = self._settings.ratio
        columns = ["left", "right"] + ([] if spanning else ["n_shared", "n_union"])

        def verify_candidates(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_group(batches, _TILE_KEY_COLUMNS):
                edges = _sum_overlaps(batch, ratio)
                yield pa.record_batch(
                    list((_spanning_edges(edges[:, :2]) if spanning else edges).T),
                    columns,
                )

        return self._summed_tiles(members, tiles).mapInArrow(
            verify_candidates, ", ".join(f"{name} bigint" for name in columns)
        )

    def all_links(self) -> DataFrame:
        """Return ``left, right, n_shared, n_union`` for every matching pair of distinct sets."""
        members, _ = self._blocks(self._prefixes)
        return self._links(members, self._candidate_tiles(members), spanning=False)

    def components(self) -> DataFrame:
        """Return ``rows`` with ``first``, the smallest row key in each row's component (null for an empty set)."""
        members, max_blocks = self._blocks(self._prefixes)
        pivot_components = None
        if max_blocks > 2:
            blocks = members.filter("blocks > 2").select("group", "block").distinct()
            pivots = blocks.groupBy("group").agg(F.min("block").alias("pivot"))
            tiles = (
                blocks.join(pivots, "group")
                .select("group", "pivot", "group", "block")
                .toDF(*_TILE_KEY_COLUMNS)
            )
            pivot_components = connected_components(
                self._links(members, tiles, spanning=True)
            )
            large_components = (
                pivot_components.groupBy("root")
                .count()
                .filter(col("count") >= self._settings.block_sets)
            )
            connected_sets = pivot_components.join(
                prepare_for_skew_join(large_components), "root"
            ).select(col("node").alias("set_id"), "root")
            group = coalesce(-1 - col("root"), col("group"))
            members, _ = self._blocks(
                self._prefixes.join(connected_sets, "set_id", "left").withColumn(
                    "group", group
                )
            )
        edges = self._links(members, self._candidate_tiles(members), spanning=True)
        roots = connected_components(
            edges if pivot_components is None else edges.union(pivot_components)
        ).toDF("set_id", "root")

        with_roots = self.sets.join(
            broadcast_if_small(roots, self._hopefuls), "set_id", "left"
        )
        with_roots = with_roots.withColumn("root", coalesce("root", "set_id"))
        min_keys = prepare_for_skew_join(
            with_roots.filter("hopeful")
            .groupBy("root")
            .agg(F.min("row_key").alias("first"))
        )
        labelled = with_roots.join(
            broadcast_if_small(min_keys, self._hopefuls), "root", "left"
        )
        return self.rows.join(
            labelled.select(
                *_SET_KEY_COLUMNS, coalesce("first", "row_key").alias("first")
            ),
            _SET_KEY_COLUMNS,
            "left",
        )


def similar_pairs(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets, and the mapping from documents to sets.

    A set is represented by its smallest document ID. Pairs are ``left_id, right_id, n_shared, n_union``, with the
    smaller ID on the left. The mapping is ``doc_id, representative_id``, with a null representative for an empty set.
    Sets are built as in :func:`jaccard_components`, which is much cheaper for large clusters of near-duplicates.
    """
    context = _JoinContext(docs, settings)
    doc_ids = context.sets.select("set_id", "row_key.doc_id")
    pairs = (
        context.all_links()
        .join(doc_ids.toDF("left", "one"), "left")
        .join(doc_ids.toDF("right", "other"), "right")
    )
    id_columns = [
        least("one", "other").alias("left_id"),
        greatest("one", "other").alias("right_id"),
    ]
    representatives = context.sets.select(
        *_SET_KEY_COLUMNS, col("row_key.doc_id").alias("representative_id")
    )
    membership = context.rows.join(representatives, _SET_KEY_COLUMNS, "left").select(
        "row_key.doc_id", "representative_id"
    )
    return pairs.select(*id_columns, "n_shared", "n_union"), membership


def jaccard_components(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` per row, labelling each connected component by its smallest ID.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one n-gram yields a single shingle of
    all its words. A null text or one without words has an empty set and matches nothing. Matching uses only the text,
    so duplicate and null IDs are safe; a component whose IDs are all null gets a null ID.
    """
    component_id = coalesce("first", "row_key")["doc_id"].alias("component_id")
    return (
        _JoinContext(docs, settings)
        .components()
        .select("row_key.doc_id", "n_shingles", component_id)
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep one row with the smallest ID per component, even if that row is duplicated. Keep all texts without words."""
    is_representative = (col("row_key") == col("first")).alias("stays")
    key_counts = (
        _JoinContext(docs, settings)
        .components()
        .filter("n_shingles > 0")
        .groupBy("row_key", is_representative)
        .count()
    )
    duplicate_keys, (count, has_repeated_representatives) = checkpoint_with_metrics(
        key_counts.filter(~col("stays") | (col("count") > 1)),
        F.count("*"),
        F.max("stays"),
    )
    unique_docs = join_by_row_key(
        docs, duplicate_keys.select("row_key"), count * ROW_KEY_BYTES, "left_anti"
    )
    if not has_repeated_representatives:
        return unique_docs
    repeated_docs = join_by_row_key(
        docs,
        duplicate_keys.filter("stays").select("row_key"),
        count * ROW_KEY_BYTES,
        "left_semi",
    )
    key = temp_column_name()
    return unique_docs.union(
        repeated_docs.withColumn(key, row_key()).dropDuplicates([key]).drop(key)
    )
