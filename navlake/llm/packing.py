"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents, and attention cost (the sum of its pieces' squared lengths).
Pieces are placed longest first. Among the sequences where it fits in all three dimensions, a piece is assigned to the
one left with the smallest weighted norm of residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing",
2011). Placing short pieces last wastes space when two limits are tight at once. In that case the dot-product heuristic
is also tried: it maximizes the weighted dot product of demand and residual capacity, which mixes long and short pieces.

Each task packs its own partition, one bounded pool at a time, so very few tokens are shuffled. Only the pieces of
underfilled sequences are repartitioned and repacked, for as long as that reduces the number of sequences.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
)

from navlake.llm.arrays import lengths_to_offsets, expand_ranges, run_offsets
from navlake.llm.frames import broadcast_model, sanitize_text
from navlake.llm.texts import split_batches
from navlake.llm.tokenizing import TextEncoder
from navlake.session import new_scratch_path

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids"]
_PLACEMENT_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary, "
    "sequence_id bigint, offset bigint, loose boolean"
)
# A sequence is underfilled (``loose``) if its fill ratio is below this in every dimension.
_MIN_FILL_RATIO = 0.98
# Accept a packing whose sequence count is within this factor of the lower bound.
_NEAR_OPTIMAL_RATIO = 1.005
# A sequence id is bit-packed from the pass number, the partition id and a per-task counter.
_PASS_SHIFT, _TASK_SHIFT = 58, 32
_MAX_PASSES = 8
# Minimum average tokens per piece assumed when sizing a pool. This bounds the best-fit search for each piece.
_MIN_POOL_SHARE = 128
_SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits. ``attention`` is a fraction of the cost of a single piece of length ``tokens``.

    By default only the token limit constrains packing: if ``documents`` is unset, it falls back to ``tokens``.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: float = 1.0

    def __post_init__(self) -> None:
        if self.limits().min() <= 0:
            raise ValueError("All capacities must be positive.")

    def limits(self) -> np.ndarray:
        max_documents = self.tokens if self.documents is None else self.documents
        return np.array([self.tokens, max_documents, self.attention * self.tokens**2])


def _assign_best_fit(
    demands: np.ndarray,
    limits: np.ndarray,
    cost_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    opened: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece to the feasible sequence minimizing ``cost_fn``, starting with ``opened`` empty sequences."""
    assignments = np.empty(len(demands), np.int64)
    available = np.tile(limits[:, None], len(demands) + opened)
    for piece in np.argsort(-demands[:, 0], kind="stable").tolist():
        demand = demands[piece]
        candidates = np.flatnonzero(available[0, :opened] >= demand[0])
        slack = available[:, candidates] - demand[:, None]
        costs = np.where(slack.min(axis=0) >= 0, cost_fn(demand, slack), np.inf)
        if len(candidates) and costs[best := costs.argmin()] < np.inf:
            assignments[piece] = candidates[best]
        else:
            assignments[piece], opened = opened, opened + 1
        available[:, assignments[piece]] -= demand
    used, assignments = np.unique(assignments, return_inverse=True)
    return assignments, (1 - available[:, used] / limits[:, None]).max(axis=0)


def vector_best_fit(
    lengths: np.ndarray, capacity: Capacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and each sequence's maximum fill ratio across dimensions.

    A piece that exceeds the attention limit by itself gets its own sequence. Ties go to the earlier sequence.
    """
    limits = capacity.limits()
    demands = np.minimum(
        np.column_stack(
            (lengths, np.ones(len(lengths)), np.square(lengths, dtype=float))
        ),
        limits,
    )
    # Weight exponentially so that the bottleneck dimension dominates unless another is nearly as tight.
    loads = demands.sum(axis=0) / limits
    weights = np.exp(32 * (loads / loads.max() - 1)) / np.square(limits)
    lower_bound = math.ceil(loads.max())

    norm_packing = _assign_best_fit(
        demands, limits, lambda demand, slack: weights @ (slack * slack), opened=0
    )
    if len(norm_packing[1]) <= _NEAR_OPTIMAL_RATIO * lower_bound:
        return norm_packing
    dot_packing = _assign_best_fit(
        demands,
        limits,
        lambda demand, slack: -(weights * demand) @ slack,
        opened=lower_bound,
    )
    return min(norm_packing, dot_packing, key=lambda packing: len(packing[1]))


def _tokenize_into_pieces(
    batch: pa.RecordBatch, encoder: TextEncoder, end_id: int, max_tokens: int
) -> pa.RecordBatch:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    counts = -(-doc_lengths // max_tokens)
    doc_indices = np.repeat(np.arange(len(batch)), counts)
    ordinals = expand_ranges(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[doc_indices] - ordinals * max_tokens, max_tokens)
    buffers = [
        None,
        pa.py_buffer((4 * lengths_to_offsets(lengths)).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    packed_ids = pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
    columns = [
        batch["doc_id"].take(doc_indices),
        ordinals.astype(np.int32),
        ordinals * max_tokens,
        lengths,
        packed_ids,
    ]
    return pa.record_batch(columns, _PIECE_COLUMNS)


def _iter_pools(
    batches: Iterable[pa.RecordBatch], pool_tokens: int
) -> Iterator[pa.Table]:
    buffer, estimated_tokens = [], 0
    for batch in batches:
        buffer.append(batch)
        estimated_tokens += max(batch.nbytes // 4, len(batch) * _MIN_POOL_SHARE)
        if estimated_tokens >= pool_tokens:
            yield pa.Table.from_batches(buffer)
            buffer, estimated_tokens = [], 0
    if estimated_tokens:
        yield pa.Table.from_batches(buffer)


def _pack_pieces(
    pieces: Iterable[pa.RecordBatch],
    capacity: Capacity,
    pool_tokens: int,
    pass_number: int,
) -> Iterator[pa.RecordBatch]:
    next_id = (
        pass_number << _PASS_SHIFT | TaskContext.get().partitionId() << _TASK_SHIFT
    )
    for pool in _iter_pools(pieces, pool_tokens):
        lengths = pool["length"].to_numpy()
        assignments, fill = vector_best_fit(lengths, capacity)
        order = np.argsort(assignments, kind="stable")
        prefix_sums = lengths_to_offsets(lengths[order])
        offsets = np.empty_like(lengths)
        offsets[order] = (
            prefix_sums[:-1]
            - prefix_sums[run_offsets(assignments[order])][assignments[order]]
        )
        placements = {
            "sequence_id": assignments + next_id,
            "offset": offsets,
            "loose": fill[assignments] < _MIN_FILL_RATIO,
        }
        yield from pa.table(
            {**dict(zip(pool.column_names, pool.columns, strict=True)), **placements}
        ).to_batches()
        next_id += len(fill)


def _checkpoint_placements(placements: DataFrame) -> DataFrame:
    """Checkpoint a packing pass to shared storage so that later retries cannot change its sequence assignments."""
    path = new_scratch_path(placements.sparkSession, "sequences")
    placements.write.option("parquet.block.size", 32 << 20).parquet(path)
    return placements.sparkSession.read.schema(_PLACEMENT_SCHEMA).parquet(path)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize and pack documents into one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one token. Only documents
    longer than a sequence are split, into full-length pieces and a remainder. ``ids`` is little-endian uint32.
    Duplicate rows and null ids are packed like any others. ``tokenizer_file`` is read on the driver, and
    ``pool_tokens`` is the approximate number of tokens a task buffers at a time.
    """
    encoder = broadcast_model(
        docs.sparkSession, TextEncoder(Path(tokenizer_file).read_text("utf-8"))
    )
    pack = partial(_pack_pieces, capacity=capacity, pool_tokens=pool_tokens)

    def tokenize_and_pack(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tokenize = partial(
            _tokenize_into_pieces,
            encoder=encoder.value,
            end_id=end_id,
            max_tokens=capacity.tokens,
        )
        return pack(map(tokenize, split_batches(batches, _SLICE_BYTES)), pass_number=0)

    packed = _checkpoint_placements(
        docs.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
            tokenize_and_pack, _PLACEMENT_SCHEMA
        )
    )
    finalized, previous_count = [], math.inf
    for pass_number in range(1, _MAX_PASSES):
        underfilled = packed.filter("loose")
        count, tokens = underfilled.agg(
            count_if(col("offset") == 0), coalesce(F.sum("length"), lit(0))
        ).first()
        if count <= math.ceil(tokens / capacity.tokens) or 2 * count > previous_count:
            break
        finalized.append(packed.filter(~col("loose")))
        repartitioned = underfilled.repartition(
            math.ceil(tokens / pool_tokens), "sequence_id"
        )
        pieces = repartitioned.sortWithinPartitions("sequence_id", "offset").select(
            *_PIECE_COLUMNS
        )
        packed = _checkpoint_placements(
            pieces.mapInArrow(partial(pack, pass_number=pass_number), _PLACEMENT_SCHEMA)
        )
        previous_count = count
    return reduce(DataFrame.union, [*finalized, packed]).drop("loose")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per training sequence: ``sequence_id, ids, doc_ids`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("parts"))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": col("parts.doc_id"),
        "offsets": col("parts.offset"),
    }
    return sequences.withColumns(columns).drop("parts")
