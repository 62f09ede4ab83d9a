"""NumPy and Arrow steps that the operators' tasks share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Scramble whole numbers one-to-one into evenly spread unsigned 64-bit hashes."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def window_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of every ``width`` consecutive hashed symbols, in about log(width) passes."""
    if width == 1:
        return symbols
    if len(symbols) < width:
        return symbols[:0]
    if width % 2:
        return window_hashes(symbols[:-1], width - 1) * GOLDEN + symbols[width - 1 :]
    half = width // 2
    halves = window_hashes(symbols, half)
    return halves[:-half] * np.uint64(pow(int(GOLDEN), half, 1 << 64)) + halves[half:]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that have these ``starts`` and ``lengths``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs in which none of the ``keys`` changes."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def run_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """The sum of each run of ``values``, which the runs cover. An empty run gives 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    filled = offsets[1:] > offsets[:-1]
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return sums


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values`` in order of appearance, and each value's place among them. Nothing is sorted."""
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def representative_indices(codes: np.ndarray, distinct: int) -> np.ndarray:
    """For each of the ``distinct`` codes, one position at which it occurs."""
    positions = np.empty(distinct, np.intp)
    positions[codes] = np.arange(len(codes))
    return positions


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each ``wanted`` value among the sorted ``keys``, or -1."""
    if not len(keys):
        return np.full(len(wanted), -1)
    places = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[places] == wanted, places, -1)


class HashFilter:
    """A one-hash Bloom filter. It never misses a member, and passes at most one other hash in 32."""

    def __init__(self, members: np.ndarray) -> None:
        bits = max(16, (32 * len(members)).bit_length())
        self._shift = np.uint64(64 - bits)
        self._slots = np.zeros(1 << bits, bool)
        self._slots[members >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._slots[(hashes >> self._shift).view(np.int64)]


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Runs of ``values`` as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of an Arrow column of lists of numbers."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """The offsets of the groups in a batch that is sorted by the numeric columns ``keys``."""
    return run_offsets(*(batch[key].to_numpy() for key in keys))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no group is divided between two of them."""
    unfinished: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_group = group_offsets(rows, keys)[-2]
        if last_group:
            yield rows.slice(0, last_group)
        unfinished = [rows.slice(last_group)]
    yield from unfinished
