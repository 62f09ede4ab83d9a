"""Process Arrow text columns as arrays of bytes, characters and words, without creating a Python object per word."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from navlake.llm.arrays import (
    GOLDEN,
    factorize,
    mix_hash,
    lengths_to_offsets,
    expand_ranges,
    window_hashes,
)

# Regex for word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]"
SPACE = ord(" ")
# Approximate amount of text a task processes at a time. Bounds memory usage and improves CPU cache locality.
SLICE_BYTES = 1 << 19

_MAX_VECTORIZED_SPAN = 48
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` of at most ``max_bytes`` bytes. A text over the limit gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused memory to the OS. Python workers outlive their tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_by_bytes` to its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]
    release_memory()


class Words:
    """The whitespace-delimited words of a batch of non-null texts.

    ``data`` holds the texts' UTF-8 bytes. Each text starts at its ``text_offsets`` entry and is followed by a line feed.
    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` covers the word range ``[offsets[t], offsets[t + 1])``.
    """

    def __init__(self, texts: pa.Array) -> None:
        lines = pc.binary_join_element_wise(
            texts, pa.scalar("", texts.type), pa.scalar("\n", texts.type)
        )
        self.text_offsets = lengths_to_offsets(pc.binary_length(lines).to_numpy())
        size = int(self.text_offsets[-1])
        padded = np.zeros(size + 8, np.uint8)
        padded[:size] = np.frombuffer(lines.buffers()[2] or b"", np.uint8, size)
        self.data = padded[:size]
        self._eight_bytes = np.ndarray(size, "<u8", padded, strides=(1,))

        self.in_word = (self.data != SPACE) & (self.data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span of ``data``. Short spans are hashed in vectorized eight-byte steps."""
        lengths = ends - starts
        first_bytes = (
            self._eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix_hash(first_bytes + lengths.astype(np.uint64) * GOLDEN)
        active_idx = np.flatnonzero((lengths > 8) & (lengths <= _MAX_VECTORIZED_SPAN))
        for offset in range(8, _MAX_VECTORIZED_SPAN, 8):
            remaining = lengths[active_idx] - offset
            next_bytes = (
                self._eight_bytes[starts[active_idx] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active_idx] = mix_hash(hashes[active_idx] ^ next_bytes)
            active_idx = active_idx[remaining > 8]
        is_long = lengths > _MAX_VECTORIZED_SPAN
        hashes[is_long] = [
            xxhash.xxh3_64_intdigest(span)
            for span in self.spans(starts[is_long], ends[is_long])
        ]
        return hashes

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each span of ``data``."""
        data = self.data.tobytes()
        return [
            data[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word sliding window within a text, and the window count per text."""
        counts = np.maximum(self.counts - (width - 1), 0)
        return expand_ranges(self.offsets[:-1], counts), counts

    def repeated(self, hashes: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word window that occurs more than once in the same text."""
        window_starts, counts = self.windows(width)
        salt = np.repeat(mix_hash(np.arange(len(counts))), counts)
        _, codes = factorize(window_hashes(hashes, width)[window_starts] ^ salt)
        window_starts = window_starts[np.bincount(codes)[codes] > 1]
        is_repeated = np.zeros(len(hashes), bool)
        for offset in range(width):
            is_repeated[window_starts + offset] = True
        return is_repeated


class CharacterFolder:
    """Case-folds characters in the given Unicode categories and replaces all others with spaces, preserving length.

    Letters, marks and numbers are kept by default. The lookup table is populated lazily.
    """

    _UNSEEN = np.uint32(0)

    def __init__(self, categories: str = "LMN") -> None:
        self._categories = categories
        self._table = np.zeros(sys.maxunicode + 1, "<u4")

    def characters(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated, case-folded code points of ``texts`` and the offset of each text."""
        strings = texts.to_pylist()
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
        folded = self._table.take(code_points)
        uncached = np.unique(code_points[folded == self._UNSEEN])
        if len(uncached):
            self._table[uncached] = [
                self._fold(chr(code_point)) for code_point in uncached.tolist()
            ]
            folded = self._table.take(code_points)
        return folded, lengths_to_offsets(
            np.fromiter(map(len, strings), np.int64, len(strings))
        )

    def words(self, texts: pa.Array) -> FoldedWords:
        """Case-fold ``texts`` and split the result into words."""
        return FoldedWords(*self.characters(texts))

    def _fold(self, character: str) -> int:
        if unicodedata.category(character)[0] not in self._categories:
            return SPACE
        folded = character.casefold()
        return ord(folded if len(folded) == 1 else character.lower()[0])


class FoldedWords(Words):
    """Words of case-folded texts that can be mapped back to character offsets in the original texts."""

    def __init__(self, code_points: np.ndarray, offsets: np.ndarray) -> None:
        joined = str(code_points.data, "utf-32-le")
        bounds = offsets.tolist()
        super().__init__(
            pa.array(
                [joined[start:end] for start, end in zip(bounds, bounds[1:])],
                pa.string(),
            )
        )
        self._continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        # Sharp s uppercases to "SS", so fold it to "ss". Both take two UTF-8 bytes, so this can be done in place.
        lead_byte, continuation_byte = "ß".encode()
        sharp_s_idx = self._continuations[
            self.data[self._continuations] == continuation_byte
        ]
        sharp_s_idx = sharp_s_idx[self.data[sharp_s_idx - 1] == lead_byte]
        self.data[sharp_s_idx] = self.data[sharp_s_idx - 1] = ord("s")

    def character_span(
        self, text_idx: int, start_word: int, stop_word: int
    ) -> tuple[int, int]:
        """Convert the word range ``[start_word, stop_word)`` to zero-based character offsets in text ``text_idx``."""
        byte_offsets = np.array(
            [
                self.text_offsets[text_idx],
                self.starts[start_word],
                self.ends[stop_word - 1],
            ]
        )
        text_start, start, end = (
            byte_offsets - np.searchsorted(self._continuations, byte_offsets)
        ).tolist()
        return start - text_start, end - text_start
