"""Detect license texts and notices using the Dice coefficient over word bigrams.

A license is usually a small part of a document, so templates are compared with passages: spans in which a template's
bigrams are dense enough to raise the coefficient. Reaching a Dice coefficient of ``t`` against a template of ``n``
bigrams requires between ``n t / (2 - t)`` and ``n (2 - t) / t`` bigrams. This size filter is applied twice: to skip
templates that share too few bigrams with the document, and to skip passages whose size is out of bounds.

A short notice can reach the threshold on its prefix alone, so the passage must also contain the license's keywords.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from navlake.llm.arrays import (
    HashFilter,
    find_sorted,
    expand_ranges,
    run_offsets,
    window_hashes,
)
from navlake.llm.frames import annotate, broadcast_model
from navlake.llm.license_templates import TEMPLATES, Template
from navlake.llm.segments import maximal_segments
from navlake.llm.texts import CharacterFolder

# Prevents floating-point rounding from rejecting a size that is exactly at its bound.
_TOLERANCE = 1e-9
# Templates with at most this many bigrams are treated as short notices.
_MAX_SHORT_NOTICE_LENGTH = 12


class _Match(NamedTuple):
    template: Template
    dice: float
    shared: int
    first: int
    stop: int
    missing_marks: int


@dataclass(frozen=True)
class _HashedTemplate:
    """A template with its bigram counts (``uses``), distinct bigram hashes and keyword hashes (``marks``)."""

    template: Template
    uses: Counter[int]
    bigrams: np.ndarray
    marks: frozenset[int]

    @staticmethod
    def of(template: Template, normalizer: CharacterFolder) -> _HashedTemplate:
        words, keywords = (
            normalizer.words(pa.array([text]))
            for text in (template.text, template.marks)
        )
        if len(words.starts) < 2 or not len(keywords.starts):
            raise ValueError(
                f"A template of {template.license_id} needs two words and a mark."
            )
        bigrams = window_hashes(words.hashes(), 2)
        return _HashedTemplate(
            template,
            Counter(bigrams.tolist()),
            np.unique(bigrams),
            frozenset(keywords.hashes().tolist()),
        )


class _Scanner:
    """Matches texts against templates, using a sorted inverted index of bigrams to select candidate templates."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        normalizer = CharacterFolder()
        self._threshold = threshold
        self._least_share = threshold / (2 - threshold) - _TOLERANCE
        self._patterns = [
            _HashedTemplate.of(template, normalizer) for template in templates
        ]
        self._sizes = np.array(
            [len(pattern.bigrams) for pattern in self._patterns], int
        )
        bigrams = np.concatenate(
            [np.empty(0, np.uint64), *(pattern.bigrams for pattern in self._patterns)]
        )
        order = np.argsort(bigrams)
        self._vocabulary, self._owners = (
            bigrams[order],
            np.repeat(np.arange(len(self._sizes)), self._sizes)[order],
        )
        self._filter = HashFilter(bigrams)

    def scan(self, normalizer: CharacterFolder, texts: pa.Array) -> dict:
        words = normalizer.words(texts)
        hashes = words.hashes()
        licenses = [[] for _ in range(len(texts))]
        bigrams = window_hashes(hashes, 2)
        candidates = np.flatnonzero(self._filter.may_hold(bigrams))
        hits = candidates[find_sorted(self._vocabulary, bigrams[candidates]) >= 0]
        hits = hits[find_sorted(words.offsets, hits + 1) < 0]
        text_indices = np.searchsorted(words.offsets, hits, "right") - 1
        for low, high in pairwise(run_offsets(text_indices).tolist()):
            text_index = text_indices[low]
            offset, end = words.offsets[text_index : text_index + 2]
            for template, dice, _, start, stop, _ in self._best_matches(
                hashes[offset:end], hits[low:high] - offset
            ):
                span = words.character_span(text_index, offset + start, offset + stop)
                licenses[text_index].append(
                    (template.license_id, template.category, dice, *span)
                )
        return {"licenses": licenses}

    def _best_matches(
        self, word_hashes: np.ndarray, positions: np.ndarray
    ) -> Iterator[_Match]:
        """Yield one text's non-overlapping matches, best first, given the ``positions`` of in-vocabulary bigrams."""
        bigrams = window_hashes(word_hashes, 2)
        distinct = np.unique(bigrams[positions])
        starts, stops = (
            np.searchsorted(self._vocabulary, distinct, side)
            for side in ("left", "right")
        )
        overlaps = np.bincount(
            self._owners[expand_ranges(starts, stops - starts)],
            minlength=len(self._sizes),
        )
        candidates = (
            self._patterns[index]
            for index in np.flatnonzero(overlaps >= self._least_share * self._sizes)
        )
        matches = [
            match
            for pattern in candidates
            for match in self._matches(pattern, word_hashes, bigrams, positions)
        ]
        matches.sort(
            key=lambda m: (
                -m.dice * m.shared,
                m.missing_marks,
                m.template.license_id,
                m.first,
            )
        )
        covered = np.zeros(len(word_hashes), bool)
        for match in matches:
            if not covered[match.first : match.stop].any():
                covered[match.first : match.stop] = True
                yield match

    def _matches(
        self,
        pattern: _HashedTemplate,
        word_hashes: np.ndarray,
        bigrams: np.ndarray,
        positions: np.ndarray,
    ) -> Iterator[_Match]:
        """Yield matches for one template. For threshold ``t``, its bigrams score ``2 - t`` and all others ``-t``."""
        size = len(pattern.bigrams)
        hits = positions[find_sorted(pattern.bigrams, bigrams[positions]) >= 0]
        scores = [2 - self._threshold] * len(hits)
        for first, last, _ in maximal_segments(hits.tolist(), scores, -self._threshold):
            segment_hits = hits[slice(*np.searchsorted(hits, [first, last + 1]))]
            for start, end in _split_occurrences(segment_hits, bigrams, pattern.uses):
                passage = np.unique(bigrams[start:end])
                if min(len(passage), size) >= self._least_share * max(
                    len(passage), size
                ):
                    overlap = np.count_nonzero(
                        find_sorted(pattern.bigrams, passage) >= 0
                    )
                    dice = 2 * overlap / (len(passage) + size)
                    n_missing_keywords = len(
                        pattern.marks.difference(word_hashes[start : end + 1].tolist())
                    )
                    if dice >= self._threshold and (
                        size > _MAX_SHORT_NOTICE_LENGTH or not n_missing_keywords
                    ):
                        yield _Match(
                            pattern.template,
                            dice,
                            overlap,
                            start,
                            end + 1,
                            n_missing_keywords,
                        )


def _split_occurrences(
    hits: np.ndarray, bigrams: np.ndarray, bigram_counts: Counter[int]
) -> Iterator[tuple[int, int]]:
    """Split a segment of bigram hits into spans, ending one each time the template's ``bigram_counts`` are reached.

    This separates consecutive notices that share a prefix. When a bigram exceeds its count, its earliest occurrence
    is evicted, so each span starts as late and ends as early as possible without losing coverage.
    """
    positions_by_bigram: dict[int, deque[int]] = defaultdict(deque)
    window: dict[int, None] = {}
    start = end = 0
    for position, bigram in zip(hits.tolist(), bigrams[hits].tolist(), strict=True):
        positions_by_bigram[bigram].append(position)
        window[position] = None
        if len(positions_by_bigram[bigram]) > bigram_counts[bigram]:
            del window[positions_by_bigram[bigram].popleft()]
        else:
            start, end = next(iter(window)), position + 1
        if (
            len(positions_by_bigram) == len(bigram_counts)
            and len(window) == bigram_counts.total()
        ):
            yield start, end
            positions_by_bigram.clear()
            window.clear()
    if window:
        yield start, end


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add the detected ``licenses``, best match first, and the best match's ``license_id``, ``category`` and ``dice``.

    Matching ignores case, punctuation and whitespace. ``start`` and ``end`` are zero-based character offsets.
    Overlapping matches are resolved by highest Dice coefficient times shared bigram count, then fewest missing
    keywords, then license id. Texts without a license, including null and empty ones, get an empty list and three
    nulls. No shuffle is required.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    scanner_broadcast = broadcast_model(
        docs.sparkSession, _Scanner(templates, threshold)
    )
    schema = "licenses array<struct<license_id: string, category: string, dice: double, start: bigint, end: bigint>>"
    scanned = annotate(
        docs, lambda: partial(scanner_broadcast.value.scan, CharacterFolder()), schema
    )
    return scanned.withColumns(
        {name: get("licenses", 0)[name] for name in ("license_id", "category", "dice")}
    )
