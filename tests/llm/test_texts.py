"""Tests for the array helpers against pure Python references."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from navlake.llm.arrays import HashFilter, mix_hash, rebatch_by_group, window_hashes
from navlake.llm.segments import maximal_segments
from navlake.llm.texts import CharacterFolder, Words, slice_by_bytes
from tests.llm.corpus import split

TEXT_FRAGMENTS = [
    "a",
    "b",
    "é",
    "\U0001f600",
    "\x00",
    "abcdefgh",
    "x" * 47,
    " ",
    "\n",
    "\t",
    " ",
    "\x1c",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_words_split_on_ascii_whitespace_and_hash_without_collisions(texts):
    words = Words(pa.array(["before", *texts])[1:])
    expected = [word for text in texts for word in split(text)]
    assert [span.decode() for span in words.spans(words.starts, words.ends)] == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 20))
def test_window_hashes_match_only_for_equal_windows(symbols, width):
    windows = [
        tuple(symbols[start : start + width])
        for start in range(len(symbols) - width + 1)
    ]
    hashes = window_hashes(mix_hash(np.array(symbols) + 1), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_normalized_words_ignore_case_and_punctuation_and_preserve_offsets():
    texts = ["«Große» ÉTÉ—2 fin", "grosse été 2 FIN"]
    words = CharacterFolder().words(pa.array(texts))
    assert words.hashes()[:4].tolist() == words.hashes()[4:].tolist()
    assert texts[0][slice(*words.character_span(0, 1, 3))] == "ÉTÉ—2"
    assert texts[1][slice(*words.character_span(1, 7, 8))] == "FIN"


def test_text_exceeding_byte_limit_gets_own_slice():
    assert list(slice_by_bytes(pa.array(["ab", "c", "long text", "", "d"]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]


def test_groups_are_never_split_across_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [], [1, 2], [2], [2, 3, 4])
    ]
    assert [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ] == [[1, 1, 1], [2, 2, 2, 3], [4]]


def test_hash_filter_has_no_false_negatives_and_few_false_positives():
    hashes = mix_hash(np.arange(200_000))
    hits = HashFilter(hashes[:100_000]).may_hold(hashes)
    assert hits[:100_000].all() and hits[100_000:].mean() < 1 / 30


def maximal_scoring_segments(scores, start, stop):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [
        (sum(scores[a : b + 1]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a, stop)
    ]
    total, _, first, last = max(spans, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    return [
        *maximal_scoring_segments(scores, start, first),
        (first, last, total),
        *maximal_scoring_segments(scores, last + 1, stop),
    ]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 3, 4, 7]), max_size=30))
@settings(max_examples=300, deadline=None)
def test_linear_scan_finds_maximal_segments(scores):
    positions = [position for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(
        positions, [scores[p] for p in positions], -2
    ) == maximal_scoring_segments(scores, 0, len(scores))
