"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter

import numpy as np
import pytest

from navlake.llm.substring_dedup import SuffixTree, find_repeats, remove_repeats
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_rows,
    split,
    with_clashing_columns,
    words,
)


def brute_force_dedup(rows, width):
    def get_windows(text):
        tokens = split(text)
        return [
            (start, " ".join(tokens[start : start + width]))
            for start in range(len(tokens) - width + 1)
        ]

    rows_with_id = sorted(
        ((doc_id, text or "") for doc_id, text in rows if doc_id is not None),
        reverse=True,
    )
    min_id_by_window = {
        window: doc_id
        for doc_id, text in rows_with_id
        for _, window in get_windows(text)
    }
    for doc_id, text in rows:
        duplicate_starts = [
            start
            for start, window in get_windows(text)
            if doc_id is not None and min_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        retained_words = tuple(
            word
            for position, word in enumerate(split(text))
            if position not in removed_positions
        )
        yield doc_id, len(split(text)), len(removed_positions), retained_words


def assert_matches_brute_force(docs, rows, width, **options):
    output_rows = remove_repeats(docs, width, **options).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split(row.kept_text)))
        for row in output_rows
    )
    assert actual == Counter(brute_force_dedup(rows, width))
    assert any(0 < row.n_removed < row.n_words for row in output_rows)


def generate_shared_passage_rows():
    rng = random.Random(1)
    passage = words("passage", 140)
    excerpts = [passage[rng.randrange(45) : rng.randrange(80, 141)] for _ in range(60)]
    texts = [
        words(n, n % 9) + excerpt + words(-n, 40) for n, excerpt in enumerate(excerpts)
    ]
    texts += [apply_random_edits(words("copied", 400), n, n) for n in range(12)] + [
        ["echo"] * n for n in (49, 70, 50, 300)
    ]
    return [(index * 37 % 101, " ".join(text)) for index, text in enumerate(texts)]


@pytest.mark.parametrize("max_leaves", [20_000, 2])
def test_removes_repeated_passages_regardless_of_group_size(spark, max_leaves):
    assert_matches_brute_force(
        documents(spark, generate_shared_passage_rows()),
        generate_shared_passage_rows(),
        50,
        max_leaves=max_leaves,
    )


@pytest.mark.parametrize("width", [1, 4, 13])
def test_handles_small_vocabulary(spark, width, monkeypatch):
    monkeypatch.setattr("navlake.llm.frames.LARGEST_BROADCAST_BYTES", 0)
    rng = random.Random(width)
    rows = [
        (
            n,
            " ".join(
                rng.choices(["a", "b", f"own{n}"], [9, 9, 1], k=rng.randrange(60))
            ),
        )
        for n in range(80)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, width, max_leaves=25)


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows() + [
        (2**62 + 1, "new start " + " ".join(split(edge_case_rows()[-1][1])[-5000:])),
        (7, edge_case_rows()[5][1]),
    ]
    assert_matches_brute_force(
        with_clashing_columns(
            documents(spark, rows), "kept_text", "suffixes", "prefixes"
        ),
        rows,
        50,
    )
    assert remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("max_leaves", [20_000, 8])
def test_match_count_scales_linearly_with_duplicate_rows(spark, max_leaves):
    passage = " ".join(words("passage", 50))
    n_copies = 100
    rows = [(1, passage)] + [(2, f"{passage} own")] * n_copies
    assert find_repeats(documents(spark, rows), 50, max_leaves).count() == n_copies
    assert_matches_brute_force(documents(spark, rows), rows, 50, max_leaves=max_leaves)


def test_preserves_whitespace_and_merges_removed_spans(spark):
    texts = [
        "a b c d",
        " x\ty\n\na  b c d\nz \n",
        "é\na b c \n",
        " b c d ",
        "a b c q a b c b c d",
    ]
    output_rows = remove_repeats(documents(spark, enumerate(texts, 1)), 3).collect()
    assert {row.doc_id: (row.kept_text, row.removed_spans) for row in output_rows} == {
        1: ("a b c d", []),
        2: (" x\ty\n\nz \n", [(2, 6)]),
        3: ("é", [(1, 4)]),
        4: ("", [(0, 3)]),
        5: ("q", [(0, 3), (4, 10)]),
    }


def test_lowest_common_ancestor_depth_equals_common_prefix_length():
    nodes = SuffixTree(
        np.array([[7, 1, 2], [9, 1, 2], [7, 1, 3], [7, 1, 2]], np.uint64)
    ).nodes(np.arange(4))
    assert [(nodes[0] == nodes[other]).sum() - 1 for other in (1, 2, 3)] == [0, 2, 3]
