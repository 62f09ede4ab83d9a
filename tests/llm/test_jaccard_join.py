"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from navlake.llm import jaccard_join
from navlake.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
    similar_pairs,
)
from tests.llm.corpus import (
    row_counts,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    split,
    with_clashing_columns,
    words,
)


def shingles(text, width):
    tokens = [word.encode().lower() for word in split(text)]
    return frozenset(
        tuple(tokens[n : n + width])
        for n in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def meets_jaccard_threshold(left, right, threshold):
    return bool(left) and len(left & right) >= Fraction(str(threshold)) * len(
        left | right
    )


def brute_force_clusters(rows, settings):
    shingle_sets = [shingles(text, settings.shingle_words) for _, text in rows]
    clusters = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if clusters[a] != clusters[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], settings.threshold
        ):
            clusters = [
                clusters[a] if cluster == clusters[b] else cluster
                for cluster in clusters
            ]
    id_cluster_pairs = sorted(
        (
            (doc_id, cluster)
            for (doc_id, _), cluster in zip(rows, clusters)
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_cluster = {cluster: doc_id for doc_id, cluster in id_cluster_pairs}
    return Counter(
        (doc_id, len(shingle_set), min_id_by_cluster.get(cluster))
        for (doc_id, _), shingle_set, cluster in zip(rows, shingle_sets, clusters)
    )


def generate_near_duplicate_rows():
    """Generate many near-threshold copies, a long transitive chain, pairs, and unrelated texts sharing a passage."""
    base_words = words("crowd", 130)
    chain_words = words("chain", 400)
    shared_words = words("common", 40)
    texts = [apply_random_edits(base_words, n % 5, n) for n in range(120)] + [
        chain_words[n : n + 100] for n in range(0, 300, 6)
    ]
    texts += [
        apply_random_edits(words(n // 2, 30 + n // 2 * 4), n % 2 * (n % 3), n)
        for n in range(60)
    ]
    texts += [shared_words + words(f"tail {n}", n) for n in range(40)]
    return [(index * 7919 % 1000, " ".join(text)) for index, text in enumerate(texts)]


@pytest.mark.parametrize(
    "settings", [JoinSettings(4, 0.85, block_sets=8), JoinSettings(2, 0.5, fragments=3)]
)
def test_components_match_brute_force(spark, settings):
    result_df = jaccard_components(
        documents(spark, generate_near_duplicate_rows()), settings
    )
    assert row_counts(
        result_df, "doc_id n_shingles component_id"
    ) == brute_force_clusters(generate_near_duplicate_rows(), settings)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    rows = generate_near_duplicate_rows()
    settings = JoinSettings(4, 0.85, block_sets=16)
    min_id_by_set = {
        shingles(text, 4): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    pairs = [
        (a, b)
        for a in min_id_by_set
        for b in min_id_by_set
        if min_id_by_set[a] < min_id_by_set[b] and meets_jaccard_threshold(a, b, 0.85)
    ]
    edges_df, membership_df = similar_pairs(documents(spark, rows), settings)
    expected = Counter(
        (min_id_by_set[a], min_id_by_set[b], len(a & b), len(a | b)) for a, b in pairs
    )
    assert row_counts(edges_df, "left_id right_id n_shared n_union") == expected
    assert row_counts(membership_df, "doc_id representative_id") == Counter(
        (doc_id, min_id_by_set[shingles(text, 4)]) for doc_id, text in rows
    )


def test_handles_edge_case_rows_and_pairs_at_exact_threshold(spark):
    base_words = words("base", 23)
    other_words = words("other", 103)
    rows = edge_case_rows() + [
        (10, " ".join(base_words)),
        (11, "\n".join(base_words[:20])),
        (12, " ".join(other_words)),
    ]
    rows += [
        (13, " ".join(other_words[:87])),
        (14, "One Two"),
        (15, "one\ttwo"),
        (16, "É"),
        (17, "é"),
        (18, ""),
    ]
    rows += [(19, edge_case_rows()[-1][1] + " and a few more words")]
    docs_df = with_clashing_columns(
        documents(spark, rows), "n_shingles", "set_id", "fingerprint"
    )
    actual = row_counts(
        jaccard_components(docs_df, JoinSettings(4, 0.85)),
        "doc_id n_shingles component_id",
    )
    assert actual == brute_force_clusters(rows, JoinSettings(4, 0.85))
    assert {
        (11, 17, 10),
        (13, 84, 13),
        (15, 1, 14),
        (17, 1, 17),
        (18, 0, 18),
        (None, 67, 6),
    } <= set(actual)


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, monkeypatch):
    tile_counts = []
    original_summed_tiles = jaccard_join._JoinContext._summed_tiles

    def record_tile_count(self, members, tiles):
        tile_counts.append(tiles.count())
        return original_summed_tiles(self, members, tiles)

    monkeypatch.setattr(jaccard_join._JoinContext, "_summed_tiles", record_tile_count)
    docs_df = documents(
        spark,
        [
            (n, " ".join(apply_random_edits(words("crowd", 200), 1, n)))
            for n in range(800)
        ],
    )
    assert row_counts(
        jaccard_components(docs_df, JoinSettings(block_sets=8)), "component_id"
    ) == {(0,): 800}
    assert sum(tile_counts) < 2 * 800 / 8


@pytest.mark.parametrize("broadcasting", [True, False])
def test_deduplication_keeps_one_row_per_component(
    spark, monkeypatch, set_option, broadcasting
):
    if not broadcasting:
        set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
        monkeypatch.setattr("navlake.llm.frames.LARGEST_BROADCAST_BYTES", 0)
        monkeypatch.setattr("navlake.operators.skew.LARGEST_BROADCAST", 0)
    text = generate_text("kept", 100)
    rows = [
        (5, text + " end"),
        (3, text),
        (3, text),
        (None, text),
        (3, "other"),
        (8, None),
        (9, ""),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "stays")
    )
    expected = [(3, text), (3, "other"), (8, None), (9, ""), (9, "")]
    assert row_counts(deduplicated_df, "doc_id text row_key") == Counter(
        (*row, "clash") for row in expected
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert jaccard_components(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        JoinSettings(threshold=0)
