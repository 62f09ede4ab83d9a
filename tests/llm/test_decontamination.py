"""Test decontamination against a reference edit distance, using edited copies of synthetic benchmark items."""

from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from navlake.llm.arrays import mix_hash
from navlake.llm.decontamination import (
    CgkHasher,
    LeakSettings,
    edit_distances,
    flag_contaminated,
)
from tests.llm.corpus import (
    row_counts,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
    words,
)


def benchmark(spark, rows):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def reference_edit_distances(pattern, text, anywhere):
    column = list(range(len(pattern) + 1))
    distances = []
    for symbol in text:
        next_column = [0 if anywhere else column[0] + 1]
        for i, pattern_symbol in enumerate(pattern):
            next_column.append(
                min(
                    column[i] + (pattern_symbol != symbol),
                    column[i + 1] + 1,
                    next_column[-1] + 1,
                )
            )
        column = next_column
        distances.append(column[-1])
    return distances


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
    st.booleans(),
)
def test_bit_parallel_edit_distances_match_reference(pattern, text, anywhere):
    assert edit_distances(pattern, text, anywhere) == reference_edit_distances(
        pattern, text, anywhere
    )


def test_cgk_embedding_maps_single_edit_to_small_hamming_distance():
    symbols = mix_hash(
        np.concatenate((np.arange(1, 61), np.arange(2, 62), np.arange(101, 161)))
    )
    original, shifted, unrelated = (
        CgkHasher(60, 200)
        .embed(symbols, np.array([0, 60, 120]), np.array([59, 118, 179]))
        .T
    )
    assert (
        np.median((original != shifted).mean(axis=1)) < 0.1
        and (original != unrelated).all()
    )


def test_meets_target_recall_on_edited_items_and_reports_exact_distances(spark):
    items = [
        words(f"item {n}", size)
        for n, size in enumerate([6, 10, 14, 15, 20, 25, 33, 45, 59, 64, 150])
    ]
    edit_rates = [0, 0.1, 0.2, 0.2, 0.2, 0.4]
    cases = [
        (n % len(items), edit_rates[n // len(items) % len(edit_rates)])
        for n in range(660)
    ]
    texts = [
        words(n, n % 7)
        + apply_random_edits(items[item_id], int(rate * len(items[item_id])), n)
        + words(-n, n % 5)
        for n, (item_id, rate) in enumerate(cases)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    results = (
        flag_contaminated(docs_df, benchmark(spark, enumerate(map(" ".join, items))))
        .orderBy("doc_id")
        .collect()
    )
    detected = []
    for (item_id, rate), text, row in zip(cases, texts, results, strict=True):
        distance = min(reference_edit_distances(items[item_id], text, anywhere=True))
        if distance <= len(items[item_id]) // 5:
            detected.append(row.contaminated)
            assert row.contaminated or rate
        for leak in row.leaks:
            passage = row.text[leak.start : leak.end].split()
            assert (leak.item_id, leak.edit_distance) == (
                item_id,
                distance,
            ) and distance <= len(items[item_id]) // 5
            assert (
                reference_edit_distances(items[item_id], passage, anywhere=False)[-1]
                == distance
            )
    assert len(detected) >= 550 and np.mean(detected) >= 0.99


def test_detects_all_leaks_with_contiguous_edits(spark):
    items, cases = [
        words(f"item {size}", size) for size in (*range(6, 70), 129, 150)
    ], []
    for item_id, item in enumerate(items):
        # Build deliberately corrupted copies of each synthetic item.
        num_edits, prefix, suffix = (
            len(item) // 5,
            words(item_id, 9, "él"),
            words(item_id, 9, "ör"),
        )
        edit_start = (len(item) - num_edits) // 2
        inserted = [f"added{n}" for n in range(num_edits)]
        variants = {
            "gap": prefix + item[:edit_start] + item[edit_start + num_edits :] + suffix,
            "insertion": prefix
            + item[:edit_start]
            + inserted
            + item[edit_start:]
            + suffix,
            "replacement": prefix
            + item[:edit_start]
            + inserted
            + item[edit_start + num_edits :]
            + suffix,
            "no head": item[num_edits:] + suffix,
            "no tail": prefix + item[:-num_edits],
        }
        cases += [(edit_type, item_id, text) for edit_type, text in variants.items()]
    docs_df = documents(spark, enumerate(" ".join(text) for *_, text in cases))
    results = (
        flag_contaminated(docs_df, benchmark(spark, enumerate(map(" ".join, items))))
        .orderBy("doc_id")
        .collect()
    )
    assert not Counter(
        edit_type
        for (edit_type, *_), row in zip(cases, results, strict=True)
        if not row.contaminated
    )
    for (_, item_id, text), row in zip(cases, results, strict=True):
        distance = min(reference_edit_distances(items[item_id], text, anywhere=True))
        assert min((leak.edit_distance, leak.item_id) for leak in row.leaks) == (
            distance,
            item_id,
        )


@pytest.mark.parametrize("rate", [0, 0.2, 0.3])
def test_overlapping_leaks_match_brute_force(spark, rate):
    rng = np.random.default_rng(0)
    settings = LeakSettings(max_edit_rate=rate)
    items, texts = (
        [rng.choice(words(0, 3), n).tolist() for n in sizes]
        for sizes in (range(6, 22), range(120))
    )
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    flagged_df = flag_contaminated(
        docs_df, benchmark(spark, enumerate(map(" ".join, items))), settings
    )
    result_df = (
        flagged_df.selectExpr("doc_id", "inline(leaks)")
        .groupBy("doc_id", "item_id")
        .min("edit_distance")
    )
    expected = {
        (doc_id, item_id, distance)
        for (doc_id, text), (item_id, item) in product(
            enumerate(texts), enumerate(items)
        )
        if text
        and (distance := min(reference_edit_distances(item, text, anywhere=True)))
        <= settings.max_edits(len(item))
    }
    assert expected and set(map(tuple, result_df.collect())) == expected


def test_detects_short_and_unsegmented_items_and_logs_skipped_items(spark, caplog):
    # These questions and texts are synthetic test data.
    items = [
        "Who wrote Kamino?",
        "Kakimunoshi",
        "one two three four five",
        "小镇的第一座桥，是谁修的？",
        "Yes",
        None,
    ]
    cases = {
        "So who WROTE Kamino, then?": [(0, 0, "who WROTE Kamino")],
        "kakimunoshi": [(1, 0, "kakimunoshi")],
        "𠮷说kakimunoshi很好": [(1, 0, "kakimunoshi")],
        "say one two four five": [(2, 1, "one two four five")],
        "请问小镇的第一座桥，是谁修的呢": [(3, 0, "小镇的第一座桥，是谁修的")],
        "请问小镇的第二座桥是谁修的呢": [(3, 1, "小镇的第二座桥是谁修的")],
        "Yes, who wrote kakimunoshita? 小镇的桥": [],
    }
    results = flag_contaminated(
        documents(spark, enumerate(cases)), benchmark(spark, enumerate(items))
    ).collect()
    assert {
        row.text: [(*leak[:2], row.text[leak.start : leak.end]) for leak in row.leaks]
        for row in results
    } == cases
    ((skipped_count, skipped_ids),) = (
        record.args
        for record in caplog.records
        if record.name == flag_contaminated.__module__
    )
    assert (skipped_count, set(skipped_ids)) == (2, {4, 5})


def test_handles_edge_case_rows_and_items_in_single_and_multiple_passes(spark):
    first_item = generate_text("first", 20, "ör")
    second_item = generate_text("second", 12)
    items_df = benchmark(
        spark,
        [
            (1, first_item),
            (1, first_item),
            (None, second_item),
            (3, None),
            (4, ""),
            (5, "x"),
        ],
    )
    rows = edge_case_rows() + [
        (20, f"{edge_case_rows()[-1][1]} {first_item.upper()}"),
        (6, first_item.replace(" ", "### \n")),
    ]
    rows += [(None, f"{second_item} {first_item} and again {first_item}")] * 2
    expected = Counter((doc_id, 0) for doc_id, _ in edge_case_rows()) + Counter(
        [(20, 1), (6, 1), (None, 3), (None, 3)]
    )
    docs_df = with_clashing_columns(
        documents(spark, rows), "leaks", "contaminated", "item_id"
    )
    for settings in (LeakSettings(), LeakSettings(max_index_bytes=120)):
        result_df = flag_contaminated(docs_df, items_df, settings).selectExpr(
            "doc_id", "size(leaks) AS n"
        )
        assert row_counts(result_df, "doc_id n") == expected


def test_ignores_items_split_across_documents_and_handles_empty_input(spark):
    item = words("item", 30)
    docs_df = documents(spark, [(1, " ".join(item[:15])), (2, " ".join(item[15:]))], 1)
    items = [(1, " ".join(item))]
    for rows in (items, []):
        assert row_counts(
            flag_contaminated(docs_df, benchmark(spark, rows)), "contaminated"
        ) == {(False,): 2}
    assert flag_contaminated(documents(spark, []), benchmark(spark, items)).count() == 0
