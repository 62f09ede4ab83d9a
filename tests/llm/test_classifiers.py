"""Test the toxicity and quality classifiers on held-out texts. The "toxic" words and junk text are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from navlake.llm.frames import sample_labelled_documents
from navlake.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from navlake.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.corpus import (
    row_counts,
    documents,
    edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

INSULTS = ["zorblax", "zorblaxes", "zorbling", "quibnit", "vexwump"]


def label_table(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), mark=pa.int32())


def generate_toxic_text(seed):
    rng = random.Random(seed)
    tokens = words(seed, 120)
    for _ in range(4):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS))
    return " ".join(tokens)


def junk(seed):
    variants = [
        "### ".join(words(seed, 90)),
        " | ".join(words(seed, 90)),
        f"{generate_text(seed, 6).upper()}! " * 15,
    ]
    return variants[seed % 3]


@pytest.fixture(scope="module")
def toxicity_model(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 120) if n % 5 else generate_toxic_text(n))
            for n in range(600)
        ]
        + edge_case_rows()[:5],
    )
    labels = [(n, int(n % 5 == 0) ^ (n % 97 == 3)) for n in range(600)]
    return train_toxicity_model(
        docs_df,
        label_table(spark, [*labels, *labels[:9], (None, 1), (11, None)]),
        "mark",
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 90) if n % 4 else junk(n)) for n in range(10, 300)]
        + edge_case_rows()[:5],
    )
    return train_quality_model(
        docs_df, label_table(spark, [(n, int(n % 4 > 0)) for n in range(300)]), "mark"
    )


def test_toxicity_model_flags_only_toxic_held_out_texts(spark, toxicity_model):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n, 120) if n % 2 else generate_toxic_text(n))
            for n in range(1000, 1200)
        ],
    )
    for row in score_toxicity(docs_df, toxicity_model).collect():
        assert (row.score >= 0.5) == bool(row.passages) == (row.doc_id % 2 == 0)


def test_locates_all_toxic_passages_in_long_text(spark, toxicity_model):
    passages = ["Quibnit, kaki vexwump zorblax", "VEXWUMP zorblaxian quibnit"]
    text = f"{generate_text(1, 9000, 'él')} {passages[0]} {generate_text(2, 9000)} {passages[1]}"
    result = score_toxicity(documents(spark, [(1, text)]), toxicity_model).first()
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert result.score > 0.9


def test_passage_p_value_increases_with_text_length(spark, toxicity_model):
    docs_df = documents(spark, [(n, f"quibnit {'filler ' * n}") for n in (99, 9999)])
    short_doc_passage, long_doc_passage = (
        row.passages[0]
        for row in score_toxicity(docs_df, toxicity_model, 1)
        .orderBy("doc_id")
        .collect()
    )
    assert short_doc_passage.log_odds == pytest.approx(long_doc_passage.log_odds)
    assert 1 - long_doc_passage.p_value == pytest.approx(
        (1 - short_doc_passage.p_value) ** 100
    )


def test_quality_model_separates_held_out_junk_from_prose(spark, quality_model):
    docs_df = documents(
        spark,
        [(n, generate_text(n, 90) if n % 2 else junk(n)) for n in range(1000, 1100)],
    )
    assert all(
        (row.score >= 0.5) == (row.doc_id % 2)
        for row in score_quality(docs_df, quality_model).collect()
    )


def test_blocked_knn_search_matches_brute_force():
    rng = np.random.default_rng(0)
    vectors, queries = (
        rng.normal(size=(num_rows, 8)).astype(np.float32) for num_rows in (4100, 30)
    )
    _, neighbour_ids = QualityModel(np.eye(8), vectors, np.arange(4100)).nearest(
        queries, 7
    )
    assert (
        np.sort(neighbour_ids) == np.sort(np.argsort(queries @ vectors.T)[:, -7:])
    ).all()


def test_votes_are_weighted_by_similarity(spark, quality_model):
    text = f"{generate_text(1, 60)} {junk(3)[:250]}"
    weights = (
        np.clip(quality_model.vectors @ quality_model.embed(pa.array([text]))[0], 0, 1)
        ** 4
    )
    result = score_quality(
        documents(spark, [(1, text)]), quality_model, neighbours=1000
    ).first()
    assert result.score == pytest.approx(
        np.average(quality_model.labels, weights=weights), abs=1e-5
    )


@pytest.mark.parametrize(
    "score, model",
    [(score_toxicity, "toxicity_model"), (score_quality, "quality_model")],
)
def test_handles_edge_case_rows(spark, request, score, model):
    model = request.getfixturevalue(model)
    results = score(
        with_clashing_columns(documents(spark, edge_case_rows()), "passages"), model
    ).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(
        edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 if (row.text or "").strip() else row.score == 0
        for row in results
    )
    assert score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(4, 0), (6, 0)], [(1, 1)]])
def test_training_without_both_classes(spark, labels):
    docs_df, labels = with_clashing_columns(
        documents(spark, edge_case_rows()[:-1]), "cell"
    ), label_table(spark, labels)
    assert all(
        row.score < 0.5
        for row in score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels, "mark")
        ).collect()
    )
    assert all(
        row.score == 0
        for row in score_quality(
            docs_df, train_quality_model(docs_df, labels, "mark")
        ).collect()
    )


def test_training_sample_is_bounded_and_deduplicated_by_id_and_text(spark):
    docs_df = documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "c"), (4, "d"), (None, "e")]
    )
    labels_df = label_table(
        spark, [(1, 0), (1, 0), (2, 0), (3, 1), (4, None), (None, 1)]
    )
    assert row_counts(
        sample_labelled_documents(docs_df, labels_df, "mark", 9), "text label"
    ) == {("a", 0): 1, ("c", 1): 1}
    assert sample_labelled_documents(docs_df, labels_df, "mark", 1).count() == 1
