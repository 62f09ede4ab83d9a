"""Tests for the pipeline stages on synthetic documents with duplicates, repeated passages and benchmark leaks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from navlake.llm.queries import read_table, tokenizer_file
from tests.llm.corpus import (
    row_counts,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.llm.test_language import cross_validation_scores

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
CLEAN_TEXTS = {n: generate_text(n, 150) for n in range(100, 160)}
ITEM = generate_text("item", 20)
OWN_WORDS = generate_text("own", 100)
DIRTY_TEXTS = {
    200: "совсем другой язык " * 20,
    201: CLEAN_TEXTS[100],
    202: CLEAN_TEXTS[101] + " kaki",
    203: f"{OWN_WORDS}\n{generate_text(102, 60)}",
    204: generate_text(103, 70),
    205: f"{generate_text('host', 80)} {ITEM}",
}


def write_corpus(data_dir, rows):
    """Write the documents and benchmark tables.

    Texts outside the corpus language are left unlabeled so the model does not learn them as that language.
    """
    labeled_rows = [
        (n, text, None if n in (200, 4, -7) else "ka", None, len(text or ""))
        for n, text in rows
    ]
    records = [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in labeled_rows]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, (CLEAN_TEXTS | DIRTY_TEXTS).items())
    docs = with_clashing_columns(
        read_table(spark, data_dir, "documents"),
        "rejected",
        "kept_text",
        "contaminated",
    )
    expected, expected_dtypes = CLEAN_TEXTS | DIRTY_TEXTS, docs.dtypes
    changes = [({200}, {}), ({201, 202}, {}), ({204}, {203: OWN_WORDS}), ({205}, {})]
    for (name, stage), (dropped_ids, trimmed_texts) in zip(
        corpus_pipeline.STAGES, changes
    ):
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        expected = {
            n: text for n, text in expected.items() if n not in dropped_ids
        } | trimmed_texts
        assert docs.dtypes == expected_dtypes
        assert row_counts(docs, "doc_id text n_chars score") == {
            (n, t, len(t), "clash"): 1 for n, t in expected.items()
        }


def test_language_stage_is_calibrated_on_all_documents(spark, tmp_path, monkeypatch):
    models = []
    original_identify = corpus_pipeline.identify_language

    def capture_model(docs, model):
        models.append(model)
        return original_identify(docs, model)

    monkeypatch.setattr(corpus_pipeline, "identify_language", capture_model)
    data_dir = write_corpus(tmp_path, CLEAN_TEXTS.items())
    docs = read_table(spark, data_dir, "documents")
    assert corpus_pipeline.keep_identified_languages(
        spark, docs, data_dir
    ).count() == len(CLEAN_TEXTS)
    _, _, bits = cross_validation_scores(docs)
    np.testing.assert_allclose(models[0].typical, np.median(bits))


def test_pipeline_packs_only_retained_texts(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, [*(CLEAN_TEXTS | DIRTY_TEXTS).items(), (100, CLEAN_TEXTS[100])]
        ),
    )
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = [
        (n, [*tokenizer.encode(text).ids, 1])
        for n, text in (CLEAN_TEXTS | {203: OWN_WORDS}).items()
    ]
    assert (
        sorted(
            (row.doc_id, np.frombuffer(row.ids, "<u4").tolist())
            for row in packed_df.collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "name, dropped",
    [
        ("language_id", [1, 2, 3, 4, 5, None, -7]),
        ("jaccard_join", [6, None]),
        ("substring_dedup", []),
        ("decontamination", []),
    ],
)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, dropped):
    data_dir = write_corpus(tmp_path, edge_case_rows())
    output_rows = dict(corpus_pipeline.STAGES)[name](
        spark, read_table(spark, data_dir, "documents"), data_dir
    ).collect()
    assert Counter(row.doc_id for row in output_rows) == Counter(
        n for n, _ in edge_case_rows()
    ) - Counter(dropped)
    assert {(row.doc_id, row.text) for row in output_rows} <= set(edge_case_rows())


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
