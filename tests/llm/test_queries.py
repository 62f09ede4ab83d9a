"""Tests for the corpus queries on sample tables, validated against SQL, pure Python or held-out labels."""

import base64
import hashlib
import zlib

import pandas as pd
import pytest

from navlake.llm import queries, queries_sql
from tests.comparing import assert_matches_sql


def sample(sample_dir, name):
    return pd.read_parquet(f"{sample_dir}/{name}.parquet")


def assign_folds(doc_ids, n_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % n_folds)


@pytest.mark.parametrize(
    "name", ["near_duplicate_components", "quality_ledger", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    assert assert_matches_sql(
        getattr(queries, name)(spark, sample_dir),
        getattr(queries_sql, name.upper()),
        sample_dir,
    )


def test_language_id_has_high_held_out_accuracy_and_low_rejection_rate(
    spark, sample_dir
):
    result = (
        queries.document_languages(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir, "documents"))
    )
    assert result.held_out.equals(assign_folds(result.doc_id, 4) == 2)
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.99
    assert result.rejected.mean() < 0.01


@pytest.mark.parametrize(
    "query, label",
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_classifier_has_high_held_out_recall_for_both_classes(
    spark, large_sample_dir, query, label
):
    result = query(spark, large_sample_dir).toPandas()
    assert (
        result.held_out.equals(assign_folds(result.doc_id, 5) == 0)
        and result.score.between(0, 1).all()
    )
    held_out = result[result.held_out].merge(sample(large_sample_dir, "labels"))
    assert (held_out.predicted == held_out[label]).groupby(
        held_out[label]
    ).mean().min() > 0.9


def test_detects_licenses_only_in_documents_with_a_notice(spark, sample_dir):
    result = (
        queries.document_licenses(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir, "documents"))
    )
    assert result.license_id.notna().equals(
        result.text.str.contains("(?i)licen|all rights reserved")
    )
    assert result.license_id.nunique() > 3


def test_flags_only_documents_containing_a_benchmark_item(spark, sample_dir):
    result = (
        queries.benchmark_leaks(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir, "documents"))
    )
    items = sample(sample_dir, "benchmark").text.str.casefold()
    assert result.contaminated.equals(
        result.text.map(lambda text: any(item in text.casefold() for item in items))
    )
    assert result.contaminated.any()


def test_ablation_retained_count_matches_ledger(spark, sample_dir):
    ablations = (
        queries.quality_rule_ablations(spark, sample_dir)
        .where("policy_version = 2")
        .collect()
    )
    assert {row.kept_documents for row in ablations} == {
        queries.quality_ledger(spark, sample_dir).where("kept").count()
    }


def test_archived_pages_round_trip(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page in sample(sample_dir, "pages").sort_values("page_id").itertuples():
        payload = page.html.encode()
        original_id = first_id_by_html.setdefault(page.html, page.page_id)
        record = (
            ("response", None)
            if original_id == page.page_id
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page.page_id, len(payload), digest, *record))
    assert (
        sorted(
            tuple(row)[:5]
            for row in queries.archived_pages(spark, sample_dir).collect()
        )
        == expected
    )
