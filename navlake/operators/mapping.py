"""Map schemes to benchmarks by matching keywords in their names."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, lower, when

from navlake.operators.indices import lookup_benchmarks
from navlake.operators.ordering import dedupe_keep_last

Rules = Sequence[tuple[str, Sequence[str]]]

# (benchmark name, keywords) pairs. The first matching rule wins, so "Nifty 500" maps to NIFTY 50.
KEYWORD_RULES: Rules = (
    ("BSE Sensex", ("sensex",)),
    ("NIFTY Next 50", ("next 50",)),
    ("NIFTY 50", ("nifty 50",)),
    ("NIFTY Midcap 100", ("midcap 100", "mid cap 100")),
    ("NIFTY Smallcap 100", ("smallcap 100", "small cap 100")),
    ("NIFTY 500", ("large & mid", "large and mid")),
    ("NIFTY 50", ("large cap",)),
    ("NIFTY Midcap 100", ("mid cap", "midcap")),
    ("NIFTY Smallcap 100", ("small cap", "smallcap")),
    ("NIFTY 500", ("flexi cap", "multi cap", "multicap")),
    ("NIFTY 500", ("elss", "tax saver", "taxsaver")),
    ("NIFTY 500", ("value", "focused", "contra", "dividend yield")),
)


def scheme_text() -> Column:
    """Return the lowercased scheme name and type, separated by a space."""
    scheme_name, scheme_type = (
        coalesce(column, lit("")) for column in ("scheme_name", "scheme_type")
    )
    return lower(concat(scheme_name, lit(" "), scheme_type))


def classify_benchmark(schemes: DataFrame, rules: Rules = KEYWORD_RULES) -> DataFrame:
    """Add ``benchmark_name`` from the first rule with a substring match in the scheme text, or null if none match."""
    text = col("_text")
    matches = [
        when(reduce(or_, map(text.contains, keywords)), name)
        for name, keywords in rules
    ]
    return (
        schemes.withColumn("_text", scheme_text())
        .withColumn("benchmark_name", coalesce(*matches))
        .drop("_text")
    )


def resolve_benchmark_ids(classified: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add the ``benchmark_id`` registered under each row's benchmark name; null marks a row to skip."""
    return classified.join(lookup_benchmarks(benchmarks), "benchmark_name", "left")


def propose_mappings(resolved: DataFrame) -> DataFrame:
    """One ``scheme_code, benchmark_id`` per code: that of its newest row that has a benchmark."""
    mapped = resolved.filter(col("benchmark_id").isNotNull())
    return dedupe_keep_last(mapped, ["scheme_code"], ["scheme_id"], ["benchmark_id"])


def find_new_mappings(source: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the ``source`` rows whose scheme has no stored mapping yet."""
    return source.join(
        mapping.select("scheme_code").distinct(), "scheme_code", "left_anti"
    )


def mapping_coverage(resolved: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count total, mapped and skipped scheme rows, plus newly mapped scheme codes, per benchmark name."""
    stored_codes = (
        mapping.select("scheme_code").distinct().withColumn("is_stored", lit(True))
    )
    code_counts = resolved.groupBy(
        "benchmark_name", "benchmark_id", "scheme_code"
    ).count()
    has_benchmark = col("benchmark_id").isNotNull()
    return (
        code_counts.join(stored_codes, "scheme_code", "left")
        .groupBy("benchmark_name", "benchmark_id")
        .agg(
            F.sum("count").alias("total"),
            F.sum(when(has_benchmark, col("count")).otherwise(0)).alias("mapped"),
            F.sum(when(has_benchmark, 0).otherwise(col("count"))).alias("skipped"),
            count_if(has_benchmark & col("is_stored").isNull()).alias("new_codes"),
        )
    )


def scheme_benchmarks(mapping: DataFrame) -> DataFrame:
    """Return one benchmark per scheme, choosing the lowest ID if the stored mapping has several."""
    return mapping.groupBy("scheme_code").agg(
        F.min("benchmark_id").alias("benchmark_id")
    )
