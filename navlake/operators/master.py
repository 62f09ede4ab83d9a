"""Extract companies and schemes from the sectioned daily feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from navlake.functions.text import as_code
from navlake.operators.feeds import (
    file_key_columns,
    select_with_pushdown_barrier,
    split_fields,
)
from navlake.operators.ordering import (
    with_running_aggregates,
    dedupe_keep_last,
    with_block_ids,
)


def parse_master_entries(lines: DataFrame) -> DataFrame:
    """Parse one feed's headings and scheme lines, forward-filling ``company_name`` from the headings.

    Lines before the first heading are dropped. Every non-empty single-field line is a heading and has a null
    ``scheme_code``. ``company_id`` and ``scheme_id`` are running counts of headings and scheme lines respectively.
    """
    file_keys = file_key_columns(lines)
    heading = col("heading")
    code = col("scheme_code")
    parsed_columns = [
        when((col("n_fields") == 1) & (col("f0") != ""), col("f0")).alias("heading"),
        when(col("f3") != "", as_code(col("f0"))).alias("scheme_code"),
        col("f3").alias("scheme_name"),
        col("f1").alias("scheme_type"),
    ]
    lines_with_blocks = with_block_ids(lines, file_keys, "line_no", "block")
    entries = select_with_pushdown_barrier(
        split_fields(lines_with_blocks, 4),
        [*file_keys, "line_no", "block"],
        parsed_columns,
    )
    section_entries = entries.filter(
        col("line_no")
        >= entries.filter(heading.isNotNull()).agg(F.min("line_no")).scalar()
    )
    counters = {
        "company_id": heading.isNotNull().cast("int"),
        "scheme_id": code.isNotNull().cast("int"),
    }
    valid_entries = section_entries.filter(heading.isNotNull() | code.isNotNull())
    numbered = with_running_aggregates(
        valid_entries,
        file_keys,
        "line_no",
        block=col("block"),
        sums=counters,
        carry={"company_name": heading},
    )
    return numbered.drop("heading", "block")


def extract_companies(entries: DataFrame) -> DataFrame:
    """Return one company per heading in a feed, numbered in line order. Duplicate names are kept."""
    return entries.filter(col("scheme_code").isNull()).select(
        "company_id", "company_name"
    )


def extract_schemes(entries: DataFrame) -> DataFrame:
    """Return one scheme per scheme line in a feed, numbered in line order. Duplicate codes are kept."""
    scheme_entries = entries.filter(col("scheme_code").isNotNull())
    return scheme_entries.select(
        "scheme_id", "scheme_code", "scheme_name", "scheme_type", "company_name"
    )


def resolve_company_ids(schemes: DataFrame, companies: DataFrame) -> DataFrame:
    """Look up each scheme's ``company_id`` by company name, using the highest ID for duplicate names."""
    company_ids = companies.groupBy("company_name").agg(
        F.max("company_id").alias("company_id")
    )
    return schemes.join(company_ids, "company_name")


def get_latest_schemes(schemes: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the latest row for each scheme code."""
    return dedupe_keep_last(schemes, ["scheme_code"], ["scheme_id"], columns)


def with_company_names(schemes: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_name`` by joining on ``company_id``. Unknown IDs get null."""
    return schemes.join(
        companies.select("company_id", "company_name"), "company_id", "left"
    )
