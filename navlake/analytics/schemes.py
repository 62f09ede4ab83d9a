"""Scheme change tracking: name history, code lineage and scheme master diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    struct,
    when,
)

from navlake.operators.archive import coded_lines, final_records
from navlake.operators.components import connected_components
from navlake.operators.feeds import parse_nav_strict
from navlake.operators.master import get_latest_schemes, with_company_names
from navlake.operators.series import scheme_window, running_window
from navlake.session import checkpoint

# Placeholders that the source files use for an unknown security id.
UNKNOWN_SECURITY_IDS = ("", "-")


def master_changes(
    incoming: DataFrame, schemes: DataFrame, companies: DataFrame
) -> DataFrame:
    """Diff ``incoming`` against the stored ``schemes`` and return the added, removed and changed scheme codes."""
    fields = {"name": "scheme_name", "type": "scheme_type", "company": "company_name"}
    stored = with_company_names(
        get_latest_schemes(schemes, "scheme_name", "scheme_type", "company_id"),
        companies,
    )
    old = stored.select("scheme_code", struct(*fields.values()).alias("old"))
    new = get_latest_schemes(incoming, *fields.values()).select(
        "scheme_code", struct(*fields.values()).alias("new")
    )
    change_kind = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    diff_cols = [
        col(side)[name].alias(f"{side}_{label}")
        for label, name in fields.items()
        for side in ("old", "new")
    ]
    changes = old.join(new, "scheme_code", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changes.select("scheme_code", change_kind.alias("change_kind"), *diff_cols)


def name_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of scheme names from archive records. The latest period has a null ``valid_to``."""
    named_records = final_records(
        records.filter(col("scheme_name") != ""), ["scheme_name"]
    )
    name_changed = ~col("scheme_name").eqNullSafe(
        lag("scheme_name").over(scheme_window())
    )
    periods = (
        named_records.withColumn("renamed", name_changed)
        .withColumn("period", count_if("renamed").over(running_window(scheme_window())))
        .groupBy("scheme_code", "period", "scheme_name")
        .agg(F.min("nav_date").alias("nav_date"), count("*").alias("records"))
    )
    return periods.select(
        "scheme_code",
        col("nav_date").alias("valid_from"),
        lead("nav_date").over(scheme_window()).alias("valid_to"),
        "scheme_name",
        "records",
    )


def scheme_lineages(archive_lines: DataFrame) -> DataFrame:
    """Group scheme codes into connected components by shared security id. Each component is one fund over time.

    Each code is linked only to the lowest code of each of its security ids, avoiding pairwise edges for hot keys.
    """
    columns = ["scheme_code", "nav_date", col("f2").alias("security_id")]
    scheme_securities = checkpoint(
        parse_nav_strict(coded_lines(archive_lines), columns=columns)
        .groupBy("scheme_code", "security_id")
        .agg(
            F.min("nav_date").alias("first_date"), F.max("nav_date").alias("last_date")
        )
    )
    known_securities = scheme_securities.filter(
        ~col("security_id").isin(*UNKNOWN_SECURITY_IDS)
    )
    min_codes = known_securities.groupBy("security_id").agg(
        F.min("scheme_code").alias("hub")
    )
    components = connected_components(
        known_securities.join(min_codes, "security_id").select("scheme_code", "hub")
    )

    members = (
        scheme_securities.groupBy("scheme_code")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        )
        .join(
            components.withColumnRenamed("node", "scheme_code"), "scheme_code", "left"
        )
        .withColumn("lineage_id", coalesce("root", "scheme_code"))
    )
    lineage_stats = members.groupBy("lineage_id").agg(
        count("*").alias("lineage_size"),
        F.min("first_date").alias("first_date"),
        F.max(struct("last_date", "scheme_code"))["scheme_code"].alias("current_code"),
    )
    lineages = members.select("scheme_code", "lineage_id").join(
        lineage_stats, "lineage_id"
    )
    return lineages.select("scheme_code", *lineage_stats.columns)
