"""Data quality reports on feed downloads, used to detect format changes, error pages and silent data loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lit, min_by, when

from navlake.operators import feeds
from navlake.operators.ordering import dedupe_keep_last, number_rows, top_n_per_group
from navlake.operators.skew import prepare_for_skew_join
from navlake.tables import DOWNLOAD, NAV_KEY

# Number of lines to sample per kind, and the first line position treated as past a download's preamble.
SAMPLE_SIZES = {"head": 10, "scheme": 5, "amc": 3}
BODY_START = 102


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each line's kind and field count, with the section and fund house it belongs to."""
    classified = feeds.forward_fill_headings(feeds.classify_feed_lines(lines))
    return classified.select(
        *DOWNLOAD, "line_no", "kind", "n_fields", "section_name", "amc_code"
    )


def profile_feed(lines: DataFrame) -> DataFrame:
    """Count lines by download, kind and field count, and add each download's total line count."""
    counts = (
        feeds.classify_feed_lines(lines).groupBy(*DOWNLOAD, "kind", "n_fields").count()
    )
    total = F.sum("line_count").over(Window.partitionBy(*DOWNLOAD))
    return counts.withColumnRenamed("count", "line_count").withColumn(
        "download_lines", total
    )


def sample_lines(lines: DataFrame) -> DataFrame:
    """Return the first lines of each download, plus the first few scheme and fund house lines of its body."""
    position = col("line_position")
    classified = feeds.classify_feed_lines(
        number_rows(lines, DOWNLOAD, "line_no", "line_position")
    )
    sample_kind = when(position <= SAMPLE_SIZES["head"], "head").when(
        position >= BODY_START, col("kind")
    )
    first_lines = top_n_per_group(
        classified.withColumn("sample_kind", sample_kind),
        [*DOWNLOAD, "sample_kind"],
        [position],
        max(SAMPLE_SIZES.values()),
    )
    sample_size = coalesce(
        *(when(col("sample_kind") == name, size) for name, size in SAMPLE_SIZES.items())
    )
    return first_lines.filter(col("place") <= sample_size).select(
        *DOWNLOAD, position, "sample_kind", "n_fields", "line_text"
    )


def compare_dialects(lines: DataFrame) -> DataFrame:
    """Count the lines in each download and how many of them each parser accepts."""
    line_no = col("line_no")
    headings = feeds.classify_feed_lines(lines).filter(col("kind") == "amc")
    first_headings = prepare_for_skew_join(
        headings.groupBy(*DOWNLOAD).agg(F.min(line_no).alias("first_heading"))
    )

    def count_excluding_header(dialect: str, is_header_candidate: Column) -> Column:
        return count_if(dialect) - coalesce(
            min_by(dialect, when(is_header_candidate, line_no)).cast("int"), lit(0)
        )

    flagged = feeds.flag_records_by_dialect(lines).join(
        first_headings, DOWNLOAD, "left"
    )
    return flagged.groupBy(*DOWNLOAD).agg(
        count("*").alias("line_count"),
        count_if("six_field").alias("six_field_rows"),
        count_if("strict").alias("strict_rows"),
        count_excluding_header("quoted", col("line_text") != "").alias("quoted_rows"),
        count_excluding_header("lenient", lit(True)).alias("lenient_rows"),
        count_if(col("sniffed") & (line_no > col("first_heading"))).alias(
            "sniffed_rows"
        ),
    )


def find_nav_restatements(records: DataFrame) -> DataFrame:
    """Find NAVs that changed between consecutive downloads of the same scheme and date."""
    versions = dedupe_keep_last(records, [*NAV_KEY, "fetched_at"], ["line_no"], ["nav"])
    version_window = Window.partitionBy(*NAV_KEY).orderBy("fetched_at")
    version_pairs = versions.select(
        *NAV_KEY,
        "fetched_at",
        lag("fetched_at").over(version_window).alias("previous_fetched_at"),
        lag("nav").over(version_window).alias("old_nav"),
        col("nav").alias("new_nav"),
    )
    return version_pairs.filter(
        col("previous_fetched_at").isNotNull()
        & ~col("old_nav").eqNullSafe(col("new_nav"))
    )
