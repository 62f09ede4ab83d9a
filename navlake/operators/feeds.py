"""Parse line tables into typed NAV records.

Price files mix two record layouts, ``code;type;security id;name;nav;repurchase;sale;date`` and
``code;type;security id;name;nav;date``, interleaved with headings and malformed lines. Fields are named f0, f1, etc.
Each load has its own validation rules, so there is one parser per dialect. Every parser preserves the source metadata
columns.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    get,
    inline,
    lit,
    map_from_arrays,
    size,
    struct,
    when,
)

from navlake.functions import text
from navlake.functions.file_names import DAILY_FEED, snapshot_date, snapshot_name
from navlake.operators.ordering import (
    with_running_aggregates,
    dedupe_keep_last,
    mark_first,
)
from navlake.tables import DOWNLOAD, NAV_KEY, PLACEHOLDER_AMC, PRICE, PRICES

# Tokens that represent a missing price in the strict and quoted dialects.
STRICT_NULL_TOKENS = ("", "N.A.")
QUOTED_NULL_TOKENS = ("", "N.A.", "NA", "NaN")
HEADER_FIELD = "Scheme Code"

RECORD_COLUMNS = ("scheme_code", "scheme_name", "nav_date", *PRICES)
# Deduplication order: later downloads take precedence, then later lines within a download.
FEED_ORDER = ("fetched_at", "line_no")


def file_key_columns(lines: DataFrame) -> list[str]:
    """Return the columns that identify a file: the name for archives, plus the fetch time for downloads."""
    return [name for name in DOWNLOAD if name in lines.columns]


def filter_daily_downloads(lines: DataFrame) -> DataFrame:
    """Return the lines from all downloads of the daily feed."""
    return lines.filter(col("file_name") == DAILY_FEED)


def filter_latest_downloads(
    lines: DataFrame, names: Sequence[str] = (DAILY_FEED,)
) -> DataFrame:
    """Return the lines from the latest download of each file in ``names``.

    Collects one timestamp per file to the driver, so the filter is pushed down and the scan skips other downloads.
    """
    latest = (
        lines.filter(col("file_name").isin(*names))
        .groupBy("file_name")
        .agg(F.max("fetched_at").cast("string"))
    )
    latest_by_file = dict(latest.collect())
    if not latest_by_file:
        return lines.limit(0)
    timestamps = [
        lit(timestamp).cast("timestamp_ntz") for timestamp in latest_by_file.values()
    ]
    latest_map = map_from_arrays(lit(list(latest_by_file)), array(*timestamps))
    return lines.filter(
        col("fetched_at").isin(*timestamps)
        & (col("fetched_at") == latest_map[col("file_name")])
    )


def split_fields(lines: DataFrame, count: int, quoted: bool = False) -> DataFrame:
    """Add ``n_fields``, ``last_field`` and the first ``count`` trimmed fields as f0, f1, ... (null if missing)."""
    split = text.split_quoted if quoted else text.split_plain
    fields = col("_fields")
    field_cols = {f"f{index}": get(fields, index) for index in range(count)}
    field_cols |= {"n_fields": size(fields), "last_field": element_at(fields, -1)}
    return (
        lines.withColumn("_fields", split(col("line_text")))
        .withColumns(field_cols)
        .drop("_fields")
    )


def select_with_pushdown_barrier(
    df: DataFrame, passthrough: Sequence[str], exprs: Sequence[Column | str]
) -> DataFrame:
    """Select ``passthrough`` and ``exprs``, blocking predicate pushdown so later filters do not re-parse each line.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would split and cast the
    line once per reference. Filters on a generator's output are not pushed down, and this one emits exactly one row.
    """
    return df.select(*passthrough, inline(array(struct(*exprs))))


def _metadata_columns(lines: DataFrame) -> list[str]:
    return [name for name in lines.columns if name != "line_text"]


def _flag_records(
    df: DataFrame,
    metadata_cols: Sequence[str],
    is_valid: Column,
    columns: Sequence[Column | str],
) -> DataFrame:
    return select_with_pushdown_barrier(
        df, metadata_cols, [is_valid.alias("is_record"), *columns]
    )


def filter_valid_records(flagged: DataFrame) -> DataFrame:
    """Keep the rows that a parser flagged with ``is_record``, and drop the flag."""
    return flagged.filter("is_record").drop("is_record")


@cache
def _record_columns() -> dict[str, Column]:
    """Build the parsing expressions. Cached to avoid hundreds of JVM calls for every streaming micro-batch."""
    return {
        "scheme_code": text.as_code(col("f0")),
        "scheme_name": col("f3"),
        "nav_date": text.as_feed_date(col("last_field")),
        **{
            name: text.as_price(col(f"f{index}"))
            for index, name in enumerate(PRICES, start=4)
        },
    }


def parse_typed_fields(lines: DataFrame, quoted: bool = False) -> DataFrame:
    """Parse every line as an eight-field record. Values that fail to cast become null."""
    return split_fields(lines, 7, quoted).withColumns(_record_columns())


def strict_rejection_reason(
    null_tokens: Collection[str] = STRICT_NULL_TOKENS,
) -> Column:
    """Return the strict dialect's rejection reason for a :func:`parse_typed_fields` row, or null if it is valid."""
    price_checks = [
        col(name).isNotNull() | col(f"f{index}").isin(list(null_tokens))
        for index, name in enumerate(PRICES, start=4)
    ]
    return (
        when(col("n_fields") < 8, "too_few_fields")
        .when(col("scheme_code").isNull(), "bad_code")
        .when(col("nav_date").isNull(), "bad_date")
        .when(~reduce(and_, price_checks), "bad_price")
    )


def judge_strictly(
    lines: DataFrame,
    null_tokens: Collection[str] = STRICT_NULL_TOKENS,
    columns: Sequence[Column | str] = RECORD_COLUMNS,
) -> DataFrame:
    """Parse every line, setting ``is_record`` for those that :func:`parse_nav_strict` accepts."""
    return _flag_records(
        parse_typed_fields(lines),
        _metadata_columns(lines),
        strict_rejection_reason(null_tokens).isNull(),
        columns,
    )


def parse_nav_strict(
    lines: DataFrame,
    null_tokens: Collection[str] = STRICT_NULL_TOKENS,
    columns: Sequence[Column | str] = RECORD_COLUMNS,
) -> DataFrame:
    """Parse eight-field records. Null tokens become null prices; lines with any other invalid price are dropped."""
    return filter_valid_records(judge_strictly(lines, null_tokens, columns))


def parse_quoted_feed(lines: DataFrame) -> DataFrame:
    """Parse strict records with optionally quoted fields, skipping each file's first non-empty line as the header."""
    body = mark_first(
        lines.filter(col("line_text") != ""), file_key_columns(lines), "line_no"
    ).filter(~col("is_first"))
    is_valid = strict_rejection_reason(QUOTED_NULL_TOKENS).isNull()
    return filter_valid_records(
        _flag_records(
            parse_typed_fields(body, quoted=True),
            _metadata_columns(lines),
            is_valid,
            RECORD_COLUMNS,
        )
    )


def _is_lenient_record() -> Column:
    return (
        (col("n_fields") >= 5)
        & col("scheme_code").isNotNull()
        & col("nav_date").isNotNull()
    )


def flag_lenient_records(lines: DataFrame) -> DataFrame:
    """Parse every line, setting ``is_record`` for those that :func:`parse_nav_lenient` accepts."""
    parsed = parse_typed_fields(mark_first(lines, file_key_columns(lines), "line_no"))
    return _flag_records(
        parsed,
        _metadata_columns(lines),
        _is_lenient_record() & ~col("is_first"),
        RECORD_COLUMNS,
    )


def parse_nav_lenient(lines: DataFrame) -> DataFrame:
    """Parse records in either layout, skipping each file's first line. Invalid prices become null; the row is kept."""
    return filter_valid_records(flag_lenient_records(lines))


def parse_nav_snapshot(lines: DataFrame) -> DataFrame:
    """Parse six-field records. Scheme code, NAV and date are required; the other prices are always null."""
    parsed = split_fields(lines, 6).withColumns(
        {
            "scheme_code": text.as_code(col("f0")),
            "scheme_name": col("f3"),
            "nav": text.as_price(col("f4")),
            "nav_date": text.as_feed_date(col("f5")),
            "repurchase_price": lit(None).cast(PRICE),
            "sale_price": lit(None).cast(PRICE),
        }
    )
    is_valid = (
        col("scheme_code").isNotNull()
        & col("nav").isNotNull()
        & col("nav_date").isNotNull()
    )
    return filter_valid_records(
        _flag_records(parsed, _metadata_columns(lines), is_valid, RECORD_COLUMNS)
    )


def _line_kind() -> Column:
    first_field = col("f0")
    n_fields = col("n_fields")
    return (
        when((n_fields == 1) & (first_field == ""), "blank")
        .when(first_field == HEADER_FIELD, "header")
        .when(n_fields == 1, "section")
        .when(text.is_digits(first_field, 1, 3), "amc")
        .when((n_fields >= 6) & text.is_digits(first_field, 4), "scheme")
        .otherwise("other")
    )


def classify_feed_lines(lines: DataFrame, fields: int = 1) -> DataFrame:
    """Split the lines and add their ``kind``: blank, header, section, amc, scheme or other."""
    return split_fields(lines, fields).withColumn("kind", _line_kind())


def flag_records_by_dialect(lines: DataFrame) -> DataFrame:
    """Add each line's ``kind`` and a validity flag per dialect, ignoring the line's position in the file."""
    has_code = col("scheme_code").isNotNull()
    has_nav = col("nav").isNotNull()
    flags = {
        "kind": _line_kind(),
        "six_field": has_code & has_nav & text.as_feed_date(col("f5")).isNotNull(),
        "strict": strict_rejection_reason().isNull(),
        "lenient": _is_lenient_record(),
        "sniffed": has_code
        & (_line_kind() == "scheme")
        & coalesce(*PRICES).isNotNull(),
    }
    flagged = select_with_pushdown_barrier(
        parse_typed_fields(lines),
        lines.columns,
        [flag.alias(name) for name, flag in flags.items()],
    )
    quoted_flag = strict_rejection_reason(QUOTED_NULL_TOKENS).isNull().alias("quoted")
    return select_with_pushdown_barrier(
        parse_typed_fields(flagged, quoted=True), flagged.columns, [quoted_flag]
    )


def forward_fill_headings(
    df: DataFrame, headings: Sequence[str] = ("section_name", "amc_code")
) -> DataFrame:
    """Forward-fill ``headings`` within each file. Expects the output of :func:`classify_feed_lines`."""
    values = {
        "section_name": when(col("kind") == "section", col("f0")),
        "amc_code": when(col("kind") == "amc", col("f0").try_cast("bigint")),
    }
    return with_running_aggregates(
        df,
        file_key_columns(df),
        "line_no",
        carry={name: values[name] for name in headings},
    )


def parse_nav_sniffed(lines: DataFrame) -> DataFrame:
    """Parse dated snapshot records in either layout, taking ``amc_code`` from the preceding numeric heading.

    The NAV is the first valid price in f4 to f6, followed by the other two prices. The date comes from the file name.
    """
    classified = classify_feed_lines(lines, fields=9)
    classified = classified.withColumns(
        {f"p{index}": text.as_price(col(f"f{index}")) for index in range(4, 9)}
    )
    prices = {
        name: when(col("p4").isNotNull(), col(f"p{4 + offset}"))
        .when(col("p5").isNotNull(), col(f"p{5 + offset}"))
        .otherwise(col(f"p{6 + offset}"))
        for offset, name in enumerate(PRICES)
    }
    code = when(col("kind") == "scheme", text.as_code(col("f0")))
    parsed = classified.withColumns(
        {"scheme_code": code, "scheme_name": col("f3"), **prices}
    )
    records = forward_fill_headings(parsed, ["amc_code"]).dropna(
        subset=["scheme_code", "nav", "amc_code"]
    )
    dated = records.withColumn("nav_date", snapshot_date(col("file_name")))
    return dated.select(*_metadata_columns(lines), *RECORD_COLUMNS, "amc_code")


def parse_dated_snapshots(lines: DataFrame, dates: Collection[date]) -> DataFrame:
    """Parse the latest snapshot for each of ``dates``. Dates without a file produce no rows."""
    return parse_nav_sniffed(
        filter_latest_downloads(lines, [snapshot_name(day) for day in dates])
    )


def with_placeholder_amc(records: DataFrame) -> DataFrame:
    """Select the key and prices of daily feed records, and set ``amc_code`` to the placeholder AMC."""
    return records.select(
        *NAV_KEY, *PRICES, lit(PLACEHOLDER_AMC).cast("bigint").alias("amc_code")
    )


def build_daily_batch(
    records: DataFrame, order: Sequence[str] = FEED_ORDER
) -> DataFrame:
    """Prepare daily feed records for merging: keep the latest per scheme and date, and add the placeholder AMC."""
    return with_placeholder_amc(dedupe_keep_last(records, NAV_KEY, order, PRICES))
