"""DuckDB SQL fragments shared by the reference queries.

They implement the business rules with plain windows and joins, independently of the Spark code they validate.
"""

from __future__ import annotations

RUN_DATE = "DATE '2025-08-20'"
PRICES = "nav, repurchase_price, sale_price"
NAV_COLUMNS = f"scheme_code, nav_date, {PRICES}, amc_code"


def strip(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def parse_code(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{1,18}}') THEN TRY_CAST({text} AS BIGINT) END"


def number(text: str, sql_type: str = "DECIMAL(10,4)") -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST({text} AS {sql_type}) END"


def parse_feed_date(text: str) -> str:
    is_valid_format = f"regexp_full_match({text}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}') AND {text} NOT LIKE '%0000'"
    return (
        f"CASE WHEN {is_valid_format} THEN try_strptime({text}, '%d-%b-%Y')::DATE END"
    )


def dedupe_keep_last(relation: str, keys: str, order: str) -> str:
    """Build a subquery that deduplicates on ``keys``, keeping the last row by ``order``."""
    order_desc = ", ".join(f"{column} DESC" for column in order.split(", "))
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_desc}) = 1)"


def plain_fields(lines: str) -> str:
    """Build a subquery that splits each line on semicolons into ``f``, a 1-indexed list of trimmed fields."""
    return f"(SELECT *, [{strip('x')} FOR x IN string_split(line_text, ';')] AS f FROM {lines})"


def quoted_fields(lines: str) -> str:
    """Like :func:`plain_fields`, but handle quoted fields and skip each download's header (first non-empty line)."""
    extract_group = """regexp_extract(x, '^"((?:[^"]|"")*)"?(.*)', {})""".format
    unquoted = f"""CASE WHEN x LIKE '"%' THEN replace({extract_group(1)}, '""', '"') || {extract_group(2)} ELSE x END"""
    return f"""(
        SELECT *, [{strip(unquoted)}
                   FOR x IN regexp_extract_all(';' || line_text, ';((?:"(?:[^"]|"")*"?)?[^;]*)', 1)] AS f
        FROM {lines} WHERE line_text <> ''
        QUALIFY row_number() OVER (PARTITION BY file_name, fetched_at ORDER BY line_no) > 1)"""


def parse_typed_fields(fields: str) -> str:
    return f"""(
        SELECT *, {parse_code("f[1]")} AS scheme_code, f[4] AS scheme_name, {parse_feed_date("f[-1]")} AS nav_date,
               {number("f[5]")} AS nav, {number("f[6]")} AS repurchase_price, {number("f[7]")} AS sale_price
        FROM {fields})"""


def strict_records(fields: str, null_tokens: str = "'', 'N.A.'") -> str:
    return f"""(
        SELECT * FROM {parse_typed_fields(fields)}
        WHERE len(f) >= 8 AND scheme_code IS NOT NULL AND nav_date IS NOT NULL
          AND (nav IS NOT NULL OR f[5] IN ({null_tokens}))
          AND (repurchase_price IS NOT NULL OR f[6] IN ({null_tokens}))
          AND (sale_price IS NOT NULL OR f[7] IN ({null_tokens})))"""


def quoted_records(lines: str) -> str:
    return strict_records(quoted_fields(lines), "'', 'N.A.', 'NA', 'NaN'")


def lenient_records(lines: str, file_keys: str) -> str:
    data_lines = f"(SELECT * FROM {lines} QUALIFY row_number() OVER (PARTITION BY {file_keys} ORDER BY line_no) > 1)"
    return f"""(
        SELECT * FROM {parse_typed_fields(plain_fields(data_lines))}
        WHERE len(f) >= 5 AND scheme_code IS NOT NULL AND nav_date IS NOT NULL)"""


def six_field_records(lines: str) -> str:
    return f"""(
        SELECT *, {parse_code("f[1]")} AS scheme_code, f[4] AS scheme_name, {parse_feed_date("f[6]")} AS nav_date,
               {number("f[5]")} AS nav
        FROM {plain_fields(lines)} WHERE scheme_code IS NOT NULL AND nav IS NOT NULL AND nav_date IS NOT NULL)"""


def label_lines(lines: str) -> str:
    return f"""(
        SELECT *, row_number() OVER download AS line_position,
               last_value(CASE WHEN kind = 'section' THEN f[1] END IGNORE NULLS) OVER download AS section_name,
               last_value(CASE WHEN kind = 'amc' THEN {parse_code("f[1]")} END IGNORE NULLS) OVER download AS amc_code
        FROM (SELECT *, len(f)::INT AS n_fields,
                     CASE WHEN f = [''] THEN 'blank' WHEN f[1] = 'Scheme Code' THEN 'header'
                          WHEN len(f) = 1 THEN 'section' WHEN regexp_full_match(f[1], '[0-9]{{1,3}}') THEN 'amc'
                          WHEN len(f) >= 6 AND regexp_full_match(f[1], '[0-9]{{4,}}') THEN 'scheme'
                          ELSE 'other' END AS kind
              FROM {plain_fields(lines)})
        WINDOW download AS (PARTITION BY file_name, fetched_at ORDER BY line_no))"""


def sniffed_records(lines: str) -> str:
    return f"""(
        SELECT *, {parse_code("f[1]")} AS scheme_code, f[4] AS scheme_name, {parse_feed_date("file_name[8:-5]")} AS nav_date,
               p[i] AS nav, p[i + 1] AS repurchase_price, p[i + 2] AS sale_price
        FROM (SELECT *, [{number("x")} FOR x IN f] AS p,
                     CASE WHEN p[5] IS NOT NULL THEN 5 WHEN p[6] IS NOT NULL THEN 6 ELSE 7 END AS i
              FROM {label_lines(lines)})
        WHERE kind = 'scheme' AND scheme_code IS NOT NULL AND amc_code IS NOT NULL AND nav IS NOT NULL)"""


def merged(table: str, batch: str, keep_amc: bool) -> str:
    """Build a subquery for a NAV table after an upsert. Each new key has one row, so a placeholder id is enough."""
    price_exprs = ", ".join(
        f"if(b.scheme_code IS NULL, t.{name}, b.{name}) AS {name}"
        for name in PRICES.split(", ")
    )
    amc_expr = "t.amc_code" if keep_amc else "if(b.scheme_code IS NULL, t.amc_code, 0)"
    return f"""(
        WITH batch AS MATERIALIZED {dedupe_keep_last(batch, "scheme_code, nav_date", "fetched_at, line_no")}
        SELECT t.nav_id, t.scheme_code, t.nav_date, {price_exprs}, {amc_expr} AS amc_code
        FROM {table} t LEFT JOIN batch b ON t.scheme_code = b.scheme_code AND t.nav_date = b.nav_date
        UNION ALL
        SELECT 0, scheme_code, nav_date, {PRICES}, 0 FROM batch ANTI JOIN {table} USING (scheme_code, nav_date))"""


def change(price: str, base: str) -> str:
    """Build a percent change expression with a single rounding step, so that equal price ratios compare equal."""
    return f"((({price} - {base}) * 1000000)::BIGINT / ({base} * 10000)::BIGINT)"


def rounded_change(price: str, base: str) -> str:
    price_int = f"({price} * 10000)::HUGEINT"
    base_int = f"nullif(({base} * 10000)::HUGEINT, 0)"
    return f"(sign({price_int} - {base_int}) * sign({base_int}) * ((abs({price_int} - {base_int}) * 2000000 + abs({base_int})) // (2 * abs({base_int}))))::DOUBLE / 10000"


def dedupe_navs(history: str) -> str:
    return dedupe_keep_last(history, "scheme_code, nav_date", "nav_id")


def nav_returns(history: str) -> str:
    return f"""(
        SELECT scheme_code, nav_date, nav, {rounded_change("nav", "first_nav")} AS growth_from_start_pct,
               coalesce({rounded_change("nav", "previous_nav")}, 0) AS day_return_pct
        FROM (SELECT *, first_value(nav) OVER days AS first_nav, lag(nav) OVER days AS previous_nav
              FROM {dedupe_navs(history)} {SCHEME_WINDOW}))"""


def index_growth(levels: str) -> str:
    base_level = (
        "first_value(index_value) OVER (PARTITION BY benchmark_id ORDER BY index_date)"
    )
    return f"(SELECT *, round((index_value / nullif({base_level}, 0) - 1) * 100, 4) AS growth_from_start_pct FROM {levels})"


def merged_levels(updates: str) -> str:
    """Build a subquery for the index history after an upsert, flagging upserted rows with ``is_merged``."""
    return f"""(
        WITH points AS MATERIALIZED {updates}
        SELECT benchmark_id, index_date, index_value, false AS is_merged
        FROM benchmark_history ANTI JOIN points USING (benchmark_id, index_date)
        UNION ALL SELECT benchmark_id, index_date, index_value, true FROM points)"""


def classify_schemes(schemes: str) -> str:
    return f"""(
        SELECT *, CASE WHEN t LIKE '%sensex%' THEN 'BSE Sensex'
                       WHEN t LIKE '%next 50%' THEN 'NIFTY Next 50'
                       WHEN t LIKE '%nifty 50%' THEN 'NIFTY 50'
                       WHEN regexp_matches(t, 'mid ?cap 100') THEN 'NIFTY Midcap 100'
                       WHEN regexp_matches(t, 'small ?cap 100') THEN 'NIFTY Smallcap 100'
                       WHEN regexp_matches(t, 'large (&|and) mid') THEN 'NIFTY 500'
                       WHEN t LIKE '%large cap%' THEN 'NIFTY 50'
                       WHEN regexp_matches(t, 'mid ?cap') THEN 'NIFTY Midcap 100'
                       WHEN regexp_matches(t, 'small ?cap') THEN 'NIFTY Smallcap 100'
                       WHEN regexp_matches(t, 'flexi cap|multi ?cap|elss|tax ?saver') THEN 'NIFTY 500'
                       WHEN regexp_matches(t, 'value|focused|contra|dividend yield') THEN 'NIFTY 500'
                  END AS benchmark_name
        FROM (SELECT *, lower(scheme_name || ' ' || coalesce(scheme_type, '')) AS t FROM {schemes}))"""


def proposed_mappings(schemes: str, benchmarks: str) -> str:
    matched_schemes = (
        f"(FROM {classify_schemes(schemes)} JOIN {benchmarks} USING (benchmark_name))"
    )
    return f"(SELECT scheme_code, benchmark_id FROM {dedupe_keep_last(matched_schemes, 'scheme_code', 'scheme_id')})"


def trailing_month(history: str, schemes: str, mapping: str, levels: str) -> str:
    return f"""(
        SELECT h.scheme_code, h.amc_code, m.benchmark_id, s.scheme_name, h.nav_date, h.nav, l.index_value
        FROM {history} h JOIN {schemes} s ON s.scheme_code = h.scheme_code
        JOIN {mapping} m ON m.scheme_code = h.scheme_code
        JOIN {levels} l ON l.benchmark_id = m.benchmark_id AND l.index_date = h.nav_date
        WHERE h.nav_date >= {RUN_DATE} - INTERVAL 1 MONTH)"""


SCHEME_WINDOW = "WINDOW days AS (PARTITION BY scheme_code ORDER BY nav_date)"

DAILY_LINES = "(SELECT * FROM feed_lines WHERE file_name = 'NAVAll.txt')"
LATEST_LINES = (
    f"(SELECT * FROM {DAILY_LINES} QUALIFY fetched_at = max(fetched_at) OVER ())"
)
RECENT_SNAPSHOT_LINES = f"""(
    SELECT * FROM feed_lines
    WHERE file_name IN (SELECT strftime({RUN_DATE} - back::INT, 'NAVAll_%d-%b-%Y.txt') FROM range(10) t(back)))"""
SNAPSHOT_RECORDS = sniffed_records(
    f"(SELECT * FROM {RECENT_SNAPSHOT_LINES} QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY file_name))"
)
BACKFILLED_HISTORY = merged(
    "nav_history",
    f"(FROM {strict_records(plain_fields(LATEST_LINES))} WHERE nav_date BETWEEN {RUN_DATE} - 9 AND {RUN_DATE})",
    keep_amc=True,
)

LISTED_COMPANIES = f"""(
    SELECT row_number() OVER (ORDER BY line_no) AS company_id, f[1] AS company_name, line_no
    FROM {plain_fields(LATEST_LINES)} WHERE len(f) = 1 AND f[1] <> '')"""
LISTED_SCHEMES = f"""(
    WITH companies AS (
        SELECT line_no, company_name, max(company_id) OVER (PARTITION BY company_name) AS company_id
        FROM {LISTED_COMPANIES}),
    schemes AS (
        SELECT line_no, {parse_code("f[1]")} AS scheme_code, f[4] AS scheme_name, f[2] AS scheme_type
        FROM {plain_fields(LATEST_LINES)} WHERE scheme_code IS NOT NULL AND f[4] <> '')
    SELECT row_number() OVER (ORDER BY s.line_no) AS scheme_id, scheme_code, scheme_name, scheme_type,
           company_id, company_name
    FROM schemes s ASOF JOIN companies c ON s.line_no > c.line_no)"""

NAMED_ARCHIVE_LINES = f"""(
    SELECT *, CASE WHEN starts_with(file_name, 'mf_') AND ends_with(file_name, '.txt')
                   THEN {parse_code("split_part(split_part(file_name, '_', 2), '.', 1)")} END AS amc_code
    FROM archive_lines)"""
ARCHIVE_LINES_WITH_AMC = (
    f"(SELECT * FROM {NAMED_ARCHIVE_LINES} WHERE amc_code IS NOT NULL)"
)
ARCHIVE_RECORDS = strict_records(plain_fields(ARCHIVE_LINES_WITH_AMC))
DEDUPED_ARCHIVE_RECORDS = dedupe_keep_last(
    ARCHIVE_RECORDS, "scheme_code, nav_date", "file_name, line_no"
)
WEEKLY_RECORDS = lenient_records(ARCHIVE_LINES_WITH_AMC, "file_name")

DATED_BARS = """(
    SELECT *, CASE WHEN regexp_matches(bar_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]|$)')
                   THEN TRY_CAST(bar_date[:10] AS DATE) END AS index_date
    FROM index_bars)"""
CLEAN_BARS = f"""(
    SELECT ticker, index_date, arg_max(close_value, seq) AS index_value
    FROM {DATED_BARS} WHERE index_date IS NOT NULL AND NOT isnan(close_value) GROUP BY ALL)"""
POLLS = f"""(
    SELECT quote_id, benchmark_name, fetched_at, fetched_at::DATE AS index_date,
           CASE WHEN isfinite(price) THEN price END AS index_value
    FROM (SELECT *, trim(CASE WHEN json_valid(payload) THEN payload END ->> '$.data[0].lastPrice') AS text,
                 {number("text", "DOUBLE")} AS price
          FROM index_quotes))"""

PRICE_SERIES = f"(SELECT * FROM {dedupe_navs('nav_history')} WHERE nav > 0)"
DAILY_RETURNS = f"""(
    SELECT *, {change("nav", "previous_nav")} AS return_pct
    FROM (SELECT *, lag(nav) OVER days AS previous_nav FROM {PRICE_SERIES} {SCHEME_WINDOW}) WHERE previous_nav IS NOT NULL)"""
INDEX_LEVELS = """(
    SELECT benchmark_id, index_date, index_value FROM benchmark_history
    WHERE isfinite(index_value) AND index_value > 0)"""
SCHEME_BENCHMARKS = "(SELECT scheme_code, min(benchmark_id) AS benchmark_id FROM scheme_benchmark_mapping GROUP BY ALL)"
LATEST_SCHEMES = dedupe_keep_last("mutual_fund_scheme", "scheme_code", "scheme_id")
