"""DuckDB reference SQL for the raw input queries."""

from navlake.queries import shared_sql as sql

_RECORD_COLUMNS = f"scheme_code, scheme_name, nav_date, {sql.PRICES}"

SCAN_ARCHIVE_FILES = f"""
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_position, amc_code,
       f AS line_fields
FROM {sql.plain_fields(sql.NAMED_ARCHIVE_LINES)} WHERE starts_with(file_name, 'mf_') AND ends_with(file_name, '.txt')"""

SCAN_FEED_LINES = f"SELECT file_name, fetched_at, line_position, f AS line_fields FROM {sql.label_lines('feed_lines')}"

SCAN_DATED_SNAPSHOTS = f"""
SELECT {sql.parse_feed_date("file_name[8:-5]")} AS snapshot_date, fetched_at, line_position, f AS line_fields
FROM {sql.label_lines(sql.RECENT_SNAPSHOT_LINES)}"""

PARSE_NAV_STRICT = f"SELECT fetched_at, line_no, {_RECORD_COLUMNS} FROM {sql.strict_records(sql.plain_fields(sql.DAILY_LINES))}"

PARSE_QUOTED_FEED = f"SELECT fetched_at, line_no, {_RECORD_COLUMNS} FROM {sql.quoted_records(sql.DAILY_LINES)}"

PARSE_NAV_SNAPSHOT = f"""
SELECT fetched_at, line_no, scheme_code, scheme_name, nav_date, nav FROM {sql.six_field_records(sql.DAILY_LINES)}"""

PARSE_NAV_LENIENT = f"SELECT file_name, line_no, {sql.NAV_COLUMNS}, scheme_name FROM {sql.WEEKLY_RECORDS}"

PARSE_DATED_SNAPSHOTS = (
    f"SELECT line_no, {_RECORD_COLUMNS}, amc_code FROM {sql.SNAPSHOT_RECORDS}"
)

EXTRACT_COMPANIES = f"SELECT company_id, company_name FROM {sql.LISTED_COMPANIES}"

DISTINCT_BATCH_DATES = f"""
SELECT nav_date, count(DISTINCT scheme_code) AS records FROM ({PARSE_QUOTED_FEED}) GROUP BY ALL"""

LABEL_FEED_LINES = f"""
SELECT file_name, fetched_at, line_no, kind, n_fields, section_name, amc_code FROM {sql.label_lines("feed_lines")}"""

PROFILE_FEEDS = f"""
SELECT file_name, fetched_at, kind, n_fields, count(*) AS line_count, download_lines
FROM (SELECT *, count(*) OVER (PARTITION BY file_name, fetched_at) AS download_lines FROM ({LABEL_FEED_LINES}))
GROUP BY ALL"""

SAMPLE_FEED_LINES = f"""
WITH lines AS {sql.label_lines("feed_lines")}
SELECT file_name, fetched_at, line_position, 'head' AS sample_kind, n_fields, line_text
FROM lines WHERE line_position <= 10
UNION ALL
SELECT file_name, fetched_at, line_position, kind, n_fields, line_text FROM lines WHERE line_position >= 102
QUALIFY row_number() OVER (PARTITION BY file_name, fetched_at, kind ORDER BY line_no)
        <= CASE kind WHEN 'scheme' THEN 5 WHEN 'amc' THEN 3 END"""


def _count_per_download(relation: str, alias: str) -> str:
    return f"(SELECT count(*) FROM {relation} r WHERE r.file_name = d.file_name AND r.fetched_at = d.fetched_at) AS {alias}"


COMPARE_FEED_DIALECTS = f"""
SELECT *, {_count_per_download(sql.six_field_records("feed_lines"), "six_field_rows")},
       {_count_per_download(sql.strict_records(sql.plain_fields("feed_lines")), "strict_rows")},
       {_count_per_download(sql.quoted_records("feed_lines"), "quoted_rows")},
       {_count_per_download(sql.lenient_records("feed_lines", "file_name, fetched_at"), "lenient_rows")},
       {_count_per_download(sql.sniffed_records("feed_lines"), "sniffed_rows")}
FROM (SELECT file_name, fetched_at, count(*) AS line_count FROM feed_lines GROUP BY ALL) d"""

NAV_RESTATEMENTS = f"""
SELECT scheme_code, nav_date, fetched_at, lag(fetched_at) OVER versions AS previous_fetched_at,
       lag(nav) OVER versions AS old_nav, nav AS new_nav
FROM {sql.dedupe_keep_last(f"({PARSE_QUOTED_FEED})", "scheme_code, nav_date, fetched_at", "line_no")}
WINDOW versions AS (PARTITION BY scheme_code, nav_date ORDER BY fetched_at)
QUALIFY previous_fetched_at IS NOT NULL AND old_nav IS DISTINCT FROM new_nav"""

ARCHIVE_LOAD_STATS = f"""
WITH files AS (
    SELECT file_name, l.amc_code, count(r.scheme_code) AS loaded, count(*) - loaded AS skipped,
           (l.amc_code IS NOT NULL)::BIGINT AS files_read, (loaded > 0)::BIGINT AS files_with_rows
    FROM {sql.NAMED_ARCHIVE_LINES} l LEFT JOIN {sql.ARCHIVE_RECORDS} r USING (file_name, line_no)
    GROUP BY file_name, l.amc_code)
SELECT * FROM files
UNION ALL SELECT NULL, NULL, coalesce(sum(COLUMNS(* EXCLUDE (file_name, amc_code))), 0)::BIGINT FROM files"""

_NAMED_RECORDS = f"(FROM {sql.ARCHIVE_RECORDS} WHERE scheme_name <> '')"

SCHEME_NAME_HISTORY = f"""
WITH named AS MATERIALIZED {sql.dedupe_keep_last(_NAMED_RECORDS, "scheme_code, nav_date", "file_name, line_no")},
starts AS (
    SELECT *, row_number() OVER days AS position, count(*) OVER (PARTITION BY scheme_code) AS total
    FROM named {sql.SCHEME_WINDOW} QUALIFY scheme_name IS DISTINCT FROM lag(scheme_name) OVER days)
SELECT scheme_code, nav_date AS valid_from, lead(nav_date) OVER days AS valid_to, scheme_name,
       coalesce(lead(position) OVER days, total + 1) - position AS records
FROM starts {sql.SCHEME_WINDOW}"""

SCHEME_LINEAGE = f"""
WITH RECURSIVE records AS MATERIALIZED (SELECT scheme_code, f[3] AS security_id, nav_date FROM {sql.ARCHIVE_RECORDS}),
shown AS (SELECT DISTINCT scheme_code, security_id FROM records WHERE security_id NOT IN ('', '-')),
links AS MATERIALIZED (SELECT a.scheme_code AS a, b.scheme_code AS b FROM shown a JOIN shown b USING (security_id)),
reached(scheme_code, other) AS (
    SELECT DISTINCT scheme_code, scheme_code FROM records
    UNION SELECT scheme_code, b FROM reached JOIN links ON other = a),
members AS (SELECT scheme_code, min(other) AS lineage_id, count(*) AS lineage_size FROM reached GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT lineage_id, min(nav_date) AS first_date, arg_max(scheme_code, (nav_date, scheme_code)) AS current_code
    FROM members JOIN records USING (scheme_code) GROUP BY ALL) USING (lineage_id)"""

CLEAN_INDEX_BARS = f"SELECT * FROM {sql.CLEAN_BARS}"

SCAN_INDEX_BARS = f"""
SELECT * EXCLUDE (index_date) FROM {sql.DATED_BARS}
WHERE ticker IN ('^NSEI', '^BSESN') AND index_date >= DATE '2015-01-01' AND index_date < {sql.RUN_DATE}"""

PARSE_INDEX_QUOTES = f"SELECT * EXCLUDE (index_date) FROM {sql.POLLS}"

SCAN_INDEX_QUOTES = f"""
SELECT quote_id, benchmark_name, fetched_at, benchmark_id, index_value,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty' WHEN index_value IS NULL THEN 'unusable'
            WHEN benchmark_id IS NULL THEN 'unregistered' ELSE 'ok' END AS status
FROM {sql.POLLS} NATURAL JOIN index_quotes LEFT JOIN benchmark_index USING (benchmark_name)"""
