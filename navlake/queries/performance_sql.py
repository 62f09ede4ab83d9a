"""DuckDB reference SQL for the expected results of the performance queries."""

from navlake.queries import shared_sql as sql

NAV_RETURNS = f"SELECT * FROM {sql.nav_returns('nav_history')}"

LATEST_NAV_PER_SCHEME = f"""
WITH stored AS (SELECT *, 0 AS precedence FROM nav_history UNION ALL SELECT *, 1 FROM current_nav)
SELECT scheme_code, nav_date, nav, lag(nav) OVER days AS previous_nav, (nav / previous_nav - 1) * 100 AS change_pct,
       ({sql.RUN_DATE} - nav_date)::INT AS age_days
FROM {sql.dedupe_keep_last("stored", "scheme_code, nav_date", "precedence, nav_id")}
WHERE nav > 0 AND nav_date <= {sql.RUN_DATE} {sql.SCHEME_WINDOW} QUALIFY lead(nav) OVER days IS NULL"""

_TRAILING_RETURNS_BASE = f"""(
    WITH horizons AS (
        SELECT horizon, {sql.RUN_DATE} - span::INTERVAL AS start_date
        FROM (VALUES ('1W', '7 days'), ('1M', '1 month'), ('3M', '3 months'), ('6M', '6 months'), ('1Y', '1 year'),
                     ('2Y', '2 years')) t(horizon, span)),
    funds AS (
        SELECT scheme_code, horizon, max(nav_date) AS priced_on, arg_max(nav, nav_date) AS last_nav,
               arg_max(nav, nav_date) FILTER (nav_date <= start_date) AS start_nav
        FROM {sql.PRICE_SERIES}, horizons WHERE nav_date <= {sql.RUN_DATE} GROUP BY ALL),
    indices AS (
        SELECT benchmark_id, horizon, arg_max(index_value, index_date) AS last_level,
               arg_max(index_value, index_date) FILTER (index_date <= start_date) AS start_level
        FROM {sql.INDEX_LEVELS}, horizons WHERE index_date <= {sql.RUN_DATE} GROUP BY ALL)
    SELECT scheme_code, horizon, benchmark_id, {sql.change("last_nav", "start_nav")} AS fund_return_pct,
           (last_level / start_level - 1) * 100 AS benchmark_return_pct,
           fund_return_pct - benchmark_return_pct AS excess_pct, priced_on
    FROM funds LEFT JOIN {sql.SCHEME_BENCHMARKS} USING (scheme_code) LEFT JOIN indices USING (benchmark_id, horizon))"""

TRAILING_RETURNS = f"SELECT * EXCLUDE (priced_on) FROM {_TRAILING_RETURNS_BASE}"

MONTHLY_PERFORMANCE = f"""
WITH bars AS (
    SELECT scheme_code, date_trunc('month', nav_date)::DATE AS month_start, benchmark_id,
           arg_min(nav, nav_date) AS open_nav, max(nav) AS high_nav, min(nav) AS low_nav,
           arg_max(nav, nav_date) AS close_nav, count(*) AS priced_days
    FROM {sql.PRICE_SERIES} LEFT JOIN {sql.SCHEME_BENCHMARKS} USING (scheme_code) GROUP BY ALL),
closes AS (
    SELECT benchmark_id, date_trunc('month', index_date)::DATE AS month_start, arg_max(index_value, index_date) AS level
    FROM {sql.INDEX_LEVELS} GROUP BY ALL)
SELECT b.*, {sql.change("b.close_nav", "p.close_nav")} AS fund_return_pct,
       (c.level / q.level - 1) * 100 AS benchmark_return_pct
FROM bars b
LEFT JOIN bars p ON p.scheme_code = b.scheme_code AND p.month_start = b.month_start - INTERVAL 1 MONTH
LEFT JOIN closes c ON c.benchmark_id = b.benchmark_id AND c.month_start = b.month_start
LEFT JOIN closes q ON q.benchmark_id = b.benchmark_id AND q.month_start = b.month_start - INTERVAL 1 MONTH"""

OUTPERFORMANCE_STREAKS = f"""
WITH compared AS (
    SELECT scheme_code, month_start, fund_return_pct - benchmark_return_pct > 1e-9 AS won
    FROM ({MONTHLY_PERFORMANCE}) WHERE won IS NOT NULL),
streaks AS (
    SELECT scheme_code, count(*) AS months, min(month_start) AS streak_start
    FROM (SELECT *, year(month_start) * 12 + month(month_start)
                    - row_number() OVER (PARTITION BY scheme_code ORDER BY month_start) AS streak
          FROM compared WHERE won)
    GROUP BY scheme_code, streak
    QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY months DESC, streak_start) = 1)
SELECT scheme_code, count(*) AS months_compared, count(*) FILTER (won) AS months_won,
       coalesce(months, 0) AS longest_streak, streak_start
FROM compared LEFT JOIN streaks USING (scheme_code) GROUP BY ALL"""

CAPTURE_RATIOS = f"""
SELECT scheme_code, benchmark_id,
       count(*) FILTER (x > 0) AS up_months, 100 * avg(y) FILTER (x > 0) / avg(x) FILTER (x > 0) AS up_capture_pct,
       count(*) FILTER (x < 0) AS down_months, 100 * avg(y) FILTER (x < 0) / avg(x) FILTER (x < 0) AS down_capture_pct
FROM (SELECT *, benchmark_return_pct AS x, fund_return_pct AS y FROM ({MONTHLY_PERFORMANCE}))
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY ALL"""

DIRECT_PLAN_ADVANTAGE = rf"""
WITH plans AS (
    SELECT scheme_code, lower(company_name) AS fund_house,
           regexp_extract_all(lower(scheme_name), '[\pL\pM\pN]+') AS words,
           list_max([n FOR n IN range(2, len(words) + 1)
                     IF words[n] IN ('regular', 'direct', 'retail', 'institutional', 'fund')]) AS turn,
           array_to_string(words[:turn - 1], ' ') AS before_plan, words[turn] AS plan,
           regexp_replace(before_plan, '( (growth|payout|dividend|idcw|reinvestment|bonus|plan|option))+$', '') AS fund
    FROM {sql.LATEST_SCHEMES} LEFT JOIN mutual_fund_company USING (company_id))
SELECT fund_house, fund, avg(fund_return_pct) FILTER (plan = 'direct') AS direct_return_pct,
       avg(fund_return_pct) FILTER (plan = 'regular') AS regular_return_pct,
       direct_return_pct - regular_return_pct AS advantage_pct
FROM {_TRAILING_RETURNS_BASE} JOIN plans USING (scheme_code)
WHERE horizon = '1Y' AND priced_on >= {sql.RUN_DATE} - 9
  AND list_contains(words[len(string_split(fund, ' ')) + 1:], 'growth')
GROUP BY fund_house, fund HAVING advantage_pct IS NOT NULL"""

DAILY_NAV_CALENDAR = f"""
WITH series AS MATERIALIZED {sql.PRICE_SERIES},
calendar AS (
    SELECT scheme_code, unnest(generate_series(min(nav_date), max(nav_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM series GROUP BY scheme_code)
SELECT c.*, nav, nav_date AS priced_on
FROM calendar c ASOF JOIN series s ON s.scheme_code = c.scheme_code AND c.calendar_date >= s.nav_date"""

NAV_TRENDS = f"""
SELECT scheme_code, nav_date, nav,
       if(row_number() OVER days >= 50, avg(nav) OVER (days ROWS 49 PRECEDING), NULL) AS average_50,
       if(row_number() OVER days >= 200, avg(nav) OVER (days ROWS 199 PRECEDING), NULL) AS average_200,
       max(nav) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS year_high,
       min(nav) OVER (days RANGE INTERVAL 364 DAYS PRECEDING) AS year_low,
       if(row_number() OVER days > 30, stddev_samp(return_pct) OVER (days ROWS 29 PRECEDING), NULL) AS volatility_30
FROM (SELECT *, (nav / lag(nav) OVER (PARTITION BY scheme_code ORDER BY nav_date) - 1) * 100 AS return_pct
      FROM {sql.PRICE_SERIES})
{sql.SCHEME_WINDOW}"""

ROLLING_YEAR_RETURNS = f"""
WITH series AS MATERIALIZED {sql.PRICE_SERIES},
spans AS (
    SELECT s.scheme_code, s.nav < b.nav AS lost, (s.nav / b.nav - 1) * 100 AS pct
    FROM series s ASOF JOIN series b ON s.scheme_code = b.scheme_code AND s.nav_date - 365 >= b.nav_date)
SELECT scheme_code, count(*) AS windows, count(*) FILTER (lost) AS losing_windows, min(pct) AS worst_pct,
       median(pct) AS median_pct, max(pct) AS best_pct
FROM spans GROUP BY ALL"""

MAX_DRAWDOWN = f"""
WITH series AS MATERIALIZED (SELECT *, max(nav) OVER days AS peak FROM {sql.PRICE_SERIES} {sql.SCHEME_WINDOW}),
troughs AS (
    SELECT scheme_code, {sql.change("nav", "peak")} AS pct, peak, if(nav < peak, nav_date, NULL) AS trough_date
    FROM series QUALIFY row_number() OVER (PARTITION BY scheme_code ORDER BY pct, nav_date) = 1)
SELECT scheme_code, pct AS max_drawdown_pct,
       min(nav_date) FILTER (nav = t.peak AND nav_date < trough_date) AS peak_date, trough_date,
       min(nav_date) FILTER (nav >= t.peak AND nav_date > trough_date) AS recovery_date
FROM troughs t JOIN series USING (scheme_code) GROUP BY ALL"""

PEER_LEADERBOARD = f"""
SELECT benchmark_id, horizon, (row_number() OVER (peer_group ORDER BY fund_return_pct DESC, scheme_code))::INT AS place,
       scheme_code, scheme_name, fund_return_pct, count(*) OVER peer_group AS peers
FROM {_TRAILING_RETURNS_BASE} LEFT JOIN {sql.LATEST_SCHEMES} USING (scheme_code)
WHERE benchmark_id IS NOT NULL AND fund_return_pct IS NOT NULL AND priced_on >= {sql.RUN_DATE} - 9
WINDOW peer_group AS (PARTITION BY benchmark_id, horizon) QUALIFY place <= 10"""

PEER_QUARTILE_MOVES = f"""
WITH quartiles AS MATERIALIZED (
    SELECT scheme_code, benchmark_id, month_start, count(*) OVER peer_group AS n,
           (1 + 4 * (rank() OVER (peer_group ORDER BY fund_return_pct DESC) - 1) // n)::INT AS quartile
    FROM ({MONTHLY_PERFORMANCE}) WHERE benchmark_id IS NOT NULL AND fund_return_pct IS NOT NULL
    WINDOW peer_group AS (PARTITION BY benchmark_id, month_start) QUALIFY n >= 4)
SELECT *, moves / sum(moves) OVER (PARTITION BY benchmark_id, from_quartile) AS share
FROM (SELECT a.benchmark_id, a.quartile AS from_quartile, b.quartile AS to_quartile, count(*) AS moves
      FROM quartiles a
      JOIN quartiles b ON a.scheme_code = b.scheme_code AND b.month_start = a.month_start + INTERVAL 1 MONTH
      GROUP BY ALL)"""

TOP_DAILY_MOVERS = f"""
SELECT nav_date, if(day_return_pct > 0, 'gain', 'loss') AS direction,
       (row_number() OVER (PARTITION BY nav_date, direction ORDER BY abs(day_return_pct) DESC, scheme_code))::INT
       AS place, scheme_code, day_return_pct
FROM ({NAV_RETURNS}) WHERE day_return_pct <> 0 QUALIFY place <= 10"""

FUND_HOUSE_SCORECARD = f"""
SELECT company_name, benchmark_id, count(*) AS schemes, count(*) FILTER (excess_pct > 1e-9) AS beating,
       avg(excess_pct) AS mean_excess_pct
FROM {_TRAILING_RETURNS_BASE} JOIN {sql.LATEST_SCHEMES} USING (scheme_code) JOIN mutual_fund_company USING (company_id)
WHERE horizon = '1Y' AND excess_pct IS NOT NULL GROUP BY ROLLUP (company_name, benchmark_id) HAVING count(*) > 0"""

FUND_HOUSE_INDEX = f"""
SELECT *, 100 * product(1 + median_return_pct / 100) OVER (PARTITION BY amc_code ORDER BY nav_date) AS index_level
FROM (SELECT amc_code, nav_date, count(*) AS schemes, median(return_pct) AS median_return_pct
      FROM {sql.DAILY_RETURNS} WHERE amc_code <> 0 GROUP BY ALL)"""

FUND_HOUSE_TAIL_RISK = f"""
SELECT amc_code, n AS n_returns, rising[(n + 99) // 100] AS p01_pct, rising[(n + 19) // 20] AS p05_pct,
       list_avg(rising[:(n + 19) // 20]) AS shortfall_pct
FROM (SELECT amc_code, count(*) AS n, list(return_pct ORDER BY return_pct) AS rising
      FROM {sql.DAILY_RETURNS} WHERE amc_code <> 0 GROUP BY ALL)"""
