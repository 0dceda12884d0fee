"""Check SQL (DuckDB dialect) for the analytics over the region feed.

Built on the decoding CTE of :mod:`caseflow.operators.regions_sql`; run by the
test suite and compared with the Spark operators.
"""

from __future__ import annotations

from caseflow.operators.regions_sql import REGION_PARSED_CTE
from caseflow.operators.supplies_sql import SUPPLY_PARSED_CTE


def _with(extra: str, body: str) -> str:
    extra = f",\n{extra}" if extra else ""
    return f"WITH {REGION_PARSED_CTE}{extra}\n{body}"


_DAYS = """days AS (
  SELECT *, CAST(try_strptime(dateId, '%Y%m%d') AS DATE) AS day FROM latest_history
  WHERE try_strptime(dateId, '%Y%m%d') IS NOT NULL
)"""

_TREND_DAYS = """trend_days AS (
  SELECT *, CAST(try_strptime(dateId, '%Y%m%d') AS DATE) AS day FROM trend
  WHERE try_strptime(dateId, '%Y%m%d') IS NOT NULL
)"""

HISTORY_GAP_FILL_SQL = _with(
    _DAYS + """,
bounds AS (SELECT locationId, min(day) AS lo, max(day) AS hi FROM days GROUP BY locationId),
calendar AS (
  SELECT locationId, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds
)""",
    """SELECT c.locationId, strftime(c.day, '%Y%m%d') AS dateId,
  CASE WHEN d.day IS NULL THEN 0 ELSE d.confirmedIncr END AS confirmedIncr,
  last_value(d.confirmedCount IGNORE NULLS) OVER w AS confirmedCount,
  last_value(d.curedCount IGNORE NULLS) OVER w AS curedCount,
  last_value(d.deadCount IGNORE NULLS) OVER w AS deadCount,
  d.day IS NULL AS filled
FROM calendar c LEFT JOIN days d ON c.locationId = d.locationId AND c.day = d.day
WINDOW w AS (PARTITION BY c.locationId ORDER BY c.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
)

HISTORY_CONSISTENCY_CHECK_SQL = _with(
    _DAYS,
    """SELECT d.locationId, d.dateId, d.confirmedIncr, d.confirmedCount - p.confirmedCount AS expected
FROM days d JOIN days p ON p.locationId = d.locationId AND p.day = d.day - INTERVAL 1 DAY
WHERE d.confirmedIncr <> d.confirmedCount - p.confirmedCount""",
)

PROVINCE_DAILY_SERIES_SQL = _with(
    _DAYS,
    """SELECT locationId, dateId, confirmedIncr, confirmedCount, curedCount, deadCount,
  confirmedCount - lag(confirmedCount) OVER w AS derived_incr,
  CAST(day - lag(day) OVER w AS INTEGER) AS gap_days
FROM days WINDOW w AS (PARTITION BY locationId ORDER BY day)""",
)

CITY_PROVINCE_GAP_SQL = _with(
    "",
    """SELECT p.datetime, p.locationId, p.confirmedCount AS province_confirmed,
  CAST(SUM(c.confirmedCount) AS BIGINT) AS city_confirmed,
  CAST(p.confirmedCount - SUM(c.confirmedCount) AS BIGINT) AS gap, count(*) AS cities
FROM latest_provinces p JOIN latest_cities c ON c.pid = p.locationId AND c.datetime = p.datetime
GROUP BY p.datetime, p.locationId, p.confirmedCount""",
)

HISTORY_REVISIONS_SQL = _with(
    "",
    """SELECT locationId, dateId, count(*) AS versions, min(first_datetime) AS first_datetime,
  max(last_datetime) AS last_datetime
FROM (SELECT locationId, dateId, confirmedIncr, confirmedCount, suspectedCount, curedCount, deadCount,
             min(datetime) AS first_datetime, max(datetime) AS last_datetime
      FROM history GROUP BY ALL)
GROUP BY locationId, dateId HAVING count(*) > 1""",
)

CRAWL_COVERAGE_SQL = _with(
    """dates AS (SELECT datetime FROM provinces UNION SELECT datetime FROM cities),
p AS (SELECT datetime, count(DISTINCT locationId) AS provinces, count(*) AS province_deliveries
      FROM provinces GROUP BY datetime),
c AS (SELECT datetime, count(*) AS cities FROM latest_cities GROUP BY datetime),
e AS (SELECT datetime, count(*) FILTER (WHERE statisticsData = '[]') AS empty_histories
      FROM latest_provinces GROUP BY datetime)""",
    """SELECT d.datetime, COALESCE(p.provinces, 0) AS provinces, COALESCE(p.province_deliveries, 0) AS province_deliveries,
  COALESCE(c.cities, 0) AS cities, COALESCE(e.empty_histories, 0) AS empty_histories
FROM dates d LEFT JOIN p ON p.datetime IS NOT DISTINCT FROM d.datetime
LEFT JOIN c ON c.datetime IS NOT DISTINCT FROM d.datetime LEFT JOIN e ON e.datetime IS NOT DISTINCT FROM d.datetime""",
)

LATE_CRAWL_ARRIVALS_SQL = _with(
    "",
    """SELECT locationId, "partition", "offset", datetime, newer_datetime FROM (
  SELECT *, max(datetime) OVER (PARTITION BY locationId ORDER BY "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newer_datetime
  FROM provinces) WHERE datetime < newer_datetime""",
)

NATIONAL_TREND_7DAY_SQL = _with(
    _TREND_DAYS,
    """SELECT t.dateId, t.confirmedIncr, CAST(avg(w.confirmedIncr) AS DOUBLE) AS avg7, CAST(count(*) AS INTEGER) AS days_in_window
FROM trend_days t JOIN trend_days w ON w.day BETWEEN t.day - INTERVAL 6 DAY AND t.day
GROUP BY t.dateId, t.confirmedIncr""",
)

PROVINCE_INCR_RANK_SQL = _with(
    "",
    """SELECT dateId, locationId, confirmedIncr,
  CAST(rank() OVER (PARTITION BY dateId ORDER BY confirmedIncr DESC) AS INTEGER) AS rank,
  count(*) OVER (PARTITION BY dateId) AS provinces
FROM latest_history""",
)

WEEKLY_NATIONAL_TREND_SQL = _with(
    _TREND_DAYS,
    """SELECT strftime(date_trunc('week', day), '%Y-%m-%d') AS week_start, CAST(SUM(confirmedIncr) AS BIGINT) AS new_confirmed,
  CAST(count(*) AS INTEGER) AS days, arg_max(confirmedCount, day) AS end_confirmed
FROM trend_days GROUP BY 1""",
)

DOUBLING_TIME_SQL = _with(
    _DAYS + """,
newest AS (SELECT locationId, arg_max(dateId, day) AS last_day, max(day) AS last, arg_max(confirmedCount, day) AS c
           FROM days GROUP BY locationId),
halves AS (SELECT d.locationId, arg_max(d.dateId, d.day) AS half_day, max(d.day) AS half
           FROM days d JOIN newest n ON d.locationId = n.locationId
           WHERE d.day < n.last AND 2 * d.confirmedCount <= n.c GROUP BY d.locationId)""",
    """SELECT n.locationId, n.last_day, n.c AS confirmedCount, h.half_day,
  CAST(n.last - h.half AS INTEGER) AS doubling_days
FROM newest n LEFT JOIN halves h ON h.locationId = n.locationId""",
)

IMPORT_SHARE_OF_PROVINCE_SQL = _with(
    "",
    """SELECT i.datetime, i.pid, i.confirmedCount AS imported, s.confirmedCount AS total,
  CASE WHEN s.confirmedCount = 0 THEN NULL
       ELSE CAST(100 * i.confirmedCount AS DOUBLE) / CAST(s.confirmedCount AS DOUBLE) END AS share
FROM imports_latest i JOIN snapshot s ON s.datetime = i.datetime AND s.locationId = i.pid""",
)

SURGE_ALERTS_SQL = _with(
    _DAYS,
    """SELECT d.locationId, d.dateId, any_value(d.provinceShortName) AS provinceShortName,
  any_value(d.confirmedIncr) AS confirmedIncr, avg(b.confirmedIncr) AS baseline_mean,
  stddev_samp(b.confirmedIncr) AS baseline_sd
FROM days d JOIN days b ON b.locationId = d.locationId AND b.day BETWEEN d.day - INTERVAL 7 DAY AND d.day - INTERVAL 1 DAY
GROUP BY d.locationId, d.dateId
HAVING count(*) = 7 AND any_value(d.confirmedIncr) > avg(b.confirmedIncr) + 3 * stddev_samp(b.confirmedIncr)""",
)

CITY_NEW_CASES_SQL = _with(
    "",
    """SELECT c.datetime, c.provinceShortName, c.cityName, max(p.datetime) AS previous_datetime, c.confirmedCount,
  c.confirmedCount - max_by(p.confirmedCount, p.datetime) AS new_cases
FROM latest_cities c JOIN latest_cities p
  ON p.provinceShortName = c.provinceShortName AND p.cityName = c.cityName AND p.datetime < c.datetime
GROUP BY c.datetime, c.provinceShortName, c.cityName, c.confirmedCount""",
)

DEMAND_FOLLOWS_CASES_SQL = f"""
WITH national AS (
  WITH {REGION_PARSED_CTE}
  SELECT CAST(try_strptime(dateId, '%Y%m%d') AS DATE) AS day, confirmedIncr AS cases FROM trend
),
daily AS (
  WITH {SUPPLY_PARSED_CTE}
  SELECT name, CAST(timezone('Asia/Shanghai', "timestamp") AS DATE) AS day, -sum(needs) AS demand FROM signed GROUP BY ALL
),
calendar AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM daily),
pairs AS (
  SELECT name, lag_days, c.day, n.cases, CASE WHEN n.cases IS NOT NULL THEN COALESCE(d.demand, 0) END AS demand
  FROM (SELECT DISTINCT name FROM daily) CROSS JOIN range(15) AS lags(lag_days) CROSS JOIN calendar c
  LEFT JOIN daily d USING (name, day)
  LEFT JOIN national n ON n.day = c.day - CAST(lag_days AS INTEGER)
)
SELECT name, CAST(lag_days AS INTEGER) AS lag_days, count(cases) AS days,
  CASE WHEN min(cases) < max(cases) AND min(demand) < max(demand) THEN corr(CAST(demand AS DOUBLE), cases) END AS correlation
FROM pairs GROUP BY ALL"""
