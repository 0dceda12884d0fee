"""Check SQL (DuckDB dialect) for feed monitoring results.

Run by the test suite over the ``region_feed`` and ``supply_feed`` views and
compared with the Spark operators; an independent restatement.
"""

from __future__ import annotations

from caseflow.operators.regions_sql import REGION_PARSED_CTE
from caseflow.operators.supplies_sql import SUPPLY_PARSED_CTE

_BOTH_FEEDS = 'SELECT topic, "partition", "offset", value, "timestamp" FROM region_feed UNION ALL ' \
              'SELECT topic, "partition", "offset", value, "timestamp" FROM supply_feed'

DUPLICATE_DELIVERIES_SQL = f"""
SELECT topic, "partition", "offset", count(*) AS copies,
       count(DISTINCT COALESCE(value, '<null>')) = 1 AND (count(value) = 0 OR count(value) = count(*)) AS same_value
FROM ({_BOTH_FEEDS}) GROUP BY topic, "partition", "offset" HAVING count(*) > 1"""

PARTITION_VOLUME_SQL = f"""
WITH rejected AS (
  (WITH {REGION_PARSED_CTE} SELECT topic, "partition", "offset" FROM parsed WHERE reason IS NOT NULL)
  UNION ALL
  (WITH {SUPPLY_PARSED_CTE} SELECT topic, "partition", "offset" FROM parsed WHERE reason IS NOT NULL)
),
volume AS (
  SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS deliveries,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM ({_BOTH_FEEDS}) GROUP BY topic, "partition"
)
SELECT v.topic, v."partition", v.rows, v.deliveries,
       (SELECT count(*) FROM rejected r WHERE r.topic = v.topic AND r."partition" = v."partition") AS rejects,
       v.first_ts, v.last_ts
FROM volume v"""

FEED_PREVIEW_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", key, value FROM region_feed"""

CRAWL_SESSIONS_SQL = """
WITH arrivals AS (
  SELECT DISTINCT ON (topic, "partition", "offset") key, "timestamp" AS ts FROM region_feed
),
marked AS (
  SELECT key, ts, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 10 MINUTE THEN 1 ELSE 0 END AS new
  FROM arrivals WINDOW w AS (PARTITION BY key ORDER BY ts)
),
numbered AS (
  SELECT key, ts, sum(new) OVER (PARTITION BY key ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS messages FROM numbered GROUP BY key, session"""

SUPPLY_HOURLY_MOVEMENTS_SQL = f"""
WITH {SUPPLY_PARSED_CTE}
SELECT name, date_trunc('hour', "timestamp") AS window_start, count(*) AS movements,
       CAST(SUM(storage) AS BIGINT) AS net_storage
FROM signed GROUP BY ALL"""

IMPORT_TOTALS_RANKED_SQL = f"""
WITH {REGION_PARSED_CTE},
totals AS (
  SELECT datetime, provinceShortName, pid, CAST(SUM(confirmedCount) AS BIGINT) AS confirmedCount
  FROM cities WHERE cityName = '境外输入' GROUP BY ALL
)
SELECT *, CAST(rank() OVER (ORDER BY confirmedCount DESC) AS INTEGER) AS rank FROM totals"""

UPSERTED_HISTORY_DAYS_SQL = f"""
WITH {REGION_PARSED_CTE}
SELECT locationId, dateId, datetime, "offset", provinceShortName, confirmedIncr, confirmedCount,
       currentConfirmedCount, suspectedCount, curedCount, deadCount
FROM latest_history"""
