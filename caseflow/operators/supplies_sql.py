"""Check SQL (DuckDB dialect) for the supply ledger results.

Run by the test suite over the ``supply_feed`` view and compared with the
Spark operators; an independent restatement, not a library code path.
"""

from __future__ import annotations

_KIND_OK = "json_extract_string(j, '$.from') IN ('采购', '下拨', '捐赠', '消耗', '需求')"
_COUNT_TEXT = "json_extract_string(j, '$.count')"
_COUNT = f"(CASE WHEN regexp_full_match({_COUNT_TEXT}, '-?[0-9]+') THEN TRY_CAST({_COUNT_TEXT} AS BIGINT) END)"

# Every supply delivery once, with its decoded movement, reject reason and signed columns.
SUPPLY_PARSED_CTE = f"""
deliveries AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM supply_feed
),
objects AS (
  SELECT *, CASE WHEN json_valid(value) THEN CASE WHEN json_type(value) = 'OBJECT' THEN value::JSON END END AS j
  FROM deliveries
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE
      WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL THEN 'malformed'
      WHEN json_extract_string(j, '$.name') IS NULL OR json_type(j, '$.name') <> 'VARCHAR' THEN 'missing_name'
      WHEN {_COUNT} IS NULL THEN 'bad_count'
      WHEN NOT COALESCE({_KIND_OK}, false) THEN 'unknown_kind'
    END AS reason,
    json_extract_string(j, '$.name') AS name,
    json_extract_string(j, '$.from') AS kind,
    {_COUNT} AS count
  FROM objects
),
movements AS (SELECT "partition", "offset", "timestamp", name, kind, count FROM parsed WHERE reason IS NULL),
signed AS (
  SELECT "partition", "offset", "timestamp", name,
    CASE WHEN kind = '采购' THEN count ELSE 0 END AS buy,
    CASE WHEN kind = '下拨' THEN count ELSE 0 END AS assign,
    CASE WHEN kind = '捐赠' THEN count ELSE 0 END AS donate,
    CASE WHEN kind = '消耗' THEN -count ELSE 0 END AS consume,
    CASE WHEN kind = '需求' THEN -count ELSE 0 END AS needs,
    CASE WHEN kind IN ('采购', '下拨', '捐赠') THEN count ELSE -count END AS storage
  FROM movements
),
ledger AS (
  SELECT name, CAST(SUM(buy) AS BIGINT) AS buy, CAST(SUM(assign) AS BIGINT) AS assign,
         CAST(SUM(donate) AS BIGINT) AS donate, CAST(SUM(consume) AS BIGINT) AS consume,
         CAST(SUM(needs) AS BIGINT) AS needs, CAST(SUM(storage) AS BIGINT) AS storage
  FROM signed GROUP BY name
)"""


def _with(body: str) -> str:
    return f"WITH {SUPPLY_PARSED_CTE}\n{body}"


DECODE_SUPPLIES_SQL = _with('SELECT "partition", "offset", name, kind, count FROM movements')
SUPPLY_REJECTS_SQL = _with('SELECT topic, "partition", "offset", reason FROM parsed WHERE reason IS NOT NULL')
SIGNED_MOVEMENTS_SQL = _with(
    'SELECT "partition", "offset", name, buy, assign, donate, consume, needs, storage FROM signed'
)
SUPPLY_LEDGER_SQL = _with("SELECT * FROM ledger")
STOCK_ALERTS_SQL = _with(
    "SELECT name, storage, -storage AS shortfall, CAST(rank() OVER (ORDER BY -storage DESC) AS INTEGER) AS rank "
    "FROM ledger WHERE storage < 0"
)
SUPPLY_DAILY_LEDGER_SQL = _with(
    "SELECT name, day, day_in, day_out, "
    "CAST(SUM(day_storage) OVER (PARTITION BY name ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS storage_to_date "
    "FROM (SELECT name, strftime(timezone('Asia/Shanghai', \"timestamp\"), '%Y-%m-%d') AS day, "
    "CAST(SUM(buy + assign + donate) AS BIGINT) AS day_in, CAST(SUM(consume + needs) AS BIGINT) AS day_out, "
    "SUM(storage) AS day_storage FROM signed GROUP BY ALL)"
)
APPROX_ITEM_HEAVY_HITTERS_SQL = _with(
    "SELECT name, count(*) AS movements FROM movements GROUP BY name "
    "HAVING count(*) >= 0.05 * (SELECT count(*) FROM movements)"
)
SUPPLY_FEED_PROGRESS_SQL = (
    "SELECT topic, \"partition\", 'SparkKafka' AS groupid, max(\"offset\") + 1 AS \"offset\" "
    "FROM supply_feed GROUP BY topic, \"partition\""
)
SUPPLY_REPORT_SQL = _with(
    'SELECT name, buy AS "采购", assign AS "下拨", donate AS "捐赠", consume AS "消耗", needs AS "需求", '
    'storage AS "库存" FROM ledger'
)
