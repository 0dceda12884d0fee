"""Check SQL (DuckDB dialect) for the region feed results.

These statements restate what the region operators return in plain SQL over
the input tables registered as views (``region_feed``). The test suite runs
them in DuckDB and compares the rows with the Spark results, so each is an
independent second implementation, not a code path of the library.
"""

from __future__ import annotations

_LEVELS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
_HISTORY = ["confirmedIncr", "confirmedCount", "currentConfirmedCount", "suspectedCount", "curedCount", "deadCount"]
_TREND = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]


def _text(doc: str, member: str) -> str:
    return f"json_extract_string({doc}, '$.{member}')"


def _integer(doc: str, member: str, kind: str = "BIGINT") -> str:
    """The member as an integer of ``kind`` when it is a JSON integer or a string of digits."""
    t = _text(doc, member)
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {kind}) END)"


def _valid(doc: str, member: str, kind: str = "BIGINT") -> str:
    return f"({_text(doc, member)} IS NULL OR {_integer(doc, member, kind)} IS NOT NULL)"


def _count(doc: str, member: str) -> str:
    return f"COALESCE({_integer(doc, member)}, 0)"


_NUMBERS_OK = " AND ".join(
    [_valid("j", "locationId", "INTEGER"), _valid("j", "pid", "INTEGER")] + [_valid("j", m) for m in _LEVELS]
)

# Every delivery once, with its decoded record and reject reason.
REGION_PARSED_CTE = f"""
deliveries AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp", value
  FROM region_feed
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
      WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number'
      WHEN {_text('j', 'statisticsData')} IS NULL AND {_text('j', 'cityName')} IS NULL THEN 'no_level'
      WHEN {_text('j', 'statisticsData')} IS NOT NULL
           AND ({_text('j', 'locationId')} IS NULL OR {_text('j', 'datetime')} IS NULL) THEN 'missing_key'
      WHEN {_text('j', 'statisticsData')} IS NULL
           AND ({_text('j', 'datetime')} IS NULL OR {_text('j', 'provinceShortName')} IS NULL) THEN 'missing_key'
    END AS reason,
    {_text('j', 'provinceName')} AS provinceName,
    {_text('j', 'provinceShortName')} AS provinceShortName,
    {_text('j', 'cityName')} AS cityName,
    {_integer('j', 'locationId', 'INTEGER')} AS locationId,
    {_integer('j', 'pid', 'INTEGER')} AS pid,
    {_text('j', 'statisticsData')} AS statisticsData,
    {_text('j', 'datetime')} AS datetime,
    {", ".join(f"{_count('j', m)} AS {m}" for m in _LEVELS)}
  FROM objects
),
decoded AS (
  SELECT "partition", "offset", provinceName, provinceShortName, cityName, locationId, pid, statisticsData,
         datetime, {", ".join(_LEVELS)}
  FROM parsed WHERE reason IS NULL
),
provinces AS (SELECT * FROM decoded WHERE statisticsData IS NOT NULL),
cities AS (SELECT * FROM decoded WHERE statisticsData IS NULL),
latest_provinces AS (
  SELECT * FROM provinces
  QUALIFY row_number() OVER (PARTITION BY datetime, locationId ORDER BY "offset" DESC, "partition" DESC) = 1
),
latest_cities AS (
  SELECT * FROM cities
  QUALIFY row_number() OVER (PARTITION BY datetime, provinceShortName, cityName
                             ORDER BY "offset" DESC, "partition" DESC) = 1
),
history_arrays AS (
  SELECT "partition", "offset", datetime, locationId, provinceShortName, statisticsData::JSON AS arr
  FROM provinces
  WHERE json_valid(statisticsData) AND json_type(statisticsData) = 'ARRAY'
),
history_elements AS (
  SELECT "partition", "offset", datetime, locationId, provinceShortName, unnest(json_extract(arr, '$[*]')) AS e
  FROM history_arrays
),
history_checked AS (
  SELECT *, bool_and(json_type(e) = 'OBJECT') OVER (PARTITION BY "partition", "offset") AS all_objects
  FROM history_elements
),
history AS (
  SELECT "partition", "offset", datetime, locationId, provinceShortName,
         CAST({_integer('e', 'dateId')} AS VARCHAR) AS dateId,
         {", ".join(f"{_count('e', m)} AS {m}" for m in _HISTORY)}
  FROM history_checked WHERE all_objects
),
latest_history AS (
  SELECT * FROM history
  QUALIFY row_number() OVER (PARTITION BY locationId, dateId
                             ORDER BY datetime DESC, "offset" DESC, "partition" DESC, provinceShortName DESC,
                                      {", ".join(f"{m} DESC" for m in _HISTORY)}) = 1
),
imports_latest AS (
  SELECT datetime, provinceShortName, pid, CAST(SUM(confirmedCount) AS BIGINT) AS confirmedCount
  FROM latest_cities WHERE cityName = '境外输入' GROUP BY ALL
),
snapshot AS (
  SELECT datetime, locationId, provinceShortName, {", ".join(_LEVELS)} FROM latest_provinces
),
summary AS (
  SELECT datetime, {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in _LEVELS)}
  FROM latest_provinces GROUP BY datetime
),
trend AS (
  SELECT dateId, {", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in _TREND)}
  FROM latest_history GROUP BY dateId
)"""


def _with(body: str) -> str:
    return f"WITH {REGION_PARSED_CTE}\n{body}"


_REGION_COLUMNS = (
    '"partition", "offset", provinceName, provinceShortName, cityName, locationId, pid, statisticsData, datetime, '
    + ", ".join(_LEVELS)
)
_HISTORY_COLUMNS = '"partition", "offset", datetime, locationId, provinceShortName, dateId, ' + ", ".join(_HISTORY)

DECODE_REGIONS_SQL = _with("SELECT * FROM decoded")
REGION_REJECTS_SQL = _with('SELECT topic, "partition", "offset", reason FROM parsed WHERE reason IS NOT NULL')
PROVINCE_RECORDS_SQL = _with("SELECT * FROM provinces")
CITY_RECORDS_SQL = _with("SELECT * FROM cities")
EXPLODE_HISTORY_SQL = _with(f"SELECT {_HISTORY_COLUMNS} FROM history")
LATEST_PROVINCE_ROWS_SQL = _with(f"SELECT {_REGION_COLUMNS} FROM latest_provinces")
LATEST_CITY_ROWS_SQL = _with(f"SELECT {_REGION_COLUMNS} FROM latest_cities")
LATEST_HISTORY_DAYS_SQL = _with(f"SELECT {_HISTORY_COLUMNS} FROM latest_history")

NATIONAL_SUMMARY_SQL = _with("SELECT * FROM summary")
NATIONAL_SUMMARY_ADDITIVE_SQL = _with(
    f"SELECT datetime, {', '.join(f'CAST(SUM({m}) AS BIGINT) AS {m}' for m in _LEVELS)} FROM provinces GROUP BY datetime"
)
NATIONAL_TREND_SQL = _with("SELECT * FROM trend")
NATIONAL_TREND_ADDITIVE_SQL = _with(
    f"SELECT dateId, {', '.join(f'CAST(SUM({m}) AS BIGINT) AS {m}' for m in _TREND)} FROM history GROUP BY dateId"
)
IMPORTED_CASES_SQL = _with("SELECT * FROM imports_latest")
IMPORTED_CASES_ADDITIVE_SQL = _with(
    "SELECT datetime, provinceShortName, pid, CAST(SUM(confirmedCount) AS BIGINT) AS confirmedCount "
    "FROM cities WHERE cityName = '境外输入' GROUP BY ALL"
)
RANK_IMPORTS_SQL = _with(
    "SELECT *, CAST(rank() OVER (ORDER BY confirmedCount DESC) AS INTEGER) AS rank FROM imports_latest"
)
PROVINCE_SNAPSHOT_SQL = _with("SELECT * FROM snapshot")
BEIJING_CITY_SNAPSHOT_SQL = _with(
    f"SELECT datetime, provinceShortName, cityName, locationId, {', '.join(_LEVELS)} "
    "FROM latest_cities WHERE provinceShortName = '北京'"
)

_TOP_IMPORTS = """
top_day AS (
  SELECT datetime FROM imports_latest GROUP BY datetime ORDER BY count(*) DESC, datetime DESC LIMIT 1
),
top_rows AS (
  SELECT CAST(row_number() OVER (ORDER BY confirmedCount DESC, provinceShortName ASC, pid ASC) AS INTEGER) AS position,
         provinceShortName AS name, confirmedCount AS value
  FROM imports_latest WHERE datetime = (SELECT datetime FROM top_day)
  ORDER BY confirmedCount DESC, provinceShortName ASC, pid ASC LIMIT 10
)"""

TOP_IMPORTS_SQL = _with(f", {_TOP_IMPORTS}\nSELECT * FROM top_rows")
IMPORT_SHARE_REPORT_SQL = _with(
    f", {_TOP_IMPORTS}\nSELECT position, name, value, "
    "CASE WHEN SUM(value) OVER () = 0 THEN NULL "
    "ELSE CAST(100 * value AS DOUBLE) / CAST(SUM(value) OVER () AS DOUBLE) END AS share FROM top_rows"
)
SUMMARY_REPORT_SQL = _with("SELECT * FROM summary WHERE datetime = (SELECT max(datetime) FROM summary)")
PROVINCE_MAP_REPORT_SQL = _with(
    "SELECT provinceShortName AS name, confirmedCount AS value FROM snapshot "
    "WHERE datetime = (SELECT max(datetime) FROM snapshot)"
)
TOP_PROVINCES_SQL = _with(
    "SELECT datetime, CAST(position AS INTEGER) AS position, locationId, provinceShortName, confirmedCount FROM ("
    " SELECT *, row_number() OVER (PARTITION BY datetime ORDER BY confirmedCount DESC, provinceShortName ASC,"
    " locationId ASC) AS position FROM snapshot) WHERE position <= 10"
)
REGION_FEED_PROGRESS_SQL = (
    "SELECT topic, \"partition\", 'SparkKafka' AS groupid, max(\"offset\") + 1 AS \"offset\" "
    "FROM region_feed GROUP BY topic, \"partition\""
)
TREND_REPORT_SQL = _with(
    'SELECT dateId, confirmedIncr AS "新增确诊", confirmedCount AS "累计确诊", suspectedCount AS "疑似病例", '
    'curedCount AS "累计治愈", deadCount AS "累计死亡" FROM trend ORDER BY dateId'
)
