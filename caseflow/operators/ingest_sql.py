"""Check SQL (DuckDB dialect) for the crawl ingest results.

Run by the test suite over the ``crawl_pages`` and ``history_docs`` views and
compared with the Spark operators; an independent restatement, not a library
code path. DuckDB's regular expressions have no back-references, so the two
quote styles of the id attribute are spelled out.
"""

from __future__ import annotations

from caseflow.operators.regions_sql import _count, _integer, _text

_LEVELS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
_SCRIPT = r"""(?s)<script\b[^>]*?\sid\s*=\s*(?:"getAreaStat"|''getAreaStat'')[^>]*>(.*?)</script>"""
_LOCAL_DATE = "strftime(timezone('Asia/Shanghai', {ts}), '%Y-%m-%d')"

# Pages with payload, reject reason and province elements; newest history document per URL and date.
CRAWL_CTE = f"""
pages AS (
  SELECT row_number() OVER () AS page_row, url, fetched_at, body,
         regexp_matches(body, '{_SCRIPT}') AS has_script,
         CASE WHEN body IS NULL THEN '' ELSE regexp_extract(regexp_extract(body, '{_SCRIPT}', 1), '(?s)\\[.*\\]', 0) END
           AS payload
  FROM crawl_pages
),
arrays AS (
  SELECT *, CASE WHEN payload <> '' AND json_valid(payload) THEN
              CASE WHEN json_type(payload) = 'ARRAY' THEN payload::JSON END END AS arr
  FROM pages
),
elements AS (
  SELECT page_row, url, fetched_at, unnest(json_extract(arr, '$[*]')) AS p FROM arrays WHERE arr IS NOT NULL
),
element_check AS (
  SELECT page_row, bool_and(json_type(p) = 'OBJECT') AS all_objects FROM elements GROUP BY page_row
),
page_status AS (
  SELECT a.*,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT has_script THEN 'no_script'
         WHEN payload = '' THEN 'no_array'
         WHEN arr IS NULL OR NOT COALESCE(c.all_objects, true) THEN 'bad_json'
    END AS reason
  FROM arrays a LEFT JOIN element_check c USING (page_row)
),
provinces AS (
  SELECT e.page_row, e.url, e.fetched_at, {_LOCAL_DATE.format(ts='e.fetched_at')} AS datetime,
         {_text('p', 'provinceName')} AS provinceName, {_text('p', 'provinceShortName')} AS provinceShortName,
         {_integer('p', 'locationId', 'INTEGER')} AS locationId, {_text('p', 'statisticsData')} AS statisticsData,
         CAST(COALESCE(json_array_length(p, '$.cities'), 0) AS INTEGER) AS n_cities,
         {", ".join(f"{_count('p', m)} AS {m}" for m in _LEVELS)}, p
  FROM elements e JOIN page_status s USING (page_row) WHERE s.reason IS NULL
),
city_elements AS (
  SELECT url, fetched_at, datetime, provinceName, provinceShortName, locationId AS pid,
         unnest(json_extract(p, '$.cities[*]')) AS c
  FROM provinces
),
cities AS (
  SELECT url, fetched_at, datetime, provinceName, provinceShortName, {_text('c', 'cityName')} AS cityName,
         {_integer('c', 'locationId', 'INTEGER')} AS locationId, pid,
         {", ".join(f"{_count('c', m)} AS {m}" for m in _LEVELS)}
  FROM city_elements
),
docs_dated AS (
  SELECT url, {_LOCAL_DATE.format(ts='fetched_at')} AS doc_date, fetched_at, body FROM history_docs
),
docs AS (
  SELECT url, doc_date, body,
    CASE WHEN body IS NULL THEN 'null_body'
         WHEN NOT json_valid(body) THEN 'bad_json'
         WHEN json_type(body) <> 'OBJECT' THEN 'bad_json'
         WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
    END AS reason
  FROM docs_dated
  QUALIFY row_number() OVER (PARTITION BY url, doc_date ORDER BY fetched_at DESC, body DESC) = 1
),
attached AS (
  SELECT p.url, p.fetched_at, p.datetime, p.provinceShortName, p.locationId, p.statisticsData AS history_url,
         CASE WHEN d.url IS NOT NULL AND d.reason IS NULL THEN CAST(json_extract(d.body, '$.data') AS VARCHAR)
              ELSE '[]' END AS statisticsData,
         CAST(CASE WHEN d.url IS NOT NULL AND d.reason IS NULL THEN json_array_length(d.body, '$.data') ELSE 0 END
              AS INTEGER) AS history_days,
         CASE WHEN d.url IS NULL THEN 'missing' ELSE d.reason END AS history_reason,
         {", ".join(f"p.{m}" for m in _LEVELS)}
  FROM provinces p LEFT JOIN docs d ON p.statisticsData = d.url AND p.datetime = d.doc_date
)"""


def _with(body: str) -> str:
    return f"WITH {CRAWL_CTE}\n{body}"


EXTRACT_AREA_JSON_SQL = _with("SELECT url, fetched_at, payload FROM pages")
PAGE_REJECTS_SQL = _with("SELECT url, fetched_at, reason FROM page_status WHERE reason IS NOT NULL")
PARSE_PROVINCES_SQL = _with(
    "SELECT url, fetched_at, datetime, provinceName, provinceShortName, locationId, statisticsData, n_cities, "
    + ", ".join(_LEVELS) + " FROM provinces"
)
FLATTEN_CITIES_SQL = _with("SELECT * FROM cities")
ATTACH_HISTORY_SQL = _with(
    "SELECT url, fetched_at, datetime, provinceShortName, locationId, statisticsData, history_days, "
    + ", ".join(_LEVELS) + " FROM attached"
)
HISTORY_FETCH_FAILURES_SQL = _with(
    "SELECT url, fetched_at, locationId, history_url, history_reason AS reason FROM attached "
    "WHERE history_reason IS NOT NULL"
)
CRAWL_NATIONAL_SUMMARY_SQL = _with(
    "SELECT datetime, " + ", ".join(f"CAST(SUM({m}) AS BIGINT) AS {m}" for m in _LEVELS) + " FROM ("
    " SELECT * FROM provinces QUALIFY row_number() OVER (PARTITION BY datetime, locationId"
    " ORDER BY fetched_at DESC, confirmedCount DESC, currentConfirmedCount DESC) = 1) GROUP BY datetime"
)
