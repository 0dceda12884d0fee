"""Decoding the region feed into province, city and daily-history records.

A region message is one JSON object describing either a province (it carries
``statisticsData``, the province's daily history as JSON text) or a city (it
carries ``cityName``). Each captured delivery is identified by
``(topic, partition, offset)``; a redelivered message repeats that triple and
must count once.

Decoding runs before any shuffle: the JSON is parsed in the scan stage, and
only the decoded columns an operator needs travel through the exchange that
removes redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.functions.columns import (
    evaluate_once,
    integer_sql,
    integer_text,
    json_object,
    json_objects,
    lenient_count,
    lenient_count_sql,
    valid_integer_sql,
)
from caseflow.operators.latest import latest_per_key
from caseflow.schemas import (
    DELIVERY_KEY,
    HISTORY_COLUMNS,
    HISTORY_ELEMENT_JSON,
    HISTORY_MEASURES,
    LEVELS,
    RECORD_COLUMNS,
    REGION_COLUMNS,
    REGION_JSON,
)

_NUMBERS_OK = " AND ".join(
    [valid_integer_sql("_j.locationId", "INT"), valid_integer_sql("_j.pid", "INT")]
    + [valid_integer_sql(f"_j.{m}") for m in LEVELS]
)

# First failing check of a region message, or NULL when it decodes.
_REASON_SQL = f"""CASE
  WHEN _null THEN 'null_value'
  WHEN _j IS NULL THEN 'malformed'
  WHEN NOT ({_NUMBERS_OK}) THEN 'bad_number'
  WHEN _j.statisticsData IS NULL AND _j.cityName IS NULL THEN 'no_level'
  WHEN CASE WHEN _j.statisticsData IS NOT NULL THEN _j.locationId IS NULL OR _j.datetime IS NULL
            ELSE _j.datetime IS NULL OR _j.provinceShortName IS NULL END THEN 'missing_key'
END"""

_DECODED_SQL = [
    "topic", "`partition`", "`offset`", "key", "`timestamp`",
    f"{_REASON_SQL} AS reason",
    "_j.provinceName AS provinceName",
    "_j.provinceShortName AS provinceShortName",
    "_j.cityName AS cityName",
    f"{integer_sql('_j.locationId', 'INT')} AS locationId",
    f"{integer_sql('_j.pid', 'INT')} AS pid",
    "_j.statisticsData AS statisticsData",
    "_j.datetime AS datetime",
] + [f"{lenient_count_sql('_j.' + m)} AS {m}" for m in LEVELS]


def parse_region_messages(feed: DataFrame) -> DataFrame:
    """Every feed row with its decoded record and a reject ``reason``.

    Reasons, first failing check wins: ``null_value``, ``malformed`` (not a
    JSON object), ``bad_number`` (a measure or id that is not an integer),
    ``no_level`` (neither a history nor a city name), ``missing_key``.
    Redeliveries are not removed here; callers that count deliveries call
    :func:`decode_regions` or :func:`region_rejects`, and callers that keep
    the newest row per key need no de-duplication at all, because copies of
    a delivery are identical.
    """
    j = json_object(F.col("value"), REGION_JSON)
    parsed = feed.select(*DELIVERY_KEY, "key", "timestamp", F.col("value").isNull().alias("_null"),
                         evaluate_once(j).alias("_j"))
    return parsed.selectExpr(*_DECODED_SQL)


def _records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def decode_regions(feed: DataFrame) -> DataFrame:
    """Typed province-or-city records, one per distinct delivery that decodes.

    Columns: partition, offset, provinceName, provinceShortName, cityName,
    locationId, pid, statisticsData, datetime and the five case levels
    (BIGINT; an absent measure is 0, ids stay NULL when absent).
    """
    recs = _records(parse_region_messages(feed))
    return recs.dropDuplicates(DELIVERY_KEY).select(*REGION_COLUMNS)


def region_rejects(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot become records, with the first failing reason.

    Reasons: ``null_value``, ``malformed`` (not a JSON object), ``bad_number``
    (a measure or id that is not an integer), ``no_level`` (neither a history
    nor a city name) and ``missing_key``.
    """
    bad = parse_region_messages(feed).where(F.col("reason").isNotNull())
    return bad.select(*DELIVERY_KEY, "reason").dropDuplicates(DELIVERY_KEY)


def _distinct_deliveries(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per delivery. Only ``columns`` and the delivery key are shuffled."""
    return rows.select(*dict.fromkeys(DELIVERY_KEY + columns)).dropDuplicates(DELIVERY_KEY).select(*columns)


def province_records(feed: DataFrame, columns: list[str] = REGION_COLUMNS) -> DataFrame:
    """Decoded records that carry a history (``"[]"`` counts as one)."""
    return _distinct_deliveries(_records(parse_region_messages(feed)).where(F.col("statisticsData").isNotNull()), columns)


def city_records(feed: DataFrame, columns: list[str] = REGION_COLUMNS) -> DataFrame:
    """Decoded records without a history: cities, pseudo-cities included."""
    return _distinct_deliveries(_records(parse_region_messages(feed)).where(F.col("statisticsData").isNull()), columns)


def history_rows(provinces: DataFrame) -> DataFrame:
    """Explode province rows (with envelope columns) into one row per history element."""
    text = F.col("statisticsData")
    arr = json_objects(text, HISTORY_ELEMENT_JSON)
    exploded = provinces.select(
        *[c for c in provinces.columns if c != "statisticsData"],
        F.posexplode(arr).alias("_pos", "_e"),
    )
    e = F.col("_e")
    return exploded.select(
        *[c for c in provinces.columns if c not in ("statisticsData",) + tuple(LEVELS)],
        "_pos",
        integer_text(e["dateId"]).cast("string").alias("dateId"),
        *[lenient_count(e[m]).alias(m) for m in HISTORY_MEASURES],
    )


def explode_history(feed: DataFrame) -> DataFrame:
    """One row per distinct province delivery and history element.

    ``provinceShortName`` and ``locationId`` come from the parent record;
    ``dateId`` is the element's day as ``yyyyMMdd`` text; absent measures
    are 0. A history that is ``[]`` or not an array of objects gives no rows.
    Redeliveries are removed after the explode, on the delivery key plus the
    element position, so only narrow rows cross the shuffle and repeated
    elements inside one array stay.
    """
    parsed = _records(parse_region_messages(feed)).where(F.col("statisticsData").isNotNull())
    rows = history_rows(parsed.select(*DELIVERY_KEY, "datetime", "locationId", "provinceShortName",
                                       "statisticsData"))
    rows = rows.dropDuplicates(DELIVERY_KEY + ["_pos"])
    return rows.select(*HISTORY_COLUMNS)


def delivered_history(feed: DataFrame) -> DataFrame:
    """The rows of :func:`explode_history` with those of repeated deliveries, for results that copies don't change."""
    parsed = _records(parse_region_messages(feed)).where(F.col("statisticsData").isNotNull())
    rows = history_rows(parsed.select(*DELIVERY_KEY, "datetime", "locationId", "provinceShortName",
                                       "statisticsData"))
    return rows.select(*HISTORY_COLUMNS)


def latest_history_sources(feed: DataFrame) -> DataFrame:
    """The rows of :func:`latest_history_days` with the topic they came from and ``_pos``, their place in the delivered history."""
    parsed = _records(parse_region_messages(feed)).where(F.col("statisticsData").isNotNull())
    rows = history_rows(parsed.select(*DELIVERY_KEY, "datetime", "locationId", "provinceShortName", "statisticsData"))
    return latest_per_key(rows.select(*HISTORY_COLUMNS, "topic", "_pos"), ["locationId", "dateId"], ["datetime", "offset", "partition"])


def latest_province_rows(feed: DataFrame, columns: list[str] = REGION_COLUMNS) -> DataFrame:
    """The newest province record per (datetime, locationId): greatest offset.

    ``columns`` must hold these keys, ``offset`` and ``partition``. Leave ``statisticsData`` out where it isn't
    needed: histories are most of the feed's bytes, and the aggregate carries all columns through the shuffle.
    """
    recs = _records(parse_region_messages(feed)).where(F.col("statisticsData").isNotNull())
    return latest_per_key(recs.select(*columns), ["datetime", "locationId"], ["offset", "partition"])


def latest_city_rows(feed: DataFrame) -> DataFrame:
    """The newest city record per (datetime, provinceShortName, cityName): greatest offset.

    Names compare exactly, so ``"境外输入 "`` with a trailing space is its own city.
    """
    recs = _records(parse_region_messages(feed)).where(F.col("statisticsData").isNull())
    return latest_per_key(recs.select(*REGION_COLUMNS), ["datetime", "provinceShortName", "cityName"],
                          ["offset", "partition"])


def latest_records(feed: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    """The newest province and city records of :func:`latest_province_rows` and :func:`latest_city_rows` in one pass.

    ``is_province`` tells them apart; histories are left out.
    """
    recs = _records(parse_region_messages(feed)).withColumn("is_province", F.col("statisticsData").isNotNull())
    place = F.array(F.when(F.col("is_province"), F.col("locationId").cast("string")).otherwise(F.col("provinceShortName")),
                    F.when(~F.col("is_province"), F.col("cityName")))
    rows = recs.select(*columns, "is_province", place.alias("_place"))
    return latest_per_key(rows, ["datetime", "is_province", "_place"], ["offset", "partition"]).drop("_place")


def latest_history_days(feed: DataFrame) -> DataFrame:
    """Per (locationId, dateId), the history values of the newest crawl reporting that day.

    Newest means greatest parent ``datetime``, then greatest ``offset``, so a
    revision in a later crawl wins and an old crawl delivered late never does.
    """
    rows = delivered_history(feed)
    return latest_per_key(rows, ["locationId", "dateId"], ["datetime", "offset", "partition"])
