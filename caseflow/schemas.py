"""Column names and schemas of the feeds, records and result tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The five case levels carried by every province and city record.
LEVELS = [
    "currentConfirmedCount",
    "confirmedCount",
    "suspectedCount",
    "curedCount",
    "deadCount",
]

# The national trend measures (one increment and four levels).
TREND = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]

# Measures kept from each element of a province's daily history.
HISTORY_MEASURES = [
    "confirmedIncr",
    "confirmedCount",
    "currentConfirmedCount",
    "suspectedCount",
    "curedCount",
    "deadCount",
]

# Text members of a region record.
REGION_TEXT = ["provinceName", "provinceShortName", "cityName", "statisticsData", "datetime"]

# Integer ids of a region record.
REGION_IDS = ["locationId", "pid"]

# The envelope every captured message carries.
ENVELOPE = ["key", "value", "topic", "partition", "offset", "timestamp"]
DELIVERY_KEY = ["topic", "partition", "offset"]


def _strings(names: list[str]) -> T.StructType:
    """A struct of string fields.

    Reading every member as a string keeps the JSON text of numbers, so a
    count sent as ``5`` and one sent as ``"5"`` decode alike and a value such
    as ``"-"`` can be told apart from an absent member.
    """
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


REGION_JSON = _strings(REGION_TEXT + REGION_IDS + LEVELS)

HISTORY_ELEMENT_JSON = _strings(["dateId", "provinceShortName", "locationId"] + HISTORY_MEASURES)

# A VARIANT keeps its JSON type: only text is an item name.
SUPPLY_JSON = T.StructType([T.StructField("name", T.VariantType()), *_strings(["from", "count"]).fields])

CITY_ELEMENT_JSON = _strings(["cityName", "locationId"] + LEVELS)
PROVINCE_ELEMENT_JSON = T.StructType(
    [T.StructField(n, T.StringType()) for n in ["provinceName", "provinceShortName", "locationId", "statisticsData"] + LEVELS]
    + [T.StructField("cities", T.ArrayType(CITY_ELEMENT_JSON))]
)

HISTORY_DOC_JSON = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("data", T.StringType())]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("key", T.IntegerType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

FETCH_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

# Record columns as the decoded region feed exposes them.
REGION_COLUMNS = (
    ["partition", "offset", "provinceName", "provinceShortName", "cityName", "locationId", "pid", "statisticsData", "datetime"]
    + LEVELS
)

# The same without the embedded history.
RECORD_COLUMNS = [c for c in REGION_COLUMNS if c != "statisticsData"]

HISTORY_COLUMNS = ["partition", "offset", "datetime", "locationId", "provinceShortName", "dateId"] + HISTORY_MEASURES

LEDGER_COLUMNS = ["buy", "assign", "donate", "consume", "needs", "storage"]
