"""Compacting the region feed.

Every crawl sends each province's whole daily history again, so a stored feed mostly repeats itself. Compaction
keeps the deliveries that still decide a case table, and of their histories the days that no later crawl replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.functions.columns import json_object
from caseflow.operators.regions import latest_history_sources, latest_records
from caseflow.schemas import DELIVERY_KEY, RECORD_COLUMNS

_HISTORY = "statisticsData"


def _with_history(message: Column, history: Column) -> Column:
    """The JSON object ``message`` with another text as its history; all other members stay as they are."""
    members = F.from_json(message, T.MapType(T.StringType(), T.VariantType()))
    return F.to_json(F.transform_values(members, lambda name, old: F.when(name == _HISTORY, history.cast("variant")).otherwise(old)))


def compact_region_feed(feed: DataFrame) -> DataFrame:
    """The deliveries that case tables still rest on, each once, with only the history days taken from them.

    Kept are the newest record of each place and date, and the sources of the newest history days. City messages
    stay as delivered. A province's history keeps the elements that count, in their order, or is ``[]``.
    ``history_days`` is their number. Compacting the result again changes nothing.
    """
    records = latest_records(feed, ["topic", *RECORD_COLUMNS]).select(*DELIVERY_KEY, F.lit(None).cast("int").alias("_pos"))
    days = latest_history_sources(feed).select(*DELIVERY_KEY, "_pos")
    kept = records.unionByName(days).groupBy(*DELIVERY_KEY).agg(F.sort_array(F.collect_set("_pos")).alias("_taken"))
    found = feed.join(kept, DELIVERY_KEY).dropDuplicates(DELIVERY_KEY)
    history = json_object(F.col("value"), T.StructType([T.StructField(_HISTORY, T.StringType())]))[_HISTORY]
    elements = F.from_json(history, T.ArrayType(T.StringType()))
    taken = F.transform("_taken", lambda place: F.get(elements, place))
    rewritten = _with_history(F.col("value"), F.concat(F.lit("["), F.array_join(taken, ","), F.lit("]")))
    return found.select(
        *DELIVERY_KEY, "key", "timestamp", F.when(history.isNull(), F.col("value")).otherwise(rewritten).alias("value"),
        F.size("_taken").cast("bigint").alias("history_days"))
