"""Feed monitoring: redeliveries, partition volume and consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Consumer group name recorded with stored feed positions.
DEFAULT_GROUP = "SparkKafka"


def duplicate_deliveries(*feeds: DataFrame) -> DataFrame:
    """Deliveries captured more than once: copies and whether all copies are equal.

    Values are compared by MD5 digest, so only 32 characters per row cross
    the shuffle however long a message is; NULL equals NULL.
    """
    rows = None
    for feed in feeds:
        part = feed.select("topic", "partition", "offset", F.md5(F.col("value")).alias("_h"))
        rows = part if rows is None else rows.unionByName(part)
    agg = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count("_h").alias("_valued"),
        F.min("_h").alias("_lo"),
        F.max("_h").alias("_hi"),
    )
    same = (F.col("_valued") == 0) | ((F.col("_valued") == F.col("copies")) & (F.col("_lo") == F.col("_hi")))
    return agg.where(F.col("copies") > 1).select("topic", "partition", "offset", "copies", same.alias("same_value"))


def partition_volume(*parsed_feeds: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct deliveries, rejected deliveries, first and last arrival.

    Takes feeds already parsed (with a ``reason`` column). Counting happens in
    two aggregates: per delivery, then per partition.
    """
    rows = None
    for parsed in parsed_feeds:
        part = parsed.select("topic", "partition", "offset", "timestamp", F.col("reason").isNotNull().alias("_bad"))
        rows = part if rows is None else rows.unionByName(part)
    per_delivery = rows.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.max(F.col("_bad").cast("int")).alias("_bad"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return per_delivery.groupBy("topic", "partition").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.sum("_bad").cast("bigint").alias("rejects"),
        F.min("_first").alias("first_ts"),
        F.max("_last").alias("last_ts"),
    )


def feed_progress(feed: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Next offset to read per (topic, partition, group): greatest offset seen + 1."""
    return feed.groupBy("topic", "partition").agg((F.max("offset") + 1).cast("bigint").alias("offset")).select(
        "topic", "partition", F.lit(group).alias("groupid"), "offset"
    )
