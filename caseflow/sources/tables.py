"""Reading the input tables.

Inputs are Parquet folders or files named after the table, for example
``<base>/region_feed.parquet``. Parquet keeps filters and column selection at
the scan, so an operator that needs three columns reads three columns.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.functions.columns import key_from_bytes
from caseflow.schemas import FEED_SCHEMA, FETCH_SCHEMA

# Known input layouts; reading with a declared schema skips footer inference.
INPUT_SCHEMAS = {
    "region_feed": FEED_SCHEMA,
    "supply_feed": FEED_SCHEMA,
    "crawl_pages": FETCH_SCHEMA,
    "history_docs": FETCH_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    """Location of input table ``name`` under ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_input(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read input table ``name`` (``region_feed``, ``supply_feed``, ``crawl_pages``, ``history_docs``)."""
    schema = INPUT_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(base, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any storage that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def next_offset(spark: SparkSession, folder: str) -> int:
    """The offset after the greatest one in a feed folder; 0 if there is no such folder yet."""
    if not path_exists(spark, folder):
        return 0
    greatest = spark.read.schema(FEED_SCHEMA).parquet(folder).agg(F.max("offset")).first()[0]
    return 0 if greatest is None else greatest + 1


def start_at(messages: DataFrame, positions: DataFrame, group: str) -> DataFrame:
    """The messages at or after a consumer group's stored ``positions``; all of partitions without one.

    ``positions`` has the next offset of each ``topic``, ``partition`` and ``groupid``: one row for each topic partition,
    which the driver reads. The conditions reach the Parquet scan, which skips files that were read before.
    """
    starts = positions.where(F.col("groupid") == group).select("topic", "partition", "offset").collect()
    here = lambda r: F.col("topic").eqNullSafe(r["topic"]) & F.col("partition").eqNullSafe(r["partition"])
    read = functools.reduce(Column.__or__, (here(r) & (F.col("offset") < r["offset"]) for r in starts), F.lit(False))
    return messages.where(~read)


def read_feed_stream(spark: SparkSession, source: str, fmt: str = "parquet", topic: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """A feed as a streaming DataFrame with the message envelope columns.

    ``fmt="parquet"`` watches a landing folder of captured messages (the
    offline form of the topic); ``fmt="kafka"`` subscribes to ``topic`` on the
    brokers named by ``source`` and casts the value to text. Extra options,
    such as ``maxFilesPerTrigger`` or ``startingOffsets``, pass through.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", source)
        reader = reader.option("subscribe", topic)
        for k, v in opts.items():
            reader = reader.option(k, v)
        raw = reader.load()
        return raw.select(
            key_from_bytes(F.col("key")).alias("key"),
            F.col("value").cast("string").alias("value"),
            "topic",
            "partition",
            "offset",
            "timestamp",
        )
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.load(source)
