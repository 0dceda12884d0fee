"""Feed positions: the next offset that each consumer group reads, from which a consumer can start."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.monitoring import DEFAULT_GROUP, feed_progress


def advance(progress: DataFrame, batch: DataFrame, group: str = DEFAULT_GROUP) -> DataFrame:
    """Positions after ``batch``: per partition, the greater of the stored and the batch's next offset."""
    union = progress.unionByName(feed_progress(batch, group))
    return union.groupBy("topic", "partition", "groupid").agg(F.max("offset").cast("bigint").alias("offset"))


def kafka_starting_offsets(progress: DataFrame, topic: str, group: str = DEFAULT_GROUP) -> str:
    """Stored next offsets of one topic as a Kafka ``startingOffsets`` JSON value.

    The positions table has one row per topic partition, a size fixed by the
    topic's configuration, so it is read to the driver to build the option.
    """
    rows = progress.where((F.col("topic") == F.lit(topic)) & (F.col("groupid") == F.lit(group))).select(
        "partition", "offset").collect()
    return json.dumps({topic: {str(r["partition"]): int(r["offset"]) for r in rows}})
