"""Ranking over a whole table without gathering it in one task.

``rank() OVER (ORDER BY v DESC)`` with no partition moves every row to a
single task. Here the rank (1 + number of rows with a strictly larger value)
is computed from the distinct values instead:

1. count rows per distinct value (a partial aggregate, so a value shared by
   a third of all rows is one row after the map side);
2. range-partition the distinct values, descending, and checkpoint them so
   every later use sees the same partition boundaries;
3. inside each range partition, a running sum gives the rows above a value
   in that partition; the per-partition totals (one row per partition, a
   bound fixed by configuration) give the rows in earlier partitions;
4. join the rank back onto the rows by value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.session import lineage_cut


def value_ranks(df: DataFrame, value: str, descending: bool = True, partitions: int | None = None) -> DataFrame:
    """Distinct ``value``s with ``rank`` = 1 + rows holding a strictly better value."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(value).desc() if descending else F.col(value).asc()
    counts = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = counts.repartitionByRange(n_parts, order).withColumn("_part", F.spark_partition_id())
    ranged = lineage_cut(ranged)
    in_part = Window.partitionBy("_part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_above_local", F.coalesce(F.sum("_n").over(in_part), F.lit(0)))
    totals = ranged.groupBy("_part").agg(F.sum("_n").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_above_parts"))
    ranks = local.join(F.broadcast(offsets), "_part")
    return ranks.select(value, (F.lit(1) + F.col("_above_parts") + F.col("_above_local")).cast("int").alias("rank"))


def global_rank(df: DataFrame, value: str, descending: bool = True, name: str = "rank") -> DataFrame:
    """``df`` with a competition rank over all rows by ``value`` (ties share a rank).

    ``df`` is materialized once in the checkpoint folder first, so the
    range-boundary sampling, the value counts and the final join all read
    stored rows instead of recomputing the upstream plan three times.
    """
    rows = lineage_cut(df)
    ranks = value_ranks(rows, value, descending).withColumnRenamed("rank", name)
    return rows.join(ranks, on=value, how="left")
