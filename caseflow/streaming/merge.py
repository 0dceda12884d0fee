"""Merging a batch of rows into a stored keyed table.

Each merge is one union and one aggregate, so the stored table and the batch
are shuffled once on the key, and a key's old and new rows meet in the
partial aggregate before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.operators.latest import latest_per_key


def upsert_newest(stored: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Insert new keys and replace a stored row only by a batch row with a greater ``order``.

    Because the comparison uses stored ordering columns, an older row that
    arrives late never replaces a newer one, and applying a batch twice
    changes nothing.
    """
    return latest_per_key(stored.unionByName(batch.select(*stored.columns)), keys, order)


def replace_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace the whole stored row of every key the batch carries."""
    tagged = stored.withColumn("_src", F.lit(0)).unionByName(batch.select(*stored.columns).withColumn("_src", F.lit(1)))
    return latest_per_key(tagged, keys, ["_src"]).drop("_src")


def add_totals(stored: DataFrame, batch: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Add the batch's per-key totals to the stored totals (keys idle in the batch keep theirs)."""
    union = stored.select(*keys, *measures).unionByName(batch.select(*keys, *measures))
    summed = union.groupBy(*keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in measures])
    return summed.select(*stored.columns) if set(stored.columns) == set(summed.columns) else summed
