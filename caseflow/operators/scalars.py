"""Attaching a one-row result (a total, a chosen date) to every row of a table.

The one-row side is broadcast: its size is one row whatever the data size, and
each row of the table meets just that one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of the single-row DataFrame ``one_row`` appended."""
    left = df.withColumn("_one", F.lit(1))
    right = one_row.withColumn("_one", F.lit(1))
    return left.join(F.broadcast(right), on="_one", how="inner").drop("_one")
