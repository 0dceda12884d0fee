"""Newest-row-per-key selection.

A keyed table that is written by successive ``REPLACE``-style upserts ends
up holding, for each key, the row written last. Over a captured feed the same
result is the row with the greatest ordering columns per key. It is computed
as one hash aggregate of ``max(struct(order..., payload...))``: the partial
aggregate keeps a single candidate per key and task before the shuffle, so a
key with many rows never gathers them in one place, and no sort is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each ``keys`` value, the row with the greatest ``order`` tuple.

    Ties on the full order tuple keep the row whose remaining columns compare
    greatest, so the result is deterministic. Column order is preserved.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    fields = [f"'_o{i}', `{c}`" for i, c in enumerate(order)] + [f"'{c}', `{c}`" for c in rest]
    best = df.groupBy(*keys).agg(F.expr(f"max(named_struct({', '.join(fields)}))").alias("_best"))
    picked = {c: f"_best._o{i} AS `{c}`" for i, c in enumerate(order)}
    picked.update({c: f"_best.`{c}` AS `{c}`" for c in rest})
    picked.update({c: f"`{c}`" for c in keys})
    return best.selectExpr(*[picked[c] for c in df.columns])
