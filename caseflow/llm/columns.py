"""Column expressions and running totals shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters that separate words, and the pattern of a run of them.
SEPARATORS = " \t\n\x0b\f\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"


def fresh(*names: str) -> list[str]:
    """Column names that no input column can have, for helper columns."""
    tail = uuid.uuid4().hex[:12]
    return [f"_{name}_{tail}" for name in names]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text, unchanged; null and blank texts have none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATOR_RUN), "")


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text, 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


#: How a total grows by a row, and by the total of other rows.
_TOTALS = {"sum": (F.sum, Column.__add__), "xor": (F.bit_xor, Column.bitwiseXOR)}


def running_totals(df: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str],
                   totals: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add columns that total the rows before this one in its group: ``totals[name]`` is ("sum" or "xor", a column).

    Rows of a group are ordered by ``bucket``, then by ``order``. Buckets are totalled apart and the totals of
    the earlier buckets added, so a group of any size is spread over as many tasks as it has buckets. Rows
    that tie in every ordering column must be interchangeable. Null group values form one group.
    """
    joined, = fresh("bucket")
    keys = [f"{key}{i}" for i, key in enumerate(fresh(*("group" for _ in groups)))]
    before = dict(zip(totals, (f"{name}{i}" for i, name in enumerate(fresh(*("before" for _ in totals))))))
    of = {name: _TOTALS[kind] for name, (kind, _) in totals.items()}
    sums = df.groupBy(*groups, bucket).agg(*(of[name][0](value).alias(before[name]) for name, (_, value) in totals.items()))
    earlier = Window.partitionBy(*groups).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*(F.col(g).alias(k) for g, k in zip(groups, keys)), F.col(bucket).alias(joined),
                       *(F.coalesce(of[name][0](b).over(earlier), F.lit(0)).alias(b) for name, b in before.items()))
    same = F.col(bucket) == F.col(joined)
    for g, k in zip(groups, keys):
        same &= F.col(g).eqNullSafe(F.col(k))
    inside = Window.partitionBy(*groups, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumns({name: F.coalesce(of[name][0](value).over(inside), F.lit(0)) for name, (_, value) in totals.items()})
    df = df.join(sums, same).withColumns({name: of[name][1](F.col(name), F.col(b)) for name, b in before.items()})
    return df.drop(*before.values(), joined, *keys)


def running_total(df: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[str], value: str,
                  name: str) -> DataFrame:
    """:func:`running_totals` of one column: add ``name``, the sum of ``value`` over the rows before this one."""
    return running_totals(df, groups, bucket, order, {name: ("sum", value)})
