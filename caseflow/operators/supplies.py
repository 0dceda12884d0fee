"""The relief-supply ledger: decoding movements and booking signed totals.

A movement is ``{"name": item, "from": kind, "count": n}`` with no id or time
of its own, so two equal movements in different deliveries are two real
movements; only a redelivery (same topic, partition and offset) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import evaluate_once, integer_sql, json_object, local_date
from caseflow.operators.ranking import global_rank
from caseflow.operators.scalars import with_scalars
from caseflow.schemas import DELIVERY_KEY, LEDGER_COLUMNS, SUPPLY_JSON
from caseflow.session import lineage_cut

# Movement kinds, the ledger column each books into, and its sign:
# purchased, allocated and donated stock comes in; consumption and demand go out.
MOVEMENT_KINDS = {
    "采购": ("buy", 1),
    "下拨": ("assign", 1),
    "捐赠": ("donate", 1),
    "消耗": ("consume", -1),
    "需求": ("needs", -1),
}

# Time zone whose calendar days the daily ledger uses.
LEDGER_TIME_ZONE = "Asia/Shanghai"

_KINDS_SQL = ", ".join(f"'{k}'" for k in MOVEMENT_KINDS)
_COUNT_SQL = integer_sql("_j.count")

# First failing check of a supply message, or NULL when it can be booked.
_REASON_SQL = f"""CASE
  WHEN _null THEN 'null_value'
  WHEN _j IS NULL THEN 'malformed'
  WHEN COALESCE(schema_of_variant(_j.name), '') != 'STRING' THEN 'missing_name'
  WHEN {_COUNT_SQL} IS NULL THEN 'bad_count'
  WHEN _j.`from` IS NULL OR _j.`from` NOT IN ({_KINDS_SQL}) THEN 'unknown_kind'
END"""

_DECODED_SQL = [
    "topic", "`partition`", "`offset`", "`timestamp`",
    f"{_REASON_SQL} AS reason",
    "CAST(_j.name AS STRING) AS name",
    "_j.`from` AS kind",
    f"{_COUNT_SQL} AS count",
]


def parse_supply_messages(feed: DataFrame) -> DataFrame:
    """Every feed row with its decoded movement and a reject ``reason`` (NULL if booked)."""
    j = json_object(F.col("value"), SUPPLY_JSON)
    parsed = feed.select(*DELIVERY_KEY, "timestamp", F.col("value").isNull().alias("_null"),
                         evaluate_once(j).alias("_j"))
    return parsed.selectExpr(*_DECODED_SQL)


def decode_supplies(feed: DataFrame) -> DataFrame:
    """Typed movements (partition, offset, name, kind, count), one per distinct booked delivery."""
    ok = parse_supply_messages(feed).where(F.col("reason").isNull())
    return ok.dropDuplicates(DELIVERY_KEY).select("partition", "offset", "name", "kind", "count")


def supply_rejects(feed: DataFrame) -> DataFrame:
    """Deliveries that cannot be booked, with the first failing reason.

    Reasons: ``null_value``, ``malformed``, ``missing_name``, ``bad_count`` and
    ``unknown_kind``; the job continues past them.
    """
    bad = parse_supply_messages(feed).where(F.col("reason").isNotNull())
    return bad.select(*DELIVERY_KEY, "reason").dropDuplicates(DELIVERY_KEY)


def _signed(kind: Column, count: Column) -> list[Column]:
    cols = []
    for column in LEDGER_COLUMNS[:-1]:
        kinds = [k for k, (c, _) in MOVEMENT_KINDS.items() if c == column]
        sign = MOVEMENT_KINDS[kinds[0]][1]
        cols.append(F.when(kind.isin(kinds), count * F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias(column))
    storage = F.lit(0).cast("bigint")
    for k, (_, sign) in MOVEMENT_KINDS.items():
        storage = F.when(kind == F.lit(k), count * F.lit(sign)).otherwise(storage)
    cols.append(storage.cast("bigint").alias("storage"))
    return cols


def signed_movements(movements: DataFrame) -> DataFrame:
    """Spread each movement's count into the signed ledger column of its kind and into storage.

    Consumption and demand are booked negative, and demand lowers stock.
    """
    keep = [c for c in movements.columns if c not in ("kind", "count")]
    return movements.select(*keep, *_signed(F.col("kind"), F.col("count")))


def supply_ledger(deltas: DataFrame) -> DataFrame:
    """Six signed totals per item name (BIGINT; stock may be negative).

    The partial aggregate sums within each task before the shuffle, so an
    item with a large share of all movements costs one row per task.
    """
    return deltas.groupBy("name").agg(*[F.sum(c).cast("bigint").alias(c) for c in LEDGER_COLUMNS])


def stock_alerts(ledger: DataFrame) -> DataFrame:
    """Items with negative stock, with shortfall and rank (largest shortfall is 1)."""
    short = ledger.where(F.col("storage") < 0).select("name", "storage", (-F.col("storage")).alias("shortfall"))
    return global_rank(short, "shortfall").select("name", "storage", "shortfall", "rank")


def allocate_stock(ledger: DataFrame, provinces: DataFrame, blocks: int = 16) -> DataFrame:
    """Share each item's stock among provinces in proportion to their ``active_cases``, in whole units.

    Shares are rounded down; the units left go, one each, to the largest dropped fractions, ties to the smaller
    ``locationId``. ``provinces`` has ``locationId``, ``provinceShortName`` and ``active_cases``; only positive ones
    count, as for stock. Products have up to 38 digits, so shares are exact. Every province meets the items in ``blocks``.
    """
    whole = lambda column: column.cast("decimal(19,0)")
    items = ledger.where("storage > 0").groupBy(F.pmod(F.xxhash64("name"), F.lit(blocks)).alias("_block")).agg(
        F.collect_list(F.struct("name", "storage")).alias("_items"))
    active = provinces.where("active_cases > 0")
    total = active.agg(whole(F.sum("active_cases")).alias("_total"))
    active = with_scalars(active, total).withColumn("_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    pairs = active.join(items, "_block").select("*", F.inline("_items"))
    share = whole(F.col("storage")) * whole(F.col("active_cases"))
    pairs = pairs.withColumn("_share", share).selectExpr("* EXCEPT (_share)", "_share div _total AS _down", "_share % _total AS _dropped")
    item = Window.partitionBy("name")
    left = F.col("storage") - F.sum("_down").over(item)
    place = F.row_number().over(item.orderBy(F.desc("_dropped"), "locationId"))
    return pairs.select("name", "locationId", "provinceShortName", "active_cases",
                        (F.col("_down") + F.when(place <= left, 1).otherwise(0)).cast("bigint").alias("units"))


def daily_ledger(deltas_with_time: DataFrame, tz: str = LEDGER_TIME_ZONE) -> DataFrame:
    """Per item and local day: stock in, stock out and the running stock at day end.

    The running sum is a window per item over that item's days, after the
    movements were summed per day, so its size is bounded by the calendar.
    """
    daily = (
        deltas_with_time.withColumn("day", local_date(F.col("timestamp"), tz))
        .groupBy("name", "day")
        .agg(
            F.sum(F.col("buy") + F.col("assign") + F.col("donate")).cast("bigint").alias("day_in"),
            F.sum(F.col("consume") + F.col("needs")).cast("bigint").alias("day_out"),
            F.sum("storage").cast("bigint").alias("_storage"),
        )
    )
    upto = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("name", "day", "day_in", "day_out",
                        F.sum("_storage").over(upto).cast("bigint").alias("storage_to_date"))


def item_heavy_hitters(movements: DataFrame, share: float = 0.05) -> DataFrame:
    """Items taking at least ``share`` of all movements, with their movement counts.

    Counts are exact: a grouped count with map-side combining costs one row
    per item and task, which is as cheap as a sketch for an item catalog. The
    counts are stored once and give the total too.
    """
    per_item = lineage_cut(movements.groupBy("name").agg(F.count(F.lit(1)).alias("movements")))
    total = per_item.agg(F.sum("movements").alias("_total"))
    joined = with_scalars(per_item, total)
    return joined.where(F.col("movements") >= F.lit(share) * F.col("_total")).select("name", "movements")
