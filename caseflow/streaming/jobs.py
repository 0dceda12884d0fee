"""Streaming jobs: feeds in, result tables out, safe to stop, restart and replay.

A :class:`Job` turns messages into rows, without state. Jobs that count deliveries first drop repeated ones by their
delivery key, in Spark's state store. This deals the messages out, so all executors share in decoding them, however few
files they come in. Each micro-batch of rows is merged into the stored tables (:mod:`caseflow.streaming.store`), the same
way if it has to run again. The checkpoint tells Spark which batches are done, and a restarted query goes on after them.

A :class:`Total` is a streaming aggregate: Spark keeps the sums, and every micro-batch gives the whole result so far.

No watermark is set: every crawl may revise days far in the past, and late messages count. So the state keeps one key
for each delivery; RocksDB, set in ``caseflow.session.RECOMMENDED_CONF``, holds it outside the executors' heap.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.operators import cases, regions, supplies
from caseflow.operators.cases import DEFAULT_SNAPSHOT_PROVINCE, IMPORTED_LABEL
from caseflow.operators.monitoring import DEFAULT_GROUP
from caseflow.operators.ranking import global_rank
from caseflow.schemas import DELIVERY_KEY, LEDGER_COLUMNS, LEVELS, TREND
from caseflow.session import lineage_cut, new_run_folder
from caseflow.sources.tables import start_at
from caseflow.streaming.merge import add_totals, upsert_newest
from caseflow.streaming.positions import advance
from caseflow.streaming.store import Store, read_table, together
from caseflow.streaming.tables import TABLES

PROVINCE_KEY = ["datetime", "locationId"]
CITY_KEY = ["datetime", "provinceShortName", "cityName"]
HISTORY_KEY = ["locationId", "dateId"]
IMPORT_KEY = ["datetime", "provinceShortName", "pid"]
ARRIVAL_ORDER = ["offset", "partition"]
CRAWL_ORDER = ["datetime", "offset", "partition"]


@dataclass(frozen=True)
class Job:
    """What a stream's messages become, and what a batch of these rows does to the stored tables.

    ``apply(rows, store, **options)`` gets each delivery once, also over batches, if ``once`` is set.
    """

    rows: Callable[[DataFrame], DataFrame]
    apply: Callable[..., None]
    once: bool = False


@dataclass(frozen=True)
class Total:
    """A streaming aggregate over messages whose whole result is stored as table ``name`` after each batch.

    ``finish`` completes the result; it has few rows.
    """

    name: str
    result: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda result: result


# Supplies ---------------------------------------------------------------------

def _note(rows: DataFrame, store: Store, rejects: str, group: str) -> list[Callable[[], object]]:
    """Merges of a parsed batch's rejects, once each, and of the feed positions after it."""
    bad = rows.where("reason IS NOT NULL").select(*TABLES[rejects].columns)
    seen = rows.select(*DELIVERY_KEY)
    return [lambda: store.merge(rejects, bad, lambda old: old.unionByName(bad).dropDuplicates(DELIVERY_KEY)),
            lambda: store.merge("t_offset", seen, lambda old: advance(old, seen, group))]


def _signed(rows: DataFrame) -> DataFrame:
    return supplies.signed_movements(rows.where("reason IS NULL").select("name", "kind", "count", "timestamp"))


def _book_supplies(rows: DataFrame, store: Store, group: str = DEFAULT_GROUP) -> None:
    """Add movements to the item ledger; store rejects and feed positions."""
    moved = _signed(rows)
    together(lambda: store.merge("supply_ledger", moved, lambda old: add_totals(old, moved, ["name"], LEDGER_COLUMNS)),
             *_note(rows, store, "supply_rejects", group))
    store.publish()


def _count_hours(rows: DataFrame, store: Store) -> None:
    """Add movements to the counts and net stock changes of their item and UTC hour of arrival, however late they come."""
    hourly = _signed(rows).groupBy("name", F.window("timestamp", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("movements"), F.sum("storage").cast("bigint").alias("net_storage"))
    store.merge("supply_hourly_movements", hourly, lambda old: add_totals(
        old, hourly, ["name", "window_start"], ["movements", "net_storage"]))
    store.publish()


supply_ledger = Job(supplies.parse_supply_messages, _book_supplies, once=True)
hourly_movements = Job(supplies.parse_supply_messages, _count_hours, once=True)


# Newest records ---------------------------------------------------------------

def _records(rows: DataFrame, table: str) -> DataFrame:
    """The province, city or history rows of parsed messages, with the columns of a stored table."""
    good = rows.where("reason IS NULL")
    if table == "city_rows":
        return good.where("statisticsData IS NULL").select(*TABLES[table].columns)
    provinces = good.where("statisticsData IS NOT NULL")
    return (regions.history_rows(provinces) if table == "history_days" else provinces).select(*TABLES[table].columns)


def _keep_newest(rows: DataFrame, store: Store, table: str) -> DataFrame:
    """Merge a batch's records into their table; returns all rows of the parts it touches."""
    keys, order = {"province_confirmed_count": (PROVINCE_KEY, ARRIVAL_ORDER), "city_rows": (CITY_KEY, ARRIVAL_ORDER),
                   "history_days": (HISTORY_KEY, CRAWL_ORDER)}[table]
    new = _records(rows, table)
    # Which provinces a history belongs to can be told without reading it.
    touched = _records(rows, "province_confirmed_count") if table == "history_days" else new
    return store.merge(table, touched, lambda old: upsert_newest(old, new, keys, order))


def _sum(rows: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*(F.sum(m).cast("bigint").alias(m) for m in measures))


def _update_case_views(rows: DataFrame, store: Store, province: str = DEFAULT_SNAPSHOT_PROVINCE,
                       label: str = IMPORTED_LABEL, group: str = DEFAULT_GROUP) -> None:
    """Keep the five case tables current: newest provinces and one province's cities, and the totals over them.

    Dates that the batch touches are summed anew. The trend changes by the differences between the history rows that
    the batch replaces and the new ones, so the rest of the history isn't read.
    """
    history_before = store.read("history_days", _records(rows, "province_confirmed_count"))
    provinces, cities, history, *_ = together(
        *(functools.partial(_keep_newest, rows, store, table) for table in ("province_confirmed_count", "city_rows", "history_days")),
        *_note(rows, store, "region_rejects", group))
    store.replace("summary_info", _sum(provinces, ["datetime"], LEVELS))
    store.replace("abroad_import", _sum(cities.where(F.col("cityName") == label), IMPORT_KEY, ["confirmedCount"]))
    store.replace("beijing_confirmed", cities.where(F.col("provinceShortName") == province))
    taken_out = history_before.select("dateId", *((-F.col(m)).alias(m) for m in TREND))
    change = history.select("dateId", *TREND).unionByName(taken_out)
    store.merge("nation_confirmedIncr", change, lambda old: add_totals(old, change, ["dateId"], TREND))
    store.publish()


def _update_one(rows: DataFrame, store: Store, table: str) -> None:
    _keep_newest(rows, store, table)
    store.publish()


def _update_province_cities(rows: DataFrame, store: Store, province: str = DEFAULT_SNAPSHOT_PROVINCE) -> None:
    own = _records(rows, "city_rows").where(F.col("provinceShortName") == province)
    store.merge("beijing_confirmed", own, lambda old: upsert_newest(old, own, CITY_KEY, ARRIVAL_ORDER))
    store.publish()


case_views = Job(regions.parse_region_messages, _update_case_views)
province_snapshot = Job(regions.parse_region_messages, functools.partial(_update_one, table="province_confirmed_count"))
history_days = Job(regions.parse_region_messages, functools.partial(_update_one, table="history_days"))
city_snapshot = Job(regions.parse_region_messages, _update_province_cities)


# Additive totals --------------------------------------------------------------

def _delivered_trend(messages: DataFrame) -> DataFrame:
    """Sums per calendar day over all delivered histories. The state has one key per message, not per day."""
    provinces = regions.province_records(messages, [*DELIVERY_KEY, "datetime", "locationId", "provinceShortName", "statisticsData"])
    return _sum(regions.history_rows(provinces), ["dateId"], TREND)


summary_totals = Total("summary_info", lambda messages: cases.national_summary(messages, "additive"))
trend_totals = Total("nation_confirmedIncr", _delivered_trend)
import_totals = Total(
    "ranked_imports", lambda messages: cases.imported_cases(messages, "additive").orderBy(F.desc("confirmedCount")),
    lambda result: global_rank(result, "confirmedCount"))


# Arrival sessions -------------------------------------------------------------

def _merge_sorted(intervals: DataFrame, by: list[str], gap_seconds: int) -> DataFrame:
    """Merge intervals within each ``by`` group: a new session starts after a gap above ``gap_seconds``."""
    order = Window.partitionBy(*by).orderBy("session_start", "session_end")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_end = F.max("session_end").over(before)
    gap = F.unix_micros("session_start") - F.unix_micros(prev_end)
    starts = intervals.withColumn("_new", F.when(prev_end.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1)
                                  .otherwise(0))
    grouped = starts.withColumn("_session", F.sum("_new").over(upto))
    return grouped.groupBy(*by, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("messages").cast("bigint").alias("messages"),
    ).drop("_session")


def merge_sessions(intervals: DataFrame, gap_seconds: int, bucket_seconds: int = 3600) -> DataFrame:
    """Merge (key, start, end, messages) intervals closer than ``gap_seconds`` into sessions.

    Sessions are the connected runs of intervals, so they can be built in two
    steps with the same result: first inside each (key, time bucket), which
    spreads a key holding a large share of all arrivals over many tasks, then
    across buckets per key, over at most a few intervals per bucket.
    """
    bucket = F.floor(F.unix_seconds("session_start") / F.lit(bucket_seconds))
    local = _merge_sorted(intervals.withColumn("_bucket", bucket), ["key", "_bucket"], gap_seconds)
    return _merge_sorted(local.drop("_bucket"), ["key"], gap_seconds)


def _extend_sessions(rows: DataFrame, store: Store, gap_seconds: int = 600) -> None:
    """Fold arrivals into their key's sessions; a late message can extend or join earlier ones."""
    arrivals = rows.select("key", F.col("timestamp").alias("session_start"), F.col("timestamp").alias("session_end"),
                           F.lit(1).cast("bigint").alias("messages"))
    store.merge("crawl_sessions", arrivals, lambda old: merge_sessions(old.unionByName(arrivals), gap_seconds))
    store.publish()


crawl_sessions = Job(lambda messages: messages.select(*DELIVERY_KEY, "key", "timestamp"), _extend_sessions, once=True)


# Running ----------------------------------------------------------------------

def _rows(messages: DataFrame, job: Job) -> DataFrame:
    """The rows of ``job``, each delivery once if it counts them."""
    return job.rows(messages.dropDuplicates(DELIVERY_KEY) if job.once else messages)


def apply_batch(messages: DataFrame, job: Job, root: str, **options) -> None:
    """Run ``job`` on a batch of messages outside a stream. Jobs that count deliveries count all that they are given."""
    rows = _rows(messages, job).persist()
    store = Store(messages.sparkSession, root, new_run_folder(messages.sparkSession))
    try:
        job.apply(rows, store, **options)
    finally:
        rows.unpersist()
    store.clear()


def resume_batch(messages: DataFrame, job: Job, root: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """Run ``job`` on the messages at or after the positions that it stored; returns the rows that it read.

    The stored tables are all that passes from one run to the next. The work folder is named after the positions, so a
    run that was cut short while tables changed is finished first, and its messages count once.
    """
    spark = messages.sparkSession
    positions = read_table(spark, root, "t_offset").where(F.col("groupid") == group)
    name = hashlib.sha256(repr(sorted(map(repr, positions.collect()))).encode()).hexdigest()
    rows = lineage_cut(job.rows(start_at(messages, positions, group).dropDuplicates(DELIVERY_KEY)))
    store = Store(spark, root, f"{root}/_resumed/{name}")
    job.apply(rows, store, group=group)
    store.clear()
    return rows


def start_stream(messages: DataFrame, job: Job | Total, root: str, checkpoint: str, name: str,
                 trigger: dict | None = None, **options) -> StreamingQuery:
    """Keep the tables of ``job`` under ``root`` current from a stream of messages.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "5 seconds"}`` or ``{"availableNow": True}``); the
    default runs batches as fast as data arrives. ``checkpoint`` must be a
    folder reserved for this query; it records the batches that are done and the
    state, and holds the merged rows of the last batch.
    """
    spark = messages.sparkSession
    done: list[Store] = []

    def run(batch: DataFrame, number: int) -> None:
        store = Store(spark, root, f"{checkpoint}/merged/{number}")
        batch = batch.persist()
        try:
            if isinstance(job, Total):
                store.replace(job.name, job.finish(batch))
                store.publish()
            else:
                job.apply(batch, store, **options)
        finally:
            batch.unpersist()
        # Spark has noted the end of all earlier batches, so none of them runs again.
        while done:
            done.pop().clear()
        done.append(store)

    if isinstance(job, Total):
        writer = job.result(messages).writeStream.outputMode("complete")
    else:
        writer = _rows(messages, job).writeStream
    writer = writer.foreachBatch(run).option("checkpointLocation", checkpoint).queryName(name)
    return (writer.trigger(**trigger) if trigger else writer).start()


def wait_for(query: StreamingQuery) -> None:
    """Wait, however long it takes, until a query has processed all that its trigger asks for."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_to_end(messages: DataFrame, job: Job | Total, root: str, name: str, **options) -> None:
    """Process all that a stream holds now; a later call continues after it."""
    wait_for(start_stream(messages, job, root, f"{root}/_checkpoint/{name}", name, trigger={"availableNow": True}, **options))


def read_case_tables(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the five tables that :data:`case_views` keeps, in one layout.

    ``day`` and ``id`` are a table's date and place; columns that a table lacks are NULL.
    """
    tables = {"summary_info": ("datetime", None), "nation_confirmedIncr": ("dateId", None), "province_confirmed_count": ("datetime", "locationId"),
              "abroad_import": ("datetime", "pid"), "beijing_confirmed": ("datetime", "locationId")}
    texts, measures = ["provinceShortName", "cityName"], ["confirmedIncr", *LEVELS]
    out = None
    for name, (day, place) in tables.items():
        column = lambda c, kind: (F.col(c) if c in TABLES[name].columns else F.lit(None)).cast(kind).alias(c)
        rows = read_table(spark, root, name).select(
            F.lit(name).alias("table_name"), F.col(day).alias("day"), (F.col(place) if place else F.lit(None)).cast("int").alias("id"),
            *(column(c, "string") for c in texts), *(column(c, "bigint") for c in measures))
        out = rows if out is None else out.union(rows)
    return out


# Looking at streams -----------------------------------------------------------

def preview_stream(df: DataFrame, mode: str = "append", table: str | None = None, **options) -> StreamingQuery:
    """Show each micro-batch of a stream in full: on the console, or as the temporary view ``table`` for a closer look."""
    writer = df.writeStream.outputMode(mode).options(**options)
    if table:
        return writer.format("memory").queryName(table).start()
    return writer.format("console").option("truncate", False).start()


def record_totals(messages: DataFrame, total: Total, folder: str, checkpoint: str, batch: int) -> StreamingQuery:
    """Process all that a feed holds now and add the whole result so far, numbered ``batch``, to the Parquet folder ``folder``."""
    def show(result: DataFrame, _: int) -> None:
        (total.finish(result).withColumn("batch", F.lit(batch)).write.partitionBy("batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(folder))

    writer = total.result(messages).writeStream.outputMode("complete").foreachBatch(show)
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def store_preview(messages: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    """Write all that a feed holds, each delivery once, as rows of text to the Parquet folder ``root``."""
    rows = messages.select(*DELIVERY_KEY, "key", "value").dropDuplicates(DELIVERY_KEY)
    return rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(root)
