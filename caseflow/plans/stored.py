"""Jobs that store tables first and return what was stored.

Each run writes to a new folder inside the session's shared checkpoint folder, so runs never meet. For tables
at places of your own, call the steps used here with your paths.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caseflow.operators import analytics, compaction, ingest, regions, reports
from caseflow.plans import jobs
from caseflow.plans.jobs import run_crawl
from caseflow.schemas import DELIVERY_KEY, FEED_SCHEMA
from caseflow.session import new_run_folder
from caseflow.sources.tables import read_feed_stream, read_input, table_path
from caseflow.streaming import jobs as streams
from caseflow.streaming.store import newest_date, read_table, together

_MESSAGES = T.StructType([*FEED_SCHEMA.fields, T.StructField("level", T.StringType())])


def _published(spark: SparkSession, base: str) -> DataFrame:
    folder = new_run_folder(spark)
    run_crawl(spark, base, f"{folder}/region_feed", f"{folder}/page_rejects")
    return spark.read.schema(_MESSAGES).parquet(f"{folder}/region_feed")


def crawl_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The whole crawl: publish the region messages of all pages, store the page rejects, return the messages."""
    return _published(spark, base).select("key", "level", "value")


def route_crawl_messages(spark: SparkSession, base: str) -> DataFrame:
    """The published region messages with their topic partitions."""
    return _published(spark, base).select("key", "level", "value", "partition")


def crawl_to_case_tables(spark: SparkSession, base: str) -> DataFrame:
    """From fetched pages to the dashboard's tables: publish the crawl, stream that feed, return the five case tables."""
    root = new_run_folder(spark)
    run_crawl(spark, base, f"{root}/_feed", f"{root}/_page_rejects")
    streams.run_to_end(read_feed_stream(spark, f"{root}/_feed"), streams.case_views, root, "case_views")
    return streams.read_case_tables(spark, root)


def audit_fetched_histories(spark: SparkSession, base: str) -> DataFrame:
    """Province days on which the history published from fetched pages and that of the stored region feed disagree."""
    return analytics.history_differences(regions.latest_history_days(_published(spark, base)),
                                         regions.latest_history_days(read_input(spark, base, "region_feed")))


def _store(spark: SparkSession, base: str, feed: str, job: streams.Job, root: str) -> None:
    path = table_path(base, feed)
    # A stream takes a folder or a pattern. The pattern that matches just this name also fits a single file.
    streams.run_to_end(read_feed_stream(spark, f"{path[:-1]}[{path[-1]}]"), job, root, feed)


def stored_summary_report(spark: SparkSession, base: str, date: str | None = None) -> DataFrame:
    """The national summary of one date (default: the newest), read from the table that the case job stored."""
    root = new_run_folder(spark)
    _store(spark, base, "region_feed", streams.case_views, root)
    date = newest_date(spark, root, "summary_info") if date is None else date
    return reports.summary_report(read_table(spark, root, "summary_info", date), date)


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Every figure of the dashboard for the newest date, read from the tables that both streaming jobs stored.

    The jobs share nothing and run at the same time, so one uses the executors while the other plans or writes small tables.
    """
    case_root, ledger_root = new_run_folder(spark), new_run_folder(spark)
    together(lambda: _store(spark, base, "region_feed", streams.case_views, case_root),
             lambda: _store(spark, base, "supply_feed", streams.supply_ledger, ledger_root))
    read = lambda name: read_table(spark, case_root, name)
    return reports.dashboard(read("summary_info"), read("province_confirmed_count"), read("nation_confirmedIncr"), read("abroad_import"),
                             read_table(spark, ledger_root, "supply_ledger"))


def partitioned_snapshot_reads(spark: SparkSession, base: str, date: str | None = None) -> DataFrame:
    """The map of one date (default: the newest), read from a stored table with a folder for each date."""
    root, table = new_run_folder(spark), "province_confirmed_count"
    streams.apply_batch(read_input(spark, base, "region_feed"), streams.province_snapshot, root)
    date = newest_date(spark, root, table) if date is None else date
    return reports.province_map_report(read_table(spark, root, table, date), date)


def balanced_feed_routing(spark: SparkSession, base: str, partitions: int = 10) -> DataFrame:
    """Republish the region feed to more partitions of about equal size; return each key's new partition.

    Province codes are multiples of 10,000, so the remainder by ten would put all of them on one partition.
    """
    feed = read_input(spark, base, "region_feed")
    counts = feed.select(*DELIVERY_KEY, "key").dropDuplicates(DELIVERY_KEY).groupBy("key").agg(F.count(F.lit(1)).alias("deliveries"))
    routes = ingest.balanced_partitions(counts, partitions).select("key", F.col("partition").alias("new_partition"))
    moved = feed.dropDuplicates(DELIVERY_KEY).withColumnsRenamed({"partition": "old_partition", "offset": "old_offset"}).join(
        routes, "key").withColumnRenamed("new_partition", "partition")
    folder = f"{new_run_folder(spark)}/region_feed"
    ingest.write_feed(moved.drop("topic"), folder, ["old_offset", "old_partition"])
    stored = spark.read.schema(FEED_SCHEMA).parquet(folder)
    return stored.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("deliveries")).select("key", "deliveries", "partition")


CASE_TABLES = (jobs.national_summary, jobs.national_trend, jobs.imported_cases, jobs.province_snapshot, jobs.beijing_city_snapshot)


def case_table_checksums(spark: SparkSession, base: str) -> dict[str, tuple]:
    """Number of rows and sum of row hashes of each case table over the region feed in ``base``."""
    sums = [table.agg(F.lit(job.__name__).alias("name"), F.count(F.lit(1)).alias("rows"),
                      F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)")).alias("hashes"))
            for job in CASE_TABLES for table in [job(spark, base)]]
    return {r["name"]: (r["rows"], r["hashes"]) for r in functools.reduce(DataFrame.unionByName, sums).collect()}


def compact_region_feed(spark: SparkSession, base: str) -> DataFrame:
    """Store a compacted region feed that the case jobs can read, and return it.

    Fails if any case table over the compacted feed differs from that over the whole one.
    """
    folder = new_run_folder(spark)
    path = table_path(folder, "region_feed")
    compaction.compact_region_feed(read_input(spark, base, "region_feed")).write.parquet(path)
    before, after = case_table_checksums(spark, base), case_table_checksums(spark, folder)
    changed = [name for name in before if before[name] != after[name]]
    if changed:
        raise ValueError(f"compaction changed {', '.join(changed)}")
    return spark.read.parquet(path)
