"""Publishing messages to feed folders, and jobs that read back what they stored."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from caseflow.functions.columns import int_key_bytes, key_from_bytes
from caseflow.operators import cases, ingest, reports
from caseflow.plans import jobs, stored
from caseflow.schemas import FEED_SCHEMA, FETCH_SCHEMA
from caseflow.streaming.store import Store, newest_date, read_table
from caseflow.streaming.tables import TABLES
from tests.conftest import scale_dir
from tests.feeds import REGION_MESSAGES, SUPPLY_MESSAGES, feed


def _page(*provinces):
    return f'<html><script id="getAreaStat">window.getAreaStat = {json.dumps(provinces, ensure_ascii=False)}</script></html>'


def _tables(spark, pages, docs=(), region=None, supply=None):
    """A folder with small made-up input tables."""
    base = tempfile.mkdtemp(prefix="caseflow-inputs-")
    spark.createDataFrame(list(pages), FETCH_SCHEMA).write.parquet(f"{base}/crawl_pages.parquet")
    spark.createDataFrame(list(docs), FETCH_SCHEMA).write.parquet(f"{base}/history_docs.parquet")
    for name, df in (("region_feed", region), ("supply_feed", supply)):
        if df is not None:
            df.write.parquet(f"{base}/{name}.parquet")
    return base


def test_pages_become_case_tables(spark):
    at = lambda hour: dt.datetime(2022, 6, 1, hour, tzinfo=dt.timezone.utc)
    history = {"dateId": 20220531, "confirmedIncr": 3, "confirmedCount": 90}
    beijing = {"provinceName": "北京市", "provinceShortName": "北京", "locationId": 110000, "statisticsData": "http://made.up/bj.json",
               "cities": [{"cityName": "境外输入", "locationId": 0, "confirmedCount": 4}]}
    pages = [("http://made.up/b", _page(beijing | {"confirmedCount": 7}, beijing | {"confirmedCount": 8}), at(2)),
             ("http://made.up/a", _page(beijing | {"confirmedCount": 9}), at(1)), ("http://made.up/c", None, at(3))]
    base = _tables(spark, pages, [("http://made.up/bj.json", json.dumps({"code": "ok", "data": [history]}), at(0))])
    rows = {(r.table_name, r.day, r.id): (r.confirmedIncr, r.confirmedCount) for r in stored.crawl_to_case_tables(spark, base).collect()}
    # The last province of the last page counts.
    assert rows == {("summary_info", "2022-06-01", None): (None, 8), ("province_confirmed_count", "2022-06-01", 110000): (None, 8),
                    ("nation_confirmedIncr", "20220531", None): (3, 90), ("abroad_import", "2022-06-01", 110000): (None, 4),
                    ("beijing_confirmed", "2022-06-01", 0): (None, 4)}


def test_published_feed_is_read_back_whole(spark):
    path = scale_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="caseflow-crawl-")
    jobs.run_crawl(spark, path, f"{out}/feed", f"{out}/rejects")
    sent = jobs.encode_region_messages(spark, path).count()
    read = lambda: spark.read.schema(FEED_SCHEMA).parquet(f"{out}/feed")
    assert read().count() == sent == read().select("topic", "partition", "offset").distinct().count()
    assert read().where(F.col("partition") != F.pmod(F.col("key"), F.lit(3))).count() == 0
    assert spark.read.parquet(f"{out}/rejects").count() == jobs.page_rejects(spark, path).count()
    direct = {r.datetime: r.confirmedCount for r in jobs.crawl_national_summary(spark, path).collect()}
    assert {r.datetime: r.confirmedCount for r in cases.national_summary(read()).collect()} == direct
    jobs.run_crawl(spark, path, f"{out}/feed", f"{out}/rejects")  # the next crawl goes on after the last offset
    assert read().select("topic", "partition", "offset").distinct().count() == 2 * sent


def test_balanced_partitions_keep_to_their_share(spark):
    sizes = {110000 + 10000 * i: 1 + i % 7 for i in range(40)} | {990000: 60}
    found = ingest.balanced_partitions(spark.createDataFrame(list(sizes.items()), "key int, deliveries long"), 10).collect()
    assert {r.key: r.deliveries for r in found} == sizes
    loads = [sum(r.deliveries for r in found if r.partition == p) for p in range(10)]
    assert sum(loads) == sum(sizes.values()) and max(loads) <= sum(sizes.values()) / 10 + 60


def test_rerouted_feed_counts_deliveries_once(spark):
    region = feed(spark, ["{}", None, "x"], copies={1}).union(feed(spark, ["{}"], key=120000, partition=1))
    found = stored.balanced_feed_routing(spark, _tables(spark, [], region=region)).collect()
    assert {r.key: r.deliveries for r in found} == {110000: 3, 120000: 1}
    assert all(0 <= r.partition < 10 for r in found)


def test_snapshot_by_date_reads_one_folder(spark):
    odd = 'a/b=c "%\' ' + "long" * 100  # made up: dates are plain in practice
    rows = [(date, 1, f"in {date}", 0, n, 0, 0, 0) for n, date in enumerate(["", "2022-06-01", "2022-06-02", odd, odd + "x"])]
    root, table = tempfile.mkdtemp(prefix="caseflow-snapshot-"), "province_confirmed_count"
    store = Store(spark, root, f"{root}/_work")
    store.replace(table, spark.createDataFrame([(*row, 0, n) for n, row in enumerate(rows)], TABLES[table].schema))
    store.publish()
    for n, row in enumerate(rows):
        assert [tuple(r) for r in read_table(spark, root, table, row[0]).collect()] == [(*row, 0, n)]
    assert newest_date(spark, root, table) == odd + "x" and newest_date(spark, root, "summary_info") is None
    assert read_table(spark, root, table, "1999-01-01").collect() == []


def test_dashboard_shows_the_newest_date_from_stored_tables(spark):
    base = _tables(spark, [], region=feed(spark, REGION_MESSAGES), supply=feed(spark, SUPPLY_MESSAGES, topic="supply_moves"))
    rows = {(r.report, r.name, r.series): r.value for r in stored.dashboard_refresh(spark, base).collect()}
    assert rows["summary", "2022-06-02", "confirmedCount"] == 105
    assert rows["map", "北京", "value"] == 105 and ("map", "上海", "value") not in rows
    assert rows["trend", "20220531", "新增确诊"] == 16 and rows["trend", "20220601", "累计死亡"] == 2
    assert not [r for r in rows if r[0] == "imports"]  # no imported cases on that date
    assert rows["supplies", "N95口罩/个", "库存"] == -65
    assert len(rows) == 5 + 1 + 2 * 5 + 2 * 6
    assert stored.stored_summary_report(spark, base).first()["curedCount"] == 91
    assert stored.stored_summary_report(spark, base, "1999-01-01").collect() == []


def test_dashboard_lists_ten_imports(spark):
    imports = spark.createDataFrame([("d", f"P{i:02}", i, 5) for i in range(12)], "datetime string, provinceShortName string, pid int, confirmedCount long")
    assert [r.name for r in reports.top_imports(imports, "d").orderBy("position").collect()] == [f"P{i:02}" for i in range(10)]


def test_message_key_bytes_round_trip(spark):
    keys = [0, 1, 110000, -7, 2147483647, -2147483648, None]
    df = spark.createDataFrame([(k,) for k in keys], "key int")
    encoded = df.select("key", int_key_bytes(F.col("key")).alias("raw"))
    rows = encoded.select("key", F.hex("raw").alias("hex"), key_from_bytes(F.col("raw")).alias("back")).collect()
    assert [r.back for r in rows] == keys
    assert {r.key: r.hex for r in rows}[110000] == "0001ADB0"
    assert {r.key: r.hex for r in rows}[-7] == "FFFFFFF9"
