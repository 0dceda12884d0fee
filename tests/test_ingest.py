"""Crawl ingest on small pages built here, plus the encode/decode round trip on the scale tables."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from caseflow.operators import ingest, regions
from tests.conftest import scale_dir

UTC = dt.timezone.utc

# Invented landing page and history document for the test.
PAGE = (
    '<html><body><script id="other">var a = [1, 2]</script>\n'
    '<script id="getAreaStat">try { window.getAreaStat = [{"provinceName":"北京市","provinceShortName":"北京",'
    '"locationId":110000,"confirmedCount":100,"comment":"ignored",'
    '"statisticsData":"https://example.com/110000.json","cities":[{"cityName":"朝阳区","locationId":110105,'
    '"confirmedCount":60},{"cityName":"境外输入","locationId":0,"confirmedCount":30}]},'
    '{"provinceName":"澳门","provinceShortName":"澳门","locationId":820000,"confirmedCount":8,'
    '"statisticsData":"https://example.com/820000.json","cities":[]}]}catch(e){}</script>\n</body></html>'
)
HISTORY = '{"code":"success","data":[{"dateId":20220531,"confirmedIncr":5,"confirmedCount":95}]}'
FETCHED = dt.datetime(2022, 5, 31, 16, 30, tzinfo=UTC)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "url string, body string, fetched_at timestamp")


def test_page_to_records(spark):
    pages = _pages(spark, [("https://example.com/", PAGE, FETCHED)])
    docs = _pages(spark, [("https://example.com/110000.json", HISTORY, FETCHED + dt.timedelta(seconds=3))])
    provinces = ingest.parse_provinces(pages).orderBy("locationId").collect()
    assert [(p.locationId, p.datetime, p.n_cities, p.confirmedCount, p.curedCount) for p in provinces] == [
        (110000, "2022-06-01", 2, 100, 0),
        (820000, "2022-06-01", 0, 8, 0),
    ]
    cities = ingest.flatten_cities(pages).orderBy("locationId").collect()
    assert [(c.cityName, c.pid, c.provinceShortName) for c in cities] == [("境外输入", 110000, "北京"),
                                                                        ("朝阳区", 110000, "北京")]
    utc = ingest.parse_provinces(pages, tz="UTC").select("datetime").distinct().collect()
    assert [r.datetime for r in utc] == ["2022-05-31"]
    attached = {r.locationId: r for r in ingest.attach_history(pages, docs).collect()}
    assert json.loads(attached[110000].statisticsData)[0]["confirmedCount"] == 95
    assert attached[110000].history_days == 1
    assert attached[820000].statisticsData == "[]"
    failures = ingest.history_fetch_failures(pages, docs).collect()
    assert [(f.locationId, f.reason) for f in failures] == [(820000, "missing")]


def test_page_rejects_reasons(spark):
    rows = [
        ("u1", None, FETCHED),
        ("u2", "<html><script>var a = [1]</script></html>", FETCHED),
        ("u3", "<script id='getAreaStat'>try { window.getAreaStat = {}}catch(e){}</script>", FETCHED),
        ("u4", '<script id="getAreaStat">x = [{"a":1},{"b"]</script>', FETCHED),
        ("u5", '<script id="getAreaStat">x = []</script>', FETCHED),
        ("u6", "<script id='getAreaStat'>x = [\n{\"provinceName\":\"a\"}\n]</script>", FETCHED),
        ("u7", '<script data-id="getAreaStat">x = [{"a":1}]</script>', FETCHED),
    ]
    pages = _pages(spark, rows)
    got = {r.url: r.reason for r in ingest.page_rejects(pages).collect()}
    assert got == {"u1": "null_body", "u2": "no_script", "u3": "no_array", "u4": "bad_json", "u7": "no_script"}
    payloads = {r.url: r.payload for r in ingest.extract_area_json(pages).collect()}
    assert payloads["u6"].startswith("[\n{") and payloads["u5"] == "[]" and payloads["u1"] == ""
    assert ingest.parse_provinces(pages).count() == 1


def test_history_document_failures(spark):
    pages = _pages(spark, [("https://example.com/", PAGE, FETCHED)])
    later = FETCHED + dt.timedelta(minutes=5)
    docs = _pages(spark, [
        ("https://example.com/110000.json", HISTORY, FETCHED),
        ("https://example.com/110000.json", '{"code":"fail","message":"busy"}', later),
        ("https://example.com/820000.json", '{"code":"success","data":[]}', FETCHED),
    ])
    failures = {r.locationId: r.reason for r in ingest.history_fetch_failures(pages, docs).collect()}
    assert failures == {110000: "no_data"}
    attached = {r.locationId: r.history_days for r in ingest.attach_history(pages, docs).collect()}
    assert attached == {110000: 0, 820000: 0}


def test_encode_decode_round_trip(spark):
    path = scale_dir("sf0.01")
    pages = spark.read.parquet(f"{path}/crawl_pages.parquet")
    docs = spark.read.parquet(f"{path}/history_docs.parquet")
    messages = ingest.route_messages(ingest.encode_region_messages(pages, docs))
    feed = messages.select(
        "key", "value", F.lit("region_stats").alias("topic"), "partition",
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    assert regions.region_rejects(feed).count() == 0
    decoded = regions.decode_regions(feed)
    cols = ["provinceShortName", "cityName", "locationId", "pid", "datetime", "confirmedCount", "curedCount"]
    want_cities = ingest.flatten_cities(pages).select(*cols)
    got_cities = decoded.where(F.col("statisticsData").isNull()).select(*cols)
    assert sorted(map(tuple, got_cities.collect())) == sorted(map(tuple, want_cities.collect()))
    prov_cols = ["locationId", "datetime", "statisticsData", "confirmedCount", "deadCount"]
    want = ingest.attach_history(pages, docs).select(*prov_cols)
    got = decoded.where(F.col("statisticsData").isNotNull()).select(*prov_cols)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    # A province and all its cities land on one partition.
    spread = messages.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1")
    assert spread.count() == 0
    assert messages.where((F.col("partition") < 0) | (F.col("partition") > 2)).count() == 0


def test_negative_key_routes_into_range(spark):
    msgs = spark.createDataFrame([(-7, "city", "{}"), (110000, "province", "{}")], "key int, level string, value string")
    got = {r.key: r.partition for r in ingest.route_messages(msgs).collect()}
    assert got == {-7: 2, 110000: 2}
