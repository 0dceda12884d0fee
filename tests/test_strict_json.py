"""Damaged and unusual messages and pages, all made up: what is taken for a record and what is not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from caseflow.functions.pages import has_script, script_content
from caseflow.operators import cases, ingest, regions, supplies
from caseflow.plans import jobs
from tests.conftest import scale_dir, spark
from tests.feeds import feed

CITY = '{"cityName":"x","datetime":"2022-06-01","provinceShortName":"p"}'
MOVE = '{"name":"tent","from":"采购","count":2}'


def test_region_messages_must_be_one_object(spark):
    texts = ["", "  ", CITY + " xyz", CITY + CITY, CITY.replace('"', "'"), "[" + CITY + "]", "5", CITY + "," + CITY, CITY, f" {CITY}\n"]
    reasons = {r.offset: r.reason for r in regions.region_rejects(feed(spark, texts)).collect()}
    assert reasons == dict.fromkeys(range(8), "malformed")


def test_supply_names_must_be_text_of_the_object_itself(spark):
    texts = ["", MOVE + "x", '{"name":5,"from":"采购","count":2,"x":{"name":"y"}}', '{"\\u006eame":"tent","from":"采购","count":2}', MOVE]
    reasons = {r.offset: r.reason for r in supplies.supply_rejects(feed(spark, texts, topic="supply_moves")).collect()}
    assert reasons == {0: "malformed", 1: "malformed", 2: "missing_name"}


def test_a_repeated_member_does_not_hide_a_good_name(spark):
    found = supplies.decode_supplies(feed(spark, [MOVE[:-1] + ',"note":1,"note":2}', '{"name":"old",' + MOVE[1:]], topic="supply_moves")).collect()
    assert sorted((r.offset, r.name, r["count"]) for r in found) == [(0, "tent", 2), (1, "tent", 2)]


def test_numbers_end_with_their_last_digit(spark):
    counts = [MOVE.replace("2", text) for text in ('"5\\n"', '"5"', '" 5"', "-5", '"5\\r"')]
    reasons = {r.offset: r.reason for r in supplies.supply_rejects(feed(spark, counts, topic="supply_moves")).collect()}
    assert reasons == dict.fromkeys([0, 2, 4], "bad_count")
    ids = [CITY[:-1] + f',"pid":"{text}"}}' for text in ("1\\n", "1")]
    assert [tuple(r) for r in regions.region_rejects(feed(spark, ids)).select("offset", "reason").collect()] == [(0, "bad_number")]


def test_messages_are_parsed_once(spark):
    for parse, topic in ((supplies.parse_supply_messages, "supply_moves"), (regions.parse_region_messages, "region_stats")):
        plan = parse(feed(spark, [MOVE], topic=topic)).where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json") == 1 and "parse_json" not in plan


@pytest.mark.parametrize("history, days", [
    ("[{\\\"dateId\\\":20220601}]", 1), ("[]", 0), ("[null,{\\\"dateId\\\":20220601}]", 0), ("[{\\\"dateId\\\":20220601}] x", 0), ("{}", 0), ("", 0)])
def test_histories_must_be_arrays_of_objects(spark, history, days):
    text = '{"locationId":1,"datetime":"2022-06-01","statisticsData":"' + history + '"}'
    assert regions.explode_history(feed(spark, [text])).count() == days


@pytest.mark.parametrize("tag, found", [
    ('<script id="getAreaStat">', True), ("<SCRIPT ID='getAreaStat'>", True), ('<script data-x="a>b" id=getAreaStat>', True),
    ('<script id="getareastat">', False), ('<script id="getAreaStat2">', False), ('<script data-id="getAreaStat">', False)])
def test_script_elements_are_found_by_id(spark, tag, found):
    page = spark.createDataFrame([(f"<script>[0]</script>{tag}[1]</script >[2]",)], "body string")
    row = page.select(has_script(F.col("body")).alias("has"), script_content(F.col("body")).alias("content")).first()
    assert tuple(row) == (found, "[1]" if found else "")


def test_area_arrays_must_hold_objects_only(spark):
    rows = [(str(i), f'<script id="getAreaStat">{text}</script>', "2022-06-01") for i, text in enumerate(
        ['a=[{"locationId":1}]', 'a=[{"locationId":1}];b=[1]', "[null]", "[1]"])]
    pages = spark.createDataFrame(rows, "url string, body string, t string").selectExpr("url", "body", "CAST(t AS TIMESTAMP) fetched_at")
    assert {r.url: r.reason for r in ingest.page_rejects(pages).collect()} == dict.fromkeys("123", "bad_json")


@pytest.mark.parametrize("job", [cases.national_summary, lambda f: cases.national_summary(f, "additive"),
                                 lambda f: cases.imported_cases(f, "additive"), cases.province_snapshot])
def test_histories_are_not_shuffled_for_totals(spark, job):
    plan = job(jobs._region(spark, scale_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    shuffled = plan[plan.index("Exchange"):]
    aggregates = [line for line in shuffled.splitlines() if "Aggregate" in line]
    assert aggregates and not any("statisticsData" in line for line in aggregates)
