"""Hand-computed results on small feeds, both counting modes, and the dirty-message rules."""

from __future__ import annotations

from caseflow.operators import cases, regions, reports, supplies
from tests.feeds import REGION_MESSAGES, SUPPLY_MESSAGES, feed

LEVELS = ["currentConfirmedCount", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]
TREND = ["confirmedIncr", "confirmedCount", "suspectedCount", "curedCount", "deadCount"]


def _by(df, key, cols):
    return {r[key]: tuple(r[c] for c in cols) for r in df.collect()}


def test_record_split(spark):
    f = feed(spark, REGION_MESSAGES, copies={2})
    assert regions.province_records(f).count() == 4
    assert regions.city_records(f).count() == 3
    assert regions.explode_history(f).count() == 6
    assert cases.province_snapshot(f).count() == 3
    assert cases.city_snapshot(f).count() == 2


def test_national_summary_modes(spark):
    f = feed(spark, REGION_MESSAGES, copies={4, 6})
    latest = _by(cases.national_summary(f, "latest"), "datetime", LEVELS)
    additive = _by(cases.national_summary(f, "additive"), "datetime", LEVELS)
    assert latest["2022-06-01"] == additive["2022-06-01"] == (30, 300, 2, 263, 7)
    assert latest["2022-06-02"] == (12, 105, 1, 91, 2)
    assert additive["2022-06-02"] == (23, 209, 2, 182, 4)


def test_national_trend_modes(spark):
    f = feed(spark, REGION_MESSAGES)
    latest = _by(cases.national_trend(f, "latest"), "dateId", TREND)
    additive = _by(cases.national_trend(f, "additive"), "dateId", TREND)
    assert latest == {"20220531": (16, 286, 1, 255, 7), "20220601": (4, 100, 2, 88, 2)}
    assert additive == {"20220531": (27, 477, 3, 425, 11), "20220601": (8, 200, 4, 176, 4)}


def test_imported_cases(spark):
    f = feed(spark, REGION_MESSAGES)
    got = {(r.datetime, r.provinceShortName, r.pid): r.confirmedCount for r in cases.imported_cases(f).collect()}
    assert got == {("2022-06-01", "上海", 310000): 70, ("2022-06-01", "北京", 110000): 30}
    ranked = {r.provinceShortName: r["rank"] for r in cases.rank_imports(cases.imported_cases(f)).collect()}
    assert ranked == {"上海": 1, "北京": 2}


def test_older_crawl_arriving_late_never_wins(spark):
    newer = feed(spark, REGION_MESSAGES[5:6], start=10)
    older = feed(spark, REGION_MESSAGES[2:3], start=20)
    days = {r.dateId: r.confirmedCount for r in regions.latest_history_days(newer.unionByName(older)).collect()}
    assert days == {"20220531": 96, "20220601": 100}


def test_region_rejects_reasons(spark):
    # Made-up broken messages for the test.
    bad = [
        None,
        '{"datetime":"2022-06-01","cityName":"朝阳区"',
        '[1, 2]',
        '{"datetime":"2022-06-01","provinceShortName":"北京","cityName":"x","pid":1,"confirmedCount":"-"}',
        '{"datetime":"2022-06-01","provinceShortName":"北京","confirmedCount":5}',
        '{"provinceShortName":"北京","statisticsData":"[]","locationId":1}',
        '{"datetime":"2022-06-01","cityName":"x","pid":1}',
        '{"datetime":"2022-06-01","provinceShortName":"北京","cityName":"y","pid":"110000","confirmedCount":"7"}',
    ]
    f = feed(spark, bad, copies={0})
    got = {r.offset: r.reason for r in regions.region_rejects(f).collect()}
    assert got == {0: "null_value", 1: "malformed", 2: "malformed", 3: "bad_number", 4: "no_level",
                   5: "missing_key", 6: "missing_key"}
    ok = regions.decode_regions(f).collect()
    assert [(r.offset, r.pid, r.confirmedCount, r.curedCount) for r in ok] == [(7, 110000, 7, 0)]


def test_supply_ledger_and_rejects(spark):
    f = feed(spark, SUPPLY_MESSAGES, topic="supply_moves", copies={1})
    ledger = _by(supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(f))), "name",
                 ["buy", "assign", "donate", "consume", "needs", "storage"])
    assert ledger == {"N95口罩/个": (100, 50, 25, -40, -200, -65), "帐篷/顶": (360, 0, 0, 0, 0, 360)}
    assert [(r.offset, r.reason) for r in supplies.supply_rejects(f).collect()] == [(6, "unknown_kind")]
    alerts = supplies.stock_alerts(supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(f))))
    assert [(r.name, r.shortfall, r["rank"]) for r in alerts.collect()] == [("N95口罩/个", 65, 1)]


def test_supply_reject_reasons_and_big_totals(spark):
    # Made-up movements for the test.
    msgs = [
        '{"count":"5","from":"采购","name":"a"}',
        '{"name": "a", "count": 4000000000, "from": "采购"}',
        '{"count":"n/a","from":"采购","name":"a"}',
        '{"count":5,"from":" 采购","name":"a"}',
        '{"count":5,"from":"采购"}',
        '{"count":5,"from":"采购","na',
        None,
        '{"from":"采购","name":"a"}',
        '{"count":5,"from":"采购","name":7}',
    ]
    f = feed(spark, msgs, topic="supply_moves")
    reasons = {r.offset: r.reason for r in supplies.supply_rejects(f).collect()}
    assert reasons == {2: "bad_count", 3: "unknown_kind", 4: "missing_name", 5: "malformed", 6: "null_value",
                       7: "bad_count", 8: "missing_name"}
    ledger = supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(f))).collect()
    assert [(r.name, r.buy, r.storage) for r in ledger] == [("a", 4000000005, 4000000005)]


def test_top_imports_ties_and_limit(spark):
    rows = [("2022-06-01", f"p{i:02d}", 100000 + i, 10 if i < 12 else 5) for i in range(14)]
    imports = spark.createDataFrame(rows, "datetime string, provinceShortName string, pid int, confirmedCount bigint")
    top = reports.top_imports(imports).collect()
    assert [(r.position, r.name) for r in top] == [(i + 1, f"p{i:02d}") for i in range(10)]
    shares = reports.import_share_report(reports.top_imports(imports)).collect()
    assert abs(sum(r.share for r in shares) - 100.0) < 1e-9
    assert reports.summary_report(imports.select("datetime"), date="2022-01-01").count() == 0


def test_empty_feed_gives_empty_results(spark):
    f = feed(spark, [])
    assert cases.national_summary(f).count() == 0
    assert cases.national_trend(f).count() == 0
    assert cases.national_summary(f).columns == ["datetime"] + LEVELS
