"""Analytics and reports on a few rows, with results worked out by hand."""

from __future__ import annotations

from caseflow.operators import analytics, cases, monitoring, regions, reports, supplies
from tests.feeds import REGION_MESSAGES, SUPPLY_MESSAGES, feed

DAYS = "locationId int, dateId string, confirmedIncr bigint, confirmedCount bigint, curedCount bigint, deadCount bigint"


def rows_of(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def history(spark):
    """One province over a week end with a missing day, and another with one day."""
    return spark.createDataFrame([
        (1, "20220603", 5, 100, 0, 0), (1, "20220604", 20, 120, 3, 1), (1, "20220606", 10, 200, 4, 1), (1, "20220607", 50, 250, 4, 2),
        (2, "20220604", 20, 20, 0, 0)], DAYS)


def test_increments_are_checked_against_levels(spark):
    assert rows_of(analytics.history_consistency_check(history(spark))) == set()
    odd = history(spark).replace(50, 49, "confirmedIncr")
    assert rows_of(analytics.history_consistency_check(odd)) == {(1, "20220607", 49, 50)}


def test_daily_series_derives_increments(spark):
    found = analytics.province_daily_series(history(spark)).select("locationId", "dateId", "derived_incr", "gap_days")
    assert rows_of(found) == {(1, "20220603", None, None), (1, "20220604", 20, 1), (1, "20220606", 80, 2), (1, "20220607", 50, 1), (2, "20220604", None, None)}


def test_provinces_are_ranked_within_a_day(spark):
    found = rows_of(analytics.province_incr_rank(history(spark)))
    assert found >= {("20220604", 1, 20, 1, 2), ("20220604", 2, 20, 1, 2), ("20220603", 1, 5, 1, 1)} and len(found) == 5


def test_cases_double_since_the_last_day_at_half(spark):
    assert rows_of(analytics.doubling_time(history(spark))) == {(1, "20220607", 250, "20220604", 3), (2, "20220604", 20, None, None)}


def test_national_trend_by_week_and_over_seven_days(spark):
    trend = history(spark).where("locationId = 1")
    # 3 and 4 June 2022 are a Friday and a Saturday.
    assert rows_of(analytics.weekly_national_trend(trend)) == {("2022-05-30", 25, 2, 120), ("2022-06-06", 60, 2, 250)}
    later = trend.union(spark.createDataFrame([(1, "20220610", 7, 257, 4, 2)], DAYS))
    assert rows_of(analytics.national_trend_7day(later)) == {
        ("20220603", 5, 5.0, 1), ("20220604", 20, 12.5, 2), ("20220606", 10, 35 / 3, 3), ("20220607", 50, 21.25, 4), ("20220610", 7, 87 / 4, 4)}


def test_revised_days_are_those_with_several_values(spark):
    found = analytics.history_revisions(regions.delivered_history(feed(spark, REGION_MESSAGES, copies={2})))
    assert rows_of(found) == {(110000, "20220531", 2, "2022-06-01", "2022-06-02")}


def test_provinces_are_compared_with_their_cities(spark):
    records = regions.latest_records(feed(spark, REGION_MESSAGES))
    assert rows_of(analytics.city_province_gap(records)) == {("2022-06-01", 110000, 100, 90, 10, 2), ("2022-06-01", 310000, 200, 70, 130, 1)}
    assert rows_of(analytics.import_share_of_province(records)) == {("2022-06-01", 110000, 30, 100, 30.0), ("2022-06-01", 310000, 70, 200, 35.0)}


def test_top_provinces_of_each_date(spark):
    found = reports.top_provinces(cases.province_snapshot(feed(spark, REGION_MESSAGES)), 1)
    assert rows_of(found) == {("2022-06-01", 1, 310000, "上海", 200), ("2022-06-02", 1, 110000, "北京", 105)}


def test_imports_are_those_of_the_date_with_most_rows(spark):
    imports = spark.createDataFrame([("d1", "b", 1, 5), ("d1", "a", 2, 5), ("d2", "c", 3, 9), ("d0", "x", 1, 1), ("d0", "y", 2, 1)],
                                    "datetime string, provinceShortName string, pid int, confirmedCount bigint")
    assert rows_of(reports.top_imports(imports)) == {(1, "a", 5), (2, "b", 5)}
    assert rows_of(reports.top_imports(imports, "d2")) == {(1, "c", 9)} and rows_of(reports.top_imports(imports.limit(0))) == set()


def test_reports_with_the_dashboard_labels(spark):
    trend = reports.trend_report(cases.national_trend(feed(spark, REGION_MESSAGES)), "zh")
    assert trend.columns == ["dateId", "新增确诊", "累计确诊", "疑似病例", "累计治愈", "累计死亡"]
    assert [tuple(r) for r in trend.collect()] == [("20220531", 16, 286, 1, 255, 7), ("20220601", 4, 100, 2, 88, 2)]
    ledger = supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(feed(spark, SUPPLY_MESSAGES, topic="supply_moves"))))
    report = reports.supply_report(ledger, "zh")
    assert report.columns == ["name", "采购", "下拨", "捐赠", "消耗", "需求", "库存"]
    assert rows_of(report) == {("N95口罩/个", 100, 50, 25, -40, -200, -65), ("帐篷/顶", 360, 0, 0, 0, 0, 360)}


def test_stock_at_the_end_of_each_day(spark):
    # 16:00 UTC is midnight in Shanghai.
    deltas = spark.createDataFrame(
        [("n", "2022-06-01 15:59:59", 10, 0, 0, 0, 0, 10), ("n", "2022-06-01 16:00:00", 0, 1, 2, -4, -8, -9), ("n", "2022-06-04 00:00:00", 0, 0, 0, 0, -6, -6)],
        "name string, timestamp string, buy int, assign int, donate int, consume int, needs int, storage int").selectExpr(
        "* EXCEPT (timestamp)", "CAST(concat(timestamp, '+00:00') AS TIMESTAMP) AS timestamp")
    assert rows_of(supplies.daily_ledger(deltas)) == {("n", "2022-06-01", 10, 0, 10), ("n", "2022-06-02", 3, -12, 1), ("n", "2022-06-04", 0, -6, -5)}


def test_copies_and_volumes_of_a_feed(spark):
    moves = feed(spark, SUPPLY_MESSAGES, topic="supply_moves", copies={0, 6})
    changed = moves.where("offset = 3").selectExpr("key", "'other' AS value", "topic", "partition", "offset", "timestamp")
    assert rows_of(monitoring.duplicate_deliveries(moves.union(changed))) == {
        ("supply_moves", 0, 0, 2, True), ("supply_moves", 0, 6, 2, True), ("supply_moves", 0, 3, 2, False)}
    volume = monitoring.partition_volume(supplies.parse_supply_messages(moves)).selectExpr(
        "topic", "partition", "rows", "deliveries", "rejects", "timestampdiff(MINUTE, first_ts, last_ts)")
    assert rows_of(volume) == {("supply_moves", 0, 9, 7, 1, 6)}
