"""Published trends, reproduction numbers, shared-out stock, audits and resumed ledgers against plain computations."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from caseflow.operators import analytics, cases, regions, supplies
from caseflow.streaming import jobs as S
from caseflow.streaming.store import Store, read_table
from tests.compare import spark_rows
from tests.feeds import REGION_MESSAGES, SUPPLY_MESSAGES, feed


def test_trend_of_each_day_knows_what_had_arrived(spark):
    order = [0, 3, 4, 7, 5, 2, 6]  # a crawl of 2 June arrives before one of 1 June, and one message can't be read
    texts = [*REGION_MESSAGES, "no object"]
    days = [0, 0, 1, 1, 2, 4, 4]
    rows = spark.createDataFrame([(n, texts[i], day) for n, (i, day) in enumerate(zip(order, days))], "n int, value string, day int").select(
        F.lit(1).alias("key"), "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.col("n").cast("long").alias("offset"),
        # Midnight in Shanghai is 16:00 UTC.
        F.timestamp_seconds(F.lit(1654012800) + F.col("day") * 86400 - F.col("n") % 2).alias("timestamp"))
    rows = rows.persist()
    found = analytics.trend_as_published(rows, "Asia/Shanghai")
    expected = set()
    arrived = {(r.timestamp.astimezone(dt.timezone.utc) + dt.timedelta(hours=8)).date() for r in rows.collect()}
    for date in arrived:
        end = dt.datetime.combine(date, dt.time(16), dt.timezone.utc)
        trend = cases.national_trend(rows.where(F.col("timestamp") < F.lit(end)))
        expected |= {(date.isoformat(), *r) for r in trend.collect()}
    assert len(arrived) > 3 and set(map(tuple, found.collect())) == expected and found.count() == len(expected)


def test_reproduction_number_needs_eleven_days_in_a_row(spark):
    start = dt.date(2022, 2, 20)
    rows = [(1, start + dt.timedelta(days=i), 2**i) for i in range(13)]
    rows += [(2, start + dt.timedelta(days=i), 5) for i in range(14) if i != 3] + [(3, start + dt.timedelta(days=i), 0) for i in range(11)]
    table = spark.createDataFrame([(p, f"{d:%Y%m%d}", "n", n) for p, d, n in rows] + [(1, "20220231", "n", 9)],
                                  "locationId int, dateId string, provinceShortName string, confirmedIncr bigint")
    found = analytics.reproduction_number(table).collect()
    assert {(r.locationId, r.dateId, r.recent_cases, r.earlier_cases, r.r) for r in found} == {
        *((1, f"{start + dt.timedelta(days=i):%Y%m%d}", 127 * 2 ** (i - 6), 127 * 2 ** (i - 10), 16.0) for i in (10, 11, 12)), (3, "20220302", 0, 0, None)}


def test_stock_is_shared_out_to_the_last_unit(spark):
    rng = random.Random(2)
    stock = {"tents": 10, "masks": 9 * 10**17, "none": 0, "owed": -5, "one": 1} | {f"item {i}": rng.randint(1, 999) for i in range(20)}
    active = {i: rng.choice([0, -1, 3, 3, 7, 10**9 + i]) for i in range(12)}
    ledger = spark.createDataFrame(list(stock.items()), "name string, storage bigint")
    provinces = spark.createDataFrame([(i, f"p{i}", n) for i, n in active.items()], "locationId int, provinceShortName string, active_cases bigint")
    expected, total = {}, sum(n for n in active.values() if n > 0)
    for name, units in stock.items():
        shares = {i: Fraction(units * n, total) for i, n in active.items() if n > 0 and units > 0}
        left = units - sum(int(s) for s in shares.values())
        extra = sorted(shares, key=lambda i: (int(shares[i]) - shares[i], i))[:left] if units > 0 else []
        expected |= {(name, i): int(s) + (i in extra) for i, s in shares.items()}
    found = supplies.allocate_stock(ledger, provinces).collect()
    assert {(r["name"], r.locationId): r.units for r in found} == expected and len(found) == len(expected)


def test_histories_are_compared_day_by_day(spark):
    one, other = feed(spark, REGION_MESSAGES[:5]), feed(spark, REGION_MESSAGES[4:])
    found = analytics.history_differences(regions.latest_history_days(one), regions.latest_history_days(other))
    assert set(map(tuple, found.collect())) == {
        (110000, "20220531", "differs", "2022-06-01", "2022-06-02", 95, 96), (110000, "20220601", "not_fetched", None, "2022-06-02", None, 100)}
    assert analytics.history_differences(regions.latest_history_days(one), regions.latest_history_days(one)).count() == 0


@pytest.mark.parametrize("changed", [[], ["supply_ledger"], ["supply_ledger", "supply_rejects", "t_offset"]])
def test_a_resumed_ledger_counts_once_after_a_crash(spark, monkeypatch, changed):
    root = tempfile.mkdtemp(prefix="caseflow-store-")
    moves = feed(spark, SUPPLY_MESSAGES, topic="supply_moves", copies={5})
    assert S.resume_batch(moves.where("offset < 3"), S.supply_ledger, root).count() == 3
    publish = Store.publish

    def stop(store):
        store._changed = {name: store._changed[name] for name in changed}
        if changed:
            publish(store)
        raise InterruptedError

    monkeypatch.setattr(Store, "publish", stop)
    with pytest.raises(InterruptedError):
        S.resume_batch(moves, S.supply_ledger, root)
    monkeypatch.setattr(Store, "publish", publish)
    S.resume_batch(moves, S.supply_ledger, root)
    assert S.resume_batch(moves, S.supply_ledger, root).count() == 0
    want = supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(moves)))
    assert spark_rows(read_table(spark, root, "supply_ledger")) == spark_rows(want)
    assert [r.offset for r in read_table(spark, root, "t_offset").collect()] == [7]


def test_a_missing_table_takes_no_tasks(spark):
    rows = Store(spark, tempfile.mkdtemp(), "").read("supply_hourly_movements")
    assert rows.dtypes == [("name", "string"), ("window_start", "timestamp"), ("movements", "bigint"), ("net_storage", "bigint")]
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "LocalTableScan <empty>" in plan and "ExistingRDD" not in plan
