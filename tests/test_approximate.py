"""Approximate aggregates checked against brute-force exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from caseflow.plans import jobs
from caseflow.operators import regions, supplies
from tests.conftest import scale_dir


def test_distinct_cities_within_tolerance(spark):
    path = scale_dir("sf0.1")
    got = {r.provinceShortName: r.cities for r in jobs.approx_distinct_cities(spark, path).collect()}
    feed = spark.read.parquet(f"{path}/region_feed.parquet")
    exact = regions.city_records(feed).groupBy("provinceShortName").agg(F.count_distinct("cityName").alias("n"))
    exact = {r.provinceShortName: r.n for r in exact.collect()}
    assert set(got) == set(exact)
    close = [abs(got[k] - n) <= 0.05 * n for k, n in exact.items()]
    assert sum(close) >= 0.95 * len(close)
    assert all(got[k] == n for k, n in exact.items() if n <= 1)


def test_incr_quantiles_within_rank_tolerance(spark):
    path = scale_dir("sf0.1")
    got = {r.locationId: r for r in jobs.approx_incr_quantiles(spark, path).collect()}
    history = jobs.latest_history_days(spark, path).select("locationId", "confirmedIncr").collect()
    values: dict[int, list[int]] = {}
    for r in history:
        values.setdefault(r.locationId, []).append(r.confirmedIncr)
    assert set(got) == set(values)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[loc].days == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = getattr(got[loc], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (loc, name, v)
            assert min(abs(r - target) for r in ranks) <= max(1.0, 0.01 * n), (loc, name, v, target)


def test_heavy_hitters_thresholds(spark):
    path = scale_dir("sf0.1")
    got = {r.name: r.movements for r in jobs.approx_item_heavy_hitters(spark, path).collect()}
    movements = supplies.decode_supplies(spark.read.parquet(f"{path}/supply_feed.parquet"))
    exact = {r.name: r["count"] for r in movements.groupBy("name").count().collect()}
    total = sum(exact.values())
    for name, n in exact.items():
        if n >= 0.05 * total:
            assert name in got
        if n < 0.04 * total:
            assert name not in got
    for name, est in got.items():
        assert abs(est - exact[name]) <= 0.01 * total
