"""Forecasts against numpy least squares, and the logistic fit on a made-up curve."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd

from caseflow.operators import forecast
from caseflow.plans import jobs
from tests.conftest import scale_dir


def test_incr_forecast_matches_numpy_fit(spark):
    path = scale_dir("sf0.01")
    got = jobs.province_incr_forecast(spark, path).collect()
    filled = jobs.history_gap_fill(spark, path).collect()
    series: dict[int, dict[str, int]] = {}
    for r in filled:
        series.setdefault(r.locationId, {})[r.dateId] = r.confirmedIncr
    assert {r.locationId for r in got} == set(series)
    for loc, days in series.items():
        last = max(days)
        last_day = dt.datetime.strptime(last, "%Y%m%d").date()
        span = (last_day - dt.datetime.strptime(min(days), "%Y%m%d").date()).days
        xs = np.arange(-span, 1, dtype=float)
        ys = np.array([days.get((last_day + dt.timedelta(days=int(x))).strftime("%Y%m%d"), 0) for x in xs], float)
        slope, intercept = np.polyfit(xs, ys, 1, w=np.sqrt((6 / 7) ** -xs)) if span else (0.0, ys[0])
        rows = sorted((r for r in got if r.locationId == loc), key=lambda r: r.horizon)
        assert [r.horizon for r in rows] == list(range(1, 8))
        for r in rows:
            assert math.isclose(r.forecast_incr, max(0.0, intercept + slope * r.horizon), rel_tol=1e-6, abs_tol=1e-6)
            assert r.dateId == (last_day + dt.timedelta(days=r.horizon)).strftime("%Y%m%d")


def test_days_long_past_still_move_a_forecast(spark):
    start = dt.date(2022, 3, 1)
    rows = [(k, start + dt.timedelta(days=i), 90 if k == 2 and i == 0 else 10) for k in (1, 2) for i in range(40)] + [(3, start, 5)]
    daily = spark.createDataFrame(rows, "k int, _day date, n int")
    first = {r.k: r.n for r in forecast.trend_forecast(daily, ["k"], ["n"]).where("horizon = 1").collect()}
    assert math.isclose(first[1], 10) and first[2] < 9.99 and first[3] == 5


def test_supply_forecast_shape(spark):
    path = scale_dir("sf0.01")
    rows = jobs.supply_demand_forecast(spark, path).collect()
    names = {r.name for r in rows}
    assert names and all(r.consume <= 0 and r.needs <= 0 for r in rows)
    assert len(rows) == 7 * len(names)


def test_supply_forecasts_start_after_the_last_movement_of_any_item(spark):
    noon = dt.datetime(2022, 6, 1, 4, tzinfo=dt.timezone.utc)
    rows = [("busy", noon + dt.timedelta(days=i), -3, -10) for i in range(60)] + [("idle", noon, 0, -50), ("new", noon + dt.timedelta(days=59), 0, -8)]
    found = forecast.supply_demand_forecast(spark.createDataFrame(rows, "name string, timestamp timestamp, consume int, needs int"))
    first = {r.name: (r.day, round(r.consume, 6), round(r.needs, 3)) for r in found.where("horizon = 1").collect()}
    assert first["busy"] == ("2022-07-31", -3, -10) and first["new"] == ("2022-07-31", 0, -8)
    assert first["idle"][0] == "2022-07-31" and -1 < first["idle"][2] <= 0


def test_logistic_fit_recovers_a_made_up_curve(spark):
    start = dt.date(2022, 3, 1)
    k, r, t0 = 50000.0, 0.12, 40
    rows = []
    for loc, scale in [(110000, 1.0), (120000, 0.5)]:
        for t in range(90):
            c = int(round(scale * k / (1 + math.exp(-r * (t - t0)))))
            rows.append((loc, (start + dt.timedelta(days=t)).strftime("%Y%m%d"), c))
    history = spark.createDataFrame(rows, "locationId int, dateId string, confirmedCount bigint")
    fits = {f.locationId: f for f in forecast.growth_curve_fit(history).collect()}
    for loc, scale in [(110000, 1.0), (120000, 0.5)]:
        f = fits[loc]
        assert f.plateau_found
        assert abs(f.final_size - scale * k) / (scale * k) < 0.03
        assert abs(f.growth_rate - r) / r < 0.1
        assert f.peak_day == (start + dt.timedelta(days=t0)).strftime("%Y%m%d")


def _fitted(counts):
    start = dt.date(2022, 3, 1)
    days = [start + dt.timedelta(days=i) for i in range(len(counts))]
    rows = pd.DataFrame({"locationId": 1, "_day": days, "confirmedCount": counts})
    return forecast.logistic_fitter()(rows).iloc[0]


def test_a_final_size_far_above_the_counts_is_found():
    counts = [round(2e9 / (1 + math.exp(-0.1 * (t - 150)))) for t in range(100)]
    found = _fitted(counts)
    assert 2e9 / max(counts) > 100
    assert found.plateau_found and math.isclose(found.final_size, 2e9, rel_tol=0.01)
    assert found.peak_day == "20220729"


def test_growth_without_an_end_has_no_final_size():
    found = _fitted([round(1000 * math.exp(0.1 * t) + math.exp(0.13 * t)) for t in range(60)])
    assert not found.plateau_found and found.final_size is None and found.peak_day is None
    assert 0.1 < found.growth_rate < 0.11
    assert _fitted([5, 5, 5, 5]).growth_rate is None
    assert _fitted([0, 0, 7, 0]).growth_rate is None


def test_backtest_uses_only_days_up_to_each_origin(spark):
    start = dt.date(2022, 3, 1)  # a Tuesday
    day = lambda i: (start + dt.timedelta(days=i)).strftime("%Y%m%d")
    rows = [(1, day(i), 3 * i) for i in range(48)] + [(2, day(i), 5) for i in range(60) if i != 45] + [(1, "20220230", 900), (1, None, 900)]
    schema = "locationId int, dateId string, confirmedIncr bigint"
    found = {(r.locationId, r.origin, r.dateId): r for r in forecast.forecast_backtest(spark.createDataFrame(rows, schema)).collect()}
    # The first Sunday with 28 days behind it is day 33 (3 April). Province 2 misses day 45, so day 40 is no origin there.
    assert {k[:2] for k in found} == {(1, day(33)), (1, day(40)), (2, day(33))}
    assert len(found) == 21
    row = found[1, day(40), day(42)]
    assert (row.actual, row.naive) == (126, 105) and math.isclose(row.forecast, 126)
    changed = [(k, d, 1000 if d and d > day(33) else n) for k, d, n in rows]
    for r in forecast.forecast_backtest(spark.createDataFrame(changed, schema)).where(f"origin = '{day(33)}'").collect():
        assert math.isclose(r.forecast, found[r.locationId, r.origin, r.dateId].forecast) and r.actual == 1000


def test_forecasts_beat_last_weeks_values(spark):
    rows = jobs.forecast_backtest(spark, scale_dir("sf0.1")).toPandas()
    assert (rows.forecast - rows.actual).abs().mean() <= (rows.naive - rows.actual).abs().mean()
