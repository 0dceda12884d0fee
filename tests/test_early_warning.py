"""Surges, city increments and lagged demand on small made-up series with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from caseflow.operators import analytics

HISTORY = "locationId int, dateId string, provinceShortName string, confirmedIncr long"


def _series(place, first, counts):
    start = dt.date(2022, 3, first)
    return [(place, f"{start + dt.timedelta(i):%Y%m%d}", "P", n) for i, n in enumerate(counts) if n is not None]


def test_surge_needs_seven_days_and_more_than_three_deviations(spark):
    rows = _series(1, 1, [5] * 7 + [6])  # any rise after equal days
    rows += _series(2, 1, [5] * 7 + [5])
    rows += _series(3, 1, [0, 2, 0, 2, 0, 2, 1, 4, 100])  # mean 1, deviation 1: 4 is exactly on the line
    rows += _series(4, 1, [5, 5, 5, None, 5, 5, 5, 50])  # a gap in the week before
    rows += [(5, "no day", "P", 9)]
    found = analytics.surge_alerts(spark.createDataFrame(rows, HISTORY)).collect()
    assert {(r.locationId, r.dateId, r.confirmedIncr) for r in found} == {(1, "20220308", 6), (3, "20220309", 100)}
    first = next(r for r in found if r.locationId == 1)
    assert (first.baseline_mean, first.baseline_sd) == (5.0, 0.0)


def test_city_increments_skip_missing_crawls_and_keep_corrections(spark):
    rows = [("2022-06-01", "北京", "朝阳区", 10), ("2022-06-04", "北京", "朝阳区", 17), ("2022-06-05", "北京", "朝阳区", 15),
            ("2022-06-01", "上海", "朝阳区", 3)]
    cities = spark.createDataFrame(rows, "datetime string, provinceShortName string, cityName string, confirmedCount long")
    assert sorted(map(tuple, analytics.city_new_cases(cities).collect())) == [
        ("2022-06-04", "北京", "朝阳区", "2022-06-01", 17, 7), ("2022-06-05", "北京", "朝阳区", "2022-06-04", 15, -2)]


def test_demand_correlates_with_the_cases_it_follows(spark):
    noon = lambda day: dt.datetime(2022, 3, day, 4, tzinfo=dt.timezone.utc)
    # Demand for masks is twice the cases of the day before; beds are asked for once a day, always the same.
    moves = [("masks", -2 * n, noon(day)) for day, n in ((2, 1), (3, 5), (4, 2))] + [("beds", -1, noon(day)) for day in (2, 3, 4)]
    moves = spark.createDataFrame(moves + [("tents", 0, noon(2))], "name string, needs long, timestamp timestamp")
    trend = spark.createDataFrame([("20220301", 1), ("20220302", 5), ("20220303", 2), ("x", 7)], "dateId string, confirmedIncr long")
    found = {(r.name, r.lag_days): (r.days, r.correlation) for r in analytics.demand_follows_cases(moves, trend, "Asia/Shanghai").collect()}
    assert len(found) == 3 * 15
    assert found["masks", 1] == (3, pytest.approx(1.0))
    assert found["masks", 0] == (2, pytest.approx(-1.0))
    assert found["beds", 1] == (3, None) and found["tents", 1] == (3, None)
    assert found["masks", 3] == (1, None) and found["masks", 14] == (0, None)
