"""Short-range forecasts and growth-curve fits per province and per relief item.

Forecasts fit a least-squares straight line to a whole daily series, with
weights that fade with age (built-in aggregates, no Python), and extend it
over the horizon. Missing calendar days count as 0, so a quiet spell pulls
the trend down instead of being skipped.

The logistic fit needs an iterative search, so it runs per province through
``applyInPandas`` with numpy; one group is one province's daily series,
bounded by the calendar, never by the feed's size.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import day_id, local_date, parse_day
from caseflow.session import lineage_cut

# Days forecast ahead, and the age in days at which an observation's weight has fallen to about a third.
FORECAST_HORIZON = 7
MEMORY_DAYS = 14

# New cases turn faster than demand for relief items: with a memory of one week, past forecasts were closer to the
# reported days than last week's values were; with two weeks they were not (see forecast_backtest).
INCR_MEMORY_DAYS = 7


def trend_forecast(daily: DataFrame, keys: list[str], measures: list[str], horizon: int = FORECAST_HORIZON,
                   memory: int = MEMORY_DAYS, floor: float | None = 0.0, ceiling: float | None = None,
                   until: datetime.date | None = None) -> DataFrame:
    """Per key, a weighted least-squares line over all days of each measure, extended ``horizon`` days.

    ``daily`` has ``keys``, a DATE column ``_day`` and the measures. The fit covers every calendar day from the
    key's first to its last, or to ``until``. A day's weight is (1 - 1/memory) to the power of its age, so old days fade but none
    is cut off. A missing day counts as 0: it adds to the sums of weights, which depend only on the number of
    days, and nothing to the others. Output: keys, ``dateId`` (yyyyMMdd), ``horizon`` (1..n) and one forecast
    column per measure, clipped to ``[floor, ceiling]`` when given. One day alone gives a level line.
    """
    fade, whole = 1 - 1 / memory, Window.partitionBy(*keys)
    dated = daily.withColumns({"_last": F.lit(until) if until else F.max("_day").over(whole), "_first": F.min("_day").over(whole)})
    dated = dated.withColumn("_age", F.datediff("_last", "_day").cast("double"))
    weight = F.pow(F.lit(fade), F.col("_age"))
    value = {m: F.coalesce(F.col(m), F.lit(0)).cast("double") for m in measures}
    sums = dated.groupBy(*keys, "_first", "_last").agg(
        *[F.sum(weight * value[m]).alias(f"_sum_{m}") for m in measures],
        *[F.sum(weight * F.col("_age") * value[m]).alias(f"_moment_{m}") for m in measures])
    ages = F.sequence(F.lit(0), F.datediff("_last", "_first"))
    total = lambda power: F.aggregate(ages, F.lit(0.0), lambda t, age: t + F.pow(F.lit(fade), age) * F.pow(age.cast("double"), F.lit(float(power))))
    sums = sums.withColumns({f"_w{power}": total(power) for power in range(3)})
    width = F.nullif(F.col("_w0") * F.col("_w2") - F.col("_w1") * F.col("_w1"), F.lit(0.0))
    slope = {m: F.coalesce((F.col("_w0") * F.col(f"_moment_{m}") - F.col("_w1") * F.col(f"_sum_{m}")) / width, F.lit(0.0)) for m in measures}
    fits = sums.withColumns({f"_fall_{m}": slope[m] for m in measures})
    ahead = fits.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    cols = []
    for m in measures:
        value = (F.col(f"_sum_{m}") - F.col(f"_fall_{m}") * F.col("_w1")) / F.col("_w0") - F.col(f"_fall_{m}") * F.col("horizon")
        if floor is not None:
            value = F.greatest(value, F.lit(floor))
        if ceiling is not None:
            value = F.least(value, F.lit(ceiling))
        cols.append(value.alias(m))
    return ahead.select(
        *keys, day_id(F.date_add(F.col("_last"), F.col("horizon"))).alias("dateId"),
        F.col("horizon").cast("int").alias("horizon"), *cols,
    )


def province_incr_forecast(filled_history: DataFrame, horizon: int = FORECAST_HORIZON,
                           memory: int = INCR_MEMORY_DAYS) -> DataFrame:
    """Daily new confirmed cases forecast per province (never below 0).

    Takes the gap-filled daily history (one row per province and calendar day).
    """
    daily = filled_history.select("locationId", parse_day(F.col("dateId")).alias("_day"), "confirmedIncr")
    out = trend_forecast(daily, ["locationId"], ["confirmedIncr"], horizon, memory, floor=0.0)
    return out.withColumnRenamed("confirmedIncr", "forecast_incr")


def forecast_backtest(history: DataFrame, memory: int = INCR_MEMORY_DAYS, past_days: int = 28) -> DataFrame:
    """What :func:`province_incr_forecast` would have said on past Sundays, beside what was then reported.

    Every Sunday with reports on the ``past_days`` days up to it and on the seven days after it is an origin.
    Each forecast is fitted anew on the days up to its origin. ``naive`` repeats the value of the same weekday in
    the week before. ``history`` has one row per province and day; ids that are no calendar date are left out.
    """
    week = 7
    day = parse_day(F.col("dateId"))
    days = lineage_cut(history.where(day_id(day) == F.col("dateId")).select("locationId", day.alias("_day"), "confirmedIncr"))
    near = Window.partitionBy("locationId").orderBy(F.unix_date("_day"))
    origins = days.select(
        "locationId", F.col("_day").alias("_origin"), F.count(F.lit(1)).over(near.rangeBetween(1 - past_days, week)).alias("_reported"),
        F.collect_list("confirmedIncr").over(near.rangeBetween(1 - week, week)).alias("_weeks"),
    ).where((F.dayofweek("_origin") == 1) & (F.col("_reported") == past_days + week))
    known = days.join(origins.select("locationId", "_origin"), "locationId").where(F.col("_day") <= F.col("_origin"))
    ahead = trend_forecast(known, ["locationId", "_origin"], ["confirmedIncr"], week, memory)
    return ahead.join(origins, ["locationId", "_origin"]).select(
        "locationId", day_id(F.col("_origin")).alias("origin"), "dateId", F.col("confirmedIncr").alias("forecast"),
        F.get("_weeks", F.col("horizon") - 1).alias("naive"), F.get("_weeks", F.col("horizon") + week - 1).alias("actual"))


def supply_demand_forecast(signed_with_time: DataFrame, tz: str = "Asia/Shanghai", horizon: int = FORECAST_HORIZON,
                           memory: int = MEMORY_DAYS) -> DataFrame:
    """Daily consumption and demand forecast per item, as the ledger books them (0 or negative).

    Days are local calendar days of the arrival time in ``tz``. All items are forecast from the day after the last
    movement of any of them, and an item's quiet days before it count as 0.
    """
    daily = lineage_cut(signed_with_time.groupBy("name", F.to_date(local_date(F.col("timestamp"), tz)).alias("_day")).agg(
        F.sum("consume").alias("consume"), F.sum("needs").alias("needs")))
    last = daily.agg(F.max("_day")).first()[0]
    out = trend_forecast(daily, ["name"], ["consume", "needs"], horizon, memory, floor=None, ceiling=0.0, until=last)
    day = F.date_format(parse_day(F.col("dateId")), "yyyy-MM-dd")
    return out.select("name", day.alias("day"), "horizon", "consume", "needs")


GROWTH_SCHEMA = (
    "locationId int, days bigint, final_size double, growth_rate double, peak_day string, rmse double, "
    "plateau_found boolean"
)


def logistic_fitter(starts: int = 400, refine_steps: int = 200):
    """The per-province fitting function for ``applyInPandas``.

    It is built as a closure, so Spark ships it to the Python workers by
    value together with its helper; the workers need numpy and pandas, not
    this package.

    The curve is C(t) = 1 / (u + exp(a - r t)), where u is one over the final
    size. Growth without a plateau is then simply u = 0, and no final size is
    too large to be found.
    """

    def squared_error(t, c, p):
        with np.errstate(over="ignore"):
            return float(np.sum((1.0 / (p[0] + np.exp(p[1] - p[2] * t)) - c) ** 2))

    def refine(t, c, p):
        """Levenberg-Marquardt steps on the squared error of (u, a, r); u stays at or above 0."""
        sse, damping = squared_error(t, c, p), 1e-3
        for _ in range(refine_steps):
            fall = np.exp(p[1] - p[2] * t)
            curve = 1.0 / (p[0] + fall)
            slopes = np.column_stack([-np.ones_like(t), -fall, t * fall]) * curve[:, None] ** 2
            if p[0] == 0 and slopes[:, 0] @ (c - curve) <= 0:
                slopes[:, 0] = 0.0  # a smaller u would fit better, but there is none
            square = slopes.T @ slopes
            step = np.linalg.solve(square + np.diag(damping * np.diag(square) + 1e-12), slopes.T @ (c - curve))
            trial = p + step
            trial[0] = max(trial[0], 0.0)
            trial_sse = squared_error(t, c, trial) if trial[2] > 0 else np.inf
            if trial_sse < sse:
                p, sse, damping = trial, trial_sse, damping / 3.0
            else:
                damping *= 5.0
            if damping > 1e8:
                break
        return sse, p

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        """Least-squares curve for one province.

        With u given, log(1 / C - u) is linear in t, which gives a and r
        directly. The u with the smallest squared error on C, among values
        from 0 to just below one over the largest count, starts the search.
        """
        pdf = pdf.dropna(subset=["_day", "confirmedCount"]).sort_values("_day")
        found = {"locationId": [None], "days": [len(pdf)], "final_size": [None], "growth_rate": [None],
                 "peak_day": [None], "rmse": [None], "plateau_found": [False]}
        if not len(pdf):
            return pd.DataFrame(found)
        found["locationId"] = [int(pdf["locationId"].iloc[0])]
        counts = pdf["confirmedCount"].to_numpy(dtype=float)
        top = counts.max()
        if len(pdf) < 3 or top <= 0:
            return pd.DataFrame(found)
        first = pd.Timestamp(pdf["_day"].iloc[0]).date()
        t = np.array([(pd.Timestamp(d).date() - first).days for d in pdf["_day"]], dtype=float)
        c, some = counts / top, counts > 0
        best = None
        for u in 1.0 - np.geomspace(0.0005, 1.0, starts) if np.ptp(counts[some]) else ():
            slope, a = np.polyfit(t[some], np.log(1.0 / c[some] - u), 1)
            p = np.array([u, a, -slope])
            if p[2] > 0 and (best is None or squared_error(t, c, p) < best[0]):
                best = squared_error(t, c, p), p
        if best is None:
            return pd.DataFrame(found)
        sse, (u, a, r) = refine(t, c, best[1])
        found |= {"growth_rate": [r], "rmse": [top * float(np.sqrt(sse / len(pdf)))], "plateau_found": [bool(u > 0)]}
        if u > 0:
            found["final_size"] = [top / u]
            try:
                peak = first + datetime.timedelta(days=round((a - np.log(u)) / r))
                found["peak_day"] = [peak.isoformat().replace("-", "")]
            except OverflowError:  # no calendar date
                pass
        return pd.DataFrame(found)

    return fit


def growth_curve_fit(history: DataFrame) -> DataFrame:
    """Per province: logistic final size, growth rate per day, inflection (peak) day and fit RMSE.

    ``plateau_found`` is false, and final size and peak day are NULL, when
    exponential growth without an end fits best. A series that does not grow,
    or has fewer than three days, has no fit. The peak day is also NULL when
    it lies outside the years 1 to 9999.
    """
    series = history.select("locationId", parse_day(F.col("dateId")).alias("_day"), "confirmedCount")
    return series.groupBy("locationId").applyInPandas(logistic_fitter(), GROWTH_SCHEMA)
