"""Analytics over the newest history days, records and snapshots.

Windows here are always partitioned by a province or a day, and run after
the newest-record aggregation, so a window partition holds one province's
days or one day's provinces, never a share of the raw feed. Day arithmetic
uses DATE values parsed from the ``yyyyMMdd`` day ids.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseflow.functions.columns import day_id, local_date, parse_day
from caseflow.operators import regions
from caseflow.operators.cases import IMPORTED_LABEL
from caseflow.operators.scalars import with_scalars
from caseflow.schemas import DELIVERY_KEY, HISTORY_MEASURES, TREND
from caseflow.session import lineage_cut


def _days(history: DataFrame) -> DataFrame:
    return history.withColumn("_day", parse_day(F.col("dateId"))).where(F.col("_day").isNotNull())


def history_gap_fill(history: DataFrame) -> DataFrame:
    """Every calendar day from a province's first to last reported day.

    A reported day keeps its values (``filled = false``). Each missing day
    repeats the levels of the nearest earlier reported day with increment 0
    (``filled = true``). Each reported day expands into itself plus the gap
    before the next reported day, so no calendar table or join is needed.
    """
    days = _days(history)
    nxt = F.lead("_day").over(Window.partitionBy("locationId").orderBy("_day"))
    spans = days.withColumn("_next", nxt)
    last = F.coalesce(F.date_sub(F.col("_next"), 1), F.col("_day"))
    exploded = spans.select(
        "locationId", "confirmedIncr", "confirmedCount", "curedCount", "deadCount",
        F.posexplode(F.sequence(F.col("_day"), last, F.expr("INTERVAL 1 DAY"))).alias("_i", "_d"),
    )
    filled = F.col("_i") > 0
    return exploded.select(
        "locationId",
        day_id(F.col("_d")).alias("dateId"),
        F.when(filled, F.lit(0).cast("bigint")).otherwise(F.col("confirmedIncr")).alias("confirmedIncr"),
        "confirmedCount", "curedCount", "deadCount",
        filled.alias("filled"),
    )


def _with_previous(history: DataFrame) -> DataFrame:
    w = Window.partitionBy("locationId").orderBy("_day")
    return _days(history).select(
        "*", F.lag("_day").over(w).alias("_prev_day"), F.lag("confirmedCount").over(w).alias("_prev_count")
    )


def history_consistency_check(history: DataFrame) -> DataFrame:
    """Days whose reported increment differs from the change in cumulative confirmed since the day before."""
    rows = _with_previous(history)
    expected = F.col("confirmedCount") - F.col("_prev_count")
    return rows.where(
        (F.datediff("_day", "_prev_day") == 1) & (F.col("confirmedIncr") != expected)
    ).select("locationId", "dateId", "confirmedIncr", expected.cast("bigint").alias("expected"))


def province_daily_series(history: DataFrame) -> DataFrame:
    """Each newest history day with the change in confirmed since the previous present day and the gap in days."""
    rows = _with_previous(history)
    return rows.select(
        "locationId", "dateId", "confirmedIncr", "confirmedCount", "curedCount", "deadCount",
        (F.col("confirmedCount") - F.col("_prev_count")).cast("bigint").alias("derived_incr"),
        F.datediff("_day", "_prev_day").cast("int").alias("gap_days"),
    )


def city_province_gap(records: DataFrame) -> DataFrame:
    """Province confirmed count against the sum of its newest cities on the same crawl date.

    Takes the rows of :func:`caseflow.operators.regions.latest_records`.
    """
    place = F.when(F.col("is_province"), F.col("locationId")).otherwise(F.col("pid"))
    of_province, of_city = (F.when(F.col("is_province") == kind, F.col("confirmedCount")) for kind in (True, False))
    both = records.select("datetime", place.alias("locationId"), of_province.alias("_province"), of_city.alias("_city"))
    sums = both.where(F.col("locationId").isNotNull()).groupBy("datetime", "locationId").agg(
        F.max("_province").alias("province_confirmed"), F.sum("_city").alias("city_confirmed"), F.count("_city").alias("cities"))
    gap = F.col("province_confirmed") - F.col("city_confirmed")
    return sums.where(F.col("province_confirmed").isNotNull() & (F.col("cities") > 0)).select(
        "datetime", "locationId", "province_confirmed", "city_confirmed", gap.alias("gap"), "cities")


def history_revisions(history_rows: DataFrame) -> DataFrame:
    """History days reported with more than one distinct set of values across crawls."""
    agg = history_rows.groupBy("locationId", "dateId").agg(
        F.count_distinct(F.struct(*TREND)).cast("bigint").alias("versions"),
        F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"),
    )
    return agg.where(F.col("versions") > 1)


def crawl_coverage(feed: DataFrame) -> DataFrame:
    """Per crawl date: distinct provinces, province deliveries, newest city rows and empty histories.

    The feed is read once. A history counts as empty if the province's newest delivery of the date has none.
    """
    records = regions.parse_region_messages(feed).where(F.col("reason").isNull())
    of_province = F.col("statisticsData").isNotNull()
    city = F.when(~of_province, F.struct("provinceShortName", "cityName"))
    deliveries = records.select(
        *DELIVERY_KEY, "datetime", of_province.alias("_province"), F.when(of_province, F.col("locationId")).alias("locationId"),
        city.alias("_city"), (F.col("statisticsData") == "[]").cast("int").alias("_empty"),
    ).dropDuplicates([*DELIVERY_KEY, "_province"])
    places = deliveries.groupBy("datetime", "_province", "locationId", "_city").agg(
        F.count(F.lit(1)).alias("_deliveries"), F.max(F.struct("offset", "partition", "_empty"))["_empty"].alias("_empty"))
    figures = {
        "provinces": F.count("locationId"),
        "province_deliveries": F.sum(F.when(F.col("_province"), F.col("_deliveries"))),
        "cities": F.count_if(~F.col("_province")),
        "empty_histories": F.sum("_empty"),
    }
    return places.groupBy("datetime").agg(
        *(F.coalesce(value, F.lit(0)).cast("bigint").alias(name) for name, value in figures.items()))


def late_crawl_arrivals(provinces: DataFrame, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Province deliveries that arrived after a delivery of a newer crawl of the same province.

    ``newer_datetime`` is the greatest crawl date among the province's
    deliveries with a smaller offset. It is a running maximum in offset
    order, computed in two levels so that a province with a large share of
    all deliveries is not sorted in one task: each province's offset range is
    cut into buckets of about ``rows_per_bucket`` deliveries, running maxima
    are taken inside every bucket in parallel, and the maxima of earlier
    buckets (a few rows per province) are carried in by a join. The rows are
    stored once, as they are read three times.
    """
    rows = lineage_cut(provinces.select("locationId", "partition", "offset", "datetime"))
    stats = rows.groupBy("locationId").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    width = F.greatest(F.lit(1), F.ceil((F.col("_hi") - F.col("_lo") + 1) / F.ceil(F.col("_n") / F.lit(rows_per_bucket))))
    bucketed = rows.join(stats, "locationId").withColumn(
        "_bucket", F.floor((F.col("offset") - F.col("_lo")) / width)).drop("_lo", "_hi", "_n")
    # By value: deliveries with equal offsets on two partitions are not before each other.
    earlier = (Window.partitionBy("locationId", "_bucket").orderBy("offset")
               .rangeBetween(Window.unboundedPreceding, -1))
    local = bucketed.withColumn("_local", F.max("datetime").over(earlier))
    per_bucket = bucketed.groupBy("locationId", "_bucket").agg(F.max("datetime").alias("_bucket_max"))
    before = Window.partitionBy("locationId").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("locationId", "_bucket", F.max("_bucket_max").over(before).alias("_carried"))
    joined = local.join(carried, ["locationId", "_bucket"])
    newer = F.greatest(F.col("_local"), F.col("_carried"))
    return joined.where(F.col("datetime") < newer).select(
        "locationId", "partition", "offset", "datetime", newer.alias("newer_datetime"))


def national_trend_7day(trend: DataFrame) -> DataFrame:
    """Seven-day trailing mean of national new confirmed cases over the days present.

    Each day contributes to itself and the six following days; summing per
    target day and keeping the days present gives the trailing window
    without a window over the whole series.
    """
    days = _days(trend)
    spread = days.select(
        F.explode(F.sequence(F.col("_day"), F.date_add(F.col("_day"), 6))).alias("_target"), "confirmedIncr"
    )
    windows = spread.groupBy("_target").agg(
        F.sum("confirmedIncr").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    joined = days.join(windows, days["_day"] == windows["_target"])
    return joined.select(
        "dateId", "confirmedIncr", (F.col("_sum") / F.col("_n")).cast("double").alias("avg7"),
        F.col("_n").cast("int").alias("days_in_window"),
    )


def province_incr_rank(history: DataFrame) -> DataFrame:
    """Provinces ranked by new confirmed cases within each day (ties share a rank)."""
    by_day = Window.partitionBy("dateId")
    ranked = by_day.orderBy(F.col("confirmedIncr").desc())
    return history.select(
        "dateId", "locationId", "confirmedIncr",
        F.rank().over(ranked).cast("int").alias("rank"),
        F.count(F.lit(1)).over(by_day).cast("bigint").alias("provinces"),
    )


def weekly_national_trend(trend: DataFrame) -> DataFrame:
    """National new confirmed per Monday-started week, with the level at the week's last day."""
    days = _days(trend).withColumn("week_start", F.date_format(F.date_trunc("week", F.col("_day")), "yyyy-MM-dd"))
    return days.groupBy("week_start").agg(
        F.sum("confirmedIncr").cast("bigint").alias("new_confirmed"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max_by("confirmedCount", "_day").cast("bigint").alias("end_confirmed"),
    )


def doubling_time(history: DataFrame) -> DataFrame:
    """Per province: days from the last day with at most half the newest count to the newest day.

    One pass: window aggregates over each province's days (a calendar-bounded
    partition) give its newest day and count, and the latest earlier day at
    or below half of it.
    """
    days = _days(history)
    province = Window.partitionBy("locationId")
    newest = F.max(F.struct("_day", "dateId", "confirmedCount")).over(province)
    marked = days.select("locationId", "_day", "dateId", "confirmedCount", newest.alias("_last"))
    is_half = (F.col("_day") < F.col("_last._day")) & (F.col("confirmedCount") * 2 <= F.col("_last.confirmedCount"))
    per_province = marked.groupBy("locationId").agg(
        F.first("_last").alias("_last"),
        F.max(F.when(is_half, F.struct("_day", "dateId"))).alias("_half"),
    )
    return per_province.select(
        "locationId", F.col("_last.dateId").alias("last_day"),
        F.col("_last.confirmedCount").cast("bigint").alias("confirmedCount"),
        F.col("_half.dateId").alias("half_day"),
        F.datediff(F.col("_last._day"), F.col("_half._day")).cast("int").alias("doubling_days"),
    )


def import_share_of_province(records: DataFrame, label: str = IMPORTED_LABEL) -> DataFrame:
    """Share of a province's confirmed cases that its imported pseudo-city reports, per crawl date.

    Takes the rows of :func:`caseflow.operators.regions.latest_records`.
    """
    kept = records.where(F.col("is_province") | (F.col("cityName") == label))
    place = F.when(F.col("is_province"), F.col("locationId")).otherwise(F.col("pid"))
    name = F.when(~F.col("is_province"), F.col("provinceShortName"))  # provinces with one id are counted apart
    sums = kept.groupBy("datetime", place.alias("pid"), "is_province", name.alias("_name")).agg(F.sum("confirmedCount").alias("imported"))
    total = F.max(F.when(F.col("is_province"), F.col("imported"))).over(Window.partitionBy("datetime", "pid"))
    found = sums.withColumn("total", total).where(~F.col("is_province") & F.col("pid").isNotNull() & F.col("total").isNotNull())
    share = F.try_divide(F.col("imported").cast("double") * F.lit(100.0), F.col("total").cast("double"))
    return found.select("datetime", "pid", "imported", "total", share.alias("share"))


def approx_distinct_cities(cities: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct city names per province (HyperLogLog++; byte-wise name comparison)."""
    return cities.groupBy("provinceShortName").agg(
        F.approx_count_distinct("cityName", rsd).cast("bigint").alias("cities")
    )


def approx_incr_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per province: day count and approximate 50th, 90th and 99th percentiles of new confirmed."""
    q = F.percentile_approx("confirmedIncr", [0.5, 0.9, 0.99], accuracy)
    agg = history.groupBy("locationId").agg(F.count(F.lit(1)).cast("bigint").alias("days"), q.alias("_q"))
    return agg.select(
        "locationId", "days",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def surge_alerts(history: DataFrame, baseline_days: int = 7, deviations: int = 3) -> DataFrame:
    """Days with far more new cases than a province's baseline: the days just before, none of them missing.

    A day is an alert if it exceeds the baseline's mean by more than ``deviations`` sample standard deviations.
    The comparison is made on squared whole numbers, so rounding decides nothing; counts may have 15 digits.
    """
    n = baseline_days
    days = _days(history).select("locationId", "dateId", "provinceShortName", "confirmedIncr",
                                 F.unix_date("_day").alias("_n"), F.col("confirmedIncr").cast("decimal(16,0)").alias("_x"))
    before = Window.partitionBy("locationId").orderBy("_n").rangeBetween(-n, -1)
    days = days.select("*", F.count(F.lit(1)).over(before).alias("_days"), F.sum("_x").over(before).alias("_sum"),
                       F.sum(F.col("_x") * F.col("_x")).over(before).alias("_squares")).where(F.col("_days") == n)
    whole = lambda column: column.cast("decimal(38,0)")
    above = whole(F.col("_x") * n - F.col("_sum"))  # n times the excess over the mean
    spread = whole(F.col("_squares") * n) - whole(F.col("_sum") * F.col("_sum"))  # n (n - 1) times the variance
    alert = (above > 0) & (whole(above * above) * (n - 1) > spread * (deviations**2 * n))
    return days.where(alert).select(
        "locationId", "dateId", "provinceShortName", "confirmedIncr",
        (F.col("_sum").cast("double") / n).alias("baseline_mean"),
        F.sqrt(spread.cast("double") / (n * (n - 1))).alias("baseline_sd"),
    )


def reproduction_number(history: DataFrame, days: int = 7, generation: int = 4) -> DataFrame:
    """How many people one case infects, per province and day: new cases of ``days`` days over those ``generation`` days before.

    A day has a row if all days that the two sums cover have one. ``r`` is NULL unless the earlier sum is positive.
    """
    spans = _days(history).withColumn("_n", F.unix_date("_day"))
    order = Window.partitionBy("locationId").orderBy("_n")
    reach = days + generation - 1
    sums = spans.select(
        "locationId", "dateId", "provinceShortName", F.count(F.lit(1)).over(order.rangeBetween(-reach, -1)).alias("_before"),
        F.sum("confirmedIncr").over(order.rangeBetween(1 - days, 0)).alias("recent_cases"),
        F.sum("confirmedIncr").over(order.rangeBetween(-reach, -generation)).alias("earlier_cases"))
    r = F.when(F.col("earlier_cases") > 0, F.col("recent_cases").cast("double") / F.col("earlier_cases"))
    return sums.where(F.col("_before") == reach).drop("_before").withColumn("r", r)


def trend_as_published(feed: DataFrame, tz: str) -> DataFrame:
    """The national trend as it stood at the end of every local date ``as_of`` on which messages arrived.

    A crawl counts from its arrival on. Only changes are summed: when a province's day gets newer values, the
    difference to those known before goes into the trend of that date and of all later ones.
    """
    arrived = local_date(F.col("timestamp"), tz)
    dates = feed.select(arrived.alias("_date")).agg(F.sort_array(F.collect_set("_date")).alias("_dates"))  # a calendar's worth
    provinces = regions.parse_region_messages(feed).where(F.col("reason").isNull() & F.col("statisticsData").isNotNull())
    rows = regions.history_rows(provinces.withColumn("_arrived", arrived))
    newest = rows.groupBy("locationId", "dateId", "_arrived").agg(F.max(F.struct("datetime", "offset", "partition", *TREND)).alias("_new"))
    order = Window.partitionBy("locationId", "dateId").orderBy("_arrived")
    known, before = (F.max("_new").over(order.rowsBetween(Window.unboundedPreceding, end)) for end in (0, -1))
    changes = newest.select("dateId", "_arrived", known.alias("_known"), before.alias("_before")).groupBy("dateId", "_arrived").agg(
        *(F.sum(F.col("_known")[m] - F.coalesce(F.col("_before")[m], F.lit(0))).alias(m) for m in TREND))
    by_day = Window.partitionBy("dateId").orderBy("_arrived")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    trend = changes.select("dateId", "_arrived", F.lead("_arrived").over(by_day).alias("_until"), *(F.sum(m).over(so_far).alias(m) for m in TREND))
    holds = F.filter("_dates", lambda d: (d >= F.col("_arrived")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return with_scalars(trend, dates).select(F.explode(holds).alias("as_of"), "dateId", *TREND)


def history_differences(fetched: DataFrame, stored: DataFrame) -> DataFrame:
    """Province days that only one of two newest histories has, or whose values differ.

    ``problem`` is ``not_stored``, ``not_fetched`` or ``differs``; the crawl dates and confirmed cases of both sides follow.
    """
    keys = ["locationId", "dateId"]
    side = lambda df, name: df.select(*(F.col(k).alias(f"{name}_{k}") for k in keys), F.struct("datetime", *HISTORY_MEASURES).alias(name))
    both = side(fetched, "fetched").join(side(stored, "stored"), functools.reduce(
        Column.__and__, (F.col(f"fetched_{k}").eqNullSafe(F.col(f"stored_{k}")) for k in keys)), "full")
    problem = (F.when(F.col("stored").isNull(), "not_stored").when(F.col("fetched").isNull(), "not_fetched")
               .when(F.col("fetched").dropFields("datetime") != F.col("stored").dropFields("datetime"), "differs"))
    return both.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        *(F.coalesce(f"fetched_{k}", f"stored_{k}").alias(k) for k in keys), "problem",
        F.col("fetched.datetime").alias("fetched_datetime"), F.col("stored.datetime").alias("stored_datetime"),
        F.col("fetched.confirmedCount").alias("fetched_confirmed"), F.col("stored.confirmedCount").alias("stored_confirmed"))


def city_new_cases(cities: DataFrame) -> DataFrame:
    """New confirmed cases per city since its previous crawl date; corrections can make them negative."""
    crawls = Window.partitionBy("provinceShortName", "cityName").orderBy("datetime")
    dated = cities.where(F.col("datetime").isNotNull()).select(
        "datetime", "provinceShortName", "cityName", F.lag("datetime").over(crawls).alias("previous_datetime"),
        "confirmedCount", (F.col("confirmedCount") - F.lag("confirmedCount").over(crawls)).alias("new_cases"))
    return dated.where(F.col("previous_datetime").isNotNull())


def demand_follows_cases(movements: DataFrame, trend: DataFrame, tz: str, most_lag: int = 14) -> DataFrame:
    """Per item and lag, the correlation of its daily demand with national new cases ``lag_days`` earlier.

    ``movements`` has ``name``, ``needs`` and ``timestamp``. Days without demand count as 0, from the first to
    the last day with any movement. Only days with demand are joined; the others add nothing to the sums that
    the correlation is made of, apart from their number. NULL if either side is constant.
    """
    day = F.to_date(local_date(F.col("timestamp"), tz))
    # Both daily tables are small and read several times.
    daily = lineage_cut(movements.groupBy("name", day.alias("_day")).agg((-F.sum("needs")).cast("decimal(18,0)").alias("_d")))
    span = daily.agg(F.min("_day").alias("_from"), F.max("_day").alias("_to"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(most_lag))).alias("lag_days")
    cases = _days(trend).select("_day", F.col("confirmedIncr").cast("decimal(18,0)").alias("_c"), lags)
    cases = cases.withColumn("_day", F.date_add("_day", F.col("lag_days")))
    cases = with_scalars(cases, span).where(F.col("_day").between(F.col("_from"), F.col("_to"))).select("_day", "lag_days", "_c")
    per_lag = cases.groupBy("lag_days").agg(F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_sc"), F.sum(F.col("_c") * F.col("_c")).alias("_scc"))
    met = daily.where(F.col("_d") != 0).join(cases, "_day").groupBy("name", "lag_days").agg(
        F.sum("_d").alias("_sd"), F.sum(F.col("_d") * F.col("_d")).alias("_sdd"), F.sum(F.col("_d") * F.col("_c")).alias("_sdc"))
    rows = daily.select("name").distinct().select("name", lags).join(per_lag, "lag_days", "left").join(met, ["name", "lag_days"], "left")
    value = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("decimal(38,0)")
    whole = lambda column: column.cast("decimal(38,0)")
    n = value("_n")
    together = whole(n * value("_sdc")) - whole(value("_sd") * value("_sc"))
    demand = whole(n * value("_sdd")) - whole(value("_sd") * value("_sd"))
    national = whole(n * value("_scc")) - whole(value("_sc") * value("_sc"))
    correlation = together.cast("double") / (F.sqrt(demand.cast("double")) * F.sqrt(national.cast("double")))
    return rows.select("name", "lag_days", F.coalesce("_n", F.lit(0)).cast("bigint").alias("days"),
                       F.when((demand > 0) & (national > 0), correlation).alias("correlation"))
