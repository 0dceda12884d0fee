"""Batch jobs over the input tables in one folder.

Each job takes a SparkSession and the folder holding the input tables
(``region_feed``, ``supply_feed``, ``crawl_pages``, ``history_docs``) and
returns the result DataFrame without running it, so callers can write it,
show it or compose it further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caseflow.operators import analytics, cases, forecast, ingest, monitoring, regions, reports, supplies
from caseflow.operators.latest import latest_per_key
from caseflow.schemas import RECORD_COLUMNS
from caseflow.sources.tables import next_offset, read_input


def _region(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "region_feed")


def _supply(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "supply_feed")


def _signed_with_time(spark: SparkSession, base: str) -> DataFrame:
    """Signed movements with their arrival times, one per distinct delivery."""
    parsed = supplies.parse_supply_messages(_supply(spark, base))
    booked = parsed.where(parsed.reason.isNull()).dropDuplicates(["topic", "partition", "offset"])
    return supplies.signed_movements(booked.select("name", "kind", "count", "timestamp"))


# Region feed decoding ---------------------------------------------------------

def decode_regions(spark: SparkSession, base: str) -> DataFrame:
    """Typed province-or-city records of the region feed."""
    return regions.decode_regions(_region(spark, base))


def region_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Region deliveries that cannot become records, with reasons."""
    return regions.region_rejects(_region(spark, base))


def province_records(spark: SparkSession, base: str) -> DataFrame:
    """Decoded records that carry a daily history."""
    return regions.province_records(_region(spark, base))


def city_records(spark: SparkSession, base: str) -> DataFrame:
    """Decoded city and pseudo-city records."""
    return regions.city_records(_region(spark, base))


def explode_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per province delivery and history day."""
    return regions.explode_history(_region(spark, base))


def latest_province_rows(spark: SparkSession, base: str) -> DataFrame:
    """Newest province record per crawl date and province."""
    return regions.latest_province_rows(_region(spark, base))


def latest_city_rows(spark: SparkSession, base: str) -> DataFrame:
    """Newest city record per crawl date, province and city name."""
    return regions.latest_city_rows(_region(spark, base))


def latest_history_days(spark: SparkSession, base: str) -> DataFrame:
    """Newest history values per province and day."""
    return regions.latest_history_days(_region(spark, base))


# Case tables ------------------------------------------------------------------

def national_summary(spark: SparkSession, base: str) -> DataFrame:
    """National case levels per crawl date from each province's newest record (summary_info)."""
    return cases.national_summary(_region(spark, base), "latest")


def national_summary_additive(spark: SparkSession, base: str) -> DataFrame:
    """National case levels per crawl date summed over every province delivery."""
    return cases.national_summary(_region(spark, base), "additive")


def national_trend(spark: SparkSession, base: str) -> DataFrame:
    """National daily trend from the newest history values (nation_confirmedIncr)."""
    return cases.national_trend(_region(spark, base), "latest")


def national_trend_additive(spark: SparkSession, base: str) -> DataFrame:
    """National daily trend summed over every delivered history."""
    return cases.national_trend(_region(spark, base), "additive")


def imported_cases(spark: SparkSession, base: str) -> DataFrame:
    """Imported cases per crawl date and province from the newest pseudo-city rows (abroad_import)."""
    return cases.imported_cases(_region(spark, base), "latest")


def imported_cases_additive(spark: SparkSession, base: str) -> DataFrame:
    """Imported cases summed over every delivered pseudo-city row."""
    return cases.imported_cases(_region(spark, base), "additive")


def rank_imports(spark: SparkSession, base: str) -> DataFrame:
    """All imported-case rows ranked by confirmed count across dates."""
    return cases.rank_imports(cases.imported_cases(_region(spark, base), "latest"))


def province_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per-crawl province levels (province_confirmed_count)."""
    return cases.province_snapshot(_region(spark, base))


def beijing_city_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Per-crawl city levels of the default snapshot province (beijing_confirmed)."""
    return cases.city_snapshot(_region(spark, base))


# Reports ----------------------------------------------------------------------

def top_imports(spark: SparkSession, base: str) -> DataFrame:
    """Ten provinces with the most imported cases on the busiest crawl date."""
    return reports.top_imports(cases.imported_cases(_region(spark, base), "latest"))


def import_share_report(spark: SparkSession, base: str) -> DataFrame:
    """Top-ten importing provinces with their share of the top-ten total."""
    return reports.import_share_report(reports.top_imports(cases.imported_cases(_region(spark, base), "latest")))


def summary_report(spark: SparkSession, base: str) -> DataFrame:
    """The national summary row of the newest crawl date."""
    return reports.summary_report(cases.national_summary(_region(spark, base), "latest"))


def province_map_report(spark: SparkSession, base: str) -> DataFrame:
    """Each province's confirmed count on the newest crawl date."""
    return reports.province_map_report(cases.province_snapshot(_region(spark, base)))


def top_provinces(spark: SparkSession, base: str) -> DataFrame:
    """Ten provinces with the most confirmed cases per crawl date."""
    return reports.top_provinces(cases.province_snapshot(_region(spark, base)))


# Supply ledger ----------------------------------------------------------------

def decode_supplies(spark: SparkSession, base: str) -> DataFrame:
    """Typed supply movements."""
    return supplies.decode_supplies(_supply(spark, base))


def supply_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Supply deliveries that cannot be booked, with reasons."""
    return supplies.supply_rejects(_supply(spark, base))


def signed_movements(spark: SparkSession, base: str) -> DataFrame:
    """Movements spread into signed ledger columns."""
    return supplies.signed_movements(supplies.decode_supplies(_supply(spark, base)))


def supply_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Six signed totals per item (supply_ledger)."""
    return supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(_supply(spark, base))))


def stock_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Items with negative stock, largest shortfall first."""
    return supplies.stock_alerts(supply_ledger(spark, base))


def supply_daily_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Per item and local day: stock in, stock out and running stock."""
    return supplies.daily_ledger(_signed_with_time(spark, base))


def approx_item_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Items taking at least 5% of all movements, with their counts."""
    return supplies.item_heavy_hitters(supplies.decode_supplies(_supply(spark, base)))


# Monitoring -------------------------------------------------------------------

def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Deliveries captured more than once in either feed."""
    return monitoring.duplicate_deliveries(_region(spark, base), _supply(spark, base))


def partition_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition volume, deliveries, rejects and arrival span."""
    return monitoring.partition_volume(
        regions.parse_region_messages(_region(spark, base)),
        supplies.parse_supply_messages(_supply(spark, base)),
    )


def supply_feed_progress(spark: SparkSession, base: str) -> DataFrame:
    """Next offset to read per supply-feed partition (t_offset)."""
    return monitoring.feed_progress(_supply(spark, base))


def region_feed_progress(spark: SparkSession, base: str) -> DataFrame:
    """Next offset to read per region-feed partition."""
    return monitoring.feed_progress(_region(spark, base))


# Crawl ingest -----------------------------------------------------------------

def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "crawl_pages")


def _docs(spark: SparkSession, base: str) -> DataFrame:
    return read_input(spark, base, "history_docs")


def extract_area_json(spark: SparkSession, base: str) -> DataFrame:
    """Embedded area-array text of every fetched landing page."""
    return ingest.extract_area_json(_pages(spark, base))


def page_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Fetched pages without usable province data, with reasons."""
    return ingest.page_rejects(_pages(spark, base))


def parse_provinces(spark: SparkSession, base: str) -> DataFrame:
    """Province rows of every fetched page, stamped with the crawl date."""
    return ingest.parse_provinces(_pages(spark, base))


def flatten_cities(spark: SparkSession, base: str) -> DataFrame:
    """City rows of every fetched page."""
    return ingest.flatten_cities(_pages(spark, base))


def attach_history(spark: SparkSession, base: str) -> DataFrame:
    """Province rows with their fetched daily history attached."""
    return ingest.attach_history(_pages(spark, base), _docs(spark, base))


def history_fetch_failures(spark: SparkSession, base: str) -> DataFrame:
    """Provinces whose history document was missing or unusable."""
    return ingest.history_fetch_failures(_pages(spark, base), _docs(spark, base))


def encode_region_messages(spark: SparkSession, base: str) -> DataFrame:
    """Crawled records as keyed JSON messages."""
    return ingest.encode_region_messages(_pages(spark, base), _docs(spark, base))


def run_crawl(spark: SparkSession, base: str, feed: str, rejects: str, topic: str | None = None) -> None:
    """The crawl job: publish the region messages of all pages and append the page rejects to folder ``rejects``.

    Messages are appended to folder ``feed``, with offsets above those it holds. With ``topic``, ``feed`` names the
    Kafka brokers instead.
    """
    pages, docs = _pages(spark, base), _docs(spark, base)
    messages = ingest.route_messages(ingest.ordered_messages(pages, docs))
    if topic is None:
        ingest.write_feed(messages, feed, ["place"], first_offset=next_offset(spark, feed))
    else:
        ingest.send_messages(messages, feed, topic)
    ingest.page_rejects(pages).write.mode("append").parquet(rejects)


def trend_report(spark: SparkSession, base: str) -> DataFrame:
    """The national daily trend in day order with the dashboard's Chinese column names."""
    return reports.trend_report(cases.national_trend(_region(spark, base), "latest"), labels="zh")


def supply_report(spark: SparkSession, base: str) -> DataFrame:
    """The item ledger with the dashboard's Chinese column names."""
    return reports.supply_report(supply_ledger(spark, base), labels="zh")


def crawl_national_summary(spark: SparkSession, base: str) -> DataFrame:
    """National totals per crawl date straight from fetched pages."""
    return ingest.crawl_national_summary(_pages(spark, base))


# Analytics --------------------------------------------------------------------

def history_gap_fill(spark: SparkSession, base: str) -> DataFrame:
    """Gap-free daily series per province, missing days carrying the last levels."""
    return analytics.history_gap_fill(regions.latest_history_days(_region(spark, base)))


def history_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """History days whose increment disagrees with the change in the cumulative count."""
    return analytics.history_consistency_check(regions.latest_history_days(_region(spark, base)))


def province_daily_series(spark: SparkSession, base: str) -> DataFrame:
    """Newest history days with day-over-day changes derived from the levels."""
    return analytics.province_daily_series(regions.latest_history_days(_region(spark, base)))


def city_province_gap(spark: SparkSession, base: str) -> DataFrame:
    """Province counts reconciled with the sum of their newest city rows."""
    return analytics.city_province_gap(regions.latest_records(_region(spark, base)))


def history_revisions(spark: SparkSession, base: str) -> DataFrame:
    """History days revised by later crawls, with the number of versions."""
    return analytics.history_revisions(regions.delivered_history(_region(spark, base)))


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl date, provinces, deliveries, city rows and empty histories."""
    return analytics.crawl_coverage(_region(spark, base))


def late_crawl_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Province deliveries that arrived after a newer crawl of the same province."""
    return analytics.late_crawl_arrivals(regions.province_records(_region(spark, base), RECORD_COLUMNS))


def national_trend_7day(spark: SparkSession, base: str) -> DataFrame:
    """Seven-day trailing mean of national new confirmed cases."""
    return analytics.national_trend_7day(cases.national_trend(_region(spark, base), "latest"))


def province_incr_rank(spark: SparkSession, base: str) -> DataFrame:
    """Provinces ranked by new confirmed cases per day."""
    return analytics.province_incr_rank(regions.latest_history_days(_region(spark, base)))


def weekly_national_trend(spark: SparkSession, base: str) -> DataFrame:
    """National new confirmed cases per calendar week."""
    return analytics.weekly_national_trend(cases.national_trend(_region(spark, base), "latest"))


def doubling_time(spark: SparkSession, base: str) -> DataFrame:
    """Per province, days for cumulative confirmed cases to double up to the newest day."""
    return analytics.doubling_time(regions.latest_history_days(_region(spark, base)))


def import_share_of_province(spark: SparkSession, base: str) -> DataFrame:
    """Imported cases as a share of the province's confirmed cases, per crawl date."""
    return analytics.import_share_of_province(regions.latest_records(_region(spark, base)))


def surge_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a province reports far more new cases than in the week before."""
    return analytics.surge_alerts(regions.latest_history_days(_region(spark, base)))


def reproduction_number(spark: SparkSession, base: str) -> DataFrame:
    """How many people one case infects, per province and day."""
    return analytics.reproduction_number(regions.latest_history_days(_region(spark, base)))


def trend_as_published(spark: SparkSession, base: str) -> DataFrame:
    """The national trend as it stood at the end of each day, before later crawls revised it."""
    return analytics.trend_as_published(_region(spark, base), ingest.CRAWL_TIME_ZONE)


def allocate_relief_stock(spark: SparkSession, base: str) -> DataFrame:
    """Each relief item's stock shared among the provinces by their active cases at their newest crawl."""
    newest = latest_per_key(cases.province_snapshot(_region(spark, base)), ["locationId"], ["datetime"])
    provinces = newest.withColumnRenamed("currentConfirmedCount", "active_cases")
    return supplies.allocate_stock(supply_ledger(spark, base), provinces.select("locationId", "provinceShortName", "active_cases"))


def city_new_cases(spark: SparkSession, base: str) -> DataFrame:
    """New confirmed cases per city between its crawl dates."""
    return analytics.city_new_cases(regions.latest_city_rows(_region(spark, base)))


def demand_follows_cases(spark: SparkSession, base: str) -> DataFrame:
    """How closely each relief item's daily demand follows national new cases of up to two weeks earlier."""
    trend = cases.national_trend(_region(spark, base), "latest")
    return analytics.demand_follows_cases(_signed_with_time(spark, base), trend, supplies.LEDGER_TIME_ZONE)


def approx_distinct_cities(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct city names per province."""
    parsed = regions.parse_region_messages(_region(spark, base))
    cities = parsed.where(parsed.reason.isNull() & parsed.statisticsData.isNull())
    return analytics.approx_distinct_cities(cities)


def approx_incr_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate percentiles of daily new confirmed cases per province."""
    return analytics.approx_incr_quantiles(regions.latest_history_days(_region(spark, base)))



# Forecasts --------------------------------------------------------------------

def province_incr_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next seven days of new confirmed cases per province from a trailing linear trend."""
    filled = analytics.history_gap_fill(regions.latest_history_days(_region(spark, base)))
    return forecast.province_incr_forecast(filled)


def forecast_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Past forecasts of new cases per province beside a simple baseline and the reported values."""
    return forecast.forecast_backtest(regions.latest_history_days(_region(spark, base)))


def supply_demand_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next seven days of consumption and demand per relief item from a trailing linear trend."""
    return forecast.supply_demand_forecast(_signed_with_time(spark, base))


def growth_curve_fit(spark: SparkSession, base: str) -> DataFrame:
    """Logistic growth curve per province: final size, growth rate and peak day."""
    return forecast.growth_curve_fit(regions.latest_history_days(_region(spark, base)))
