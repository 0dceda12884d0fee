"""Each job against its check SQL in DuckDB, on the shared scale tables and the odd-rows copy."""

from __future__ import annotations

import pytest

from caseflow.operators import regions_sql as R
from caseflow.operators import analytics_sql as A
from caseflow.operators import ingest_sql as I
from caseflow.operators import supplies_sql as S
from caseflow.plans import jobs
from tests.compare import assert_same
from tests.conftest import duck_for, scale_dir

CASES = {
    "decode_regions": (jobs.decode_regions, R.DECODE_REGIONS_SQL),
    "region_rejects": (jobs.region_rejects, R.REGION_REJECTS_SQL),
    "province_records": (jobs.province_records, R.PROVINCE_RECORDS_SQL),
    "city_records": (jobs.city_records, R.CITY_RECORDS_SQL),
    "explode_history": (jobs.explode_history, R.EXPLODE_HISTORY_SQL),
    "latest_province_rows": (jobs.latest_province_rows, R.LATEST_PROVINCE_ROWS_SQL),
    "latest_city_rows": (jobs.latest_city_rows, R.LATEST_CITY_ROWS_SQL),
    "latest_history_days": (jobs.latest_history_days, R.LATEST_HISTORY_DAYS_SQL),
    "national_summary": (jobs.national_summary, R.NATIONAL_SUMMARY_SQL),
    "national_summary_additive": (jobs.national_summary_additive, R.NATIONAL_SUMMARY_ADDITIVE_SQL),
    "national_trend": (jobs.national_trend, R.NATIONAL_TREND_SQL),
    "national_trend_additive": (jobs.national_trend_additive, R.NATIONAL_TREND_ADDITIVE_SQL),
    "imported_cases": (jobs.imported_cases, R.IMPORTED_CASES_SQL),
    "imported_cases_additive": (jobs.imported_cases_additive, R.IMPORTED_CASES_ADDITIVE_SQL),
    "rank_imports": (jobs.rank_imports, R.RANK_IMPORTS_SQL),
    "province_snapshot": (jobs.province_snapshot, R.PROVINCE_SNAPSHOT_SQL),
    "beijing_city_snapshot": (jobs.beijing_city_snapshot, R.BEIJING_CITY_SNAPSHOT_SQL),
    "top_imports": (jobs.top_imports, R.TOP_IMPORTS_SQL),
    "import_share_report": (jobs.import_share_report, R.IMPORT_SHARE_REPORT_SQL),
    "summary_report": (jobs.summary_report, R.SUMMARY_REPORT_SQL),
    "province_map_report": (jobs.province_map_report, R.PROVINCE_MAP_REPORT_SQL),
    "top_provinces": (jobs.top_provinces, R.TOP_PROVINCES_SQL),
    "region_feed_progress": (jobs.region_feed_progress, R.REGION_FEED_PROGRESS_SQL),
    "decode_supplies": (jobs.decode_supplies, S.DECODE_SUPPLIES_SQL),
    "supply_rejects": (jobs.supply_rejects, S.SUPPLY_REJECTS_SQL),
    "signed_movements": (jobs.signed_movements, S.SIGNED_MOVEMENTS_SQL),
    "supply_ledger": (jobs.supply_ledger, S.SUPPLY_LEDGER_SQL),
    "stock_alerts": (jobs.stock_alerts, S.STOCK_ALERTS_SQL),
    "supply_daily_ledger": (jobs.supply_daily_ledger, S.SUPPLY_DAILY_LEDGER_SQL),
    "approx_item_heavy_hitters": (jobs.approx_item_heavy_hitters, S.APPROX_ITEM_HEAVY_HITTERS_SQL),
    "supply_feed_progress": (jobs.supply_feed_progress, S.SUPPLY_FEED_PROGRESS_SQL),
    "trend_report": (jobs.trend_report, R.TREND_REPORT_SQL),
    "supply_report": (jobs.supply_report, S.SUPPLY_REPORT_SQL),
    "extract_area_json": (jobs.extract_area_json, I.EXTRACT_AREA_JSON_SQL),
    "page_rejects": (jobs.page_rejects, I.PAGE_REJECTS_SQL),
    "parse_provinces": (jobs.parse_provinces, I.PARSE_PROVINCES_SQL),
    "flatten_cities": (jobs.flatten_cities, I.FLATTEN_CITIES_SQL),
    "attach_history": (jobs.attach_history, I.ATTACH_HISTORY_SQL),
    "history_fetch_failures": (jobs.history_fetch_failures, I.HISTORY_FETCH_FAILURES_SQL),
    "crawl_national_summary": (jobs.crawl_national_summary, I.CRAWL_NATIONAL_SUMMARY_SQL),
    "history_gap_fill": (jobs.history_gap_fill, A.HISTORY_GAP_FILL_SQL),
    "history_consistency_check": (jobs.history_consistency_check, A.HISTORY_CONSISTENCY_CHECK_SQL),
    "province_daily_series": (jobs.province_daily_series, A.PROVINCE_DAILY_SERIES_SQL),
    "city_province_gap": (jobs.city_province_gap, A.CITY_PROVINCE_GAP_SQL),
    "history_revisions": (jobs.history_revisions, A.HISTORY_REVISIONS_SQL),
    "crawl_coverage": (jobs.crawl_coverage, A.CRAWL_COVERAGE_SQL),
    "late_crawl_arrivals": (jobs.late_crawl_arrivals, A.LATE_CRAWL_ARRIVALS_SQL),
    "national_trend_7day": (jobs.national_trend_7day, A.NATIONAL_TREND_7DAY_SQL),
    "province_incr_rank": (jobs.province_incr_rank, A.PROVINCE_INCR_RANK_SQL),
    "weekly_national_trend": (jobs.weekly_national_trend, A.WEEKLY_NATIONAL_TREND_SQL),
    "doubling_time": (jobs.doubling_time, A.DOUBLING_TIME_SQL),
    "surge_alerts": (jobs.surge_alerts, A.SURGE_ALERTS_SQL),
    "city_new_cases": (jobs.city_new_cases, A.CITY_NEW_CASES_SQL),
    "demand_follows_cases": (jobs.demand_follows_cases, A.DEMAND_FOLLOWS_CASES_SQL),
    "import_share_of_province": (jobs.import_share_of_province, A.IMPORT_SHARE_OF_PROVINCE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_check_sql(spark, folder, name):
    path = scale_dir(folder)
    job, sql = CASES[name]
    assert_same(job(spark, path), duck_for(path), sql, name)
