"""Physical plans: work stays in the JVM, and filters on stored tables reach the scan."""

from __future__ import annotations

import inspect
import re
import tempfile

from pyspark.sql import functions as F

from caseflow.operators import analytics
from caseflow.plans import jobs
from caseflow.streaming import jobs as S
from caseflow.streaming.store import read_table
from tests.conftest import scale_dir
from tests.feeds import REGION_MESSAGES, feed

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_jobs_run_without_python_evaluation(spark):
    path = scale_dir("sf0.001")
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if name.startswith("_") or params != ["spark", "base"] or fn.__module__ != jobs.__name__:
            continue
        plan = _plan(fn(spark, path))
        found = [n for n in PYTHON_NODES if n in plan]
        if name == "growth_curve_fit":
            assert found == ["FlatMapGroupsInPandas"], found
        else:
            assert not found, (name, found)


def test_reports_of_a_date_read_its_files_only(spark):
    root = tempfile.mkdtemp(prefix="caseflow-store-")
    S.apply_batch(feed(spark, REGION_MESSAGES), S.case_views, root)
    for table in ("summary_info", "province_confirmed_count"):
        day = read_table(spark, root, table, "2022-06-02")
        assert len(read_table(spark, root, table).inputFiles()) > 1
        read = {r.f for r in day.select(F.input_file_name().alias("f")).collect()}
        scan = next(line for line in _plan(day).splitlines() if "PartitionFilters" in line)
        assert "part#" in scan.split("PartitionFilters: [")[1].split("]")[0] and "on 2022-06-02" in scan
        assert len(read) == 1 and "2022-06-02" in read.pop(), table
    assert [r.confirmedCount for r in read_table(spark, root, "summary_info", "2022-06-02").collect()] == [105]


def test_reports_read_their_feed_once(spark):
    path = scale_dir("sf0.001")
    for job in (jobs.crawl_coverage, jobs.summary_report, jobs.province_map_report, jobs.top_imports, jobs.import_share_report,
                jobs.city_province_gap, jobs.import_share_of_province):
        assert _plan(job(spark, path)).count("FileScan") == 1, job.__name__
    for job in (jobs.approx_item_heavy_hitters, jobs.late_crawl_arrivals, jobs.supply_demand_forecast):
        assert _plan(job(spark, path)).count("FileScan") == 0, job.__name__  # it was read once, for the stored rows


def test_coverage_counts_recrawls_and_the_newest_history(spark):
    emptied = re.sub(r'"statisticsData":".*"', '"statisticsData":"[]"', REGION_MESSAGES[-1])
    got = analytics.crawl_coverage(feed(spark, [*REGION_MESSAGES, emptied], copies={0, 5})).collect()
    # Date, provinces, province deliveries, cities, empty histories.
    assert sorted(map(tuple, got)) == [("2022-06-01", 2, 2, 3, 0), ("2022-06-02", 1, 3, 0, 1)]
