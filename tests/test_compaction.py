"""Compaction of the region feed: worked rows, and laws over whole tables."""

from __future__ import annotations

import json

import pytest

from caseflow.operators.compaction import compact_region_feed
from caseflow.operators.regions import latest_history_days
from caseflow.plans import stored
from caseflow.sources.tables import read_input
from tests.conftest import scale_dir
from tests.feeds import REGION_MESSAGES, feed


def _by_offset(df):
    return {r["offset"]: (json.loads(r["value"]), r["history_days"]) for r in df.collect()}


def test_only_days_that_no_later_crawl_replaced_stay(spark):
    found = _by_offset(compact_region_feed(feed(spark, REGION_MESSAGES, copies=(4, 6))))
    assert set(found) == {0, 1, 2, 3, 4, 6}  # 5 was replaced by 6 on the same day
    assert found[0] == (json.loads(REGION_MESSAGES[0]), 0)
    assert found[2] == (json.loads(REGION_MESSAGES[2]) | {"statisticsData": "[]"}, 0)
    assert found[6][1] == 2 and found[6][0] == json.loads(REGION_MESSAGES[6])


def test_unknown_members_and_odd_histories_survive(spark):
    # Made-up messages: members that no decoder reads, a history that is no array, one day reported twice.
    day = {"dateId": 20220531, "confirmedIncr": "5", "note": {"rate": 1.50, "tags": [None, "a\"b"]}}
    first = {"datetime": "2022-06-01", "locationId": 1, "extra": None, "ratio": 0.25, "on": True, "名": "é\n",
             "statisticsData": json.dumps([day, day, {"dateId": 20220601}])}
    second = {"datetime": "2022-06-01", "locationId": 2, "statisticsData": "none"}
    values = [json.dumps(first), json.dumps(second), None, "{", '{"datetime":"2022-06-01"}']
    found = _by_offset(compact_region_feed(feed(spark, values)))
    assert set(found) == {0, 1}
    assert json.loads(found[0][0].pop("statisticsData")) == [day, {"dateId": 20220601}] and found[0][1] == 2
    assert found[0][0] == {k: v for k, v in first.items() if k != "statisticsData"}
    assert found[1] == (second | {"statisticsData": "[]"}, 0)
    assert compact_region_feed(feed(spark, [])).count() == 0


def test_the_stored_feed_keeps_all_case_tables_and_compacts_to_itself(spark):
    base = scale_dir("sf0.01")
    once = stored.compact_region_feed(spark, base)
    rows = {tuple(r) for r in once.collect()}
    assert {tuple(r) for r in compact_region_feed(once).select(*once.columns).collect()} == rows
    days = latest_history_days(read_input(spark, base, "region_feed")).count()
    assert sum(r[once.columns.index("history_days")] for r in rows) == days


def test_a_feed_that_lost_rows_is_refused(spark, monkeypatch):
    monkeypatch.setattr(stored.compaction, "compact_region_feed", lambda rows: rows.where("partition != 0"))
    with pytest.raises(ValueError, match="national_summary"):
        stored.compact_region_feed(spark, scale_dir("sf0.001"))
