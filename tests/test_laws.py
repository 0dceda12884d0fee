"""Laws of the operators, on generated rows and on the scale tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caseflow.operators import regions, supplies
from caseflow.operators.analytics import late_crawl_arrivals
from caseflow.operators.latest import latest_per_key
from caseflow.operators.ranking import global_rank
from caseflow.streaming.jobs import merge_sessions
from tests.conftest import scale_dir

ROWS = st.lists(
    st.tuples(st.integers(0, 3), st.integers(0, 5), st.sampled_from(["a", "b", None]), st.integers(-5, 5)),
    min_size=0, max_size=40,
)


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, o int, s string, v int")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["o"]).collect()))
    want = {}
    for r in rows:
        # greatest order, then the greatest remaining columns (NULL smallest)
        key = (r[1], (r[2] is not None, r[2] or ""), r[3])
        if r[0] not in want or key > want[r[0]][0]:
            want[r[0]] = (key, r)
    assert got == sorted(v[1] for v in want.values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(-3, 6), min_size=1, max_size=50))
def test_global_rank_matches_brute_force(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v bigint")
    got = {r.id: r["rank"] for r in global_rank(df, "v").collect()}
    assert got == {i: 1 + sum(1 for w in values if w > v) for i, v in enumerate(values)}


def test_record_and_reject_splits(spark):
    for folder in ["sf0.01", "odd"]:
        path = scale_dir(folder)
        region = spark.read.parquet(f"{path}/region_feed.parquet")
        deliveries = region.select("topic", "partition", "offset").distinct().count()
        decoded = regions.decode_regions(region).count()
        assert decoded + regions.region_rejects(region).count() == deliveries
        assert regions.province_records(region).count() + regions.city_records(region).count() == decoded
        supply = spark.read.parquet(f"{path}/supply_feed.parquet")
        deliveries = supply.select("topic", "partition", "offset").distinct().count()
        booked = supplies.decode_supplies(supply).count()
        assert booked + supplies.supply_rejects(supply).count() == deliveries


def test_storage_is_the_sum_of_the_other_columns(spark):
    path = scale_dir("sf0.01")
    signed = supplies.signed_movements(supplies.decode_supplies(spark.read.parquet(f"{path}/supply_feed.parquet")))
    broken = signed.where(F.col("storage") != F.col("buy") + F.col("assign") + F.col("donate") + F.col("consume")
                          + F.col("needs"))
    assert broken.count() == 0
    assert signed.where((F.col("consume") > 0) | (F.col("needs") > 0)).count() == 0


ARRIVALS = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 6 * 3600)), min_size=1, max_size=40)


@settings(max_examples=10, deadline=None)
@given(ARRIVALS)
def test_session_merge_matches_a_sweep(spark, arrivals):
    t0 = dt.datetime(2022, 6, 1, tzinfo=dt.timezone.utc)
    rows = [(k, t0 + dt.timedelta(seconds=s), t0 + dt.timedelta(seconds=s), 1) for k, s in arrivals]
    df = spark.createDataFrame(rows, "key int, session_start timestamp, session_end timestamp, messages bigint")
    got = sorted((r.key, r.session_start, r.session_end, r.messages)
                 for r in merge_sessions(df, 600, bucket_seconds=1800).collect())
    want = []
    for key in sorted({k for k, _ in arrivals}):
        times = sorted(s for k, s in arrivals if k == key)
        start = prev = times[0]
        n = 1
        for s in times[1:]:
            if s - prev > 600:
                want.append((key, start, prev, n))
                start, n = s, 0
            prev = s
            n += 1
        want.append((key, start, prev, n))
    want = sorted((k, t0 + dt.timedelta(seconds=a), t0 + dt.timedelta(seconds=b), n) for k, a, b, n in want)
    got = [(k, a.replace(tzinfo=dt.timezone.utc) if a.tzinfo is None else a,
            b.replace(tzinfo=dt.timezone.utc) if b.tzinfo is None else b, n) for k, a, b, n in got]
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 1), st.sampled_from(["2022-06-01", "2022-06-02", "2022-06-03"])),
                min_size=1, max_size=40))
def test_late_arrivals_with_small_buckets_match_brute_force(spark, deliveries):
    rows = [(loc, i % 2, i // 2 * 7, d) for i, (loc, d) in enumerate(deliveries)]  # equal offsets on two partitions
    df = spark.createDataFrame(rows, "locationId int, partition int, offset bigint, datetime string")
    got = sorted(map(tuple, late_crawl_arrivals(df, rows_per_bucket=3).collect()))
    want = []
    for loc, part, off, d in rows:
        earlier = [e for l2, _, o2, e in rows if l2 == loc and o2 < off]
        if earlier and d < max(earlier):
            want.append((loc, part, off, d, max(earlier)))
    assert got == sorted(want)
