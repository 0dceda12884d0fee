"""Streaming jobs on small feeds: restarts, replays, redeliveries, crashes and late crawls."""

from __future__ import annotations

import json
import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from caseflow.operators import cases, supplies
from caseflow.plans import stored
from caseflow.schemas import DELIVERY_KEY, LEDGER_COLUMNS, TREND
from caseflow.sources.tables import read_feed_stream, start_at
from caseflow.streaming import jobs as S
from caseflow.streaming.merge import upsert_newest
from caseflow.streaming.positions import kafka_starting_offsets
from caseflow.streaming.store import Store, read_table, upsert_table
from tests.compare import spark_rows
from tests.feeds import REGION_MESSAGES, SUPPLY_MESSAGES, feed


def new_root() -> str:
    return tempfile.mkdtemp(prefix="caseflow-store-")


def stream(spark, root, job, *files, name="job"):
    """Land feeds as files one after the other; after each of them, a new query goes on where the last one stopped."""
    for rows in files:
        number = len(os.listdir(f"{root}/_landing")) if os.path.exists(f"{root}/_landing") else 0
        rows.coalesce(1).write.parquet(f"{root}/_landing/{number:03d}")
        S.run_to_end(read_feed_stream(spark, f"{root}/_landing", options={"recursiveFileLookup": "true"}), job, root, name)


def ledger(spark, root):
    return {r.name: tuple(r[c] for c in LEDGER_COLUMNS) for r in read_table(spark, root, "supply_ledger").collect()}


def files(root, table) -> set[str]:
    return {os.path.join(folder, f) for folder, _, names in os.walk(f"{root}/{table}") for f in names if f.endswith(".parquet")}


def test_ledger_counts_late_and_repeated_deliveries_once(spark):
    root = new_root()
    moves = feed(spark, SUPPLY_MESSAGES, topic="supply_moves", copies={1})
    early, late = moves.where("offset < 4"), moves.where("offset >= 4")
    stream(spark, root, S.supply_ledger, late)
    assert ledger(spark, root) == {"N95口罩/个": (0, 0, 0, -40, -200, -240)}
    stream(spark, root, S.supply_ledger, early, late, moves)
    assert ledger(spark, root) == {"N95口罩/个": (100, 50, 25, -40, -200, -65), "帐篷/顶": (360, 0, 0, 0, 0, 360)}
    assert [(r.offset, r.reason) for r in read_table(spark, root, "supply_rejects").collect()] == [(6, "unknown_kind")]
    progress = read_table(spark, root, "t_offset")
    assert [tuple(r) for r in progress.collect()] == [("supply_moves", 0, "SparkKafka", 7)]
    assert json.loads(kafka_starting_offsets(progress, "supply_moves")) == {"supply_moves": {"0": 7}}


@pytest.mark.parametrize("crash", ["before a table changes", "after one table changed", "after all tables changed"])
def test_a_batch_that_runs_again_after_a_crash_counts_once(spark, monkeypatch, crash):
    root = new_root()
    S.apply_batch(feed(spark, REGION_MESSAGES[:3]), S.case_views, root)
    rows = S.case_views.rows(feed(spark, REGION_MESSAGES[3:], start=3)).persist()
    publish = Store.publish

    def stop(store):
        if crash != "before a table changes":
            if crash == "after one table changed":
                store._changed = {"history_days": store._changed["history_days"]}
            publish(store)
        raise InterruptedError

    monkeypatch.setattr(Store, "publish", stop)
    with pytest.raises(InterruptedError):
        S.case_views.apply(rows, Store(spark, root, f"{root}/_work"))
    monkeypatch.setattr(Store, "publish", publish)
    S.case_views.apply(rows, Store(spark, root, f"{root}/_work"))
    assert spark_rows(read_table(spark, root, "nation_confirmedIncr")) == spark_rows(cases.national_trend(feed(spark, REGION_MESSAGES)))
    assert spark_rows(read_table(spark, root, "summary_info")) == spark_rows(cases.national_summary(feed(spark, REGION_MESSAGES)))


def test_case_views_with_late_older_crawl(spark):
    root = new_root()
    newer = feed(spark, REGION_MESSAGES[5:] + ["no object"], start=20)
    older = feed(spark, REGION_MESSAGES[:5], start=10)
    stream(spark, root, S.case_views, newer, older, newer)
    assert {(r.datetime, r.confirmedCount) for r in read_table(spark, root, "summary_info").collect()} == {("2022-06-01", 300), ("2022-06-02", 105)}
    # New cases, confirmed, suspected, cured, dead.
    assert {tuple(r) for r in read_table(spark, root, "nation_confirmedIncr").select("dateId", *TREND).collect()} == {
        ("20220531", 16, 286, 1, 255, 7), ("20220601", 4, 100, 2, 88, 2)}
    assert {tuple(r) for r in read_table(spark, root, "abroad_import").collect()} == {("2022-06-01", "北京", 110000, 30), ("2022-06-01", "上海", 310000, 70)}
    assert {(r.cityName, r.confirmedCount) for r in read_table(spark, root, "beijing_confirmed").collect()} == {("朝阳区", 60), ("境外输入", 30)}
    assert [r.reason for r in read_table(spark, root, "region_rejects").collect()] == ["malformed"]


def test_a_batch_leaves_other_dates_and_provinces_alone(spark):
    root = new_root()
    S.apply_batch(feed(spark, REGION_MESSAGES), S.case_views, root)
    tables = ("province_confirmed_count", "summary_info", "history_days")
    before = {t: files(root, t) for t in tables}
    assert all(len(f) > 1 for f in before.values())
    S.apply_batch(feed(spark, REGION_MESSAGES[5:6], start=30), S.case_views, root)  # 北京 on 2022-06-02
    for t in tables:
        assert len(before[t] - files(root, t)) == 1, t
        kept = before[t] & files(root, t)
        assert kept and not any("2022-06-02" in f for f in kept)
    assert {r.datetime: r.confirmedCount for r in read_table(spark, root, "summary_info").collect()} == {"2022-06-01": 300, "2022-06-02": 104}


def far_apart(messages):
    """Offsets with wide gaps, as those made from arrival times have."""
    return messages.withColumn("offset", (F.col("offset") + 1000) * 10**11)


def check_few_files(spark, root, table, offsets):
    assert sorted(r.offset for r in read_table(spark, root, table).collect()) == [o * 10**11 for o in offsets]
    assert len(files(root, table)) <= 8


def test_ledger_stores_many_rejects_in_few_files(spark):
    # Made-up messages that no job can use.
    root, bad = new_root(), far_apart(feed(spark, ["no object"] * 60, topic="supply_moves"))
    stream(spark, root, S.supply_ledger, bad.where("offset < 1030 * 100000000000"), bad)
    check_few_files(spark, root, "supply_rejects", range(1000, 1060))


def test_resumed_runs_store_many_rejects_in_few_files(spark):
    root, bad = new_root(), far_apart(feed(spark, ["no object"] * 60, topic="supply_moves"))  # made-up messages
    read = [S.resume_batch(part, S.supply_ledger, root).count() for part in (bad.where("offset < 1030 * 100000000000"), bad, bad)]
    assert read == [30, 30, 0]
    check_few_files(spark, root, "supply_rejects", range(1000, 1060))


def test_messages_of_one_file_are_decoded_by_many_tasks(spark):
    tasks = set()
    job = S.Job(lambda messages: messages.select(*DELIVERY_KEY, F.spark_partition_id().alias("task")),
                lambda rows, store: tasks.update(r.task for r in rows.select("task").distinct().collect()), once=True)
    stream(spark, new_root(), job, feed(spark, SUPPLY_MESSAGES[:1] * 60, topic="supply_moves"))
    assert len(tasks) > 1


def test_newer_rejects_leave_the_files_of_older_ones_alone(spark):
    root, bad = new_root(), far_apart(feed(spark, ["no object"] * 1160, topic="supply_moves"))  # made-up messages
    stream(spark, root, S.supply_ledger, bad.where("offset < 1060 * 100000000000"))
    before = files(root, "supply_rejects")
    stream(spark, root, S.supply_ledger, bad.where("offset >= 2100 * 100000000000"))
    assert before < files(root, "supply_rejects")
    check_few_files(spark, root, "supply_rejects", [*range(1000, 1060), *range(2100, 2160)])


def test_dashboard_tables_take_few_files_for_many_rejects(spark, monkeypatch):
    base, roots = new_root(), []
    monkeypatch.setattr(stored, "new_run_folder", lambda _: roots.append(new_root()) or roots[-1])
    for name, messages in (("region_feed", REGION_MESSAGES), ("supply_feed", SUPPLY_MESSAGES)):
        # Followed by made-up messages that no job can use.
        far_apart(feed(spark, messages + ["no object"] * 60, topic=name)).write.parquet(f"{base}/{name}.parquet")
    figures = {(r.report, r.name, r.series): r.value for r in stored.dashboard_refresh(spark, base).collect()}
    assert figures["summary", "2022-06-02", "confirmedCount"] == 105 and figures["supplies", "帐篷/顶", "库存"] == 360
    check_few_files(spark, roots[0], "region_rejects", range(1000 + len(REGION_MESSAGES), 1060 + len(REGION_MESSAGES)))
    check_few_files(spark, roots[1], "supply_rejects", range(999 + len(SUPPLY_MESSAGES), 1060 + len(SUPPLY_MESSAGES)))


def test_dashboard_jobs_run_at_the_same_time(spark, monkeypatch):
    base, both, run = new_root(), threading.Barrier(2, timeout=60), S.run_to_end

    def run_once_both_are_here(*args):
        both.wait()
        run(*args)

    monkeypatch.setattr(S, "run_to_end", run_once_both_are_here)
    for name, messages in (("region_feed", REGION_MESSAGES), ("supply_feed", SUPPLY_MESSAGES)):
        feed(spark, messages, topic=name).write.parquet(f"{base}/{name}.parquet")
    figures = {(r.report, r.name, r.series): r.value for r in stored.dashboard_refresh(spark, base).collect()}
    assert figures["summary", "2022-06-02", "confirmedCount"] == 105 and figures["supplies", "帐篷/顶", "库存"] == 360


def test_late_files_add_rejects_to_few_files(spark):
    root, bad = new_root(), far_apart(feed(spark, SUPPLY_MESSAGES[:1] + ["no object"] * 60, topic="supply_moves"))  # made-up messages
    early, late = bad.where("offset < 1030 * 100000000000"), bad.where("offset >= 1030 * 100000000000")
    stream(spark, root, S.supply_ledger, late, early, late)
    assert ledger(spark, root) == {"帐篷/顶": (360, 0, 0, 0, 0, 360)}
    check_few_files(spark, root, "supply_rejects", range(1001, 1061))


def test_case_job_stores_many_rejects_in_few_files(spark):
    root, bad = new_root(), far_apart(feed(spark, ["no object"] * 60))  # made-up messages
    stream(spark, root, S.case_views, bad.where("offset < 1030 * 100000000000"), bad)
    check_few_files(spark, root, "region_rejects", range(1000, 1060))


def test_case_views_among_many_rejects(spark):
    root, mixed = new_root(), far_apart(feed(spark, ["no object"] * 60 + REGION_MESSAGES))  # made-up messages before real records
    S.apply_batch(mixed, S.case_views, root)
    assert {r.datetime: r.confirmedCount for r in read_table(spark, root, "summary_info").collect()} == {"2022-06-01": 300, "2022-06-02": 105}
    check_few_files(spark, root, "region_rejects", range(1000, 1060))


def test_snapshots_keep_the_newest_record_of_each_key(spark):
    root = new_root()
    old, new = feed(spark, REGION_MESSAGES[:5]), feed(spark, REGION_MESSAGES[:1] + REGION_MESSAGES[5:], start=5)
    stream(spark, root, S.province_snapshot, new, old, name="provinces")
    assert {(r.datetime, r.locationId, r.confirmedCount, r.offset) for r in read_table(spark, root, "province_confirmed_count").collect()} == {
        ("2022-06-01", 110000, 100, 2), ("2022-06-01", 310000, 200, 4), ("2022-06-02", 110000, 105, 7)}
    root = new_root()
    stream(spark, root, S.city_snapshot, new, old, name="cities")
    assert {(r.cityName, r.confirmedCount, r.offset) for r in read_table(spark, root, "beijing_confirmed").collect()} == {
        ("朝阳区", 60, 5), ("境外输入", 30, 1)}


def test_additive_totals_are_streaming_aggregates(spark):
    first, second = feed(spark, REGION_MESSAGES[:5], copies={2}), feed(spark, REGION_MESSAGES[5:] + REGION_MESSAGES[1:2], start=5)
    found = {}
    for job in (S.summary_totals, S.trend_totals, S.import_totals):
        root = new_root()
        stream(spark, root, job, first, second, first)
        found[job.name] = read_table(spark, root, job.name)
    assert {(r.datetime, r.confirmedCount, r.deadCount) for r in found["summary_info"].collect()} == {("2022-06-01", 300, 7), ("2022-06-02", 209, 4)}
    assert {(r.dateId, r.confirmedIncr, r.confirmedCount) for r in found["nation_confirmedIncr"].collect()} == {("20220531", 27, 477), ("20220601", 8, 200)}
    assert {tuple(r) for r in found["ranked_imports"].collect()} == {("2022-06-01", "上海", 310000, 70, 1), ("2022-06-01", "北京", 110000, 60, 2)}


def test_hours_count_movements_on_both_sides_of_a_stop(spark):
    root = new_root()
    moves = feed(spark, SUPPLY_MESSAGES[1:6] * 20, topic="supply_moves")  # one a minute
    stream(spark, root, S.hourly_movements, moves.where("offset < 30"), moves.where("offset >= 20"))
    found = read_table(spark, root, "supply_hourly_movements").selectExpr("name", "hour(window_start) AS hour", "movements", "net_storage")
    assert {tuple(r) for r in found.collect()} == {("N95口罩/个", 0, 60, 12 * -65), ("N95口罩/个", 1, 40, 8 * -65)}


def test_a_new_query_starts_at_stored_positions(spark):
    root, moves = new_root(), feed(spark, SUPPLY_MESSAGES, topic="supply_moves")
    stream(spark, root, S.supply_ledger, moves.where("offset < 4"), name="first")
    other = feed(spark, SUPPLY_MESSAGES[:1], topic="supply_moves", partition=1)
    for part in (moves.where("offset >= 2"), other):
        part.coalesce(1).write.mode("append").parquet(f"{root}/_landing/more")
    read = lambda: start_at(read_feed_stream(spark, f"{root}/_landing", options={"recursiveFileLookup": "true"}),
                            read_table(spark, root, "t_offset"), "SparkKafka")
    for name, expected in (("second", [(0, 4), (0, 5), (0, 6), (1, 0)]), ("third", [])):
        query = S.preview_stream(read(), table=name)
        query.processAllAvailable()
        query.stop()
        assert sorted((r.partition, r.offset) for r in spark.table(name).collect()) == expected
        S.run_to_end(read(), S.supply_ledger, root, name)
    assert ledger(spark, root) == {"N95口罩/个": (100, 50, 25, -40, -200, -65), "帐篷/顶": (720, 0, 0, 0, 0, 720)}


def test_previews_show_every_row_in_full(spark):
    root = new_root()
    long = "long" * 2000
    messages = feed(spark, [long, None, "x"])
    for n, part in enumerate((messages.where("offset = 0"), messages.where("offset > 0"))):
        part.coalesce(1).write.parquet(f"{root}/in/{n}")
    read = read_feed_stream(spark, f"{root}/in", options={"recursiveFileLookup": "true", "maxFilesPerTrigger": "1"})
    for table in ("previewed", None):
        query = S.preview_stream(read, table=table)
        query.processAllAvailable()
        query.stop()
    assert {(r.offset, r.value) for r in spark.table("previewed").collect()} == {(0, long), (1, None), (2, "x")}
    for _ in range(2):
        S.wait_for(S.store_preview(read, f"{root}/out", f"{root}/c"))
    assert {(r.offset, r.value) for r in spark.read.parquet(f"{root}/out").collect()} == {(0, long), (1, None), (2, "x")}


def test_upsert_never_replaces_newer_rows(spark):
    schema = "k int, v string, offset bigint"
    stored = spark.createDataFrame([(1, "new", 10), (2, "keep", 5)], schema)
    batch = spark.createDataFrame([(1, "old", 3), (3, "add", 7)], schema)
    once = upsert_newest(stored, batch, ["k"], ["offset"])
    twice = upsert_newest(once, batch, ["k"], ["offset"])
    assert sorted(map(tuple, twice.collect())) == [(1, "new", 10), (2, "keep", 5), (3, "add", 7)]


def test_any_keyed_table_can_be_upserted(spark):
    root, schema = new_root(), "name string, qty bigint, offset bigint"
    for rows, order in (([("a", 1, 5), ("b", 2, 6)], ["offset"]), ([("a", 9, 4), ("c", 3, 7)], ["offset"]), ([("b", 8, 1)], None)):
        upsert_table(spark.createDataFrame(rows, schema), f"{root}/t", ["name"], order, part_by="name")
    assert sorted(tuple(r)[:3] for r in spark.read.schema(schema).parquet(f"{root}/t").collect()) == [("a", 1, 5), ("b", 8, 1), ("c", 3, 7)]
    assert len(files(root, "t")) == 3 and os.listdir(root) == ["t"]


def test_sessions_merge_across_batches(spark):
    root = new_root()
    f = feed(spark, ["{}"] * 30)  # one a minute
    stream(spark, root, S.crawl_sessions, f.where("offset < 5 or offset >= 25"))
    assert sorted(r.messages for r in read_table(spark, root, "crawl_sessions").collect()) == [5, 5]
    stream(spark, root, S.crawl_sessions, f.where("offset between 3 and 26"))
    assert [(r.key, r.messages) for r in read_table(spark, root, "crawl_sessions").collect()] == [(110000, 30)]


def test_stream_equals_batch_ledger(spark):
    root, moves = new_root(), feed(spark, SUPPLY_MESSAGES * 3, topic="supply_moves")
    stream(spark, root, S.supply_ledger, *(moves.where(f"offset % 3 = {i}") for i in range(3)))
    want = supplies.supply_ledger(supplies.signed_movements(supplies.decode_supplies(moves)))
    assert ledger(spark, root) == {r.name: tuple(r[c] for c in LEDGER_COLUMNS) for r in want.collect()}
