"""Streams fed several ordered files, stopped and restarted, equal the batch operators."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from playlog.operators import alerts as A
from playlog.operators import ingest as I
from playlog.plans import log_jobs
from playlog.plans.tables import table
from playlog.sources.storage import list_matching, new_work_dir
from playlog.streaming import jobs as J
from playlog.streaming import failures, pauses
from playlog.streaming.state import DeviceState
from tests.conftest import T0, at, snapshots
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def _split(df, folder, parts, by="ts"):
    """Write ``df`` as ``parts`` folders in ``by`` order; a cut never splits equal values."""
    values = sorted({r[0] for r in df.select(by).distinct().collect()})
    cuts = [values[round(len(values) * i / parts)] for i in range(1, parts)]
    bounds = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(by) >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col(by) < F.lit(bounds[i + 1]))
        path = f"{folder}/part-{i:03d}"
        df.where(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, paths, landing):
    """Expose files one folder at a time, as arrivals would."""
    for p in paths:
        df = spark.read.parquet(p)
        df.select(*[c for c in df.columns if c != "_r"]).coalesce(1).write.mode("append").parquet(landing)


def test_alert_stream_equals_batch_across_restart(spark, small):
    outcomes = table(spark, small, "poll_outcomes")
    work = new_work_dir(spark, "test_alert_stream")
    parts = _split(outcomes, f"{work}/parts", 4)
    landing, out = f"{work}/landing", f"{work}/out"
    _stage(spark, parts[:2], landing)
    J.device_alert_stream(spark, landing, out, max_files=1)
    _stage(spark, parts[2:], landing)
    got = J.device_alert_stream(spark, landing, out, max_files=1)
    assert_same_rows(got, A.device_alerts(outcomes).toPandas())
    streaks = J.failure_streak_stream(spark, landing, f"{work}/streaks", max_files=1)
    expected = A.alert_state(outcomes).select("device_name", "consecutive_failures")
    assert_same_rows(streaks.select("device_name", "consecutive_failures"), expected.toPandas())


def test_streaks_and_cooldowns_go_on_in_the_next_batch(spark):
    def polls(*rows):
        full = [("D", at(60 * minute), ok, "e", delivered, "device") for minute, ok, delivered in rows]
        return spark.createDataFrame(full, "device_name string, ts timestamp_ntz, ok boolean, error string, delivered boolean, kind string")

    state, sent = spark.createDataFrame([], failures.STATE_DDL), []
    for batch in (
        polls((1, False, None), (2, False, None)),
        polls((3, False, False), (4, False, None), (5, False, None)),
        polls((2, True, None), (13, False, None), (14, False, None), (15, True, None), (16, False, None)),
        polls((17, False, None), (18, False, None), (24, False, None)),
    ):
        streaks = failures.continued_streaks(batch, state)
        alerts = A.device_alerts(batch, 3, 10, streaks, state)
        sent.append(sorted(((r.ts - T0).seconds // 60, r.consecutive_failures) for r in alerts.collect()))
        state = failures.next_state(state, streaks, alerts)
    assert sent == [[], [(3, 3), (4, 4)], [(14, 7)], [(24, 4)]]


def test_late_script_failures_raise_no_alert(spark):
    def results(*minutes):
        rows = [("job.py", at(60 * m), False, "e", None, "script") for m in minutes]
        return spark.createDataFrame(rows, "device_name string, ts timestamp_ntz, ok boolean, error string, delivered boolean, kind string")

    state, kept = spark.createDataFrame([], failures.STATE_DDL), []
    for batch in (results(5, 3), results(4, 5, 6)):
        in_time = failures.without_late_scripts(batch, state)
        kept.append(sorted((r.ts - T0).seconds // 60 for r in in_time.collect()))
        state = failures.next_state(state, failures.continued_streaks(in_time, state), None, in_time)
    assert kept == [[3, 5], [5, 6]]


def test_state_does_not_grow_with_the_number_of_batches(spark):
    schema = StructType([StructField("device_name", StringType()), StructField("n", LongType())])
    state = DeviceState(spark, new_work_dir(spark, "test_state"), schema, parts=3)
    for batch in range(8):
        rows = spark.createDataFrame([(f"d{batch % 2}", batch)], schema)
        parts = state.parts_of(rows)
        others = state.after(batch - 1, parts).join(rows, "device_name", "left_anti")
        state.save(others.unionByName(rows), batch, parts)
    assert sorted(map(tuple, state.newest().collect())) == [("d0", 6), ("d1", 7)]
    assert sorted(map(tuple, state.after(6).collect())) == [("d0", 6), ("d1", 5)]
    assert len(state.table.versions()) == 2
    assert len(list_matching(spark, state.root, "part=*/attempt=*")) <= 4


def test_ingest_stream_equals_batch_across_restart(spark, small):
    polls, accounts = table(spark, small, "device_polls"), table(spark, small, "account_polls")
    devices, log = table(spark, small, "devices"), table(spark, small, "now_playing")
    work = new_work_dir(spark, "test_ingest_stream")
    dparts = _split(polls, f"{work}/dparts", 3)
    aparts = _split(accounts, f"{work}/aparts", 3)
    dland, aland, out = f"{work}/dland", f"{work}/aland", f"{work}/out"
    _stage(spark, dparts[:1], dland)
    _stage(spark, aparts[:1], aland)
    J.snapshot_stream_ingest(spark, dland, aland, devices, log, out, max_files=1)
    _stage(spark, dparts[1:], dland)
    _stage(spark, aparts[1:], aland)
    got = J.snapshot_stream_ingest(spark, dland, aland, devices, log, out, max_files=1)
    expected = log_jobs.merged_poll_rows(polls, devices, accounts, log)
    assert_same_rows(got, expected.toPandas())


def test_late_polls_are_kept_and_change_nothing(spark):
    def polls(*rows):
        named = [{"device_name": "D", "state": "Paused", **r} for r in rows]
        return snapshots(spark, named).withColumn("_device", F.col("user_name").isNull())

    state, kept = pauses.first_state(snapshots(spark, [{"ts": 50, "device_name": "D", "state": "Paused", "title": "a"}])), []
    for batch in (
        polls({"ts": 10, "title": "a"}, {"ts": 20, "title": "b"}, {"ts": 30, "title": "b"}),
        polls({"ts": 5, "title": "b"}, {"ts": 30, "title": "b"}, {"ts": 40, "title": "b", "user_name": "u"}),
        polls({"ts": 35, "title": "b", "user_name": "u"}, {"ts": 41, "title": "b", "user_name": "u"}, {"ts": 42, "title": "b"}),
    ):
        rows, state = pauses.suppress_batch(batch, state)
        kept.append(sorted((r.ts - T0).seconds for r in rows.collect()))
    assert kept == [[20], [5, 40], [35]]


def test_board_compares_only_rows_that_may_be_newest(spark, small, monkeypatch):
    compared, reduce = [], J.I.without_old_rows
    monkeypatch.setattr(J.I, "without_old_rows", lambda df, keys: compared.append(reduce(df, keys).count()) or reduce(df, keys))
    log = f"{small}/now_playing.parquet"
    board = J.latest_snapshot_stream(spark, log, new_work_dir(spark, "test_board"))
    newest = spark.read.parquet(log).groupBy("device_name").agg(F.max("ts").alias("ts"))
    assert_same_rows(board.select("device_name", "ts"), newest.toPandas())
    assert len(compared) == 1 and compared[0] < 2 * newest.count()
