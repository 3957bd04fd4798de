"""Jobs over whole tables: accounting identities, reruns and read-backs."""

from pyspark.sql import functions as F

from playlog.operators import ingest as I
from playlog.operators import sessions as S
from playlog.plans import log_jobs, session_jobs
from playlog.plans.tables import table
from playlog.schemas import SESSION_COLUMNS, SNAPSHOT_COLUMNS
from playlog.sources.log import SnapshotLog, newest_rows
from playlog.sources.snapshots import compact_snapshots
from playlog.sources.storage import new_work_dir
from tests.helpers import assert_same_rows


def test_every_device_poll_is_appended_or_rejected(spark, odd):
    polls = table(spark, odd, "device_polls")
    appended = log_jobs.device_poll_ingest_job(spark, odd)
    rejects = log_jobs.device_poll_rejects_job(spark, odd)
    assert appended.count() + rejects.count() == polls.count()
    assert {r.reason for r in rejects.select("reason").distinct().collect()} <= {
        "unknown_device", "inactive_state", "repeated_pause"}


def test_poll_ingest_rerun_does_not_duplicate(spark, odd):
    log = SnapshotLog(spark, new_work_dir(spark, "test_rerun"), base=[table(spark, odd, "now_playing")])
    args = (table(spark, odd, "device_polls"), table(spark, odd, "devices"), table(spark, odd, "account_polls"))
    first = log_jobs.ingest_polls(*args, log, "cycle-1").count()
    before = log.read().count()
    again = log_jobs.ingest_polls(*args, log, "cycle-1").count()
    assert first == again and log.read().count() == before


def test_account_ingest_equals_merged_account_rows(spark, odd):
    appended = log_jobs.account_poll_ingest_job(spark, odd)
    raw, log = table(spark, odd, "account_polls"), table(spark, odd, "now_playing")
    rows = I.account_rows(raw)
    expected = I.suppress_paused_account(rows, seeds=log_jobs.pause_seeds(log)[1])
    assert_same_rows(appended, expected.toPandas(), SNAPSHOT_COLUMNS)


def test_newest_rows_follow_every_append_and_merge(spark, odd):
    v2 = table(spark, odd, "now_playing_v2")
    log = SnapshotLog(spark, new_work_dir(spark, "test_newest"), base=[table(spark, odd, "now_playing")])
    for n in range(3):
        log.append(v2.where(F.dayofmonth("ts") % 3 == n), f"cycle-{n}")
        if n == 2:
            compact_snapshots(spark, log.store)
        assert_same_rows(log.newest(), newest_rows(log.read(), ["device_name", "user_name"]).toPandas())
    plan = log.newest()._jdf.queryExecution().optimizedPlan().toString()
    assert "address" not in plan and "Join" not in plan and "Aggregate" not in plan


def test_legacy_ingest_only_touches_the_chosen_device(spark, odd):
    out = log_jobs.legacy_device_ingest_job(spark, odd)
    assert out.columns == [c for c in SNAPSHOT_COLUMNS if c not in ("device_model", "user_name")]
    assert {r.device_name for r in out.select("device_name").distinct().collect()} <= {log_jobs.LEGACY_DEVICE}


def test_incremental_refresh_equals_full_rebuild(spark, odd):
    refreshed = session_jobs.incremental_session_refresh_job(spark, odd)
    full = S.sessionize(table(spark, odd, "now_playing").unionByName(
        table(spark, odd, "now_playing_v2").withColumn("user_name", F.lit(None).cast("string"))))
    assert_same_rows(refreshed, full.toPandas(), SESSION_COLUMNS)


def test_session_rebuild_stores_the_sessions(spark, odd):
    stored = session_jobs.session_rebuild_job(spark, odd)
    expected = S.sessionize(log_jobs.conform_schema_job(spark, odd))
    assert_same_rows(stored, expected.toPandas(), SESSION_COLUMNS)
