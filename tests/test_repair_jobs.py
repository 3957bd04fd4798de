"""Repairs of the stored log, and the reports about them."""

import datetime as dt

from pyspark.sql import functions as F

from playlog.operators import ingest as I
from playlog.operators import quality as Q
from playlog.operators import repair as M
from playlog.operators import sessions as S
from playlog.plans import repair_jobs, session_jobs
from playlog.plans.tables import table
from playlog.sources.repaired_log import RepairedLog
from playlog.sources.snapshots import conform_schema
from playlog.sources.storage import new_work_dir
from tests.conftest import snapshots
from tests.helpers import assert_same_rows, duck


def on(day, **row):
    return {"ts": dt.datetime(2024, 4, day, 12), "device_name": "D", "state": "Playing", **row}


def test_repair_writes_only_days_that_change(spark):
    base = snapshots(spark, [
        on(1, media_type="Unknown", artist="A"), on(1, media_type="Video"), on(2, media_type="Music"),
        on(3, media_type="Unknown"), on(3, device_name="iPad", user_name="u"),
    ])
    log = RepairedLog(base, new_work_dir(spark, "test_repaired_log"))
    assert log.repair([M.repair_media_type]) == ["2024-04-01"]
    folder = log.days.parts()
    assert_same_rows(log.read(), M.repair_media_type(base).toPandas())
    assert log.repair([M.repair_media_type]) == [] and len(log.days.versions()) == 1
    assert log.repair([M.repair_media_type, M.disambiguate_devices]) == ["2024-04-03"]
    assert log.days.parts()["2024-04-01"] == folder["2024-04-01"]
    assert_same_rows(log.read(), M.disambiguate_devices(M.repair_media_type(base)).toPandas())
    assert log.read(["2024-04-02", "2024-04-03"]).count() == 3


def test_stored_repairs_equal_the_operators(spark, odd):
    log, mapping = table(spark, odd, "now_playing"), table(spark, odd, "device_mapping")
    assert_same_rows(repair_jobs.rewrite_snapshots_job(spark, odd), M.repair_chain(log, mapping).toPandas())
    assert_same_rows(repair_jobs.device_info_backfill_job(spark, odd), M.device_info_backfill(log, mapping).toPandas())
    both = conform_schema(table(spark, odd, "now_playing_v2"), log)
    assert_same_rows(repair_jobs.user_name_migration_job(spark, odd), M.user_name_migration(both).toPandas())
    assert_same_rows(repair_jobs.iphone_name_migration_job(spark, odd), M.disambiguate_devices(log).toPandas())


def test_reports_equal_plain_sql(spark, odd):
    con = duck(odd, ["now_playing"])
    counts = con.sql("SELECT device_name, device_model, media_type, COUNT(*) FROM now_playing GROUP BY ALL").fetchall()
    assert sorted(map(tuple, repair_jobs.media_distribution_job(spark, odd).collect()), key=repr) == sorted(counts, key=repr)
    newest = con.sql("SELECT ts FROM now_playing WHERE app = 'Spotify' ORDER BY ts DESC LIMIT 5").fetchall()
    log = table(spark, odd, "now_playing")
    shown = Q.recent_app_snapshots(log).collect()
    named = {(r.user_name, r.device_name, r.title) for r in log.where(F.col("ts") >= newest[-1][0]).collect()}
    assert len(shown) == 5 and {(r.user_name, r.device_name, r.title) for r in shown} <= named


def test_newest_row_per_account(spark, odd):
    log = table(spark, odd, "now_playing")
    got = {(r.device_name, r.user_name): r.ts for r in I.latest_account_snapshot(log).collect()}
    want = {}
    for r in log.where("user_name IS NOT NULL AND device_name IS NOT NULL").collect():
        key = (r.device_name, r.user_name)
        want[key] = max(want.get(key, r.ts), r.ts)
    assert {k: v for k, v in got.items() if k[0] is not None} == want


def test_sessions_of_the_repaired_history(spark, odd):
    history = conform_schema(*[table(spark, odd, t) for t in ("now_playing_v1", "now_playing_v2", "now_playing")])
    repaired = M.repair_chain(history, table(spark, odd, "device_mapping")).collect()
    expected = S.sessionize(spark.createDataFrame(repaired, history.schema))
    assert_same_rows(session_jobs.repaired_sessionize_job(spark, odd), expected.toPandas())
