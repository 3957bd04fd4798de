import csv
import datetime as dt
import glob
import io

import pytest
from pyspark.sql import functions as F

from playlog.schemas import SESSION_COLUMNS, SESSION_SCHEMA, SNAPSHOT_SCHEMA
from playlog.sources import sinks
from playlog.sources.log import SnapshotLog
from playlog.sources.snapshots import conform_schema, read_snapshots
from playlog.sources.storage import new_work_dir
from tests.conftest import snapshots
from tests.helpers import assert_same_rows


def _sessions(spark):
    # Made-up session rows with awkward text for the round trips.
    titles = ['plain', '  padded ', '\ttab\t', 'comma, inside', 'quote " inside', 'line\nbreak', '', None, 'ünï 日本 🎵']
    rows = []
    for i, t in enumerate(titles):
        start = dt.datetime(2024, 3, 1, 10, 0, 0, 123456 + i)
        rows.append(("D", t, None, None, "S" if i % 2 else None, i, None, "Video", "TV", None, None, None,
                     start, start + dt.timedelta(seconds=61), 1.5, 2.0, 61.000001, 75.0, 3, i + 1))
    return spark.createDataFrame(rows, SESSION_SCHEMA)


def test_csv_round_trip_keeps_values(spark):
    root = new_work_dir(spark, "test_csv")
    s = _sessions(spark)
    sinks.export_csv(s, root)
    back = sinks.read_csv_export(spark, root)
    assert back.columns == SESSION_COLUMNS
    assert_same_rows(back, s.toPandas())


def test_csv_is_newest_first_with_header(spark):
    root = new_work_dir(spark, "test_csv_order")
    many = _sessions(spark).crossJoin(spark.range(200)).drop("id").where("title = 'plain' OR title LIKE '%padded%'")
    many = many.withColumn("session_start", F.expr("session_start + make_dt_interval(0, 0, 0, floor(rand(7) * 1e6))"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = sinks.export_csv(many, root)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(glob.glob(f"{path}/part-*"))
    lines = list(csv.reader(io.StringIO("".join(open(p, newline="").read() for p in parts))))
    assert len(parts) > 1 and len(lines) == 401
    assert lines[0] == SESSION_COLUMNS and lines.count(SESSION_COLUMNS) == 1
    starts = [line[SESSION_COLUMNS.index("session_start")] for line in lines[1:]]
    assert starts == [str(r.session_start) for r in many.orderBy(F.desc("session_start")).collect()]
    assert {line[1] for line in lines[1:]} == {"plain", "  padded "}


def test_parquet_export_replaces_whole(spark):
    root = new_work_dir(spark, "test_parquet")
    s = _sessions(spark)
    sinks.export_parquet(s, root)
    sinks.export_parquet(s.limit(2), root)
    assert sinks.read_parquet_export(spark, root).count() == 2


def test_materialize_keeps_microseconds(spark):
    root = new_work_dir(spark, "test_sessions")
    s = _sessions(spark)
    back = sinks.materialize_sessions(s, root)
    assert_same_rows(back, s.toPandas())
    again = sinks.materialize_sessions(s, root)
    assert again.count() == s.count()


def test_publish_writes_manifest_after_data(spark):
    target = new_work_dir(spark, "test_publish")
    at = dt.datetime(2024, 6, 1, 12, 30, 0, 654321, tzinfo=dt.timezone.utc)
    (row,) = sinks.publish_snapshot(_sessions(spark), target, at).collect()
    assert row.generated_at.replace(tzinfo=dt.timezone.utc) == at


def test_missing_store_reads_empty_and_is_created(spark):
    path = new_work_dir(spark, "test_store") + "/log"
    df = read_snapshots(spark, path)
    assert df.count() == 0 and df.schema == SNAPSHOT_SCHEMA
    assert read_snapshots(spark, path).count() == 0


def test_conform_binds_by_name(spark):
    full = snapshots(spark, [{"device_name": "D", "device_model": "M", "user_name": "u"}])
    v2 = full.drop("user_name").select("ts", "device_name", "title", "device_model")
    out = conform_schema(full, v2).collect()
    assert sorted((r.device_model, r.user_name or "") for r in out) == [("M", ""), ("M", "u")]
    assert conform_schema(conform_schema(full)).columns == full.columns


def test_append_is_idempotent_per_batch(spark):
    log = SnapshotLog(spark, new_work_dir(spark, "test_append"), base=[snapshots(spark, [{"ts": 0}])])
    batch = snapshots(spark, [{"ts": 60, "device_name": "A"}, {"ts": 86400 * 2, "device_name": "B"}])
    log.append(batch, "b1")
    log.append(batch, "b1")
    log.append(batch, "b2")
    assert log.read().count() == 5
    assert log.read_batch("b1").count() == 2
    days = sorted({r.day for r in log.read_with_day().collect()})
    assert len(days) == 2


def test_unfinished_append_is_never_read(spark):
    log = SnapshotLog(spark, new_work_dir(spark, "test_partial"))
    batch = snapshots(spark, [{"ts": 86400 * d, "device_name": str(d)} for d in range(3)])
    # What an attempt leaves behind that ended before its commit.
    partial = batch.limit(1).withColumn("day", F.to_date("ts")).withColumn("batch", F.lit("b-b1~0"))
    partial.write.partitionBy("day", "batch").parquet(log.store)
    assert log.read().count() == 0
    log.append(batch, "b1")
    log.append(batch, "b1")
    assert sorted(r.device_name for r in log.read().collect()) == ["0", "1", "2"]


def test_log_of_mixed_generations_keeps_every_column(spark):
    path = new_work_dir(spark, "test_mixed")
    full = snapshots(spark, [{"ts": 0, "device_name": "D", "device_model": "M", "user_name": "u"}])
    for part in (full.drop("device_model", "user_name"), full.drop("user_name"), full):
        part.write.mode("append").parquet(path)
    rows = read_snapshots(spark, path).collect()
    assert sorted((r.device_model or "", r.user_name or "") for r in rows) == [("", ""), ("M", ""), ("M", "u")]


def test_failed_publish_leaves_the_manifest(spark, monkeypatch):
    target = new_work_dir(spark, "test_failed_publish")
    at = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    sinks.publish_snapshot(_sessions(spark), target, at)
    broken = _sessions(spark).withColumn("title", F.raise_error(F.lit("copy failed")).cast("string"))
    with pytest.raises(Exception, match="copy failed"):
        sinks.publish_snapshot(broken, target, at + dt.timedelta(days=1))
    (row,) = sinks.read_manifest(spark, target).collect()
    assert row.generated_at.replace(tzinfo=dt.timezone.utc) == at
    assert sinks.read_current(spark, f"{target}/data", SESSION_SCHEMA).count() == _sessions(spark).count()


def test_conform_schema_matches_sql_statement(spark, sf001):
    from playlog.plans.tables import table
    from playlog.sources.snapshots import CONFORM_SCHEMA_SQL
    from tests.helpers import duck

    got = conform_schema(*(table(spark, sf001, n) for n in ("now_playing_v1", "now_playing_v2", "now_playing")))
    expected = duck(sf001, ["now_playing", "now_playing_v1", "now_playing_v2"]).execute(CONFORM_SCHEMA_SQL).df()
    assert_same_rows(got, expected, got.columns)
