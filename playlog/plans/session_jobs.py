"""Jobs that build, store, refresh, report on and export the session table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import reports as R
from playlog.operators import sessions as S
from playlog.operators.repair import repair_chain
from playlog.plans.log_jobs import conform_schema_job, log_over, batch_id_for
from playlog.plans.tables import table
from playlog.sources import sinks
from playlog.sources.session_store import SessionStore
from playlog.sources.storage import new_work_dir, write_version

DAILY_AS_OF = dt.date(2024, 5, 31)
RANGE_START = dt.datetime(2024, 4, 1)
RANGE_END = dt.datetime(2024, 4, 8)
PUBLISHED_AT = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)


def sessions_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions over the current log table."""
    return S.sessionize(table(spark, data_dir, "now_playing"))


def snapshot_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.snapshot_gaps(table(spark, data_dir, "now_playing"))


def session_breaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_breaks(table(spark, data_dir, "now_playing"))


def session_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_ids(table(spark, data_dir, "now_playing"))


def session_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_rollup(table(spark, data_dir, "now_playing"))


def session_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.session_metrics(table(spark, data_dir, "now_playing"))


def sessionize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions_of(spark, data_dir)


def repaired_sessionize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = conform_schema_job(spark, data_dir)
    repaired = repair_chain(history, table(spark, data_dir, "device_mapping"))
    return S.sessionize(repaired)


def materialize_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "sessions")
    return sinks.materialize_sessions(sessions_of(spark, data_dir), root)


def sessions_in_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.sessions_in_range(sessions_of(spark, data_dir), RANGE_START, RANGE_END)


def recent_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.recent_sessions(sessions_of(spark, data_dir))


def watch_time_by_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watch_time_by_device(sessions_of(spark, data_dir))


def watch_time_by_media_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.watch_time_by_media_type(sessions_of(spark, data_dir))


def top_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_series(sessions_of(spark, data_dir))


def top_songs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_songs(sessions_of(spark, data_dir))


def daily_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_usage(sessions_of(spark, data_dir), DAILY_AS_OF)


def approx_daily_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_daily_usage(sessions_of(spark, data_dir))


def export_sessions_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "export_csv")
    sinks.export_csv(sessions_of(spark, data_dir), root)
    return sinks.read_csv_export(spark, root)


def export_sessions_parquet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "export_parquet")
    sinks.export_parquet(sessions_of(spark, data_dir), root)
    return sinks.read_parquet_export(spark, root)


def publish_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_work_dir(spark, "publish")
    sinks.export_parquet(sessions_of(spark, data_dir), f"{run}/export")
    return sinks.publish_snapshot(sinks.read_parquet_export(spark, f"{run}/export"), f"{run}/published", PUBLISHED_AT)


def rebuild_sessions(log_rows: DataFrame, run: str, as_of: dt.date, generated_at: dt.datetime) -> DataFrame:
    """The scheduled analysis job.

    Sessionizes the whole log, stores the table as a new version, computes the
    six reports from the stored table, exports CSV and Parquet and publishes
    the Parquet data followed by its manifest. Returns the stored table.
    """
    spark = log_rows.sparkSession
    stored = sinks.materialize_sessions(S.sessionize(log_rows), f"{run}/sessions")
    reports = {
        "recent_sessions": R.recent_sessions(stored),
        "watch_time_by_device": R.watch_time_by_device(stored),
        "watch_time_by_media_type": R.watch_time_by_media_type(stored),
        "top_series": R.top_series(stored),
        "top_songs": R.top_songs(stored),
        "daily_usage": R.daily_usage(stored, as_of),
    }
    for name, report in reports.items():
        write_version(report, f"{run}/reports/{name}")
    sinks.export_csv(stored, f"{run}/export_csv")
    sinks.export_parquet(stored, f"{run}/export_parquet")
    sinks.publish_snapshot(sinks.read_parquet_export(spark, f"{run}/export_parquet"), f"{run}/published", generated_at)
    return sinks.read_sessions(spark, f"{run}/sessions")


def session_rebuild_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_work_dir(spark, "session_rebuild")
    return rebuild_sessions(conform_schema_job(spark, data_dir), run, DAILY_AS_OF, PUBLISHED_AT)


def refreshed_store(spark: SparkSession, data_dir: str) -> SessionStore:
    """A session store of the log that was refreshed after the older generation was appended."""
    log = log_over(spark, data_dir, "incremental_refresh_log")
    store = SessionStore(spark, new_work_dir(spark, "incremental_refresh_sessions"))
    store.rebuild(log.read())
    batch_id = batch_id_for(data_dir, "now_playing_v2")
    log.append(table(spark, data_dir, "now_playing_v2"), batch_id)
    store.refresh(log.read(), log.read_batch(batch_id))
    return store


def incremental_session_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sessions of the log, append a batch, then refresh only what the batch touches."""
    return refreshed_store(spark, data_dir).sessions()


def refreshed_session_sums_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sums that reports are made from, after the same append and refresh."""
    return refreshed_store(spark, data_dir).sums()


def completion_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.completion_distribution(sessions_of(spark, data_dir))
