"""Streaming jobs bound to the project's tables; each runs until it has caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.plans.tables import table, table_path
from playlog.sources.storage import new_work_dir
from playlog.streaming import jobs as J


def snapshot_stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.snapshot_stream_ingest(
        spark,
        table_path(data_dir, "device_polls"),
        table_path(data_dir, "account_polls"),
        table(spark, data_dir, "devices"),
        table(spark, data_dir, "now_playing"),
        new_work_dir(spark, "snapshot_stream_ingest"),
    )


def device_alert_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.device_alert_stream(spark, table_path(data_dir, "poll_outcomes"), new_work_dir(spark, "alert_stream"))


def failure_streak_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.failure_streak_stream(spark, table_path(data_dir, "poll_outcomes"), new_work_dir(spark, "streak_stream"))


def latest_snapshot_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.latest_snapshot_stream(spark, table_path(data_dir, "now_playing"), new_work_dir(spark, "board_stream"))


def session_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.session_stream(spark, table_path(data_dir, "now_playing"), new_work_dir(spark, "session_stream"))


def watch_time_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return J.session_stream(
        spark, table_path(data_dir, "now_playing"), new_work_dir(spark, "watch_time_stream"), with_device_report=True
    )
