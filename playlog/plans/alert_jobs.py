"""Jobs over poll outcomes: failure streaks, alerts and saved alert state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import alerts as A
from playlog.plans.tables import table


def failure_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.failure_streaks(table(spark, data_dir, "poll_outcomes")).select(
        "device_name", "ts", "ok", "consecutive_failures"
    )


def device_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.device_alerts(table(spark, data_dir, "poll_outcomes"))


def alert_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.alert_state(table(spark, data_dir, "poll_outcomes"))


def device_availability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.device_availability(table(spark, data_dir, "household_outcomes"))
