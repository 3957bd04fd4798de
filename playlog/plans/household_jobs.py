"""Jobs over the tables that name the household of each device."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import households as H
from playlog.plans.tables import table


def household_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.household_sessions(table(spark, data_dir, "household_playing"))


def double_logged_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.double_logged_sessions(household_sessions_job(spark, data_dir))


def household_active_hours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.household_active_hours(table(spark, data_dir, "household_playing"))


def device_outages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.device_outages(table(spark, data_dir, "household_outcomes"))
