"""Reading the project's tables with their declared schemas, bound by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playlog.schemas import (
    ACCOUNT_POLL_SCHEMA,
    DEVICE_MAPPING_SCHEMA,
    DEVICE_POLL_SCHEMA,
    DEVICE_SCHEMA,
    HOUSEHOLD_OUTCOME_SCHEMA,
    HOUSEHOLD_SNAPSHOT_SCHEMA,
    POLL_OUTCOME_SCHEMA,
    SNAPSHOT_SCHEMA,
    V1_SCHEMA,
    V2_SCHEMA,
)

SCHEMAS: dict[str, StructType] = {
    "now_playing": SNAPSHOT_SCHEMA,
    "now_playing_v1": V1_SCHEMA,
    "now_playing_v2": V2_SCHEMA,
    "device_polls": DEVICE_POLL_SCHEMA,
    "account_polls": ACCOUNT_POLL_SCHEMA,
    "devices": DEVICE_SCHEMA,
    "device_mapping": DEVICE_MAPPING_SCHEMA,
    "poll_outcomes": POLL_OUTCOME_SCHEMA,
    "household_playing": HOUSEHOLD_SNAPSHOT_SCHEMA,
    "household_outcomes": HOUSEHOLD_OUTCOME_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table read with its declared schema (columns matched by name)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
