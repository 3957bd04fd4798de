"""Session table sinks: the stored table, CSV and Parquet exports and the published snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playlog.schemas import MANIFEST_SCHEMA, SESSION_COLUMNS, SESSION_SCHEMA
from playlog.sources.storage import read_current, write_version

# Keeps microseconds on the way out and back in.
ZONED_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def materialize_sessions(sessions: DataFrame, root: str) -> DataFrame:
    """Store the session table as a new version at ``root`` and return it read back.

    The previous version stays readable until the new one is complete; readers
    only ever see one whole version.
    """
    write_version(sessions.select(*SESSION_COLUMNS), root)
    return read_sessions(sessions.sparkSession, root)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a stored session table."""
    return read_current(spark, root, SESSION_SCHEMA)


def export_csv(sessions: DataFrame, root: str) -> str:
    """Export all sessions as CSV with one header line, newest ``session_start`` first.

    Fields holding a comma, quote or line break are quoted with inner quotes
    doubled; NULL is an empty unquoted field and the empty string is ``""``.
    The global sort range-partitions the output, with the header as its first
    row, so part files concatenated in name order are one CSV file in order.
    Returns the export folder.
    """
    start = F.col("session_start").alias("_start")
    texts = sessions.select(*[F.col(c).cast("string").alias(c) for c in SESSION_COLUMNS], start, F.lit(1).alias("_part"))
    header = sessions.sparkSession.range(1).select(
        *[F.lit(c).alias(c) for c in SESSION_COLUMNS],
        F.lit(None).cast(sessions.schema["session_start"].dataType).alias("_start"), F.lit(0).alias("_part"),
    )
    ordered = header.unionByName(texts).orderBy("_part", F.col("_start").desc_nulls_last())
    return write_version(ordered.select(*SESSION_COLUMNS), root, fmt="csv", **CSV_OPTIONS)


# Marks a quoted empty field while reading, so that it can come back as ''
# while an unquoted empty field comes back as NULL.
_EMPTY_MARK = "\u0001"


def read_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Read a CSV export back with the session types."""
    texts = StructType([StructField(c, StringType()) for c in SESSION_COLUMNS])
    df = read_current(spark, root, texts, fmt="csv", multiLine="true", emptyValue=_EMPTY_MARK, **CSV_OPTIONS)
    rows = df.where(~F.col("session_start").eqNullSafe("session_start"))
    return rows.select(*[
        F.when(F.col(f.name) != _EMPTY_MARK, F.col(f.name)).when(F.col(f.name) == _EMPTY_MARK, F.lit(""))
        .cast(f.dataType).alias(f.name)
        for f in SESSION_SCHEMA.fields
    ])


def export_parquet(sessions: DataFrame, root: str) -> str:
    """Export all sessions as Parquet, replacing the earlier export; no order promised."""
    return write_version(sessions.select(*SESSION_COLUMNS), root)


def read_parquet_export(spark: SparkSession, root: str) -> DataFrame:
    return read_current(spark, root, SESSION_SCHEMA)


def publish_snapshot(
    sessions: DataFrame, target: str, generated_at: dt.datetime | None = None
) -> DataFrame:
    """Publish the Parquet session data to ``target``, then a manifest.

    The manifest (one JSON record with ``generated_at``) is written only after
    the data copy is committed; if the copy fails the error propagates and any
    earlier manifest stays as it was. Returns the manifest read back.
    """
    spark = sessions.sparkSession
    if generated_at is None:
        generated_at = dt.datetime.now(dt.timezone.utc)
    if generated_at.tzinfo is None:
        raise ValueError("generated_at must be zone-aware")
    write_version(sessions.select(*SESSION_COLUMNS), f"{target}/data")
    manifest = spark.createDataFrame([(generated_at,)], MANIFEST_SCHEMA).coalesce(1)
    write_version(manifest, f"{target}/manifest", fmt="json", timestampFormat=ZONED_FORMAT)
    return read_manifest(spark, target)


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    return read_current(spark, f"{target}/manifest", MANIFEST_SCHEMA, fmt="json", timestampFormat=ZONED_FORMAT)
