"""The snapshot log: reading by name, conforming generations and appending batches.

Layout: ``<log>/day=<date>/batch=<attempt>/part-*.parquet`` plus a marker per
committed attempt in ``<log>/_batches``. Day partitions let date filters prune
files; only attempts with a marker belong to the log. :func:`compact_snapshots`
merges the small files of many appends into an attempt that stands for them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from playlog.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from playlog.sources.storage import has_data_files, list_names, read_text_file, write_text_file

#: Stands between a batch and the name of one attempt to write it.
ATTEMPT = "~"
#: What attempts that merge others are called, and the column that keeps the batch of each of their rows.
MERGED, ORIGIN = "merged", "appended_as"


# The three log generations combined by name, over ``now_playing_v1``,
# ``now_playing_v2`` and ``now_playing``; the tests compare conform_schema with it.
CONFORM_SCHEMA_SQL = """
SELECT ts, device_name, address, CAST(NULL AS VARCHAR) AS device_model, state, app, title, artist, album,
       series_name, season, episode, media_type, position, duration, CAST(NULL AS VARCHAR) AS user_name
FROM now_playing_v1
UNION ALL
SELECT ts, device_name, address, device_model, state, app, title, artist, album,
       series_name, season, episode, media_type, position, duration, CAST(NULL AS VARCHAR) AS user_name
FROM now_playing_v2
UNION ALL
SELECT ts, device_name, address, device_model, state, app, title, artist, album,
       series_name, season, episode, media_type, position, duration, user_name
FROM now_playing
"""


def conform_columns(df: DataFrame, schema=SNAPSHOT_SCHEMA) -> list[Column]:
    """Columns of ``schema`` taken from ``df`` by name; missing ones are typed NULLs."""
    present = set(df.columns)
    cols: list[Column] = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cols


def conform(df: DataFrame, schema=SNAPSHOT_SCHEMA) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name; missing columns become typed NULLs."""
    return df.select(*conform_columns(df, schema))


def conform_schema(*dfs: DataFrame) -> DataFrame:
    """Lift every log generation to the 16 current columns and union them, repeats kept."""
    if not dfs:
        raise ValueError("conform_schema needs at least one DataFrame")
    out = conform(dfs[0])
    for df in dfs[1:]:
        out = out.unionByName(conform(df))
    return out


def read_snapshots(spark: SparkSession, path: str, create: bool = True) -> DataFrame:
    """Scan the snapshot log at ``path`` with its fixed schema, binding columns by name.

    A missing store, or one without data files, reads as an empty typed table
    and (with ``create``) is created empty.
    """
    if not has_data_files(spark, path):
        if create:
            spark.createDataFrame([], SNAPSHOT_SCHEMA).write.mode("append").parquet(path)
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def append_snapshots(
    df: DataFrame, path: str, batch_id: str | None = None, schema: StructType = SNAPSHOT_SCHEMA
) -> str:
    """Append rows of any log generation to the store at ``path``, by column name.

    Rows go into ``day`` partitions; see :func:`append_batch` for what makes an
    append whole and safe to repeat. Returns the batch id.
    """
    batch_id = batch_id or uuid.uuid4().hex
    # Range partitioning on (day, ts) gives each task a contiguous stretch of
    # time: few files per day, and a day that holds most rows is still split.
    rows = conform(df, schema).withColumn("day", F.to_date("ts")).repartitionByRange("day", "ts")
    append_batch(rows, path, batch_id, ["day"])
    return batch_id


def append_batch(df: DataFrame, path: str, batch_id: str, partitions: list[str] | None = None) -> None:
    """Add one batch to the store at ``path``, whole or not at all.

    Every attempt writes below a name of its own, and a marker written after the
    data makes it part of the store. What an interrupted attempt leaves behind
    has no marker and is never read; a batch that has one is not written again.
    """
    spark = df.sparkSession
    if batch_value(batch_id) in committed_attempts(spark, path):
        return
    attempt = f"{batch_value(batch_id)}{ATTEMPT}{uuid.uuid4().hex[:12]}"
    df.withColumn("batch", F.lit(attempt)).write.mode("append").partitionBy(*(partitions or []), "batch").parquet(path)
    write_text_file(spark, f"{path}/_batches/{attempt}", attempt)


def committed_attempts(spark: SparkSession, path: str) -> dict[str, str]:
    """The attempt that counts for each committed batch; of two that raced, the first by name."""
    found: dict[str, str] = {}
    for attempt in list_names(spark, f"{path}/_batches"):
        batch = attempt.rpartition(ATTEMPT)[0]
        if batch != MERGED:
            found.setdefault(batch, attempt)
    return found


def live_attempts(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The attempts that readers take, each with the batches whose rows it holds.

    Of merges that raced for the same batches the first by name counts, and
    batches without a merge stand for themselves, so every row is read once.
    """
    single = committed_attempts(spark, path)
    live: dict[str, list[str]] = {}
    for attempt in list_names(spark, f"{path}/_batches"):
        if attempt.startswith(MERGED + ATTEMPT):
            held = read_text_file(spark, f"{path}/_merged/{attempt}").splitlines()
            if all(b in single for b in held):
                live[attempt] = held
                for b in held:
                    del single[b]
    return live | {attempt: [batch] for batch, attempt in single.items()}


def compact_snapshots(spark: SparkSession, path: str, schema: StructType = SNAPSHOT_SCHEMA) -> None:
    """Merge the files of all batches appended since the last merge into few per day.

    The merged rows are written beside the old files, and one marker switches
    readers over: they see every row once before, during and after, rows
    appended meanwhile included. A failed run leaves nothing that is read.
    Earlier merges are not rewritten, so a run costs what was appended since.
    The old files stay for readers that still use them; those below folders
    that :func:`live_attempts` does not name may be deleted once these are done.
    """
    held = sorted(b for a, batches in live_attempts(spark, path).items() if not a.startswith(MERGED) for b in batches)
    if len(held) < 2:
        return
    attempt = f"{MERGED}{ATTEMPT}{uuid.uuid4().hex[:12]}"
    rows = read_batches(spark, path, store_schema(schema), held).withColumnRenamed("batch", ORIGIN)
    rows = rows.withColumn("batch", F.lit(attempt)).repartitionByRange("day", "ts")
    rows.write.mode("append").partitionBy("day", "batch").parquet(path)
    write_text_file(spark, f"{path}/_merged/{attempt}", "\n".join(held))
    write_text_file(spark, f"{path}/_batches/{attempt}", attempt)


def batch_value(batch_id: str) -> str:
    """The stored ``batch`` value of a batch id (a prefix keeps it textual)."""
    return f"b-{batch_id}"


def store_schema(schema: StructType = SNAPSHOT_SCHEMA) -> StructType:
    """Schema of a log store: the log columns plus its ``day`` and ``batch`` partitions."""
    return StructType(schema.fields + [StructField("day", DateType()), StructField("batch", StringType())])


def read_batches(
    spark: SparkSession, path: str, schema: StructType, only: list[str] | None = None
) -> DataFrame:
    """The committed batches of a store, all or ``only`` those named; ``schema`` includes its partitions, ``batch`` last."""
    live = live_attempts(spark, path)
    attempts = sorted(a for a, held in live.items() if only is None or set(held) & set(only))
    if not attempts or not has_data_files(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(StructType([StructField(ORIGIN, StringType()), *schema.fields])).parquet(path)
    batch = F.coalesce(ORIGIN, F.substring_index("batch", ATTEMPT, 1))
    rows = stored.where(F.col("batch").isin(attempts)).withColumn("batch", batch).select(*schema.fieldNames())
    return rows if only is None else rows.where(F.col("batch").isin(only))


def read_store(spark: SparkSession, path: str, schema: StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """A log store read with its declared schema; a store without batches reads as empty."""
    return read_batches(spark, path, store_schema(schema))


def read_batch(spark: SparkSession, path: str, batch_id: str, schema: StructType = SNAPSHOT_SCHEMA) -> DataFrame:
    """The rows one append wrote, in the log columns."""
    return conform(read_batches(spark, path, store_schema(schema), [batch_value(batch_id)]), schema)


__all__ = [
    "SNAPSHOT_COLUMNS",
    "append_snapshots",
    "compact_snapshots",
    "conform",
    "conform_schema",
    "read_batch",
    "read_snapshots",
]
