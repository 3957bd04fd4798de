"""Jobs over the snapshot log: reading, conforming, appending and ingesting polls."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import ingest as I
from playlog.operators.sessions import ACTIVE_STATES, filter_active
from playlog.plans.tables import table, table_path
from playlog.schemas import DEVICE_POLL_COLUMNS, SNAPSHOT_COLUMNS, V1_COLUMNS, V1_SCHEMA
from playlog.sources.log import SnapshotLog, newest_rows
from playlog.sources.snapshots import conform, conform_schema, read_snapshots
from playlog.sources.storage import new_work_dir, stage

LEGACY_DEVICE = "Living Room"


def batch_id_for(*parts: str) -> str:
    """A deterministic batch id, so that rerunning the same batch replaces it."""
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def read_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_snapshots(spark, table_path(data_dir, "now_playing"))


def conform_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_schema(
        table(spark, data_dir, "now_playing_v1"),
        table(spark, data_dir, "now_playing_v2"),
        table(spark, data_dir, "now_playing"),
    )


def log_over(spark: SparkSession, data_dir: str, name: str = "log") -> SnapshotLog:
    """The stored log as base history plus a fresh store for this run's appends."""
    return SnapshotLog(spark, new_work_dir(spark, name), base=[table(spark, data_dir, "now_playing")])


def append_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_over(spark, data_dir, "append_snapshots")
    log.append(table(spark, data_dir, "now_playing_v2"), batch_id_for(data_dir, "now_playing_v2"))
    return log.read_with_day()


def filter_known_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.filter_known_devices(table(spark, data_dir, "device_polls"), table(spark, data_dir, "devices"))


def normalize_device_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.normalize_device_polls(table(spark, data_dir, "device_polls"))


def filter_active_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_active(table(spark, data_dir, "now_playing"))


def infer_media_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.infer_media_type(table(spark, data_dir, "now_playing"))


def normalize_account_polls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.normalize_account_polls(table(spark, data_dir, "account_polls"))


def malformed_account_payloads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.malformed_account_payloads(table(spark, data_dir, "account_polls"))


def suppress_paused_device_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.suppress_paused_device(table(spark, data_dir, "now_playing"))


def suppress_paused_account_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.suppress_paused_account(table(spark, data_dir, "now_playing"))


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_snapshot(table(spark, data_dir, "now_playing"))


def latest_account_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.latest_account_snapshot(table(spark, data_dir, "now_playing"))


def pause_seeds(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the pause rules compare a batch's first rows with: the newest stored row per device, and per account.

    ``stored`` is a log or, at a fraction of the work, its
    :meth:`~playlog.sources.log.SnapshotLog.newest` rows. An account is a
    ``(device_name, user_name)`` pair with a user.
    """
    named = stored.where(F.col("device_name").isNotNull())
    return (
        newest_rows(named, ["device_name"]),
        newest_rows(named.where(F.col("user_name").isNotNull()), ["device_name", "user_name"]),
    )


def ingest_device_polls(polls: DataFrame, devices: DataFrame, log: SnapshotLog, batch_id: str) -> DataFrame:
    """Device polls into the log; returns the appended rows read back."""
    batch = stage(I.device_rows(polls, devices))
    kept = I.suppress_paused_device(batch, seeds=pause_seeds(log.newest())[0])
    log.append(kept, batch_id)
    return log.read_batch(batch_id)


def ingest_account_polls(raw: DataFrame, log: SnapshotLog, batch_id: str) -> DataFrame:
    """Account polls into the log; returns the appended rows read back."""
    batch = stage(I.account_rows(raw))
    kept = I.suppress_paused_account(batch, seeds=pause_seeds(log.newest())[1])
    log.append(kept, batch_id)
    return log.read_batch(batch_id)


def merged_poll_rows(
    polls: DataFrame, devices: DataFrame, raw: DataFrame, stored: DataFrame
) -> DataFrame:
    """One polling cycle's kept rows: account rows, then the device pause rule over both feeds.

    ``stored`` gives the rows before them, see :func:`pause_seeds`.
    """
    accounts = stage(I.account_rows(raw))
    device = stage(I.device_rows(polls, devices))
    device_seeds, account_seeds = pause_seeds(stored)
    kept_accounts = I.suppress_paused_account(accounts, seeds=account_seeds)
    merged = device.withColumn("_device", F.lit(True)).unionByName(
        kept_accounts.withColumn("_device", F.lit(False))
    )
    kept = I.suppress_paused_merged(merged, "_device", seeds=device_seeds)
    return kept.select(*SNAPSHOT_COLUMNS)


def ingest_polls(
    polls: DataFrame, devices: DataFrame, raw: DataFrame, log: SnapshotLog, batch_id: str
) -> DataFrame:
    """Device and account polls of one cycle appended as one batch; rerunning replaces it."""
    kept = merged_poll_rows(polls, devices, raw, log.newest())
    log.append(kept, batch_id)
    return log.read_batch(batch_id)


def device_poll_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_over(spark, data_dir, "device_poll_ingest")
    return ingest_device_polls(
        table(spark, data_dir, "device_polls"), table(spark, data_dir, "devices"), log,
        batch_id_for(data_dir, "device_polls"),
    )


def account_poll_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_over(spark, data_dir, "account_poll_ingest")
    return ingest_account_polls(table(spark, data_dir, "account_polls"), log, batch_id_for(data_dir, "account_polls"))


def poll_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = log_over(spark, data_dir, "poll_ingest")
    return ingest_polls(
        table(spark, data_dir, "device_polls"),
        table(spark, data_dir, "devices"),
        table(spark, data_dir, "account_polls"),
        log,
        batch_id_for(data_dir, "device_polls", "account_polls"),
    )


def legacy_ingest(polls: DataFrame, log: SnapshotLog, device: str, batch_id: str) -> DataFrame:
    """The single-device poller: one device's polls into the 14-column log, no inference."""
    rows = filter_active(I.normalize_device_polls(polls.where(F.col("device_name") == device)))
    kept = I.suppress_paused_device(rows, seeds=pause_seeds(log.newest())[0])
    log.append(kept, batch_id)
    return log.read_batch(batch_id).select(*V1_COLUMNS)


def legacy_device_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    log = SnapshotLog(
        spark, new_work_dir(spark, "legacy_device_ingest"), base=[table(spark, data_dir, "now_playing_v1")],
        schema=V1_SCHEMA,
    )
    return legacy_ingest(table(spark, data_dir, "device_polls"), log, LEGACY_DEVICE, batch_id_for(data_dir, "legacy"))


def device_poll_rejects(polls: DataFrame, devices: DataFrame, stored: DataFrame) -> DataFrame:
    """Device polls that device ingest does not append, with the first check they fail."""
    orig = F.struct(*[F.col(c) for c in DEVICE_POLL_COLUMNS]).alias("_orig")
    tagged = polls.select("*", orig)
    names = I.known_devices(devices)
    unknown = tagged.join(names, "device_name", "left_anti").withColumn("reason", F.lit("unknown_device"))
    known = tagged.join(names, "device_name", "left_semi")
    norm = I.normalize_device_polls(known, keep=("_orig",))
    inactive = norm.where(~F.coalesce(F.col("state").isin(*ACTIVE_STATES), F.lit(False))).withColumn(
        "reason", F.lit("inactive_state")
    )
    active = I.infer_media_type(filter_active(norm))
    marked = I.mark_repeated_pauses(
        active, ["device_name"], I.DEVICE_PAUSE_IDENTITY, seeds=pause_seeds(stored)[0]
    )
    repeated = marked.where(F.col("repeated_pause")).withColumn("reason", F.lit("repeated_pause"))
    out = [d.select(*[F.col(f"_orig.{c}").alias(c) for c in DEVICE_POLL_COLUMNS], "reason")
           for d in (unknown, inactive, repeated)]
    return out[0].unionByName(out[1]).unionByName(out[2])


def device_poll_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_poll_rejects(
        table(spark, data_dir, "device_polls"), table(spark, data_dir, "devices"),
        log_over(spark, data_dir, "device_poll_rejects").newest(),
    )
