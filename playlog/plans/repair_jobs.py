"""Jobs that repair and migrate the stored log and report on data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlog.operators import quality as Q
from playlog.operators import repair as M
from playlog.plans.tables import table
from playlog.sources.repaired_log import RepairedLog
from playlog.sources.snapshots import conform_schema
from playlog.sources.storage import new_work_dir, write_version


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "now_playing")


def _mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "device_mapping")


def rewrite_snapshots(df: DataFrame, repairs, root: str) -> DataFrame:
    """Apply an ordered list of repairs and keep the days they change at ``root``; returns the repaired log.

    The input is only read. Days without a change are still read from it.
    """
    log = RepairedLog(df, root)
    log.repair(repairs)
    return log.read()


def backfill_device_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.backfill_device_model(_log(spark, data_dir), _mapping(spark, data_dir))


def repair_media_type_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.repair_media_type(_log(spark, data_dir))


def extract_user_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.extract_user_name(_log(spark, data_dir))


def strip_device_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.strip_device_prefix(_log(spark, data_dir))


def strip_model_prefix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.strip_model_prefix(_log(spark, data_dir))


def disambiguate_devices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.disambiguate_devices(_log(spark, data_dir))


def rewrite_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    mapping = _mapping(spark, data_dir)
    return rewrite_snapshots(
        _log(spark, data_dir), [lambda d: M.repair_chain(d, mapping)], new_work_dir(spark, "rewrite_snapshots")
    )


def device_info_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill models and media types, persist the repaired log and its rule counts."""
    run = new_work_dir(spark, "device_info_backfill")
    log, mapping = _log(spark, data_dir), _mapping(spark, data_dir)
    repaired = rewrite_snapshots(log, [lambda d: M.device_info_backfill(d, mapping)], f"{run}/log")
    write_version(Q.repair_audit(log, mapping), f"{run}/audit")
    return repaired


def user_name_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the older log, migrate account rows, persist, and report the steps' matches."""
    run = new_work_dir(spark, "user_name_migration")
    history = conform_schema(table(spark, data_dir, "now_playing_v2"), _log(spark, data_dir))
    migrated = rewrite_snapshots(history, [M.user_name_migration], f"{run}/log")
    write_version(Q.migration_matches(history), f"{run}/matches")
    write_version(Q.recent_app_snapshots(migrated), f"{run}/recent_app_snapshots")
    return migrated


def iphone_name_migration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count generic names, rename them per user, persist, and count again in the written log."""
    run = new_work_dir(spark, "iphone_name_migration")
    log = _log(spark, data_dir)
    renamed = rewrite_snapshots(log, [M.disambiguate_devices], f"{run}/log")
    write_version(Q.generic_names_before(log).unionByName(Q.generic_names_after(renamed)), f"{run}/counts")
    return renamed


def media_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.media_distribution(_log(spark, data_dir))


def media_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.media_share(_log(spark, data_dir))


def repair_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repair_audit(_log(spark, data_dir), _mapping(spark, data_dir))


def generic_device_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.generic_device_counts(_log(spark, data_dir))


def recent_app_snapshots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.recent_app_snapshots(_log(spark, data_dir))
