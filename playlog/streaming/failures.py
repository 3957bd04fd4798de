"""Failure streaks and alerts over poll outcomes that arrive in batches.

The state between two batches is a small table with a row per device: the time
of its last processed poll, the streak after it, and the time of its last
delivered alert. A poll older than the last processed one of its device is late
and changes nothing. Scripts have rows too, with the time of their last processed
result, and a late script failure raises no alert. All steps are
those of the batch operators, joins and aggregates, so a device with many polls
in one batch is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators import alerts as A
from playlog.sources.storage import stage

STATE_DDL = (
    "device_name string, last_ts timestamp_ntz, consecutive_failures long, last_notified timestamp_ntz, "
    "last_script_ts timestamp_ntz"
)


def without_late_scripts(outcomes: DataFrame, state: DataFrame) -> DataFrame:
    """``outcomes`` without script results older than the last processed one of their script."""
    reached = state.where("last_script_ts IS NOT NULL").select("device_name", F.col("last_script_ts").alias("_last"))
    late = (F.col("kind") == A.SCRIPT_KIND) & (F.col("ts") < F.col("_last"))
    return outcomes.join(reached, "device_name", "left").where(~F.coalesce(late, F.lit(False))).select(*outcomes.columns)


def continued_streaks(outcomes: DataFrame, state: DataFrame) -> DataFrame:
    """:func:`~playlog.operators.alerts.failure_streaks` of the polls in time, counted on from ``state``."""
    reached = state.select("device_name", F.col("last_ts").alias("_last"))
    in_time = outcomes.join(reached, "device_name", "left").where("_last IS NULL OR ts >= _last")
    streaks = stage(A.failure_streaks(in_time))
    # Successes come first at equal times, so only earlier failures follow on the saved streak.
    first_ok = streaks.where("ok").groupBy("device_name").agg(F.min("_us").alias("_ok"))
    saved = state.select("device_name", F.col("consecutive_failures").alias("_saved")).join(first_ok, "device_name", "left")
    before = F.when(F.col("_ok").isNull() | (F.col("_us") < F.col("_ok")), F.col("_saved"))
    total = F.col("consecutive_failures") + F.coalesce(before, F.lit(0))
    return streaks.join(saved, "device_name", "left").withColumn("consecutive_failures", total).select(*streaks.columns)


def next_state(
    state: DataFrame, streaks: DataFrame, alerts: DataFrame | None = None, outcomes: DataFrame | None = None
) -> DataFrame:
    """``state`` after the polls in ``streaks``, the alerts they raised and the script results in ``outcomes``."""
    last = streaks.groupBy("device_name").agg(
        F.max(F.struct("ts", (~F.col("ok")).alias("failed"), "consecutive_failures")).alias("_last")
    )
    old = state.withColumnRenamed("last_ts", "ts").withColumn("new", F.lit(False))
    rows = old.unionByName(
        last.select("device_name", "_last.ts", "_last.consecutive_failures", F.lit(True).alias("new")), True
    )
    if alerts is not None:
        sent = alerts.where("consecutive_failures IS NOT NULL AND delivered")
        rows = rows.unionByName(sent.select("device_name", F.col("ts").alias("last_notified")), True)
    if outcomes is not None:
        scripts = outcomes.where(F.col("kind") == A.SCRIPT_KIND)
        rows = rows.unionByName(scripts.select("device_name", F.col("ts").alias("last_script_ts")), True)
    polled = F.when(F.col("ts").isNotNull(), F.struct("new", "ts", "consecutive_failures"))
    latest = [F.max(c).alias(c) for c in ("last_notified", "last_script_ts")]
    return rows.groupBy("device_name").agg(F.max(polled).alias("_row"), *latest).select(
        "device_name", F.col("_row.ts").alias("last_ts"), "_row.consecutive_failures", "last_notified", "last_script_ts"
    )
