"""Sessions, hours in use and device outages per household.

A device is a name within a household here, so that names which many
households share (``Living Room``) stay apart. Devices without a household
count as those of one household whose id is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import MICROS_PER_MINUTE, epoch_micros, rounded_ratio
from playlog.operators import sessions as S
from playlog.operators.alerts import DEFAULT_THRESHOLD, DEVICE_KIND
from playlog.schemas import MEDIA_KEY, SESSION_COLUMNS

MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _device() -> Column:
    """The device within its household, to stand where other operators expect a name."""
    return F.struct("household_id", "device_name")


def household_sessions(log: DataFrame) -> DataFrame:
    """:func:`~playlog.operators.sessions.sessionize` per household device, with ``household_id`` in front."""
    found = S.sessionize(log.withColumn("device_name", _device()))
    return found.select("device_name.household_id", "device_name.device_name", *SESSION_COLUMNS[1:])


def double_logged_sessions(sessions: DataFrame, slack_minutes: int = 10) -> DataFrame:
    """Pairs of an account's and a device's session that log the same music of a household.

    They share household, title and artist, and neither starts more than
    ``slack_minutes`` after the other's end. Sessions meet by the days they
    touch, so one often played title is spread over many tasks; a pair is kept
    on the day of its later start only.
    """
    same = ["household_id", "title", "artist"]
    slack = F.make_dt_interval(mins=F.lit(slack_minutes))
    music = sessions.dropna(subset=same).withColumn("until", F.col("session_end") + slack)
    days = F.explode(F.sequence(F.to_date("session_start"), F.to_date("until"))).alias("day")

    def side(rows: DataFrame, name: str, *more: str) -> DataFrame:
        return rows.select(
            *same, *more, days, F.col("until").alias(f"{name}_until"), F.col("session_start").alias(f"{name}_start"),
            F.col("watch_time_seconds").alias(f"{name}_seconds"),
            F.col("device_name").alias("device_name" if name == "device" else "account_device"),
        )

    accounts = side(music.where("user_name IS NOT NULL"), "account", "user_name")
    devices = side(music.where("user_name IS NULL"), "device")
    return (
        accounts.join(devices, [*same, "day"])
        .where("account_start <= device_until AND device_start <= account_until")
        .where(F.col("day") == F.to_date(F.greatest("account_start", "device_start")))
        .select(*same, "user_name", "account_device", "account_start", "account_seconds",
                "device_name", "device_start", "device_seconds")
    )


def household_active_hours(log: DataFrame) -> DataFrame:
    """Per household and date: hours with any device in use, and the most devices in use at once.

    A device is in use from one log row to the next unless the gap would start
    a new session, whatever it plays. Uses are cut at full hours: hours in use
    add up and the peak is the highest of the hours, so no task needs to hold
    more than one hour of a household.
    """
    media = {c: F.lit(None).cast(log.schema[c].dataType) for c in MEDIA_KEY if c != "device_name"}
    runs = S.session_rollup(log.withColumns({"device_name": _device(), **media}))
    uses = runs.groupBy("device_name", "session_id").agg(
        epoch_micros(F.min("session_start")).alias("start"), epoch_micros(F.max("session_end")).alias("end")
    )
    hour = lambda c: F.floor(F.col(c) / F.lit(MICROS_PER_HOUR)).cast("long")
    opens = F.col("hour") * MICROS_PER_HOUR
    changes = (
        uses.select("device_name.household_id", "start", "end", F.explode(F.sequence(hour("start"), hour("end"))).alias("hour"))
        .select("household_id", "hour", F.explode(F.array(
            F.struct(F.greatest("start", opens).alias("at"), F.lit(1).alias("change")),
            F.struct(F.least("end", opens + MICROS_PER_HOUR).alias("at"), F.lit(-1).alias("change")),
        )).alias("c"))
        .select("household_id", "hour", "c.*")
    )
    # Both ends belong to a use, so at one instant starts come before ends.
    order = Window.partitionBy("household_id", "hour").orderBy("at", F.desc("change"))
    counted = changes.withColumn("devices", F.sum("change").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "lasts", F.lead("at").over(order) - F.col("at")
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("hour") / 24).cast("int"))
    return counted.groupBy("household_id", day.alias("date")).agg(
        rounded_ratio(F.sum(F.when(F.col("devices") > 0, F.col("lasts")).otherwise(0)), F.lit(MICROS_PER_HOUR), 2).alias("active_hours"),
        F.max("devices").cast("long").alias("peak_devices"),
    )


def failure_runs(outcomes: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Every unbroken run of failed polls of a device, with the success that ends it.

    A poll belongs to the run numbered by the successes before it. Successes
    are counted within a time bucket and carried over from a summary with one
    row per device and bucket, so no task holds all polls of a device.
    """
    polls = outcomes.where(F.col("kind") == DEVICE_KIND).select(
        _device().alias("device"), "ts", "ok", "error", epoch_micros("ts").alias("_us")
    ).withColumn("bucket", F.floor(F.col("_us") / F.lit(bucket_minutes * MICROS_PER_MINUTE)))
    success = F.col("ok").cast("long")
    within = Window.partitionBy("device", "bucket").orderBy("ts", F.desc("ok")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("device").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = polls.groupBy("device", "bucket").agg(F.sum(success).alias("n")).select(
        "device", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    numbered = polls.withColumn("run", F.sum(success).over(within) - success).join(carried, ["device", "bucket"])
    failed = F.when(~F.col("ok"), F.col("ts"))
    newest = F.max(F.when(~F.col("ok") & F.col("error").isNotNull(), F.struct("ts", "error")))
    return numbered.groupBy("device", (F.col("before") + F.col("run")).alias("run")).agg(
        F.min(failed).alias("outage_start"), F.max(failed).alias("outage_end"),
        F.max(F.when(F.col("ok"), F.col("ts"))).alias("recovered_at"),
        F.count(failed).alias("failed_polls"), newest["error"].alias("latest_error"),
    ).where("failed_polls > 0").drop("run")


def device_outages(outcomes: DataFrame, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Runs of at least ``threshold`` failures, with how many devices of the household were down meanwhile.

    Outages of a household meet by the hours they touch, to count the devices;
    that work grows with how many of its devices fail together.
    """
    outages = failure_runs(outcomes).where(F.col("failed_polls") >= threshold).withColumn(
        "household", F.struct("device.household_id")
    )
    hour = lambda c: F.floor(epoch_micros(c) / F.lit(MICROS_PER_HOUR))
    hours = outages.select(
        "household", "device", "outage_start", "outage_end",
        F.explode(F.sequence(hour("outage_start"), hour("outage_end"))).alias("hour"),
    )
    others = hours.select(
        "household", "hour", F.col("device").alias("other"), F.col("outage_start").alias("a"), F.col("outage_end").alias("b")
    )
    down = (
        hours.join(others, ["household", "hour"]).where("a <= outage_end AND b >= outage_start")
        .groupBy("device", "outage_start").agg(F.count_distinct("other").alias("devices_down"))
    )
    sizes = outcomes.where(F.col("kind") == DEVICE_KIND).select("household_id", "device_name").distinct().groupBy(
        F.struct("household_id").alias("household")
    ).agg(F.count("*").alias("household_devices"))
    return outages.join(down, ["device", "outage_start"]).join(sizes, "household").select(
        "device.*", "outage_start", "outage_end", "recovered_at", "failed_polls", "latest_error",
        "devices_down", "household_devices",
    )
