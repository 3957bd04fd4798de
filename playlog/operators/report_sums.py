"""Session reports from stored sums instead of sessions.

:func:`session_sums` reduces sessions to one row per device and day, media type,
episode and song. Sums of different sets of sessions can be stored apart and
read together: the reports here add them up and equal those of
:mod:`playlog.operators.reports`. What a report counts once, such as the devices
of a day, is a key of the sums, so it stays exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

from playlog.functions.expressions import exact_seconds, hours_from_seconds, minutes_from_seconds

#: What each kind of sum is kept by.
SUM_KEYS = {
    "device": ["date", "device_name"],
    "media_type": ["media_type"],
    "episode": ["series_name", "season", "episode"],
    "song": ["artist", "title"],
}
SUM_SCHEMA = StructType([
    StructField("kind", StringType()),
    StructField("date", DateType()),
    *[StructField(c, StringType()) for c in ("device_name", "media_type", "series_name")],
    *[StructField(c, IntegerType()) for c in ("season", "episode")],
    *[StructField(c, StringType()) for c in ("artist", "title")],
    StructField("num_sessions", LongType()),
    StructField("seconds", DecimalType(38, 6)),
])


def session_sums(sessions: DataFrame, *by: str) -> DataFrame:
    """Number and watch time of sessions for every kind of sum, apart for the columns ``by``."""
    keys = [c for columns in SUM_KEYS.values() for c in columns]
    counts = {
        "episode": F.col("series_name").isNotNull(),
        "song": (F.col("media_type") == "Music") & F.col("artist").isNotNull(),
        "media_type": F.col("media_type").isNotNull(),
    }

    def entry(kind: str) -> Column:
        held = [F.col(c) if c in SUM_KEYS[kind] else F.lit(None).cast(SUM_SCHEMA[c].dataType) for c in keys]
        row = F.struct(F.lit(kind).alias("kind"), *[value.alias(c) for c, value in zip(keys, held)])
        return F.when(counts[kind], row) if kind in counts else row

    dated = sessions.withColumn("date", F.to_date("session_start")).withColumn(
        "seconds", exact_seconds(F.col("watch_time_seconds"))
    )
    entries = dated.select(
        *by, "seconds",
        F.explode(F.array_compact(F.array(*[entry(kind) for kind in SUM_KEYS]))).alias("entry"),
    ).select(*by, "entry.*", "seconds")
    return entries.groupBy(*by, "kind", *keys).agg(
        F.count(F.lit(1)).alias("num_sessions"), F.sum("seconds").cast("decimal(38,6)").alias("seconds")
    ).select(*by, *SUM_SCHEMA.fieldNames())


def _of(sums: DataFrame, kind: str) -> DataFrame:
    return sums.where(F.col("kind") == kind)


def _hours() -> Column:
    return hours_from_seconds(F.sum("seconds")).alias("total_hours")


def _sessions(name: str = "num_sessions") -> Column:
    return F.sum("num_sessions").alias(name)


def watch_time_by_device(sums: DataFrame) -> DataFrame:
    return _of(sums, "device").groupBy("device_name").agg(_hours(), _sessions()).orderBy(
        F.desc("total_hours"), F.asc_nulls_last("device_name")
    )


def watch_time_by_media_type(sums: DataFrame) -> DataFrame:
    return _of(sums, "media_type").groupBy("media_type").agg(_hours(), _sessions()).orderBy(F.desc("total_hours"), "media_type")


def top_series(sums: DataFrame, k: int = 10) -> DataFrame:
    known = F.when(F.col("season").isNotNull() & F.col("episode").isNotNull(), F.struct("season", "episode"))
    return _of(sums, "episode").groupBy("series_name").agg(
        F.count_distinct(known).alias("num_episodes"), _hours(), _sessions()
    ).orderBy(F.desc("total_hours"), "series_name").limit(k)


def top_songs(sums: DataFrame, k: int = 10) -> DataFrame:
    minutes = minutes_from_seconds(F.sum("seconds")).alias("total_minutes")
    return _of(sums, "song").groupBy("artist", "title").agg(_sessions("play_count"), minutes).orderBy(
        F.desc("play_count"), "artist", F.asc_nulls_last("title")
    ).limit(k)


def daily_usage(sums: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    recent = _of(sums, "device").where(F.col("date") >= F.lit(as_of - dt.timedelta(days=days)))
    devices = F.count_distinct("device_name").alias("num_devices_used")
    return recent.groupBy("date").agg(_sessions(), _hours(), devices).orderBy(F.desc("date"))
