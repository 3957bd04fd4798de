"""Sessionization: group active snapshots into viewing and listening sessions.

A session belongs to one media key ``K = (device_name, title, series_name,
season, episode, artist, album)``; NULL key parts match each other. Rows of a
key are taken in time order and a new session starts at the key's first
timestamp or where the gap to the previous distinct timestamp exceeds the
threshold of the later row (45 minutes for ``YouTube TV``, 30 for ``Video``,
else 10). Session numbers count starts within the key.

Scale design
------------
A plain ``Window.partitionBy(K)`` sends every row of a key to one task, and one
key (a live channel on a generic device name) can hold a large share of the
log. Here the ordered work runs per ``(K, time bucket)`` instead:

1. rows are hash-partitioned on ``(K, bucket)`` and summed up per bin, which is
   as long as the smallest threshold and so holds no break;
2. within a bucket the gaps between bins number local breaks, and bins are
   rolled up into partial sessions per ``(K, bucket, media_type, local number)``;
3. a per-``(K, bucket)`` summary (one row per key and bucket, bounded by the
   history length, not by row count) carries the previous bucket's last time
   and the running session count across buckets;
4. partial sessions take their global number from the summary and merge with a
   partial-then-final aggregate.

Only step 1 shuffles raw rows; everything after works on partial sessions.
Results do not depend on the bucket width, which only trades task size for
summary size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import (
    MICROS_PER_MINUTE,
    epoch_micros,
    latest_non_null,
    merge_latest,
    micros_between,
)
from playlog.schemas import MEDIA_KEY, SESSION_COLUMNS, SNAPSHOT_COLUMNS

ACTIVE_STATES = ("Playing", "Paused")
# Attributes that a session takes from its newest row where they are set.
LATEST_ATTRIBUTES = ("app", "user_name", "address", "device_model")
DEFAULT_BUCKET_MINUTES = 60
DEFAULT_MIN_WATCH_SECONDS = 30.0


@dataclass(frozen=True)
class GapRules:
    """Session gap thresholds in minutes; the first matching rule wins."""

    app_minutes: tuple[tuple[str, int], ...] = (("YouTube TV", 45),)
    media_type_minutes: tuple[tuple[str, int], ...] = (("Video", 30),)
    default_minutes: int = 10

    def threshold_minutes(self) -> Column:
        expr = None
        for app, minutes in self.app_minutes:
            cond = F.col("app") == F.lit(app)
            expr = F.when(cond, F.lit(minutes)) if expr is None else expr.when(cond, F.lit(minutes))
        for media_type, minutes in self.media_type_minutes:
            cond = F.col("media_type") == F.lit(media_type)
            expr = F.when(cond, F.lit(minutes)) if expr is None else expr.when(cond, F.lit(minutes))
        default = F.lit(self.default_minutes)
        return (default if expr is None else expr.otherwise(default)).cast("int")

    def smallest_minutes(self) -> int:
        return min(self.default_minutes, *[minutes for _, minutes in self.app_minutes + self.media_type_minutes])


DEFAULT_RULES = GapRules()


def filter_active(df: DataFrame) -> DataFrame:
    """Keep rows whose state is exactly ``Playing`` or ``Paused``."""
    return df.where(F.col("state").isin(*ACTIVE_STATES))


def _bucket_rows(df: DataFrame, rules: GapRules, bucket_minutes: int) -> DataFrame:
    """Active rows with their media key, bucket, threshold and in-bucket breaks."""
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    part = ["_mk", "_b"]
    # Among rows sharing a timestamp the one with the smallest threshold takes
    # the gap to the previous timestamp; the others see a gap of zero.
    w_lag = Window.partitionBy(*part).orderBy("_us", "_thr")
    # Default RANGE frame: rows sharing a timestamp share a number.
    w_run = Window.partitionBy(*part).orderBy("_us")
    threshold_us = F.col("_thr").cast("long") * F.lit(MICROS_PER_MINUTE)
    return (
        filter_active(df)
        .withColumn("_mk", media_key())
        .withColumn("_b", F.expr(f"{_micros_sql()} div {bucket_us}"))
        # What the other columns tell is added after the shuffle.
        .repartition("_mk", "_b")
        .withColumn("_us", epoch_micros("ts"))
        .withColumn("_thr", rules.threshold_minutes())
        .withColumn("_prev_us", F.lag("_us").over(w_lag))
        .withColumn("_prev_ts", F.lag("ts").over(w_lag))
        .withColumn(
            "_brk",
            F.when(F.col("_prev_us").isNotNull() & ((F.col("_us") - F.col("_prev_us")) > threshold_us), 1)
            .otherwise(0),
        )
        .withColumn("_lsid", F.sum("_brk").over(w_run))
    )


def _binned(df: DataFrame, rules: GapRules, bucket_minutes: int) -> DataFrame:
    """Active rows summed up per media key and bin, a stretch of time too short to hold a break.

    What a session takes from its newest row is part of the group, so these sums need
    no sorting. All rows of a media key and bucket are in one partition afterwards.
    """
    bin_us = max(rules.smallest_minutes() * MICROS_PER_MINUTE, 1)
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    micros = epoch_micros("ts")
    return (
        filter_active(df)
        .withColumn("_mk", media_key())
        .withColumn("_b", F.expr(f"{_micros_sql()} div {bucket_us}"))
        .repartition("_mk", "_b")
        .withColumn("_bin", micros - F.pmod(micros, F.lit(bin_us)))
        .groupBy("_mk", "_b", "_bin", "media_type", *LATEST_ATTRIBUTES)
        .agg(
            F.min("ts").alias("_start"),
            F.max("ts").alias("_end"),
            F.max("position").alias("_maxpos"),
            F.min("position").alias("_minpos"),
            F.max("duration").alias("_maxdur"),
            F.count(F.lit(1)).alias("_n"),
        )
    )


def bucket_partials(
    df: DataFrame, rules: GapRules = DEFAULT_RULES, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Partial sessions per ``(K, bucket, media_type, local number)``.

    A partial depends only on the rows of its own key and bucket, so a stored
    set of partials can be refreshed bucket by bucket (:func:`refresh_partials`).
    Columns: ``_mk`` (the media key as a struct), ``_b``, ``media_type``,
    ``_lsid`` and the partial aggregates.
    """
    # The first row of a bin has only earlier bins before it. Others overlap with it, so they see no gap.
    in_order = Window.partitionBy("_mk", "_b").orderBy("_start_us", "_thr")
    gap = F.col("_start_us") - F.col("_prev_us")
    rows = (
        _binned(df, rules, bucket_minutes)
        .withColumn("_start_us", epoch_micros("_start"))
        .withColumn("_end_us", epoch_micros("_end"))
        .withColumn("_thr", rules.threshold_minutes())
        .withColumn("_prev_us", F.max("_end_us").over(in_order.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("_brk", F.when(gap > F.col("_thr").cast("long") * F.lit(MICROS_PER_MINUTE), 1).otherwise(0))
        .withColumn("_lsid", F.sum("_brk").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return rows.groupBy("_mk", "_b", "media_type", "_lsid").agg(
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
        F.min("_start_us").alias("_start_us"),
        F.max("_end_us").alias("_end_us"),
        F.max("_maxpos").alias("_maxpos"),
        F.min("_minpos").alias("_minpos"),
        F.max("_maxdur").alias("_maxdur"),
        F.sum("_n").alias("_n"),
        # Set only on the partial holding the bucket's first row.
        F.max(F.when(F.col("_prev_us").isNull(), F.col("_thr"))).alias("_first_thr"),
        *[latest_non_null(c, "_end_us").alias(f"_l_{c}") for c in LATEST_ATTRIBUTES],
    )


def number_partials(partial: DataFrame) -> DataFrame:
    """Give partial sessions their global session numbers.

    A break needs a gap longer than the smallest threshold, so a media key has
    at most a handful of partial sessions per bucket and this per-key window is
    bounded by the length of the history, not by the key's row count.
    """
    marker = F.col("_first_thr").isNotNull()
    # The partial with the bucket's first row stands before the others of its bucket.
    in_order = Window.partitionBy("_mk").orderBy("_b", "_lsid", F.col("_first_thr").asc_nulls_last())
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    threshold_us = F.col("_first_thr").cast("long") * F.lit(MICROS_PER_MINUTE)
    after_gap = F.col("_prev_end_us").isNull() | ((F.col("_start_us") - F.col("_prev_end_us")) > threshold_us)
    # Partials of several media types may share a local number; the first of them counts.
    next_local = (F.col("_lsid") > 0) & ((F.col("_prev_lsid") != F.col("_lsid")) | (F.col("_prev_b") != F.col("_b")))
    return (
        partial.withColumn("_prev_end_us", F.max("_end_us").over(earlier))
        .withColumn("_prev_end", F.max("_end").over(earlier))
        .withColumn("_prev_b", F.lag("_b").over(in_order))
        .withColumn("_prev_lsid", F.lag("_lsid").over(in_order))
        .withColumn("_starts", F.when(F.when(marker, after_gap).otherwise(next_local), 1).otherwise(0))
        .withColumn("_sid", F.sum("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    )


def _partial_sessions(df: DataFrame, rules: GapRules, bucket_minutes: int) -> DataFrame:
    return number_partials(bucket_partials(df, rules, bucket_minutes))


def media_key() -> Column:
    """The media key of a log or session row as one struct (NULL parts compare equal)."""
    return F.struct(*[F.col(c) for c in MEDIA_KEY])


def touched_buckets(rows: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Distinct ``(_mk, _b)`` of the active rows in ``rows``."""
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    return (
        filter_active(rows)
        .select(media_key().alias("_mk"), F.expr(f"{_micros_sql()} div {bucket_us}").alias("_b"))
        .distinct()
    )


def _micros_sql() -> str:
    return "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', ts)"


def refresh_partials(
    stored: DataFrame,
    log_rows: DataFrame,
    new_rows: DataFrame,
    rules: GapRules = DEFAULT_RULES,
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
    touched: DataFrame | None = None,
) -> DataFrame:
    """Stored partials with every bucket that ``new_rows`` touch rebuilt from ``log_rows``.

    ``log_rows`` must already hold ``new_rows``. Only rows of touched buckets
    are read back and re-partialized; other partials are kept as stored.
    ``touched`` gives the :func:`touched_buckets` of the new rows if they are known.
    """
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    if touched is None:
        touched = touched_buckets(new_rows, bucket_minutes)
    history = (
        filter_active(log_rows)
        .withColumn("_mk", media_key())
        .withColumn("_b", F.expr(f"{_micros_sql()} div {bucket_us}"))
        .join(touched, ["_mk", "_b"], "left_semi")
        .drop("_mk", "_b")
    )
    fresh = bucket_partials(history, rules, bucket_minutes)
    kept = stored.join(touched, ["_mk", "_b"], "left_anti")
    return kept.unionByName(fresh.select(*kept.columns))


def sessions_from_partials(
    partials: DataFrame, min_watch_seconds: float | None = DEFAULT_MIN_WATCH_SECONDS
) -> DataFrame:
    """The session table of a set of partial sessions (all partials of each key present)."""
    sessions = _with_metrics(_merge(number_partials(partials)))
    if min_watch_seconds is not None:
        sessions = sessions.where(F.col("watch_time_seconds") >= F.lit(float(min_watch_seconds)))
    return sessions.select(*_session_columns())


def refresh_sessions(
    stored_sessions: DataFrame, partials: DataFrame, new_rows: DataFrame,
    min_watch_seconds: float | None = DEFAULT_MIN_WATCH_SECONDS,
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """Sessions after new rows: keys they touch are renumbered from their (refreshed) partials.

    Sessions of keys without new active rows are kept as stored.
    """
    keys = touched_buckets(new_rows, bucket_minutes).select("_mk").distinct()
    renewed = sessions_from_partials(partials.join(keys, "_mk", "left_semi"), min_watch_seconds)
    kept = stored_sessions.withColumn("_mk", media_key()).join(keys, "_mk", "left_anti").drop("_mk")
    return kept.unionByName(renewed)


def _numbered_rows(df: DataFrame, rules: GapRules, bucket_minutes: int) -> DataFrame:
    """Every active row with its previous timestamp, break flag and session number."""
    rows = _bucket_rows(df, rules, bucket_minutes)
    buckets = (
        _partial_sessions(df, rules, bucket_minutes)
        .where(F.col("_first_thr").isNotNull())
        .select(
            "_mk",
            "_b",
            F.col("_prev_end").alias("_bprev_ts"),
            F.col("_starts").alias("_bstart"),
            F.col("_sid").alias("_base"),
        )
    )
    first = F.col("_prev_us").isNull()
    return (
        rows.join(buckets, ["_mk", "_b"])
        .withColumn("prev_ts", F.when(first, F.col("_bprev_ts")).otherwise(F.col("_prev_ts")))
        .withColumn("is_new_session", F.when(first, F.col("_bstart")).otherwise(F.col("_brk")).cast("int"))
        .withColumn("session_id", (F.col("_base") + F.col("_lsid")).cast("long"))
    )


def snapshot_gaps(df: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Active rows with ``prev_ts`` and fractional ``gap_minutes`` within the media key."""
    rows = _numbered_rows(df, DEFAULT_RULES, bucket_minutes)
    return rows.select(*SNAPSHOT_COLUMNS, "prev_ts", _gap_minutes())


def session_breaks(
    df: DataFrame, rules: GapRules = DEFAULT_RULES, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """``snapshot_gaps`` plus the row's threshold and whether it starts a session."""
    rows = _numbered_rows(df, rules, bucket_minutes)
    return rows.select(
        *SNAPSHOT_COLUMNS, "prev_ts", _gap_minutes(), F.col("_thr").alias("threshold_minutes"), "is_new_session"
    )


def session_ids(
    df: DataFrame, rules: GapRules = DEFAULT_RULES, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """``session_breaks`` plus the session number within the media key."""
    rows = _numbered_rows(df, rules, bucket_minutes)
    return rows.select(
        *SNAPSHOT_COLUMNS,
        "prev_ts",
        _gap_minutes(),
        F.col("_thr").alias("threshold_minutes"),
        "is_new_session",
        "session_id",
    )


def _gap_minutes() -> Column:
    return (micros_between(F.col("prev_ts"), F.col("ts")) / F.lit(float(MICROS_PER_MINUTE))).alias("gap_minutes")


def _merged_sessions(df: DataFrame, rules: GapRules, bucket_minutes: int) -> DataFrame:
    """One row per ``(K, media_type, session_id)`` with internal aggregate columns."""
    return _merge(_partial_sessions(df, rules, bucket_minutes))


def _merge(numbered: DataFrame) -> DataFrame:
    return (
        numbered
        .groupBy("_mk", "media_type", "_sid")
        .agg(
            F.min("_start").alias("session_start"),
            F.max("_end").alias("session_end"),
            F.min("_start_us").alias("_start_us"),
            F.max("_end_us").alias("_end_us"),
            F.max("_maxpos").alias("max_position"),
            F.min("_minpos").alias("min_position"),
            F.max("_maxdur").alias("max_duration"),
            F.sum("_n").alias("num_entries"),
            *[merge_latest(f"_l_{c}").alias(f"_l_{c}") for c in LATEST_ATTRIBUTES],
        )
    )


def _key_columns() -> list[Column]:
    return [F.col(f"_mk.{c}").alias(c) for c in MEDIA_KEY]


def session_rollup(
    df: DataFrame, rules: GapRules = DEFAULT_RULES, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """One row per session and media type: times, positions, counts and latest attributes."""
    merged = _merged_sessions(df, rules, bucket_minutes)
    return merged.select(
        "_mk.device_name", "_mk.title", "_mk.artist", "_mk.album", "_mk.series_name",
        "_mk.season", "_mk.episode", "media_type",
        F.col("_sid").alias("session_id"),
        *[F.col(f"_l_{c}.v").alias(c) for c in LATEST_ATTRIBUTES],
        "session_start", "session_end", "max_position", "min_position", "max_duration",
        "num_entries",
    )


def _with_metrics(merged: DataFrame) -> DataFrame:
    watch = (
        F.when((F.col("num_entries") == 1) & F.col("max_duration").isNotNull(), F.col("max_duration"))
        .when(F.col("max_position").isNotNull(), F.col("max_position") - F.col("min_position"))
        .otherwise((F.col("_end_us") - F.col("_start_us")) / F.lit(1e6))
    )
    completion = F.when(
        (F.col("max_duration") > 0) & F.col("max_position").isNotNull(),
        F.round(F.lit(100.0) * F.col("max_position") / F.col("max_duration"), 1),
    )
    return merged.withColumn("watch_time_seconds", watch.cast("double")).withColumn(
        "completion_pct", completion.cast("double")
    )


def _session_columns() -> list[Column]:
    return [
        "_mk.device_name", "_mk.title", "_mk.artist", "_mk.album", "_mk.series_name",
        "_mk.season", "_mk.episode", "media_type",
        *[F.col(f"_l_{c}.v").alias(c) for c in LATEST_ATTRIBUTES],
        "session_start", "session_end",
        F.col("max_position").alias("max_position_reached"),
        F.col("max_duration").alias("media_duration"),
        "watch_time_seconds", "completion_pct", "num_entries",
        F.col("_sid").alias("session_id"),
    ]


def session_metrics(
    df: DataFrame, rules: GapRules = DEFAULT_RULES, bucket_minutes: int = DEFAULT_BUCKET_MINUTES
) -> DataFrame:
    """Every session with watch time and completion, before any minimum watch time."""
    return _with_metrics(_merged_sessions(df, rules, bucket_minutes)).select(*_session_columns())


def metrics_from_rollup(rollup: DataFrame) -> DataFrame:
    """Watch time and completion for :func:`session_rollup` rows, in the 20 session columns."""
    measured = rollup.withColumn("_start_us", epoch_micros("session_start")).withColumn(
        "_end_us", epoch_micros("session_end")
    )
    return _with_metrics(measured).select(
        "device_name", "title", "artist", "album", "series_name", "season", "episode", "media_type",
        *LATEST_ATTRIBUTES, "session_start", "session_end",
        F.col("max_position").alias("max_position_reached"),
        F.col("max_duration").alias("media_duration"),
        "watch_time_seconds", "completion_pct", "num_entries", "session_id",
    )


def sessionize(
    df: DataFrame,
    rules: GapRules = DEFAULT_RULES,
    min_watch_seconds: float = DEFAULT_MIN_WATCH_SECONDS,
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """Viewing and listening sessions of the snapshot log (20 session columns).

    Watch time takes the first matching rule: a one-row session with a
    duration counts that duration; else, if any position is known, the spread
    of positions; else the session's wall-clock length. Completion is the
    furthest position over the duration, in percent to one decimal, when the
    duration is positive. Sessions under ``min_watch_seconds`` are dropped.
    """
    sessions = _with_metrics(_merged_sessions(df, rules, bucket_minutes))
    if min_watch_seconds is not None:
        sessions = sessions.where(F.col("watch_time_seconds") >= F.lit(float(min_watch_seconds)))
    out = sessions.select(*_session_columns())
    assert out.columns == SESSION_COLUMNS
    return out
