"""Device failure streaks and the alert decision.

A device's polls are taken in time order, successes first among polls with
the same time. The streak at a poll is the number of failures since the last
success. A failure alerts when its streak is at least the threshold and the
cooldown since the device's last *delivered* alert has passed; an undelivered
alert starts no cooldown, an alert does not reset the streak and a success
does not reset the cooldown. Script failures alert at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import MICROS_PER_MINUTE, epoch_micros, rounded_ratio
from playlog.schemas import ALERT_COLUMNS, ALERT_SCHEMA
from playlog.sources.storage import stage

# Consecutive failures per device at every poll, stated with one window per
# device; the tests compare failure_streaks with it.
FAILURE_STREAKS_SQL = """
WITH ordered AS (
    SELECT device_name, ts, ok,
           SUM(CASE WHEN ok THEN 0 ELSE 1 END) OVER (
               PARTITION BY device_name ORDER BY ts, ok DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failures_so_far
    FROM poll_outcomes
    WHERE kind = 'device'
), marked AS (
    SELECT *,
           MAX(CASE WHEN ok THEN failures_so_far END) OVER (
               PARTITION BY device_name ORDER BY ts, ok DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS failures_at_last_success
    FROM ordered
)
SELECT device_name, ts, ok,
       CAST(failures_so_far - COALESCE(failures_at_last_success, 0) AS BIGINT) AS consecutive_failures
FROM marked
"""

# The alert decision walked candidate by candidate with a recursive CTE, over
# ``poll_outcomes``; the tests compare device_alerts and alert_state with it.
_ALERT_WALK_SQL = """
WITH RECURSIVE ordered AS (
    SELECT device_name, ts, ok, error, delivered,
           SUM(CASE WHEN ok THEN 0 ELSE 1 END) OVER w AS failures_so_far,
           ROW_NUMBER() OVER w AS poll_no
    FROM poll_outcomes
    WHERE kind = 'device'
    WINDOW w AS (PARTITION BY device_name ORDER BY ts, ok DESC, error NULLS FIRST, delivered NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), streaks AS (
    SELECT *,
           failures_so_far - COALESCE(MAX(CASE WHEN ok THEN failures_so_far END) OVER (
               PARTITION BY device_name ORDER BY poll_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS streak
    FROM ordered
), candidates AS (
    SELECT device_name, ts, CAST(streak AS BIGINT) AS streak, error, COALESCE(delivered, TRUE) AS delivered,
           ROW_NUMBER() OVER (PARTITION BY device_name ORDER BY poll_no) AS n
    FROM streaks
    WHERE NOT ok AND streak >= 3
), walk AS (
    SELECT device_name, n, TRUE AS fired, CASE WHEN delivered THEN ts END AS last_delivered
    FROM candidates WHERE n = 1
    UNION ALL
    SELECT c.device_name, c.n,
           w.last_delivered IS NULL OR c.ts - w.last_delivered >= INTERVAL 60 MINUTE,
           CASE WHEN (w.last_delivered IS NULL OR c.ts - w.last_delivered >= INTERVAL 60 MINUTE) AND c.delivered
                THEN c.ts ELSE w.last_delivered END
    FROM walk w JOIN candidates c ON c.device_name = w.device_name AND c.n = w.n + 1
)
"""
DEVICE_ALERTS_SQL = _ALERT_WALK_SQL + """
SELECT c.device_name, c.ts, c.streak AS consecutive_failures, c.error,
       'Device Error: ' || c.device_name AS subject, c.delivered
FROM walk w JOIN candidates c ON c.device_name = w.device_name AND c.n = w.n
WHERE w.fired
UNION ALL
SELECT device_name, ts, CAST(NULL AS BIGINT), error, 'Script Error: ' || device_name, COALESCE(delivered, TRUE)
FROM poll_outcomes
WHERE kind = 'script' AND NOT ok
"""
ALERT_STATE_SQL = _ALERT_WALK_SQL + """
SELECT s.device_name, CAST(arg_max(s.streak, s.poll_no) AS BIGINT) AS consecutive_failures,
       max(a.last_delivered) AS last_notified
FROM streaks s
LEFT JOIN (SELECT device_name, max(last_delivered) AS last_delivered FROM walk GROUP BY device_name) a
       ON a.device_name = s.device_name
GROUP BY s.device_name
"""

DEFAULT_THRESHOLD = 3
DEFAULT_COOLDOWN_MINUTES = 60
DEFAULT_BUCKET_MINUTES = 60
DEVICE_KIND = "device"
SCRIPT_KIND = "script"


def _ordered(rows: DataFrame):
    # Successes first at equal times; the rest only makes the order repeatable.
    return [F.col("_us"), F.col("ok").desc(), F.col("error").asc_nulls_first(), F.col("delivered").asc_nulls_first()]


def failure_streaks(outcomes: DataFrame, bucket_minutes: int = DEFAULT_BUCKET_MINUTES) -> DataFrame:
    """Every device poll with ``consecutive_failures`` up to and including it.

    Running counts are computed per ``(device, time bucket)``; a per-bucket
    summary (one row per device and bucket) carries the trailing failure run
    into later buckets, so no task holds all polls of a device. Output keeps
    ``device_name, ts, ok, error, delivered`` and ``consecutive_failures``.
    """
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    base = (
        outcomes.where(F.col("kind") == DEVICE_KIND)
        .select("device_name", "ts", "ok", "error", "delivered")
        .withColumn("_us", epoch_micros("ts"))
        .withColumn("_b", F.expr(f"_us div {bucket_us}"))
    )
    w = Window.partitionBy("device_name", "_b").orderBy(*_ordered(base)).rowsBetween(Window.unboundedPreceding, 0)
    rows = base.withColumn("_rf", F.sum(F.when(~F.col("ok"), 1).otherwise(0)).over(w)).withColumn(
        "_ls", F.max(F.when(F.col("ok"), F.col("_rf"))).over(w)
    )
    summary = rows.groupBy("device_name", "_b").agg(
        F.max("_rf").alias("_f"), F.max(F.when(F.col("ok"), F.col("_rf"))).alias("_l")
    )
    wb = Window.partitionBy("device_name").orderBy("_b")
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    has_success = F.col("_l").isNotNull()
    summary = (
        summary.withColumn("_t", F.when(has_success, F.col("_f") - F.col("_l")))
        .withColumn("_cum", F.sum("_f").over(wb.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(
            "_last_ok",
            F.last(F.when(has_success, F.struct(F.col("_cum").alias("cum"), F.col("_t").alias("t"))), True).over(
                before
            ),
        )
        .withColumn(
            "_carry",
            F.when(
                F.col("_last_ok").isNotNull(),
                F.col("_last_ok.t") + (F.col("_cum") - F.col("_f") - F.col("_last_ok.cum")),
            ).otherwise(F.col("_cum") - F.col("_f")),
        )
        .select("device_name", "_b", "_carry")
    )
    streak = F.when(F.col("_ls").isNotNull(), F.col("_rf") - F.col("_ls")).otherwise(F.col("_carry") + F.col("_rf"))
    return rows.join(summary, ["device_name", "_b"]).select(
        "device_name", "ts", "ok", "error", "delivered", "_us", streak.cast("long").alias("consecutive_failures")
    )


def _bucket_anchors(candidates: DataFrame, width_us: int) -> DataFrame:
    """The delivered alert that starts a cooldown in each bucket, per device.

    Buckets are as wide as the cooldown, so a bucket holds at most one such
    anchor and the cooldown entering bucket ``i`` can only come from the anchor
    of bucket ``i - 1``. The anchor of bucket ``i`` is therefore a function
    ``f_i`` of the anchor of bucket ``i - 1``: the first delivered candidate at
    least one cooldown after it (the bucket's first delivered candidate when
    there is none). Within a run of consecutive buckets with delivered
    candidates the anchors are ``f_i(...f_r0(none))``; the compositions are
    built by doubling, ``log2`` of the longest run in rounds, each a join keyed
    by device and bucket. No step groups a whole device.

    Returns ``device_name, _cb, _anchor`` with ``_anchor`` a ``struct(us, o)``
    or NULL. Runs two small jobs while building the plan: one to find the
    longest run, and one per doubling round to stage its table in the shared
    checkpoint folder (which keeps the plan from doubling in size each round).
    """
    anchor_type = "struct<us:bigint,o:bigint>"
    delivered = candidates.where(F.col("delivered")).select("device_name", "_cb", "_us", "_o")
    w = Window.partitionBy("device_name").orderBy("_cb")
    buckets = (
        delivered.select("device_name", "_cb").distinct()
        .withColumn("_start", F.when(
            F.lag("_cb").over(w).isNull() | (F.col("_cb") - F.lag("_cb").over(w) > 1), F.col("_cb")))
        .withColumn("_r0", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select("device_name", "_cb", "_r0")
    )
    member = F.struct(F.col("_us").cast("long").alias("us"), F.col("_o").cast("long").alias("o"))
    # f_i with no anchor before: the bucket's first delivered candidate.
    from_none = delivered.groupBy("device_name", "_cb").agg(F.min(member).alias("_y")).withColumn(
        "_x", F.lit(None).cast(anchor_type))
    # f_i at each delivered candidate x of bucket i - 1: the first member of
    # bucket i at or after x + cooldown, found by an ordered scan of bucket i.
    probes = delivered.select(
        "device_name", (F.col("_cb") + 1).alias("_cb"), (F.col("_us") + F.lit(width_us)).alias("_t"),
        F.lit(0).alias("_kind"), member.alias("_x"), F.lit(None).cast(anchor_type).alias("_m"))
    members = delivered.select(
        "device_name", "_cb", F.col("_us").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast(anchor_type).alias("_x"), member.alias("_m"))
    scan = (
        Window.partitionBy("device_name", "_cb")
        .orderBy("_t", "_kind", "_m")
        .rowsBetween(0, Window.unboundedFollowing)
    )
    from_anchor = (
        probes.unionByName(members)
        .withColumn("_y", F.first("_m", ignorenulls=True).over(scan))
        .where(F.col("_kind") == 0)
        .select("device_name", "_cb", "_x", "_y")
    )
    # Probes into a bucket without delivered candidates are dropped here.
    table = from_none.select("device_name", "_cb", "_x", "_y").unionByName(from_anchor).join(
        buckets, ["device_name", "_cb"])
    longest = buckets.groupBy("device_name", "_r0").count().agg(F.max("count")).first()[0] or 1
    step = 1
    while step < longest:
        earlier = table.select(
            "device_name", (F.col("_cb") + F.lit(step)).alias("_cb"), "_x", F.col("_y").alias("_mid"))
        later = table.select(
            F.col("device_name").alias("_d2"), F.col("_cb").alias("_cb2"), F.col("_x").alias("_mid2"),
            F.col("_y").alias("_y2"), F.col("_r0").alias("_r02"))
        composed = (
            earlier.join(
                later,
                (F.col("device_name") == F.col("_d2")) & (F.col("_cb") == F.col("_cb2"))
                & F.col("_mid").eqNullSafe(F.col("_mid2")),
            )
            .where(F.col("_cb") - F.lit(step) >= F.col("_r02"))
            .select("device_name", "_cb", "_x", F.col("_y2").alias("_y"), F.col("_r02").alias("_r0"))
        )
        done = table.where(F.col("_cb") - F.lit(step) < F.col("_r0"))
        table = stage(done.unionByName(composed))
        step *= 2
    return table.where(F.col("_x").isNull()).select("device_name", "_cb", F.col("_y").alias("_anchor"))


def _fired(candidates: DataFrame, cooldown_minutes: int) -> DataFrame:
    """Candidates that raise an alert, decided bucket by bucket from the anchors.

    A candidate fires when it is its bucket's anchor, or when it comes before
    that anchor (or the bucket has none) and at least one cooldown after the
    previous bucket's anchor (or that bucket has none).
    """
    width_us = int(cooldown_minutes) * MICROS_PER_MINUTE
    cands = candidates.withColumn("_cb", F.expr(f"_us div {width_us}"))
    anchors = _bucket_anchors(cands, width_us)
    previous = anchors.select("device_name", (F.col("_cb") + 1).alias("_cb"), F.col("_anchor").alias("_prev"))
    me = F.struct(F.col("_us").cast("long").alias("us"), F.col("_o").cast("long").alias("o"))
    joined = cands.join(anchors, ["device_name", "_cb"], "left").join(previous, ["device_name", "_cb"], "left")
    is_anchor = F.col("_anchor").isNotNull() & (me == F.col("_anchor"))
    after_anchor = F.col("_anchor").isNotNull() & (me > F.col("_anchor"))
    free = F.col("_prev").isNull() | (F.col("_us") - F.col("_prev.us") >= F.lit(width_us))
    return joined.where(is_anchor | (~after_anchor & free)).select(
        "device_name", "ts", "consecutive_failures", "error", "delivered")


def device_alerts(
    outcomes: DataFrame,
    threshold: int = DEFAULT_THRESHOLD,
    cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES,
    streaks: DataFrame | None = None,
    notified: DataFrame | None = None,
) -> DataFrame:
    """Alerts as ``device_name, ts, consecutive_failures, error, subject, delivered``.

    Only failures whose streak reaches ``threshold`` are candidates. The
    cooldown is a recurrence (each delivered alert moves the reference point);
    it is resolved per cooldown-wide time bucket by :func:`_bucket_anchors`,
    so a device that fails without end is still spread over many tasks.
    ``delivered`` NULL means the mail went out. ``notified`` gives
    ``last_notified`` per ``device_name`` for alerts before these outcomes.
    """
    streaks = streaks if streaks is not None else failure_streaks(outcomes)
    candidates = (
        streaks.where(~F.col("ok") & (F.col("consecutive_failures") >= threshold))
        .withColumn("delivered", F.coalesce(F.col("delivered"), F.lit(True)))
        # Among equal times a longer streak is a later poll.
        .withColumn("_o", F.col("consecutive_failures"))
        .select("device_name", "ts", "_us", "_o", "consecutive_failures", "error", "delivered")
    )
    if notified is not None:
        # An earlier alert takes part as a delivered one that comes first; its streak of 0 marks it.
        earlier = notified.where("last_notified IS NOT NULL").select(
            "device_name", F.col("last_notified").alias("ts"), epoch_micros("last_notified").alias("_us"),
            F.lit(0).cast("long").alias("_o"), F.lit(0).cast("long").alias("consecutive_failures"),
            F.lit(None).cast("string").alias("error"), F.lit(True).alias("delivered"),
        )
        candidates = stage(candidates.unionByName(earlier))
    fired = _fired(candidates, cooldown_minutes).where("consecutive_failures > 0")
    device = fired.select(
        "device_name",
        "ts",
        "consecutive_failures",
        "error",
        F.concat(F.lit("Device Error: "), F.col("device_name")).alias("subject"),
        "delivered",
    )
    scripts = outcomes.where((F.col("kind") == SCRIPT_KIND) & ~F.col("ok")).select(
        "device_name",
        "ts",
        F.lit(None).cast("long").alias("consecutive_failures"),
        "error",
        F.concat(F.lit("Script Error: "), F.col("device_name")).alias("subject"),
        F.coalesce(F.col("delivered"), F.lit(True)).alias("delivered"),
    )
    out = device.unionByName(scripts)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ALERT_SCHEMA.fields]).select(*ALERT_COLUMNS)


def alert_state(outcomes: DataFrame, cooldown_minutes: int = DEFAULT_COOLDOWN_MINUTES) -> DataFrame:
    """Saved alert state per device: streak after its last poll and last delivered alert time."""
    streaks = failure_streaks(outcomes)
    last = streaks.groupBy("device_name").agg(
        # The last poll in order: newest time, a failure after a success at
        # the same time, and the longest streak among repeated failures.
        F.max(
            F.struct(
                F.col("_us"),
                (~F.col("ok")).cast("int").alias("_failed"),
                F.col("consecutive_failures"),
            )
        ).alias("_last")
    )
    delivered = (
        device_alerts(outcomes, cooldown_minutes=cooldown_minutes, streaks=streaks)
        .where(F.col("consecutive_failures").isNotNull() & F.col("delivered"))
        .groupBy("device_name")
        .agg(F.max("ts").alias("last_notified"))
    )
    return last.join(delivered, "device_name", "left").select(
        "device_name", F.col("_last.consecutive_failures").alias("consecutive_failures"), "last_notified"
    )


def device_availability(outcomes: DataFrame) -> DataFrame:
    """Polls, failures, success share and longest failure run per household device and day, least reliable first.

    A run counts on over midnight, so a device that is down since yesterday
    shows how long altogether.
    """
    device = F.struct("household_id", "device_name").alias("device_name")
    streaks = failure_streaks(outcomes.select("ts", device, "kind", "ok", "error", "delivered"))
    days = streaks.groupBy("device_name", F.to_date("ts").alias("date")).agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(~F.col("ok")).alias("failed_polls"),
        F.max("consecutive_failures").cast("long").alias("longest_failure_run"),
    )
    success = rounded_ratio((F.col("polls") - F.col("failed_polls")) * 100, F.col("polls"), 2)
    return days.select(
        "device_name.*", "date", "polls", "failed_polls", success.alias("success_pct"), "longest_failure_run"
    ).orderBy("success_pct", F.desc("longest_failure_run"))
