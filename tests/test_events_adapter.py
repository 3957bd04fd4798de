"""Sessions over a dense playback log derived row by row from the ``events`` table.

The mapping squeezes each three-day block of events into one three-hour
evening so that sessions form; the expected counts were worked out
independently for it.
"""

import pytest
from pyspark.sql import functions as F

from playlog.operators import sessions as S


def _adapted(spark, data_dir):
    e = spark.read.parquet(f"{data_dir}/events.parquet")
    u = F.col("user_id")
    k = F.get_json_object("props", "$.k").cast("int")
    us = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2024-01-01 00:00:00', ts)")
    rows = (
        e.withColumn("u", u).withColumn("k", k).withColumn("us", us)
        .withColumn("blk", F.expr("us div 259200000000"))
        .withColumn("off_us", F.expr("(us % 259200000000) div 24"))
        .withColumn("sec", F.expr("off_us div 1000000"))
        .withColumn("shift", F.expr("(blk * 3 + u % 3) * 86400000000 + 64800000000 + off_us"))
        .withColumn("new_ts", F.expr("TIMESTAMP_NTZ'2024-01-01 00:00:00' + make_dt_interval(0, 0, 0, shift / 1000000.0)"))
        .withColumn("c", F.expr("case when u % 10 < 3 then 0 else (u + blk) % 4 end"))
        .withColumn("item", F.expr("(u * 7 + blk) % 23"))
        .withColumn("dur", F.expr("case c when 0 then 180 + item * 5 when 1 then 2700 when 3 then 7200 end"))
    )
    return rows.selectExpr(
        "new_ts as ts",
        "case u % 10 when 0 then concat('HomePod ', u) when 1 then concat('Spotify (user', u, '): iPhone') "
        "when 2 then 'iPad' when 3 then 'Basement' when 4 then 'AppleTV' else concat('Room ', u) end as device_name",
        "case when u % 10 not in (1, 2) and k % 7 <> 0 then concat('10.0.', blk, '.', u % 256) end as address",
        "case when u % 10 = 1 then 'Spotify-Smartphone' when u % 10 = 2 then 'Tablet' when blk < 3 then null "
        "when u % 10 = 0 then 'HomePodMini' else 'AppleTV4K' end as device_model",
        "case when event_type = 'error' then 'Idle' when event_type in ('signup', 'purchase') then 'Paused' "
        "else 'Playing' end as state",
        "case when u % 10 in (1, 2) then 'Spotify' when k % 11 = 0 then null when c = 2 then 'YouTube TV' "
        "when c = 0 then 'Music' else 'TV' end as app",
        "concat('Title ', item) as title",
        "case when c = 0 then concat('Artist ', item % 7) end as artist",
        "case when c = 0 then concat('Album ', item % 5) end as album",
        "case when c = 1 then concat('Series ', item % 12) end as series_name",
        "cast(case when c = 1 and item <> 0 then 1 + item % 3 end as int) as season",
        "cast(case when c = 1 then 1 + blk end as int) as episode",
        "case when u % 10 in (1, 2) then 'Music' when k % 13 = 0 then 'Unknown' when k = 1 then null "
        "when c = 0 then 'Music' else 'Video' end as media_type",
        "cast(case when k % 17 <> 0 then sec % dur end as double) as position",
        "cast(dur as double) as duration",
        "case when u % 10 = 2 then concat('user', u) end as user_name",
    )


@pytest.mark.parametrize(
    "scale, active, before_filter, kept, branches",
    [("sf0.001", 799, 511, 460, (320, 111, 29)), ("sf0.01", 7986, 5022, 4552, (3151, 1086, 315))],
)
def test_session_counts(spark, data_root, scale, active, before_filter, kept, branches):
    log = _adapted(spark, f"{data_root}/{scale}")
    assert log.count() == {"sf0.001": 1000, "sf0.01": 10000}[scale]
    assert S.filter_active(log).count() == active
    assert S.session_metrics(log).count() == before_filter
    sessions = S.sessionize(log)
    assert sessions.count() == kept
    branch = (
        F.when((F.col("num_entries") == 1) & F.col("media_duration").isNotNull(), 1)
        .when(F.col("max_position_reached").isNotNull(), 2)
        .otherwise(3)
    )
    counts = {r["b"]: r["count"] for r in sessions.groupBy(branch.alias("b")).count().collect()}
    assert (counts.get(1, 0), counts.get(2, 0), counts.get(3, 0)) == branches
