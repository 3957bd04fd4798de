"""Previous-row lookups per key without sending a whole key to one task.

``lag`` over ``Window.partitionBy(key)`` puts every row of a key into one task.
:func:`with_previous` instead partitions rows by ``(key, time bucket)``: rows
that are not first in their bucket find their predecessor locally, and only
the first row of each bucket (one per key and bucket) looks up the last row of
the key's previous non-empty bucket through a summary that has one row per
key and bucket. The summary grows with the length of the history, not with
the number of rows of a key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playlog.functions.expressions import MICROS_PER_MINUTE, epoch_micros

DEFAULT_BUCKET_MINUTES = 60


def with_previous(
    df: DataFrame,
    key: list[str],
    tiebreak: list[str],
    carry: list[str],
    seeds: DataFrame | None = None,
    bucket_minutes: int = DEFAULT_BUCKET_MINUTES,
) -> DataFrame:
    """Add ``_prev``: the ``carry`` columns of the previous row of the same key.

    Rows are ordered by ``ts`` and then by ``tiebreak`` ascending, NULLs first.
    NULL key parts match each other. ``seeds`` (columns ``key`` plus ``carry``,
    at most one row per key) stands before a key's first row; without a seed
    the first row's ``_prev`` is NULL. Output keeps the input columns plus
    ``_prev`` and helper columns prefixed with ``_``.
    """
    bucket_us = int(bucket_minutes) * MICROS_PER_MINUTE
    carry_struct = F.struct(*[F.col(c) for c in carry])
    base = (
        df.withColumn("_pk", F.struct(*[F.col(c) for c in key]))
        .withColumn("_us", epoch_micros("ts"))
        .withColumn("_b", F.expr(f"_us div {bucket_us}"))
    )
    w = Window.partitionBy("_pk", "_b").orderBy("_us", *[F.col(c).asc_nulls_first() for c in tiebreak])
    rows = base.withColumn("_prev", F.lag(carry_struct).over(w)).withColumn(
        "_first", F.lag(F.lit(True)).over(w).isNull()
    )
    # The last row of every bucket, in the window's order (struct comparison is
    # field by field with NULLs first). As a partial aggregate it is reduced
    # map-side, so this branch shuffles about one row per key and bucket.
    order = F.struct("_us", *[F.col(c) for c in tiebreak], carry_struct.alias("_c"))
    wk = Window.partitionBy("_pk").orderBy("_b")
    lasts = (
        base.groupBy("_pk", "_b")
        .agg(F.max(order).alias("_last"))
        .withColumn("_prev_last", F.lag(F.col("_last._c")).over(wk))
        .withColumn("_first_bucket", F.lag(F.lit(True)).over(wk).isNull())
    )
    if seeds is not None:
        seed = seeds.select(F.struct(*[F.col(c) for c in key]).alias("_pk"), carry_struct.alias("_seed"))
        lasts = lasts.join(seed, "_pk", "left").withColumn(
            "_prev_last", F.when(F.col("_first_bucket"), F.col("_seed")).otherwise(F.col("_prev_last"))
        )
    boundary = lasts.select("_pk", "_b", "_prev_last")
    return (
        rows.join(boundary, ["_pk", "_b"], "left")
        .withColumn("_prev", F.when(F.col("_first"), F.col("_prev_last")).otherwise(F.col("_prev")))
        .drop("_prev_last")
    )
