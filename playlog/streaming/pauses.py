"""The pause rules over polls that arrive in batches.

The state between two batches is a small table with the last processed row of
every device and of every account: ``account`` tells which, and ``processed``
is false for rows that stood in the log before the first batch. Late rows, older
than the last processed one of their device or account, are kept as they are
and change nothing. All steps are joins and aggregates, so a device with many
rows in one batch is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.operators import ingest as I
from playlog.schemas import SNAPSHOT_COLUMNS
from playlog.sources.log import PAUSE_FIELDS, newest_rows

STATE_COLUMNS = ["account", "device_name", "user_name", "processed", "ts", *PAUSE_FIELDS]


def first_state(stored: DataFrame) -> DataFrame:
    """The state before the first batch, from the rows that the log holds."""
    named = stored.where(F.col("device_name").isNotNull())
    devices = newest_rows(named, ["device_name"]).withColumns(
        {"account": F.lit(False), "user_name": F.lit(None).cast("string")}
    )
    accounts = newest_rows(named.where(F.col("user_name").isNotNull()), ["device_name", "user_name"])
    both = devices.unionByName(accounts.withColumn("account", F.lit(True)))
    return both.withColumn("processed", F.lit(False)).select(*STATE_COLUMNS)


def _split_late(rows: DataFrame, last: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` in time and late, by the processed rows in ``last``."""
    reached = last.where("processed").select(*[F.col(k).alias(f"_last_{k}") for k in keys], F.col("ts").alias("_last"))
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_last_{k}"))
    late = F.coalesce(F.col("ts") < F.col("_last"), F.lit(False))
    marked = rows.join(reached, same, "left")
    return marked.where(~late).select(*rows.columns), marked.where(late).select(*rows.columns)


def _last_rows(rows: DataFrame, keys: list[str], account: bool) -> DataFrame:
    """The last of ``rows`` per key, in the order of the pause rules, as state."""
    order = ["ts", *[c for c in SNAPSHOT_COLUMNS if c != "ts" and c not in keys], "_device"]
    last = rows.groupBy(*keys).agg(F.max(F.struct(*order)).alias("_row"))
    user = F.col("user_name") if account else F.lit(None).cast("string")
    return last.select(
        F.lit(account).alias("account"), "device_name", user.alias("user_name"), F.lit(True).alias("processed"),
        "_row.ts", *[f"_row.{c}" for c in PAUSE_FIELDS],
    )


def suppress_batch(rows: DataFrame, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The log rows that a batch adds, and the state after it.

    ``rows`` are log rows with ``_device``: true for device polls, false for account polls.
    """
    devices, accounts = state.where("NOT account"), state.where("account")
    pair = ["device_name", "user_name"]
    from_account = ~F.col("_device") & F.col("user_name").isNotNull()
    in_time, late = _split_late(rows.where(from_account), accounts, pair)
    played = rows.where(~from_account).unionByName(I.suppress_paused_account(in_time, seeds=accounts))
    sequence, old = _split_late(played, devices, ["device_name"])
    kept = I.suppress_paused_merged(sequence, "_device", seeds=devices).unionByName(old).unionByName(late)
    new = _last_rows(sequence, ["device_name"], False).unionByName(_last_rows(in_time, pair, True))
    newest = F.max(F.struct("new", "processed", "ts", *PAUSE_FIELDS)).alias("_row")
    merged = state.withColumn("new", F.lit(False)).unionByName(new.withColumn("new", F.lit(True)))
    after = merged.groupBy("account", *pair).agg(newest).select("account", *pair, "_row.*").select(*STATE_COLUMNS)
    return kept.select(*SNAPSHOT_COLUMNS), after
