"""A snapshot log made of read-only base segments plus an appendable store.

History that already exists (for example a table written by an older poller)
is referenced in place as base segments; new batches go to the store, written
by :func:`~playlog.sources.snapshots.append_snapshots`. Reading the log unions both, bound by
column name to the log's schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlog.operators.ingest import latest_snapshot, without_old_rows
from playlog.schemas import SNAPSHOT_SCHEMA
from playlog.sources.snapshots import (
    append_snapshots,
    conform,
    conform_columns,
    live_attempts,
    read_batch,
    read_batches,
    read_store,
    store_schema,
)
from playlog.sources.storage import current_version, has_data_files, version_note, write_version

#: What the pause rules compare a device's or account's next row with.
PAUSE_FIELDS = ["state", "app", "title", "series_name", "season", "episode", "media_type", "artist", "album"]


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The newest row per key, with the fields that the pause rules compare."""
    newest = rows.groupBy(*keys).agg(F.max(F.struct("ts", *PAUSE_FIELDS)).alias("_s"))
    return newest.select(*keys, "_s.*")


@dataclass
class SnapshotLog:
    spark: SparkSession
    store: str
    base: list[DataFrame] = field(default_factory=list)
    schema: StructType = SNAPSHOT_SCHEMA

    def _stored(self) -> DataFrame | None:
        if not has_data_files(self.spark, self.store):
            return None
        return read_store(self.spark, self.store, self.schema)

    def read(self) -> DataFrame:
        """All rows of the log in the log's columns."""
        parts = [conform(b, self.schema) for b in self.base]
        stored = self._stored()
        if stored is not None:
            parts.append(conform(stored, self.schema))
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def read_with_day(self) -> DataFrame:
        """All rows plus ``day``, the calendar date of ``ts`` (the store's partition)."""
        parts = [conform(b, self.schema).withColumn("day", F.to_date("ts")) for b in self.base]
        stored = self._stored()
        if stored is not None:
            parts.append(stored.select(*conform_columns(stored, self.schema), F.col("day").cast("date")))
        out = parts[0] if parts else self.spark.createDataFrame([], self.schema).withColumn("day", F.to_date("ts"))
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def append(self, df: DataFrame, batch_id: str | None = None) -> str:
        """Append a batch by column name; a batch id that is in the log already is not added again."""
        return append_snapshots(df, self.store, batch_id, self.schema)

    def newest(self) -> DataFrame:
        """The newest row per device and user, from a small table kept beside the log.

        Each call first brings the table up to date with the batches that were
        committed since the last one; only the first reads the whole log. Its
        note lists what it covers: reading a batch once more, as after a merge
        of files or two calls at a time, changes nothing.
        """
        root, keys = f"{self.store}/_newest", ["device_name", "user_name"]
        version, live = current_version(self.spark, root), live_attempts(self.spark, self.store)
        covered = set() if version is None else set(version_note(self.spark, version).splitlines())
        if version is None or live.keys() - covered:
            if version is None:
                rows = without_old_rows(conform(self.read()), keys)
            else:
                since = [b for attempt, held in live.items() if attempt not in covered for b in held]
                added = conform(read_batches(self.spark, self.store, store_schema(self.schema), since))
                rows = self.spark.read.parquet(version).unionByName(added.select(*keys, "ts", *PAUSE_FIELDS))
            version = write_version(newest_rows(rows, keys), root, note="\n".join(sorted(live)))
        return self.spark.read.parquet(version)

    def latest(self) -> DataFrame:
        """The newest row of every device, in the log's columns.

        The table of newest rows tells on which days devices were last seen;
        other days are not read. With all devices active that is the last day.
        """
        last_seen = self.newest().groupBy("device_name").agg(F.to_date(F.max("ts")).alias("day"))
        days = [r.day for r in last_seen.select("day").distinct().dropna().collect()]
        since = F.lit(min(days, default=None)).cast("date")
        rows = self.read_with_day().where(F.col("day").isin(days) & (F.col("ts") >= since))
        return latest_snapshot(conform(rows))

    def read_batch(self, batch_id: str) -> DataFrame:
        return read_batch(self.spark, self.store, batch_id, self.schema)
