"""A session table kept up to date from its partial sessions.

Next to the session table the store keeps the partial sessions per media key
and hour bucket. Both tables are in parts, by a hash of the media key and by
period of time. New log rows rebuild only the partial sessions of the buckets
they touch and renumber only their media keys; of the parts that hold these, only
those whose rows differ afterwards are written. Recent rows therefore leave the
files of earlier periods as they are, and so do late rows for all parts but
their own and those whose sessions they renumber. A third table has the sums that
reports need, in the same parts as the sessions. A refresh commits the partial
sessions first and the sessions last, and may be repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.operators import sessions as S
from playlog.operators.report_sums import SUM_SCHEMA, session_sums
from playlog.schemas import SESSION_COLUMNS, SESSION_SCHEMA, SNAPSHOT_SCHEMA
from playlog.sources.parts import PartTable, part_schema
from playlog.sources.storage import passing_stages, stage

#: Parts of the media keys, and days of a period. A stored table keeps those it was built with.
KEY_PARTS, PERIOD_DAYS = 8, 7
#: From so many touched buckets on, their keys are looked up by hash in each partition, without sorting all partials.
MANY_BUCKETS = 100_000
BUCKETS_PER_DAY = 24 * 60 // S.DEFAULT_BUCKET_MINUTES


@dataclass
class SessionStore:
    spark: SparkSession
    root: str
    key_parts: int = KEY_PARTS
    period_days: int = PERIOD_DAYS

    def __post_init__(self) -> None:
        partials = part_schema(S.bucket_partials(self.spark.createDataFrame([], SNAPSHOT_SCHEMA)))
        self.partial_table = PartTable(self.spark, f"{self.root}/partials", partials)
        self.session_table = PartTable(self.spark, f"{self.root}/sessions", SESSION_SCHEMA)
        self.sum_table = PartTable(self.spark, f"{self.root}/sums", SUM_SCHEMA)

    def exists(self) -> bool:
        return bool(self.session_table.versions())

    def partials(self) -> DataFrame:
        return self.partial_table.read()

    def sessions(self) -> DataFrame:
        return self.session_table.read()

    def sums(self) -> DataFrame:
        """What :mod:`playlog.operators.report_sums` makes its reports from."""
        self._add_missing_sums()
        return self.sum_table.read()

    def _add_missing_sums(self) -> None:
        """Sum up the sessions of a store that was made without sums."""
        if self.exists() and not self.sum_table.versions():
            self.sum_table.replace(session_sums(self.sessions().withColumn("part", self._session_part()), "part"))

    def _part(self, key: Column, day: Column) -> Column:
        """A row's part: the part of its media key, then its period, from the days since 1970."""
        period = F.floor(day / self.period_days)
        return F.concat_ws("-", F.pmod(F.xxhash64(key), F.lit(self.key_parts)), period).alias("part")

    def _bucket_part(self) -> Column:
        return self._part(F.col("_mk"), F.col("_b") / BUCKETS_PER_DAY)

    def _session_part(self) -> Column:
        return self._part(S.media_key(), F.datediff("session_start", F.lit("1970-01-01").cast("date")))

    def rebuild(self, log_rows: DataFrame) -> DataFrame:
        """Build both tables from the whole log."""
        self.partial_table.replace(S.bucket_partials(log_rows).withColumn("part", self._bucket_part()))
        self._replace_sessions(S.sessions_from_partials(self.partials()).withColumn("part", self._session_part()))
        return self.sessions()

    def _replace_sessions(self, rows: DataFrame, parts: list[str] | None = None) -> None:
        """Write sessions once, add up their sums from the columns these need, and commit both, the sums first."""
        if parts == []:
            self.session_table.commit([], parts)
            return
        written = self.session_table.write(rows)
        self.sum_table.replace(session_sums(self.session_table.written(written), "part"), parts)
        self.session_table.commit(written, parts)

    def refresh(self, log_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
        """Bring both tables up to date after ``new_rows`` joined ``log_rows``."""
        if not self.exists():
            return self.rebuild(log_rows)
        self._add_missing_sums()
        with passing_stages(self.spark):
            self._refresh(log_rows, new_rows)
        return self.sessions()

    def _refresh(self, log_rows: DataFrame, new_rows: DataFrame) -> None:
        touched = stage(S.touched_buckets(new_rows).withColumn("part", self._bucket_part()))
        sizes = {r.part: r["count"] for r in touched.groupBy("part").count().collect()}
        if not sizes:
            return
        parts = list(sizes)
        first, last = new_rows.agg(F.date_trunc("day", F.min("ts")), F.date_trunc("day", F.max("ts"))).first()
        near = log_rows.where(F.col("ts").between(F.lit(first), F.lit(last) + F.expr("INTERVAL 1 DAY")))
        buckets = touched.select("_mk", "_b")
        partials = S.refresh_partials(self.partial_table.read(only=parts), near, new_rows, touched=buckets)
        self.partial_table.replace(partials.withColumn("part", self._bucket_part()), parts)
        many = sum(sizes.values()) >= MANY_BUCKETS
        self._refresh_sessions(touched.select("_mk").distinct(), {p.split("-")[0] for p in parts}, many)

    def _refresh_sessions(self, keys: DataFrame, key_parts: set[str], many: bool) -> None:
        """Number the sessions of ``keys`` anew, and write the parts in which that changes a row."""
        of_keys = lambda table: table.read(only=[p for p in table.parts() if p.split("-")[0] in key_parts])
        wanted = keys.hint("shuffle_hash") if many else keys
        partials = of_keys(self.partial_table).join(wanted, "_mk", "left_semi")
        renewed = stage(S.sessions_from_partials(partials).withColumn("part", self._session_part()))
        stored = of_keys(self.session_table).withColumn("_mk", S.media_key())
        before = stored.join(keys, "_mk", "left_semi").withColumn("part", self._session_part())
        digest = F.xxhash64(*SESSION_COLUMNS).cast("decimal(38,0)")
        both = renewed.select("part", F.lit(1).alias("n"), digest.alias("digest")).unionAll(
            before.select("part", F.lit(-1), -digest)
        )
        # Equal parts have as many rows before as after, and their digests cancel out.
        changed = both.groupBy("part").agg(F.sum("n").alias("n"), F.sum("digest").alias("digest"))
        parts = [r.part for r in changed.where("n <> 0 OR digest <> 0").collect()]
        others = self.session_table.read(only=parts).withColumn("_mk", S.media_key()).join(keys, "_mk", "left_anti")
        rows = others.withColumn("part", self._session_part()).drop("_mk").unionByName(
            renewed.where(F.col("part").isin(parts))
        )
        self._replace_sessions(rows, parts)

    def clean(self) -> None:
        """Remove files of versions before the last two, as far as this object wrote them."""
        self.partial_table.clean()
        self.session_table.clean()
        self.sum_table.clean()
