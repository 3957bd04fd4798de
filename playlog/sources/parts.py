"""Tables in parts: a new version replaces the parts that changed and takes over the others.

Layout: ``<table>/part=<part>/attempt=<write>/*.parquet``, and per version a small
file in ``<table>/_commits`` that says which write holds each part. That file is
written last, so readers see whole versions only, and a failed write is never
read. A replacement costs what the changed parts hold, not what the table holds.
One writer at a time may replace parts; readers need no care.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from playlog.sources.storage import COMMITS, list_matching, list_names, new_version_name, read_text_file, remove, write_text_file


@dataclass
class PartTable:
    spark: SparkSession
    root: str
    schema: StructType
    #: Folders and version files that this object wrote, the only ones it may remove.
    made: set[str] = field(default_factory=set)

    def versions(self) -> list[str]:
        """Names of all versions, the oldest first."""
        return list_names(self.spark, f"{self.root}/{COMMITS}")

    def parts(self, version: str | None = None) -> dict[str, str]:
        """The folder of every part that has rows, in a version or the newest one."""
        if version is None:
            version = (self.versions() or [None])[-1]
        if version is None:
            return {}
        lines = read_text_file(self.spark, f"{self.root}/{COMMITS}/{version}").splitlines()
        return {folder.split("/")[0].removeprefix("part="): folder for folder in lines}

    def read(self, version: str | None = None, only: Iterable[str] | None = None) -> DataFrame:
        """The rows of a version, or the newest one, of all parts or ``only`` some; empty without a version."""
        held = self.parts(version)
        wanted = held if only is None else held.keys() & set(only)
        if not wanted:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return reader.parquet(*sorted(f"{self.root}/{held[p]}" for p in wanted)).select(*self.schema.fieldNames())

    def replace(
        self, rows: DataFrame, parts: Iterable[str] | None = None, version: str | None = None, base: str | None = None
    ) -> str:
        """Commit a version in which ``parts`` hold exactly ``rows`` and the others what they held.

        ``rows`` has the part of each row in ``part``. The others are taken from the
        version ``base`` or the newest one; without ``parts`` the rows are the whole table. A ``version`` name that exists already is
        not written again. Returns the version's name.
        """
        version = version or new_version_name()
        if version in self.versions():
            return version
        parts = None if parts is None else set(parts)
        return self.commit(self.write(rows) if parts is None or parts else [], parts, version, base)

    def write(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` to folders of their own, one per part, which no version holds before :meth:`commit`."""
        attempt = uuid.uuid4().hex[:12]
        # Small parts share a task and a large one is split.
        spread = self.spark.sql(f"SELECT /*+ REBALANCE(part) */ *, '{attempt}' AS attempt FROM {{rows}}", rows=rows)
        columns = [*self.schema.fieldNames(), "part", "attempt"]
        spread.select(*columns).write.mode("append").partitionBy("part", "attempt").parquet(self.root)
        written = list_matching(self.spark, self.root, f"part=*/attempt={attempt}")
        self.made.update(written)
        return written

    def written(self, folders: list[str]) -> DataFrame:
        """The rows in ``folders``, with their ``part``."""
        schema = StructType([*self.schema.fields, StructField("part", StringType())])
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        return reader.parquet(*[f"{self.root}/{folder}" for folder in folders]).select(*schema.fieldNames())

    def commit(
        self, written: list[str], parts: Iterable[str] | None = None, version: str | None = None, base: str | None = None
    ) -> str:
        """Commit a version in which ``parts`` hold what was ``written``; the rest is as in :meth:`replace`."""
        version = version or new_version_name()
        held = {} if parts is None else self.parts(base)
        folders = written + [folder for part, folder in held.items() if part not in parts]
        write_text_file(self.spark, f"{self.root}/{COMMITS}/{version}", "\n".join(sorted(folders)))
        self.made.add(f"{COMMITS}/{version}")
        return version

    def clean(self, keep: int = 2) -> None:
        """Remove what this object wrote and the newest ``keep`` versions don't use.

        Only for tables whose older versions nobody reads any more.
        """
        kept = self.versions()[-keep:]
        live = {f"{COMMITS}/{v}" for v in kept} | {folder for v in kept for folder in self.parts(v).values()}
        # Version files go first, so none ever names a folder that is gone.
        for name in sorted(self.made - live, key=lambda name: not name.startswith(COMMITS)):
            remove(self.spark, f"{self.root}/{name}")
            self.made.discard(name)


def part_schema(df: DataFrame) -> StructType:
    """The schema of a table whose rows look like ``df`` without its part."""
    return StructType([StructField(f.name, f.dataType) for f in df.schema.fields if f.name != "part"])


__all__ = ["PartTable", "part_schema"]
