"""A snapshot log of which a repair rewrites only the days that it changes.

The log that was there before stays as it is and is read in place. Days in which a
repair changes a row are written anew, beside it; all others are still read from
where they were. Repairing again writes nothing unless it finds something to change,
and every earlier version stays readable.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from playlog.sources.parts import PartTable
from playlog.sources.snapshots import conform

Repair = Callable[[DataFrame], DataFrame]


def day() -> Column:
    """The calendar date of a log row as text; rows without a time share a part of their own."""
    return F.coalesce(F.to_date("ts").cast("string"), F.lit("none"))


@dataclass
class RepairedLog:
    """The log rows ``base`` with the days that repairs changed, which are kept at ``root``."""

    base: DataFrame
    root: str

    def __post_init__(self) -> None:
        self.days = PartTable(self.base.sparkSession, self.root, SNAPSHOT_SCHEMA)

    def read(self, only: Iterable[str] | None = None) -> DataFrame:
        """All rows as repaired, or those of ``only`` some days."""
        rewritten, rows = set(self.days.parts()), conform(self.base)
        if only is not None:
            only = set(only)
            rows = rows.where(day().isin(sorted(only - rewritten)))
        elif rewritten:
            rows = rows.where(~day().isin(sorted(rewritten)))
        return rows.unionByName(self.days.read(only=only)) if rewritten else rows

    def repair(self, repairs: Iterable[Repair]) -> list[str]:
        """Apply repairs in order and write the days they change; returns these days.

        A repair changes values of rows and neither adds nor drops rows, nor
        moves them to another day.
        """
        def repaired(rows: DataFrame) -> DataFrame:
            for repair in repairs:
                rows = rows.transform(repair)
            return conform(rows)

        repairs, rows = list(repairs), self.read()
        # Days are equal if the digests of their rows before and after cancel out.
        digest = F.xxhash64(*SNAPSHOT_COLUMNS).cast("decimal(38,0)")
        both = rows.select(day().alias("day"), (-digest).alias("d")).unionAll(repaired(rows).select(day(), digest))
        changed = [r.day for r in both.groupBy("day").agg(F.sum("d").alias("d")).where("d <> 0").collect()]
        if changed:
            self.days.replace(repaired(self.read(changed)).withColumn("part", day()), changed)
        return sorted(changed)
