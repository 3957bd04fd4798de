"""State that a stream keeps from one micro-batch to the next, in parts by device.

A micro-batch reads and replaces only the parts of the devices it holds polls of;
all others are taken over. The state after each micro-batch has the batch's number,
so a batch that is replayed starts from the same state again. States that no
replay can need are removed, so what is stored depends on the number of devices
and not on how many micro-batches there were.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlog.sources.parts import PartTable

STATE_PARTS = 16


@dataclass
class DeviceState:
    """State rows of ``schema``, which has ``device_name``, below ``root``."""

    spark: SparkSession
    root: str
    schema: StructType
    parts: int = STATE_PARTS
    table: PartTable = field(init=False)

    def __post_init__(self) -> None:
        self.table = PartTable(self.spark, self.root, self.schema)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64("device_name"), F.lit(self.parts)).cast("string")

    @staticmethod
    def _version(batch_id: int) -> str:
        return f"{batch_id + 1:012d}"

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts of the devices in ``rows``."""
        return [r[0] for r in rows.select(self._part()).distinct().collect()]

    def after(self, batch_id: int, parts: list[str] | None = None) -> DataFrame:
        """The state after a micro-batch, of all devices or some parts; empty before the first."""
        version = self._version(batch_id)
        if version not in self.table.versions():
            return self.spark.createDataFrame([], self.schema)
        return self.table.read(version, parts)

    def save(self, rows: DataFrame, batch_id: int, parts: list[str] | None = None) -> None:
        """Commit the state after a micro-batch: ``rows`` are those of ``parts``, or all."""
        before = self._version(batch_id - 1)
        base = before if before in self.table.versions() else None
        named = rows.withColumn("part", self._part())
        self.table.replace(named, None if base is None else parts, self._version(batch_id), base)
        self.table.clean()

    def newest(self) -> DataFrame:
        return self.table.read()
