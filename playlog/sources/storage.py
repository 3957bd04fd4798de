"""Storage helpers: the shared work folder, versioned tables and file-system checks.

Replacing a table never deletes or overwrites the version being read. Each
write goes to a new version folder; a small commit marker written after the
data is complete makes it current. Readers resolve the newest committed
version, so an interrupted write leaves the previous version in place.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one non-hidden file."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_matching(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Paths below ``root``, relative to it, that match a glob pattern with as many levels as they have."""
    fs, p = _fs(spark, f"{root}/{pattern}")
    depth = pattern.count("/") + 1
    return sorted("/".join(str(s.getPath()).split("/")[-depth:]) for s in fs.globStatus(p) or [])


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, which every executor must reach."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared work root for one run of a job."""
    stamp = time.strftime("%Y%m%d-%H%M%S", time.gmtime())
    return f"{work_root(spark)}/playlog/{name}/{stamp}-{uuid.uuid4().hex[:8]}"


def new_version_name() -> str:
    """A name that sorts behind those of earlier versions."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, root: str, fmt: str = "parquet", note: str = "", **options) -> str:
    """Write ``df`` as a new version of the table at ``root`` and commit it, with a ``note`` about it.

    Returns the version folder. Earlier versions stay readable until the commit
    marker of this one exists.
    """
    spark = df.sparkSession
    version = new_version_name()
    path = f"{root}/{version}"
    df.write.format(fmt).options(**options).save(path)
    write_text_file(spark, f"{root}/{COMMITS}/{version}", note)
    return path


def version_note(spark: SparkSession, version: str) -> str:
    """The note that a version, given by its folder, was written with."""
    root, _, name = version.rpartition("/")
    return read_text_file(spark, f"{root}/{COMMITS}/{name}")


def current_version(spark: SparkSession, root: str) -> str | None:
    names = [n for n in list_names(spark, f"{root}/{COMMITS}") if n.startswith("v")]
    return f"{root}/{names[-1]}" if names else None


def read_current(
    spark: SparkSession, root: str, schema: StructType | str | None, fmt: str = "parquet", **options
) -> DataFrame:
    """Read the newest committed version of the table at ``root``; empty if none.

    With ``schema`` None the stored schema is used, and a table without a
    committed version is an error.
    """
    path = current_version(spark, root)
    if path is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def remove(spark: SparkSession, path: str) -> None:
    """Remove a file or folder; callers name only what they wrote themselves."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


class _Staging(threading.local):
    folder: str | None = None


_staging = _Staging()


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Within this block :func:`stage` writes to a folder that is removed at the end.

    For work that repeats without end, such as a stream's micro-batches: nothing
    that was staged in the block may be read after it.
    """
    before, _staging.folder = _staging.folder, new_work_dir(spark, "stages")
    try:
        yield
    finally:
        made, _staging.folder = _staging.folder, before
        remove(spark, made)


def stage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and read it from there.

    Used for a batch that several later branches read, so that its parsing
    runs once and a lost executor does not force it to run again.
    """
    spark = df.sparkSession
    if _staging.folder is not None:
        path = f"{_staging.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/playlog/rdd-checkpoints")
    return df.checkpoint(eager=True)
