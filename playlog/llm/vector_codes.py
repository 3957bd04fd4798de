"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into integers and cut into equal consecutive parts. Every
part position has a codebook of its own, which starts as that part of the
vectors with the smallest ids and is improved by Lloyd's rounds: assign every
part to its nearest entry, then move each entry to the mean of its parts.

A round does only the work that the last one made necessary. An entry is active
if it moved since. A part whose own entry stayed fixed still has its stored exact
distance, so it is compared with active entries alone; a part whose entry moved
is compared with all. Ties go to the lower entry, as in a full scan.

Assignments and distances are written to the shared work folder after each
round, so a lost executor repeats one round at most. What the driver sees is the
codebooks and one sum per entry and component, never a row's data.

Defined cases: vectors that are null, empty, hold null or non-finite components, or
components of 65,536 or more in size (whose squared distances would not fit)
take no part, nor do vectors of another length than most. A length that the parts
don't divide is filled up with zeros. With fewer vectors than entries every
vector starts one. Repeated vectors and ids are rows like any other; null ids
come last. An empty table gives empty codebooks and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from playlog.sources.storage import new_work_dir

#: Integer steps per unit of a vector's component.
STEPS = 256
LARGEST_COMPONENT = 65_536.0
#: Parts whose distances to a codebook are held in memory at once.
PARTS_AT_ONCE = 20_000


def encodable(vector: Column) -> Column:
    """True for vectors that hold finite components of a size that can be squared and summed."""
    fits = lambda x: F.coalesce(F.abs(x) < LARGEST_COMPONENT, F.lit(False)) & ~F.isnan(x)
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, fits), F.lit(False))


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    """A list column whose rows are equally long, as a matrix."""
    return column.flatten().to_numpy().astype(np.int64).reshape(rows, -1)


def lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A matrix as a list column."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.ravel(), kind))


def in_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors cut into equal parts: an array of vector, part and place within the part."""
    filled = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % parts)))
    return filled.reshape(len(vectors), parts, -1)


def distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of every point to every entry."""
    across = points @ entries.T
    return (points**2).sum(axis=1)[:, None] - 2 * across + (entries**2).sum(axis=1)[None, :]


def reassign(
    points: np.ndarray, entries: np.ndarray, active: np.ndarray, code: np.ndarray, error: np.ndarray
) -> None:
    """Bring ``code`` and ``error`` of one part position up to date with the entries that moved.

    ``code`` and ``error`` are each point's entry and its squared distance from before the move.
    """
    moved = np.flatnonzero(active)
    if not len(moved):
        return
    own_moved = active[code]
    for chosen, among in ((np.flatnonzero(own_moved), np.arange(len(entries))), (np.flatnonzero(~own_moved), moved)):
        for start in range(0, len(chosen), PARTS_AT_ONCE):
            at = chosen[start : start + PARTS_AT_ONCE]
            apart = distances(points[at], entries[among])
            best = apart.argmin(axis=1)
            found, found_error = among[best], apart[np.arange(len(at)), best]
            if among is moved:
                kept = (error[at] < found_error) | ((error[at] == found_error) & (code[at] < found))
                found, found_error = np.where(kept, code[at], found), np.where(kept, error[at], found_error)
            code[at], error[at] = found, found_error


def assigned(rows: DataFrame, books: np.ndarray, active: np.ndarray) -> DataFrame:
    """``rows`` with ``codes`` and ``errors`` brought up to date for entries that moved.

    ``books`` is an array of part, entry and place; ``active`` marks moved entries by part.
    """
    shared = rows.sparkSession.sparkContext.broadcast((books, active))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, active = shared.value
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            points = in_parts(matrix(batch["vector"], n), len(books))
            codes, errors = matrix(batch["codes"], n), matrix(batch["errors"], n)
            for part, entries in enumerate(books):
                reassign(points[:, part], entries, active[part], codes[:, part], errors[:, part])
            new = {"codes": lists(codes, pa.int32()), "errors": lists(errors, pa.int64())}
            names = batch.schema.names
            yield pa.RecordBatch.from_arrays([new.get(c, batch[c]) for c in names], names)

    return rows.mapInArrow(update, rows.schema)


def moved_entries(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean, rounded down, of the parts assigned to it.

    Every task adds up its own rows first and hands on one number per entry and component.
    """
    parts, entries, width = books.shape
    slots = parts * entries

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(slots * width, np.int64), np.zeros(slots, np.int64)
        for batch in batches:
            if batch.num_rows:
                points = in_parts(matrix(batch["vector"], batch.num_rows), parts)
                slot = matrix(batch["codes"], batch.num_rows) + np.arange(parts) * entries
                counts += np.bincount(slot.ravel(), minlength=slots)
                place = slot[:, :, None] * width + np.arange(width)
                # Sums of one batch are far below 2 to the power of 53, so they are exact.
                added = np.bincount(place.ravel(), points.ravel().astype(np.float64), minlength=slots * width)
                sums += added.astype(np.int64)
        used = np.flatnonzero(counts)
        at = (used[:, None] * width + np.arange(width)).ravel()
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(sums[at]), pa.array(np.repeat(counts[used], width))], ["at", "total", "n"]
        )

    totals = rows.select("vector", "codes").mapInArrow(add_up, "at long, total long, n long").groupBy("at")
    moved = books.ravel().copy()
    for at, total, n in totals.agg(F.sum("total"), F.sum("n")).collect():
        moved[at] = total // n
    return moved.reshape(books.shape)


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes for all usable vectors, and the codebooks they refer to.

    ``vectors`` has ``vec_id``, ``vector`` and any other columns, which are kept
    unless they bear the name of a result.
    The result has the vectors as integers, ``codes`` (entry numbers in part
    order) and ``errors`` (squared distances to these entries). The codebooks
    are an array of part, entry and place within the part.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "vector_codes")
    whole = vectors.where(encodable(F.col("vector")))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    step = lambda x: F.floor(x.cast("double") * STEPS).cast("int")
    zeros = lambda kind: F.array_repeat(F.lit(0).cast(kind), parts)
    wanted = 0 if length is None else length["length"]
    rows = whole.where(F.size("vector") == wanted).withColumns(
        {"vector": F.transform("vector", step), "codes": zeros("int"), "errors": zeros("long")}
    )
    own = {"vector": IntegerType(), "codes": IntegerType(), "errors": LongType()}
    schema = StructType([
        StructField(f.name, ArrayType(own[f.name]) if f.name in own else f.dataType) for f in rows.schema.fields
    ])
    if length is None:
        return spark.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    first = rows.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    books = in_parts(np.array([r[0] for r in first], np.int64), parts).transpose(1, 0, 2)
    active = np.ones(books.shape[:2], bool)
    for number in range(rounds + 1):
        path = f"{folder}/assigned-{number}"
        assigned(rows, books, active).write.parquet(path)
        rows = spark.read.schema(schema).parquet(path)
        if number < rounds:
            before, books = books, moved_entries(rows, books)
            active = (books != before).any(axis=2)
    return rows, books
