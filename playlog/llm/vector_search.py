"""Nearest neighbours by inner product, with multi-index hashing over learned binary codes.

Vectors are centred, rotated and cut to their signs. The rotation is learnt on a
bounded sample: principal axes first, then alternating steps that bring the
rotated vectors closer to their own signs. The code is split into substrings and
each is indexed by value. Two codes within radius r must have some substring
within r / substrings, so probing all values that near in every index retrieves
every code within the radius. The retrieved vectors are then ranked by their
exact inner product. The radius is the smallest that finds the wanted share of
the true neighbours in the sample, and grows for a query that it finds too few for.

Queries and rows are split into blocks of bounded size by a hash of their id,
every pair of blocks is searched by one task, and a query's best are merged
afterwards. Of equal vectors only the first by id can rank, so the others stay
out of the index: a vector repeated without end costs no more than a few rows.

Defined cases: vectors that are null, all zero, hold null or non-finite
components, or differ in length from most others take no part; ties go to the
smaller id; a query gets all rows there are if these are fewer than asked for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlog.sources.storage import stage

SUBSTRING_BITS = 16
#: Rows that the rotation and the radius are learnt from.
SAMPLE_ROWS = 4_000
#: Share of the sample's true neighbours that the radius must find.
TARGET_RECALL = 0.97
#: Rows and queries that one task searches at once.
BLOCK_ROWS, BLOCK_QUERIES = 8_000, 4_000
SCHEMA = "query_id long, vec_id long, score double"


@dataclass
class Codes:
    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, x: np.ndarray) -> np.ndarray:
        """One row of 16-bit substrings for each vector."""
        signs = (x - self.centre) @ self.rotation > 0
        signs = np.pad(signs, ((0, 0), (0, -signs.shape[1] % SUBSTRING_BITS)))
        return np.packbits(signs, axis=1).view(np.uint16)


def fit_codes(x: np.ndarray, neighbours: int, rounds: int = 30) -> Codes:
    """Learn the rotation and the radius from sample vectors."""
    centre = x.mean(axis=0)
    y = x - centre
    rotation = np.linalg.eigh(y.T @ y)[1][:, ::-1]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(y.T @ np.where(y @ rotation > 0, 1.0, -1.0))
        rotation = u @ v
    codes = Codes(centre, rotation, 0)
    bits, queries = codes.encode(x), x[:200]
    order = np.argsort(-(queries @ x.T), axis=1)[:, 1 : neighbours + 1]
    apart = np.bitwise_count(bits[: len(queries), None] ^ bits[order]).sum(axis=2)
    codes.radius = int(np.quantile(apart, TARGET_RECALL, method="higher")) if apart.size else x.shape[1]
    return codes


def search_block(rows: pd.DataFrame, queries: pd.DataFrame, codes: Codes, k: int) -> pd.DataFrame:
    """The best ``k`` of one block of rows for each of one block of queries, by multi-index hashing."""
    if rows.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    ids, x = rows["vec_id"].to_numpy(), np.array(rows["vector"].tolist(), dtype=np.float64)
    query_ids, q = queries["vec_id"].to_numpy(), np.array(queries["vector"].tolist(), dtype=np.float64)
    bits, query_bits = codes.encode(x), codes.encode(q)
    index = []
    for part in bits.T:
        order = np.argsort(part, kind="stable")
        values, starts = np.unique(part[order], return_index=True)
        index.append((values, np.repeat(np.arange(len(values)), np.diff([*starts, len(part)])), order))
    out, longest = [], SUBSTRING_BITS * bits.shape[1]
    for query, vector, code in zip(query_ids, q, query_bits):
        radius = codes.radius
        while True:
            near = np.zeros(len(x), dtype=bool)
            for (values, place, order), value in zip(index, code):
                near[order[(np.bitwise_count(values ^ value) <= radius // len(code))[place]]] = True
            near = np.flatnonzero(near)
            near = near[(np.bitwise_count(bits[near] ^ code).sum(axis=1) <= radius) & (ids[near] != query)]
            if len(near) >= k or radius >= longest:
                break
            radius = min(longest, radius + bits.shape[1])
        # Summed row by row, so that equal vectors get exactly equal scores.
        score = (x[near] * vector).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        out.append(pd.DataFrame({"query_id": query, "vec_id": ids[near][best], "score": score[best]}))
    return pd.concat(out)


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """Per query row its ``k`` nearest other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``vector``; ``is_query`` is a condition on ``vec_id``.
    """
    vectors = stage(vectors.where(F.col("vec_id").isNotNull() & usable(F.col("vector"))).select("vec_id", "vector"))
    sizes = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    spark = vectors.sparkSession
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("vector") == sizes["n"])
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).select("vector").collect()
    codes = spark.sparkContext.broadcast(fit_codes(np.array([r[0] for r in sample], dtype=np.float64), k))
    copies = Window.partitionBy("vector").orderBy("vec_id")
    rows = vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    queries = vectors.where(is_query)
    row_blocks, query_blocks = -(-sizes["count"] // BLOCK_ROWS), max(1, -(-queries.count() // BLOCK_QUERIES))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", block(row_blocks).alias("row_block"), every(query_blocks).alias("query_block"))
    right = queries.select("*", every(row_blocks).alias("row_block"), block(query_blocks).alias("query_block"))

    def search(rows: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        return search_block(rows, queries, codes.value, k)

    keys = ["row_block", "query_block"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
