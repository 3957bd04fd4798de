"""Near-duplicate groups by SimHash and covering locality-sensitive hashing.

A document's 64-bit fingerprint holds, per bit, the majority of that bit over
the hashes of its word shingles. Two fingerprints are linked when they differ
in at most ``max_bits`` bits, and linked fingerprints form groups.

Finding the links: every bit position gets a label of ``max_bits + 1`` binary
digits. Each non-zero vector of as many digits gives a table, whose mask keeps
the positions with an odd inner product of label and vector. Whichever
``max_bits`` positions two fingerprints differ in, some vector is orthogonal to
all their labels, so some table masks all the differences away and the pair
shares a bucket there: no pair within the radius is missed.

Buckets are never expanded into pairs. Two fingerprints are at most
``2 * k`` bits apart exactly if they share a variant with up to ``k`` bits
flipped, so the fingerprints of a bucket list their variants and all that share
one are linked to the smallest of them. The work is linear in the number of
distinct fingerprints, however many copies a text has.

Defined cases: null, empty and blank texts have no words and fingerprint zero,
and are linked like any other; a text shorter than a shingle is one shingle;
rows that repeat a ``doc_id`` share its group; rows without one are returned
with their group but never name it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlog.llm.components import connected_components
from playlog.sources.storage import stage

BITS = 64
SEED = 42
#: Shingle hashes held at once for one text.
CHUNK = 100_000


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text, as a signed 64-bit integer."""
    # bytes.lower() and bytes.split() know ASCII letters and white space only, as intended.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, total, CHUNK):
        part = words[start : start + CHUNK + size - 1]
        shingles = zip(*(part[i:] for i in range(size)))
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype=">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``code`` (the fingerprint as a signed long) of every row."""

    @F.pandas_udf("long")
    def code(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([simhash(t, shingle_words) for t in batch], dtype="int64")

    return docs.select("doc_id", code("text").alias("code"))


def covering_masks(max_bits: int) -> list[int]:
    """Signed masks of the tables; see the module's text."""
    width = max_bits + 1
    labels = [1 + i % (2**width - 1) for i in range(BITS)]
    masks = [sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2) for v in range(1, 2**width)]
    return [_signed(m) for m in masks]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def code_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``code`` values at most ``max_bits`` apart.

    ``codes`` has one row per distinct ``code``, with its ``node``.
    """
    if max_bits % 2 or not 0 < max_bits <= 6:
        raise ValueError("max_bits must be 2, 4 or 6")
    masks = F.array(*[F.lit(m) for m in covering_masks(max_bits)])
    keyed = codes.select("code", "node", F.explode(masks).alias("mask")).withColumn(
        "bucket", F.col("code").bitwiseAND(F.col("mask"))
    )
    shared = (
        keyed.groupBy("mask", "bucket").agg(F.min("code").alias("first"), F.max("code").alias("last"))
        .where("first < last").select("mask", "bucket")
    )
    # Differences within a bucket lie outside its mask, so only those bits need flipping.
    near = keyed.join(shared, ["mask", "bucket"]).groupBy("code", "node").agg(
        F.bit_or(F.bitwise_not("mask")).alias("open")
    )
    flips = [
        _signed(sum(1 << i for i in places))
        for count in range(max_bits // 2 + 1)
        for places in combinations(range(BITS), count)
    ]
    variants = near.select(
        "node",
        F.explode(
            F.transform(
                F.filter(F.array(*[F.lit(f) for f in flips]), lambda f: f.bitwiseAND(F.col("open")) == f),
                lambda f: f.bitwiseXOR(F.col("code")),
            )
        ).alias("variant"),
    )
    centres = variants.groupBy("variant").agg(F.min("node").alias("centre"), F.max("node").alias("last"))
    return (
        variants.join(centres.where("centre < last").select("variant", "centre"), "variant")
        .where("node > centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's own included.
    """
    prints = stage(fingerprints(docs, shingle_words))
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("node"))
    groups = connected_components(code_links(codes.where("node IS NOT NULL"), max_bits))
    named = codes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_representatives(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without the documents whose group has a smaller ``doc_id``; rows without an id stay."""
    extra = near_duplicates(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)
