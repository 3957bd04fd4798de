"""Benchmark decontamination: documents that repeat passages of evaluation items.

Every benchmark item is cut into windows of consecutive words, and a document
word is hit when it lies inside an occurrence of some window. The search is a
prefix-filtered set join: a document can only contain a window if it contains
every word shingle of it, so one shingle is enough to look up, and the rarest
over all documents gives the fewest candidates. A candidate must leave room for
the whole window before and after the shingle, and is then compared word by word.

Windows are searched in blocks of a fixed number, each small enough to send to
every task, so that a benchmark of any size is searched in bounded memory.

Defined cases: null and wordless texts have no words, no hits and are clean; an
item without words is never contained; an item without an id causes hits but is
not listed; rows that repeat a ``doc_id`` are one document with the hits of all;
document rows without an id are not reported.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.sources.storage import stage

#: Digits, letters a-z and everything beyond ASCII, as UTF-8 bytes of lower-cased text.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW_WORDS = 13
SHINGLE_WORDS = 3
#: (window, item) pairs in one block: some 20 MB of text.
BLOCK_PAIRS = 100_000


def words(text: str | None) -> list[bytes]:
    return WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct (``window``, ``item_id``) pairs; a window is its words joined by spaces."""

    @F.pandas_udf("array<string>")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            found = [w.decode("utf-8", "replace") for w in words(text)]
            starts = range(max(1, len(found) - window_words + 1)) if found else ()
            out.append([" ".join(found[i : i + window_words]) for i in starts])
        return pd.Series(out, dtype=object)

    return benchmark.select(F.explode(cut("text")).alias("window"), F.col("item_id").cast("string")).distinct()


class Block:
    """Windows as numbered words, and the shingles that they consist of."""

    def __init__(self, pairs: list):
        self.items: dict[tuple[int, ...], list[str]] = defaultdict(list)
        self.number: dict[bytes, int] = {}
        for window, item in pairs:
            key = tuple(self.number.setdefault(w, len(self.number) + 1) for w in window.encode().split(b" "))
            self.items[key].extend([] if item is None else [item])
        self.sizes = sorted({min(SHINGLE_WORDS, len(w)) for w in self.items})
        self.prefix: dict[int, list[tuple[tuple[int, ...], int]]] = {}
        self.codes = self.sorted_codes(c for w in self.items for c in self.shingles(w))

    def shingles(self, window: tuple[int, ...]) -> list[int]:
        size = min(SHINGLE_WORDS, len(window))
        return self.code(np.array(window, dtype=np.int64), size).tolist()

    @staticmethod
    def sorted_codes(codes) -> np.ndarray:
        """Distinct codes in order, and one that nothing equals, so that a search never ends empty."""
        return np.array([*sorted(set(codes)), -1], dtype=np.int64)

    def code(self, ids: np.ndarray, size: int) -> np.ndarray:
        """One number per ``size`` consecutive words; zero where a word is in no window."""
        n = len(ids) - size + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64)
        code, known = np.zeros(n, dtype=np.int64), np.ones(n, dtype=bool)
        for i in range(size):
            part = ids[i : i + n]
            code = code * (len(self.number) + 1) + part
            known &= part > 0
        return np.where(known, code, 0)

    def look_up(self, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
        """Number of words of a text, and position and code of every shingle that some window has."""
        get = self.number.get
        ids = np.array([get(w, 0) for w in words(text)], dtype=np.int64)
        places, codes = [], []
        for size in self.sizes:
            code = self.code(ids, size)
            at = np.flatnonzero(code)
            at = at[self.codes[np.searchsorted(self.codes[:-1], code[at])] == code[at]]
            places.append(at)
            codes.append(code[at])
        return len(ids), np.concatenate([[], *places]).astype(np.int64), np.concatenate([[0][:0], *codes])

    def keep_rarest(self, frequency: dict[int, int]) -> None:
        """Index every window under its rarest shingle alone."""
        self.prefix = defaultdict(list)
        for window in self.items:
            shingles = self.shingles(window)
            offset = min(range(len(shingles)), key=lambda i: (frequency.get(shingles[i], 0), i))
            self.prefix[shingles[offset]].append((window, shingles, offset))

    def search(self, n_words: int, places: np.ndarray, codes: np.ndarray) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of hit words (start, end) and the items found, from what ``look_up`` gave.

        A window occurs where all its shingles stand in their order.
        """
        hit, items = np.zeros(n_words + 2, dtype=np.int8), set()
        found = set(zip(places.tolist(), codes.tolist()))
        for place, code in found:
            for window, shingles, offset in self.prefix.get(code, ()):
                start, end = place - offset, place - offset + len(window)
                if start >= 0 and end <= n_words and all((start + i, s) in found for i, s in enumerate(shingles)):
                    hit[start + 1 : end + 1] = 1
                    items.update(self.items[window])
        edges = np.flatnonzero(np.diff(hit)).tolist()
        return list(zip(edges[::2], edges[1::2])), items


def search_block(docs: DataFrame, block: Block) -> DataFrame:
    """``doc_id``, ``n_words``, and what the block's windows hit: ``runs`` of words and ``items``."""
    spark = docs.sparkSession
    windows = spark.sparkContext.broadcast(block)

    @F.pandas_udf("n_words long, places array<long>, codes array<long>")
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([windows.value.look_up(t) for t in texts], columns=["n_words", "places", "codes"])

    # The texts are read once; what follows works on the few shingles that windows share with them.
    shingles = stage(docs.select("doc_id", look_up("text").alias("s")))
    counts = shingles.select(F.explode("s.codes").alias("code")).groupBy("code").count()
    block.keep_rarest({r["code"]: r["count"] for r in counts.toLocalIterator()})
    indexed = spark.sparkContext.broadcast(block)

    @F.pandas_udf("runs array<struct<start: long, end: long>>, items array<string>")
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [indexed.value.search(*row) for row in batch.itertuples(index=False)]
            yield pd.DataFrame({
                "runs": [[{"start": a, "end": b} for a, b in runs] for runs, _ in rows],
                "items": [sorted(items) for _, items in rows],
            })

    return shingles.select("doc_id", "s.n_words", search("s").alias("hit")).select("doc_id", "n_words", "hit.*")


def covered(runs: Column) -> Column:
    """Number of words inside at least one run."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        F.array_sort(runs),
        start,
        lambda done, run: F.struct(
            F.greatest(done["end"], run["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), run["end"] - F.greatest(done["end"], run["start"]))).alias("n"),
        ),
        lambda done: done["n"],
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    least_share: int = 20,
    block_pairs: int = BLOCK_PAIRS,
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``contaminated``, and ``runs`` of hit words.

    A document is contaminated when at least one word in ``least_share`` is hit.
    """
    windows = item_windows(benchmark, window_words)
    blocks = max(1, -(-windows.count() // block_pairs))
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    found = None
    for number in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(blocks)) == number)
        hits = search_block(docs, Block(part.collect()))
        found = hits if found is None else found.unionByName(hits)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.flatten(F.collect_list("runs")).alias("runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
    ).select(
        "doc_id",
        "n_words",
        covered(F.col("runs")).alias("n_hit"),
        "item_ids",
        F.expr(f"size(runs) > 0 AND {least_share} * n_hit >= n_words").alias("contaminated"),
        "runs",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; rows without an id stay."""
    found = contamination(docs, benchmark).where("contaminated").select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)
