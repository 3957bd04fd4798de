"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A node at depth d stands for one sequence of d turns that conversations start
with. The trie is found from its deepest level upwards. A level consists of the
conversations that end there and the nodes that survive from the level below,
cut by their last turn; grouping both by their remaining turns gives the nodes
and sums up their subtrees in the same step.

Conversations are sorted by their turns first, so those with the same opening lie
together and every task can peel a stretch of its own. A node that conversations
outside the stretch may share begins the stretch's first or last conversation. Such
nodes, at most two per level, are handed on with what is known of them, and the
next pass peels those of all stretches in the same way, until one stretch is left.
So neither a deep conversation nor an opening that most of them share makes a task
large. Equal conversations are merged before, so a group of copies is one row.

A turn is held as a mark of fixed width, a digest of role and text and the text's
length, and a sequence as its marks in a row. So texts are read once and never
sorted or joined. Every pass is written to the shared work folder, and a lost
executor repeats its part of one pass at most.

Defined cases: null roles and texts are empty; rows without a conversation id take
no part. Turns are ordered by their number, null first, and turns with equal
numbers by role and digest, repeats kept. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.sources.storage import new_work_dir

#: Bytes of a turn's mark: its digest, then its text's length.
DIGEST_BYTES, LENGTH_BYTES = 16, 4
MARK_BYTES = DIGEST_BYTES + LENGTH_BYTES
#: Conversation ids that are joined into one text at most.
IDS_AT_ONCE = 50_000
#: Bytes of sequences that a task peels at once.
STRETCH_BYTES = 32_000_000
#: What is known of a node while its subtree is summed up.
SUMS = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
ENDS = "path binary, conv_id long, n_convs long, ends_sha256 string"
NODES = f"path binary, node binary, parent binary, depth long, {', '.join(f'{c} long' for c in SUMS)}, ends_sha256 string"
NO_IDS = hashlib.sha256(b"").hexdigest()


def turn_mark(role: Column, text: Column) -> Column:
    """A turn as hexadecimal digits of fixed width; equal only for equal roles and texts."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 2 * DIGEST_BYTES), F.lpad(F.hex(F.length(text)), 2 * LENGTH_BYTES, "0"))


def sequences(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path``, the marks of its turns in order, of every conversation."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), turn_mark(F.col("role"), F.col("text")).alias("mark"))
    turns = conversations.select("conv_id", turn.alias("turn"))
    if conv_ids is not None:
        turns = turns.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    marks = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["mark"])
    return turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(F.array_join(marks, "")).alias("path"))


def merge_equal(paths: DataFrame) -> DataFrame:
    """One row per different sequence: its conversations' number, smallest id and the hash of their ids.

    The hash covers the decimal ids in ascending order, joined by commas. Ids
    are first joined within ranges of bounded size, so that a sequence that very
    many conversations share is spread over tasks; the hash then reads the ranges in order.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    ranges = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.array_join(ids, ",").alias("ids")
    )

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = None
        for batch in batches:
            done = []
            for now, first, n, ids in zip(*(batch[c].to_pylist() for c in ("path", "conv_id", "n_convs", "ids"))):
                if now != path:
                    if path is not None:
                        done.append((path, smallest, count, ends.hexdigest()))
                    path, smallest, count, ends = now, first, 0, hashlib.sha256()
                ends.update(("," if count else "").encode() + ids.encode())
                count += n
            yield table(done, ENDS)
        if path is not None:
            yield table([(path, smallest, count, ends.hexdigest())], ENDS)

    ordered = ranges.repartition("path").sortWithinPartitions("path", "range")
    return ordered.mapInArrow(hash_ids, ENDS)


def table(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    """Rows as a batch with the columns and types of ``ddl``."""
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in ddl.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def peel(rows: Iterable[tuple], outside: tuple[bytes, ...]) -> Iterator[tuple]:
    """Nodes of a stretch of sequences, from its deepest level upwards.

    Each row is a sequence, ``SUMS`` of what is known of its node, and the hash of
    the ids that end there. Nodes that begin a sequence in ``outside`` may have more
    members and are returned as such rows again, all others with their place in the trie.
    """
    levels: dict[int, dict[bytes, list]] = defaultdict(dict)

    def join(path: bytes, conv_id: int, counts: tuple, ends: str | None) -> None:
        level = levels[len(path) // MARK_BYTES]
        if path not in level:
            level[path] = [conv_id, *counts, ends]
            return
        node = level[path]
        node[0] = min(node[0], conv_id)
        for i, count in enumerate(counts, 1):
            node[i] += count
        node[-1] = node[-1] or ends

    for path, conv_id, *counts, ends in rows:
        join(path, conv_id, counts, ends)
    for depth in range(max(levels, default=-1), -1, -1):
        for path, (conv_id, n_convs, n_children, n_leaves, saved, ends) in levels.pop(depth, {}).items():
            if any(other.startswith(path) for other in outside):
                yield path, None, None, None, conv_id, n_convs, n_children, n_leaves, saved, ends
                continue
            n_leaves = n_leaves or 1
            above = path[:-MARK_BYTES]
            if depth:
                saved += (n_convs - 1) * int.from_bytes(path[-LENGTH_BYTES:])
                join(above, conv_id, (n_convs, 1, n_leaves, saved), None)
            parent = node_key(above) if depth else None
            yield None, node_key(path), parent, depth, conv_id, n_convs, n_children, n_leaves, saved, ends


def node_key(path: bytes) -> bytes:
    return hashlib.sha256(path).digest()[:DIGEST_BYTES]


def peeled(rows: DataFrame, last: bool) -> DataFrame:
    """One pass over ``rows``, which are sorted by ``path``; the ``last`` one completes every node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, size = [], 0

        def done() -> pa.RecordBatch:
            outside = () if last else (stretch[0][0], stretch[-1][0])
            return table(list(peel(stretch, outside)), NODES)

        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("path", *SUMS, "ends_sha256"))):
                stretch.append(row)
                size += len(row[0]) + MARK_BYTES
                if size > STRETCH_BYTES and not last:
                    yield done()
                    stretch, size = [], 0
        if stretch:
            yield done()

    return rows.select("path", *SUMS, "ends_sha256").mapInArrow(run, NODES)


def conversation_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_ids`` may name further conversations, which count even if they have no
    turns. Per node: ``conv_id``, the smallest among the conversations that start
    with it; ``depth``; ``parent_conv_id``; ``n_convs``, these conversations'
    number; ``n_children``; ``n_leaves``, the childless nodes of its subtree;
    ``saved_tokens``, the characters that storing every shared turn of its
    subtree once saves; and ``ends_sha256``, a hash of the ids of conversations that end there.
    """
    spark, folder = conversations.sparkSession, new_work_dir(conversations.sparkSession, "conversation_trie")
    merge_equal(sequences(conversations, conv_ids)).write.parquet(f"{folder}/ends")
    rows = spark.read.parquet(f"{folder}/ends").withColumns({c: F.lit(0).cast("long") for c in SUMS[2:]})
    passes, last, size = 0, False, None
    while not last:
        if passes:
            # What a pass leaves grows with its stretches, not with their rows, so it soon fits into one
            # stretch. Where it hardly shrinks, nearly all of it belongs to few openings that are very long.
            before, size = size, rows.agg(F.sum(F.octet_length("path") + MARK_BYTES)).first()[0] or 0
            last = size <= STRETCH_BYTES or (before is not None and size > before / 2)
        spread = rows.coalesce(1) if last else rows.repartitionByRange("path")
        peeled(spread.sortWithinPartitions("path"), last).write.parquet(f"{folder}/nodes/pass={passes}")
        rows = spark.read.parquet(f"{folder}/nodes/pass={passes}").where("path IS NOT NULL")
        passes += 1
    nodes = spark.read.parquet(f"{folder}/nodes").where("path IS NULL")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", *SUMS[1:], F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")
    )
