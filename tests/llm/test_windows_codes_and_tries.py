"""Packing, vector codes and the conversation trie against plain versions."""

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from playlog.llm import conversation_trie as conversation_trie_module
from playlog.llm import jobs, packing, vector_codes
from playlog.llm.conversation_trie import conversation_trie


def check_packing(spark, docs, size=4096):
    """Every document's ids lie in exactly one piece each, and windows are full or as long as a power of two."""
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    plain.encode_special_tokens = True
    wanted = sorted(
        plain.encode(r.text or "", add_special_tokens=False).ids + [2] for r in docs.select("text").collect()
    )
    pieces = packing.pack_documents(docs, size=size).collect()
    windows, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append(p)
        texts[p.doc_id].append(p)
        assert len(p.ids) == 4 * p.length > 0
    for window in windows.values():
        window.sort(key=lambda p: p.offset)
        at = 0
        for p in window:
            assert p.offset == at
            at += p.length
        assert at == size or at & (at - 1) == 0 and at < size
    got = []
    for held in texts.values():
        held.sort(key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in held), "<u4").tolist()
        assert [p.start for p in held] == np.cumsum([0] + [p.length for p in held])[:-1].tolist()
        assert {p.doc_tokens for p in held} == {len(ids)}
        got.append(ids)
    assert sorted(got) == wanted
    return windows


def test_packing_keeps_every_token_once(spark, odd):
    windows = check_packing(spark, jobs.read(spark, odd, "documents"))
    assert sum(len(w) for w in windows.values()) < 1300


def test_packing_odd_texts(spark):
    # Made-up texts: none, empty, white space only, marks without a base letter, control token text, no spaces at all.
    texts = [None, "", " \n\t ", "́a ́", "<|endoftext|> A", "x" * 300_000, "word " * 60_000, "É é\r\nÉ", "same", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    check_packing(spark, docs.withColumn("ids", docs["doc_id"]), size=512)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_piece_goes_where_the_squared_counts_are_least():
    size, rng = 40, random.Random(3)
    levels, counts = packing.Levels(size), [0] * (size + 1)

    def squares(level, n):
        after = counts.copy()
        after[level] -= level > 0
        after[level + n] += level + n < size
        return sum(c * c for c in after)

    for number in range(3000):
        n = rng.choice([3, 7, 11, 13, 18, 26, 39])
        best = min(squares(h, n) for h in range(size - n + 1) if h == 0 or counts[h])
        full = levels.place(packing.Piece(number, 0, n, b"\0" * 4 * n))
        now = [0] * (size + 1)
        for level, windows in levels.windows.items():
            now[level] = len(windows)
        assert sum(c * c for c in now) == best
        assert full is None or sum(map(len, full)) == size
        counts = now


def test_open_windows_are_bounded(monkeypatch):
    monkeypatch.setattr(packing, "OPEN_WINDOWS", 10)
    # More than half a window each, so no two fit without a cut.
    documents = [(i, b"\1\0\0\0" * 33) for i in range(1000)]
    windows = list(packing.windows_of(iter(documents), 64))
    lengths = [sum(map(len, w)) for w in windows]
    assert sum(lengths) == 33_000 and sum(n < 64 for n in lengths) <= 6


def plain_codes(vectors, parts, entries, rounds):
    """Lloyd's rounds with full scans, in Python integers."""
    width = -(-len(vectors[0]) // parts)
    cut = [[(v + [0] * parts)[p * width : (p + 1) * width] for p in range(parts)] for v in vectors]
    books = [[list(v[p]) for v in cut[:entries]] for p in range(parts)]

    def assign():
        found = []
        for v in cut:
            apart = [[sum((a - b) ** 2 for a, b in zip(v[p], e)) for e in books[p]] for p in range(parts)]
            found.append([(d.index(min(d)), min(d)) for d in apart])
        return found

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for e in range(len(books[p])):
                own = [v[p] for v, f in zip(cut, found) if f[p][0] == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own)]
    return assign(), books


@pytest.mark.parametrize("spread, rounds", [(2, 2), (40, 4), (3, 6)])
def test_codes_equal_full_scans(spark, spread, rounds):
    rng = random.Random(spread)
    # Small integers make equal distances common.
    vectors = [[rng.randint(-spread, spread) for _ in range(8)] for _ in range(400)]
    rows = [(i, [x / 256 for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>").repartition(5)
    coded, books = vector_codes.compress(table, parts=4, entries=9, rounds=rounds)
    wanted, wanted_books = plain_codes(vectors, 4, 9, rounds)
    assert books.tolist() == wanted_books
    for r in coded.collect():
        assert list(zip(r.codes, r.errors)) == wanted[r.vec_id]


def test_codes_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [1.0, None, 0.0], [nan, 0.0, 0.0], [inf, 0.0, 0.0], [1e30, 0.0, 0.0], [1.0, 2.0],
               [0.1, -0.1, 0.001], [0.1, -0.1, 0.001], [0.0, 0.0, 0.0]]
    table = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, vector array<double>, codes string")
    coded, books = vector_codes.compress(table, parts=2, entries=64)
    got = {r.vec_id: (r.vector, r.codes, r.errors) for r in coded.collect()}
    assert got == {7: ([25, -26, 0], [0, 0], [0, 0]), 8: ([25, -26, 0], [0, 0], [0, 0]), 9: ([0, 0, 0], [2, 0], [0, 0])}
    assert books.shape == (2, 3, 2)
    empty, books = vector_codes.compress(table.limit(0))
    assert empty.count() == 0 and books.size == 0


def plain_trie(conversations):
    """Nodes by sequence, from a dict of conversations given as lists of (role, text)."""
    members, nodes = defaultdict(list), []
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)

    def walk(path):
        leaves, saved = 0, (len(members[path]) - 1) * len(path[-1][1]) if path else 0
        for child in children[path]:
            more = walk(child)
            leaves, saved = leaves + more[0], saved + more[1]
        leaves = leaves or 1
        ends = ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
        nodes.append((
            min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]),
            len(children[path]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest(),
        ))
        return leaves, saved

    if conversations:
        walk(())
    return sorted(nodes, key=str)


@pytest.mark.parametrize("stretch_bytes", [conversation_trie_module.STRETCH_BYTES, 3000])
def test_trie_equals_plain_version(spark, monkeypatch, stretch_bytes):
    monkeypatch.setattr(conversation_trie_module, "STRETCH_BYTES", stretch_bytes)
    rng = random.Random(1)
    # Made-up chat turns from a tiny vocabulary, so that openings repeat.
    turns = [("user", "a"), ("user", "é🎵"), ("assistant", "a"), ("", "usera"), (None, None), ("user", "")]
    chats = {c: [rng.choice(turns) for _ in range(rng.randint(0, 5))] for c in range(0, 600_000, 1500)}
    rows = [(c, None if i == 0 else i, r, t, "x") for c, chat in chats.items() for i, (r, t) in enumerate(chat)]
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, 1, "user", "a", "x")], "conv_id long, turn int, role string, text string, path string")
    ids = spark.createDataFrame([(c,) for c in chats], "conv_id long")
    plain = {c: [(r or "", t or "") for r, t in chat] for c, chat in chats.items()}
    got = sorted((tuple(r) for r in conversation_trie(table, ids).collect()), key=str)
    assert got == plain_trie(plain)
    # A long chat as logged after each of its turns, and others that depart from it.
    chat = [("user", f"turn {i}") for i in range(120)]
    grown = {i: chat[:i] + [("user", "else")] * (i % 3) for i in range(1, 121)}
    rows = [(c, i, *turn) for c, turns in grown.items() for i, turn in enumerate(turns)]
    logged = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted((tuple(r) for r in conversation_trie(logged).collect()), key=str) == plain_trie(grown)
    with_turns = {c: chat for c, chat in plain.items() if chat}
    assert sorted((tuple(r) for r in conversation_trie(table).collect()), key=str) == plain_trie(with_turns)
    assert conversation_trie(table.limit(0)).count() == 0
