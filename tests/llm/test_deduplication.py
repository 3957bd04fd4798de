import random

import pytest
import xxhash

from playlog.llm import decontamination as D
from playlog.llm import simhash as S
from playlog.llm.components import connected_components

DOCS = "doc_id long, text string, code long, n_words string"


def groups_by_hand(nodes, linked):
    """The smallest reachable node of every node."""
    group = {n: n for n in nodes}
    while True:
        lower = {n: min(group[m] for m in nodes if m == n or linked(n, m)) for n in nodes}
        if lower == group:
            return group
        group = lower


def test_components_of_chains_and_cycles(spark):
    rng = random.Random(1)
    edges = [(i, i + 1) for i in range(0, 40)] + [(rng.randrange(100, 140), rng.randrange(100, 140)) for _ in range(30)]
    links = set(edges) | {(b, a) for a, b in edges}
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges + [(None, 1)], "a long, b long")).collect()}
    assert got == groups_by_hand(nodes, lambda a, b: (a, b) in links)


@pytest.mark.parametrize("max_bits", [2, 4])
def test_no_link_within_the_radius_is_lost(spark, max_bits):
    rng = random.Random(max_bits)
    codes = [rng.getrandbits(64) for _ in range(40)]
    for code in codes[:20] * 3:
        codes.append(code ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, max_bits + 1))))
    codes = sorted(set(codes))
    rows = spark.createDataFrame([(S._signed(c), i) for i, c in enumerate(codes)], "code long, node long")
    got = {r.node: r.component for r in connected_components(S.code_links(rows, max_bits)).collect()}
    expected = groups_by_hand(range(len(codes)), lambda a, b: (codes[a] ^ codes[b]).bit_count() <= max_bits)
    assert {i: got.get(i, i) for i in range(len(codes))} == expected


def test_near_duplicates_with_odd_rows(spark):
    words = [f"w{i}" for i in range(300)]
    texts = {0: " ".join(words), 1: " ".join(words).upper(), 2: " ".join(words[:-1]), 3: None, 4: "", 5: " \n", 6: "one two", 7: "ONE\ttwo"}
    rows = [(i, t, i, "x") for i, t in texts.items()] + [(7, "ONE\ttwo", 7, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    got = S.near_duplicates(docs).collect()
    component = {r.doc_id: r.component_id for r in got}
    assert len(got) == 9 and (component[1], component[4], component[5], component[7]) == (0, 3, 3, 6)
    prints = {r.doc_id: r.fingerprint for r in got}
    assert prints[3] == "0" * 16 and prints[6] == f"{xxhash.xxh64_intdigest(b'one two', 42):016x}"
    kept = S.keep_representatives(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(component.values())
    assert S.near_duplicates(docs.limit(0)).count() == 0


def contamination_by_hand(text, items, size):
    words = [w.decode() for w in D.words(text)]
    hit, found = set(), set()
    for item, passage in items:
        own = [w.decode() for w in D.words(passage)]
        for start in range(max(1, len(own) - size + 1)) if own else ():
            window = own[start:start + size]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found |= {str(item)}
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_pairs", [7, 100_000])
def test_contamination_matches_a_plain_search(spark, block_pairs):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choice("abcdé") + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 4, 5, 9]))) for i in range(12)] + [(20, None), (21, "!?"), (22, "B, b")]
    texts = [text(rng.randint(0, 60)) for _ in range(60)] + [None, "", "...", "zz " * 500 + items[5][1]]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
           for r in D.contamination(docs, bench, window_words=4, block_pairs=block_pairs).collect()}
    assert got == {i: contamination_by_hand(t, items, 4) for i, t in enumerate(texts)}


def test_contamination_of_and_by_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c", 1, "x")], DOCS)
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert D.contamination(docs.limit(0), bench).count() == 0
    assert D.drop_contaminated(docs, bench.limit(0)).collect() == docs.collect()
    assert D.drop_contaminated(docs, bench).count() == 0
