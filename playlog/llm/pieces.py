"""SentencePiece encoding and decoding: unigram Viterbi over a double-array trie of pieces.

The best segmentation of a text is the one whose pieces have the greatest sum
of log scores. A space is written as a marker inside pieces; the trie stores
the marker as the space itself, so that a text's own UTF-8 bytes walk the trie.
A character that no piece covers is written as its bytes (byte fallback), and
so is a marker character that stands in the text itself, which makes decoding
exact for every text.

No piece spans a line break, and in every piece markers stand only in front.
A text therefore falls apart, without changing its best segmentation, into
units of leading spaces and the characters after them. Units repeat, so each
Python worker remembers the segmentations of recent ones.

Defined cases: a null text encodes to null and decodes to null; an empty text
encodes to no pieces. Text length is not limited.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
VOCABULARY_FILE = "piece_bpe_32k.model"
UNIT = re.compile(rb"\n| *[^ \n]+| +")
#: Added, per character, to the lowest piece score for characters written as bytes.
FALLBACK_PENALTY = 10.0
REMEMBERED_UNITS = 300_000
#: Bytes; no piece is longer.
LONGEST_REMEMBERED = 64


@dataclass(frozen=True)
class Pieces:
    """A vocabulary: piece texts (marker as space), log scores, ids of the 256 byte pieces, and its trie."""

    texts: list[bytes | None]
    scores: list[float]
    byte_ids: list[int]
    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the public vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def load_pieces(path: str | None = None, ranked: bool = True) -> Pieces:
    """Read a SentencePiece model file with byte fallback.

    With ``ranked`` the file's scores are negative merge ranks, as byte-pair
    models store them, and a piece of rank r gets the Zipf log probability
    log(1 / ((r + 1) * H)); otherwise they are log probabilities already.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path(path))
    size = model.vocab_size()
    scores = [float(model.get_score(i)) for i in range(size)]
    texts: list[bytes | None] = [None] * size
    byte_ids = [-1] * 256
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            texts[i] = piece.replace(MARKER, " ").encode()
    if -1 in byte_ids:
        raise ValueError("the vocabulary has no byte pieces, so not every text can be encoded")
    if any(t and (b"\n" in t or b" " in t.lstrip(b" ")) for t in texts):
        raise ValueError("pieces must hold no line break, and markers only in front")
    if max(len(t) for t in texts if t) > LONGEST_REMEMBERED:
        raise ValueError(f"pieces must have at most {LONGEST_REMEMBERED} bytes")
    if ranked:
        total = math.log(sum(1 / (1 - s) for s, t in zip(scores, texts) if t))
        scores = [-math.log(1 - s) - total for s in scores]
    return Pieces(texts, scores, byte_ids, *build_trie({t: i for i, t in enumerate(texts) if t}))


def build_trie(keys: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A double-array trie: the child of node s by byte c is t = base[s] + c where check[t] == s.

    ``value`` holds a key's number at its last node and -1 elsewhere.
    """
    children: list[dict[int, int]] = [{}]
    values = [-1]
    for key, number in keys.items():
        node = 0
        for c in key:
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
                values.append(-1)
            node = children[node][c]
        values[node] = number
    size = 2 * len(children) + 512
    base, check, value = [0] * size, [-1] * size, [-1] * size
    check[0] = 0
    # Single children fill the gaps from ``free`` on; families go to ever later places, so no search starts over.
    free, family = 1, 1
    waiting = [(0, 0)]
    while waiting:
        node, slot = waiting.pop()
        value[slot] = values[node]
        codes = list(children[node])
        if not codes:
            continue
        if len(codes) == 1:
            while check[free] != -1 or free <= codes[0]:
                free += 1
            start = free - codes[0]
        else:
            while any(check[family + c] != -1 for c in codes):
                family += 1
            start = family
            family += 1
        if max(free, family) + 512 >= len(check):
            for array, fill in ((base, 0), (check, -1), (value, -1)):
                array.extend([fill] * size)
        base[slot] = start
        for c in codes:
            check[start + c] = slot
            waiting.append((children[node][c], start + c))
    return tuple(np.array(a, dtype=np.int32) for a in (base, check, value))


def lattice(pieces: Pieces, units: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """All pieces inside many short units at once: (start, end, rows, piece ids), in order of start.

    ``rows`` are places in ``units``, which must be sorted by falling length.
    The trie is walked for all units in step, and a unit leaves the walk where
    no piece goes on. Every byte is also a piece of its own.
    """
    sizes = np.array([len(u) for u in units])
    text = np.zeros((len(units), sizes[0] + 1), dtype=np.int32)
    text[np.arange(sizes[0] + 1) < sizes[:, None]] = np.frombuffer(b"".join(units), dtype=np.uint8)
    longer = [int(np.searchsorted(-sizes, -i, side="left")) for i in range(sizes[0] + 1)]
    byte_ids = np.array(pieces.byte_ids, dtype=np.int32)
    for i in range(sizes[0]):
        rows = np.arange(longer[i])
        yield i, i + 1, rows, byte_ids[text[rows, i]]
        node = np.zeros(len(rows), dtype=np.int32)
        for j in range(i, sizes[0]):
            going = slice(None, int(np.searchsorted(rows, longer[j])))
            child = pieces.base[node[going]] + text[rows[going], j]
            found = pieces.check[child] == node[going]
            rows, node = rows[going][found], child[found]
            if not len(rows):
                break
            piece = pieces.value[node]
            whole = piece >= 0
            yield i, j + 1, rows[whole], piece[whole]


def remember(found: dict, units: set, compute, together: int = 20_000) -> None:
    """Add ``compute`` of the units that ``found`` lacks, forgetting all others when it is full."""
    new = sorted(units - found.keys(), key=len, reverse=True)
    if len(found) + len(new) > REMEMBERED_UNITS:
        found.clear()
        new = sorted(units, key=len, reverse=True)
    for start in range(0, len(new), together):
        part = new[start : start + together]
        found.update(zip(part, compute(part)))


def in_parts(texts, characters: int = 1_000_000) -> Iterator[list]:
    """The texts in order, in lists of about so many characters, to bound what is held at once."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def encoder(pieces: Pieces):
    """A function from texts to their best piece ids, text by text."""
    base, check, value = pieces.base.tolist(), pieces.check.tolist(), pieces.value.tolist()
    score_at = [pieces.scores[i] if i >= 0 else -math.inf for i in value]
    lengths = np.array([len(t or b"-") for t in pieces.texts])
    fallback = min(s for s, t in zip(pieces.scores, pieces.texts) if t) - FALLBACK_PENALTY
    scores = np.array(pieces.scores)
    # One penalty a character written as bytes: continuation bytes cost nothing.
    byte_scores = [0.0 if b & 0xC0 == 0x80 else fallback for b in range(256)]
    scores[pieces.byte_ids] = byte_scores

    # Results are kept as the bytes of 32-bit ids, which join fast and cost little memory.
    def best_paths(units: list[bytes]) -> list[bytes]:
        sizes = np.array([len(u) for u in units])
        best = np.full((len(units), sizes[0] + 1), -np.inf)
        last = np.zeros(best.shape, dtype=np.int32)
        best[:, 0] = 0
        for i, j, rows, piece in lattice(pieces, units):
            score = best[rows, i] + scores[piece]
            better = score > best[rows, j]
            best[rows[better], j], last[rows[better], j] = score[better], piece[better]
        backwards, at, every = [], sizes, np.arange(len(units))
        while at.any():
            backwards.append(np.where(at > 0, last[every, at], -1))
            at = at - np.where(at > 0, lengths[backwards[-1]], 0)
        path = np.ascontiguousarray(np.array(backwards[::-1], dtype=np.int32).T)
        ids, ends = path[path >= 0].tobytes(), np.cumsum(4 * (path >= 0).sum(axis=1)).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends)]

    def best_path(unit: bytes) -> bytes:
        """The same for one long unit, such as a paragraph in a script without spaces."""
        n = len(unit)
        best, last = [-math.inf] * (n + 1), [0] * (n + 1)
        best[0] = 0.0
        for i in range(n):
            here, node, j = best[i], 0, i
            score = here + byte_scores[unit[i]]
            if score > best[i + 1]:
                best[i + 1], last[i + 1] = score, pieces.byte_ids[unit[i]]
            for c in unit[i : i + LONGEST_REMEMBERED]:
                child = base[node] + c
                if check[child] != node:
                    break
                node, j = child, j + 1
                score = here + score_at[node]
                if score > best[j]:
                    best[j], last[j] = score, value[node]
        path = []
        while n:
            path.append(last[n])
            n -= int(lengths[last[n]])
        return np.array(path[::-1], dtype=np.int32).tobytes()

    found: dict[bytes, bytes] = {}

    def encode(texts) -> Iterator[np.ndarray | None]:
        for part in in_parts(texts):
            cut = [None if t is None else UNIT.findall(t.encode("utf-8", "surrogatepass")) for t in part]
            units = set(chain.from_iterable(filter(None, cut)))
            long = {u for u in units if len(u) > LONGEST_REMEMBERED}
            remember(found, units - long, best_paths)
            found.update((u, best_path(u)) for u in long)
            for text in cut:
                ids = b"".join(map(found.__getitem__, text or ()))
                yield None if text is None else np.frombuffer(ids, dtype=np.int32)
            for u in long:
                del found[u]

    return encode


def decoder(pieces: Pieces):
    """A function from an array of piece ids to the text; ids that stand for no text are skipped."""
    table = [t or b"" for t in pieces.texts]
    for byte, number in enumerate(pieces.byte_ids):
        table[number] = bytes([byte])

    def decode(ids) -> str:
        return b"".join(map(table.__getitem__, ids.tolist())).decode("utf-8", "surrogatepass")

    return decode


def encode_column(df: DataFrame, text: Column, path: str | None = None, ranked: bool = True) -> Column:
    """The piece ids (array<int>) of a text column."""
    shared = df.sparkSession.sparkContext.broadcast(load_pieces(path, ranked))

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        run = encoder(shared.value)
        for batch in batches:
            for part in in_parts(batch):
                yield pd.Series(list(run(part)), dtype=object)

    return encode(text)


def decode_column(df: DataFrame, ids: Column, path: str | None = None) -> Column:
    """The text of a piece-id column."""
    shared = df.sparkSession.sparkContext.broadcast(load_pieces(path))

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        run = decoder(shared.value)
        for batch in batches:
            yield pd.Series([None if x is None else run(x) for x in batch], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Each document's id, piece ids, their number, and whether decoding gives its text back exactly."""
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(path))

    @F.pandas_udf("piece_ids array<int>, exact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        run, back = encoder(shared.value), decoder(shared.value)
        for batch in batches:
            for part in in_parts(batch):
                ids = list(run(part))
                exact = [x is None or back(x) == t for x, t in zip(ids, part)]
                yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "exact": exact})

    encoded = docs.select("doc_id", encode("text").alias("e"))
    return encoded.select("doc_id", "e.piece_ids", F.size("e.piece_ids").cast("long").alias("n_pieces"), "e.exact")
