"""Packs tokenised documents into training windows of one size with hardly any padding.

Documents longer than a window first fill whole windows; what remains of each is
placed by the sum-of-squares rule. A window's fill level is the number of tokens
it holds. Of all levels that leave room for a piece, an empty window included,
the piece goes where the sum of the squared counts of partly filled windows
becomes smallest. That keeps every level rare, so later pieces find windows that
they complete. The counts are kept in an array by level, and a choice is one
pass over it, however many documents came before.

Every task packs its own rows as they arrive, without a shuffle, and holds only
partly filled windows: when these exceed a bound, and at the end, the fullest are
completed with pieces cut from the emptiest. One window per task may then remain.
A window whose length is a power of two needs no padding, so this last one
is cut into windows of such lengths.

Defined cases: a null or empty text is a document that holds only the end token.
Repeated documents are packed like any others, text length is not limited, and an
empty table gives no pieces. Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words whose tokens a worker remembers, and the longest such word.
REMEMBERED_WORDS, LONGEST_REMEMBERED = 1_000_000, 64
#: Letters beyond ASCII that have one form only, and words of such letters and ASCII ones.
ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ"
PLAIN_WORD = re.compile(f"[a-zA-Z{ACCENTED}ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ]+")
SIGNS = frozenset(string.punctuation)
#: Partly filled windows that a task holds at most.
OPEN_WINDOWS = 4_096
#: Bytes of tokens handed on at once.
OUTPUT_BYTES = 8_000_000
#: Bytes of one token id.
ID_BYTES = 4
#: Sequence numbers that each task has for itself, as a power of two.
NUMBERS_PER_TASK = 36
COUNTS = ["start", "length", "doc_tokens", "sequence_id", "offset"]


class WordTokenizer(dict):
    """Token ids of words, as little-endian 32-bit integers, looked up or found when first asked for.

    The vocabulary drops white space and joins nothing across it, so a text's
    tokens are those of its words in a row; nor does it join a letter with a sign
    after it. Words of Latin letters alone are already in the form that the
    tokenizer's preparation would bring them to, but for capitals, and go to its
    model directly.
    """

    def __init__(self, path: str) -> None:
        # Spark runs a task per core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        self.letters = {ord(c): self.whole.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in ACCENTED}

    def __missing__(self, word: str) -> bytes:
        start = PLAIN_WORD.match(word)
        end = start.end() if start else 0
        if end == len(word) > 0:
            plain = word.lower()
            tokens = self.model.tokenize(plain if plain.isascii() else plain.translate(self.letters))
            ids = array("I", [t.id for t in tokens]).tobytes()
        elif end and word[end] in SIGNS:
            ids = self[word[:end]] + self[word[end:]]
        else:
            ids = array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a worker process, which outlives its tasks."""
    return WordTokenizer(path)


@dataclass(slots=True)
class Piece:
    """Consecutive tokens of one document; ``start`` is how many of its tokens come before."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: bytes

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens, and the rest."""
        at = length * ID_BYTES
        return (
            Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]),
            Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[at:]),
        )


@dataclass
class Levels:
    """Partly filled windows by fill level, and what placing a piece at each level costs."""

    size: int
    windows: dict[int, list[list[Piece]]] = field(default_factory=dict)
    held: int = 0

    def __post_init__(self) -> None:
        # The sum of squares changes by 1 - 2n where one of n windows leaves a level, and by 1 + 2n where one
        # joins n others. Empty and full windows don't count, and only levels with a window can lose one.
        self.leave = np.full(self.size + 1, np.iinfo(np.int64).max // 4)
        self.join = np.ones(self.size + 1, np.int64)
        self.leave[0] = self.join[self.size] = 0

    def _count(self, level: int) -> None:
        n = len(self.windows[level])
        self.leave[level] = 1 - 2 * n if n else np.iinfo(np.int64).max // 4
        self.join[level] = 1 + 2 * n

    def place(self, piece: Piece) -> list[Piece] | None:
        """Put a piece shorter than a window where the rule says; the window is returned if that completes it."""
        n = len(piece)
        change = self.leave[: self.size - n + 1] + self.join[n:]
        # The fullest of equally good levels.
        level = self.size - n - int(change[::-1].argmin())
        window = []
        if level:
            window = self.windows[level].pop()
            self._count(level)
            self.held -= 1
        window.append(piece)
        if level + n == self.size:
            return window
        self.keep(window, level + n)
        return None

    def keep(self, window: list[Piece], level: int) -> None:
        self.windows.setdefault(level, []).append(window)
        self._count(level)
        self.held += 1

    def close(self) -> tuple[list[list[Piece]], list[Piece]]:
        """Complete the fullest windows with cuts of the emptiest; all full ones, and the pieces that fill none."""
        waiting = deque(w for level in sorted(self.windows, reverse=True) for w in self.windows[level])
        self.windows, self.held = {}, 0
        self.__post_init__()
        full, spare = [], []
        while waiting or spare:
            window = waiting.popleft() if waiting else []
            room = self.size - sum(map(len, window))
            while room and (spare or waiting):
                if not spare:
                    spare = waiting.pop()
                piece = spare.pop()
                if len(piece) > room:
                    piece, rest = piece.cut(room)
                    spare.append(rest)
                window.append(piece)
                room -= len(piece)
            if room:
                return full, window
            full.append(window)
        return full, []


def without_padding(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut pieces into windows whose lengths are powers of two, the longest first."""
    left, waiting = sum(map(len, pieces)), deque(pieces)
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            piece = waiting.popleft()
            if len(piece) > room:
                piece, rest = piece.cut(room)
                waiting.appendleft(rest)
            window.append(piece)
            room -= len(piece)
        yield window


def windows_of(documents: Iterator[tuple[object, bytes]], size: int) -> Iterator[list[Piece]]:
    """Pack documents, given by id and token bytes, into windows; each is a list of pieces."""
    levels = Levels(size)
    for doc_id, ids in documents:
        tokens = len(ids) // ID_BYTES
        for start in range(0, tokens, size):
            piece = Piece(doc_id, start, tokens, ids[start * ID_BYTES : (start + size) * ID_BYTES])
            window = [piece] if len(piece) == size else levels.place(piece)
            if window:
                yield window
        if levels.held > OPEN_WINDOWS:
            full, pieces = levels.close()
            yield from full
            if pieces:
                levels.keep(pieces, sum(map(len, pieces)))
    full, pieces = levels.close()
    yield from full
    yield from without_padding(pieces)


def pack_documents(
    docs: DataFrame, vocabulary: str | None = None, size: int = 4096, end_id: int = 2
) -> DataFrame:
    """Every document of ``docs`` (``doc_id`` and ``text``) as pieces of windows of at most ``size`` tokens.

    A document is its text's tokens and ``end_id``. Per piece: ``start``, its
    document's tokens before it; ``length``; ``doc_tokens``, the document's
    tokens; ``sequence_id``, its window; ``offset``, the window's tokens before
    it; and ``ids``, its tokens as little-endian 32-bit integers. ``vocabulary``
    is a file, by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    end = array("I", [end_id]).tobytes()
    schema = StructType([docs.schema["doc_id"], *[StructField(c, LongType()) for c in COUNTS], StructField("ids", BinaryType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
        number = TaskContext.get().partitionId() << NUMBERS_PER_TASK
        kinds: list[pa.DataType] = []

        def documents() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                kinds[:] = [batch["doc_id"].type, *[pa.int64()] * len(COUNTS), pa.binary()]
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    yield doc_id, words.encode(text.as_py() or "") + end

        def table(rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            return pa.RecordBatch.from_arrays(columns, schema.names)

        rows, held = [], 0
        for window in windows_of(documents(), size):
            offset = 0
            for piece in window:
                rows.append((piece.doc_id, piece.start, len(piece), piece.doc_tokens, number, offset, piece.ids))
                offset += len(piece)
            number, held = number + 1, held + offset * ID_BYTES
            if held > OUTPUT_BYTES:
                yield table(rows)
                rows, held = [], 0
        if rows:
            yield table(rows)

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(pack, schema)
