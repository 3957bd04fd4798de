"""Language identification by segmentation-marginalised unigram models.

Every language has its own probabilities for the pieces of one fixed, public
vocabulary. The likelihood of a word is the sum over all ways to cut it into
pieces, which the forward algorithm adds up from left to right; a text's is the
product over its words, and the language with the greatest one is predicted.
The probabilities come from the expected piece counts of labelled texts: each
way to cut a word counts by its share under a common starting distribution.

Defined cases: null texts and texts without letters are ``und`` with score 0;
without any labelled text every text is ``und``; ties go to the first language
by name. Runs of letters are scored whole, however long.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.llm.pieces import Pieces, in_parts, lattice, load_pieces, remember

WORD = re.compile(r"[^\W\d_]+")
#: Words of up to so many bytes are summed side by side: their probability stays within a double's range.
SHORT_BYTES = 40
UNDETERMINED = "und"
#: Bound of the fit: labelled texts read per language.
ROWS_PER_LANGUAGE = 1_000
#: Hashes are compared with a language's share of them.
HASHES = 1_000_003
#: Added to every expected piece count.
SMOOTHING = 0.1
#: Words scored in one step.
TOGETHER = 5_000


def words_of(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    words = WORD.findall(text.lower())
    if all(map(str.isalpha, words)):
        return words
    # The pattern also takes signs with a numeric value, such as fractions, for letters.
    return [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]


def unit(word: str) -> bytes:
    """A word as it stands in a text: after a space."""
    return b" " + word.encode()


def forward(edges: list, words: int, size: int, chance: np.ndarray) -> np.ndarray:
    """Per word and position, the summed probability of all ways to get there (one column a language)."""
    reach = np.zeros((words, size + 1, chance.shape[1]))
    reach[:, 0] = 1
    for i, j, rows, piece in edges:
        reach[rows, j] += reach[rows, i] * chance[piece]
    return reach


def expected_counts(pieces: Pieces, words: list[bytes], times: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """How often each piece is used, over all ways to cut each word, weighted by their probability."""
    sizes = np.array([len(w) for w in words])
    edges, every = list(lattice(pieces, words)), np.arange(len(words))
    ahead = forward(edges, len(words), sizes[0], chance)[:, :, 0]
    behind, total = np.zeros_like(ahead), np.zeros(len(chance))
    behind[every, sizes] = times / np.maximum(ahead[every, sizes], 1e-300)
    for i, j, rows, piece in reversed(edges):
        behind[rows, i] += chance[piece, 0] * behind[rows, j]
        np.add.at(total, piece, ahead[rows, i] * chance[piece, 0] * behind[rows, j])
    return total


def pieces_within(pieces: Pieces, word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and id of every piece inside one long word, byte pieces included."""
    text = np.frombuffer(word, dtype=np.uint8).astype(np.int32)
    start, node, depth = np.arange(len(text)), np.zeros(len(text), dtype=np.int32), 0
    found = [(start, start + 1, np.array(pieces.byte_ids)[text])]
    while len(start):
        inside = start + depth < len(text)
        start, node = start[inside], node[inside]
        child = pieces.base[node] + text[start + depth]
        fits = pieces.check[child] == node
        start, node, depth = start[fits], child[fits], depth + 1
        whole = pieces.value[node] >= 0
        found.append((start[whole], start[whole] + depth, pieces.value[node][whole]))
    return tuple(np.concatenate(column) for column in zip(*found))


def long_forward(start: np.ndarray, end: np.ndarray, piece: np.ndarray, size: int, chance: np.ndarray) -> Iterator[np.ndarray]:
    """The logarithm of :func:`forward` for each position of one word, however long.

    Only positions that pieces still reach are held, and they are scaled as the sum gets small.
    """
    order = np.argsort(start, kind="stable")
    first = np.searchsorted(start[order], np.arange(size + 1)).tolist() + [len(order)]
    end, piece = end[order].tolist(), piece[order].tolist()
    reach, scale = {0: np.ones(chance.shape[1])}, np.zeros(chance.shape[1])
    for i in range(size + 1):
        if i % 16 == 0:
            peak = np.max(list(reach.values()), axis=0)
            reach, scale = {j: value / peak for j, value in reach.items()}, scale + np.log(peak)
        here = reach.pop(i)
        yield np.log(np.maximum(here, 1e-300)) + scale
        for k in range(first[i], first[i + 1]):
            reach[end[k]] = reach.get(end[k], 0.0) + here * chance[piece[k]]


def long_expected_counts(pieces: Pieces, word: bytes, times: int, chance: np.ndarray) -> np.ndarray:
    """:func:`expected_counts` of one long word."""
    start, end, piece = pieces_within(pieces, word)
    chance = chance[:, :1]
    ahead = np.concatenate(list(long_forward(start, end, piece, len(word), chance)))
    # Read from its end, a word has the same pieces the other way round.
    behind = np.concatenate(list(long_forward(len(word) - end, len(word) - start, piece, len(word), chance)))[::-1]
    used = times * np.exp(ahead[start] + np.log(chance[piece, 0]) + behind[end] - ahead[-1])
    return np.bincount(piece, used, len(chance))


@dataclass
class LanguageModel:
    languages: list[str]
    chances: np.ndarray
    pieces: Pieces


def fit_languages(labelled: DataFrame, path: str | None = None, rows_per_language: int = ROWS_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``rows_per_language`` different texts a language, chosen by hash."""
    pieces = load_pieces(path)
    # Byte pieces start as unlikely as the rarest piece.
    start = np.exp(np.array(pieces.scores))[:, None]
    start[pieces.byte_ids] = start.min()
    shared = labelled.sparkSession.sparkContext.broadcast((pieces, start))
    known = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("h"))
    texts = known.select("lang", "h").distinct().groupBy("lang").count().collect()
    chosen = [F.when(F.col("lang") == r["lang"], HASHES * min(1.0, rows_per_language / r["count"])) for r in texts]
    share = F.coalesce(*chosen, F.lit(0.0))
    rows = known.where(F.pmod("h", F.lit(HASHES)) < share).dropDuplicates(["lang", "h"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, chance = shared.value
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in in_parts(texts):
                    words = Counter(unit(w) for t in part for w in words_of(t))
                    order = sorted((w for w in words if len(w) <= SHORT_BYTES), key=len, reverse=True)
                    total = np.zeros(len(chance))
                    for w in words:
                        if len(w) > SHORT_BYTES:
                            total += long_expected_counts(pieces, w, words[w], chance)
                    for start in range(0, len(order), TOGETHER):
                        some = order[start : start + TOGETHER]
                        total += expected_counts(pieces, some, np.array([words[w] for w in some]), chance)
                    used = np.flatnonzero(total)
                    yield pd.DataFrame({"lang": lang, "piece": used.astype(np.int32), "n": total[used]})

    counted = rows.select("lang", "text").mapInPandas(count, "lang string, piece int, n double")
    found = counted.groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    languages = sorted({r.lang for r in found})
    weights = np.full((len(languages), len(pieces.texts)), SMOOTHING)
    for r in found:
        weights[languages.index(r.lang), r.piece] += r.n
    return LanguageModel(languages, (weights / weights.sum(axis=1, keepdims=True)).T, pieces)


def identify(docs: DataFrame, text: Column, model: LanguageModel) -> Column:
    """A struct of the predicted ``lang`` and its ``score``, the probability given the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, found = shared.value, {}

        def likelihoods(words: list[bytes]) -> list[np.ndarray]:
            sizes = np.array([len(w) for w in words])
            reach = forward(lattice(model.pieces, words), len(words), sizes[0], model.chances)
            return list(np.log(np.maximum(reach[np.arange(len(words)), sizes], 1e-300)))

        def likelihood(word: bytes) -> np.ndarray:
            if len(word) <= SHORT_BYTES:
                return found[word]
            for last in long_forward(*pieces_within(model.pieces, word), len(word), model.chances):
                pass
            return last

        def best(words: list[bytes]) -> tuple[str, float]:
            if not words or not model.languages:
                return UNDETERMINED, 0.0
            total = np.sum([likelihood(w) for w in words], axis=0)
            top = int(total.argmax())
            return model.languages[top], float(1 / np.exp(total - total[top]).sum())

        for batch in batches:
            out = []
            for part in in_parts(batch):
                texts = [[unit(w) for w in words_of(t or "")] for t in part]
                if model.languages:
                    remember(found, {w for words in texts for w in words if len(w) <= SHORT_BYTES}, likelihoods, TOGETHER)
                out.extend(best(words) for words in texts)
            yield pd.DataFrame(out, columns=["lang", "score"])

    return predict(text)
