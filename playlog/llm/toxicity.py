"""Toxicity scores from two class-conditional Kneser-Ney models.

One model describes toxic texts, the other ordinary ones. Both estimate a
word from the word before it, back off from rare pairs to single words, and from
rare words to one backoff distribution that the classes share: the number of
different words a word follows, over both classes together. A discount is taken
from the pooled count of an expression, not from each class, so an expression
seen a few times gives both classes the same probability and says nothing,
however unlikely it is.

A text is scored by the difference of its two log-likelihoods, normalised by
length over the whole text, over its most toxic passage and over its most toxic
expression. A logistic fit on labelled texts that the counts have not seen turns
these into a probability.

Defined cases: null, empty and wordless texts have differences of zero and get
the score of such a text; label rows without text or label are not learnt from;
without any label of one class every score is the share of toxic labels. Where
the labels don't tell toxic texts from ordinary ones, no document is dropped.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlog.sources.storage import stage

WORD = re.compile(r"[^\W\d_]+")
#: Texts by which an expression's pooled count is discounted: single words, and pairs.
WORD_DISCOUNT, PAIR_DISCOUNT = 3, 20
PASSAGE_WORDS = 15
#: Bound of the fit: different labelled texts read.
MAX_ROWS = 20_000
#: One labelled row in so many is kept from the counts, for the logistic fit.
CALIBRATION_PART = 4


@dataclass
class ToxicityModel:
    """Log-likelihood differences of words and pairs; ``unseen`` is that of any other word.

    ``learnt`` tells whether both classes had texts to count and texts to fit the weights with.
    """

    differences: dict[str, float] = field(default_factory=dict)
    unseen: float = 0.0
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)
    learnt: bool = False

    def features(self, text: str | None) -> tuple[float, float, float]:
        words = WORD.findall((text or "").lower())
        if not words:
            return 0.0, 0.0, 0.0
        get, unseen = self.differences.get, self.unseen
        single = [get(w, unseen) for w in words]
        if self.pairs:
            single[1:] = [get(f"{a} {b}", s) if a in self.pairs else s for a, b, s in zip(words, words[1:], single[1:])]
        total = np.concatenate([[0.0], np.cumsum(single)])
        size = min(PASSAGE_WORDS, len(words))
        return float(total[-1]) / len(words), float((total[size:] - total[:-size]).max()) / size, max(single)

    def __post_init__(self):
        self.pairs = {e.split(" ")[0] for e in self.differences if " " in e}

    def score(self, text: str | None) -> float:
        z = self.weights[0] + sum(w * x for w, x in zip(self.weights[1:], self.features(text)))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def expression_counts(labelled: DataFrame) -> DataFrame:
    """``expression`` (a word or a pair) with the number of toxic and of ordinary texts that hold it."""

    @F.pandas_udf("array<string>")
    def expressions(texts: pd.Series) -> pd.Series:
        found = (WORD.findall(t.lower()) for t in texts)
        return pd.Series([sorted({*w, *(f"{a} {b}" for a, b in zip(w, w[1:]))}) for w in found], dtype=object)

    return labelled.select("toxic", F.explode(expressions("text")).alias("expression")).groupBy("expression").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")
    )


def fit_toxicity(labelled: DataFrame, max_rows: int = MAX_ROWS) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1) of about ``max_rows`` different texts, chosen by hash.

    Copies with the same label count once, so none outweighs other texts.
    """
    rows = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select("text", F.col("toxic").cast("long"))
    rows = rows.withColumn("h", F.xxhash64("text"))
    share = min(1.0, max_rows / max(1, rows.select("h", "toxic").distinct().count()))
    rows = stage(rows.where(F.pmod("h", F.lit(1_000_003)) < F.lit(share * 1_000_003)).dropDuplicates(["h", "toxic"]))
    held = F.pmod(F.shiftright("h", 32), F.lit(CALIBRATION_PART)) == 0
    counts = stage(expression_counts(rows.where(~held)).withColumn("n", F.expr("toxic + ordinary")))
    is_pair = F.col("expression").contains(" ")
    model = ToxicityModel(*_differences(counts, is_pair))
    features = _features(rows.where(held), model)
    model.weights = _logistic(features[:, :-1], features[:, -1])
    model.learnt = bool(model.differences) and len(set(features[:, -1])) == 2
    return model


def _differences(counts: DataFrame, is_pair: Column) -> tuple[dict[str, float], float]:
    """The smoothed log-likelihood difference of every expression above its discount, and of all others."""
    words = counts.where(~is_pair)
    rest = F.least(F.lit(WORD_DISCOUNT), "n") / F.col("n")
    total = words.agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"),
        F.sum(rest * F.col("toxic")).alias("toxic_rest"), F.sum(rest * F.col("ordinary")).alias("ordinary_rest"),
    ).first()
    if not total.toxic or not total.ordinary:
        return {}, 0.0
    continued = counts.where(is_pair).groupBy(F.substring_index("expression", " ", -1).alias("expression")).agg(
        F.count("*").alias("follows")
    )
    kinds = counts.where(is_pair).count() + 1
    known = (
        counts.where((~is_pair & (F.col("n") > WORD_DISCOUNT)) | (is_pair & (F.col("n") > PAIR_DISCOUNT)))
        .join(continued, "expression", "left").collect()
    )
    backoff = total.toxic_rest / total.toxic, total.ordinary_rest / total.ordinary
    by_word, single = {}, {}
    for r in known:
        if " " not in r.expression:
            shared, keep = ((r.follows or 0) + 0.5) / kinds, 1 - WORD_DISCOUNT / r.n
            by_word[r.expression] = r
            single[r.expression] = (
                keep * r.toxic / total.toxic + backoff[0] * shared,
                keep * r.ordinary / total.ordinary + backoff[1] * shared,
            )
    out = {w: math.log(t / o) for w, (t, o) in single.items()}
    for r in known:
        first, _, second = r.expression.partition(" ")
        if second and first in by_word and second in single:
            rest, before = PAIR_DISCOUNT / r.n, by_word[first]
            t, o = (
                (1 - rest) * n / max(1, h) + rest * p
                for n, h, p in zip((r.toxic, r.ordinary), (before.toxic, before.ordinary), single[second])
            )
            out[r.expression] = math.log(t / o)
    return out, math.log(backoff[0] / backoff[1]) if min(backoff) > 0 else 0.0


def _features(rows: DataFrame, model: ToxicityModel) -> np.ndarray:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.features(t) for t in batch["text"]]
            yield pd.DataFrame(found, columns=["a", "b", "c"]).assign(toxic=batch["toxic"].to_numpy())

    found = rows.select("text", "toxic").mapInPandas(measure, "a double, b double, c double, toxic long").collect()
    return np.array(found, dtype=float).reshape(-1, 4)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton steps; the first weight is the constant."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        w = w - np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge * np.eye(len(w)), slope)
    return tuple(w.tolist())


def toxicity_score(docs: DataFrame, text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is labelled toxic."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shared.value.score(t) for t in batch], dtype="float64")

    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, learnt from the labelled ones among them."""
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")
    model = fit_toxicity(labelled)
    return docs.where(toxicity_score(docs, F.col("text"), model) < threshold) if model.learnt else docs
