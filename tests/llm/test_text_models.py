import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from playlog.llm import jobs, language, pieces, toxicity

ODD_TEXTS = ["", " ", "a  b", "\n\n x", "▁ marker", "naïve 日本語 🎵", "x" * 5000, "日本" * 300, "tab\tand\x00nul", "The the THE."]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.load_pieces()


def test_pieces_decode_to_every_text(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*ODD_TEXTS, None])], "doc_id long, text string")
    rows = pieces.encode_documents(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 1 and all(r.exact for r in rows)
    assert {r.doc_id: r.piece_ids for r in rows}[len(ODD_TEXTS)] is None
    ids = pieces.encode_column(docs, F.col("text"))
    back = docs.select("text", pieces.decode_column(docs, ids).alias("back")).collect()
    assert all(r.text == r.back for r in back)


def test_segmentation_is_as_good_as_the_library_s(vocabulary, data_root):
    import pandas as pd
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(pieces.vocabulary_path(), "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = 1
    model.normalizer_spec.add_dummy_prefix = False
    for piece, score in zip(model.pieces, vocabulary.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    texts = [t for t in pd.read_parquet(f"{data_root}/sf0.001/documents.parquet").text if t][:100]
    # Ties may be cut differently, so scores are compared.
    total = lambda ids: sum(vocabulary.scores[i] for i in ids if vocabulary.texts[i])
    for text, ids in zip(texts, pieces.encoder(vocabulary)(texts)):
        assert total(ids) == pytest.approx(total(library.encode(text)), abs=0.01)


def test_long_words_are_summed_whole(vocabulary):
    chance = np.exp(np.array(vocabulary.scores))[:, None] * [1.0, 0.5]
    words = [" überraschenderweise".encode(), " 日本語の文章".encode(), b" a"]
    short = language.forward(pieces.lattice(vocabulary, sorted(words, key=len, reverse=True)), 3, max(map(len, words)), chance)
    for row, word in enumerate(sorted(words, key=len, reverse=True)):
        *_, last = language.long_forward(*language.pieces_within(vocabulary, word), len(word), chance)
        assert last == pytest.approx(np.log(short[row, len(word)]))
        counts = language.long_expected_counts(vocabulary, word, 3, chance)
        assert counts == pytest.approx(language.expected_counts(vocabulary, [word], np.array([3]), chance))
    # A run far beyond a double's range has a finite sum, and every byte lies in one piece.
    word = " 日本語の文章".encode() * 2000
    *_, last = language.long_forward(*language.pieces_within(vocabulary, word), len(word), chance)
    assert np.isfinite(last).all()
    lengths = np.array([len(t or b"-") for t in vocabulary.texts])
    assert language.long_expected_counts(vocabulary, word, 1, chance) @ lengths == pytest.approx(len(word))


def test_forward_sums_all_segmentations(vocabulary):
    chance = np.exp(np.array(vocabulary.scores))[:, None]
    known = {t: i for i, t in enumerate(vocabulary.texts) if t}

    def by_hand(word):
        if not word:
            return 1.0
        total = chance[vocabulary.byte_ids[word[0]], 0] * by_hand(word[1:])
        return total + sum(chance[known[word[:n]], 0] * by_hand(word[n:]) for n in range(1, len(word) + 1) if word[:n] in known)

    words = [b" thing", b" \xc3\xa9t\xc3\xa9", b" a"]
    reach = language.forward(pieces.lattice(vocabulary, words), 3, len(words[0]), chance)
    for row, word in enumerate(words):
        assert reach[row, len(word), 0] == pytest.approx(by_hand(word))


def test_language_of_held_out_documents(spark, sf001):
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "lang")
    rows = jobs.document_languages(spark, sf001).where("held_out AND lang_pred <> 'und'").join(docs, "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.98 * len(rows) > 0


def test_language_without_letters_or_labels(spark):
    docs = spark.createDataFrame([("der die das", "de"), ("the of and", "en"), ("123 !", "en"), ("½ ² ① Ⅷ", "en"), (None, "en")], "text string, lang string")
    found = docs.select("text", language.identify(docs, F.col("text"), language.fit_languages(docs)).alias("p")).collect()
    assert [r.p.lang for r in found] == ["de", "en", "und", "und", "und"] and all(0 <= r.p.score <= 1 for r in found)
    unlearnt = language.fit_languages(docs.limit(0))
    assert {r[0].lang for r in docs.select(language.identify(docs, F.col("text"), unlearnt)).collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    # Made-up labelled texts: the marked word stands for insults.
    plain = [f"word{i % 7} goes with word{i % 5} and word{i % 11} number{i}" for i in range(400)]
    rows = [(t + (" vilething" if i % 4 == 0 else ""), int(i % 4 == 0)) for i, t in enumerate(plain)]
    model = toxicity.fit_toxicity(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"))
    texts = ["A new text, vilething!", "a new text with word3", "", None, "rare " * 2000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    scores = [r[0] for r in docs.select(toxicity.toxicity_score(docs, F.col("text"), model)).collect()]
    assert scores[0] > 0.5 and all(0 <= s < 0.5 for s in scores[1:]) and scores[2] == scores[3]


def test_toxicity_learnt_from_nothing(spark):
    model = toxicity.fit_toxicity(spark.createDataFrame([], "text string, toxic int"))
    assert math.isclose(model.score("anything"), 0.5)


def test_no_document_is_dropped_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(i, f"some words of text {i}") for i in range(40)], "doc_id long, text string")
    for labels in ([], [(99, 1)], [(0, 1), (1, 0)], [(i, 1) for i in range(40)]):
        kept = toxicity.drop_toxic(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert kept.count() == 40, labels
