"""Jobs that bind the corpus operators to the tables of a folder; each takes ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import (
    decontamination,
    html_text,
    language,
    licenses,
    packing,
    pieces,
    pseudonyms,
    simhash,
    toxicity,
    url_rules,
    vector_codes,
    vector_search,
)
from playlog.sources.storage import list_names, read_text_file, work_root, write_text_file


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def fold(count: int) -> Column:
    """A number from 0 to ``count - 1`` that a document's id alone decides, to hold documents out of a fit."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(count))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and a digest of which."""
    found = decontamination.contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, data_dir, "documents"), shingle_words=3, max_bits=2)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, checked by decoding it again."""
    return pieces.encode_documents(read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(fold(4) != 2).select("text", "lang"))
    found = docs.select("doc_id", (fold(4) == 2).alias("held_out"), language.identify(docs, F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learnt from four fifths of the labelled ones."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels").where(fold(5) != 0).select("doc_id", "toxic")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), toxicity.toxicity_score(docs, F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl or keep every page, by explicit and mined URL rules."""
    return url_rules.judge(read(spark, data_dir, "pages"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in every document, the best fit first, with their places."""
    docs = read(spark, data_dir, "documents").select("doc_id", licenses.find_licenses(F.col("text")).alias("found"))
    return docs.select("doc_id", F.col("found.license").alias("licenses"), F.get("found", F.lit(0))["dice"].alias("best_dice"), "found")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return vector_search.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in training windows of 4,096, with a checksum of each piece."""
    pieces = packing.pack_documents(read(spark, data_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every vector, with its error, the error of its label and a hash of the codebooks."""
    vectors = read(spark, data_dir, "embeddings").select("vec_id", "label", F.col("embedding").alias("vector"))
    coded, books = vector_codes.compress(vectors, parts=16, entries=64, rounds=2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    digits = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    error = F.aggregate("errors", F.lit(0).cast("long"), lambda total, e: total + e)
    rows = coded.select("vec_id", "label", F.array_join(digits, "").alias("code"), error.alias("error"))
    labels = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, data_dir, "pages")
    text = html_text.main_text(pages, F.col("html"), html_text.fit_pages(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, by the key of :func:`pseudonym_key`."""
    docs = read(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark)).alias("text"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret that pseudonyms depend on, from the setting ``spark.playlog.pseudonymKey``.

    Without the setting a random one is drawn at first use and kept in the shared
    work folder, so that later runs give equal values the same pseudonyms.
    """
    key = spark.conf.get("spark.playlog.pseudonymKey", None)
    if key:
        return key
    folder = f"{work_root(spark)}/playlog"
    if "pseudonym.key" not in list_names(spark, folder):
        write_text_file(spark, f"{folder}/pseudonym.key", secrets.token_hex(32))
    return read_text_file(spark, f"{folder}/pseudonym.key")
