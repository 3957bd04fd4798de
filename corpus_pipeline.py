"""Prepare a corpus for language-model training, from raw documents to vocabulary pieces.

``run`` applies the stages in order. Each stage works on all that the one
before it kept, and its result is written to the shared work folder and read
again, so that a later failure never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm import decontamination, pieces, pseudonyms, simhash, toxicity
from playlog.llm.jobs import pseudonym_key, read
from playlog.sources.storage import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity models reject."""
    return toxicity.drop_toxic(docs, read(spark, data_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document by id of each near-duplicate group."""
    return simhash.keep_representatives(docs, shingle_words=3, max_bits=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark."""
    return decontamination.drop_contaminated(docs, read(spark, data_dir, "benchmark"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give personal numbers, dates and addresses pseudonyms, and bring the text's length up to date."""
    replaced = docs.withColumn("text", pseudonyms.pseudonymise(F.col("text"), pseudonym_key(spark)))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, with a check that they decode to its text."""
    return pieces.encode_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("personal data", replace_personal_data),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the last one's result."""
    docs, root = read(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{root}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
