"""From raw documents to token files: identify languages, drop near-duplicates and benchmark passages, mix, encode.

``run(spark, folder)`` applies ``STAGES`` in order to ``folder/documents.parquet``.
Each stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written to the shared checkpoint folder and read again as the next stage's
``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, language, mixing, simhash, token_records
from eventide.llm.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no language can be told: those without any letter, also if no row names a language."""
    found = language.identify(docs, language.train(docs))
    return found.filter((F.col("lang_pred") != language.UNKNOWN) | F.col("text").rlike(r"\p{L}")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=4, distance=4)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.repeat_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' tokens as record files; the result is their offset index."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index, files = token_records.tokenize_corpus(docs, tokenizer)
    return index.withColumn("folder", F.lit(files))


STAGES = [
    ("language", known_language),
    ("near-duplicates", near_duplicates),
    ("benchmark", without_benchmark),
    ("mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
