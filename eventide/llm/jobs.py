"""The corpus jobs over a folder of tables: each takes ``(spark, folder)`` and reads ``documents.parquet`` whole."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (byte_repeats, decontamination, embeddings, fuzzy_lines, hidden_markov, language, merkle, mixing, passages, search,
                          simhash, spot_signatures, token_records)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from each document."""
    return mixing.mix_sources(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words found in each document."""
    found = decontamination.contamination(documents(spark, folder), benchmark(spark, folder))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def _fold(parts: int) -> Column:
    """A document's part, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text, learned from the labelled documents of three parts in four."""
    docs = documents(spark, folder)
    model = language.train(docs.filter(~_fold(4).eqNullSafe(F.lit(2))))
    rows = docs.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "text")
    return language.identify(rows, model).drop("text")


def token_output(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents into record files in ascending id order, and describe what the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    index, files = token_records.tokenize_corpus(documents(spark, folder), tokenizer)
    return token_records.record_digests(index, files)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    left = passages.remove_repeated_passages(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 50 bytes that an earlier one has."""
    left = byte_repeats.remove_repeated_bytes(documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each text under a hidden Markov model of the documents of six parts in seven."""
    docs = documents(spark, folder)
    scored = hidden_markov.score_corpus(docs, docs.filter(~_fold(7).eqNullSafe(F.lit(2))))
    return scored.select("doc_id", F.coalesce(_fold(7) == 2, F.lit(False)).alias("held_out"),
                         *[c for c in scored.columns if c != "doc_id"])


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each text, and how alike it is to an edited form and to the next document."""
    return spot_signatures.compare_with_next(documents(spark, folder))


def similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without lines that are similar to an earlier one."""
    left = fuzzy_lines.remove_repeated_lines(documents(spark, folder))
    return left.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Prove each document against the manifest of the corpus; every fifth claims to have its capitals in lower case."""
    docs = documents(spark, folder)
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaf, changed = (merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text) for text in (F.col("text"), lowered))
    rows = docs.select("doc_id", "source", leaf.alias("leaf"), F.when(_fold(5) == 0, changed).otherwise(leaf).alias("claim"))
    return merkle.prove_rows(rows, "source", "doc_id", ["doc_id"]).withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(documents(spark, folder), benchmark(spark, folder))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more to others, and the group they are connected in."""
    return embeddings.near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
