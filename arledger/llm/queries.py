"""The text operators applied to the tables of a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm import decontamination, language, language_model, neighbours, phrases, sentencepiece, sharding, simhash, token_counts, toxicity, url_rules, vector_duplicates, whitening
from arledger.llm.text import in_fold
from arledger.sources.tables import read_table

URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a file in the tokenizer folder, which TOKENIZER_DIR names by default."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def sentencepiece_documents(spark: SparkSession, tables: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document's piece ids, their number, and whether they decode to its text again."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text"]).select("doc_id", "text")
    found = sentencepiece.tokenized(docs, tokenizer_file(model))
    return found.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "restored")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables, "documents", ["doc_id", "text", "lang"])
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = language.identify(docs, language.learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score", F.size("spans").alias("n_spans"))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's toxicity, learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables, "documents", ["doc_id", "text"]), read_table(spark, tables, "labels", ["doc_id", "toxic"])
    held_out = in_fold(F.col("doc_id"), 5, 0)
    scored = toxicity.toxicity(docs, toxicity.learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log10 probability, learned from four fifths of them."""
    held_out = in_fold(F.col("doc_id"), 5, 1)
    scored = language_model.text_scores(read_table(spark, tables, "documents", ["doc_id", "text"]), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    rows = read_table(spark, tables, "embeddings", ["vec_id", "embedding"])
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, 20)
    return found.select("query_id", "rank", "vec_id", "score")


def line_token_counts(spark: SparkSession, tables: str, ranks: str = "byte_bpe_50k.tiktoken") -> DataFrame:
    """The tokens in every line of every document."""
    return token_counts.section_tokens(read_table(spark, tables, "documents", ["doc_id", "text"]), tokenizer_file(ranks))


def shards_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 8 shards of nearly equal bytes."""
    rows = sharding.document_shards(read_table(spark, tables, "documents", ["doc_id", "text"]), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the component of near duplicates it belongs to."""
    rows = simhash.near_duplicates(read_table(spark, tables, "documents", ["doc_id", "text"]), shingle=4, distance=4)
    return rows.select("doc_id", "fingerprint", F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document consists of benchmark passages."""
    docs, items = read_table(spark, tables, "documents", ["doc_id", "text"]), read_table(spark, tables, "benchmark", ["item_id", "text"])
    found = decontamination.benchmark_hits(docs, items)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def judged_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The allow or block verdict of every page's URL, and the rule behind it."""
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    return url_rules.judge_urls(read_table(spark, tables, "pages", ["page_id", "url"]), rules)


def collocated_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Each language's 2,000 phrases that stand together most."""
    return phrases.collocations(read_table(spark, tables, "documents", ["text", "lang"]))


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, each with variance 1."""
    return whitening.whitened(read_table(spark, tables, "embeddings", ["vec_id", "embedding"]))


def duplicate_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding's group of near duplicates and its number of links there."""
    rows = vector_duplicates.near_duplicate_vectors(read_table(spark, tables, "embeddings", ["vec_id", "embedding"]))
    return rows.select("vec_id", "n_links", F.col("component").alias("component_id"), "kept")
