"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes all documents that the one before kept. Stages have no state of their own: a
stage's result is written as a table, and a run that was stopped can go on from the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arledger.llm import decontamination, language, sentencepiece, simhash, toxicity
from arledger.llm.queries import tokenizer_file
from arledger.session import checkpoint_root, fresh_dir
from arledger.sources.tables import read_table

#: A document stays if this share of its letters is in words of known languages, one or several.
LANGUAGE_SHARE = 0.3
TOXIC_SCORE = 0.5
SHINGLE_WORDS, DIFFERING_BITS = 4, 4
NAMES_BROADCAST = 500_000
MODEL = "piece_bpe_32k.model"


def named(docs: DataFrame) -> DataFrame:
    """Each document's text and its name: its id and a hash of its text, which tell documents
    apart even where ids are null or repeated."""
    return docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash")).alias("name"), "text")


def same(docs: DataFrame, names: DataFrame) -> Column:
    return docs["doc_id"].eqNullSafe(names["id"]) & (F.xxhash64(docs["text"]) == names["text_hash"])


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that `rejected` doesn't name. Up to NAMES_BROADCAST names go to all tasks;
    with more of them, Spark chooses the join."""
    names = decontamination.bounded(rejected.select("name.id", "name.text_hash").distinct().checkpoint(), NAMES_BROADCAST)
    return docs.join(names, same(docs, names), "left_anti")


def in_known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in languages that the labelled ones are in, also several at once. Those without letters, or null, go."""
    checkpoint_root(spark)
    found = language.identify(named(docs), language.learn_languages(docs), key="name")
    return without(docs, found.where((F.col("lang") == "und") | (F.col("known") < LANGUAGE_SHARE)))


def not_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score under the toxicity limit."""
    checkpoint_root(spark)
    model = toxicity.learn_toxicity(docs, read_table(spark, tables, "labels", ["doc_id", "toxic"]))
    return without(docs, toxicity.toxicity(named(docs), model, key="name").where(F.col("score") >= TOXIC_SCORE))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Of rows
    with the same id and text, one stays."""
    found = simhash.near_duplicates(named(docs), "name", shingle=SHINGLE_WORDS, distance=DIFFERING_BITS)
    found = found.groupBy("name").agg(F.count("*").alias("rows"), F.first("component").alias("component")).checkpoint()
    first = F.col("name") == F.col("component")
    repeated = found.where(first & (F.col("rows") > 1))
    kept = without(docs, found.where(~first | (F.col("rows") > 1)))
    if repeated.isEmpty():
        return kept
    names = repeated.select("name.id", "name.text_hash")
    once = docs.join(names, same(docs, names), "left_semi").withColumn("text_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "text_hash"])
    return kept.union(once.select(*[once[c] for c in docs.columns]))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that don't consist of benchmark passages to a twentieth or more."""
    return decontamination.decontaminate(docs, read_table(spark, tables, "benchmark", ["item_id", "text"]))


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token ids, and whether they decode to the text again."""
    found = sentencepiece.tokenized(docs.select("doc_id", "lang", "source", "text"), tokenizer_file(MODEL))
    return found.select("doc_id", "lang", "source", "token_ids", F.size("token_ids").alias("n_tokens"), "restored")


STAGES = [
    ("language", in_known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_near_duplicates),
    ("decontamination", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages on the documents of a folder, each stage's result written and read again."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
