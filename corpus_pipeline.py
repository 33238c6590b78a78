"""From raw documents to training tokens, in five stages.

Each stage works on all that the one before it kept. Its result is written as
Parquet under the checkpoint folder and read again, so that a stopped or lost
task repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.llm import bpe, mixing, ngram_join, quality, surrogates
from retailscope.llm.text import read_table
from retailscope.sources import storage


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that no rule of the prose policy rejects."""
    judged = quality.ledger(docs)
    return judged.where(~quality.rejected(F.col("failed"), "prose-1")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one row, the one with the smallest doc_id, of each group of near copies.

    Rows are told apart by all their columns, so texts that share a doc_id are
    judged separately. Rows without a doc_id take part like all others; they
    stay only where their group has no row with one.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    rows = docs.withColumn("_row", row)
    groups = ngram_join.similar_documents(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data and secrets in the texts by surrogates."""
    replaced = surrogates.replace_entities(docs, "example key: choose your own")
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or drops documents so that the sources come near their target weights."""
    return mixing.mixed_documents(docs)


def training_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes the mixed documents."""
    tokens = bpe.encode(docs.select("doc_id", "source", "lang", "text"), bpe.read_tokenizer("word_bpe_49k.json"))
    return tokens.drop("text").withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("private data", private_data),
    ("source mix", source_mix),
    ("training tokens", training_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = storage.stage_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
