"""Importance resampling: drawing the documents that look most like a target.

Texts are compared as bags of hashed n-grams. A 256-byte table lower-cases A to Z
and blanks separators in the UTF-8 bytes, so that ``bytes.split`` yields the words;
the crc32 of an n-gram continues that of the n-gram before its last word. Counters
reduce the hashes to counts per bucket, which Spark adds up over the corpus.

A bucket's gain is the log ratio of its share in the target to its share in the
corpus. A document's weight is the sum of its n-grams' gains; Gumbel noise from a
hash of its id turns the highest scores into a weighted sample without repeats.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retailscope.llm.arrow import with_columns
from retailscope.llm.text import PLAIN_WORDS, byte_texts, read_table, word_lists
from retailscope.operators.ranking import exact_positions
from retailscope.sources import storage

#: Buckets that n-grams are hashed to; their counts and gains are all that travels to and from the driver.
BUCKETS = 10_000


def ngram_buckets(text: bytes, buckets: int = BUCKETS) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text: its number of words, and the bucket of every run of one to three words."""
    for words, held in word_lists(text, PLAIN_WORDS, overlap=2):
        after_space = [b" " + w for w in words]
        ones = list(map(crc32, words))
        twos = list(map(crc32, after_space[1:], ones))
        threes = map(crc32, after_space[2:], twos)
        # Runs that end in the words repeated from the piece before are counted there.
        hashes = chain(ones[held:], twos[max(0, held - 1) :], threes)
        yield len(words) - held, np.fromiter(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket; null texts have none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in byte_texts(batch):
                for _, found in ngram_buckets(text, buckets):
                    counts.update(found.tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64())], names=["bucket", "n"]
        )

    totals = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed shares in target and corpus, rounded down."""
    s_all, t_all, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * (s_all + buckets) / ((s + 1) * (t_all + buckets))))
            for s, t in zip(corpus.tolist(), target.tolist())
        ],
        np.int64,
    )


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS
) -> DataFrame:
    """``documents`` without ``text``, with n_words, n_features, weight, score and rank (all long).

    Of the rows with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn: those with the highest scores, ties to the smaller
    doc_id. ``rank`` counts them from 1 and is null for the others. The corpus is
    all of ``documents``, the target the column ``text`` of ``target``; either may
    be empty. Null texts have no words and weight 0. Repeated rows are drawn each
    for itself, with equal scores; rows without a doc_id share one noise value.
    Input columns named like the new ones are replaced.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        for batch in batches:
            rows = []
            for text in byte_texts(batch):
                n_words = n_features = weight = 0
                for words, found in ngram_buckets(text, buckets):
                    n_words, n_features = n_words + words, n_features + len(found)
                    weight += int(gains[found].sum())
                rows.append((n_words, n_features, weight))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 3
            yield batch, columns

    names = ("n_words", "n_features", "weight")
    weighed = with_columns(documents.drop("score", "rank"), dict.fromkeys(names, LongType()), weigh).drop("text")
    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("long") + F.lit(0.5)) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    scored = storage.stage_table(weighed.withColumn("score", F.col("weight") + noise), "resampling-scores")

    # The input's own columns travel in a struct, where their names cannot clash with the ranking's.
    enough = F.col("n_words") >= min_words
    placed = exact_positions(scored.where(enough).select("score", "doc_id", F.struct("*").alias("row")), "score", "doc_id")
    drawn = F.col("revenue_position") <= F.expr(f"{percent} * consumers div 100")
    ranked = placed.select("row.*", F.when(drawn, F.col("revenue_position")).alias("rank"))
    return ranked.unionByName(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark texts; the drawn twentieth carries a rank."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return resample(documents, read_table(spark, tables_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
