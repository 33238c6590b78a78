"""Language identification with error-correcting output codes.

Every language has a codeword; one binary classifier per code bit predicts it
from hashed byte n-grams of the whole text. Decoding adds up, over the bits, the
logistic loss of the prediction against a language's codeword, weighted by how
well the bit's classifier did on the sample, and takes the language with the
least. A small margin over the runner-up marks the text as ambiguous.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StringType

from retailscope.llm.arrow import text_chunks, with_columns
from retailscope.llm.text import read_table

BUCKETS = 4096
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def ngram_profile(text: str) -> np.ndarray:
    """Scaled counts of the text's byte n-grams (n = 1 to 3) in BUCKETS buckets, of length 1."""
    data = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS)
    code = np.zeros(len(data), np.uint32)
    for n in range(min(3, len(data))):
        code = (code[: len(data) - n] * np.uint32(0x01000193)) ^ (data[n:] + np.uint32(1 + n))
        counts += np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=BUCKETS)
    counts = np.sqrt(counts)
    return (counts / np.linalg.norm(counts)).astype(np.float32)


def codewords(n: int, seed: int = 5) -> np.ndarray:
    """Codewords (+1 or -1) of n languages, one row each; columns are distinct two-way splits of the languages."""
    wanted = min(2 ** min(n - 1, 30) - 1, math.ceil(10 * math.log2(n))) if n > 1 else 0
    rng, columns = np.random.default_rng(seed), {}
    while len(columns) < wanted:
        column = rng.integers(0, 2, n) * 2 - 1
        column *= column[0]
        if (column != 1).any():
            columns[column.tobytes()] = column
    return np.array(list(columns.values())).T.reshape(n, wanted)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray  # one column per code bit
    bias: np.ndarray
    trust: np.ndarray  # weight of each bit when decoding

    def losses(self, profiles: np.ndarray) -> np.ndarray:
        """Loss of every text (row) against every language."""
        margins = profiles @ self.weights + self.bias
        return np.stack([(np.logaddexp(0, -margins * code) * self.trust).sum(1) for code in self.codes], 1)


def fit(labelled: DataFrame, per_language: int = 400, steps: int = 150) -> LanguageModel:
    """Fits the classifiers to at most ``per_language`` different texts of each value of ``lang``.

    The texts with the smallest content hashes are taken, so that row order,
    partitioning and copies do not matter. The hashes alone are ranked; only the
    chosen texts move. Rows with a null lang or text are left out. Only the
    profiles of this sample, of fixed size, reach the driver.
    """
    texts = labelled.where("lang is not null and text is not null").select(
        "lang", "text", F.xxhash64("text").alias("place")
    )
    order = Window.partitionBy("lang").orderBy("place")
    last = (
        texts.select("lang", "place")
        .distinct()
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= per_language)
        .groupBy("lang")
        .agg(F.max("place").alias("last"))
        .collect()
    )
    limits = labelled.sparkSession.createDataFrame(last, "lang string, last long")  # a row per language
    sample = (
        texts.join(F.broadcast(limits), "lang")
        .where("place <= last")
        .groupBy("lang", "place")
        .agg(F.min("text").alias("text"))
        .select("lang", "text")
    )

    def run(batches):
        for batch, texts in text_chunks(batches, "text"):
            yield batch, [pa.array([ngram_profile(t).tobytes() for t in texts], pa.binary())]

    rows = with_columns(sample, {"profile": BinaryType()}, run).select("lang", "profile").collect()
    rows.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    languages = sorted({r["lang"] for r in rows})
    codes = codewords(len(languages)) if languages else np.zeros((0, 0))
    x = np.array([np.frombuffer(r["profile"], np.float32) for r in rows]).reshape(len(rows), BUCKETS)
    y = codes[[languages.index(r["lang"]) for r in rows]] if rows else np.zeros((0, codes.shape[1]))
    y = y.astype(np.float32)
    weights, bias = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    for _ in range(steps if rows else 0):  # logistic regression, all bits at once
        pull = y / (1 + np.exp(np.clip(y * (x @ weights + bias), -50, 50))) / np.float32(len(rows))
        weights += 20 * (x.T @ pull - np.float32(1e-5) * weights)
        bias += 2 * pull.sum(0)
    right = ((x @ weights + bias) * y > 0).mean(0) if rows else np.ones(codes.shape[1])
    return LanguageModel(languages, codes, weights, bias, np.clip(2 * right - 1, 0.01, 1))


def identify(documents: DataFrame, model: LanguageModel, ambiguous_below: float = 0.6) -> DataFrame:
    """Adds ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` from the whole text alone.

    Null texts, texts without a letter, and all texts when the model knows no
    language are ``und`` with score 0. The score compares the losses of the two
    nearest codewords: 0.5 on a tie, towards 1 when only one fits. Columns of
    these names are replaced; others stay.
    """

    def run(batches, known=model):
        for batch, texts in text_chunks(batches, "text"):
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            some = [i for i, t in enumerate(texts) if known.languages and _LETTER.search(t)]
            if some:
                losses = known.losses(np.array([ngram_profile(texts[i]) for i in some]))
                ranked = np.sort(losses, 1)
                gap = ranked[:, 1] - ranked[:, 0] if losses.shape[1] > 1 else np.full(len(some), np.inf)
                scores[some] = 1 / (1 + np.exp(-gap))
                for i, best in zip(some, losses.argmin(1)):
                    names[i] = known.languages[best]
            yield batch, [pa.array(names), pa.array(scores), pa.array(scores < ambiguous_below)]

    return with_columns(
        documents, {"lang_pred": StringType(), "score": DoubleType(), "ambiguous": BooleanType()}, run
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicts every document's language; a third of the doc_ids is held out from training."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(documents.where(~held_out))
    return identify(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
