"""Ranked lexical search of whole texts, without an index of the documents.

The terms of all search items form one Aho-Corasick automaton. Each term is
guarded by a space on both sides, so only whole words match once a text's
separators are blanked. One scan of a text with the broadcast automaton counts
every term; no other word of the documents is stored or shuffled. The terms then
lead to the items that ask for them, and each task keeps the best documents of
every item.

The score is BM25 in whole numbers: 1000 ln((2N + 2) / (2 df + 1)) weighs a term,
tf / (tf + 0.8 m / 100) dampens repeats, where m grows from 10 with the length of
the document relative to the average, which has 100.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from retailscope.llm.text import PLAIN_WORDS, ascii_lower, byte_texts, read_table
from retailscope.sources import storage

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Terms of the items that one automaton and one scan of the documents serve; more items take more scans.
SCAN_TERMS = 200_000
#: Scores held at a time: documents times items.
SCORE_CELLS = 1 << 22
_NO_ID = np.iinfo(np.int64).max


def term_automaton(terms: list[str]) -> ahocorasick.Automaton:
    """Finds the terms, by their position in the list, wherever a space stands before and after them."""
    automaton = ahocorasick.Automaton()
    for i, term in enumerate(terms):
        automaton.add_word(f" {term} ", i)
    automaton.make_automaton()
    return automaton


def spaced_pieces(text: bytes, size: int = 1 << 20) -> Iterator[tuple[str, int]]:
    """Pieces of a text that begin and end with a blank, separators blanked and A-Z in lower case, and their words."""
    data, start = b" " + text.translate(PLAIN_WORDS) + b" ", 0
    while start < len(data) - 1:
        end = data.find(b" ", start + size)
        end = len(data) - 1 if end < 0 else end
        piece = data[start : end + 1]
        blank = np.frombuffer(piece, np.uint8) == 32
        yield piece.decode("utf-8", "replace"), int(np.count_nonzero(blank[:-1] & ~blank[1:]))
        start = end


def count_terms(documents: DataFrame, terms: list[str]) -> DataFrame:
    """doc_id, n_terms (all words of the text), and the arrays terms and times: which of ``terms`` it holds, how often."""
    automaton = documents.sparkSession.sparkContext.broadcast(term_automaton(terms))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_of = itemgetter(1)
        for batch in batches:
            sizes, found = [], []
            for text in byte_texts(batch):
                n, counts = 0, Counter()
                for piece, words in spaced_pieces(text):
                    n += words
                    if words:
                        counts.update(map(term_of, automaton.value.iter(piece)))
                sizes.append(n)
                found.append(counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([list(c) for c in found], pa.list_(pa.int32())),
                    pa.array([list(c.values()) for c in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "n_terms", "terms", "times"],
            )

    columns = "doc_id long, n_terms long, terms array<int>, times array<long>"
    return documents.select("doc_id", "text").mapInArrow(run, columns)


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k rows of highest score of each item, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.zeros(0, np.int64)
    place = np.arange(len(item)) - np.repeat(starts, np.diff(np.append(starts, len(item))))
    return item[place < k], doc[place < k], score[place < k]


def _score_block(
    block: pa.RecordBatch, weights: np.ndarray, asking: list[np.ndarray], n_items: int, n_docs: int, n_all: int, k: int
) -> tuple[np.ndarray, ...]:
    """The best documents of a batch for each item, as arrays item, doc and score."""
    block = block.take(pa.compute.sort_indices(block.column("doc_id")))  # rows without an id come last
    doc = block.column("doc_id").fill_null(_NO_ID).to_numpy()
    owner = np.repeat(np.arange(len(doc)), pa.compute.list_value_length(block.column("terms")).to_numpy())
    term = block.column("terms").flatten().to_numpy()
    times = block.column("times").flatten().to_numpy()
    length = 10 + (90 * block.column("n_terms").to_numpy() * n_docs) // n_all
    value = weights[term] * ((1_000_000_000 * times) // (1000 * times + 8 * length[owner]))
    order = np.argsort(term, kind="stable")
    scores = np.zeros((n_items, len(doc)), np.int64)
    for part in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
        if len(part):
            scores[np.ix_(asking[term[part[0]]], owner[part])] += value[part]
    # A stable sort leaves equal scores in the order of the ids.
    first = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    item = np.repeat(np.arange(n_items), first.shape[1])
    first = first.ravel()
    score = scores[item, first]
    return item[score > 0], doc[first[score > 0]], score[score > 0]


def _search(documents: DataFrame, items: list[Row], id_field: StructField, k: int) -> DataFrame:
    """The best documents of a bounded list of items (item_id, terms): one scan, then one pass over its counts."""
    terms = sorted({t for item in items for t in item["terms"]})
    place = {t: i for i, t in enumerate(terms)}
    asking = [[] for _ in terms]
    for i, item in enumerate(items):
        for t in item["terms"]:
            asking[place[t]].append(i)
    asking = [np.array(a) for a in asking]
    ids = pa.array([item["item_id"] for item in items], to_arrow_type(id_field.dataType))

    counted = storage.stage_table(count_terms(documents, terms), "term-counts")
    n_docs, n_all = counted.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = (np.zeros(0, np.int64),) * 3
        rows = max(1, SCORE_CELLS // len(items))
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                found = _score_block(batch.slice(start, rows), weights, asking, len(items), n_docs, n_all, k)
                best = _best(*map(np.concatenate, zip(best, found)), k)
        item, doc, score = best
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(item)), pa.array(doc, pa.int64(), mask=doc == _NO_ID), pa.array(score)],
            names=["item_id", "doc_id", "score"],
        )

    schema = StructType([id_field]).add("doc_id", "long").add("score", "long")
    return counted.where("n_terms > 0").mapInArrow(run, schema)


def top_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """item_id, rank (int, from 1), doc_id and score: the ``k`` best documents of each item.

    An item asks for the distinct terms of its ``text``; rows that share an
    item_id are one item. Documents that score 0 are left out, so an item
    without text, or whose terms no document holds, has no rows. Equal scores
    rank by ascending doc_id, rows without one last. Repeated documents each
    count and each have a place. Other columns are not read.
    """
    asked = storage.stage_table(
        items.select("item_id", F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(TERM), F.lit(0))).alias("term"))
        .groupBy("item_id")
        .agg(F.collect_set("term").alias("terms"), F.count_distinct("term").alias("n")),
        "search-items",
    )
    scans = math.ceil((asked.agg(F.sum("n")).first()[0] or 0) / SCAN_TERMS)
    found = [
        _search(documents, part, asked.schema["item_id"], k)
        for scan in range(scans)
        if (part := asked.where(F.pmod(F.xxhash64("item_id"), F.lit(scans)) == scan).collect())
    ]
    if not found:
        return items.where("false").selectExpr("item_id", "1 as rank", "0L as doc_id", "0L as score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to judge where its passages may have leaked."""
    return top_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
