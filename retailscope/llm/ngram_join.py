"""Exact Jaccard self-join of documents on word n-grams, by vertical partitioning.

The n-grams of all documents have one global order, that of their hashes, which is
cut into fragments. Each fragment receives its section of every document's
n-gram set and finds there which n-grams more than one set has. Putting these
together per set tells how many of its n-grams are shared at all; a set is left
with candidates only if its rarest n-grams, as many as a partner may lack plus
one, include shared ones.

Candidates are compared in blocks: for each block of sets the partial overlaps
of every section of the n-gram order are counted separately and summed per pair.
Only the links that hold a block together leave a task, never all its pairs.
Documents with equal sets are one class throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from retailscope.llm.arrow import text_chunks, with_columns
from retailscope.llm.components import connected_components
from retailscope.llm.text import read_table
from retailscope.sources import storage

#: Sets per block when candidates are compared.
BLOCK = 512
#: Shared n-grams per section when partial overlaps are counted.
SECTION = 4096
_BASE = 0x9E3779B97F4A7C15
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base & (2**64 - 1), np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def ngram_sets(texts: list[str], n: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of its word n-grams, A-Z in lower case.

    A text of fewer than n words has its whole sequence as its only n-gram; one
    without words has none.
    """
    data = [t.encode("utf-8", "surrogatepass").lower() for t in texts]
    joined = np.frombuffer(b"\n" + b"\n".join(data) + b"\n", np.uint8)
    space = _SPACES[joined]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    sums = np.concatenate([[np.uint64(0)], np.cumsum((joined + np.uint64(1)) * _powers(_BASE, len(joined)), dtype=np.uint64)])
    words = (sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 2**64), len(joined))[starts]
    words = _mixed(words + (ends - starts).astype(np.uint64))
    factors = _mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    if len(words) >= n:
        grams = _mixed(sum(words[k : len(words) - n + 1 + k] * factors[k] for k in range(n)))
    bounds = np.searchsorted(starts, 1 + np.cumsum([0] + [len(d) + 1 for d in data]))
    found = []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if last - first >= n:
            found.append(np.unique(grams[first : last - n + 1]))
        elif last > first:
            short = (words[first:last] * factors[: last - first]).sum(dtype=np.uint64)
            found.append(_mixed(np.array([short + np.uint64(last - first)], np.uint64)))
        else:
            found.append(np.zeros(0, np.uint64))
    return found


def _set_id(grams: np.ndarray) -> int:
    total = np.array([len(grams)], np.uint64) + _mixed(grams ^ np.uint64(_BASE)).sum(dtype=np.uint64)
    return int(_mixed(total).view(np.int64)[0])


def _sections(documents: DataFrame, n: int, fragments: int) -> DataFrame:
    """Rows (fragment, sets, sizes, counts, grams): for many sets at a time, their n-grams in one fragment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_chunks(batches, "text"):
            sets = {_set_id(g): g for g in ngram_sets(texts, n) if len(g)}
            if not sets:
                continue
            ids = np.fromiter(sets, np.int64, len(sets))
            grams = np.concatenate(list(sets.values()))
            sizes = np.array([len(g) for g in sets.values()], np.int32)
            owner = np.repeat(np.arange(len(ids)), sizes)
            place = ((grams >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            cuts = np.flatnonzero(np.diff(place[order])) + 1
            rows = []
            for part in np.split(order, cuts):
                held, counts = np.unique(owner[part], return_counts=True)
                rows.append((int(place[part[0]]), ids[held], sizes[held], counts.astype(np.int32), grams[part]))
            yield _packed(rows, ("fragment", "sets", "sizes", "counts", "grams"))

    return documents.select("text").mapInArrow(run, "fragment int, sets binary, sizes binary, counts binary, grams binary")


def _packed(rows: list[tuple], names: tuple[str, ...]) -> pa.RecordBatch:
    """A batch of rows of a number and several arrays, these as bytes."""
    first, *rest = zip(*rows)
    packed = [pa.array([a.tobytes() for a in column], pa.binary()) for column in rest]
    return pa.RecordBatch.from_arrays([pa.array(first, pa.int32()), *packed], names=list(names))


def _unpacked(batches: Iterator[pa.RecordBatch], kinds: tuple[type, ...]) -> list[np.ndarray] | None:
    """The arrays of all packed rows, put together column by column."""
    columns = [[] for _ in kinds]
    for batch in batches:
        for column, values, kind in zip(columns, batch.columns[1:], kinds):
            column += [np.frombuffer(v, kind) for v in values.to_pylist()]
    return [np.concatenate(c) for c in columns] if columns[0] else None


def _shared(buckets: int):
    """Keeps the n-grams that more than one set has, with their number of sets, and packs them by bucket of sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _unpacked(batches, (np.int64, np.int32, np.int32, np.uint64))
        if held is None:
            return
        sets, sizes, counts, grams = held
        owner, sizes = np.repeat(sets, counts), np.repeat(sizes, counts)
        order = np.lexsort((owner, grams))
        owner, sizes, grams = owner[order], sizes[order], grams[order]
        fresh = np.ones(len(grams), bool)  # equal sets of several batches count once
        fresh[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
        owner, sizes, grams = owner[fresh], sizes[fresh], grams[fresh]
        _, place, times = np.unique(grams, return_inverse=True, return_counts=True)
        times = times[place].astype(np.int32)
        several = times > 1
        owner, sizes, grams, times = owner[several], sizes[several], grams[several], times[several]
        bucket = owner % buckets
        order = np.argsort(bucket, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
        rows = [(int(bucket[p[0]]), owner[p], sizes[p], grams[p], times[p]) for p in parts if len(p)]
        if rows:
            yield _packed(rows, ("bucket", "sets", "sizes", "grams", "times"))

    return run


def _rarest(percent: int):
    """For sets that can have a partner: the shared n-grams, and those of the rarest that a partner must meet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = _unpacked(batches, (np.int64, np.int32, np.uint64, np.int32))
        if held is None:
            return
        owner, sizes, grams, times = held
        order = np.argsort(owner, kind="stable")
        owner, sizes, grams, times = owner[order], sizes[order], grams[order], times[order]
        starts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1])
        ends = np.append(starts[1:], len(owner))
        # A partner lacks at most size - needed n-grams; those that nobody shares come first.
        needed = (sizes[starts].astype(np.int64) * percent + 99) // 100
        prefix = ends - starts + 1 - needed
        rows = []
        for i in np.flatnonzero(prefix > 0).tolist():
            own, rare = grams[starts[i] : ends[i]], times[starts[i] : ends[i]]
            first = own[np.lexsort((own, rare))[: prefix[i]]].view(np.int64)
            rows.append((int(owner[starts[i]]), np.sort(own).tobytes(), first))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.list_(pa.int64())))],
                names=["set_id", "grams", "rarest"],
            )

    return run


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Overlap of every pair of sets: partial counts per section of the n-gram order, summed."""
    order, column = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    total = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, len(order), SECTION):
        inside = (column >= start) & (column < start + SECTION)
        has = np.zeros((len(sets), min(SECTION, len(order) - start)), np.float32)
        has[owner[inside], column[inside] - start] = 1
        total += has @ has.T
    return total


def _links(percent: int):
    """Compares the sets of a block pair; gives each linked set's partners and a set it hangs together with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in b.to_pylist())
        for (_, low, high), group in groupby(rows, lambda r: (r["component"], r["low"], r["high"])):
            group = sorted(group, key=lambda r: r["set_id"])
            size = np.array([r["n_shingles"] for r in group], np.int64)
            both = _overlaps([np.frombuffer(r["grams"], np.uint64) for r in group]).astype(np.int64)
            linked = 100 * both >= percent * (size[:, None] + size - both)
            np.fill_diagonal(linked, False)
            block = np.array([r["block"] for r in group])
            counted = linked if low == high else linked & (block[:, None] != block)
            partners = counted @ np.array([r["copies"] for r in group], np.int64)
            root = np.full(len(group), -1)
            for i in range(len(group)):
                edge = np.array([i]) if root[i] < 0 else []
                while len(edge):
                    root[edge] = i
                    edge = np.flatnonzero(linked[edge].any(0) & (root < 0))
            some = [i for i in range(len(group)) if linked[i].any()]
            if some:
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([group[i]["set_id"] for i in some], pa.int64()),
                        pa.array([group[root[i]]["set_id"] for i in some], pa.int64()),
                        pa.array(partners[some], pa.int64()),
                    ],
                    names=["a", "b", "partners"],
                )

    return run


def similar_documents(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    Two documents link when their n-gram sets have a Jaccard similarity of at
    least ``percent`` / 100. ``component_id`` is the smallest doc_id that links
    lead to, ``n_links`` the number of other documents linked directly. Null
    texts and texts without words have an empty set and no links. Only doc_id
    and text are read; repeated rows count as documents. N-grams and sets are
    told apart by 64-bit hashes.
    """
    spark = documents.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    documents = documents.select("doc_id", "text")

    def measure(batches):
        for batch, texts in text_chunks(batches, "text"):
            sets = ngram_sets(texts, n)
            yield batch, [
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64()),
            ]

    members = storage.stage_table(
        with_columns(documents, {"n_shingles": LongType(), "set_id": LongType()}, measure).drop("text"), "ngram-sets"
    )
    classes = storage.stage_table(
        members.where("set_id is not null")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("copies")),
        "ngram-classes",
    )
    candidates = storage.stage_table(
        _sections(documents, n, 4 * parts)
        .repartition(parts, "fragment")
        .mapInArrow(_shared(4 * parts), "bucket int, sets binary, sizes binary, grams binary, times binary")
        .repartition(parts, "bucket")
        .mapInArrow(_rarest(percent), "set_id long, grams binary, rarest array<long>"),
        "ngram-candidates",
    )
    rare = candidates.select("set_id", F.explode("rarest").alias("gram"))
    meeting = rare.join(rare.groupBy("gram").agg(F.min("set_id").alias("b"), F.count(F.lit(1)).alias("sets")), "gram")
    groups = storage.stage_table(
        connected_components(meeting.where("sets > 1").select(F.col("set_id").alias("a"), "b")), "ngram-groups"
    )
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (
        groups.join(sizes, "component")
        .select("component", F.col("node").alias("set_id"), "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
        .join(candidates.select("set_id", "grams"), "set_id")
        .join(classes.select("set_id", "n_shingles", "copies"), "set_id")
        .withColumn("other", other)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    key = ["component", "low", "high"]
    links = storage.stage_table(
        blocks.select(*key, "block", "set_id", "n_shingles", "copies", "grams")
        .repartition(parts, *key)
        .sortWithinPartitions(*key)
        .mapInArrow(_links(percent), "a long, b long, partners long"),
        "ngram-links",
    )
    joined = connected_components(links.select("a", "b")).withColumnRenamed("node", "set_id")
    reached = joined.join(classes, "set_id").groupBy("component").agg(F.min("first_doc").alias("reached"))
    partners = links.groupBy(F.col("a").alias("set_id")).agg(F.sum("partners").alias("partners"))
    resolved = (
        classes.join(joined, "set_id", "left")
        .join(reached, "component", "left")
        .join(partners, "set_id", "left")
        .select(
            "set_id",
            F.coalesce("reached", "first_doc").alias("component_id"),
            (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
    )
    return members.join(resolved, "set_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups all documents that share at least 80 % of their five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
