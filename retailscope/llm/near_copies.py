"""Near copies by SimHash: all links between fingerprints a few bits apart.

The fingerprints form a binary trie that is joined with itself. Pairs of nodes are
followed downwards together; a pair adds one differing bit whenever its two
branches part, and is pruned once it has more of them than allowed. A pair of single
fingerprints is settled at once by counting its differing bits.

Fingerprints that differ in at most r bits agree on one of r + 1 blocks of bits.
There is one trie for each block, with that block at the top, so every link lies
below a single top node of at least one trie. Spark deals these nodes to its tasks.
A node with more fingerprints than a task should hold is first opened, on the
cluster and by the same rule, into pairs of smaller nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from retailscope.llm.arrow import with_columns
from retailscope.llm.components import connected_components
from retailscope.llm.text import SPACED_WORDS, byte_texts, read_table, word_lists
from retailscope.sources import storage

BITS = 64
#: Fingerprints in a pair of nodes that one task takes whole.
NODE_ROWS = 1 << 15
#: Levels that one step opens below a larger node.
STEP = 6
#: Node pairs followed at a time.
PAIRS = 1 << 18
#: A fingerprint is hot when more than one document in this many has it.
HOT_SHARE = 10_000
_UNIT = ["depth", "trie", "a", "b"]


def simhash(text: bytes, n: int = 3) -> int:
    """64-bit fingerprint (signed): a bit is 1 if it is set in over half of the hashes of the word n-grams.

    The words have A to Z in lower case. Repeated n-grams count each time. Fewer
    than n words form one n-gram; without words the fingerprint is 0.
    """
    votes, total, words = np.zeros(BITS, np.int64), 0, []
    for words, _ in word_lists(text, SPACED_WORDS, overlap=n - 1):
        grams = map(b" ".join, zip(*[words[i:] for i in range(n)]))
        hashes = np.fromiter(map(xxh64_intdigest, grams, repeat(42)), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
        total += len(hashes)
    if not total and words:
        return int(np.uint64(xxh64_intdigest(b" ".join(words), 42)).view(np.int64))
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, n: int = 3) -> DataFrame:
    """``documents`` with ``fingerprint`` (bigint) in place of ``text``; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[pa.Array]]]:
        for batch in batches:
            yield batch, [pa.array([simhash(t, n) for t in byte_texts(batch)], pa.int64())]

    return with_columns(documents, {"fingerprint": LongType()}, run).drop("text")


def _follow(values: np.ndarray, pairs: np.ndarray, radius: int) -> np.ndarray:
    """Traverses node pairs; gives each value's position, or that of an earlier value it hangs together with.

    ``pairs`` has the rows start and end of the first node, start and end of the
    second, level, differing bits. A node is a range of sorted ``values``, so the
    number of ones among its next bits tells where its two branches part.
    """
    ones = np.zeros((BITS, len(values) + 1), np.int32)
    for level in range(BITS):
        np.cumsum(values >> np.uint64(BITS - 1 - level) & np.uint64(1), out=ones[level, 1:], dtype=np.int32)
    root = np.arange(len(values))
    waiting = [pairs]
    while waiting:
        pairs = waiting.pop()
        if pairs.shape[1] > PAIRS:
            waiting.append(pairs[:, PAIRS:])
            pairs = pairs[:, :PAIRS]
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        one, other = pairs[0, single], pairs[2, single]
        linked = np.bitwise_count(values[one] ^ values[other]) <= radius
        _merge(root, one[linked], other[linked])
        s1, e1, s2, e2, level, apart = pairs[:, ~single]
        if not len(s1):
            continue
        m1 = e1 - (ones[level, e1] - ones[level, s1])
        m2 = e2 - (ones[level, e2] - ones[level, s2])
        alike = s1 == s2  # a node with itself: its two branches meet once, not twice
        below = np.concatenate(
            [
                np.stack([s1, m1, s2, m2, level + 1, apart]),
                np.stack([m1, e1, m2, e2, level + 1, apart]),
                np.stack([s1, m1, m2, e2, level + 1, apart + 1]),
                np.stack([m1, e1, s2, m2, level + 1, apart + 1])[:, ~alike],
            ],
            axis=1,
        )
        lone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[5] <= radius) & ~lone]
        if below.shape[1]:
            waiting.append(below)
    return root


def _merge(root: np.ndarray, one: np.ndarray, other: np.ndarray) -> None:
    """Joins the groups of linked positions; each position points to the smallest of its group."""
    while True:
        a, b = root[one], root[other]
        open_ = a != b
        if not open_.any():
            return
        one, other, a, b = one[open_], other[open_], a[open_], b[open_]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, further := root[root]):
            root[:] = further


def _join_nodes(radius: int):
    """Joins the node pairs of a partition, sorted by pair, side and value; gives the links that hold groups together."""

    def links(table: pa.Table) -> pa.RecordBatch:
        unit = np.stack([table.column(c).to_numpy().astype(np.int64) for c in _UNIT])
        side, apart = table.column("side").to_numpy(), table.column("apart").to_numpy()
        values = table.column("value").to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.append(True, (unit[:, 1:] != unit[:, :-1]).any(0)))
        ends = np.append(starts[1:], len(values))
        ones = np.append(0, np.cumsum(side))
        middle = ends - (ones[ends] - ones[starts])
        itself = middle == ends
        pairs = np.stack([starts, middle, np.where(itself, starts, middle), ends, unit[0, starts], apart[starts]])
        root = _follow(values, pairs[:, ends - starts > 1], radius)
        hung = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (unit[1, hung], values[hung].view(np.int64), values[root[hung]].view(np.int64))],
            names=["trie", "a", "b"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) < 2 * NODE_ROWS:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            # The last pair may go on in the next batch.
            last = [table.column(c)[-1].as_py() for c in _UNIT]
            same = reduce(np.logical_and, [table.column(c).to_numpy() == v for c, v in zip(_UNIT, last)])
            cut = int(np.argmax(same))
            if cut:
                yield links(table.slice(0, cut))
            held = table.slice(cut).to_batches()
        if sum(b.num_rows for b in held):
            yield links(pa.Table.from_batches(held))

    return run


def _rotated(value: Column, left: int) -> Column:
    left %= BITS
    return F.shiftleft(value, left).bitwiseOR(F.shiftrightunsigned(value, BITS - left)) if left else value


def near_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between distinct values of ``fingerprint`` that join all those at most ``radius`` bits apart.

    Whatever chains of such neighbours connect is connected by the links, and
    nothing else is. Within a node only one link per fingerprint is given, not
    every pair. Nulls have no links.
    """
    if not 0 <= radius < BITS:
        raise ValueError("radius must be from 0 to 63")
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = [BITS * i // (radius + 1) for i in range(radius + 1)]
    distinct = prints.where("fingerprint is not null").select("fingerprint").distinct()
    tries = storage.stage_table(
        distinct.select(F.posexplode(F.array(*[_rotated(F.col("fingerprint"), o) for o in offsets])).alias("trie", "value")),
        "fingerprint-tries",
    )

    depth, units = BITS // (radius + 1), []
    node = lambda d: F.shiftrightunsigned("value", BITS - d) if d < BITS else F.col("value")
    rows = tries.withColumn("node", node(depth))
    sizes = rows.groupBy("trie", "node").agg(F.count(F.lit(1)).alias("n"))
    pairs = sizes.where("n > 1").select("trie", F.col("node").alias("a"), F.col("node").alias("b"), F.lit(0).alias("apart"), "n")
    while True:
        pairs = storage.stage_table(pairs, "fingerprint-nodes")
        sides = F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")))).otherwise(
            F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("side")), F.struct(F.col("b").alias("node"), F.lit(1).alias("side")))
        )
        small = pairs.where(F.col("n") <= NODE_ROWS).select("trie", "a", "b", "apart", F.inline(sides))
        units.append(rows.join(small, ["trie", "node"]).select(F.lit(depth).alias("depth"), "trie", "a", "b", "side", "value", "apart"))
        large = pairs.where(F.col("n") > NODE_ROWS)
        if large.isEmpty():
            break
        # Open the large pairs: all pairs of their nodes STEP levels further down that are still near enough.
        step = min(STEP, BITS - depth)
        depth += step
        rows = tries.withColumn("node", node(depth))
        lower = rows.groupBy("trie", "node").agg(F.count(F.lit(1)).alias("n")).withColumn("up", F.shiftrightunsigned("node", step))
        one = lower.select("trie", F.col("node").alias("low_a"), F.col("up").alias("a"), F.col("n").alias("n_a"))
        two = lower.select("trie", F.col("node").alias("low_b"), F.col("up").alias("b"), F.col("n").alias("n_b"))
        apart = F.col("apart") + F.bit_count(F.col("low_a").bitwiseXOR(F.col("low_b")).bitwiseAND(F.lit((1 << step) - 1)))
        same = F.col("low_a") == F.col("low_b")
        pairs = (
            large.drop("n")
            .join(one, ["trie", "a"])
            .join(two, ["trie", "b"])
            .where((apart <= radius) & ((F.col("a") != F.col("b")) | (F.col("low_a") <= F.col("low_b"))) & ~(same & (F.col("n_a") == 1)))
            .select(
                "trie", F.col("low_a").alias("a"), F.col("low_b").alias("b"), apart.alias("apart"),
                F.when(same, F.col("n_a")).otherwise(F.col("n_a") + F.col("n_b")).alias("n"),
            )
        )
    found = (
        reduce(DataFrame.unionByName, units)
        .repartition(parts, *_UNIT)
        .sortWithinPartitions(*_UNIT, "side", "value")
        .mapInArrow(_join_nodes(radius), "trie long, a long, b long")
    )
    back = lambda c: reduce(lambda rest, t: F.when(F.col("trie") == t, _rotated(F.col(c), BITS - offsets[t])).otherwise(rest), range(len(offsets)), F.col(c))
    return found.select(back("a").alias("a"), back("b").alias("b"))


def near_copies(documents: DataFrame, n: int = 3, radius: int = 3) -> DataFrame:
    """``documents`` without ``text``, with ``fingerprint`` (bigint) and ``component_id``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Documents without words have fingerprint 0 and link like all
    others. Repeated rows stay; rows without a doc_id take part, and have a null
    component_id only where no linked row has an id. Input columns named like the
    new ones are replaced.
    """
    prints = storage.stage_table(fingerprints(documents.drop("component_id"), n), "fingerprints")
    classes = storage.stage_table(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"), F.count(F.lit(1)).alias("copies")), "fingerprint-classes"
    )
    joined = connected_components(near_links(classes, radius)).withColumnRenamed("node", "fingerprint")
    joined = storage.stage_table(joined.join(classes, "fingerprint"), "fingerprint-groups")
    reached = joined.groupBy("component").agg(F.min("first_doc").alias("reached"))
    grouped = joined.join(reached, "component").select("fingerprint", "reached")
    found = storage.stage_table(
        classes.join(grouped, "fingerprint", "left").select(
            "fingerprint", F.coalesce("reached", "first_doc").alias("component_id"), "copies"
        ),
        "fingerprint-components",
    )
    # A fingerprint that many documents have would send them all to one task. There are fewer than
    # HOT_SHARE such fingerprints, whatever the size of the corpus, so these are broadcast.
    hot = F.col("copies") * HOT_SHARE > (found.agg(F.sum("copies")).first()[0] or 0)
    known, rest = (found.where(c).select("fingerprint", "component_id") for c in (hot, ~hot))
    return prints.join(F.broadcast(known), "fingerprint").unionByName(
        prints.join(F.broadcast(known), "fingerprint", "left_anti").join(rest, "fingerprint")
    )


def copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id among its near copies."""
    grouped = near_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return grouped.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), BITS // 4, "0").alias("fingerprint"), "component_id")
