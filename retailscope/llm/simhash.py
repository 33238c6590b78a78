"""SimHash fingerprints of documents and search within a Hamming radius.

Terms are pairs of neighbouring words. Each term's 64-bit hash votes on every
bit of the fingerprint, +weight where its bit is set and -weight where it is
not; the weight is the length of the pair's first word, so that long, rare words
count for more than articles. A fingerprint bit is the sign of its sum.

The votes are counted in packed form: each of 32 sums holds the weights of two
bits in 32-bit lanes. The weights of a text add up to at most its length, which
is below 2^31, so a lane cannot overflow.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.llm.text import words

BITS = 64
_HALF = BITS // 2
_LANES = (1 << 32) | 1  # bit i and bit i + 32, each at the foot of its lane


def fingerprints(texts: DataFrame, text: str = "text") -> DataFrame:
    """Replaces the column ``text`` by ``fingerprint`` (bigint), one row per distinct set of the other columns.

    The other columns should identify the row. Equal texts have equal
    fingerprints. Null, empty and blank texts have no terms and fingerprint 0;
    so has a text only in the case that every bit sums to 0 or less.
    """
    ids = [c for c in texts.columns if c != text]
    said = texts.select(*ids, words(F.col(text)).alias("_words"))
    pairs = F.arrays_zip(F.col("_words").alias("a"), F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))).alias("b"))
    terms = said.select(*ids, F.explode_outer(pairs).alias("_term")).select(
        *ids,
        F.xxhash64("_term.a", "_term.b").alias("_hash"),
        F.coalesce(F.length("_term.a"), F.lit(0)).cast("long").alias("_weight"),
    )
    votes = terms.groupBy(*ids).agg(
        F.sum("_weight").alias("_all"),
        *[
            F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(_LANES)) * F.col("_weight")).alias(f"_v{i}")
            for i in range(_HALF)
        ],
    )
    bit = lambda count, i: F.when(2 * count > F.col("_all"), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long"))
    signs = [bit(F.col(f"_v{i}").bitwiseAND(F.lit((1 << 32) - 1)), i) for i in range(_HALF)]
    signs += [bit(F.shiftrightunsigned(f"_v{i}", 32), i + _HALF) for i in range(_HALF)]
    return votes.select(*ids, reduce(lambda a, b: a.bitwiseOR(b), signs).alias("fingerprint"))


def as_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), BITS // 4, "0")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, index: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs (query, fingerprint, distance) of distinct fingerprints at most ``radius`` bits apart.

    Both tables need a column ``fingerprint``; nulls are ignored and repeats
    count once. The 64 bits are cut into ``blocks`` blocks. Two fingerprints
    within the radius differ in at most ``radius`` blocks, so they agree on the
    remaining ones in at least one of the C(blocks, radius) permuted tables,
    each keyed by ``blocks - radius`` whole blocks. A pair is reported by the
    first table on which it agrees.
    """
    if not 0 <= radius < blocks <= BITS:
        raise ValueError("radius must be below the number of blocks")
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for kept in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)

    def tables(fingerprints: DataFrame, name: str) -> DataFrame:
        distinct = fingerprints.where("fingerprint is not null").select(F.col("fingerprint").alias(name)).distinct()
        keys = F.array(*[F.col(name).bitwiseAND(F.lit(m)) for m in masks])
        return distinct.select(name, F.posexplode(keys).alias("table", "key"))

    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = reduce(
        lambda rest, t: F.when(apart.bitwiseAND(F.lit(masks[t])) == 0, t).otherwise(rest),
        reversed(range(len(masks))),
        F.lit(-1),
    )
    return (
        tables(queries, "query")
        .join(tables(index, "fingerprint"), ["table", "key"])
        .where((F.bit_count(apart) <= radius) & (F.col("table") == first))
        .select("query", "fingerprint", F.bit_count(apart).alias("distance"))
    )
