"""Removing long repeated byte strings with suffix arrays.

Every byte covered by a string of ``length`` bytes that also starts elsewhere in
the corpus is removed. The corpus is cut so that equal strings meet in one
shard: a string belongs to the smallest hash among its short substrings, and
neighbouring strings with the same one form a slice. Slices that occur several
times are repeats as a whole. Where different slices share a hash, one copy of
each goes to a shard, whose suffix array shows which of their strings repeat.

The suffix array is built by induced sorting: suffixes are classified as smaller
or larger than their right neighbour; the leftmost smaller ones are sorted by
their substrings, named, and sorted further by renaming pairs of names; the order
of all others is induced from them bucket by bucket. Common prefixes are computed
in text order (permuted), where most follow from the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from retailscope.llm.arrow import text_chunks, with_columns
from retailscope.llm.text import read_table
from retailscope.sources import storage

#: Bytes of the substrings whose hashes assign strings to shards.
SEED = 24
#: Bytes of slices per suffix array; the slices of one hash stay together.
SHARD = 1 << 22


def _induced(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """Order of all suffixes, induced from the given order of the leftmost smaller ones."""
    n = len(text)
    counts = np.bincount(text, minlength=257)
    ends = np.cumsum(counts)
    heads, tails = ends - counts, ends.copy()
    order = np.full(n, -1, np.int64)
    placed = np.bincount(text[leftmost], minlength=257)
    ranks = np.argsort(text[leftmost], kind="stable")
    order[np.repeat(ends - placed - np.cumsum(placed) + placed, placed) + np.arange(len(leftmost))] = leftmost[ranks]

    def hand_on(suffixes: np.ndarray, is_smaller: bool) -> None:
        """Places the left neighbours of ``suffixes`` that have the wanted type in their buckets."""
        left = suffixes[suffixes > 0] - 1
        left = left[smaller[left] == is_smaller]
        if not len(left):
            return
        chars = text[left]
        ranks = np.argsort(chars, kind="stable")
        left, chars = left[ranks], chars[ranks]
        first = np.flatnonzero(np.concatenate([[True], chars[1:] != chars[:-1]]))
        sizes = np.diff(np.append(first, len(chars)))
        offset = np.arange(len(chars)) - np.repeat(first, sizes)
        if is_smaller:
            order[tails[chars] - 1 - offset] = left
            tails[chars[first]] -= sizes
        else:
            order[heads[chars] + offset] = left
            heads[chars[first]] += sizes

    hand_on(np.array([n]), False)  # the last suffix is larger than the empty one
    for c in np.flatnonzero(counts):
        done = ends[c] - counts[c]
        while done < heads[c]:
            upto = heads[c]
            hand_on(order[done:upto], False)
            done = upto
        hand_on(order[ends[c] - placed[c] : ends[c]], False)
    larger_end = heads
    for c in np.flatnonzero(counts)[::-1]:
        done = ends[c]
        while done > tails[c]:
            upto = tails[c]
            hand_on(order[upto:done][::-1], True)
            done = upto
        hand_on(order[ends[c] - counts[c] : larger_end[c]][::-1], True)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (values 0 to 256) in the order of their first ``depth`` values at least."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.flatnonzero(text[1:] != text[:-1])
    rising = np.append(text[change] < text[change + 1], False)
    smaller = np.repeat(rising, np.diff(np.concatenate([[-1], change, [n - 1]])))
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) > 1:
        # Sort the substrings between leftmost smaller suffixes, and name them.
        order = _induced(text, smaller, leftmost)
        index = np.full(n + 1, -1)
        index[leftmost] = np.arange(len(leftmost))
        ranked = index[order]
        ranked = ranked[ranked >= 0]
        size = np.diff(np.append(leftmost, n - 1)) + 1
        equal = size[ranked[1:]] == size[ranked[:-1]]
        a, b, left = leftmost[ranked[1:]], leftmost[ranked[:-1]], size[ranked[1:]]
        active, at = np.flatnonzero(equal), 0
        while len(active):
            same = text[a[active] + at] == text[b[active] + at]
            equal[active[~same]] = False
            at += 1
            active = active[same]
            active = active[left[active] > at]
        names = np.empty(len(ranked), np.int64)
        names[ranked] = np.concatenate([[0], np.cumsum(~equal)])
        # Rename pairs of names until all differ or enough of the text is covered.
        span = 1
        while names.max() + 1 < len(names) and span < depth:
            following = np.zeros(len(names), np.int64)
            following[:-span] = names[span:] + 1
            names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
            span *= 2
        leftmost = leftmost[np.argsort(names, kind="stable")]
    return _induced(text, smaller, leftmost)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix in text order the one sorted before it (or -1), and the length of their common prefix."""
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    # Where the suffix before moves along with the text, the prefix is one shorter than the last.
    fresh = (before < 1) | (text[np.maximum(before, 1) - 1] != np.roll(text, 1))
    fresh[1:] |= before[1:] != before[:-1] + 1
    fresh[0] = True
    heads = np.flatnonzero(fresh)
    length = np.zeros(len(heads), np.int64)
    padded = np.concatenate([text.astype(np.uint16), np.full(8, 300, np.uint16)])
    words = np.ndarray((n + 4,), np.dtype("<u8"), padded.tobytes(), 0, (2,))  # four values at each place
    active = np.flatnonzero(before[heads] >= 0)
    while len(active):
        x, y = heads[active] + length[active], before[heads[active]] + length[active]
        same = words[np.minimum(x, n)] == words[np.minimum(y, n)]
        same &= np.maximum(x, y) < n - 3
        rest = active[~same]
        x, y = x[~same], y[~same]
        going = np.ones(len(rest), bool)
        for _ in range(4):
            going &= (np.maximum(x, y) < n) & (padded[np.minimum(x, n)] == padded[np.minimum(y, n)])
            length[rest[going]] += 1
            x, y = x + 1, y + 1
        active = active[same]
        length[active] += 4
    runs = np.diff(np.append(heads, n))
    return before, np.maximum(np.repeat(length + heads, runs) - np.arange(n), 0)


def repeated_starts(slices: list[bytes], length: int) -> list[np.ndarray]:
    """For each slice, the places where a string of ``length`` bytes starts that also starts elsewhere in them."""
    text = np.frombuffer(b"".join(s + b"\0" for s in slices), np.uint8).astype(np.int16) + 1
    ends = np.cumsum([len(s) + 1 for s in slices])
    text[ends - 1] = 0
    before, common = common_prefixes(text, suffix_array(text, length))
    found = np.zeros(len(text), bool)
    repeats = np.flatnonzero(common >= length)
    # A string of this length that held the end of a slice would start in its last bytes.
    repeats = repeats[ends[np.searchsorted(ends, repeats, "right")] - 1 - repeats >= length]
    found[repeats] = found[before[repeats]] = True
    return [np.flatnonzero(found[e - len(s) - 1 : e - 1]) for s, e in zip(slices, ends.tolist())]


def _slices(data: bytes, length: int) -> list[tuple[int, int, int, int, bool]]:
    """Slices of a text: shard hash, content hash, start, end, and whether the shard hash occurs in it twice."""
    if len(data) < length:
        return []
    h = (np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)

    def joined(a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        n = len(b) - step
        out = a[:n] * np.uint64(0xBF58476D1CE4E5B9) + b[step:]
        return out ^ (out >> np.uint64(31))

    for step in (1, 2, 4):
        h = joined(h, h, step)
    h = joined(joined(h, h, 8), h, 16) * np.uint64(0x94D049BB133111EB)  # of SEED bytes
    width = length - SEED + 1
    least, span = h, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: len(least) - width + span], least[width - span :])
    cuts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1, [len(least)]]).tolist()
    values = least[cuts[:-1]]
    return [
        (
            key,
            xxhash.xxh3_64_intdigest(data[a : b - 1 + length]) - (1 << 63),
            a,
            b - 1 + length,
            bool(np.count_nonzero(h[a : b - 1 + width] == value) > 1),
        )
        for key, value, a, b in zip(values.view(np.int64).tolist(), values, cuts, cuts[1:])
    ]


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def find_repeats(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id and ``spans``: parts (start, end) of the text's UTF-8 bytes that repeat; they may overlap.

    Covers every byte of a string of ``length`` bytes that starts at two places
    of the corpus or more. Strings never cross documents. Documents without such
    bytes, null and short texts included, have no row. ``doc_id`` has to be set
    and differ in all rows. Slices are told apart by 64-bit hashes.
    """
    if length < 2 * SEED:
        raise ValueError(f"length must be at least {2 * SEED}")
    documents = documents.select("doc_id", "text")
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            ids = batch.column(0).to_pylist()
            rows = [(i, *s) for i, t in zip(ids, texts) for s in _slices(_bytes(t), length)]
            if rows:
                kinds = (batch.schema.field(0).type, pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    names=["doc_id", "shard", "content", "start", "end", "twice"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    slices = storage.stage_table(
        documents.mapInArrow(cut, f"doc_id {id_type}, shard long, content long, start long, end long, twice boolean"),
        "text-slices",
    )
    # Most slices are alone under their shard hash and hold no repeat; only the others are sorted by content.
    shared = slices.groupBy("shard").agg(F.count(F.lit(1)).alias("slices"), F.max("twice").alias("twice"))
    slices = storage.stage_table(slices.join(shared.where("slices > 1 or twice").select("shard"), "shard"), "shared-slices")
    contents = storage.stage_table(
        slices.groupBy("shard", "content").agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("twice").alias("twice"),
            F.min(F.struct("doc_id", "start", "end")).alias("copy"),
        ),
        "slice-contents",
    )
    several = contents.groupBy("shard").agg(F.count(F.lit(1)).alias("contents"), F.max("twice").alias("any_twice"))
    wanted = (
        contents.join(several.where("contents > 1 or any_twice").select("shard"), "shard")
        .groupBy("copy.doc_id")
        .agg(F.collect_list(F.struct("shard", "content", "copy.start", "copy.end")).alias("wanted"))
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            rows = []
            for text, slices in zip(texts, batch.column(1).to_pylist()):
                data = _bytes(text)
                rows += [(w["shard"], w["content"], data[w["start"] : w["end"]]) for w in slices]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary()))],
                names=["shard", "content", "data"],
            )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def shards() -> Iterator[list[dict]]:
            held, size = [], 0
            rows = (r for b in batches for s in range(0, len(b), 1000) for r in b.slice(s, 1000).to_pylist())
            for _, group in groupby(rows, lambda r: r["shard"]):
                group = list({r["content"]: r for r in group}.values())
                held += group
                size += sum(len(r["data"]) for r in group)
                if size >= SHARD:
                    yield held
                    held, size = [], 0
            if held:
                yield held

        for shard in shards():
            rows = []
            for row, starts in zip(shard, repeated_starts([r["data"] for r in shard], length)):
                if len(starts):
                    gaps = np.flatnonzero(np.diff(starts) > length) + 1
                    first, last = starts[np.append(0, gaps)], starts[np.append(gaps - 1, len(starts) - 1)] + length
                    found = [{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist())]
                    rows.append((row["shard"], row["content"], found))
            if rows:
                spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), spans))],
                    names=["shard", "content", "found"],
                )

    found = (
        documents.join(wanted, "doc_id")
        .select("text", "wanted")
        .mapInArrow(fetch, "shard long, content long, data binary")
        .repartition(parts, "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(search, "shard long, content long, found array<struct<start:long,end:long>>")
    )
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), (F.col("copy.end") - F.col("copy.start")).alias("end")))
    repeats = storage.stage_table(
        contents.join(found, ["shard", "content"], "left")
        .withColumn("found", F.when(F.col("copies") > 1, whole).otherwise(F.col("found")))
        .where("found is not null")
        .select("shard", "content", "found"),
        "slice-repeats",
    )
    return (
        slices.join(repeats, ["shard", "content"])
        .select("doc_id", "start", F.explode("found").alias("part"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("part.start")).alias("start"), (F.col("start") + F.col("part.end")).alias("end"))).alias("spans"))
    )


def remove_repeats(documents: DataFrame, length: int = 400, key: str | None = None) -> DataFrame:
    """``documents`` with ``kept`` (the remaining bytes of text), ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``n_spans`` counts the maximal removed runs. Null texts count as empty. All
    other columns and rows stay; columns of the new names are replaced. Every
    row counts as a document of its own, whatever its doc_id.

    ``key`` names a column that is set, differs in all rows and stays the same when
    the rows are read again. Without it the rows are numbered, for which all of them
    are written once more.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, "text"):
            out = []
            for text, spans in zip(texts, batch.column(batch.schema.get_field_index("_spans")).to_pylist()):
                data, kept, at, runs = _bytes(text), [], 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not runs:
                        kept.append(data[at:start])
                        runs += 1
                    at = max(at, end)
                kept = b"".join([*kept, data[at:]])
                out.append((kept, len(data), len(data) - len(kept), runs))
            yield batch, [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]

    fields = {"kept": BinaryType(), "n_bytes": LongType(), "n_removed": LongType(), "n_spans": LongType()}
    if key:
        rows = documents.withColumn("_row", F.col(key))
    else:
        # Written once, so that all later reads see the same numbers.
        rows = storage.stage_table(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    spans = find_repeats(rows.select(F.col("_row").alias("doc_id"), "text"), length)
    spans = spans.select(F.col("doc_id").alias("_row"), F.col("spans").alias("_spans"))
    return with_columns(rows.join(spans, "_row", "left"), fields, cut).drop("_row", "_spans")


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and a digest of what remains of every document without its 400-byte repeats."""
    # A row's file and its place there tell it apart, even where doc_id repeats or is null.
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", place.alias("place"))
    return remove_repeats(documents, key="place").select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
