"""Mixing sources to target weights by Pareto order sampling.

Every source gets a word budget in proportion to its weight, at most
``max_repeats`` times what it holds. Within a source, documents are expected as
often as their preference says: twice the preference, twice the copies. A document
first receives the whole copies that are certain. What is left of its expectation
is its inclusion probability p, and Pareto order sampling draws the rest of the
budget: with u a reproducible uniform number of the document, documents are ranked
by (u / (1 - u)) / (p / (1 - p)) and taken from the lowest rank up until the budget
is met.

A source may hold any share of all rows, so its documents are never ordered in
one task: their sizes are first summed in ``SLICES`` slices of the rank, and only
the slice in which the budget runs out is ordered row by row. The outcome is one
row per source, which says where its sample ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailscope.llm.text import read_table, word_count
from retailscope.operators.ranking import exact_positions
from retailscope.sources import storage

SLICES = 4096
#: Preferences are kept in steps of 1 / STEPS, up to HIGHEST, so that a source has few different ones.
STEPS, HIGHEST = 8, 128


def source_targets(
    sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), max_repeats: int = 3
) -> DataFrame:
    """Adds ``target`` and ``capped`` to one row per ``source`` with its ``source_size``.

    Weights repeat over the sources in code point order, null last. The targets
    share the sum of all sizes by weight; what exceeds ``max_repeats`` times a
    source's size is shared again by weight among the others until none is above.
    """
    ordered = exact_positions(
        sources.withColumn("_named", F.col("source").isNotNull().cast("int")), "_named", "source"
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = ordered.select(
        "source",
        "source_size",
        F.get(cycle, ((F.col("revenue_position") - 1) % len(weights)).cast("int")).alias("_weight"),
        (F.col("source_size") * max_repeats).cast("double").alias("_most"),
    )
    # Each turn caps at least one more source or ends; one row reaches the driver.
    rate, n_capped = 0.0, -1
    while True:
        above = F.col("_most") <= F.col("_weight") * F.lit(rate)
        found = rows.agg(
            F.sum("source_size").alias("size"),
            F.sum(F.when(above, F.col("_most")).otherwise(0.0)).alias("held"),
            F.sum(F.when(above, 0.0).otherwise(F.col("_weight"))).alias("open"),
            F.sum(above.cast("long")).alias("capped"),
        ).first()
        if not found["open"] or found["capped"] == n_capped:
            break
        n_capped = found["capped"]
        rate = (found["size"] - found["held"]) / found["open"]
    share = F.col("_weight") * F.lit(rate)
    capped = F.col("_most") <= share
    return rows.select(
        "source",
        "source_size",
        F.when(capped, F.col("_most")).otherwise(share).alias("target"),
        capped.alias("capped"),
    )


def _sized(documents: DataFrame, seed: int, preference: str | None, *columns: Column | str) -> DataFrame:
    """``columns``, doc_id and source, the size in words, the level of preference and the draw of every row."""
    name = F.coalesce(F.col("doc_id").cast("string"), F.col("text"))
    draw = (F.xxhash64(name, F.lit(seed)).bitwiseAND((1 << 52) - 1) + 0.5) / float(1 << 52)
    size = word_count(F.col("text"))
    wanted = F.log2(1 + size) if preference is None else F.greatest(F.coalesce(F.col(preference), F.lit(0)), F.lit(0))
    level = F.least(F.round(STEPS * wanted), F.lit(STEPS * HIGHEST)).cast("int")
    return documents.select(*columns, "doc_id", "source", size.alias("size"), level.alias("_level"), draw.alias("_draw"))


def _expected_rates(levels: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """``targets`` with ``_rate``: the copies to expect for each level of preference, before the limit of repeats.

    Levels are limited from the highest down. The rate is right where the lowest
    limited level needs the limit and the one below does not.
    """
    above = Window.partitionBy("source").orderBy(F.desc("_level")).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy("source").orderBy("_level").rowsBetween(Window.unboundedPreceding, 0)
    left = F.col("target") - max_repeats * F.coalesce(F.sum("_level_size").over(above), F.lit(0))
    per_level = F.sum(F.col("_level_size") * F.col("_level")).over(below)
    rates = (
        levels.where("_level > 0 and _level_size > 0")
        .withColumnRenamed("source", "_source")
        .join(targets, F.col("_source").eqNullSafe(F.col("source")))
        .select("source", "_level", (left / per_level).alias("_rate"))
        .where(F.col("_rate") * F.col("_level") <= max_repeats)
        .groupBy(F.col("source").alias("_source"))
        .agg(F.max_by("_rate", "_level").alias("_rate"))
    )
    joined = targets.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    # Without a rate every preferred document is at the limit.
    return joined.withColumn("_rate", F.when(F.col("capped") | F.col("_rate").isNull(), float(max_repeats)).otherwise(F.col("_rate")))


def _placed(sizes: DataFrame, sources: DataFrame, max_repeats: int) -> DataFrame:
    """Rows with their source's columns, certain copies ``_whole`` and the rank ``_at`` (0 to 1; null if nothing is left to draw)."""
    expected = F.least(F.col("_rate") * F.col("_level"), F.lit(float(max_repeats)))
    expected = F.when((F.col("size") == 0) | (F.col("_level") == 0), 0.0).when(F.col("capped"), float(max_repeats)).otherwise(expected)
    chance = F.col("_expected") - F.col("_whole")
    odds = F.col("_draw") / (1 - F.col("_draw")) * (1 - chance) / chance
    return (
        sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_expected", expected)
        .withColumn("_whole", F.floor("_expected"))
        .withColumn("_at", F.when(chance > 0, odds / (1 + odds)))
    )


def _sample_ends(sizes: DataFrame, weights: tuple[float, ...], max_repeats: int) -> DataFrame:
    """One row per source: source_size, target, the rate of copies, and up to which rank its documents are drawn.

    Of several rows at the last rank ``_end``, ``_ties`` are drawn.
    """
    levels = storage.stage_table(sizes.groupBy("source", "_level").agg(F.sum("size").alias("_level_size")), "mix-levels")
    totals = levels.groupBy("source").agg(F.sum("_level_size").alias("source_size"))
    sources = storage.stage_table(_expected_rates(levels, source_targets(totals, weights, max_repeats), max_repeats), "mix-sources")
    rows = _placed(sizes, sources, max_repeats).withColumn("_slice", F.floor(F.col("_at") * SLICES).cast("int"))
    certain = F.sum(F.col("size") * F.col("_whole")).alias("_certain")
    slices = storage.stage_table(
        rows.groupBy("source", "_slice").agg(F.sum("size").alias("_slice_size"), certain, F.first("target").alias("target")), "mix-slices"
    )
    before = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    last = (
        slices.withColumn("_rest", F.col("target") - F.sum("_certain").over(whole))
        .where("_slice is not null")
        .withColumn("_before", F.coalesce(F.sum("_slice_size").over(before), F.lit(0)))
        .where("_before < _rest and _rest <= _before + _slice_size or _before = 0 and _rest <= 0")
        .groupBy(F.col("source").alias("_source"))
        .agg(F.min(F.struct("_slice", "_before", "_rest")).alias("_last"))
        .select("_source", F.col("_last._slice").alias("_last"), "_last._before", "_last._rest")
    )
    upto = Window.partitionBy("source").orderBy("_at", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    ordered = rows.join(last, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slice") == F.col("_last"))).withColumn(
        "_drawn", F.col("_before") + F.coalesce(F.sum("size").over(upto), F.lit(0)) + F.col("size") / 2 <= F.col("_rest")
    )
    drawn = F.when(F.col("_drawn"), F.col("_at"))
    ends = (
        ordered.groupBy("source", "_last", "_at").agg(F.count_if("_drawn").alias("_n"), F.max(drawn).alias("_drawn_at"))
        .groupBy(F.col("source").alias("_source"))
        .agg(
            F.coalesce(F.max("_drawn_at"), F.first("_last") / SLICES).alias("_end"),
            F.coalesce(F.max_by("_n", "_drawn_at"), F.lit(0)).alias("_ties"),
        )
    )
    # A source whose budget outlasts its documents, by rounding, draws them all.
    return storage.stage_table(
        sources.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna({"_end": 2.0, "_ties": 0}),
        "mix-ends",
    )


def _with_copies(sizes: DataFrame, ends: DataFrame, max_repeats: int) -> DataFrame:
    """The rows of ``sizes`` with ``source_size``, ``target`` and ``copies``. Only rows at the last rank of a source are moved."""
    rows = _placed(sizes, ends, max_repeats)
    last = F.coalesce(F.col("_at") == F.col("_end"), F.lit(False))
    ties = Window.partitionBy("source").orderBy("doc_id", "size")
    settled = rows.where(~last).withColumn("_drawn", F.coalesce(F.col("_at") < F.col("_end"), F.lit(False)))
    tied = rows.where(last).withColumn("_drawn", F.row_number().over(ties) <= F.col("_ties"))
    return settled.unionByName(tied).withColumn("copies", F.col("_whole") + F.col("_drawn").cast("long"))


def mix(
    documents: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: int = 3,
    seed: int = 17,
    preference: str | None = None,
) -> DataFrame:
    """How often the mix takes each document: doc_id, size, source_size, target, copies, taken.

    ``documents`` needs doc_id, text and source; of other columns only
    ``preference`` is read. Within its source a document is expected in proportion
    to it, up to ``max_repeats`` copies; null, negative and zero preferences are
    never drawn. By default it is the logarithm of the text's length, since long texts
    teach more context. Null and blank texts have size 0 and are never drawn. The
    same documents give the same mix whatever the order or partitioning of the rows;
    rows that repeat a doc_id share its draw, those without one draw by their text,
    and ties are ordered by doc_id and size. A source whose next document would pass
    the budget by more than half of that document stops before it. An empty table
    gives an empty mix.
    """
    sizes = storage.stage_table(_sized(documents, seed, preference), "mix-sizes")
    return _with_copies(sizes, _sample_ends(sizes, weights, max_repeats), max_repeats).select(
        "doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(
    documents: DataFrame,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    max_repeats: int = 3,
    seed: int = 17,
    preference: str | None = None,
) -> DataFrame:
    """The rows of ``documents``, each as often as ``mix`` takes it.

    The copies are counted for every row by itself, so rows that repeat a doc_id
    or have none stay within their source's target too. Texts stay where they are:
    only sizes are sorted and shuffled, and each row then meets one row of its source.
    """
    sizes = storage.stage_table(_sized(documents, seed, preference), "mix-sizes")
    ends = _sample_ends(sizes, weights, max_repeats)
    rows = _with_copies(_sized(documents, seed, preference, F.struct("*").alias("_document")), ends, max_repeats)
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.where("copies > 0").select("_document", copy.alias("_copy")).select("_document.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all documents under the default weights."""
    return mix(read_table(spark, tables_dir, "documents"))
