"""Town names that are probably one town in two spellings."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.expressions import town_name

#: Letters that may be inserted, deleted or replaced between two spellings, and letters needed for each.
MAX_EDITS = 2
LETTERS_PER_EDIT = 5


def composed(name: str | Column) -> Column:
    """Letters and their accents as single characters, so that both encodings of a name are equal."""

    # A local function travels with its task; executors need no copy of this package.
    def compose(names: pd.Series) -> pd.Series:
        return names.map(lambda text: unicodedata.normalize("NFC", text))

    return F.pandas_udf(compose, "string")(name)


def name_variants(clean_customers: DataFrame) -> DataFrame:
    """Pairs of municipality names a few edits apart, the one with more registered customers first.

    Two names that differ in at most e letters share one of e + 1 pieces of either
    name, moved by at most e places. Pairs are found by joining on these pieces,
    then measured, so no name is compared with all others.
    """
    named = clean_customers.select(town_name("municipality").alias("name")).filter("name is not null")
    towns = named.groupBy("name").agg(F.count(F.lit(1)).alias("registered"))
    towns = towns.withColumn("text", composed("name")).withColumn("size", F.length("text"))

    pieces = MAX_EDITS + 1
    numbers = lambda low, high: F.explode(F.sequence(F.lit(low), F.lit(high)))
    start, end = F.floor(F.col("piece") * F.col("length") / pieces), F.floor((F.col("piece") + 1) * F.col("length") / pieces)
    key = ["length", "piece", "letters"]
    whole = towns.withColumn("length", F.col("size")).withColumn("piece", numbers(0, pieces - 1))
    whole = whole.withColumn("letters", F.substring("text", start + 1, end - start)).filter("letters != ''")
    probes = (
        towns.withColumn("longer", numbers(-MAX_EDITS, MAX_EDITS))
        .withColumn("length", F.col("size") + F.col("longer"))
        .filter("length > 0")
        .withColumn("piece", numbers(0, pieces - 1))
        .withColumn("moved", numbers(-MAX_EDITS, MAX_EDITS))
        .withColumn("at", start + F.col("moved"))
        .filter((F.col("at") >= 0) & (end > start) & (F.col("at") + end - start <= F.col("size")))
        .withColumn("letters", F.substring("text", F.col("at") + 1, end - start))
    )
    one = whole.select(*key, F.struct("name", "registered", "text").alias("one"))
    other = probes.select(*key, F.struct("name", "registered", "text").alias("other")).distinct()
    pairs = one.join(other, key).filter("one.name < other.name").select("one", "other").distinct()
    edits = F.levenshtein("one.text", "other.text", MAX_EDITS)
    longer = F.greatest(F.length("one.text"), F.length("other.text"))
    near = pairs.withColumn("edits", edits).filter((F.col("edits") >= 0) & (LETTERS_PER_EDIT * F.col("edits") <= longer))
    first = F.col("one.registered") >= F.col("other.registered")
    main, variant = F.when(first, F.col("one")).otherwise(F.col("other")), F.when(first, F.col("other")).otherwise(F.col("one"))
    return near.select(
        main["name"].alias("municipality"),
        variant["name"].alias("variant"),
        main["registered"].alias("registered"),
        variant["registered"].alias("variant_registered"),
        "edits",
    )
