"""Patterns in what consumers buy: products sold together and common orders of categories."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.sources import storage


def product_rules(lines: DataFrame, min_baskets: int = 5, min_share: float = 0.0001) -> DataFrame:
    """Rules antecedent -> consequent between products that one basket often holds together.

    ``lines`` has TransactionID and ProductID; 0 is an unrecorded product. Products
    form a rule if at least ``min_baskets`` baskets, and ``min_share`` of all baskets,
    hold all of them. Support, confidence and lift count baskets without recorded
    products among all baskets.
    """
    baskets = lines.groupBy("TransactionID").agg(F.collect_set(F.when(F.col("ProductID") != 0, F.col("ProductID"))).alias("items"))
    total = baskets.count()
    needed = max(min_baskets, math.ceil(round(min_share * total, 6)))
    # The miner rounds support * baskets up; half a basket below the limit leaves no room for rounding errors.
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, (needed - 0.5) / max(1, total)), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * total).cast("long").alias("baskets"),
        "support",
        "confidence",
        "lift",
    )


def category_sequences(lines: DataFrame, consumers: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Orders of product categories that at least ``min_share`` of ``consumers`` follow on ever later days.

    ``lines`` has CustomerID, TransactionDate and ProductCategory; lines without a
    category are left out. Other purchases may lie between two steps.
    """
    total = consumers.count()
    needed = max(1, math.ceil(round(min_share * total, 6)))
    days = (
        lines.filter(F.col("ProductCategory").isNotNull())
        .groupBy("CustomerID", F.to_date("TransactionDate").alias("day"))
        .agg(F.array_sort(F.collect_set("ProductCategory")).alias("bought"))
    )
    histories = days.groupBy("CustomerID").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("day", "bought"))), lambda d: d["bought"]).alias("sequence")
    )
    # Counting and mining read the histories several times.
    histories = storage.stage_table(histories, "category-histories")
    miner = PrefixSpan(minSupport=(needed - 0.5) / max(1, histories.count()), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories)
    single = F.forall("sequence", lambda step: F.size(step) == 1)
    return found.filter(single).select(
        F.flatten("sequence").alias("sequence"), F.col("freq").alias("consumers"), (F.col("freq") / F.lit(total)).alias("share")
    )
