"""Distinct buyers of any period, from one stored summary per sale date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.sources import storage

#: Registers of a summary, as a power of two: 16 KB at most, and a standard error of 0.8 % in every period.
PRECISION = 14


def daily_buyers(purchases: DataFrame) -> DataFrame:
    """One row per sale date with a mergeable summary of its customers; the size does not grow with the sales."""
    return purchases.groupBy(F.to_date("TransactionDate").alias("day")).agg(
        F.hll_sketch_agg("CustomerID", F.lit(PRECISION)).alias("buyers")
    )


def buyers_in_periods(daily: DataFrame, periods: DataFrame) -> DataFrame:
    """period_end, days and buyers: the estimated distinct buyers of each period, from the daily summaries alone.

    A period has ``days`` days and ends with ``period_end``. Summaries of 1, 2, 4, 8 and
    so on days are merged from each other once. Any period is the union of two of
    these, which may overlap, since a buyer counts once however often it is merged.
    """
    longest = periods.agg(F.max("days")).first()[0] or 0
    span = daily.select(F.col("day").alias("start"), "buyers")
    spans = span.withColumn("power", F.lit(0))
    for power in range(1, longest.bit_length()):
        later = span.withColumn("start", F.date_sub("start", 1 << (power - 1)))
        merged = span.unionByName(later).groupBy("start").agg(F.hll_union_agg("buyers").alias("buyers"))
        span = storage.stage_table(merged, "buyer-summaries")
        spans = spans.unionByName(span.withColumn("power", F.lit(power)))
    power = F.length(F.bin("days")) - 1
    first = F.date_sub("period_end", F.col("days") - 1)
    last = F.date_sub("period_end", F.pow(F.lit(2), power).cast("int") - 1)
    parts = periods.select("period_end", "days", power.alias("power"), F.explode(F.array_distinct(F.array(first, last))).alias("start"))
    found = parts.join(spans, ["power", "start"], "left").groupBy("period_end", "days")
    return found.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("buyers")), F.lit(0)).alias("buyers"))


def running_periods(daily: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """Periods of the given lengths in days that end on every date from the first to the last sale."""
    calendar = daily.agg(F.min("day").alias("a"), F.max("day").alias("b")).filter("a is not null")
    return calendar.select(F.explode(F.sequence("a", "b")).alias("period_end")).select(
        "period_end", F.explode(F.array(*map(F.lit, lengths))).alias("days")
    )
