"""Revenue ranking and tiers.

The exact 1-based position of every consumer in descending revenue order
(ties by CustomerID) is computed without sending all customers to one task:
customers are range-partitioned on (total_price desc, CustomerID), sorted
inside each partition, and numbered locally; each partition's offset is the
number of rows in the partitions before it. Only one count per partition is
combined in a single place, so the serial part is bounded by the partition
count, not by the number of customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.config import DEFAULT, Params
from retailscope.sources import storage

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def _sort_keys(value: str, key: str):
    return [F.col(value).desc_nulls_last(), F.col(key).asc()]


def range_numbered(
    rows: DataFrame, value: str = "total_price", key: str = "CustomerID", partitions: int | None = None
) -> DataFrame:
    """Rows range-partitioned on (value desc, key), with partition index ``_part`` and
    0-based position ``_local`` inside the partition."""
    spark = rows.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n_parts, *_sort_keys(value, key)).sortWithinPartitions(
        *_sort_keys(value, key)
    )
    rid = F.monotonically_increasing_id()
    return (
        ordered.withColumn("_rid", rid)
        .withColumns(
            {
                "_part": F.shiftright(F.col("_rid"), _LOCAL_BITS),
                "_local": F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
            }
        )
        .drop("_rid")
    )


def exact_positions(
    rows: DataFrame,
    value: str = "total_price",
    key: str = "CustomerID",
    partitions: int | None = None,
    created: list[str] | None = None,
) -> DataFrame:
    """Adds ``revenue_position`` (1..N, no gaps), ``consumers`` (N) to ``rows``.

    The locally numbered rows are staged (written once) before the
    per-partition counts are taken: range boundaries come from sampling, so
    the counts and the numbers must be read from one materialised
    partitioning, not from two evaluations of the exchange.
    """
    numbered = storage.stage_table(
        range_numbered(rows, value, key, partitions), "revenue-positions", created
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition; the windows below run over at most n_parts rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(everything).alias("consumers"),
    )
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn("revenue_position", F.col("_offset") + F.col("_local") + F.lit(1))
        .drop("_part", "_local", "_offset")
    )


def cutoff_columns(consumers_col: str = "consumers", params: Params = DEFAULT) -> dict:
    """n10 / n30: tier sizes as fraction * N rounded half to even (N = 5 gives 0 and 2)."""
    f10, f30 = params.tier_fractions
    n = F.col(consumers_col).cast("double")
    return {
        "n10": F.bround(n * F.lit(f10), 0).cast("long"),
        "n30": F.bround(n * F.lit(f30), 0).cast("long"),
    }


def tier_cutoffs(consumers: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row: consumers (N), n10, n30."""
    counted = consumers.agg(F.count(F.lit(1)).alias("consumers"))
    return counted.withColumns(cutoff_columns(params=params))


def tier_of(position: str, n10: str, n30: str, params: Params = DEFAULT):
    top10, top30, top60 = params.tier_names
    p = F.col(position)
    return F.when(p <= F.col(n10), top10).when(p <= F.col(n30), top30).otherwise(top60)


def revenue_tiers(
    rows: DataFrame, params: Params = DEFAULT, created: list[str] | None = None
) -> DataFrame:
    """Adds revenue_position and customer_rank ('top10' / 'top30' / 'top60') to consumer rows."""
    ranked = exact_positions(rows, created=created)
    return (
        ranked.withColumns(cutoff_columns(params=params))
        .withColumn("customer_rank", tier_of("revenue_position", "n10", "n30", params))
        .drop("n10", "n30", "consumers")
    )


def approx_revenue_quantiles(spend: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles of total_price, one row per q in 0.1 .. 0.9.

    ``percentile_approx`` keeps a mergeable quantile summary per task (rank
    error about N / accuracy), so the cost does not depend on sorting N rows.
    """
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    summary = spend.agg(
        F.percentile_approx("total_price", qs, accuracy).alias("values")
    )
    return summary.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("total_price"))
        )
    )


def approx_revenue_tiers(
    spend: DataFrame, params: Params = DEFAULT, accuracy: int = 10000
) -> DataFrame:
    """Tiers from approximate revenue cut values instead of an exact global ranking.

    The cut values are the approximate (1 - n / N) quantiles of total_price;
    a consumer is in a tier when its revenue reaches the tier's cut value, so
    tiers are monotone in revenue. One aggregation gives N, the other the
    quantile summary; both are one-row tables joined by broadcast.
    """
    f10, f30 = params.tier_fractions
    top10, top30, top60 = params.tier_names
    stats = spend.agg(F.count(F.lit(1)).alias("consumers")).withColumns(cutoff_columns(params=params))
    n, n10, n30 = stats.select("consumers", "n10", "n30").first()
    if n == 0:
        return spend.select("CustomerID", F.lit(top60).alias("customer_rank")).limit(0)

    def quantile_for(size: int) -> float:
        # The size-th largest value has ascending rank n - size + 1.
        return min(max((n - size + 0.5) / n, 0.0), 1.0)

    cuts = spend.agg(
        F.percentile_approx(
            "total_price", [quantile_for(n10), quantile_for(n30)], accuracy
        ).alias("cuts")
    ).select(
        F.when(F.lit(n10) > 0, F.col("cuts")[0]).alias("cut10"),
        F.when(F.lit(n30) > 0, F.col("cuts")[1]).alias("cut30"),
    )
    price = F.col("total_price")
    rank = (
        F.when(F.col("cut10").isNotNull() & (price >= F.col("cut10")), top10)
        .when(F.col("cut30").isNotNull() & (price >= F.col("cut30")), top30)
        .otherwise(top60)
    )
    return spend.crossJoin(F.broadcast(cuts)).select("CustomerID", rank.alias("customer_rank"))


# Reference SQL (DuckDB): a plain global row_number, as a second implementation.
REVENUE_TIERS_VIEW = (
    "revenue_tiers",
    """
SELECT CustomerID, total_price, revenue_position,
       CASE WHEN revenue_position <= n10 THEN 'top10'
            WHEN revenue_position <= n30 THEN 'top30' ELSE 'top60' END AS customer_rank
FROM (SELECT CustomerID, total_price,
             row_number() OVER (ORDER BY total_price DESC, CustomerID) AS revenue_position
      FROM consumer_stats) AS r
CROSS JOIN tier_cutoffs
""",
)
TIER_CUTOFFS_VIEW = (
    "tier_cutoffs",
    """
SELECT count(*) AS consumers,
       CAST(round_even(count(*) * CAST(0.1 AS DOUBLE), 0) AS BIGINT) AS n10,
       CAST(round_even(count(*) * CAST(0.3 AS DOUBLE), 0) AS BIGINT) AS n30
FROM consumer_ids
""",
)
