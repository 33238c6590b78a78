"""Figures for a sales dashboard and for choosing between campaigns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.expressions import money
from retailscope.operators.sqltext import with_views
from retailscope.plans.features import FEATURE_VIEWS
from retailscope.sources import storage

DIMENSIONS = ["year", "customer_rank", "Season", "ProductCategory"]


def _totals_of(cells: DataFrame) -> DataFrame:
    """For each cell, the numbers of the cube rows that take it in: ``total`` and ``totals``, beside its dimensions.

    ``cells`` has each occurring combination of the dimensions once: a few hundred rows.
    """
    values = [F.col(name) for name in DIMENSIONS]
    rows = cells.select(F.struct(*values).alias("cell"), *values)
    for name in DIMENSIONS:
        rows = rows.withColumn(name, F.explode(F.array(F.col(name), F.lit("all"))))
    return rows.withColumn("total", F.dense_rank().over(Window.orderBy(*DIMENSIONS)))


def _distinct_in_totals(sales: DataFrame, cells: DataFrame, key: str, *counts: Column) -> DataFrame:
    """``counts`` over the distinct values of ``key`` in each cube row.

    The distinct cells of a value are brought together before they are spread over
    the totals, so that only the cells are shuffled and never their totals.
    """
    found = sales.join(F.broadcast(cells), DIMENSIONS).select(key, "churned", "totals").distinct().repartition(key)
    return found.select(key, "churned", F.explode("totals").alias("total")).groupBy(key, "total").agg(
        F.max("churned").alias("churned")
    ).groupBy("total").agg(*counts)


def sales_cube(lines: DataFrame, consumers: DataFrame) -> DataFrame:
    """Sales, buyers and churned buyers for every combination of year, tier, season and category, totals included.

    ``lines`` are purchases with their product attributes, null for products that
    the catalogue lacks; these count as 'missing'. ``consumers`` has CustomerID,
    customer_rank and churned. Sums are made before totals are added, and distinct
    buyers and baskets are found by grouping, so no group has to fit in one task.
    """
    sales = lines.groupBy(
        "CustomerID",
        "TransactionID",
        F.year("TransactionDate").cast("string").alias("year"),
        F.coalesce("Season", F.lit("missing")).alias("Season"),
        F.coalesce("ProductCategory", F.lit("missing")).alias("ProductCategory"),
    ).agg(F.count("*").alias("lines"), F.sum("Quantity").alias("units"), F.sum(money("ProductPrice")).alias("revenue"))
    sales = storage.stage_table(sales.join(consumers, "CustomerID"), "sales-by-basket")
    sums = [F.sum(c).alias(c) for c in ("lines", "units", "revenue")]
    cells = storage.stage_table(sales.groupBy(DIMENSIONS).agg(*sums), "sales-by-cell")
    totals = storage.stage_table(_totals_of(cells), "sales-totals")
    inside = totals.groupBy("cell").agg(F.collect_set("total").alias("totals")).select("cell.*", "totals")
    figures = totals.select("total", *DIMENSIONS, "cell").join(
        cells.select(F.struct(*DIMENSIONS).alias("cell"), "lines", "units", "revenue"), "cell"
    )
    buyers = _distinct_in_totals(
        sales, inside, "CustomerID", F.count("*").alias("buyers"), F.count_if(F.col("churned") == "churned").alias("churned_buyers")
    )
    baskets = _distinct_in_totals(sales.withColumn("churned", F.lit("")), inside, "TransactionID", F.count("*").alias("baskets"))
    return (
        figures.groupBy("total", *DIMENSIONS)
        .agg(*sums)
        .join(buyers, "total")
        .join(baskets, "total")
        .select(*DIMENSIONS, "lines", "units", F.col("revenue").cast("double").alias("revenue"), "buyers", "baskets", "churned_buyers")
    )


def discount_loyalty(lines: DataFrame, days: int = 365) -> DataFrame:
    """Whether consumers whose first day had a discount return within ``days`` days, and what they spend, by first year.

    ``lines`` are consumers' purchases. Consumers who have not had that many days
    since their first one, up to the latest purchase of all, are left out.
    """
    daily = lines.groupBy("CustomerID", F.to_date("TransactionDate").alias("day")).agg(
        F.sum(money("ProductPrice")).alias("revenue"), F.max(F.col("Discount") > 0).alias("discounted")
    )
    first = F.col("day") == F.col("first_day")
    next_year = ~first & (F.col("day") <= F.date_add("first_day", days))
    per_consumer = (
        daily.withColumn("first_day", F.min("day").over(Window.partitionBy("CustomerID")))
        .groupBy("CustomerID", "first_day")
        .agg(
            F.bool_or(first & F.col("discounted")).alias("discounted"),
            F.bool_or(next_year).alias("returned"),
            F.sum(F.when(first, F.col("revenue"))).alias("first_revenue"),
            F.sum(F.when(next_year, F.col("revenue")).otherwise(0)).alias("next_revenue"),
            F.max("day").alias("last_day"),
        )
    )
    # At most two rows for each calendar day from here on.
    by_day = per_consumer.groupBy("first_day", "discounted").agg(
        F.count("*").alias("consumers"),
        F.count_if("returned").alias("returned"),
        F.sum("first_revenue").alias("first_revenue"),
        F.sum("next_revenue").alias("next_revenue"),
        F.max("last_day").alias("last_day"),
    )
    latest = F.max("last_day").over(Window.partitionBy(F.lit(1)))
    mean = lambda total: (F.sum(total).cast("double") / F.sum("consumers")).alias(total.replace("first_", "first_day_").replace("next_", "next_year_"))
    return (
        by_day.withColumn("latest", latest)
        .filter(F.date_add("first_day", days) <= F.col("latest"))
        .groupBy(F.year("first_day").alias("first_year"), "discounted")
        .agg(
            F.sum("consumers").alias("consumers"),
            F.sum("returned").alias("returned"),
            (F.sum("returned") / F.sum("consumers")).alias("return_rate"),
            mean("first_revenue"),
            mean("next_revenue"),
        )
    )


# Reference SQL (DuckDB): plain grouping sets, and one look at each consumer's lines.
SALES_CUBE_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT coalesce(y, 'all') AS year, coalesce(customer_rank, 'all') AS customer_rank,
       coalesce(s, 'all') AS Season, coalesce(c, 'all') AS ProductCategory,
       count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       count(DISTINCT CustomerID) AS buyers, count(DISTINCT TransactionID) AS baskets,
       count(DISTINCT CustomerID) FILTER (churned = 'churned') AS churned_buyers
FROM (SELECT *, CAST(year(TransactionDate) AS VARCHAR) AS y, coalesce(Season, 'missing') AS s,
             coalesce(ProductCategory, 'missing') AS c
      FROM consumer_lines_with_products) AS l
JOIN revenue_tiers USING (CustomerID) JOIN churn_labels USING (CustomerID)
GROUP BY CUBE (y, customer_rank, s, c)
""",
)
DISCOUNT_LOYALTY_SQL = with_views(
    FEATURE_VIEWS,
    """
WITH dated AS (
  SELECT *, CAST(TransactionDate AS DATE) AS day,
         min(CAST(TransactionDate AS DATE)) OVER (PARTITION BY CustomerID) AS first_day
  FROM consumer_lines
), judged AS (
  SELECT CustomerID, first_day, bool_or(day = first_day AND Discount > 0) AS discounted,
         bool_or(day > first_day AND day <= first_day + 365) AS returned,
         sum(ProductPrice) FILTER (day = first_day) AS first_revenue,
         coalesce(sum(ProductPrice) FILTER (day > first_day AND day <= first_day + 365), 0) AS next_revenue
  FROM dated GROUP BY ALL
)
SELECT CAST(year(first_day) AS INTEGER) AS first_year, discounted, count(*) AS consumers,
       count(*) FILTER (returned) AS returned, count(*) FILTER (returned) / count(*) AS return_rate,
       avg(first_revenue) AS first_day_revenue, avg(next_revenue) AS next_year_revenue
FROM judged WHERE first_day + 365 <= (SELECT max(day) FROM dated)
GROUP BY ALL
""",
)
