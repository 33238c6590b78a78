"""Reports over the cleaned lines and the customer features: KPIs, cohorts, returns,
category sales, top products, tier shares and data-quality checks.

Line-level reports aggregate the lines first (map-side combine) and join
dimensions only to the reduced rows; top-k per tier uses a ranking window
whose limit Spark applies before the shuffle, so each tier's task sees at
most k rows per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.config import DEFAULT, Params
from retailscope.functions.expressions import (
    SECONDS_PER_DAY,
    epoch_seconds,
    exact_sum,
    floor_div,
    money,
    month_index,
    month_start,
    nan_to_null,
    seconds_to_days,
    town_name,
)
from retailscope.operators import ranking
from retailscope.operators.joins import CATALOGUE_BROADCAST_ROWS, join_dimension


def churn_rate_by_tier(features: DataFrame) -> DataFrame:
    """Per tier: consumers, churned, churn rate, revenue and yearly revenue at risk."""
    is_churned = F.col("churned") == "churned"
    return features.groupBy("customer_rank").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(is_churned).alias("churned"),
        (F.count_if(is_churned) / F.count(F.lit(1))).alias("churn_rate"),
        exact_sum("total_price").alias("revenue"),
        F.coalesce(
            exact_sum(F.when(is_churned, F.col("ProductPrice_yearly_mean"))), F.lit(0.0)
        ).alias("yearly_revenue_at_risk"),
    )


def churn_by_profile(features: DataFrame) -> DataFrame:
    """Churn rate by favourite season and product type (null is its own group)."""
    is_churned = F.col("churned") == "churned"
    return features.groupBy("most_purchased_season", "most_purchased_product_type").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(is_churned).alias("churned"),
        (F.count_if(is_churned) / F.count(F.lit(1))).alias("churn_rate"),
        F.avg("total_price").alias("mean_total_price"),
    )


def monthly_sales_kpis(clean: DataFrame, anonymous: DataFrame) -> DataFrame:
    """Monthly purchases, returns, revenue, buyers, baskets and anonymous purchases.

    Clean and anonymous lines are stacked with a source flag and aggregated
    in one pass; distinct buyers and baskets only count purchase lines.
    """
    registered = clean.select(
        month_start("TransactionDate").alias("month"),
        "CustomerID",
        "TransactionID",
        "Quantity",
        "ProductPrice",
        F.lit(False).alias("anon"),
    )
    anon = anonymous.select(
        month_start("TransactionDate").alias("month"),
        F.lit(None).cast("long").alias("CustomerID"),
        "TransactionID",
        "Quantity",
        "ProductPrice",
        F.lit(True).alias("anon"),
    )
    both = registered.unionByName(anon).filter(F.col("month").isNotNull())
    purchase = ~F.col("anon") & (F.col("Quantity") > 0)
    return both.groupBy("month").agg(
        F.count_if(purchase).alias("purchase_lines"),
        F.count_if(~F.col("anon") & (F.col("Quantity") < 0)).alias("return_lines"),
        F.coalesce(exact_sum(F.when(purchase, F.col("ProductPrice"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(purchase, F.col("CustomerID"))).alias("buyers"),
        F.count_distinct(F.when(purchase, F.col("TransactionID"))).alias("baskets"),
        F.count_if(F.col("anon") & (F.col("Quantity") > 0)).alias("anonymous_lines"),
    )


def approx_distinct_buyers_by_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog++, relative error ``rsd``)."""
    purchases = clean.filter((F.col("Quantity") > 0) & F.col("TransactionDate").isNotNull())
    return purchases.groupBy(month_start("TransactionDate").alias("month")).agg(
        F.approx_count_distinct("CustomerID", rsd).alias("buyers")
    )


def cohort_retention(partials: DataFrame, consumer_ids: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort that buys in each later month.

    Works on distinct (customer, month) pairs, reduced from the basket partials
    before the consumer filter, so the join sees one row per active month.
    """
    active = partials.select(
        "CustomerID", month_start("TransactionDate").alias("month")
    ).distinct()
    active = active.join(consumer_ids, "CustomerID", "left_semi")
    cohorts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort_month"))
    sized = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "CustomerID").select(
        "cohort_month",
        (month_index("month") - month_index("cohort_month")).cast("int").alias("month_offset"),
    )
    counted = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active")
    )
    return counted.join(F.broadcast(sized), "cohort_month").select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active",
        (F.col("active") / F.col("cohort_size")).alias("retention"),
    )


def late_lines(raw: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Per load day: lines, undated lines, lines loaded long after the sale, largest delay."""
    delay = epoch_seconds("LoadedAt") - epoch_seconds("TransactionDate")
    return raw.groupBy(F.to_date("LoadedAt").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("TransactionDate").isNull()).alias("undated"),
        F.count_if(delay > F.lit(params.late_after_days * SECONDS_PER_DAY)).alias("late"),
        seconds_to_days(F.max(delay)).alias("max_delay_days"),
    )


def returns_by_product(clean: DataFrame) -> DataFrame:
    """Units sold and returned per product, flagged lines and the return rate."""
    q = F.col("Quantity")
    agg = clean.groupBy("ProductID").agg(
        F.coalesce(F.sum(F.when(q > 0, q)), F.lit(0)).cast("long").alias("sold_units"),
        F.coalesce(F.sum(F.when(q < 0, -q)), F.lit(0)).cast("long").alias("returned_units"),
        F.count_if(F.col("Returned") == 1).alias("flagged_lines"),
    )
    return agg.withColumn(
        "return_rate",
        F.when(F.col("sold_units") != 0, F.col("returned_units") / F.col("sold_units")),
    )


def category_sales_by_year(
    purchases: DataFrame, seasons: DataFrame, max_broadcast_rows: int = CATALOGUE_BROADCAST_ROWS
) -> DataFrame:
    """Yearly units, revenue and distinct buyers per season and product category.

    Lines are reduced to (year, product, customer) before meeting the catalogue.
    """
    reduced = purchases.groupBy(
        F.year("TransactionDate").alias("year"), "ProductID", "CustomerID"
    ).agg(F.sum("Quantity").alias("units"), F.sum(money("ProductPrice")).alias("revenue"))
    attrs = seasons.select("ProductID", "Season", "ProductCategory")
    joined = join_dimension(reduced, attrs, "ProductID", "left", max_broadcast_rows)
    return joined.groupBy("year", "Season", "ProductCategory").agg(
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count_distinct("CustomerID").alias("buyers"),
    )


def top_products_by_tier(
    consumer_quantities: DataFrame, tiers: DataFrame, top: int = 10
) -> DataFrame:
    """The ``top`` products by units for each tier's consumers, with distinct buyers.

    ``consumer_quantities`` has one row per (CustomerID, ProductID) with its
    units, so distinct buyers of a product are its row count.
    """
    with_tier = consumer_quantities.join(tiers.select("CustomerID", "customer_rank"), "CustomerID")
    per_product = with_tier.groupBy("customer_rank", "ProductID").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("buyers"),
    )
    order = Window.partitionBy("customer_rank").orderBy(
        F.col("units").desc(), F.col("ProductID").asc()
    )
    return (
        per_product.withColumn("position", F.row_number().over(order).cast("int"))
        .filter(F.col("position") <= top)
        .select("customer_rank", "position", "ProductID", "units", "buyers")
    )


def tier_revenue_share(tiered_spend: DataFrame) -> DataFrame:
    """Per tier: consumers, revenue and its share of all consumer revenue, lines, lowest revenue."""
    per_tier = tiered_spend.groupBy("customer_rank").agg(
        F.count(F.lit(1)).alias("consumers"),
        exact_sum("total_price").alias("revenue"),
        F.sum("number_transactions").cast("long").alias("lines"),
        F.min("total_price").alias("min_total_price"),
    )
    total = per_tier.agg(exact_sum("revenue").alias("_total"))
    return per_tier.crossJoin(F.broadcast(total)).select(
        "customer_rank",
        "consumers",
        "revenue",
        F.when(F.col("_total") != 0, F.col("revenue") / F.col("_total")).alias("revenue_share"),
        "lines",
        "min_total_price",
    )


def customers_without_profile(consumer_spend: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Consumers who buy but have no row in the customer file."""
    return consumer_spend.join(
        clean_customers.select("CustomerID"), "CustomerID", "left_anti"
    ).select("CustomerID", "number_transactions", "total_price")


def unknown_product_lines(clean: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Clean lines per product id that the catalogue lacks (0, the remapped -1, included)."""
    per_product = clean.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").cast("long").alias("quantity"),
        exact_sum("ProductPrice").alias("revenue"),
    )
    return per_product.join(raw_products.select("ProductID"), "ProductID", "left_anti")


def customer_lifetime_value(consumers: DataFrame) -> DataFrame:
    """What each consumer is expected to spend before leaving.

    ``consumers`` carries customer_rank, churned, since_first_s, since_last_s and
    ProductPrice_yearly_mean. A churned consumer has no time left; any other has
    the active time per departure of its tier (null if nobody has left it yet).
    """
    left = F.col("churned") == "churned"
    active_s = F.col("since_first_s") - F.when(left, F.col("since_last_s")).otherwise(0)
    # One row per tier.
    tiers = consumers.groupBy("customer_rank").agg(
        (F.sum(active_s) / F.lit(SECONDS_PER_DAY * 365.0)).alias("active_years"),
        F.count_if(left).alias("departures"),
    )
    remaining = F.when(left, F.lit(0.0)).otherwise(F.try_divide("active_years", "departures"))
    return (
        consumers.join(F.broadcast(tiers), "customer_rank")
        .withColumn("remaining_years", remaining)
        .select(
            "CustomerID",
            "customer_rank",
            "churned",
            "ProductPrice_yearly_mean",
            "remaining_years",
            (F.col("ProductPrice_yearly_mean") * F.col("remaining_years")).alias("lifetime_value"),
        )
    )


def yearly_tier_moves(baskets: DataFrame, as_of: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Consumers and revenue by the revenue tier held in one year and in the year before.

    Years are spans of 365 days counted back from the one-row ``as_of``; tiers are
    ranked anew among the consumers of each year.
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("TransactionDate"), F.col("as_of_date"))
    year = floor_div(micros, F.lit(365 * SECONDS_PER_DAY * 1_000_000)).cast("int")
    spent = (
        baskets.crossJoin(F.broadcast(as_of.select("as_of_date")))
        .groupBy("CustomerID", year.alias("year"))
        .agg(F.sum("price").alias("spent"))
    )
    # One ranking over all years: later blocks of positions belong to earlier values of ``year``.
    ranked = ranking.exact_positions(spent.withColumn("place", F.struct("year", "spent")), "place").drop("consumers")
    # One row per year.
    sizes = ranked.groupBy(F.col("year").alias("_year")).agg(
        F.count(F.lit(1)).alias("consumers"), (F.min("revenue_position") - 1).alias("_before")
    )
    tiers = (
        ranked.join(F.broadcast(sizes), F.col("year") == F.col("_year"))
        .withColumn("position", F.col("revenue_position") - F.col("_before"))
        .withColumns(ranking.cutoff_columns(params=params))
        .select("CustomerID", "year", "spent", ranking.tier_of("position", "n10", "n30", params).alias("tier"))
    )
    # Each year counts once as the present one and once as the year before.
    roles = F.array(
        F.struct(F.col("year").alias("years_ago"), F.lit(True).alias("now")),
        F.struct((F.col("year") - 1).alias("years_ago"), F.lit(False).alias("now")),
    )
    pick = lambda value, now: F.max(F.when(F.col("now") == now, F.col(value)))
    moves = (
        tiers.select("CustomerID", "spent", "tier", F.inline(roles))
        .groupBy("CustomerID", "years_ago")
        .agg(
            F.coalesce(pick("tier", False), F.lit("none")).alias("tier_before"),
            F.coalesce(pick("tier", True), F.lit("none")).alias("tier_now"),
            pick("spent", False).alias("before"),
            pick("spent", True).alias("now"),
        )
    )
    earliest = sizes.agg(F.max("_year").alias("earliest"))
    total = lambda c: F.coalesce(F.sum(c).cast("double"), F.lit(0.0))
    return (
        moves.crossJoin(F.broadcast(earliest))
        .where("years_ago >= 0 and years_ago < earliest")
        .groupBy("years_ago", "tier_before", "tier_now")
        .agg(
            F.count(F.lit(1)).alias("consumers"),
            total("before").alias("revenue_before"),
            total("now").alias("revenue_now"),
        )
    )


def municipality_market_report(consumers: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Registered customers, consumers, revenue, churn and shop distance per town.

    Town names are compared without case and outer spaces. Customers without a
    town and consumers missing from the customer file share the row of null.
    """
    near = nan_to_null("distance")
    registered = clean_customers.select(
        "CustomerID", town_name("municipality").alias("municipality"), F.when(near >= 0, near).alias("distance")
    )
    rows = registered.withColumn("registered", F.lit(1)).join(
        consumers.select("CustomerID", "total_price", "churned"), "CustomerID", "full"
    )
    return rows.groupBy("municipality").agg(
        F.count("registered").alias("registered"),
        F.count("churned").alias("consumers"),
        F.coalesce(exact_sum("total_price"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("churned") == "churned").alias("churned"),
        F.try_divide(F.count_if(F.col("churned") == "churned"), F.count("churned")).alias("churn_rate"),
        F.avg("distance").alias("mean_distance"),
    )


# Reference SQL (DuckDB) bodies; the views they read are defined with the
# feature job and composed in ``retailscope.plans.catalog``.
CHURN_RATE_BY_TIER_BODY = """
SELECT customer_rank, count(*) AS consumers,
       count(*) FILTER (WHERE churned = 'churned') AS churned,
       count(*) FILTER (WHERE churned = 'churned') / count(*) AS churn_rate,
       CAST(sum(CAST(total_price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       COALESCE(CAST(sum(CAST(ProductPrice_yearly_mean AS DECIMAL(38, 10)))
                     FILTER (WHERE churned = 'churned') AS DOUBLE), 0.0)
         AS yearly_revenue_at_risk
FROM customer_features GROUP BY customer_rank
"""

CHURN_BY_PROFILE_BODY = """
SELECT most_purchased_season, most_purchased_product_type, count(*) AS consumers,
       count(*) FILTER (WHERE churned = 'churned') AS churned,
       count(*) FILTER (WHERE churned = 'churned') / count(*) AS churn_rate,
       avg(total_price) AS mean_total_price
FROM customer_features GROUP BY ALL
"""

MONTHLY_SALES_KPIS_BODY = """
WITH lines AS (
  SELECT CAST(date_trunc('month', TransactionDate) AS DATE) AS month, CustomerID,
         TransactionID, Quantity, ProductPrice, false AS anon FROM clean_lines
  UNION ALL
  SELECT CAST(date_trunc('month', TransactionDate) AS DATE), NULL, TransactionID, Quantity,
         NULL, true FROM repaired_lines WHERE CustomerID IS NULL)
SELECT month,
       count(*) FILTER (WHERE NOT anon AND Quantity > 0) AS purchase_lines,
       count(*) FILTER (WHERE NOT anon AND Quantity < 0) AS return_lines,
       COALESCE(CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10)))
                     FILTER (WHERE NOT anon AND Quantity > 0) AS DOUBLE), 0.0) AS revenue,
       count(DISTINCT CustomerID) FILTER (WHERE NOT anon AND Quantity > 0) AS buyers,
       count(DISTINCT TransactionID) FILTER (WHERE NOT anon AND Quantity > 0) AS baskets,
       count(*) FILTER (WHERE anon AND Quantity > 0) AS anonymous_lines
FROM lines WHERE month IS NOT NULL GROUP BY month
"""

COHORT_RETENTION_BODY = """
WITH active AS (
  SELECT DISTINCT CustomerID, CAST(date_trunc('month', TransactionDate) AS DATE) AS month
  FROM consumer_lines),
cohorts AS (SELECT CustomerID, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS month_offset,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM active a JOIN cohorts c USING (CustomerID) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""

LATE_LINES_BODY = """
SELECT CAST(LoadedAt AS DATE) AS load_date, count(*) AS lines,
       count(*) FILTER (WHERE TransactionDate IS NULL) AS undated,
       count(*) FILTER (WHERE epoch_us(LoadedAt) // 1000000 - epoch_us(TransactionDate) // 1000000
                              > 7 * 86400) AS late,
       max(epoch_us(LoadedAt) // 1000000 - epoch_us(TransactionDate) // 1000000) / 86400.0
         AS max_delay_days
FROM shop_lines GROUP BY 1
"""

RETURNS_BY_PRODUCT_BODY = """
SELECT ProductID,
       CAST(COALESCE(sum(Quantity) FILTER (WHERE Quantity > 0), 0) AS BIGINT) AS sold_units,
       CAST(COALESCE(sum(-Quantity) FILTER (WHERE Quantity < 0), 0) AS BIGINT) AS returned_units,
       count(*) FILTER (WHERE Returned = 1) AS flagged_lines,
       CASE WHEN COALESCE(sum(Quantity) FILTER (WHERE Quantity > 0), 0) <> 0
            THEN COALESCE(sum(-Quantity) FILTER (WHERE Quantity < 0), 0)
                 / sum(Quantity) FILTER (WHERE Quantity > 0) END AS return_rate
FROM clean_lines GROUP BY ProductID
"""

CATEGORY_SALES_BY_YEAR_BODY = """
SELECT CAST(year(p.TransactionDate) AS INTEGER) AS year, s.Season, s.ProductCategory,
       CAST(sum(p.Quantity) AS BIGINT) AS units,
       CAST(sum(CAST(p.ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
       count(DISTINCT p.CustomerID) AS buyers
FROM purchases p LEFT JOIN product_seasons s USING (ProductID)
GROUP BY ALL
"""

TOP_PRODUCTS_BY_TIER_BODY = """
SELECT customer_rank, CAST(position AS INTEGER) AS position, ProductID, units, buyers
FROM (
  SELECT customer_rank, ProductID, units, buyers,
         row_number() OVER (PARTITION BY customer_rank ORDER BY units DESC, ProductID) AS position
  FROM (SELECT t.customer_rank, l.ProductID, CAST(sum(l.Quantity) AS BIGINT) AS units,
               count(DISTINCT l.CustomerID) AS buyers
        FROM consumer_lines l JOIN revenue_tiers t USING (CustomerID)
        GROUP BY ALL) AS per_product) AS ranked
WHERE position <= 10
"""

TIER_REVENUE_SHARE_BODY = """
WITH per_tier AS (
  SELECT t.customer_rank, count(*) AS consumers,
         CAST(sum(CAST(s.total_price AS DECIMAL(38, 10))) AS DOUBLE) AS revenue,
         CAST(sum(s.number_transactions) AS BIGINT) AS lines,
         min(s.total_price) AS min_total_price
  FROM consumer_stats s JOIN revenue_tiers t USING (CustomerID) GROUP BY 1)
SELECT customer_rank, consumers, revenue,
       CASE WHEN sum(revenue) OVER () <> 0 THEN revenue / sum(revenue) OVER () END
         AS revenue_share,
       lines, min_total_price
FROM per_tier
"""

CUSTOMERS_WITHOUT_PROFILE_BODY = """
SELECT CustomerID, number_transactions, total_price FROM consumer_stats
WHERE CustomerID NOT IN (SELECT CustomerID FROM shop_customers)
"""

UNKNOWN_PRODUCT_LINES_BODY = """
SELECT ProductID, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM clean_lines
WHERE ProductID NOT IN (SELECT ProductID FROM shop_products WHERE ProductID IS NOT NULL)
GROUP BY ProductID
"""
