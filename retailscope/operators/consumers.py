"""Purchases, per-basket partial aggregates, yearly means and the consumer split.

Every customer feature is decomposable, so the purchase lines are reduced once
to ``basket_partials``: one row per (CustomerID, TransactionDate,
TransactionID) with line count and sums. All later steps work on that table or
on per-customer rows, never on the lines again. The consumer / business split
is therefore a join of per-customer tables, not a semi-join of the line table:
a house account holding a large share of all lines is collapsed by the
map-side partial aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT, Params
from retailscope.functions.expressions import money_sum
from retailscope.operators.cleaning import CLEAN_VIEWS
from retailscope.operators.sqltext import View, with_views


def purchases_only(clean: DataFrame) -> DataFrame:
    """Clean lines that are purchases (positive quantity, dated); the return flag is not used."""
    return clean.filter((F.col("Quantity") > 0) & F.col("TransactionDate").isNotNull())


def basket_partials(purchases: DataFrame) -> DataFrame:
    """One row per customer, purchase time and basket, with line count and sums.

    Columns: CustomerID, TransactionDate, TransactionID, lines, price, quantity,
    discount, discounted_lines. Sums over these rows equal sums over the lines;
    price and discount are exact decimals.
    """
    return purchases.groupBy("CustomerID", "TransactionDate", "TransactionID").agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum("ProductPrice").alias("price"),
        F.sum("Quantity").alias("quantity"),
        money_sum("Discount").alias("discount"),
        F.count_if(F.col("Discount") != 0).alias("discounted_lines"),
    )


def merge_basket_partials(partials: DataFrame) -> DataFrame:
    """Re-aggregate stacked partial tables (e.g. an old table and a new increment)."""
    return partials.groupBy("CustomerID", "TransactionDate", "TransactionID").agg(
        F.sum("lines").alias("lines"),
        F.sum("price").alias("price"),
        F.sum("quantity").alias("quantity"),
        F.sum("discount").alias("discount"),
        F.sum("discounted_lines").alias("discounted_lines"),
    )


def yearly_totals(partials: DataFrame) -> DataFrame:
    """Purchase amount (exact decimal) and units per customer and calendar year with a purchase."""
    return partials.groupBy("CustomerID", F.year("TransactionDate").alias("year")).agg(
        F.sum("price").alias("yearly_price"),
        F.sum("quantity").alias("yearly_quantity"),
    )


def yearly_means(yearly: DataFrame) -> DataFrame:
    """Mean yearly amount and units over the years in which the customer bought."""
    return yearly.groupBy("CustomerID").agg(
        F.avg("yearly_price").cast("double").alias("ProductPrice_yearly_mean"),
        F.avg(F.col("yearly_quantity").cast("double")).alias("Quantity_yearly_mean"),
    )


def is_consumer(params: Params = DEFAULT):
    """A customer is a business buyer only when both yearly means reach their limits."""
    return (F.col("ProductPrice_yearly_mean") < params.consumer_max_yearly_spend) | (
        F.col("Quantity_yearly_mean") < params.consumer_max_yearly_quantity
    )


def consumer_ids(means: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return means.filter(is_consumer(params)).select("CustomerID")


def business_buyers(means: DataFrame, params: Params = DEFAULT) -> DataFrame:
    return means.filter(~is_consumer(params))


def consumer_transactions(purchases: DataFrame, business: DataFrame) -> DataFrame:
    """Purchase lines of consumers only: all lines but those of the business buyers.

    Business buyers are few, so Spark normally broadcasts them by their measured
    size and the lines stay where they are.
    """
    return purchases.join(business.select("CustomerID"), "CustomerID", "left_anti").select(
        purchases.columns
    )


# Reference SQL (DuckDB).
PURCHASES_VIEW: View = (
    "purchases",
    "SELECT * FROM clean_lines WHERE Quantity > 0 AND TransactionDate IS NOT NULL",
)
YEARLY_TOTALS_VIEW: View = (
    "yearly_totals",
    """
SELECT CustomerID, CAST(year(TransactionDate) AS INTEGER) AS year,
       sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS yearly_price,
       CAST(sum(Quantity) AS BIGINT) AS yearly_quantity
FROM purchases GROUP BY 1, 2
""",
)
YEARLY_MEANS_VIEW: View = (
    "yearly_means",
    """
SELECT CustomerID, avg(yearly_price) AS ProductPrice_yearly_mean,
       avg(CAST(yearly_quantity AS DOUBLE)) AS Quantity_yearly_mean
FROM yearly_totals GROUP BY 1
""",
)
CONSUMER_IDS_VIEW: View = (
    "consumer_ids",
    """
SELECT CustomerID FROM yearly_means
WHERE ProductPrice_yearly_mean < 6000 OR Quantity_yearly_mean < 200
""",
)
CONSUMER_LINES_VIEW: View = (
    "consumer_lines",
    "SELECT * FROM purchases WHERE CustomerID IN (SELECT CustomerID FROM consumer_ids)",
)

CONSUMER_VIEWS = CLEAN_VIEWS + [
    PURCHASES_VIEW,
    YEARLY_TOTALS_VIEW,
    YEARLY_MEANS_VIEW,
    CONSUMER_IDS_VIEW,
    CONSUMER_LINES_VIEW,
]

PURCHASES_ONLY_SQL = with_views(CONSUMER_VIEWS, "SELECT * FROM purchases")
YEARLY_TOTALS_SQL = with_views(
    CONSUMER_VIEWS,
    """
SELECT CustomerID, year, CAST(yearly_price AS DOUBLE) AS yearly_price, yearly_quantity
FROM yearly_totals
""",
)
YEARLY_MEANS_SQL = with_views(CONSUMER_VIEWS, "SELECT * FROM yearly_means")
CONSUMER_IDS_SQL = with_views(CONSUMER_VIEWS, "SELECT * FROM consumer_ids")
BUSINESS_BUYERS_SQL = with_views(
    CONSUMER_VIEWS,
    """
SELECT * FROM yearly_means
WHERE ProductPrice_yearly_mean >= 6000 AND Quantity_yearly_mean >= 200
""",
)
CONSUMER_TRANSACTIONS_SQL = with_views(CONSUMER_VIEWS, "SELECT * FROM consumer_lines")
