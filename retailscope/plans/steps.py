"""Single steps of the cleaning, feature and segmentation jobs, each runnable on its own.

Each function takes (spark, tables_dir), applies one step (with the steps it
depends on) to the whole raw tables and returns its result, so that a step
can be inspected or checked in isolation. ``*_SQL`` constants state the
same results in SQL over the raw tables.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.expressions import brand_flag, gender_flag
from retailscope.functions.expressions import product_category as category_of
from retailscope.operators import cleaning, consumers, rhythm, segmentation
from retailscope.operators.sqltext import with_views
from retailscope.plans import catalog
from retailscope.plans.features import FEATURE_VIEWS, ordered_features
from retailscope.plans.run import write_clean_tables, write_customer_segments
from retailscope.plans.segments import SEGMENT_OUTPUT, SegmentModel
from retailscope.sources import schemas, storage, tables

# Sources and sinks -------------------------------------------------------------------


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines with their declared types."""
    return tables.read_lines(spark, tables.table_path(tables_dir, tables.LINES_TABLE))


def read_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw product catalogue."""
    return tables.read_products(spark, tables.table_path(tables_dir, tables.PRODUCTS_TABLE))


def read_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer file bound by position."""
    return tables.read_customers(spark, tables.table_path(tables_dir, tables.CUSTOMERS_TABLE))


def write_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned tables into a fresh folder; returns the rows written per table."""
    out = storage.work_dir(spark, "cleaned")
    write_clean_tables(spark, tables_dir, out)
    names = ["lines", "anonymous", "rejected", "products", "customers"]
    counts = [(n, spark.read.parquet(storage.join(out, n)).count()) for n in names]
    return spark.createDataFrame(counts, "table string, rows bigint")


def read_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean lines written by the cleaning step, read back."""
    out = storage.work_dir(spark, "cleaned")
    write_clean_tables(spark, tables_dir, out)
    return tables.read_staged(spark, storage.join(out, "lines"), schemas.RAW_LINES)


def write_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the feature table as CSV in revenue order; returns it read back from the file."""
    features = catalog.model(spark, tables_dir).features
    out = storage.work_dir(spark, "features-csv")
    tables.write_csv(ordered_features(features), out)
    return tables.read_staged_csv(spark, out, features.schema)


def write_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the segment table (CustomerID first); returns it read back."""
    features_dir = storage.work_dir(spark, "features")
    tables.write_parquet(catalog.model(spark, tables_dir).features, features_dir)
    out = storage.work_dir(spark, "segments")
    write_customer_segments(spark, features_dir, out)
    return tables.read_staged(spark, out).select(SEGMENT_OUTPUT)


# Line rules, one at a time -------------------------------------------------------------


def fill_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with a missing (or NaN) discount set to 0."""
    return cleaning.fill_discount(cleaning.normalize_lines(read_transactions(spark, tables_dir)))


def drop_negative_discount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.drop_negative_discount(fill_discount(spark, tables_dir))


def repair_returned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.repaired_lines(read_transactions(spark, tables_dir))


def anonymous_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.anonymous_sales(read_transactions(spark, tables_dir))


def registered_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired lines that have a customer, before the price rule."""
    return cleaning.repaired_lines(read_transactions(spark, tables_dir)).filter(
        F.col("CustomerID").isNotNull()
    )


def drop_negative_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered lines with a usable price, before the product remap."""
    return registered_transactions(spark, tables_dir).filter(
        cleaning.usable_price()
    )


def remap_unknown_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_transactions(read_transactions(spark, tables_dir))


def transaction_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines with the calendar year of their date."""
    purchases = consumers.purchases_only(remap_unknown_product(spark, tables_dir))
    return purchases.select(
        "CustomerID", "TransactionDate", F.year("TransactionDate").alias("year")
    )


# Product and customer attributes -----------------------------------------------------------


def fill_product_unknowns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalogue with every missing text attribute set to 'Unknown'."""
    return read_products(spark, tables_dir).fillna("Unknown")


def brand_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_products(spark, tables_dir)
    return p.select(
        "ProductID",
        brand_flag("Brand", "Premium").alias("Brand_premium"),
        brand_flag("Brand", "Inter").alias("Brand_internal"),
    )


def product_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_products(spark, tables_dir)
    return p.select("ProductID", category_of("ProductName").alias("ProductCategory"))


def rename_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer file's columns renamed by position, values unchanged."""
    return read_customers(spark, tables_dir).toDF("CustomerID", *schemas.CUSTOMER_ATTRIBUTES)


def gender_flag_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = rename_customers(spark, tables_dir)
    return c.select("CustomerID", gender_flag("gender").alias("is_male"))


# Customer-level joins and orderings ------------------------------------------------------------


def join_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumer with distance, age and is_male (null when not in the customer file)."""
    m = catalog.model(spark, tables_dir)
    demo = m.clean_customers.select("CustomerID", "distance", "age", "is_male")
    return m.consumer_ids.join(demo, "CustomerID", "left")


def join_favourites(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every consumer with its favourite profile (null when none of its products is known)."""
    m = catalog.model(spark, tables_dir, stage=False)
    return m.consumer_ids.join(m.favourites, "CustomerID", "left")


def sort_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers with their position in descending revenue order (ties by CustomerID)."""
    return catalog.model(spark, tables_dir).tiered.select(
        "CustomerID", "total_price", "revenue_position"
    )


def churn_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rhythm rule alone, before the grace rule for recent single-day buyers."""
    m = catalog.model(spark, tables_dir)
    no_grace = dataclasses.replace(m.params, grace_days=0)
    rows = m.recency.drop("churned")
    return rhythm.with_churn(rows, no_grace).select("CustomerID", "churned")


def cluster_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key, the ten numeric, the tier and the five categorical segment columns."""
    return segmentation.segment_inputs(catalog.model(spark, tables_dir).features)


def kmeans_per_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each consumer's tier and cluster letter."""
    s = SegmentModel(catalog.model(spark, tables_dir).features)
    return s.segments.select("CustomerID", "customer_rank", "cluster")


# Reference SQL (DuckDB) -----------------------------------------------------------------------

READ_TRANSACTIONS_SQL = "SELECT * FROM shop_lines"
READ_PRODUCTS_SQL = "SELECT * FROM shop_products"
READ_CUSTOMERS_SQL = "SELECT * FROM shop_customers"

FILL_DISCOUNT_SQL = """
SELECT TransactionID, TransactionDate, CustomerID, ProductID, Quantity,
       ProductPrice,
       COALESCE(CASE WHEN isnan(Discount) THEN NULL ELSE Discount END, 0.0) AS Discount,
       Returned, LoadedAt
FROM shop_lines
"""
DROP_NEGATIVE_DISCOUNT_SQL = f"SELECT * FROM ({FILL_DISCOUNT_SQL}) AS f WHERE Discount >= 0"
REPAIR_RETURNED_SQL = with_views(FEATURE_VIEWS, "SELECT * FROM repaired_lines")
REGISTERED_TRANSACTIONS_SQL = with_views(
    FEATURE_VIEWS, "SELECT * FROM repaired_lines WHERE CustomerID IS NOT NULL"
)
DROP_NEGATIVE_PRICE_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT * FROM repaired_lines
WHERE CustomerID IS NOT NULL AND ProductPrice IS NOT NULL AND NOT isnan(ProductPrice) AND ProductPrice >= 0
""",
)
TRANSACTION_YEAR_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT CustomerID, TransactionDate, CAST(year(TransactionDate) AS INTEGER) AS year
FROM purchases
""",
)
FILL_PRODUCT_UNKNOWNS_SQL = """
SELECT ProductID, COALESCE(ProductName, 'Unknown') AS ProductName,
       COALESCE(Brand, 'Unknown') AS Brand, COALESCE(Collection, 'Unknown') AS Collection
FROM shop_products
"""
BRAND_FLAGS_SQL = with_views(
    FEATURE_VIEWS, "SELECT ProductID, Brand_premium, Brand_internal FROM clean_products"
)
PRODUCT_CATEGORY_SQL = with_views(
    FEATURE_VIEWS, "SELECT ProductID, ProductCategory FROM clean_products"
)
RENAME_CUSTOMERS_SQL = """
SELECT CustomerID, COL1 AS municipality, COL2 AS distance, CR_DATE AS creation_date,
       COL4 AS age, COL5 AS gender
FROM shop_customers
"""
GENDER_FLAG_SQL = with_views(FEATURE_VIEWS, "SELECT CustomerID, is_male FROM clean_customers")
JOIN_DEMOGRAPHICS_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT i.CustomerID, c.distance, c.age, c.is_male
FROM consumer_ids i LEFT JOIN clean_customers c USING (CustomerID)
""",
)
JOIN_FAVOURITES_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT i.CustomerID, f.most_purchased_season, f.most_purchased_product_type,
       f.most_Brand_premium, f.most_Brand_internal, f.most_purchased_colection, f.count_idxmax
FROM consumer_ids i LEFT JOIN favourite_profile f USING (CustomerID)
""",
)
SORT_BY_REVENUE_SQL = with_views(
    FEATURE_VIEWS, "SELECT CustomerID, total_price, revenue_position FROM revenue_tiers"
)
CHURN_LABEL_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT CustomerID,
       CASE WHEN 1.5 * avg_exact < since_last THEN 'churned' ELSE 'not_churned' END AS churned
FROM consumer_rhythm
""",
)
CLUSTER_INPUTS_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT CustomerID, total_price, price_per_transaction, unique_transactions, number_discounts,
       avg_days_between, ProductPrice_yearly_mean, Quantity_yearly_mean, distance, age, is_male,
       customer_rank, churned, most_purchased_season, most_purchased_product_type,
       most_Brand_premium, most_Brand_internal
FROM customer_features
""",
)
WRITE_CLEANED_SQL = with_views(
    FEATURE_VIEWS,
    """
SELECT 'lines' AS "table", count(*) AS rows FROM clean_lines
UNION ALL SELECT 'anonymous', count(*) FROM repaired_lines WHERE CustomerID IS NULL
UNION ALL SELECT 'rejected', count(*) FROM shop_lines
  WHERE COALESCE(CASE WHEN isnan(Discount) THEN NULL ELSE Discount END, 0.0) < 0
     OR (CustomerID IS NOT NULL AND (ProductPrice IS NULL OR isnan(ProductPrice)
         OR ProductPrice < 0))
UNION ALL SELECT 'products', count(*) FROM shop_products
UNION ALL SELECT 'customers', count(*) FROM shop_customers
""",
)
