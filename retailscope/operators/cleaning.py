"""Cleaning of the raw sales lines, product catalogue and customer file.

The rules are row-wise, so every function here is a narrow projection/filter
that Spark pipelines with the scan in one code-generated stage: no shuffle.
The order of the line rules matters: anonymous lines are split off before the
price rule and the product remap, so they keep their raw price and product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailscope.functions.expressions import (
    brand_flag,
    gender_flag,
    nan_to_null,
    product_category,
)
from retailscope.operators.sqltext import View, with_views
from retailscope.sources import schemas

LINE_COLUMNS = schemas.LINE_COLUMNS


def normalize_lines(raw: DataFrame) -> DataFrame:
    """A NaN discount becomes null, so it follows the rules of a missing value."""
    return raw.withColumn("Discount", nan_to_null("Discount"))


def usable_price() -> Column:
    """Whether the price is neither missing, NaN nor negative."""
    return F.coalesce(nan_to_null("ProductPrice") >= 0, F.lit(False))


def fill_discount(lines: DataFrame) -> DataFrame:
    """A missing discount means no discount."""
    return lines.withColumn("Discount", F.coalesce(F.col("Discount"), F.lit(0.0)))


def drop_negative_discount(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("Discount") >= 0)


def repair_returned(lines: DataFrame) -> DataFrame:
    """A negative quantity is a return even when the flag says otherwise; null stays null."""
    cond = (F.col("Quantity") < 0) & (F.col("Returned") == 0)
    return lines.withColumn(
        "Returned", F.when(cond, F.lit(1)).otherwise(F.col("Returned")).cast("int")
    )


def repaired_lines(raw: DataFrame) -> DataFrame:
    """Raw lines after the first three rules: fill, drop negative discount, repair flag."""
    return repair_returned(drop_negative_discount(fill_discount(normalize_lines(raw))))


def anonymous_sales(raw: DataFrame) -> DataFrame:
    """Lines without a customer, kept apart with their raw price and product."""
    return (
        repaired_lines(raw)
        .filter(F.col("CustomerID").isNull())
        .select([c for c in LINE_COLUMNS if c != "CustomerID"])
    )


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Registered lines with a usable price; product -1 ("not recorded") becomes 0."""
    return (
        repaired_lines(raw)
        .filter(F.col("CustomerID").isNotNull())
        .filter(usable_price())
        .withColumn(
            "ProductID",
            F.when(F.col("ProductID") == -1, F.lit(0).cast("long")).otherwise(
                F.col("ProductID")
            ),
        )
        .select(LINE_COLUMNS)
    )


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Raw lines that cleaning drops, unchanged, with the reason they were dropped."""
    disc = F.coalesce(nan_to_null("Discount"), F.lit(0.0))
    price = nan_to_null("ProductPrice")
    reason = F.when(disc < 0, F.lit("negative_discount")).when(
        F.col("CustomerID").isNotNull() & (price.isNull() | (price < 0)),
        F.lit("bad_price"),
    )
    return (
        raw.select(*LINE_COLUMNS, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


QUALITY_RULES = [
    "input_rows",
    "discount_filled",
    "negative_discount_dropped",
    "returned_repaired",
    "anonymous",
    "bad_price_dropped",
    "product_remapped",
    "clean_rows",
]


def transaction_quality_report(raw: DataFrame) -> DataFrame:
    """How many raw lines each cleaning rule touched, in one pass over the lines."""
    norm = normalize_lines(raw)
    disc_missing = F.col("Discount").isNull()
    kept = F.coalesce(F.col("Discount"), F.lit(0.0)) >= 0
    registered = kept & F.col("CustomerID").isNotNull()
    price_ok = usable_price()
    counts = norm.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(disc_missing).alias("discount_filled"),
        F.count_if(~kept).alias("negative_discount_dropped"),
        F.count_if(kept & (F.col("Quantity") < 0) & (F.col("Returned") == 0)).alias(
            "returned_repaired"
        ),
        F.count_if(kept & F.col("CustomerID").isNull()).alias("anonymous"),
        F.count_if(registered & ~F.coalesce(price_ok, F.lit(False))).alias(
            "bad_price_dropped"
        ),
        F.count_if(registered & price_ok & (F.col("ProductID") == -1)).alias(
            "product_remapped"
        ),
        F.count_if(registered & price_ok).alias("clean_rows"),
    )
    pairs = ", ".join(f"'{r}', {r}" for r in QUALITY_RULES)
    return counts.selectExpr(f"stack({len(QUALITY_RULES)}, {pairs}) AS (rule, rows)")


def duplicate_lines(raw: DataFrame) -> DataFrame:
    """Sales lines delivered more than once: equal in every column but LoadedAt.

    Grouping treats null as equal to null and NaN as equal to NaN. The group
    is an aggregation with a map-side combine, so a line copied many times
    costs one partial row per task, not one row per copy.
    """
    return (
        raw.groupBy(*schemas.SALE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("LoadedAt").alias("loads"),
            F.min("LoadedAt").alias("first_loaded"),
            F.max("LoadedAt").alias("last_loaded"),
        )
        .filter(F.col("copies") > 1)
    )


def clean_products(raw_products: DataFrame) -> DataFrame:
    """Brand flags, target-group category and collection of each catalogue product."""
    return raw_products.select(
        F.col("ProductID").cast("long").alias("ProductID"),
        F.coalesce(F.col("Collection"), F.lit("Unknown")).alias("Collection"),
        brand_flag("Brand", "Premium").alias("Brand_premium"),
        brand_flag("Brand", "Inter").alias("Brand_internal"),
        product_category("ProductName").alias("ProductCategory"),
    )


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """Customer attributes renamed by position, with the male flag derived from the code."""
    key, *rest = raw_customers.columns
    if len(rest) != len(schemas.CUSTOMER_ATTRIBUTES):
        raise ValueError(
            f"customer file must have {1 + len(schemas.CUSTOMER_ATTRIBUTES)} columns, "
            f"found {len(raw_customers.columns)}"
        )
    named = raw_customers.toDF("CustomerID", *schemas.CUSTOMER_ATTRIBUTES)
    return named.select(
        F.col("CustomerID").cast("long"),
        F.col("municipality").cast("string"),
        F.col("distance").cast("double"),
        F.col("creation_date").cast("timestamp_ntz"),
        F.col("age").cast("double"),
        gender_flag("gender").alias("is_male"),
    )


# Reference SQL (DuckDB) of the cleaning rules, over the raw views.
REPAIRED_LINES_VIEW: View = (
    "repaired_lines",
    """
SELECT TransactionID, TransactionDate, CustomerID, ProductID, Quantity, ProductPrice,
       Discount,
       CAST(CASE WHEN Quantity < 0 AND Returned = 0 THEN 1 ELSE Returned END AS INTEGER)
         AS Returned,
       LoadedAt
FROM (
  SELECT TransactionID, TransactionDate, CustomerID, ProductID, Quantity,
         ProductPrice,
         COALESCE(CASE WHEN isnan(Discount) THEN NULL ELSE Discount END, 0.0) AS Discount,
         Returned, LoadedAt
  FROM shop_lines) AS n
WHERE Discount >= 0
""",
)

CLEAN_LINES_VIEW: View = (
    "clean_lines",
    """
SELECT TransactionID, TransactionDate, CustomerID,
       CASE WHEN ProductID = -1 THEN 0 ELSE ProductID END AS ProductID,
       Quantity, ProductPrice, Discount, Returned, LoadedAt
FROM repaired_lines
WHERE CustomerID IS NOT NULL AND ProductPrice IS NOT NULL AND NOT isnan(ProductPrice) AND ProductPrice >= 0
""",
)

CLEAN_VIEWS = [REPAIRED_LINES_VIEW, CLEAN_LINES_VIEW]

CLEAN_TRANSACTIONS_SQL = with_views(CLEAN_VIEWS, "SELECT * FROM clean_lines")

ANONYMOUS_SALES_SQL = with_views(
    CLEAN_VIEWS,
    """
SELECT TransactionID, TransactionDate, ProductID, Quantity, ProductPrice, Discount,
       Returned, LoadedAt
FROM repaired_lines WHERE CustomerID IS NULL
""",
)

REJECTED_LINES_SQL = """
SELECT * FROM (
  SELECT *,
    CASE WHEN COALESCE(CASE WHEN isnan(Discount) THEN NULL ELSE Discount END, 0.0) < 0
           THEN 'negative_discount'
         WHEN CustomerID IS NOT NULL AND (ProductPrice IS NULL OR isnan(ProductPrice)
              OR ProductPrice < 0) THEN 'bad_price'
    END AS reason
  FROM shop_lines) AS r
WHERE reason IS NOT NULL
"""

TRANSACTION_QUALITY_REPORT_SQL = """
WITH n AS (
  SELECT *, CASE WHEN isnan(Discount) THEN NULL ELSE Discount END AS d,
            CASE WHEN isnan(ProductPrice) THEN NULL ELSE ProductPrice END AS p
  FROM shop_lines),
f AS (
  SELECT *, COALESCE(d, 0.0) >= 0 AS kept,
         COALESCE(d, 0.0) >= 0 AND CustomerID IS NOT NULL AS registered,
         p IS NOT NULL AND p >= 0 AS price_ok
  FROM n),
c AS (
  SELECT count(*) AS input_rows,
         count(*) FILTER (WHERE d IS NULL) AS discount_filled,
         count(*) FILTER (WHERE NOT kept) AS negative_discount_dropped,
         count(*) FILTER (WHERE kept AND Quantity < 0 AND Returned = 0) AS returned_repaired,
         count(*) FILTER (WHERE kept AND CustomerID IS NULL) AS anonymous,
         count(*) FILTER (WHERE registered AND NOT price_ok) AS bad_price_dropped,
         count(*) FILTER (WHERE registered AND price_ok AND ProductID = -1) AS product_remapped,
         count(*) FILTER (WHERE registered AND price_ok) AS clean_rows
  FROM f)
SELECT rule, CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR rule IN (input_rows, discount_filled, negative_discount_dropped,
  returned_repaired, anonymous, bad_price_dropped, product_remapped, clean_rows))
"""

DUPLICATE_LINES_SQL = """
SELECT TransactionID, TransactionDate, CustomerID, ProductID, Quantity, ProductPrice,
       Discount, Returned, count(*) AS copies, count(DISTINCT LoadedAt) AS loads,
       min(LoadedAt) AS first_loaded, max(LoadedAt) AS last_loaded
FROM shop_lines
GROUP BY ALL
HAVING count(*) > 1
"""

CLEAN_PRODUCTS_VIEW: View = (
    "clean_products",
    """
SELECT ProductID, COALESCE(Collection, 'Unknown') AS Collection,
       CAST(COALESCE(contains(Brand, 'Premium'), false) AS INTEGER) AS Brand_premium,
       CAST(COALESCE(contains(Brand, 'Inter'), false) AS INTEGER) AS Brand_internal,
       CASE string_split(COALESCE(ProductName, 'Unknown'), ' ')[-1]
         WHEN 'BABIES' THEN 'babies' WHEN 'KIDS' THEN 'kids' WHEN 'WOMEN' THEN 'women'
         ELSE 'unknown' END AS ProductCategory
FROM shop_products
""",
)

CLEAN_PRODUCTS_SQL = with_views([CLEAN_PRODUCTS_VIEW], "SELECT * FROM clean_products")

CLEAN_CUSTOMERS_VIEW: View = (
    "clean_customers",
    """
SELECT CustomerID, COL1 AS municipality, COL2 AS distance, CR_DATE AS creation_date,
       COL4 AS age, CAST(COALESCE(COL5 = 'M', false) AS INTEGER) AS is_male
FROM shop_customers
""",
)

CLEAN_CUSTOMERS_SQL = with_views([CLEAN_CUSTOMERS_VIEW], "SELECT * FROM clean_customers")
