"""Declared schemas of the raw inputs and of the staged tables.

Types are declared, never inferred, so that a file with drifting content cannot
silently change a column's type between runs.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

RAW_LINES = StructType(
    [
        StructField("TransactionID", LongType()),
        StructField("TransactionDate", TimestampNTZType()),
        StructField("CustomerID", LongType()),
        StructField("ProductID", LongType()),
        StructField("Quantity", LongType()),
        StructField("ProductPrice", DoubleType()),
        StructField("Discount", DoubleType()),
        StructField("Returned", IntegerType()),
        StructField("LoadedAt", TimestampNTZType()),
    ]
)

LINE_COLUMNS = [f.name for f in RAW_LINES.fields]
# The columns that describe a sale; LoadedAt only says when it landed.
SALE_COLUMNS = [c for c in LINE_COLUMNS if c != "LoadedAt"]

RAW_PRODUCTS = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("ProductName", StringType()),
        StructField("Brand", StringType()),
        StructField("Collection", StringType()),
    ]
)

# The customer file is bound by position: key, then five attributes.
RAW_CUSTOMERS = StructType(
    [
        StructField("CustomerID", LongType()),
        StructField("COL1", StringType()),
        StructField("COL2", DoubleType()),
        StructField("CR_DATE", TimestampNTZType()),
        StructField("COL4", DoubleType()),
        StructField("COL5", StringType()),
    ]
)

CUSTOMER_ATTRIBUTES = ["municipality", "distance", "creation_date", "age", "gender"]

CLEAN_PRODUCTS = StructType(
    [
        StructField("ProductID", LongType()),
        StructField("Collection", StringType()),
        StructField("Brand_premium", IntegerType()),
        StructField("Brand_internal", IntegerType()),
        StructField("ProductCategory", StringType()),
    ]
)

CLEAN_CUSTOMERS = StructType(
    [
        StructField("CustomerID", LongType()),
        StructField("municipality", StringType()),
        StructField("distance", DoubleType()),
        StructField("creation_date", TimestampNTZType()),
        StructField("age", DoubleType()),
        StructField("is_male", IntegerType()),
    ]
)

# The customer features table, in column order.
FEATURES = StructType(
    [StructField("CustomerID", LongType())]
    + [StructField(n, DoubleType()) for n in ("total_price", "price_per_transaction")]
    + [StructField(n, LongType()) for n in ("number_transactions", "number_of_days")]
    + [StructField(f"{n}_days_between", DoubleType()) for n in ("median", "max", "min")]
    + [StructField("unique_transactions", LongType()), StructField("total_discount", DoubleType())]
    + [StructField("number_discounts", LongType())]
    + [StructField(n, DoubleType()) for n in ("avg_days_between", "since_last", "since_first")]
    + [StructField(n, DoubleType()) for n in ("transactions_over_time", "revenue_over_time")]
    + [StructField(n, DoubleType()) for n in ("ProductPrice_yearly_mean", "Quantity_yearly_mean")]
    + [StructField(n, DoubleType()) for n in ("distance", "age")]
    + [StructField("is_male", IntegerType())]
    + [StructField(n, StringType()) for n in ("customer_rank", "churned")]
    + [StructField(f"most_purchased_{n}", StringType()) for n in ("season", "product_type")]
    + [StructField(f"most_Brand_{n}", StringType()) for n in ("premium", "internal")]
    + [StructField("most_purchased_colection", StringType()), StructField("count_idxmax", LongType())]
)
