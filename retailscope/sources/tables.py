"""Readers and writers of the raw and staged tables.

Parquet is the default format; CSV readers and writers cover files exported by
other systems. Readers bind columns by name with declared types (the customer
file by position), so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructType

from retailscope.sources import schemas

LINES_TABLE = "shop_lines"
PRODUCTS_TABLE = "shop_products"
CUSTOMERS_TABLE = "shop_customers"


#: Fields that stand for a missing value in delivered CSV files.
_MISSING = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "n/a", "nan", "null",
)


def table_path(tables_dir: str, name: str) -> str:
    """Path of a parquet table named ``name`` inside ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def _bind(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast each column to its declared type.

    Texts that mark a missing value become null for non-text columns; integral
    identifiers that arrive as text such as '123.0' are cast through an exact
    decimal, which ANSI mode requires.
    """
    src_types = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if src_types.get(field.name) == "string" and not isinstance(field.dataType, StringType):
            c = F.when(~F.trim(c).isin(*_MISSING), c)
            if isinstance(field.dataType, (LongType, IntegerType)):
                c = c.cast(DecimalType(30, 6))
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(cols)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw sales lines (parquet) with the declared column types."""
    return spark.read.schema(schemas.RAW_LINES).parquet(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """Raw product catalogue (parquet)."""
    return spark.read.schema(schemas.RAW_PRODUCTS).parquet(path)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """Raw customer file (parquet), bound by position.

    Only the key and the account creation date have meaningful raw names, so
    the six columns are taken in file order; a file of another width is
    rejected before any data is read.
    """
    raw = spark.read.parquet(path)
    return bind_customers_by_position(raw)


def bind_customers_by_position(raw: DataFrame) -> DataFrame:
    expected = [f.name for f in schemas.RAW_CUSTOMERS.fields]
    if len(raw.columns) != len(expected):
        raise ValueError(
            f"customer file must have {len(expected)} columns, found {len(raw.columns)}: "
            f"{raw.columns}"
        )
    return _bind(raw.toDF(*expected), schemas.RAW_CUSTOMERS)


def read_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three raw retail tables of a folder, keyed by table name."""
    return {
        LINES_TABLE: read_lines(spark, table_path(tables_dir, LINES_TABLE)),
        PRODUCTS_TABLE: read_products(spark, table_path(tables_dir, PRODUCTS_TABLE)),
        CUSTOMERS_TABLE: read_customers(spark, table_path(tables_dir, CUSTOMERS_TABLE)),
    }


# CSV sources and sinks. Whitespace is preserved on both sides because a
# trailing space changes the product category rule.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]",
}


def _read_csv_strings(spark: SparkSession, path: str, sep: str) -> DataFrame:
    return (
        spark.read.options(**_CSV_OPTIONS)
        .option("sep", sep)
        .option("inferSchema", "false")
        .csv(path)
    )


def _read_delivery(spark: SparkSession, path: str, sep: str, multi_line: bool) -> DataFrame:
    """A delivered CSV file as text, with marks of missing values as null in every column."""
    reader = spark.read.options(**_CSV_OPTIONS).option("sep", sep).option("multiLine", multi_line)
    df = reader.csv(path)
    fields = [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
    return df.select([F.when(~c.isin(*_MISSING), c).alias(n) for c, n in zip(fields, df.columns)])


def _to_timestamp_columns(df: DataFrame, names: list[str]) -> DataFrame:
    for name in names:
        if name in df.columns and dict(df.dtypes)[name] == "string":
            text = F.trim(F.col(name))
            df = df.withColumn(name, F.to_timestamp_ntz(F.when(~text.isin(*_MISSING), text)))
    return df


def read_lines_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Sales lines from a comma-separated file with a header, bound by name.

    A file without LoadedAt gets a null load time.
    """
    df = _read_delivery(spark, path, sep, multi_line=False)  # numbers and dates only
    if "LoadedAt" not in df.columns:
        df = df.withColumn("LoadedAt", F.lit(None).cast("string"))
    df = _to_timestamp_columns(df, ["TransactionDate", "LoadedAt"])
    return _bind(df, schemas.RAW_LINES)


def read_products_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Product catalogue from a semicolon-separated file with a header."""
    return _bind(_read_delivery(spark, path, sep, multi_line=True), schemas.RAW_PRODUCTS)


def read_customers_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Customer file from a semicolon-separated file, bound by position."""
    raw = _read_delivery(spark, path, sep, multi_line=True)
    if len(raw.columns) == 6:
        raw = raw.toDF(*[f.name for f in schemas.RAW_CUSTOMERS.fields])
        raw = _to_timestamp_columns(raw, ["CR_DATE"])
    return bind_customers_by_position(raw)


def read_staged(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A table written by an earlier stage (parquet), optionally with a declared schema."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_staged_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A staged CSV table written by ``write_csv``, cast back to ``schema``."""
    df = _read_csv_strings(spark, path, ",")
    ts_cols = [f.name for f in schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    df = _to_timestamp_columns(df, ts_cols)
    return _bind(df, schema)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` to ``path`` as CSV with a header, whitespace kept."""
    (
        df.write.mode(mode)
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .csv(path)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as parquet."""
    df.write.mode("overwrite").parquet(path)
