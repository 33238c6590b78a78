"""Product affinity: season of each product and each customer's favourite profile.

Lines are first reduced to (CustomerID, ProductID) quantities with a map-side
combine; only that table meets the catalogue. The catalogue join is a
broadcast only when the catalogue's row count is checked to be small,
otherwise a shuffled join whose skewed partitions adaptive execution splits.
The favourite is a top-1 per customer computed by ``max`` inside the
aggregation, so no per-customer sort or list is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.expressions import product_season
from retailscope.operators.joins import CATALOGUE_BROADCAST_ROWS, join_dimension

PROFILE = ["Season", "ProductCategory", "Brand_premium", "Brand_internal", "Collection"]
FAVOURITE_NAMES = {
    "Season": "most_purchased_season",
    "ProductCategory": "most_purchased_product_type",
    "Brand_premium": "most_Brand_premium",
    "Brand_internal": "most_Brand_internal",
    "Collection": "most_purchased_colection",
}
UNKNOWN_PRODUCT_ID = 0


def product_seasons(clean_products: DataFrame) -> DataFrame:
    """Catalogue attributes for affinity, plus the stand-in product 0 ('unknown' everywhere).

    Product 0 stands for "product not recorded"; a catalogue row that uses id
    0 is rejected with an error when the table is evaluated.
    """
    checked_id = F.when(
        F.col("ProductID") == UNKNOWN_PRODUCT_ID,
        F.raise_error(F.lit("the catalogue must not contain ProductID 0, it is reserved")),
    ).otherwise(F.col("ProductID"))
    catalogue = clean_products.select(
        checked_id.cast("long").alias("ProductID"),
        product_season("Collection").alias("Season"),
        F.col("ProductCategory"),
        F.col("Brand_premium").cast("string").alias("Brand_premium"),
        F.col("Brand_internal").cast("string").alias("Brand_internal"),
        F.col("Collection"),
    )
    spark = clean_products.sparkSession
    unknown = spark.range(1).select(
        F.lit(UNKNOWN_PRODUCT_ID).cast("long").alias("ProductID"),
        *[F.lit("unknown").alias(c) for c in PROFILE],
    )
    return catalogue.unionByName(unknown)


def lines_with_products(
    lines: DataFrame, seasons: DataFrame, max_broadcast_rows: int = CATALOGUE_BROADCAST_ROWS
) -> DataFrame:
    """Every line with the five product attributes; unknown products keep nulls."""
    joined = join_dimension(lines, seasons, "ProductID", "left", max_broadcast_rows)
    return joined.select(*lines.columns, *PROFILE)


def product_quantities(purchases: DataFrame) -> DataFrame:
    """Units per (CustomerID, ProductID): the only line-level input of the affinity."""
    return purchases.groupBy("CustomerID", "ProductID").agg(F.sum("Quantity").alias("quantity"))


def merge_product_quantities(quantities: DataFrame) -> DataFrame:
    """Re-aggregate stacked (CustomerID, ProductID) quantity tables."""
    return quantities.groupBy("CustomerID", "ProductID").agg(F.sum("quantity").alias("quantity"))


def product_mix(
    quantities: DataFrame, seasons: DataFrame, max_broadcast_rows: int = CATALOGUE_BROADCAST_ROWS
) -> DataFrame:
    """Units per customer and profile; products missing from the catalogue are left out."""
    joined = join_dimension(quantities, seasons, "ProductID", "inner", max_broadcast_rows)
    return joined.groupBy("CustomerID", *PROFILE).agg(
        F.sum("quantity").cast("long").alias("quantity")
    )


def favourite_profile(
    quantities: DataFrame, seasons: DataFrame, max_broadcast_rows: int = CATALOGUE_BROADCAST_ROWS
) -> DataFrame:
    """The profile with the most units per customer; ties to the smallest profile text.

    Profiles are numbered in text order, so that customers' units are summed and
    compared by number; the few winning texts are attached at the end.
    """
    profile = F.struct(*PROFILE).alias("profile")
    numbers = seasons.select(profile).distinct().withColumn("number", F.row_number().over(Window.orderBy("profile")))
    products = seasons.select("ProductID", profile).join(numbers, "profile").select("ProductID", "number")
    units = (
        join_dimension(quantities, products, "ProductID", "inner", max_broadcast_rows)
        .groupBy("CustomerID", "number")
        .agg(F.sum("quantity").cast("long").alias("quantity"))
    )
    best = units.groupBy("CustomerID").agg(F.max(F.struct("quantity", (-F.col("number")).alias("order"))).alias("best"))
    return best.withColumn("number", -F.col("best.order")).join(numbers, "number").select(
        "CustomerID",
        *[F.col(f"profile.{c}").alias(FAVOURITE_NAMES[c]) for c in PROFILE],
        F.col("best.quantity").alias("count_idxmax"),
    )


# Reference SQL (DuckDB).
PRODUCT_SEASONS_VIEW = (
    "product_seasons",
    """
SELECT ProductID,
       CASE WHEN Collection IN ('S10', 'S11', 'S12', 'S13', 'S14', 'S15', 'S16') THEN 'summer'
            WHEN Collection IN ('W10', 'W11', 'W12', 'W13', 'W14', 'W15') THEN 'winter'
            WHEN Collection = 'BASICS' THEN 'basics'
            WHEN Collection = 'unknown' THEN 'unknown' ELSE '0' END AS Season,
       ProductCategory, CAST(Brand_premium AS VARCHAR) AS Brand_premium,
       CAST(Brand_internal AS VARCHAR) AS Brand_internal, Collection
FROM clean_products
UNION ALL
SELECT 0, 'unknown', 'unknown', 'unknown', 'unknown', 'unknown'
""",
)
CONSUMER_LINES_WITH_PRODUCTS_VIEW = (
    "consumer_lines_with_products",
    """
SELECT l.*, s.Season, s.ProductCategory, s.Brand_premium, s.Brand_internal, s.Collection
FROM consumer_lines l LEFT JOIN product_seasons s USING (ProductID)
""",
)
PRODUCT_MIX_VIEW = (
    "product_mix",
    """
SELECT CustomerID, Season, ProductCategory, Brand_premium, Brand_internal, Collection,
       CAST(sum(Quantity) AS BIGINT) AS quantity
FROM consumer_lines_with_products WHERE Season IS NOT NULL
GROUP BY ALL
""",
)
FAVOURITE_PROFILE_VIEW = (
    "favourite_profile",
    """
SELECT CustomerID, Season AS most_purchased_season,
       ProductCategory AS most_purchased_product_type, Brand_premium AS most_Brand_premium,
       Brand_internal AS most_Brand_internal, Collection AS most_purchased_colection,
       quantity AS count_idxmax
FROM (SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY quantity DESC, Season,
             ProductCategory, Brand_premium, Brand_internal, Collection) AS rn
      FROM product_mix) AS m
WHERE rn = 1
""",
)
