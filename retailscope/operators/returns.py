"""Finding the purchase behind each returned line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.expressions import epoch_seconds, month_index, seconds_to_days
from retailscope.operators.consumers import CONSUMER_VIEWS
from retailscope.operators.sqltext import with_views


def match_returns(clean: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per returned line with the customer's latest earlier purchase of the product.

    Earlier means strictly before the return; of purchases at one time the basket
    with the largest TransactionID counts. Unrecorded products (0) and undated
    returns match nothing. The order of a customer's lines is worked out month by
    month and the months are then bridged by their last purchases, so a customer
    with a third of all lines is spread over many tasks.
    """
    key = ["CustomerID", "ProductID"]
    returns = clean.filter(F.col("Quantity") < 0).select(
        *key, F.col("TransactionDate").alias("at"), F.lit(0).alias("is_purchase"), "TransactionID", (-F.col("Quantity")).alias("units")
    )
    bought = (
        purchases.filter(F.col("ProductID") != 0)
        .groupBy(*key, F.col("TransactionDate").alias("at"))
        .agg(F.max("TransactionID").alias("TransactionID"))
        .select(*key, "at", F.lit(1).alias("is_purchase"), "TransactionID", F.lit(None).cast("long").alias("units"))
    )
    can_match = F.col("at").isNotNull() & (F.col("ProductID") != 0)
    purchase = F.when(F.col("is_purchase") == 1, F.struct(F.col("at").alias("purchased_at"), F.col("TransactionID").alias("purchase_id")))
    parts = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    events = (
        returns.filter(can_match)
        .unionByName(bought)
        .withColumns({"month": month_index("at"), "purchase": purchase})
        .repartition(parts, *key, "month")
    )
    # At equal times returns come first, so a purchase at the time of the return is not seen by it.
    so_far = Window.partitionBy(*key, "month").orderBy("at", "is_purchase").rowsBetween(Window.unboundedPreceding, 0)
    within = events.withColumn("in_month", F.last("purchase", True).over(so_far)).filter(F.col("is_purchase") == 0)
    earlier = Window.partitionBy(*key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = events.groupBy(*key, "month").agg(F.max("purchase").alias("last"))
    bridges = months.select(*key, "month", F.last("last", True).over(earlier).alias("before_month"))
    found = within.join(bridges, [*key, "month"]).withColumn("found", F.coalesce("in_month", "before_month"))
    unmatched = returns.filter(~F.coalesce(can_match, F.lit(False))).withColumn("found", F.lit(None).cast(found.schema["found"].dataType))
    columns = ["TransactionID", *key, "at", "units", "found"]
    return (
        found.select(columns)
        .unionByName(unmatched.select(columns))
        .select(
            "TransactionID",
            *key,
            F.col("at").alias("returned_at"),
            "units",
            "found.purchase_id",
            "found.purchased_at",
            seconds_to_days(epoch_seconds("at") - epoch_seconds("found.purchased_at")).alias("days_kept"),
        )
    )


# Reference SQL (DuckDB): every earlier purchase of the same product is looked at, the latest one kept.
RETURN_MATCHING_SQL = with_views(
    CONSUMER_VIEWS,
    """
SELECT r.TransactionID, r.CustomerID, r.ProductID, r.TransactionDate AS returned_at, -r.Quantity AS units,
       p.TransactionID AS purchase_id, p.TransactionDate AS purchased_at,
       (epoch_us(r.TransactionDate) // 1000000 - epoch_us(p.TransactionDate) // 1000000) / 86400.0 AS days_kept
FROM clean_lines r LEFT JOIN LATERAL (
    SELECT TransactionID, TransactionDate FROM purchases q
    WHERE q.CustomerID = r.CustomerID AND q.ProductID = r.ProductID AND r.ProductID <> 0
      AND q.TransactionDate < r.TransactionDate
    ORDER BY TransactionDate DESC, TransactionID DESC LIMIT 1) p ON true
WHERE r.Quantity < 0
""",
)
