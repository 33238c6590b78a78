"""Shopping trips: a customer's purchases grouped by the pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.expressions import SECONDS_PER_DAY, money
from retailscope.operators.consumers import CONSUMER_VIEWS
from retailscope.operators.sqltext import with_views


def basket_days(purchases: DataFrame) -> DataFrame:
    """Purchase lines reduced to one row per customer, day and basket. Rows of several loads can be stacked."""
    return purchases.groupBy("CustomerID", F.to_date("TransactionDate").alias("day"), "TransactionID").agg(
        F.min("TransactionDate").alias("first"),
        F.max("TransactionDate").alias("last"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("units"),
        F.sum(money("ProductPrice")).alias("revenue"),
    )


def shopping_trips(baskets: DataFrame, pause_days: int = 7) -> DataFrame:
    """One row per trip; ``pause_days`` (at least 1) or more between two purchases start a new one.

    ``baskets`` comes from ``basket_days``. All steps group or order the rows of one
    customer, so baskets that already lie together by customer are not moved again.
    """
    if pause_days < 1:
        raise ValueError("pauses are measured between days, so they last one day at least")
    sums = [F.max("last").alias("last"), *[F.sum(c).alias(c) for c in ("lines", "units", "revenue")]]
    # A basket of several days counts once in each trip: on its first day there.
    basket = Window.partitionBy("CustomerID", "TransactionID").orderBy("day")
    before = F.col("before")
    days = (
        baskets.filter("CustomerID is not null and day is not null")
        .withColumn("before", F.lag("day").over(basket))
        .groupBy("CustomerID", "day")
        .agg(
            F.min("first").alias("first"),
            F.count_if(before.isNull()).alias("new"),
            F.collect_list(F.when(before < F.col("day"), before)).alias("before"),
            *sums,
        )
    )
    in_order = Window.partitionBy("CustomerID").orderBy("day")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    starts = F.when(F.coalesce(pause >= pause_days * SECONDS_PER_DAY * 1_000_000, F.lit(True)), F.col("first"))
    placed = days.withColumn("starts", starts).withColumn("trip_start", F.last("starts", True).over(in_order))
    from_earlier_trips = F.size(F.filter("before", lambda day: day < F.to_date("trip_start")))
    return (
        placed.groupBy("CustomerID", "trip_start")
        .agg(F.sum(F.col("new") + from_earlier_trips).alias("baskets"), *sums)
        .select("CustomerID", "trip_start", F.col("last").alias("trip_end"), "baskets", "lines", "units", F.col("revenue").cast("double"))
    )


SHOPPING_TRIPS_SQL = with_views(
    CONSUMER_VIEWS,
    """
WITH times AS (SELECT DISTINCT CustomerID, TransactionDate FROM purchases),
paused AS (
  SELECT *, coalesce(TransactionDate - lag(TransactionDate) OVER w >= INTERVAL 7 DAY, true) AS starts
  FROM times WINDOW w AS (PARTITION BY CustomerID ORDER BY TransactionDate)
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY CustomerID ORDER BY TransactionDate) AS trip
  FROM paused
)
SELECT CustomerID, min(TransactionDate) AS trip_start, max(TransactionDate) AS trip_end,
       count(DISTINCT TransactionID) AS baskets, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS units,
       CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) AS revenue
FROM numbered JOIN purchases USING (CustomerID, TransactionDate) GROUP BY CustomerID, trip
""",
)
