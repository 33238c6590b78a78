"""Survival of consumers: how long they keep buying, with active ones counted as censored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.functions.expressions import SECONDS_PER_DAY, floor_div
from retailscope.operators.rhythm import RHYTHM_VIEWS
from retailscope.operators.sqltext import with_views


def survival_curve(spans: DataFrame, days: int = 30) -> DataFrame:
    """Share of consumers still buying n months of ``days`` days after their first purchase.

    ``spans`` has first_sec, last_sec, since_last_s and churned per consumer.
    Churned consumers leave after their last purchase. Nobody knows yet when the
    others will, so they only drop out of the consumers at risk once their time
    under observation ends. One row per month up to the longest observation.
    """
    churned = F.col("churned") == "churned"
    end = F.when(churned, F.col("last_sec")).otherwise(F.col("last_sec") + F.col("since_last_s"))
    ended = spans.groupBy(floor_div(end - F.col("first_sec"), F.lit(days * SECONDS_PER_DAY)).cast("int").alias("month")).agg(
        F.count_if(churned).alias("departed"), F.count_if(~churned).alias("still_active")
    )
    # From here on there is one row per month of observation.
    months = ended.agg(F.max("month").alias("last")).select(F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    rows = months.join(ended, "month", "left").fillna(0)
    later = Window.orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("at_risk", F.sum(F.col("departed") + F.col("still_active")).over(later))
        .withColumn("survival", F.product(1 - F.col("departed") / F.col("at_risk")).over(so_far))
        .select("month", "at_risk", "departed", "still_active", "survival")
    )


CONSUMER_SURVIVAL_SQL = with_views(
    RHYTHM_VIEWS,
    """
WITH observed AS (
  SELECT churned = 'churned' AS gone,
         CAST((CASE WHEN churned = 'churned' THEN last_sec ELSE as_of_sec END - first_sec) // (30 * 86400) AS INTEGER) AS m
  FROM consumer_stats JOIN churn_labels USING (CustomerID) CROSS JOIN as_of
), months AS (
  SELECT CAST(unnest(range(0, (SELECT max(m) + 1 FROM observed))) AS INTEGER) AS month
), counts AS (
  SELECT month, (SELECT count(*) FROM observed WHERE m >= month) AS at_risk,
         (SELECT count(*) FROM observed WHERE m = month AND gone) AS departed,
         (SELECT count(*) FROM observed WHERE m = month AND NOT gone) AS still_active
  FROM months
)
SELECT *, product(1 - departed / at_risk) OVER (ORDER BY month) AS survival FROM counts
""",
)
