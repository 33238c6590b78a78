"""Named jobs over a folder of raw tables.

Each function takes a SparkSession and the folder holding shop_lines,
shop_products and shop_customers (parquet) and returns the job's result as a
DataFrame. Jobs that must fit a model (segmentation) or maintain state
(incremental and streaming jobs) run those steps when called. Jobs in which
several branches read the table of baskets write that table when called; all
others are lazy plans. ``*_SQL`` constants state the same results in SQL over the three
raw tables, used by the tests as an independent check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.expressions import timestamp_literal
from retailscope.config import DEFAULT, Params
from retailscope.operators import (
    churn_history,
    cleaning,
    consumers,
    ranking,
    reports,
    rhythm,
)
from retailscope.operators.sqltext import with_views
from retailscope.plans.features import FEATURE_VIEWS, CustomerModel, ordered_features
from retailscope.plans.segments import SegmentModel, segment_revenue_at_risk as at_risk_of
from retailscope.plans.segments import segment_profiles as profiles_of
from retailscope.sources import storage, tables

# Past judgement date used by the back-testing job unless another is given.
DEFAULT_BACKTEST_DATE = dt.datetime(2016, 12, 31)


def model(
    spark: SparkSession, tables_dir: str, params: Params = DEFAULT, stage: bool = True
) -> CustomerModel:
    """``stage=False`` suits jobs that read each intermediate table once."""
    t = tables.read_tables(spark, tables_dir)
    return CustomerModel(
        t[tables.LINES_TABLE], t[tables.PRODUCTS_TABLE], t[tables.CUSTOMERS_TABLE], params, stage=stage,
        distinct_gap_median=False,
    )


def _raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_lines(spark, tables.table_path(tables_dir, tables.LINES_TABLE))


def _written(rows: DataFrame, name: str, out_dir: str | None) -> DataFrame:
    """Write ``rows`` to ``out_dir``, which must not exist yet, or to a new folder beside the checkpoints; read them back."""
    path = out_dir or storage.work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return tables.read_staged(rows.sparkSession, path)


# Cleaning -------------------------------------------------------------------


def clean_transactions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean sales lines; returns the table as read back."""
    return _written(cleaning.clean_transactions(_raw_lines(spark, tables_dir)), "clean-lines", out_dir)


def anonymous_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.anonymous_sales(_raw_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sales lines that cleaning drops, each with its reason; returns the table as read back."""
    return _written(cleaning.rejected_lines(_raw_lines(spark, tables_dir)), "rejected-lines", out_dir)


def transaction_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.transaction_quality_report(_raw_lines(spark, tables_dir))


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.duplicate_lines(_raw_lines(spark, tables_dir))


def clean_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the product attributes; returns the table as read back."""
    return _written(model(spark, tables_dir).clean_products, "clean-products", out_dir)


def clean_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the customer attributes; returns the table as read back."""
    return _written(model(spark, tables_dir).clean_customers, "clean-customers", out_dir)


# Consumers ------------------------------------------------------------------


def purchases_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).purchases


def yearly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir, stage=False).yearly.withColumn(
        "yearly_price", F.col("yearly_price").cast("double")
    )


def yearly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir, stage=False).means


def consumer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir, stage=False).consumer_ids


def business_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return consumers.business_buyers(model(spark, tables_dir, stage=False).means)


def consumer_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir, stage=False)
    return consumers.consumer_transactions(m.purchases, m.business_ids)


# Rhythm and churn ------------------------------------------------------------


def as_of_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).as_of.select("as_of_date")


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rhythm.purchase_gaps(model(spark, tables_dir).consumer_times)


def _rows(spark: SparkSession, tables_dir: str, *cols: str) -> DataFrame:
    return model(spark, tables_dir).rhythm_rows.select("CustomerID", *cols)


def gap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _rows(
        spark, tables_dir, "median_days_between", "max_days_between", "min_days_between"
    )


def spend_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).consumer_spend.select(
        "CustomerID", "total_price", "price_per_transaction", "number_transactions"
    )


def activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).spans.select(
        "CustomerID", "first_day", "last_day", "period_days"
    )


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    baskets = m.consumer_spend.select("CustomerID", "unique_transactions")
    return m.spans.join(baskets, "CustomerID").select(
        "CustomerID", "number_of_days", "unique_transactions"
    )


def discount_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).consumer_spend.select(
        "CustomerID", "total_discount", "number_discounts"
    )


def average_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).spans.select("CustomerID", "avg_days_between")


def recency_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).recency.select("CustomerID", "since_last", "since_first")


def activity_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    rows = m.consumer_spend.join(m.spans.select("CustomerID", "period_days"), "CustomerID")
    return rhythm.with_activity_rates(rows).select(
        "CustomerID", "transactions_over_time", "revenue_over_time"
    )


def churn_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).recency.select("CustomerID", "churned")


def churn_labels_median_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    m.distinct_gap_median = True
    rows = m.rhythm_rows.select(
        "CustomerID", "since_last_s", "number_of_days", "median_distinct_gap_s"
    )
    return rhythm.median_rule_label(rows, m.params).select(
        "CustomerID", "median_gap_days", "churned"
    )


def churn_labels_as_of(
    spark: SparkSession, tables_dir: str, judged_at: dt.datetime = DEFAULT_BACKTEST_DATE
) -> DataFrame:
    """Churn labels recomputed from the lines dated at or before ``judged_at``."""
    t = tables.read_tables(spark, tables_dir)
    lines = t[tables.LINES_TABLE].filter(
        F.col("TransactionDate") <= timestamp_literal(judged_at)
    )
    m = CustomerModel(lines, t[tables.PRODUCTS_TABLE], t[tables.CUSTOMERS_TABLE])
    return m.recency.crossJoin(F.broadcast(m.as_of.select("as_of_date"))).select(
        "CustomerID", "as_of_date", "churned"
    )


def approx_gap_medians(spark: SparkSession, tables_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median gap per consumer from mergeable quantile summaries."""
    gaps = rhythm.purchase_gaps(model(spark, tables_dir).consumer_times)
    return gaps.groupBy("CustomerID").agg(
        F.coalesce(F.percentile_approx("gap_days", 0.5, accuracy), F.lit(0.0)).alias(
            "median_days_between"
        )
    )


# Tiers ----------------------------------------------------------------------


def tier_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.tier_cutoffs(model(spark, tables_dir, stage=False).consumer_ids)


def revenue_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).tiered.select(
        "CustomerID", "total_price", "revenue_position", "customer_rank"
    )


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.approx_revenue_quantiles(model(spark, tables_dir).consumer_spend)


def approx_revenue_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = model(spark, tables_dir).consumer_spend.select("CustomerID", "total_price")
    return ranking.approx_revenue_tiers(rows)


def tier_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    rows = m.consumer_spend.select("CustomerID", "total_price", "number_transactions").join(
        m.tiered.select("CustomerID", "customer_rank"), "CustomerID"
    )
    return reports.tier_revenue_share(rows)


# Product affinity -------------------------------------------------------------


def product_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model(spark, tables_dir).seasons


def consumer_lines_with_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    from retailscope.operators import affinity

    m = model(spark, tables_dir, stage=False)
    lines = consumers.consumer_transactions(m.purchases, m.business_ids)
    return affinity.lines_with_products(lines, m.seasons)


def _consumer_mix(m: CustomerModel) -> DataFrame:
    return m.mix.join(m.consumer_ids, "CustomerID", "left_semi")


def product_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _consumer_mix(model(spark, tables_dir))


def favourite_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return m.favourites.join(m.consumer_ids, "CustomerID", "left_semi")


def top_products_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return reports.top_products_by_tier(m.quantities, m.tiered)


def category_sales_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return reports.category_sales_by_year(m.purchases, m.seasons)


def unknown_product_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = tables.read_tables(spark, tables_dir)
    clean = cleaning.clean_transactions(t[tables.LINES_TABLE])
    return reports.unknown_product_lines(clean, t[tables.PRODUCTS_TABLE])


def customers_without_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return reports.customers_without_profile(m.consumer_spend, m.clean_customers)


# Features and reports over them ----------------------------------------------------


def customer_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one row per consumer, highest revenue first; returns the table as read back."""
    m = model(spark, tables_dir)
    written = _written(ordered_features(m.features), "customer-features", out_dir)
    m.release()
    return written


def churn_rate_by_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_rate_by_tier(model(spark, tables_dir).features)


def churn_by_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.churn_by_profile(model(spark, tables_dir).features)


def monthly_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw_lines(spark, tables_dir)
    return reports.monthly_sales_kpis(
        cleaning.clean_transactions(raw), cleaning.anonymous_sales(raw)
    )


def approx_distinct_buyers_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_buyers_by_month(
        cleaning.clean_transactions(_raw_lines(spark, tables_dir))
    )


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    return reports.cohort_retention(m.partials, m.consumer_ids)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_lines(_raw_lines(spark, tables_dir))


def returns_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.returns_by_product(cleaning.clean_transactions(_raw_lines(spark, tables_dir)))


# Outlook: how churn and value develop ------------------------------------------------


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    monthly = churn_history.monthly_purchases(model(spark, tables_dir).purchases)
    return storage.stage_table(monthly, "monthly-purchases")


def churn_rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_history.churn_rate_history(_monthly(spark, tables_dir))


def churn_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_history.churn_rate_by_cohort(_monthly(spark, tables_dir))


def churn_rule_backtest(
    spark: SparkSession,
    tables_dir: str,
    factors: tuple[float, ...] = (1.0, 1.5, 2.0, 3.0),
    days: int = 180,
) -> DataFrame:
    """Labels of ``days`` before the end of the data against who bought in those days."""
    m = model(spark, tables_dir)
    cutoff = m.as_of.select((F.col("as_of_date") - F.expr(f"INTERVAL {int(days)} DAYS")).alias("cutoff"))
    known = m.purchases.crossJoin(F.broadcast(cutoff))
    past = CustomerModel(given_clean=known.where("TransactionDate <= cutoff").drop("cutoff"))
    later = known.where("TransactionDate > cutoff").select("CustomerID").distinct()
    return churn_history.churn_rule_backtest(past.recency, later, factors)


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    rows = m.recency.join(m.tiered.select("CustomerID", "customer_rank"), "CustomerID")
    return reports.customer_lifetime_value(rows.join(m.means, "CustomerID"))


def yearly_tier_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    baskets = m.partials.join(m.consumer_ids, "CustomerID", "left_semi")
    return reports.yearly_tier_moves(baskets, m.as_of, m.params)


def municipality_market_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = model(spark, tables_dir)
    rows = m.recency.join(m.consumer_spend.select("CustomerID", "total_price"), "CustomerID")
    return reports.municipality_market_report(rows, m.clean_customers)


# Segmentation -------------------------------------------------------------------


def segment_model(spark: SparkSession, tables_dir: str, per_tier_scaler: bool = False) -> SegmentModel:
    return SegmentModel(model(spark, tables_dir).features, per_tier_scaler=per_tier_scaler)


def customer_segments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every consumer with its segment; returns the table as read back."""
    s = segment_model(spark, tables_dir)
    written = _written(s.segments, "customer-segments", out_dir)
    s.release()
    return written


def customer_segments_per_tier_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_model(spark, tables_dir, per_tier_scaler=True).segments


def segment_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_model(spark, tables_dir).indicators_long()


def scaler_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_model(spark, tables_dir).statistics_frame()


def scaled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_model(spark, tables_dir).scaled_long()


def segment_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_model(spark, tables_dir).centroids()


def segment_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles_of(segment_model(spark, tables_dir).segments)


def segment_revenue_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return at_risk_of(segment_model(spark, tables_dir).segments)


def segment_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    return segment_model(spark, tables_dir).k_sweep(range(1, 9))


# Reference SQL (DuckDB) of the jobs above -------------------------------------------


def _sql(body: str) -> str:
    return with_views(FEATURE_VIEWS, body)


CHURN_RATE_BY_TIER_SQL = _sql(reports.CHURN_RATE_BY_TIER_BODY)
CHURN_BY_PROFILE_SQL = _sql(reports.CHURN_BY_PROFILE_BODY)
MONTHLY_SALES_KPIS_SQL = _sql(reports.MONTHLY_SALES_KPIS_BODY)
COHORT_RETENTION_SQL = _sql(reports.COHORT_RETENTION_BODY)
LATE_LINES_SQL = reports.LATE_LINES_BODY
RETURNS_BY_PRODUCT_SQL = _sql(reports.RETURNS_BY_PRODUCT_BODY)
CATEGORY_SALES_BY_YEAR_SQL = _sql(reports.CATEGORY_SALES_BY_YEAR_BODY)
TOP_PRODUCTS_BY_TIER_SQL = _sql(reports.TOP_PRODUCTS_BY_TIER_BODY)
TIER_REVENUE_SHARE_SQL = _sql(reports.TIER_REVENUE_SHARE_BODY)
CUSTOMERS_WITHOUT_PROFILE_SQL = _sql(reports.CUSTOMERS_WITHOUT_PROFILE_BODY)
UNKNOWN_PRODUCT_LINES_SQL = _sql(reports.UNKNOWN_PRODUCT_LINES_BODY)

CUSTOMER_LIFETIME_VALUE_SQL = _sql("""
WITH valued AS (
  SELECT r.CustomerID, t.customer_rank, l.churned, m.ProductPrice_yearly_mean,
         since_first - CASE WHEN l.churned = 'churned' THEN since_last ELSE 0 END AS active_days
  FROM consumer_rhythm r JOIN revenue_tiers t USING (CustomerID)
  JOIN churn_labels l USING (CustomerID) JOIN yearly_means m USING (CustomerID)),
tier_years AS (
  SELECT customer_rank,
         sum(active_days) / 365 / nullif(count(*) FILTER (churned = 'churned'), 0) AS years
  FROM valued GROUP BY 1),
remaining AS (
  SELECT v.*, CASE WHEN churned = 'churned' THEN 0 ELSE years END AS remaining_years
  FROM valued v JOIN tier_years USING (customer_rank))
SELECT CustomerID, customer_rank, churned, ProductPrice_yearly_mean, remaining_years,
       ProductPrice_yearly_mean * remaining_years AS lifetime_value
FROM remaining
""")
YEARLY_TIER_MOVES_SQL = _sql("""
WITH spent AS (
  SELECT CustomerID,
         CAST((epoch_us(as_of_date) - epoch_us(TransactionDate)) // 31536000000000 AS INTEGER) AS y,
         CAST(sum(CAST(ProductPrice AS DECIMAL(38, 10))) AS DOUBLE) AS spent
  FROM consumer_lines CROSS JOIN as_of GROUP BY 1, 2),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY y ORDER BY spent DESC, CustomerID) AS place,
         count(*) OVER (PARTITION BY y) AS n
  FROM spent),
tiers AS (
  SELECT CustomerID, y, spent,
         CASE WHEN place <= round_even(n * 0.10, 0) THEN 'top10'
              WHEN place <= round_even(n * 0.30, 0) THEN 'top30' ELSE 'top60' END AS tier
  FROM placed),
moves AS (
  SELECT COALESCE(now.y, before.y - 1) AS years_ago, COALESCE(before.tier, 'none') AS tier_before,
         COALESCE(now.tier, 'none') AS tier_now, before.spent AS spent_before, now.spent AS spent_now
  FROM tiers AS before FULL JOIN tiers AS now
    ON before.CustomerID = now.CustomerID AND before.y = now.y + 1)
SELECT years_ago, tier_before, tier_now, count(*) AS consumers,
       COALESCE(sum(spent_before), 0) AS revenue_before, COALESCE(sum(spent_now), 0) AS revenue_now
FROM moves WHERE years_ago >= 0 AND years_ago < (SELECT max(y) FROM tiers) GROUP BY 1, 2, 3
""")
MUNICIPALITY_MARKET_REPORT_SQL = _sql("""
WITH buyers AS (
  SELECT CustomerID, total_price, churned FROM consumer_rhythm JOIN churn_labels USING (CustomerID))
SELECT nullif(lower(trim(c.municipality)), '') AS municipality, count(c.CustomerID) AS registered,
       count(b.CustomerID) AS consumers, COALESCE(sum(b.total_price), 0) AS revenue,
       count(*) FILTER (b.churned = 'churned') AS churned,
       count(*) FILTER (b.churned = 'churned') / nullif(count(b.CustomerID), 0) AS churn_rate,
       avg(c.distance) FILTER (c.distance >= 0 AND NOT isnan(c.distance)) AS mean_distance
FROM clean_customers c FULL JOIN buyers b USING (CustomerID) GROUP BY 1
""")

# The customer features as a view, shared by the segmentation SQL below.
_SEGMENT_VIEWS_BODY = """
, seg_in AS (
  SELECT CustomerID, customer_rank, total_price, price_per_transaction, unique_transactions,
         number_discounts, avg_days_between, ProductPrice_yearly_mean, Quantity_yearly_mean,
         distance, age, is_male, churned, most_purchased_season, most_purchased_product_type,
         most_Brand_premium, most_Brand_internal
  FROM customer_features),
cats AS (
  SELECT CustomerID, col, val FROM seg_in
  UNPIVOT (val FOR col IN (churned, most_purchased_season, most_purchased_product_type,
                           most_Brand_premium, most_Brand_internal))),
vocab AS (SELECT DISTINCT col, val FROM cats),
numeric_brands AS (
  SELECT col FROM vocab WHERE col IN ('most_Brand_premium', 'most_Brand_internal')
  GROUP BY col HAVING bool_and(val IN ('0', '1'))),
nums AS (
  SELECT CustomerID, customer_rank, feature, value
  FROM (
    SELECT CustomerID, customer_rank,
           CAST(total_price AS DOUBLE) AS total_price,
           CAST(price_per_transaction AS DOUBLE) AS price_per_transaction,
           CAST(unique_transactions AS DOUBLE) AS unique_transactions,
           CAST(number_discounts AS DOUBLE) AS number_discounts,
           CAST(avg_days_between AS DOUBLE) AS avg_days_between,
           CAST(ProductPrice_yearly_mean AS DOUBLE) AS ProductPrice_yearly_mean,
           CAST(Quantity_yearly_mean AS DOUBLE) AS Quantity_yearly_mean,
           CAST(distance AS DOUBLE) AS distance, CAST(age AS DOUBLE) AS age,
           CAST(is_male AS DOUBLE) AS is_male
    FROM seg_in) AS n
  UNPIVOT INCLUDE NULLS (value FOR feature IN (total_price, price_per_transaction,
    unique_transactions, number_discounts, avg_days_between, ProductPrice_yearly_mean,
    Quantity_yearly_mean, distance, age, is_male))),
segment_indicators AS (
  SELECT CustomerID, customer_rank, feature, value FROM nums
  UNION ALL
  SELECT s.CustomerID, s.customer_rank, v.col || '_' || v.val,
         CASE WHEN c.val IS NOT NULL THEN 1.0 ELSE 0.0 END
  FROM seg_in s CROSS JOIN vocab v
  LEFT JOIN cats c ON c.CustomerID = s.CustomerID AND c.col = v.col AND c.val = v.val
  WHERE v.col NOT IN (SELECT col FROM numeric_brands)
  UNION ALL
  SELECT s.CustomerID, s.customer_rank, b.col,
         CAST(CASE b.col WHEN 'most_Brand_premium' THEN s.most_Brand_premium
                         ELSE s.most_Brand_internal END AS DOUBLE)
  FROM seg_in s CROSS JOIN numeric_brands b),
scaler_statistics AS (
  SELECT feature, avg(value) AS mean, stddev_pop(value) AS stddev
  FROM segment_indicators WHERE customer_rank = 'top10' GROUP BY feature),
scaled_features AS (
  SELECT i.CustomerID, i.customer_rank, i.feature,
         COALESCE((i.value - s.mean) / CASE WHEN s.stddev = 0 THEN 1 ELSE s.stddev END, 0.0)
           AS z
  FROM segment_indicators i JOIN scaler_statistics s USING (feature))
"""


def _segment_sql(select: str) -> str:
    base = with_views(FEATURE_VIEWS, "").strip()
    return f"{base}{_SEGMENT_VIEWS_BODY}\n{select}\n"


SEGMENT_INDICATORS_SQL = _segment_sql("SELECT * FROM segment_indicators")
SCALER_STATISTICS_SQL = _segment_sql("SELECT * FROM scaler_statistics")
SCALED_FEATURES_SQL = _segment_sql("SELECT * FROM scaled_features")

# The back-test is the churn SQL over the lines dated at or before the judgement date.
CHURN_LABELS_AS_OF_SQL = with_views(
    FEATURE_VIEWS,
    "SELECT c.CustomerID, a.as_of_date, c.churned FROM churn_labels c CROSS JOIN as_of a",
).replace(
    "FROM shop_lines",
    "FROM (SELECT * FROM shop_lines WHERE TransactionDate <= TIMESTAMP "
    f"'{DEFAULT_BACKTEST_DATE:%Y-%m-%d %H:%M:%S}') AS shop_lines",
)
