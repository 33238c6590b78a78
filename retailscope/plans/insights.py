"""Jobs that look behind the customer figures: returns, survival, baskets and segment moves."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.expressions import timestamp_literal
from retailscope.operators import affinity, baskets, consumers, dashboard, presence, returns, rhythm, survival, towns
from retailscope.plans.catalog import model
from retailscope.plans.saved_segments import moves, read_segments, save_segments
from retailscope.plans.segments import SegmentModel
from retailscope.sources import storage


def return_matching(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every returned line with the purchase it most likely undoes and the days in between."""
    m = model(spark, tables_dir, stage=False)
    return returns.match_returns(m.clean, m.purchases)


def consumer_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of consumers still buying n months after their first purchase."""
    return survival.survival_curve(model(spark, tables_dir).recency)


def _consumer_purchases(m) -> DataFrame:
    return m.purchases.join(m.business_ids, "CustomerID", "left_anti")


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rules on products that consumers buy in one basket, with support, confidence and lift."""
    return baskets.product_rules(_consumer_purchases(model(spark, tables_dir, stage=False)))


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders of product categories that many consumers follow."""
    m = model(spark, tables_dir, stage=False)
    lines = _consumer_purchases(m).join(m.seasons.select("ProductID", "ProductCategory"), "ProductID")
    return baskets.category_sequences(lines, m.consumer_ids)


def segment_moves(spark: SparkSession, tables_dir: str, days: int = 180) -> DataFrame:
    """Today's consumers placed in the segments that were fitted ``days`` days ago, beside their segment of then.

    The segmentation of that day is fitted on the lines dated up to it, saved, and
    read back; today's consumers are placed in it without a new fit.
    """
    today = model(spark, tables_dir)
    now = rhythm.as_of_date(today.consumer_rows).first()["as_of_date"]
    if now is None:
        raise ValueError("there are no consumers to place")
    fitted = SegmentModel(today.until(timestamp_literal(now - dt.timedelta(days=days))).features)
    path = storage.work_dir(spark, "saved-segments")
    save_segments(fitted, path)
    return moves(read_segments(spark, path).place(today.features), fitted.segments)


def active_buyers(spark: SparkSession, tables_dir: str, lengths: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """Estimated distinct buyers of the last day, week, month and year on every date.

    The summaries of the sale dates are stored first; the sales lines are not read again.
    """
    daily = storage.stage_table(presence.daily_buyers(model(spark, tables_dir, stage=False).purchases), "daily-buyers")
    return presence.buyers_in_periods(daily, presence.running_periods(daily, lengths))


def town_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipality names that may be one town in two spellings, for a reader to judge."""
    return towns.name_variants(model(spark, tables_dir, stage=False).clean_customers)


def sales_dashboard_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, buyers and churned buyers for every filter that a dashboard on year, tier, season and category offers."""
    m = model(spark, tables_dir)
    lines = affinity.lines_with_products(consumers.consumer_transactions(m.purchases, m.business_ids), m.seasons)
    judged = m.tiered.select("CustomerID", "customer_rank").join(m.recency.select("CustomerID", "churned"), "CustomerID")
    return dashboard.sales_cube(lines, judged)


def discount_loyalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether consumers won with a discount return within a year and spend as much as the others."""
    m = model(spark, tables_dir, stage=False)
    return dashboard.discount_loyalty(consumers.consumer_transactions(m.purchases, m.business_ids))
