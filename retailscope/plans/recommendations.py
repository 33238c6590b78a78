"""Recommendation run: lists for every consumer, and how well such lists foresee purchases."""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.expressions import timestamp_literal
from retailscope.operators import consumers, recommend
from retailscope.plans.catalog import model
from retailscope.sources import storage


@dataclass
class RecommendationRun:
    """``lists`` as written under ``path``; ``found`` and ``found_by_popularity`` are NaN if nothing was bought later."""

    lists: DataFrame
    found: float
    found_by_popularity: float
    path: str


def recommendation_run(spark: SparkSession, tables_dir: str, out_dir: str, days: int = 180) -> RecommendationRun:
    """Ten new products for each consumer, from purchases up to ``days`` days before the latest one.

    The purchases since then judge the lists: the share of first-time purchases
    that they foresaw stands in ``quality.json`` beside them, with the share that
    the most bought products would have reached. With 0 days the lists are today's.
    """
    m = model(spark, tables_dir, stage=False)
    lines = storage.stage_table(
        consumers.consumer_transactions(m.purchases, m.business_ids).select("CustomerID", "ProductID", "TransactionDate"),
        "recommendation-lines",
    )
    latest = lines.agg(F.max("TransactionDate")).first()[0]
    if latest is None:
        raise ValueError("there are no consumers to advise")
    past = F.col("TransactionDate") <= timestamp_literal(latest - dt.timedelta(days=days))
    bought = storage.stage_table(recommend.bought_products(lines.filter(past), m.clean_products), "bought-products")
    popular = storage.stage_table(recommend.product_popularity(bought), "product-popularity")
    path = storage.join(out_dir, "lists")
    recommend.recommend(bought, popular, lines.filter(past)).write.parquet(path)
    lists = spark.read.parquet(path)
    found, by_popularity = recommend.shares_found(lists, bought, popular, lines.filter(~past))
    shares = {"share_found": found, "share_found_by_popularity": by_popularity, "days": days}
    storage.publish_marker(spark, storage.join(out_dir, "quality.json"), json.dumps(shares))
    return RecommendationRun(lists, found, by_popularity, path)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten products for each consumer that it had not bought half a year before the latest purchase."""
    return recommendation_run(spark, tables_dir, storage.work_dir(spark, "recommendations")).lists
