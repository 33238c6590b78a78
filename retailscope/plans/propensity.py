"""Churn propensity: a classifier trained on features known before a cutoff.

The cutoff T is the dataset's as-of date minus a horizon (180 days by
default). Features are the customer features computed from the lines dated
at or before T only; the label says whether that consumer bought nothing
(as a consumer) after T. Customers whose id is divisible by 5 are held out
from training and measure the model (ROC AUC). The label never enters the
feature vector.

Training and scoring are MLlib jobs over the per-customer table; the fitted
pipeline and a metrics file are saved under the output folder.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.functions.expressions import timestamp_literal
from retailscope.config import DEFAULT, Params
from retailscope.operators import consumers
from retailscope.plans.features import CustomerModel
from retailscope.sources import storage, tables

PREDICTORS = [
    "total_price",
    "price_per_transaction",
    "number_transactions",
    "number_of_days",
    "median_days_between",
    "max_days_between",
    "min_days_between",
    "unique_transactions",
    "total_discount",
    "number_discounts",
    "avg_days_between",
    "since_last",
    "since_first",
    "transactions_over_time",
    "revenue_over_time",
    "ProductPrice_yearly_mean",
    "Quantity_yearly_mean",
    "distance",
    "age",
    "is_male",
]


@dataclass
class PropensityResult:
    scores: DataFrame
    holdout_auc: float
    model_path: str


def _design(features: DataFrame) -> DataFrame:
    """Predictors as doubles; a missing demographic becomes -1 with a presence flag."""
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in PREDICTORS]
    flags = [
        F.col(c).isNotNull().cast("double").alias(f"has_{c}") for c in ("distance", "age", "is_male")
    ]
    rule = (F.col("churned") == "churned").cast("double").alias("rule_churned")
    return features.select("CustomerID", *cols, *flags, rule)


def churn_propensity(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str,
    horizon_days: int = 180,
    params: Params = DEFAULT,
    seed: int = 11,
) -> PropensityResult:
    """Fits and saves the model; every training gets a folder of its own under ``out_dir``."""
    out_dir = storage.join(out_dir, uuid.uuid4().hex)
    full = CustomerModel(*_raw(spark, tables_dir), params=params, distinct_gap_median=False)
    as_of = full.as_of.first()["as_of_date"]
    if as_of is None:
        raise ValueError("no consumer purchase: the cutoff cannot be placed")
    cutoff = timestamp_literal(as_of) - F.expr(f"INTERVAL {int(horizon_days)} DAYS")

    past = full.until(cutoff)
    later = consumers.consumer_transactions(full.partials, full.business_ids).filter(
        F.col("TransactionDate") > cutoff
    )
    active_after = later.select("CustomerID").distinct().withColumn("_active", F.lit(1))
    design = (
        _design(past.features)
        .join(active_after, "CustomerID", "left")
        .withColumn("label", F.when(F.col("_active").isNull(), 1).otherwise(0).cast("int"))
        .drop("_active")
    )
    design = storage.reliable_checkpoint(design)
    inputs = [c for c in design.columns if c not in ("CustomerID", "label")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="x"),
            GBTClassifier(featuresCol="x", labelCol="label", maxIter=40, maxDepth=4, seed=seed),
        ]
    )
    holdout = (F.col("CustomerID") % 5) == 0
    fitted = pipeline.fit(design.filter(~holdout))
    model_path = storage.join(out_dir, "model")
    fitted.write().overwrite().save(model_path)

    scored = fitted.transform(design).select(
        "CustomerID",
        vector_to_array("probability")[1].alias("churn_probability"),
        "label",
        "rawPrediction",
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored.filter(holdout))
    metrics = {"holdout_roc_auc": auc, "horizon_days": horizon_days}
    storage.publish_marker(spark, storage.join(out_dir, "metrics.json"), json.dumps(metrics))
    return PropensityResult(scored.drop("rawPrediction"), auc, model_path)


def _raw(spark: SparkSession, tables_dir: str):
    t = tables.read_tables(spark, tables_dir)
    return t[tables.LINES_TABLE], t[tables.PRODUCTS_TABLE], t[tables.CUSTOMERS_TABLE]


def churn_propensity_model_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every consumer at the cutoff; the model and AUC are saved in a fresh folder."""
    result = churn_propensity(spark, tables_dir, storage.work_dir(spark, "churn-propensity"))
    return result.scores
