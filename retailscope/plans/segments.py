"""The segmentation job: k-means clusters inside each revenue tier.

``SegmentModel`` holds the encoded, standardised and clustered consumers of
one run, so that the segment table, its centroids and its profiles all
describe the same clustering.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailscope.config import DEFAULT, Params
from retailscope.functions.expressions import exact_sum
from retailscope.operators import segmentation as seg

SEGMENT_OUTPUT = [*seg.SEGMENT_COLUMNS, "cluster"]


@dataclass
class SegmentModel:
    """Segmentation of a customer features table.

    per_tier_scaler=False standardises every tier with top10's statistics;
    True uses each tier's own statistics.
    """

    features: DataFrame
    params: Params = DEFAULT
    per_tier_scaler: bool = False

    @cached_property
    def inputs(self) -> DataFrame:
        """Segment columns of every consumer, laid out by CustomerID and checkpointed.

        The feature plan runs once; the vocabulary, scaler, k-means rounds and
        the final table all re-read this checkpoint.
        """
        return seg.prepare_for_clustering(seg.segment_inputs(self.features)).persist()

    @cached_property
    def space(self) -> seg.FeatureSpace:
        return seg.feature_space(self.inputs)

    @cached_property
    def matrix(self) -> DataFrame:
        return seg.indicator_matrix(self.inputs, self.space)

    @cached_property
    def statistics(self) -> list:
        return seg.scaler_statistics(self.matrix, self.space, self.params)

    @cached_property
    def scaled(self) -> DataFrame:
        if self.per_tier_scaler:
            if self.matrix.filter(F.col("customer_rank") == self.params.tier_names[0]).isEmpty():
                raise ValueError("the top10 tier is empty: the scaler cannot be fitted")
            stats = seg.per_tier_statistics(self.matrix, self.space)
            return seg.standardize_per_tier(self.matrix, self.space, stats)
        return seg.standardize(self.matrix, self.space, self.statistics)

    @cached_property
    def prepared(self) -> DataFrame:
        return self.scaled

    @cached_property
    def clustered(self) -> DataFrame:
        rows, _ = seg.cluster_tiers(self.prepared, self.space, self.params)
        return seg.letter_clusters(rows, self.params)

    @cached_property
    def segments(self) -> DataFrame:
        """The 16 unscaled segment columns, the key and the cluster letter."""
        return self.clustered.select(SEGMENT_OUTPUT)

    def release(self) -> None:
        """Drop the cached copy of the inputs (the checkpoint files stay readable)."""
        self.inputs.unpersist()

    def indicators_long(self) -> DataFrame:
        return seg.to_long(self.matrix, self.space, ["CustomerID", "customer_rank"], "value")

    def scaled_long(self) -> DataFrame:
        return seg.to_long(self.scaled, self.space, ["CustomerID", "customer_rank"], "z")

    def statistics_frame(self) -> DataFrame:
        return seg.statistics_frame(self.matrix, self.space, self.statistics)

    def centroids(self) -> DataFrame:
        return seg.centroids_long(self.clustered, self.space)

    def k_sweep(self, ks: range = range(1, 9)) -> DataFrame:
        return seg.k_sweep(self.prepared, self.space, ks, self.params)


def segment_profiles(segments: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """One row per cluster: size, revenue, rhythm, demographics, churn share, top season."""
    churned = F.when(F.col("churned") == "churned", 1.0).otherwise(0.0)
    return segments.groupBy("cluster").agg(
        F.first("customer_rank").alias("customer_rank"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("total_price").alias("revenue"),
        F.avg("total_price").alias("mean_total_price"),
        F.avg("price_per_transaction").alias("mean_price_per_transaction"),
        F.avg("avg_days_between").alias("mean_avg_days_between"),
        F.avg("age").alias("mean_age"),
        F.avg("distance").alias("mean_distance"),
        F.avg(F.col("is_male").cast("double")).alias("male_share"),
        F.avg(churned).alias("churn_share"),
        F.mode("most_purchased_season", True).alias("top_season"),
    )


def segment_revenue_at_risk(segments: DataFrame) -> DataFrame:
    """Per cluster: consumers, churned consumers, churn rate, revenue and the yearly
    revenue of its churned consumers, to size a retention campaign per segment."""
    is_churned = F.col("churned") == "churned"
    return segments.groupBy("customer_rank", "cluster").agg(
        F.count(F.lit(1)).alias("consumers"),
        F.count_if(is_churned).alias("churned"),
        (F.count_if(is_churned) / F.count(F.lit(1))).alias("churn_rate"),
        exact_sum("total_price").alias("revenue"),
        F.coalesce(
            exact_sum(F.when(is_churned, F.col("ProductPrice_yearly_mean"))), F.lit(0.0)
        ).alias("yearly_revenue_at_risk"),
    )
