"""A fitted segmentation kept on disk, and consumers placed in its segments without a new fit."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators import segmentation as seg
from retailscope.plans.segments import SegmentModel
from retailscope.sources import storage


def save_segments(model: SegmentModel, path: str) -> None:
    """Write category values, scaler statistics and the lettered groups with their means under ``path``.

    The folder must be new. The tables hold some rows per feature and group,
    however many consumers the model was fitted on.
    """
    spark = model.features.sparkSession
    values = [(c, v) for c, vs in model.space.vocabulary.items() for v in vs]
    spark.createDataFrame(values, "feature string, value string").coalesce(1).write.parquet(storage.join(path, "vocabulary"))
    model.statistics_frame().coalesce(1).write.parquet(storage.join(path, "scaler"))
    model.centroids().coalesce(1).write.parquet(storage.join(path, "groups"))


@dataclass(frozen=True)
class SavedSegments:
    """The segments of an earlier run: feature space, scaler statistics, and each tier's groups by letter."""

    space: seg.FeatureSpace
    statistics: list[tuple[float, float]]
    groups: dict[str, dict[str, list[float]]]

    def place(self, features: DataFrame) -> DataFrame:
        """CustomerID, customer_rank and cluster: the nearest group of the consumer's tier, ties to the earlier letter.

        Features are standardized with the saved statistics; category values that
        the model has not seen set no indicator. A tier without groups gives null.
        """
        matrix = seg.indicator_matrix(seg.segment_inputs(features), self.space)
        scaled = seg.standardize(matrix, self.space, self.statistics)
        cluster = F.lit(None).cast("string")
        for tier, groups in self.groups.items():
            letters = F.array(*map(F.lit, groups))
            nearest = seg.nearest_centre(self.space.slots, list(groups.values()))
            cluster = F.when(F.col("customer_rank") == tier, letters[nearest]).otherwise(cluster)
        return scaled.select("CustomerID", "customer_rank", cluster.alias("cluster"))


def read_segments(spark: SparkSession, path: str) -> SavedSegments:
    """The segments saved under ``path``."""
    vocabulary: dict[str, list[str]] = {c: [] for c in seg.CATEGORICAL_FEATURES}
    for row in spark.read.parquet(storage.join(path, "vocabulary")).orderBy("feature", "value").collect():
        vocabulary[row["feature"]].append(row["value"])
    space = seg.space_of(vocabulary)
    scaler = {r["feature"]: (r["mean"], r["stddev"]) for r in spark.read.parquet(storage.join(path, "scaler")).collect()}
    means: dict[tuple[str, str], dict[str, float]] = {}
    for r in spark.read.parquet(storage.join(path, "groups")).collect():
        means.setdefault((r["customer_rank"], r["cluster"]), {})[r["feature"]] = r["centroid"]
    groups: dict[str, dict[str, list[float]]] = {}
    # Shorter names first: after Cluster Z comes Cluster AA.
    for tier, letter in sorted(means, key=lambda k: (len(k[1]), k[1])):
        groups.setdefault(tier, {})[letter] = [means[tier, letter][name] for name in space.names]
    return SavedSegments(space, [scaler[name] for name in space.names], groups)


def moves(placed: DataFrame, before: DataFrame) -> DataFrame:
    """Today's consumers with their group now and, null for newcomers, the one they had when the model was fitted."""
    previous = before.select("CustomerID", F.col("cluster").alias("previous_cluster"))
    return placed.join(previous, "CustomerID", "left")
