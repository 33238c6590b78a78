"""Segmentation of consumers inside each revenue tier.

Steps: pick the 16 segment columns; encode categories as 0/1 indicators with
one vocabulary for all tiers; standardise every feature with the mean and
population deviation of the top10 tier; run k-means per tier; letter the
clusters by descending mean revenue.

Only bounded data reaches the driver: the vocabulary (category values, a
handful per column), the scaler statistics (two numbers per feature) and the
centroids (k per tier). Every pass over consumers is a distributed job; the
k-means input is checkpointed once so iterations re-read it instead of the
feature plan.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from retailscope.config import DEFAULT, Params
from retailscope.sources import storage

NUMERIC_FEATURES = [
    "total_price",
    "price_per_transaction",
    "unique_transactions",
    "number_discounts",
    "avg_days_between",
    "ProductPrice_yearly_mean",
    "Quantity_yearly_mean",
    "distance",
    "age",
    "is_male",
]
CATEGORICAL_FEATURES = [
    "churned",
    "most_purchased_season",
    "most_purchased_product_type",
    "most_Brand_premium",
    "most_Brand_internal",
]
BRAND_FLAGS = ["most_Brand_premium", "most_Brand_internal"]
SEGMENT_COLUMNS = ["CustomerID", *NUMERIC_FEATURES, "customer_rank", *CATEGORICAL_FEATURES]


def segment_inputs(features: DataFrame) -> DataFrame:
    """The key, ten numeric columns, the tier and five categorical columns."""
    return features.select(SEGMENT_COLUMNS)


@dataclass(frozen=True)
class FeatureSpace:
    """Names and expressions of the numeric clustering features, in output order, and the category values behind them."""

    names: tuple[str, ...]
    exprs: tuple[Column, ...]
    vocabulary: dict[str, list[str]]

    @property
    def slots(self) -> list[str]:
        """Internal column names of the features (names may hold any text)."""
        return [f"_f{i}" for i in range(len(self.names))]


def feature_space(inputs: DataFrame) -> FeatureSpace:
    """The features of all category values that the consumers take, so that every tier has the same columns."""
    row = inputs.agg(
        *[F.array_sort(F.collect_set(c)).alias(c) for c in CATEGORICAL_FEATURES]
    ).first()
    return space_of({c: list(row[c] or []) for c in CATEGORICAL_FEATURES})


def space_of(vocabulary: dict[str, list[str]]) -> FeatureSpace:
    """Numeric features plus one indicator per category value of the vocabulary.

    A brand flag holding only '0' and '1' stays one numeric feature, where any
    other text counts as null.
    """
    names: list[str] = []
    exprs: list[Column] = []
    for c in NUMERIC_FEATURES:
        names.append(c)
        exprs.append(F.col(c).cast("double"))
    for c in CATEGORICAL_FEATURES:
        if c in BRAND_FLAGS and set(vocabulary[c]) <= {"0", "1"}:
            names.append(c)
            exprs.append(F.col(c).try_cast("double"))
            continue
        for value in vocabulary[c]:
            names.append(f"{c}_{value}")
            exprs.append(F.when(F.col(c) == value, F.lit(1.0)).otherwise(F.lit(0.0)))
    return FeatureSpace(tuple(names), tuple(exprs), vocabulary)


def indicator_matrix(inputs: DataFrame, space: FeatureSpace) -> DataFrame:
    """Wide form: the input columns, total_price as ``_revenue`` and one slot column per feature."""
    return inputs.select(
        "*",
        F.col("total_price").alias("_revenue"),
        *[e.alias(s) for e, s in zip(space.exprs, space.slots)],
    )


def to_long(wide: DataFrame, space: FeatureSpace, keys: list[str], value: str) -> DataFrame:
    """One row per key and feature: (``keys``..., feature, ``value``)."""
    entries = F.array(
        *[
            F.struct(F.lit(n).alias("feature"), F.col(s).alias(value))
            for n, s in zip(space.names, space.slots)
        ]
    )
    return wide.select(*keys, F.inline(entries))


def scaler_statistics(matrix: DataFrame, space: FeatureSpace, params: Params = DEFAULT) -> list:
    """Mean and population deviation of each feature over the top10 tier, as Python floats."""
    top10 = matrix.filter(F.col("customer_rank") == params.tier_names[0])
    row = top10.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.avg(s).alias(f"m{s}") for s in space.slots],
        *[F.stddev_pop(s).alias(f"d{s}") for s in space.slots],
    ).first()
    if row["_n"] == 0:
        raise ValueError("the top10 tier is empty: the scaler cannot be fitted")
    return [(row[f"m{s}"], row[f"d{s}"]) for s in space.slots]


def per_tier_statistics(matrix: DataFrame, space: FeatureSpace) -> dict[str, list]:
    """Mean and population deviation of each feature within each tier."""
    rows = matrix.groupBy("customer_rank").agg(
        *[F.avg(s).alias(f"m{s}") for s in space.slots],
        *[F.stddev_pop(s).alias(f"d{s}") for s in space.slots],
    ).collect()
    return {
        r["customer_rank"]: [(r[f"m{s}"], r[f"d{s}"]) for s in space.slots] for r in rows
    }


def statistics_frame(matrix: DataFrame, space: FeatureSpace, stats: list) -> DataFrame:
    spark = matrix.sparkSession
    return spark.createDataFrame(
        [(n, m, d) for n, (m, d) in zip(space.names, stats)],
        "feature string, mean double, stddev double",
    )


def _z(slot: str, mean, dev) -> Column:
    if mean is None or dev is None:
        return F.lit(0.0)
    scale = dev if dev != 0 else 1.0
    return F.coalesce((F.col(slot) - F.lit(mean)) / F.lit(scale), F.lit(0.0))


def standardize(matrix: DataFrame, space: FeatureSpace, stats: list) -> DataFrame:
    """z = (value - mean) / deviation; deviation 0 counts as 1; null value or statistics give 0."""
    return matrix.withColumns({s: _z(s, m, d) for s, (m, d) in zip(space.slots, stats)})


def standardize_per_tier(matrix: DataFrame, space: FeatureSpace, stats: dict[str, list]) -> DataFrame:
    cols = {}
    for i, s in enumerate(space.slots):
        expr = F.lit(0.0)
        for tier, tier_stats in stats.items():
            m, d = tier_stats[i]
            expr = F.when(F.col("customer_rank") == tier, _z(s, m, d)).otherwise(expr)
        cols[s] = expr
    return matrix.withColumns(cols)


def _sq_dist(slots: list[str], center: list[float]) -> Column:
    """Squared Euclidean distance of a row's features to a centre.

    Same terms and order as in ``_nearest_index``, so both give the same groups.
    """
    total = F.lit(0.0)
    for s, v in zip(slots, center):
        d = F.col(s) - F.lit(float(v))
        total = total + d * d
    return total


def nearest_centre(slots: list[str], centers: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean distance; ties to the lower index)."""
    dists = []
    for j, c in enumerate(centers):
        dists.append(F.struct(_sq_dist(slots, c).alias("d"), F.lit(j).alias("j")))
    if len(dists) == 1:
        return F.lit(0)
    return F.least(*dists)["j"]


def _nearest_index(centers: list[list[float]]) -> Callable[[list[np.ndarray]], np.ndarray]:
    """A function from feature columns to the index of each row's nearest centre (ties to the lower index)."""

    def nearest(columns: list[np.ndarray]) -> np.ndarray:
        distances = np.zeros((len(centers), len(columns[0])))
        for total, center in zip(distances, centers):
            for column, value in zip(columns, center):
                d = column - value
                total += d * d
        return distances.argmin(axis=0)

    return nearest


def _group_means(rows: DataFrame, slots: list[str], centers: list[list[float]]) -> dict[int, list[float]]:
    """Mean of the rows nearest to each centre; a centre without rows has none. One row per task and centre is collected."""
    nearest, k, width = _nearest_index(centers), len(centers), len(slots)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(k, np.int64), np.zeros((width, k))
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            group = nearest(columns)
            counts += np.bincount(group, minlength=k)
            sums += [np.bincount(group, c, k) for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(counts), pa.array(sums.T.tolist(), pa.list_(pa.float64()))], names=["n", "sums"])

    parts = rows.select(*slots).mapInArrow(add_up, "n long, sums array<double>").collect()
    counts = np.array([p["n"] for p in parts]).reshape(-1, k).sum(axis=0)
    sums = np.array([p["sums"] for p in parts]).reshape(-1, k, width).sum(axis=0)
    return {j: (sums[j] / counts[j]).tolist() for j in range(k) if counts[j]}


def _lloyd_until_stable(
    rows: DataFrame, slots: list[str], centers: list[list[float]]
) -> list[list[float]]:
    """Lloyd iterations until the assignment no longer changes.

    Each round is one distributed job that assigns every row to its nearest
    centre and averages the members of each cluster. An unchanged assignment has
    unchanged means, so the rounds end when no centre moves; then every row is
    nearest to the mean of its own cluster. An emptied cluster is re-seeded with the row farthest from its centre, so the rows need
    at least as many distinct points as there are centres. The cost falls in
    every round that moves a centre, so the rounds end.
    """
    while True:
        stats = _group_means(rows, slots, centers)
        moved = [stats[j] if j in stats else _farthest_row(rows, slots, centers) for j in range(len(centers))]
        if len(stats) == len(centers) and all(
            math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
            for new, old in zip(moved, centers)
            for a, b in zip(new, old)
        ):
            return moved
        centers = moved


def _farthest_row(rows: DataFrame, slots: list[str], centers: list[list[float]]) -> list[float]:
    if len(centers) > 1:
        nearest_d = F.least(*[_sq_dist(slots, c) for c in centers])
    else:
        nearest_d = _sq_dist(slots, centers[0])
    best = rows.agg(F.max_by(F.array(*[F.col(s) for s in slots]), nearest_d).alias("p")).first()
    return [float(v) for v in best["p"]]


def prepare_for_clustering(inputs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Fix the row layout (hash by CustomerID, sorted by tier and CustomerID) and checkpoint it.

    k-means samples per partition, so a fixed layout makes a seeded run
    repeatable; the checkpoint lets every iteration re-read the rows. The rows of a
    tier lie together, so that reading one tier skips most of the others.
    """
    spark = inputs.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = inputs.repartition(n, "CustomerID").sortWithinPartitions("customer_rank", "CustomerID")
    return storage.reliable_checkpoint(laid_out)


def fit_tier(
    rows: DataFrame, slots: list[str], k: int, seed: int, max_iter: int
) -> list[list[float]]:
    """k-means|| start and Lloyd iterations in MLlib until no centre moves (tolerance 0),
    then rounds of our own until the assignment is confirmed stable."""
    if k == 1:
        means = rows.agg(*[F.avg(s).alias(s) for s in slots]).first()
        return [[float(means[s]) for s in slots]]
    vectors = VectorAssembler(inputCols=slots, outputCol="_features").transform(rows)
    model = KMeans(
        k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="_features", predictionCol="_pred"
    ).fit(vectors)
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centers) < k:
        centers += [_farthest_row(rows, slots, centers) for _ in range(k - len(centers))]
    return _lloyd_until_stable(rows, slots, centers)


def cluster_tiers(
    prepared: DataFrame, space: FeatureSpace, params: Params = DEFAULT
) -> tuple[DataFrame, dict[str, list[list[float]]]]:
    """Cluster each tier; returns rows with ``_cluster`` (0..k-1) and the centres per tier.

    A tier has min(k, its size) clusters. Where it has fewer distinct points, the
    rows with the smallest CustomerIDs among repeated points become clusters of
    their own.
    """
    slots = space.slots
    counted = prepared.groupBy("customer_rank").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(F.xxhash64(*slots)).alias("points")
    ).collect()
    sizes = {r["customer_rank"]: r["n"] for r in counted}
    about = {r["customer_rank"]: r["points"] for r in counted}

    def fit(tier: str) -> list[list[float]]:
        k = points = min(params.clusters_per_tier, sizes[tier])
        tier_rows = prepared.filter(F.col("customer_rank") == tier)
        # The points are counted exactly only where they may be fewer than the clusters.
        if about[tier] < 10 * k:
            points = tier_rows.select(*slots).distinct().limit(k).count()
        return fit_tier(tier_rows, slots, points, params.kmeans_seed, params.kmeans_max_iter)

    # Tiers are independent: their jobs are submitted concurrently.
    present = [t for t in params.tier_names if sizes.get(t, 0) > 0]
    with ThreadPoolExecutor(max_workers=max(1, len(present))) as pool:
        centers = dict(zip(present, pool.map(fit, present)))
    labelled = _with_nearest(prepared, slots, centers)
    label = F.col("_cluster")
    for tier, cs in centers.items():
        missing = min(params.clusters_per_tier, sizes[tier]) - len(cs)
        if missing:
            alike = Window.partitionBy("_cluster").orderBy("CustomerID")
            apart = (
                labelled.filter(F.col("customer_rank") == tier)
                .select("CustomerID", "_cluster")
                .withColumn("_place", F.row_number().over(alike))
                .filter((F.col("_place") > 1) & (F.col("_place") <= missing + 1))
                .orderBy("CustomerID")
                .limit(missing)
                .collect()
            )
            for row in apart:
                label = F.when(F.col("CustomerID") == row["CustomerID"], len(cs)).otherwise(label)
                cs.append(cs[row["_cluster"]])
    return labelled.withColumn("_cluster", label.cast("int")), centers


def _with_nearest(rows: DataFrame, slots: list[str], centers: dict[str, list[list[float]]]) -> DataFrame:
    """Adds ``_cluster``, the index of the nearest centre of the row's tier."""
    finders = {tier: _nearest_index(list(cs)) for tier, cs in centers.items()}

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiers = batch.column("customer_rank").to_numpy(zero_copy_only=False)
            columns = [batch.column(s).to_numpy(zero_copy_only=False) for s in slots]
            found = np.full(len(batch), -1, np.int32)
            for tier, nearest in finders.items():
                at = np.flatnonzero(tiers == tier)
                found[at] = nearest([c[at] for c in columns])
            yield batch.append_column("_cluster", pa.array(found, mask=found < 0))

    return rows.mapInArrow(label, StructType([*rows.schema.fields, *StructType().add("_cluster", IntegerType()).fields]))


def letter_clusters(clustered: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Letters per tier by descending mean revenue, ties by the smallest CustomerID.

    top10 gets A, B, C; top30 D, E, F; top60 G, H, I (for k = 3).
    """
    k = params.clusters_per_tier
    order = clustered.groupBy("customer_rank", "_cluster").agg(
        F.avg("_revenue").alias("mean_revenue"), F.min("CustomerID").alias("first_id")
    ).collect()
    names: dict[tuple[str, int], str] = {}
    for t_index, tier in enumerate(params.tier_names):
        groups = sorted(
            (r for r in order if r["customer_rank"] == tier),
            key=lambda r: (-r["mean_revenue"], r["first_id"]),
        )
        for position, r in enumerate(groups):
            names[(tier, r["_cluster"])] = "Cluster " + _letter(t_index * k + position)
    mapping = F.lit(None).cast("string")
    for (tier, cluster), name in names.items():
        mapping = F.when(
            (F.col("customer_rank") == tier) & (F.col("_cluster") == cluster), F.lit(name)
        ).otherwise(mapping)
    return clustered.withColumn("cluster", mapping)


def _letter(i: int) -> str:
    """A to Z, then AA, AB and so on."""
    return (_letter(i // 26 - 1) if i >= 26 else "") + chr(ord("A") + i % 26)


def centroids_long(clustered: DataFrame, space: FeatureSpace) -> DataFrame:
    """Mean z per cluster and feature, with the cluster's member count."""
    wide = clustered.groupBy("customer_rank", "cluster").agg(
        F.count(F.lit(1)).alias("members"), *[F.avg(s).alias(s) for s in space.slots]
    )
    return to_long(wide, space, ["customer_rank", "cluster", "members"], "centroid").select(
        "customer_rank", "cluster", "feature", "centroid", "members"
    )


def k_sweep(
    prepared: DataFrame, space: FeatureSpace, ks: range, params: Params = DEFAULT
) -> DataFrame:
    """Within-cluster sum of squared distances for each tier and k (seeded k-means).

    The rows are read from ``prepared`` by every k. MLlib caches them itself as
    dense blocks; it would leave out the blocks, and unpack every row in every
    round, if they came cached. The cost is MLlib's training cost (k = 1 is the
    spread around the mean).
    """
    slots = space.slots
    sizes = {
        r["customer_rank"]: r["n"]
        for r in prepared.groupBy("customer_rank").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    rows = []
    for tier in params.tier_names:
        n = sizes.get(tier, 0)
        if n == 0:
            continue
        tier_rows = prepared.filter(F.col("customer_rank") == tier)
        vectors = (
            VectorAssembler(inputCols=slots, outputCol="_features")
            .transform(tier_rows)
            .select("_features", *slots)
        )

        def cost_of(k: int) -> tuple[str, int, int, float]:
            if k == 1:
                means = vectors.agg(*[F.avg(s).alias(s) for s in slots]).first()
                center = [float(means[s]) for s in slots]
                cost = vectors.agg(F.sum(_sq_dist(slots, center)).alias("c")).first()["c"]
            else:
                model = KMeans(
                    k=k,
                    seed=params.kmeans_seed,
                    maxIter=params.kmeans_max_iter,
                    featuresCol="_features",
                    predictionCol="_pred",
                ).fit(vectors)
                cost = model.summary.trainingCost
            return tier, k, int(n), float(cost)

        with ThreadPoolExecutor(max_workers=4) as pool:
            rows.extend(pool.map(cost_of, [k for k in ks if k <= n]))
    return prepared.sparkSession.createDataFrame(
        rows, "customer_rank string, k int, customers bigint, within_cluster_cost double"
    )
