"""Segmentation: scaler rules, shared vocabulary, cluster laws and lettering.

Feature rows here are made up for the tests; only the columns the
segmentation reads are filled in.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailscope.config import Params
from retailscope.operators import segmentation as seg
from retailscope.operators.segmentation import NUMERIC_FEATURES, SEGMENT_COLUMNS
from retailscope.plans.catalog import model
from retailscope.plans.segments import SegmentModel, segment_profiles

SCHEMA = (
    "CustomerID long, total_price double, price_per_transaction double, "
    "unique_transactions long, number_discounts long, avg_days_between double, "
    "ProductPrice_yearly_mean double, Quantity_yearly_mean double, distance double, "
    "age double, is_male int, customer_rank string, churned string, "
    "most_purchased_season string, most_purchased_product_type string, "
    "most_Brand_premium string, most_Brand_internal string"
)


def row(cid, tier, price=1.0, season="summer", **over):
    base = dict(
        CustomerID=cid,
        total_price=price,
        price_per_transaction=10.0,
        unique_transactions=1,
        number_discounts=0,
        avg_days_between=5.0,
        ProductPrice_yearly_mean=10.0,
        Quantity_yearly_mean=1.0,
        distance=1.0,
        age=30.0,
        is_male=0,
        customer_rank=tier,
        churned="churned",
        most_purchased_season=season,
        most_purchased_product_type="women",
        most_Brand_premium="0",
        most_Brand_internal="1",
    )
    base.update(over)
    return tuple(base[c] for c in SEGMENT_COLUMNS)


def z_of(model_: SegmentModel, feature: str) -> dict[int, float]:
    rows = model_.scaled_long().filter(F.col("feature") == feature).collect()
    return {r.CustomerID: r.z for r in rows}


def test_scaler_uses_top10_statistics(spark):
    rows = [row(1, "top10", 1.0), row(2, "top10", 2.0), row(3, "top10", 3.0), row(4, "top30", 4.0)]
    s = SegmentModel(spark.createDataFrame(rows, SCHEMA))
    z = z_of(s, "total_price")
    assert [round(z[i], 6) for i in (1, 2, 3, 4)] == [-1.224745, 0.0, 1.224745, 2.44949]


def test_constant_column_scales_by_one(spark):
    rows = [row(i, "top10", age=5.0) for i in (1, 2, 3)] + [row(4, "top30", age=7.0)]
    s = SegmentModel(spark.createDataFrame(rows, SCHEMA))
    z = z_of(s, "age")
    assert [z[i] for i in (1, 2, 3, 4)] == [0.0, 0.0, 0.0, 2.0]


def test_null_value_scales_to_zero(spark):
    rows = [row(1, "top10", age=20.0), row(2, "top10", age=40.0), row(3, "top30", age=None)]
    s = SegmentModel(spark.createDataFrame(rows, SCHEMA))
    assert z_of(s, "age")[3] == 0.0


def test_one_vocabulary_for_all_tiers(spark):
    rows = [row(1, "top10"), row(2, "top10"), row(3, "top30"), row(4, "top60", season="basics")]
    s = SegmentModel(spark.createDataFrame(rows, SCHEMA))
    per_customer = (
        s.indicators_long().groupBy("CustomerID").agg(F.sort_array(F.collect_list("feature")).alias("f"))
    ).collect()
    vocabularies = {tuple(r.f) for r in per_customer}
    assert len(vocabularies) == 1
    assert "most_purchased_season_basics" in next(iter(vocabularies))
    assert "most_Brand_premium" in next(iter(vocabularies))


def planted(spark):
    """Three far-apart groups of ten customers in each tier."""
    rows, truth, cid = [], {}, 0
    for t_index, tier in enumerate(["top10", "top30", "top60"]):
        for g, level in enumerate([100.0, 200.0, 300.0]):
            for i in range(10):
                cid += 1
                value = level * (t_index + 1) + i * 0.01
                rows.append(
                    row(cid, tier, value, avg_days_between=level / 10, age=20.0 + g * 20)
                )
                truth[cid] = (tier, g)
    return spark.createDataFrame(rows, SCHEMA), truth


def test_recovers_planted_clusters_and_letters(spark):
    features, truth = planted(spark)
    s = SegmentModel(features)
    got = {r.CustomerID: r.cluster for r in s.segments.collect()}
    # Letters follow descending mean revenue: group 2 (highest) gets the first letter.
    expected_letter = {
        ("top10", 2): "A", ("top10", 1): "B", ("top10", 0): "C",
        ("top30", 2): "D", ("top30", 1): "E", ("top30", 0): "F",
        ("top60", 2): "G", ("top60", 1): "H", ("top60", 0): "I",
    }
    for cid, key in truth.items():
        assert got[cid] == f"Cluster {expected_letter[key]}"


def test_small_tier_gets_fewer_clusters(spark):
    rows = [row(i, "top10", float(i)) for i in range(1, 6)] + [row(10, "top30", 3.0), row(11, "top30", 9.0)]
    s = SegmentModel(spark.createDataFrame(rows, SCHEMA))
    got = {r.CustomerID: r.cluster for r in s.segments.collect()}
    assert {got[10], got[11]} == {"Cluster D", "Cluster E"}
    assert len({got[i] for i in range(1, 6)}) == 3


@pytest.fixture(scope="module")
def real_segments(spark, sf001):
    s = SegmentModel(model(spark, sf001).features)
    seg = s.segments.toPandas()
    scaled = s.scaled_long().toPandas()
    return s, seg, scaled


def _nearest_law(seg, scaled, tolerance=1e-9):
    wide = scaled.pivot(index="CustomerID", columns="feature", values="z")
    seg = seg.set_index("CustomerID")
    for tier, members in seg.groupby("customer_rank"):
        x = wide.loc[members.index]
        centroids = x.groupby(members["cluster"]).mean()
        d = ((x.to_numpy()[:, None, :] - centroids.to_numpy()[None, :, :]) ** 2).sum(axis=2)
        own = centroids.index.get_indexer(members["cluster"])
        assert (d[np.arange(len(x)), own] <= d.min(axis=1) + tolerance).all(), tier


def test_every_member_is_nearest_to_its_own_centroid(real_segments):
    _, seg, scaled = real_segments
    _nearest_law(seg, scaled)


def test_letters_follow_revenue_and_tiers(real_segments):
    _, seg, _ = real_segments
    letters = {"top10": "ABC", "top30": "DEF", "top60": "GHI"}
    for tier, group in seg.groupby("customer_rank"):
        assert set(group.cluster.str[-1]) <= set(letters[tier])
        means = group.groupby("cluster").total_price.mean().sort_index()
        assert list(means) == sorted(means, reverse=True)


def test_same_seed_same_clusters(spark, sf001, real_segments):
    _, seg, _ = real_segments
    again = SegmentModel(model(spark, sf001).features).segments.toPandas()
    a = seg.set_index("CustomerID").cluster.sort_index()
    b = again.set_index("CustomerID").cluster.sort_index()
    assert (a == b).all()


def test_centroids_match_members(real_segments):
    s, seg, scaled = real_segments
    cents = s.centroids().toPandas()
    sizes = seg.groupby("cluster").size()
    for cluster, members in cents.groupby("cluster"):
        assert (members.members == sizes[cluster]).all()
    merged = scaled.merge(seg[["CustomerID", "cluster"]], on="CustomerID")
    means = merged.groupby(["cluster", "feature"]).z.mean()
    for r in cents.itertuples():
        assert r.centroid == pytest.approx(means[(r.cluster, r.feature)], abs=1e-9)


def test_profiles_describe_segments(real_segments):
    s, seg, _ = real_segments
    prof = segment_profiles(s.segments).toPandas().set_index("cluster")
    assert prof.customers.sum() == len(seg)
    churn = seg.assign(c=(seg.churned == "churned").astype(float)).groupby("cluster").c.mean()
    for cluster, share in churn.items():
        assert prof.loc[cluster, "churn_share"] == pytest.approx(share)


def test_per_tier_scaler_variant_obeys_the_law(spark, sf001):
    s = SegmentModel(model(spark, sf001).features, per_tier_scaler=True)
    seg = s.segments.toPandas()
    scaled = s.scaled_long().toPandas()
    _nearest_law(seg, scaled)
    for tier, group in scaled.merge(seg[["CustomerID"]], on="CustomerID").groupby(
        ["customer_rank", "feature"]
    ):
        assert abs(group.z.mean()) < 1e-6


def test_k_sweep_costs_fall_with_k(spark, sf0001):
    s = SegmentModel(model(spark, sf0001).features, params=Params())
    sweep = s.k_sweep(range(1, 4)).toPandas()
    for tier, g in sweep.groupby("customer_rank"):
        costs = g.sort_values("k").within_cluster_cost.tolist()
        assert costs[0] >= costs[-1]


def test_numeric_features_are_kept(spark):
    rows = [row(1, "top10"), row(2, "top10", 3.0)]
    s = SegmentModel(spark.createDataFrame(rows, SCHEMA))
    assert list(s.space.names[: len(NUMERIC_FEATURES)]) == NUMERIC_FEATURES


def test_revenue_at_risk_per_segment(real_segments):
    from retailscope.plans.segments import segment_revenue_at_risk

    s, seg, _ = real_segments
    got = segment_revenue_at_risk(s.segments).toPandas().set_index("cluster")
    churned = seg[seg.churned == "churned"]
    want = churned.groupby("cluster").ProductPrice_yearly_mean.sum()
    for cluster, row in got.iterrows():
        assert row.yearly_revenue_at_risk == pytest.approx(want.get(cluster, 0.0))
        assert row.consumers == (seg.cluster == cluster).sum()


def test_top_season_ties_go_to_the_smallest_text(spark):
    from retailscope.plans.segments import SEGMENT_OUTPUT

    rows = [
        (*row(1, "top10", season="winter"), "Cluster A"),
        (*row(2, "top10", season="basics"), "Cluster A"),
        (*row(3, "top10", season=None), "Cluster A"),
        (*row(4, "top10", season=None), "Cluster A"),
    ]
    segments = spark.createDataFrame(rows, SCHEMA + ", cluster string").select(SEGMENT_OUTPUT)
    prof = segment_profiles(segments).first()
    assert prof.top_season == "basics"
    assert prof.customers == 4


def test_k_sweep_leaves_caching_to_the_solver(spark, monkeypatch):
    """Rows that come cached are unpacked again in every round."""
    rows = [(i, "top10", float(i), float(i % 7), float(i % 3)) for i in range(60)]
    prepared = spark.createDataFrame(rows, "CustomerID long, customer_rank string, _revenue double, _f0 double, _f1 double")
    space = seg.FeatureSpace(("a", "b"), (), {})
    cached, fit = [], seg.KMeans.fit
    monkeypatch.setattr(seg.KMeans, "fit", lambda self, rows: (cached.append(rows.is_cached), fit(self, rows))[1])
    costs = [r["within_cluster_cost"] for r in seg.k_sweep(prepared, space, range(1, 4)).orderBy("k").collect()]
    assert cached == [False, False] and costs == sorted(costs, reverse=True)


def test_segments_keep_their_rows_in_place(spark):
    """Labels are attached where the rows lie, not joined back by CustomerID."""
    rows = [row(i, "top10", float(i % 9)) for i in range(40)]
    segments = SegmentModel(spark.createDataFrame(rows, SCHEMA)).segments
    text = segments._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in text and "Exchange" not in text
    assert segments.count() == 40


def test_group_means_follow_the_nearest_centre(spark):
    """Ties go to the lower centre; a centre without rows has no mean."""
    rows = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (1.0, 0.0), (5.0, 1.0)], "_f0 double, _f1 double").repartition(3)
    assert seg._group_means(rows, ["_f0", "_f1"], [[0.0, 0.0], [2.0, 0.0], [99.0, 0.0]]) == {0: [0.5, 0.0], 1: [3.5, 0.5]}
