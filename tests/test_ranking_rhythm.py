"""Exact ranking, tier sizes, purchase gaps and cleaning laws, checked against brute force.

Input rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from retailscope.operators import cleaning, ranking, rhythm
from retailscope.plans.catalog import model
from retailscope.plans.features import CustomerModel
from retailscope.sources import schemas, tables


def test_positions_match_a_full_sort(spark):
    rng = random.Random(3)
    rows = [(i, float(rng.choice([5, 10, 10, 10, 20, 35.5, 80]))) for i in range(1, 2001)]
    df = spark.createDataFrame(rows, "CustomerID long, total_price double")
    got = ranking.exact_positions(df, partitions=7).toPandas()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    expected = {cid: pos for pos, (cid, _) in enumerate(want, start=1)}
    assert sorted(got.revenue_position) == list(range(1, 2001))
    assert all(expected[c] == p for c, p in zip(got.CustomerID, got.revenue_position))
    assert (got.consumers == 2000).all()


def test_equal_revenue_tiers_split_by_customer_id(spark):
    df = spark.createDataFrame([(i, 100.0) for i in range(1, 26)], "CustomerID long, total_price double")
    got = ranking.revenue_tiers(df).toPandas().sort_values("CustomerID")
    assert got.customer_rank.tolist() == ["top10"] * 2 + ["top30"] * 6 + ["top60"] * 17


@pytest.mark.parametrize("n,n10,n30", [(5, 0, 2), (25, 2, 8), (15, 2, 4), (35, 4, 10), (1, 0, 0)])
def test_cutoffs_round_half_to_even(spark, n, n10, n30):
    ids = spark.range(n).withColumnRenamed("id", "CustomerID")
    row = ranking.tier_cutoffs(ids).first()
    assert (row.consumers, row.n10, row.n30) == (n, n10, n30)


def _lines(spark, rows):
    # Made-up purchase lines: (customer, timestamp, lines at that time).
    data = []
    tid = 0
    for cid, ts, count in rows:
        for _ in range(count):
            tid += 1
            data.append((tid, ts, cid, 1, 1, 10.0, 0.0, 0, ts + dt.timedelta(days=1)))
    return spark.createDataFrame(data, schemas.RAW_LINES)


def test_times_of_day_count_as_separate_purchases(spark):
    day = dt.datetime(2016, 5, 5)
    lines = _lines(spark, [(1, day, 1), (1, day.replace(hour=6), 1), (1, day.replace(hour=12), 1)])
    row = CustomerModel(lines, stage=False).consumer_rows.first()
    assert row.number_of_days == 3
    assert row.avg_days_between == pytest.approx(-0.25)


def test_gaps_across_month_boundaries_match_brute_force(spark):
    rng = random.Random(5)
    start = dt.datetime(2015, 1, 1)
    rows = []
    for cid in range(1, 40):
        for _ in range(rng.randint(1, 30)):
            ts = start + dt.timedelta(days=rng.randint(0, 700), seconds=rng.choice([0, 0, 3600, 59]))
            rows.append((cid, ts, rng.choice([1, 1, 2, 3])))
    lines = _lines(spark, rows)
    m = CustomerModel(lines, stage=False)
    got = rhythm.purchase_gaps(m.times).toPandas()
    expanded = pd.DataFrame([(c, t) for c, t, n in rows for _ in range(n)], columns=["c", "t"])
    expanded = expanded.sort_values(["c", "t"])
    expanded["s"] = expanded.t.map(lambda t: int((t - dt.datetime(1970, 1, 1)).total_seconds()))
    expanded["gap_s"] = expanded.groupby("c").s.diff()
    expanded["gap"] = expanded.gap_s / 86400.0
    want = sorted(zip(expanded.c, expanded.t, expanded.gap.fillna(-1)))
    have = sorted(zip(got.CustomerID, got.TransactionDate, got.gap_days.fillna(-1)))
    assert len(have) == len(want)
    for a, b in zip(have, want):
        assert a[0] == b[0] and a[1] == b[1] and a[2] == pytest.approx(b[2])
    stats = rhythm.rhythm_stats(m.times).toPandas().set_index("CustomerID")
    for cid, g in expanded.groupby("c"):
        gaps = g.gap_s.dropna()
        med = gaps.median() if len(gaps) else 0.0
        assert stats.loc[cid, "median_gap_s"] == pytest.approx(med)
        assert stats.loc[cid, "max_gap_s"] == (gaps.max() if len(gaps) else 0)
        assert stats.loc[cid, "min_gap_s"] == (gaps.min() if len(gaps) else 0)


def test_replicate_rows_is_exact(spark):
    df = spark.createDataFrame([(1, 0), (2, 1), (3, 5000), (4, 9)], "CustomerID long, n long")
    got = rhythm.replicate_rows(df, "n", chunk=64).groupBy("CustomerID").count().collect()
    assert {r.CustomerID: r["count"] for r in got} == {2: 1, 3: 5000, 4: 9}


def test_cleaning_partitions_the_input(spark, odd):
    raw = tables.read_lines(spark, tables.table_path(odd, "shop_lines"))
    n = raw.count()
    clean = cleaning.clean_transactions(raw).count()
    anon = cleaning.anonymous_sales(raw).count()
    rejected = cleaning.rejected_lines(raw).count()
    assert clean + anon + rejected == n
    report = {r.rule: r.rows for r in cleaning.transaction_quality_report(raw).collect()}
    assert report["input_rows"] == report["negative_discount_dropped"] + report["anonymous"] + (
        report["bad_price_dropped"] + report["clean_rows"]
    )
    by_reason = cleaning.rejected_lines(raw).groupBy("reason").count().collect()
    reasons = {r.reason: r["count"] for r in by_reason}
    assert reasons.get("negative_discount", 0) == report["negative_discount_dropped"]
    assert reasons.get("bad_price", 0) == report["bad_price_dropped"]


def test_features_ignore_row_order_and_partitioning(spark, sf0001):
    base = model(spark, sf0001).features.toPandas().sort_values("CustomerID").reset_index(drop=True)
    t = tables.read_tables(spark, sf0001)
    shuffled = t["shop_lines"].repartition(13, F.rand(seed=9)).orderBy(F.rand(seed=4))
    other = CustomerModel(shuffled, t["shop_products"], t["shop_customers"]).features.toPandas()
    other = other.sort_values("CustomerID").reset_index(drop=True)
    pd.testing.assert_frame_equal(base, other, check_exact=False, rtol=1e-12)


def test_gap_laws(spark, odd):
    f = model(spark, odd).features.toPandas()
    assert (f.min_days_between <= f.median_days_between).all()
    assert (f.median_days_between <= f.max_days_between).all()
    assert (f.since_last >= 0).all() and (f.since_first >= f.since_last).all()


def test_tier_sizes_follow_cutoffs(spark, sf001):
    m = model(spark, sf001)
    cut = ranking.tier_cutoffs(m.consumer_ids).first()
    sizes = {r.customer_rank: r["count"] for r in m.tiered.groupBy("customer_rank").count().collect()}
    assert sizes["top10"] == cut.n10
    assert sizes["top30"] == cut.n30 - cut.n10
    assert sizes["top60"] == cut.consumers - cut.n30


def test_approximate_quantiles_and_tiers(spark, sf001):
    m = model(spark, sf001)
    spend = m.consumer_rows.select("CustomerID", "total_price").toPandas()
    n = len(spend)
    values = spend.total_price.sort_values().to_numpy()
    for r in ranking.approx_revenue_quantiles(m.consumer_rows).collect():
        below = (values < r.total_price).sum()
        at_or_below = (values <= r.total_price).sum()
        assert below <= r.q * n + 0.01 * n and at_or_below >= r.q * n - 0.01 * n
    approx = ranking.approx_revenue_tiers(m.consumer_rows.select("CustomerID", "total_price"))
    exact = m.tiered.toPandas().set_index("CustomerID")
    a = approx.withColumnRenamed("customer_rank", "approx_rank").toPandas()
    a = a.set_index("CustomerID").join(exact)
    cut = ranking.tier_cutoffs(m.consumer_ids).first()
    order = {"top10": 0, "top30": 1, "top60": 2}
    a["t"] = a.approx_rank.map(order)
    by_price = a.sort_values(["total_price", "t"], ascending=[True, False])
    assert by_price.t.is_monotonic_decreasing
    for tier in order:
        assert abs((a.approx_rank == tier).sum() - (a.customer_rank == tier).sum()) <= 0.01 * n
    differ = a[a.approx_rank != a.customer_rank]
    near = (differ.revenue_position - cut.n10).abs().le(0.01 * n + 1) | (
        differ.revenue_position - cut.n30
    ).abs().le(0.01 * n + 1)
    assert near.all()


def test_approximate_gap_medians_have_bounded_rank_error(spark, sf001):
    from retailscope.plans import catalog

    approx = catalog.approx_gap_medians(spark, sf001).toPandas().set_index("CustomerID")
    gaps = catalog.purchase_gaps(spark, sf001).toPandas()
    for cid, g in gaps.groupby("CustomerID"):
        values = g.gap_days.dropna().to_numpy()
        got = approx.loc[cid, "median_days_between"]
        if len(values) == 0:
            assert got == 0.0
            continue
        m = len(values)
        assert (values < got).sum() <= m / 2 + 0.01 * m + 1
        assert (values > got).sum() <= m / 2 + 0.01 * m + 1


def test_approximate_distinct_buyers_per_month(spark, sf001):
    from retailscope.plans import catalog

    approx = catalog.approx_distinct_buyers_by_month(spark, sf001).toPandas().set_index("month")
    exact = catalog.monthly_sales_kpis(spark, sf001).toPandas().set_index("month")
    exact = exact[exact.purchase_lines > 0]
    assert set(approx.index) == set(exact.index)
    for month, row in approx.iterrows():
        assert abs(row.buyers - exact.loc[month, "buyers"]) <= 0.05 * exact.loc[month, "buyers"] + 1


def test_backtest_after_the_last_sale_equals_current_labels(spark, sf0001):
    from retailscope.plans import catalog

    late = catalog.churn_labels_as_of(spark, sf0001, judged_at=dt.datetime(2100, 1, 1)).toPandas()
    now = catalog.churn_labels(spark, sf0001).toPandas()
    as_of = catalog.as_of_date(spark, sf0001).first().as_of_date
    assert (late.as_of_date == as_of).all()
    merged = late.merge(now, on="CustomerID", suffixes=("_late", "_now"))
    assert len(merged) == len(now) == len(late)
    assert (merged.churned_late == merged.churned_now).all()


def test_only_repeated_times_add_a_zero_gap(spark):
    gaps = spark.createDataFrame([(1, 10, 1, None), (1, 20, 3, 10)], "CustomerID long, sec long, c long, gap_s long")
    entries = rhythm._gap_entries(gaps.withColumn("TransactionDate", F.lit(None).cast("timestamp_ntz"))).collect()
    assert sorted((r["sec"], r["g"], r["w"], r["is_time"]) for r in entries if r["g"] is not None) == [(20, 0, 2, 0), (20, 10, 1, 1)]
    assert len(entries) == 3
