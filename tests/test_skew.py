"""A customer holding a third of all lines: results stay exact and the ordering work is split.

All rows are made up for the test and written to a temporary folder as the
three raw tables.
"""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from conftest import assert_same_rows, duck
from retailscope.operators import affinity
from retailscope.plans import catalog, features
from retailscope.operators import rhythm
from retailscope.sources import schemas


@pytest.fixture(scope="module")
def skewed_tables(spark):
    rng = random.Random(17)
    start = dt.datetime(2014, 1, 1)
    lines = []
    tid = 0
    n_small = 300
    for cid in range(2, n_small + 2):
        for _ in range(rng.randint(1, 8)):
            tid += 1
            ts = start + dt.timedelta(days=rng.randint(0, 1000))
            for _ in range(rng.randint(1, 3)):
                lines.append((tid, ts, cid, rng.randint(1, 40), 1, float(rng.randint(1, 400)) / 4, 0.0, 0))
    hot = len(lines) // 2
    for i in range(hot):
        if i % 7 == 0:
            tid += 1
        ts = start + dt.timedelta(days=(i // 7) % 900, hours=(i // 7) % 3 * 6)
        lines.append((tid, ts, 1, rng.randint(1, 40), 1, 2.5, 0.0 if i % 3 else 1.0, 0))
    rows = [(*r, r[1] + dt.timedelta(days=1)) for r in lines]
    products = [(p, f"ITEM {p} WOMEN", "Premium Internal", "S14") for p in range(1, 41)]
    customers = [(c, "TOWN", 1.0, start, 30.0, "F") for c in range(1, n_small + 2)]
    folder = tempfile.mkdtemp(prefix="retailscope-skew-")
    spark.createDataFrame(rows, schemas.RAW_LINES).repartition(4).write.parquet(
        f"{folder}/shop_lines.parquet"
    )
    spark.createDataFrame(products, schemas.RAW_PRODUCTS).write.parquet(f"{folder}/shop_products.parquet")
    spark.createDataFrame(customers, schemas.RAW_CUSTOMERS).write.parquet(
        f"{folder}/shop_customers.parquet"
    )
    return folder, len(rows), hot


def test_hot_customer_holds_a_third(skewed_tables):
    _, total, hot = skewed_tables
    assert hot * 3 >= total


def test_features_exact_under_skew(spark, skewed_tables):
    folder, _, _ = skewed_tables
    got = catalog.customer_features(spark, folder).toPandas()
    expected = duck(folder).execute(features.CUSTOMER_FEATURES_SQL).df()
    assert_same_rows(got, expected)
    hot = got[got.CustomerID == 1].iloc[0]
    assert hot.number_of_days > 100 and hot.number_transactions * 3 >= len(got)


def test_gap_window_is_split_by_month(spark, skewed_tables):
    folder, _, _ = skewed_tables
    m = catalog.model(spark, folder)
    gaps = rhythm.time_gaps(m.times)
    gaps.collect()
    text = gaps._jdf.queryExecution().executedPlan().toString()
    assert "windowspecdefinition(CustomerID" in text
    window_lines = [line for line in text.split("\n") if "Window [lag(sec" in line]
    assert window_lines and all("bucket" in line.split("windowspecdefinition(")[1] for line in window_lines)


def test_per_line_gaps_exact_under_skew(spark, skewed_tables):
    folder, _, _ = skewed_tables
    got = catalog.purchase_gaps(spark, folder).toPandas()
    from retailscope.operators.rhythm import PURCHASE_GAPS_SQL

    assert_same_rows(got, duck(folder).execute(PURCHASE_GAPS_SQL).df())


def test_large_catalogue_is_joined_without_sorting_the_lines(spark):
    lines = spark.createDataFrame([(c, p, 1 + c % 2) for c in range(50) for p in (0, c)], "CustomerID long, ProductID long, quantity long")
    catalogue = spark.createDataFrame(
        [(p, "summer" if p else "unknown", "kids", "1", None if p % 2 else "0", "S10") for p in range(40)],
        "ProductID long, Season string, ProductCategory string, Brand_premium string, Brand_internal string, Collection string",
    )
    large = affinity.favourite_profile(lines, catalogue, max_broadcast_rows=0)
    assert sorted(map(tuple, large.collect()), key=str) == sorted(map(tuple, affinity.favourite_profile(lines, catalogue).collect()), key=str)
    best = {r["CustomerID"]: (r["most_purchased_season"], r["count_idxmax"]) for r in large.collect()}
    assert len(best) == 50 and best[0] == ("unknown", 2) and best[2] == ("summer", 1) and best[45] == ("unknown", 2)
    joined = affinity.product_mix(lines, catalogue, max_broadcast_rows=0)
    assert "ShuffledHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
