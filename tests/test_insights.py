"""Returns, survival, baskets and saved segments against SQL, brute force and their laws."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, duck
from retailscope.operators import baskets, dashboard, presence, returns, survival, towns
from retailscope.operators.consumers import PURCHASES_ONLY_SQL
from retailscope.plans import insights
from retailscope.plans.catalog import segment_model
from retailscope.plans.saved_segments import read_segments, save_segments
from retailscope.sources import storage


@pytest.mark.parametrize(
    "job, sql",
    [
        (insights.return_matching, returns.RETURN_MATCHING_SQL),
        (insights.consumer_survival, survival.CONSUMER_SURVIVAL_SQL),
        (insights.sales_dashboard_cube, dashboard.SALES_CUBE_SQL),
        (insights.discount_loyalty, dashboard.DISCOUNT_LOYALTY_SQL),
    ],
    ids=["return_matching", "consumer_survival", "sales_dashboard_cube", "discount_loyalty"],
)
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    tables_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables_dir).toPandas(), duck(tables_dir).execute(sql).df())


def test_returns_find_the_latest_earlier_purchase(spark):
    day = lambda n, s=0: dt.datetime(2015, 1, 1) + dt.timedelta(days=n, seconds=s)
    bought = [(10, day(0), 1, 5), (11, day(40), 1, 5), (12, day(40), 1, 5), (13, day(90), 1, 5), (14, day(3), 1, 0), (15, day(1), 2, 5)]
    returned = [(20, day(90), 1, 5), (21, day(90), 1, 5), (22, day(200, 30), 1, 5), (23, day(0), 1, 5), (24, day(9), 1, 0), (25, None, 1, 5), (26, day(41), 1, 5)]
    lines = [(*b, 2) for b in bought] + [(*r, -1) for r in returned]
    random.Random(1).shuffle(lines)
    clean = spark.createDataFrame(lines, "TransactionID long, TransactionDate timestamp_ntz, CustomerID long, ProductID long, Quantity long")
    got = {r["TransactionID"]: r for r in returns.match_returns(clean, clean.filter("Quantity > 0")).collect()}
    assert {k: r["purchase_id"] for k, r in got.items()} == {20: 12, 21: 12, 22: 13, 23: None, 24: None, 25: None, 26: 12}
    assert got[22]["days_kept"] == 110 + 30 / 86400 and got[23]["days_kept"] is None


def test_survival_counts_active_consumers_as_censored(spark):
    month = 30 * 86400
    rows = [(0, 5, month, "churned"), (0, month, 0, "churned"), (0, 2 * month + 9, 0, "churned"), (0, 7, month, "not_churned")]
    spans = spark.createDataFrame(rows, "first_sec long, last_sec long, since_last_s long, churned string")
    got = [tuple(r) for r in survival.survival_curve(spans).orderBy("month").collect()]
    assert got == [(0, 4, 1, 0, 0.75), (1, 3, 1, 1, 0.5), (2, 1, 1, 0, 0.0)]
    assert survival.survival_curve(spans.filter("false")).count() == 0


def test_product_rules_equal_brute_force(spark):
    rng = random.Random(4)
    held = {t: {rng.choice([0, 1, 1, 2, 2, 3, 4, 5, 6]) for _ in range(rng.randrange(1, 6))} for t in range(120)}
    lines = spark.createDataFrame([(t, p) for t, ps in held.items() for p in ps for _ in range(2)], "TransactionID long, ProductID long")
    sets = [frozenset(ps - {0}) for ps in held.values()]
    count = lambda items: sum(set(items) <= s for s in sets)
    expected = {}
    for size in range(2, 7):
        for items in combinations(range(1, 7), size):
            if count(items) >= 6:
                for c in items:
                    rest = tuple(i for i in items if i != c)
                    confidence = count(items) / count(rest)
                    expected[rest, c] = (count(items), count(items) / 120, confidence, confidence / (count([c]) / 120))
    got = {(tuple(r[0]), r[1]): tuple(r[2:]) for r in baskets.product_rules(lines, min_baskets=5, min_share=0.05).collect()}
    assert got.keys() == expected.keys() and any(len(a) > 1 for a, _ in got)
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


def test_category_sequences_equal_brute_force(spark):
    rng = random.Random(5)
    names = ["babies", "kids", "women"]
    lines = [(c, dt.datetime(2015, 1, 1 + rng.randrange(28), rng.randrange(24)), rng.choice([*names, None])) for c in range(40) for _ in range(rng.randrange(7))]
    days = {}
    for c, at, category in lines:
        days.setdefault(c, {}).setdefault(at.date(), set()).add(category)

    def follows(history, sequence):
        steps = iter(sorted(history.items()))
        return all(any(s in bought for _, bought in steps) for s in sequence)

    expected = {}
    for length in range(1, 7):
        for sequence in product(names, repeat=length):
            n = sum(follows(h, sequence) for h in days.values())
            if n >= 8:
                expected[sequence] = (n, n / 40)
    frame = spark.createDataFrame(lines, "CustomerID long, TransactionDate timestamp_ntz, ProductCategory string")
    found = baskets.category_sequences(frame, spark.range(40), min_share=0.2).collect()
    assert {tuple(r[0]): tuple(r[1:]) for r in found} == expected
    assert len(found) == len(expected) and max(map(len, expected)) > 1


def test_saved_segments_place_their_own_consumers_where_they_were(spark, sf0001):
    fitted = segment_model(spark, sf0001)
    path = storage.work_dir(spark, "segments-of-a-test")
    save_segments(fitted, path)
    saved = read_segments(spark, path)
    assert saved.space.names == fitted.space.names
    placed = {r["CustomerID"]: r["cluster"] for r in saved.place(fitted.inputs).collect()}
    assert placed == {r["CustomerID"]: r["cluster"] for r in fitted.segments.collect()}
    # Values that the model has not seen, nulls and another tier are no obstacle.
    odd = fitted.inputs.limit(1).withColumns(
        {"most_purchased_season": F.lit("spring"), "most_Brand_premium": F.lit("unknown"), "age": F.lit(None).cast("double"), "customer_rank": F.lit("top10")}
    )
    assert saved.place(odd).first()["cluster"] in {"Cluster A", "Cluster B", "Cluster C"}
    assert saved.place(odd.withColumn("customer_rank", F.lit("new tier"))).first()["cluster"] is None


def test_segment_moves_cover_todays_consumers(spark, sf0001):
    rows = insights.segment_moves(spark, sf0001).collect()
    assert max(Counter(r["CustomerID"] for r in rows).values()) == 1
    tiers = {"top10": "ABC", "top30": "DEF", "top60": "GHI"}
    assert all(r["cluster"][-1] in tiers[r["customer_rank"]] for r in rows)
    assert {r["previous_cluster"] is None for r in rows} == {True, False}


def test_active_buyers_are_near_the_exact_counts(spark, sf0001):
    con = duck(sf0001)
    con.execute("CREATE TEMP TABLE bought AS SELECT DISTINCT CustomerID AS c, CAST(TransactionDate AS DATE) AS d FROM (" + PURCHASES_ONLY_SQL + ")")
    exact = con.execute(
        """
SELECT CAST(e AS DATE), n, (SELECT count(DISTINCT c) FROM bought WHERE d > e - n * INTERVAL 1 DAY AND d <= e)
FROM (SELECT unnest(range((SELECT min(d) FROM bought), (SELECT max(d) FROM bought) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS e),
     (SELECT unnest([1, 7, 30, 365]) AS n)
"""
    ).fetchall()
    got = {(r["period_end"], r["days"]): r["buyers"] for r in insights.active_buyers(spark, sf0001).collect()}
    assert len(got) == len(exact)
    assert all(abs(got[end, days] - n) <= 0.05 * n + 1 for end, days, n in exact)
    assert any(n == 0 for *_, n in exact)


def test_buyers_of_any_period_are_exact_for_few_customers(spark):
    rng = random.Random(8)
    rows = [(rng.randrange(30), dt.datetime(2015, 1, 1, 9) + dt.timedelta(days=rng.randrange(80))) for _ in range(60)]
    daily = presence.daily_buyers(spark.createDataFrame(rows, "CustomerID long, TransactionDate timestamp_ntz"))
    asked = [(dt.date(2015, 1, 1) + dt.timedelta(days=rng.randrange(90)), rng.choice([1, 2, 3, 5, 8, 31, 64, 500])) for _ in range(40)]
    periods = spark.createDataFrame(list(set(asked)), "period_end date, days int")
    got = {(r[0], r[1]): r[2] for r in presence.buyers_in_periods(daily, periods).collect()}
    count = lambda end, days: len({c for c, at in rows if end - dt.timedelta(days=days) < at.date() <= end})
    assert got == {key: count(*key) for key in set(asked)}


def test_town_name_variants_equal_brute_force(spark):
    # Made-up towns; the accented ones come in both Unicode encodings.
    names = ["Saint-Denis", "saint denis", "Saint-Dénis", "Saint-Dénis", "Sant-Denis ", "Lyon", "Lion", "Lyons", "Ulm", "Ull", "ké", "ké",
             "a", "", " ", None, "x" * 400, "x" * 399 + "y", "Springfield", "Sprnigfield", "pringfiel", "Springfields "]
    rng = random.Random(2)
    names += ["".join(rng.choice("ab") for _ in range(rng.randrange(1, 13))) for _ in range(60)]
    customers = spark.createDataFrame([(n,) for n in names for _ in range(1 + len(n or "") % 3)], "municipality string")
    counts = Counter(n.strip(" ").lower() for n in names if n and n.strip(" ") for _ in range(1 + len(n) % 3))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    expected = set()
    for a, b in combinations(sorted(counts), 2):
        one, other = unicodedata.normalize("NFC", a), unicodedata.normalize("NFC", b)
        if abs(len(one) - len(other)) <= 2 and (edits := distance(one, other)) <= 2 and 5 * edits <= max(len(one), len(other)):
            first, second = (a, b) if counts[a] >= counts[b] else (b, a)
            expected.add((first, second, counts[first], counts[second], edits))
    found = [tuple(r) for r in towns.name_variants(customers).collect()]
    assert set(found) == expected and len(found) == len(expected) and len(expected) > 20


def test_cube_counts_a_shared_basket_once_and_shuffles_no_totals(spark):
    day = dt.datetime(2015, 5, 1)
    rows = [
        (1, 7, day, 2, 1.5, "summer", "women"),
        (1, 7, day, 1, 2.5, "winter", "women"),
        (2, 7, day, 1, 4.0, "summer", "kids"),
        (2, 8, day.replace(year=2016), 3, 8.0, None, None),
    ]
    lines = spark.createDataFrame(
        rows,
        "CustomerID long, TransactionID long, TransactionDate timestamp_ntz, Quantity long, ProductPrice double, "
        "Season string, ProductCategory string",
    )
    judged = spark.createDataFrame([(1, "top10", "churned"), (2, "top60", "no_churn")], "CustomerID long, customer_rank string, churned string")
    cube = dashboard.sales_cube(lines, judged)
    got = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    assert got["all", "all", "all", "all"] == (4, 7, 16.0, 2, 2, 1)
    assert got["2015", "all", "all", "all"] == (3, 4, 8.0, 2, 1, 1)
    assert got["all", "all", "summer", "all"] == (2, 3, 5.5, 2, 1, 1)
    assert got["all", "top60", "missing", "all"] == (1, 3, 8.0, 1, 1, 0)
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    keyed = [line for line in plan.splitlines() if "RepartitionByExpression" in line]
    assert len(keyed) == 2 and plan.index("Generate explode(totals") < plan.index("RepartitionByExpression")
