"""Jobs that read a large table several times prepare it once, or do without it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import assert_same_rows
from retailscope.functions.expressions import money, money_sum, timestamp_literal
from retailscope.operators import baskets
from retailscope.plans import steps
from retailscope.plans.catalog import model
from retailscope.plans.features import CustomerModel
from retailscope.sources import storage


def staged_names(monkeypatch) -> list[str]:
    names, stage = [], storage.stage_table
    monkeypatch.setattr(storage, "stage_table", lambda df, name, created=None: names.append(name) or stage(df, name, created))
    return names


def test_an_earlier_model_shares_the_table_of_baskets(spark, sf0001):
    cutoff = timestamp_literal(dt.datetime(2015, 6, 30))
    today = model(spark, sf0001)
    earlier = today.until(cutoff)
    assert set(earlier.partials.inputFiles()) <= set(today.partials.inputFiles())
    lines = today.raw_lines.filter(F.col("TransactionDate") <= cutoff)
    alone = CustomerModel(lines, today.raw_products, today.raw_customers)
    assert_same_rows(earlier.features.toPandas(), alone.features.toPandas())


def test_favourites_of_consumers_need_no_table_of_baskets(spark, sf0001, monkeypatch):
    names = staged_names(monkeypatch)
    assert steps.join_favourites(spark, sf0001).count() > 0
    assert names == []


def test_category_histories_are_built_once(spark, monkeypatch):
    names = staged_names(monkeypatch)
    day = lambda d: dt.datetime(2016, 3, d)
    rows = [(1, day(1), "kids"), (1, day(2), "women"), (2, day(1), "kids"), (2, day(5), "women"), (3, day(1), None)]
    lines = spark.createDataFrame(rows, "CustomerID long, TransactionDate timestamp_ntz, ProductCategory string")
    found = baskets.category_sequences(lines, lines.select("CustomerID").distinct(), 0.5)
    assert {(*r["sequence"], r["consumers"]) for r in found.collect()} == {("kids", 2), ("women", 2), ("kids", "women", 2)}
    assert names == ["category-histories"]


def test_money_sums_are_exact_for_every_amount(spark):
    # Made-up amounts: common prices, long fractions, very large ones, negative ones and none.
    groups = [[0.1, 0.2, 36.66], [1e-10, 0.00005, 1 / 3, 19.99], [123456789012.34, 1e20, 0.01], [-5.5, 999999.9999, 1e6], [None], [None, 2.5], [-0.0]]
    rows = spark.createDataFrame([(i, v) for i, g in enumerate(groups) for v in g], "g int, v double")
    both = rows.groupBy("g").agg(money_sum("v").alias("a"), F.sum(money("v")).alias("b"))
    assert both.schema["a"].dataType == both.schema["b"].dataType
    assert both.count() == len(groups) and both.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_yearly_means_are_built_once(spark, monkeypatch):
    """Their readers share one table. Buyers without a mean amount who buy much are no consumers."""
    names = staged_names(monkeypatch)
    bought = dt.datetime(2016, 3, 1)
    rows = [(1, bought, 1, 1, 5, 0), (2, bought, 2, 1, 900, 9000), (3, bought, 3, 1, 900, None)]
    partials = spark.createDataFrame(rows, "CustomerID long, TransactionDate timestamp_ntz, TransactionID long, lines long, quantity long, price int")
    partials = partials.withColumns({"price": money("price"), "discount": money(F.lit(0)), "discounted_lines": F.lit(0).cast("long")})
    m = CustomerModel(given_partials=partials)
    assert [r["CustomerID"] for r in m.consumer_times.collect()] == [1]
    assert [r["CustomerID"] for r in m.consumer_rows.collect()] == [1]
    assert names.count("yearly-means") == 1
