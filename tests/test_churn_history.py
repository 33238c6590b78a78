"""Month-end churn figures against labels judged anew on each date."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from retailscope.plans import catalog


@pytest.fixture(params=["sf0001", "odd"])
def tables_dir(request) -> str:
    return request.getfixturevalue(request.param)


def labels_at_end_of(spark, tables_dir: str, month: dt.date) -> pd.Series:
    following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    end = dt.datetime.combine(following, dt.time()) - dt.timedelta(microseconds=1)
    rows = catalog.churn_labels_as_of(spark, tables_dir, end).toPandas()
    return (rows.set_index("CustomerID")["churned"] == "churned").astype(bool)


def test_month_end_rates_equal_labels_judged_on_that_date(spark, tables_dir):
    history = catalog.churn_rate_history(spark, tables_dir).toPandas().sort_values("month").reset_index(drop=True)
    at = len(history) // 2
    before, now = (labels_at_end_of(spark, tables_dir, history.month[i]) for i in (at - 1, at))
    both = before.to_frame("before").join(now.rename("now"), how="inner")
    row = history.loc[at]
    assert (row.consumers, row.churned) == (len(now), now.sum())
    assert (row.lost, row.won_back) == ((~both.before & both.now).sum(), (both.before & ~both.now).sum())
    assert row.loss_rate == pytest.approx(row.lost / (~before).sum())
    assert pd.isna(history.lost[0]) and pd.isna(history.loss_rate[0])
    today = catalog.churn_labels(spark, tables_dir).toPandas().churned
    assert (history.consumers.iloc[-1], history.churned.iloc[-1]) == (len(today), (today == "churned").sum())


def test_cohorts_are_judged_one_year_after_their_first_month(spark, sf0001):
    cohorts = catalog.churn_rate_by_cohort(spark, sf0001).toPandas().set_index("cohort_month")
    assert cohorts.consumers.sum() == catalog.consumer_ids(spark, sf0001).count()
    month = dt.date(2014, 3, 1)
    spans = catalog.activity_span(spark, sf0001).toPandas().set_index("CustomerID")["first_day"]
    then = labels_at_end_of(spark, sf0001, dt.date(2015, 3, 1))
    cohort = then[[c for c in then.index if c in spans.index and spans[c].date().replace(day=1) == month]]
    assert cohorts.churned_at_year[month] == cohort.sum()
    assert cohorts.consumers_at_year[month] >= len(cohort)
    assert pd.isna(cohorts.consumers_at_year[dt.date(2016, 7, 1)])


def test_backtest_counts_who_came_back(spark, sf0001):
    found = catalog.churn_rule_backtest(spark, sf0001).toPandas().sort_values("factor")
    cutoff = catalog.as_of_date(spark, sf0001).first()["as_of_date"] - dt.timedelta(days=180)
    labels = catalog.churn_labels_as_of(spark, sf0001, cutoff).toPandas()
    lines = catalog.purchases_only(spark, sf0001).select("CustomerID", "TransactionDate").toPandas()
    back = labels.CustomerID.isin(lines.CustomerID[lines.TransactionDate > cutoff])
    churned = labels.churned == "churned"
    row = found[found.factor == 1.5].iloc[0]
    assert (row.churned_gone, row.churned_back) == ((churned & ~back).sum(), (churned & back).sum())
    assert (row.active_gone, row.active_back) == ((~churned & ~back).sum(), (~churned & back).sum())
    assert (found.churned_gone + found.churned_back).is_monotonic_decreasing


def test_single_purpose_jobs_order_no_purchases(spark, sf0001):
    for job in (catalog.spend_stats, catalog.as_of_date, catalog.churn_labels):
        plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan
    plan = catalog.consumer_ids(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "shop_lines" in plan
