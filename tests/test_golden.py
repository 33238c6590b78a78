"""A hand-worked dataset that sits on the rule boundaries, with every feature worked out by hand.

All rows are made up for the test. Customer 1 has a multi-line basket, a
return, a rejected price and discount; customer 2 has a tied favourite in
collection W16; customers 3 and 4 sit either side of the 60-day grace rule;
customer 5 reaches both business limits exactly and is removed; customer 6
reaches only one limit and sits exactly on the churn boundary (1.5 * 20 = 30).
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailscope.operators import cleaning
from retailscope.plans.features import CustomerModel, FEATURE_COLUMNS
from retailscope.plans.segments import SegmentModel
from retailscope.sources import schemas

D = dt.datetime
LINES = [
    # TransactionID, date, CustomerID, ProductID, Quantity, ProductPrice, Discount, Returned
    (1, D(2016, 10, 2), 1, 10, 2, 100.0, None, 0),
    (1, D(2016, 10, 2), 1, 11, 1, 50.0, 5.0, 0),
    (2, D(2016, 12, 1), 1, 10, 1, 100.0, 0.0, 1),
    (3, D(2016, 12, 31), 1, 12, 1, 30.0, 0.0, 0),
    (4, D(2015, 12, 22), 2, 10, 1, 80.0, 0.0, 0),
    (5, D(2016, 1, 1), 2, 13, 1, 40.0, 10.0, 0),
    (6, D(2016, 11, 2), 3, -1, 1, 20.0, 0.0, 0),
    (7, D(2016, 11, 1), 4, 99, 1, 20.0, 0.0, 0),
    (8, D(2017, 1, 15), 5, 10, 200, 6000.0, 0.0, 0),
    (9, D(2016, 11, 11), 6, 11, 1, 3500.0, 0.0, 0),
    (10, D(2016, 12, 1), 6, 14, 2, 3500.0, 0.0, 0),
    (11, D(2016, 6, 1), 1, 10, -1, 100.0, 0.0, 0),
    (12, D(2016, 6, 1), 1, 10, 1, 100.0, -5.0, 0),
    (13, D(2016, 6, 1), 1, 10, 1, -100.0, 0.0, 0),
    (14, D(2016, 6, 1), None, -1, 1, -7.0, None, 0),
    (15, D(2016, 6, 1), 2, 10, 0, 10.0, 0.0, 0),
    (16, D(2016, 6, 1), 2, 10, 1, None, 0.0, 0),
]
PRODUCTS = [
    (10, "DRESS WOMEN", "Premium Internal", "S16"),
    (11, "COAT KIDS", "External", "W15"),
    (12, "BODY BABIES", "International", "BASICS"),
    (13, "SHIRT MEN", "premium outlet", "W16"),
    (14, None, "External", None),
]
CUSTOMERS = [
    (1, "TOWN_1", 2.5, D(2014, 1, 1), 34.0, "F"),
    (2, "TOWN_2", 10.0, D(2014, 2, 1), 51.0, "M"),
    (3, "TOWN_1", 1.0, D(2016, 11, 2), None, None),
    (5, "TOWN_3", 40.0, D(2015, 5, 5), 45.0, "M"),
    (6, "TOWN_2", 7.5, D(2013, 3, 3), 29.0, "m"),
]

EXPECTED = {
    "CustomerID": [1, 2, 3, 4, 6],
    "total_price": [280, 120, 20, 20, 7000],
    "price_per_transaction": [70, 60, 20, 20, 3500],
    "number_transactions": [4, 2, 1, 1, 2],
    "number_of_days": [3, 2, 1, 1, 2],
    "median_days_between": [30, 10, 0, 0, 20],
    "max_days_between": [60, 10, 0, 0, 20],
    "min_days_between": [0, 10, 0, 0, 20],
    "unique_transactions": [3, 2, 1, 1, 2],
    "total_discount": [5, 10, 0, 0, 0],
    "number_discounts": [1, 1, 0, 0, 0],
    "avg_days_between": [44.5, 10, 0, 0, 20],
    "since_last": [0, 365, 59, 60, 30],
    "since_first": [90, 375, 59, 60, 50],
    "transactions_over_time": [4 / 91, 2 / 11, 1, 1, 2 / 21],
    "revenue_over_time": [280 / 91, 120 / 11, 20, 20, 7000 / 21],
    "ProductPrice_yearly_mean": [280, 60, 20, 20, 7000],
    "Quantity_yearly_mean": [5, 1, 1, 1, 3],
    "distance": [2.5, 10, 1, None, 7.5],
    "age": [34, 51, None, None, 29],
    "is_male": [0, 1, 0, None, 0],
    "customer_rank": ["top30", "top60", "top60", "top60", "top30"],
    "churned": ["not_churned", "churned", "not_churned", "churned", "not_churned"],
    "most_purchased_season": ["summer", "0", "unknown", None, "0"],
    "most_purchased_product_type": ["women", "unknown", "unknown", None, "unknown"],
    "most_Brand_premium": ["1", "0", "unknown", None, "0"],
    "most_Brand_internal": ["1", "0", "unknown", None, "0"],
    "most_purchased_colection": ["S16", "W16", "unknown", None, "Unknown"],
    "count_idxmax": [3, 1, 1, None, 2],
}


@pytest.fixture(scope="module")
def golden(spark):
    # Load times are made up: each line lands the day after its sale.
    lines = spark.createDataFrame(
        [(*row, row[1] + dt.timedelta(days=1)) for row in LINES], schemas.RAW_LINES
    )
    products = spark.createDataFrame(PRODUCTS, schemas.RAW_PRODUCTS)
    customers = spark.createDataFrame(CUSTOMERS, schemas.RAW_CUSTOMERS)
    return CustomerModel(lines, products, customers)


def test_cleaning_counts(golden):
    clean = golden.clean.toPandas()
    anonymous = cleaning.anonymous_sales(golden.raw_lines).toPandas()
    assert len(clean) == 13
    assert sorted(clean.TransactionID.unique()) == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 15]
    assert anonymous.TransactionID.tolist() == [14]
    assert anonymous.ProductPrice.tolist() == [-7.0] and anonymous.ProductID.tolist() == [-1]
    assert clean.loc[clean.TransactionID == 11, "Returned"].tolist() == [1]
    assert clean.loc[clean.TransactionID == 6, "ProductID"].tolist() == [0]


def test_as_of_and_cutoffs(golden):
    assert golden.as_of.first()["as_of_date"] == D(2016, 12, 31)
    from retailscope.operators import ranking

    row = ranking.tier_cutoffs(golden.consumer_ids).first()
    assert (row["consumers"], row["n10"], row["n30"]) == (5, 0, 2)


def test_features_by_hand(golden):
    got = golden.features.orderBy("CustomerID").toPandas()
    assert list(got.columns) == FEATURE_COLUMNS
    for column, values in EXPECTED.items():
        for i, want in enumerate(values):
            have = got[column].iloc[i]
            if want is None:
                assert have is None or have != have, (column, i, have)
            elif isinstance(want, str):
                assert have == want, (column, got.CustomerID.iloc[i], have, want)
            else:
                assert have == pytest.approx(want, rel=1e-12, abs=1e-12), (
                    column,
                    got.CustomerID.iloc[i],
                    have,
                    want,
                )


def test_business_buyer_removed(golden):
    ids = {r.CustomerID for r in golden.consumer_ids.collect()}
    assert 5 not in ids and 6 in ids


def test_segmentation_needs_a_top10_tier(golden):
    with pytest.raises(ValueError, match="top10"):
        SegmentModel(golden.features).statistics


def test_product_zero_in_catalogue_is_rejected(spark, golden):
    bad = spark.createDataFrame([(0, "X WOMEN", "External", "S10")], schemas.RAW_PRODUCTS)
    model = CustomerModel(golden.raw_lines, bad, golden.raw_customers)
    with pytest.raises(Exception, match="ProductID 0"):
        model.seasons.filter(F.col("ProductID") == 0).collect()
