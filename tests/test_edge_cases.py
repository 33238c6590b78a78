"""Edge cases of cleaning, tiers, segmentation, CSV input and repeated runs."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F
from retailscope.functions.expressions import churn_label, timestamp_literal
from retailscope.operators import cleaning, ranking
from retailscope.plans.segments import SegmentModel
from retailscope.sources import storage, tables
from test_segmentation import SCHEMA, row


@pytest.mark.parametrize("values", [(1.0, 1.0, 1.0, 2.0), (1.0, 1.0, 1.0, 1.0)])
def test_repeated_points_still_give_three_clusters(spark, values):
    rows = [row(i, "top10", v) for i, v in enumerate(values, 1)]
    got = SegmentModel(spark.createDataFrame(rows, SCHEMA)).segments.toPandas()
    assert got.cluster.nunique() == 3 and len(got) == 4


def test_nan_price_of_anonymous_lines_is_kept(spark, odd):
    raw = tables.read_lines(spark, tables.table_path(odd, "shop_lines"))
    kept = cleaning.repair_returned(cleaning.drop_negative_discount(cleaning.fill_discount(cleaning.normalize_lines(raw))))
    want = kept.where("CustomerID is null and isnan(ProductPrice)").count()
    assert want > 0
    assert cleaning.anonymous_sales(raw).where("isnan(ProductPrice)").count() == want
    assert cleaning.clean_transactions(raw).where("isnan(ProductPrice)").count() == 0


def test_approximate_tiers_of_twenty_consumers(spark):
    spend = spark.range(20).select(F.col("id").alias("CustomerID"), F.col("id").cast("double").alias("total_price"))
    got = {r["customer_rank"]: r["count"] for r in ranking.approx_revenue_tiers(spend).groupBy("customer_rank").count().collect()}
    assert got == {"top10": 2, "top30": 4, "top60": 14}


def test_time_literal_ignores_the_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        at = dt.datetime(2016, 12, 31)
        assert spark.range(1).select(timestamp_literal(at).alias("t")).first()["t"] == at
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_churn_factor_is_exact(spark):
    label = churn_label(1.2345, 60, F.lit(10_000_000).cast("long"), F.lit(1).cast("long"), F.col("id"), F.lit(2).cast("long"))
    got = [r[0] for r in spark.range(12_345_000, 12_345_002).select(label).collect()]
    assert got == ["not_churned", "churned"]


def test_csv_with_doubled_quotes_and_missing_dates(spark, tmp_path):
    (tmp_path / "products.csv").write_text('ProductID;ProductName;Brand;Collection\n1;"COAT ""X""; LONG KIDS";Own;W14\n')
    got = tables.read_products_csv(spark, str(tmp_path / "products.csv")).first()
    assert (got["ProductName"], got["Brand"], got["Collection"]) == ('COAT "X"; LONG KIDS', "Own", "W14")
    (tmp_path / "lines.csv").write_text(
        "TransactionID,TransactionDate,CustomerID,ProductID,Quantity,ProductPrice,Discount,Returned\n"
        "1,NA,5,1,1,9.5,0,0\n2,2016-01-02,5,1,1,9.5,NA,0\n"
    )
    dates = [r["TransactionDate"] for r in tables.read_lines_csv(spark, str(tmp_path / "lines.csv")).orderBy("TransactionID").collect()]
    assert dates == [None, dt.datetime(2016, 1, 2)]
