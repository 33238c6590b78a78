"""CSV sources and sinks, the resumable end-to-end run and the incremental update.

CSV contents written here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from retailscope.operators import cleaning, consumers
from retailscope.plans import catalog
from retailscope.plans.catalog import model
from retailscope.plans.features import FEATURE_COLUMNS, ordered_features
from retailscope.sources import schemas, storage, tables


def fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="retailscope-test-")


def write_text(path: Path, text: str) -> str:
    path.write_text(text)
    return str(path)


def test_csv_lines_edge_cases(spark):
    folder = Path(fresh_dir())
    path = write_text(
        folder / "lines.csv",
        "TransactionID,TransactionDate,CustomerID,ProductID,Quantity,ProductPrice,Discount,Returned\n"
        "1,2016-10-02,123.0,10,2,100,,0\n"
        "2,2016-10-03 10:30:00,124,11,1,NaN,5,0\n"
        "3,2016-10-04,,-1,1,-7,,0\n",
    )
    lines = tables.read_lines_csv(spark, path)
    assert lines.schema == schemas.RAW_LINES
    rows = lines.orderBy("TransactionID").collect()
    assert rows[0].CustomerID == 123 and rows[0].Discount is None
    assert rows[1].ProductPrice is None and rows[1].TransactionDate == dt.datetime(2016, 10, 3, 10, 30)
    assert rows[2].CustomerID is None
    clean = cleaning.clean_transactions(lines).collect()
    assert [r.TransactionID for r in clean] == [1]


def test_csv_products_keep_trailing_space_and_null_brand(spark):
    folder = Path(fresh_dir())
    path = write_text(
        folder / "products.csv",
        "ProductID;ProductName;Brand;Collection\n10;COAT KIDS ;;S15\n11;COAT KIDS;Premium Internal;W10\n",
    )
    products = cleaning.clean_products(tables.read_products_csv(spark, path))
    got = {r.ProductID: r for r in products.collect()}
    assert got[10].ProductCategory == "unknown" and got[11].ProductCategory == "kids"
    assert (got[10].Brand_premium, got[10].Brand_internal) == (0, 0)
    assert (got[11].Brand_premium, got[11].Brand_internal) == (1, 1)


def test_customer_file_must_have_six_columns(spark):
    folder = Path(fresh_dir())
    good = write_text(
        folder / "good.csv",
        "CustomerID;A;B;CR_DATE;C;D\n1;TOWN;2.5;2014-01-01;34;M \n2;TOWN;1;2014-01-02;;M\n",
    )
    bad = write_text(folder / "bad.csv", "CustomerID;A;B;CR_DATE;C\n1;TOWN;2.5;2014-01-01;34\n")
    got = {r.CustomerID: r for r in cleaning.clean_customers(tables.read_customers_csv(spark, good)).collect()}
    assert got[1].is_male == 0 and got[2].is_male == 1 and got[2].age is None
    with pytest.raises(ValueError, match="six|6"):
        tables.read_customers_csv(spark, bad)


def test_csv_round_trip_of_features(spark, sf0001):
    features = ordered_features(model(spark, sf0001).features)
    out = str(Path(fresh_dir()) / "features")
    tables.write_csv(features, out)
    schema = features.schema
    back = tables.read_staged_csv(spark, out, schema)
    a = features.toPandas().sort_values("CustomerID").reset_index(drop=True)
    b = back.toPandas().sort_values("CustomerID").reset_index(drop=True)
    assert list(b.columns) == FEATURE_COLUMNS
    pd.testing.assert_frame_equal(a, b, check_exact=False, rtol=1e-12, check_dtype=False)


@pytest.mark.parametrize(
    "job", [catalog.clean_transactions, catalog.clean_products, catalog.clean_customers, catalog.rejected_lines, catalog.customer_features]
)
def test_named_jobs_write_their_table(spark, sf0001, job):
    out = storage.work_dir(spark, "test-written")
    returned = job(spark, sf0001, out)
    written = spark.read.parquet(out)
    assert written.schema == returned.schema and written.count() == returned.count() > 0
    if job is catalog.customer_features:
        rows = [(-r["total_price"], r["CustomerID"]) for r in written.orderBy(F.input_file_name(), F.monotonically_increasing_id()).collect()]
        assert rows == sorted(rows)
    with pytest.raises(AnalysisException):  # an existing table is never replaced
        job(spark, sf0001, out)
