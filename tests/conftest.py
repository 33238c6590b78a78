"""Shared fixtures: a local Spark session, the test table folders and a DuckDB helper."""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR (no default)."""
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return Path(value)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    checkpoints = tempfile.mkdtemp(prefix="retailscope-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("retailscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    """Small tables with nulls, repeated rows and repeated keys."""
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd tables beside the scale folders")
    return str(path)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the three raw tables of ``tables_dir`` as views."""
    con = duckdb.connect()
    for name in ("shop_lines", "shop_products", "shop_customers"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables_dir}/{name}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object:
            out[c] = out[c].astype(str)
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same columns, same number of rows and the same multiset of rows (floats within rtol)."""
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    cols = list(got.columns)
    g = _normalise(got).sort_values(cols, na_position="first").reset_index(drop=True)
    e = _normalise(expected).sort_values(cols, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if a.dtype.kind in "fc" or b.dtype.kind in "fc":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        assert ok.all(), f"column {c}: {list(a[~ok][:3])} != {list(b[~ok][:3])}"
