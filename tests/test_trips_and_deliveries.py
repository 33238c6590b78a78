"""Shopping trips and first deliveries as streams: restarts, late lines, batch sizes and what is read."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from retailscope.operators import trips
from retailscope.plans.catalog import model
from retailscope.sources import storage


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_trips_in_batch_match_sql(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    got = trips.shopping_trips(trips.basket_days(model(spark, tables_dir, stage=False).purchases))
    assert_same_rows(got.toPandas(), duck(tables_dir).execute(trips.SHOPPING_TRIPS_SQL).df())


def test_a_late_line_joins_two_trips(spark):
    at = lambda day, hour=0: dt.datetime(2016, 3, day, hour)
    sale = lambda basket, when: (basket, when, 1, 5, 1, 10.0, 0.0, 0, at(31))
    bought = [sale(1, at(1)), sale(2, at(8)), sale(3, at(8, 1)), sale(3, at(15)), sale(4, at(22, 1))]
    columns = ", ".join(f"{n} {t}" for n, t in tables_schema())
    both = [trips.shopping_trips(trips.basket_days(spark.createDataFrame(rows, columns))) for rows in (bought, [*bought, sale(5, at(5))])]
    ends = [[(r["trip_start"], r["trip_end"], r["baskets"], r["lines"]) for r in t.orderBy("trip_start").collect()] for t in both]
    # Seven days to the hour are a pause; an hour less is none.
    assert ends[0] == [(at(1), at(1), 1, 1), (at(8), at(15), 2, 3), (at(22, 1), at(22, 1), 1, 1)]
    assert ends[1] == [(at(1), at(15), 4, 5), (at(22, 1), at(22, 1), 1, 1)]


def test_trips_move_baskets_once_and_count_each_in_every_trip(spark):
    at = lambda day: dt.datetime(2016, 3, day)
    sale = lambda basket, when: (basket, when, 1, 5, 1, 10.0, 0.0, 0, at(31))
    columns = ", ".join(f"{n} {t}" for n, t in tables_schema())
    # Basket 1 lies in both trips, on two days of the first; its rows come from two loads.
    loads = [[sale(1, at(1)), sale(1, at(3)), sale(2, at(3))], [sale(1, at(3)), sale(1, at(20)), sale(3, at(20))]]
    first, second = (trips.basket_days(spark.createDataFrame(rows, columns)) for rows in loads)
    stored = storage.stage_table(first.unionByName(second), "test-baskets")
    found = trips.shopping_trips(stored.repartition(4, "CustomerID"))
    assert [(r["trip_start"], r["baskets"], r["lines"]) for r in found.orderBy("trip_start").collect()] == [(at(1), 2, 4), (at(20), 2, 2)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1


def tables_schema():
    from retailscope.sources import schemas

    return [(f.name, f.dataType.simpleString()) for f in schemas.RAW_LINES.fields]
