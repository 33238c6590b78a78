"""Streaming jobs (final state and restarts), plan shape, and the propensity model."""

from __future__ import annotations

from pyspark.sql import functions as F
from retailscope.operators import consumers
from retailscope.plans import catalog, propensity
from retailscope.plans.catalog import model
from retailscope.sources import storage, tables


def landing_in_parts(spark, tables_dir: str, parts: int) -> tuple[str, list]:
    """The lines of ``tables_dir`` split by load time into ``parts`` frames, and an empty landing folder."""
    lines = tables.read_lines(spark, tables.table_path(tables_dir, "shop_lines"))
    probs = [i / parts for i in range(1, parts)]
    cuts = lines.agg(F.percentile_approx("LoadedAt", probs, 10000).alias("c")).first()["c"]
    bounds = [None, *cuts, None]
    frames = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("LoadedAt") > F.lit(lo).cast("timestamp_ntz"))
        if hi is not None:
            cond = cond & (F.col("LoadedAt") <= F.lit(hi).cast("timestamp_ntz"))
        frames.append(lines.filter(cond))
    return storage.work_dir(spark, "test-landing"), frames


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_stays_in_the_jvm_and_prunes_the_scan(spark, sf0001):
    m = model(spark, sf0001)
    text = plan_text(consumers.basket_partials(m.purchases))
    assert "PythonUDF" not in text and "EvalPython" not in text
    assert "PushedFilters: [IsNotNull(Quantity), IsNotNull(CustomerID), GreaterThan(Quantity,0)" in text
    assert "LoadedAt" not in text.split("ReadSchema:")[1].split("\n")[0]
    features = plan_text(m.features)
    assert "PythonUDF" not in features and "EvalPython" not in features


def test_top_products_limit_runs_before_the_shuffle(spark, sf0001):
    df = catalog.top_products_by_tier(spark, sf0001)
    df.collect()
    assert "WindowGroupLimit" in plan_text(df)


def test_ranking_numbers_rows_inside_range_partitions(spark, sf0001):
    from retailscope.operators import ranking

    rows = model(spark, sf0001).consumer_rows.select("CustomerID", "total_price")
    numbered = ranking.range_numbered(rows)
    numbered.collect()
    text = plan_text(numbered)
    assert "rangepartitioning(total_price" in text
    assert "SinglePartition" not in text
    tiered = plan_text(model(spark, sf0001).tiered)
    assert "rangepartitioning" not in tiered


def test_propensity_model_separates_churners(spark, sf001):
    result = propensity.churn_propensity(spark, sf001, storage.work_dir(spark, "test-model"))
    scores = result.scores.toPandas()
    assert result.holdout_auc >= 0.70
    assert scores.churn_probability.between(0, 1).all()
    assert set(scores.label.unique()) <= {0, 1}
    assert "label" not in propensity.PREDICTORS
    assert storage.exists(spark, result.model_path)
