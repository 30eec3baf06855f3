"""Approximate metrics stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from provena import jobs
from provena.plans import kpis
from provena.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_basket_count_error(spark, root):
    approx = jobs.approx_basket_count(spark, root)
    exact = kpis.basket_count(Warehouse(spark, root).fact_sales, "1900-01-01", "2999-12-31")
    a = approx.withColumnRenamed("channel", "a_channel").withColumnRenamed("business_date", "a_date")
    cond = exact["channel"].eqNullSafe(a["a_channel"]) & (exact["business_date"] == a["a_date"])
    joined = exact.join(a, cond, "full_outer").collect()
    assert len(joined) == approx.count() == exact.count()
    for r in joined:
        assert r.basket_count is not None and r.approx_basket_count is not None
        if r.basket_count < 100:
            assert r.approx_basket_count == r.basket_count
        else:
            assert abs(r.approx_basket_count - r.basket_count) <= 0.05 * r.basket_count


def _exact_quantiles(df, qs):
    """Per group, the smallest value with at least q of the group's readings at or below it."""
    w = Window.partitionBy("warehouse_name", "month").orderBy("temp_c")
    ranked = df.withColumn("_cum", F.count(F.lit(1)).over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    ranked = ranked.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("warehouse_name", "month")))
    return ranked.groupBy(F.col("warehouse_name").alias("w"), F.col("month").alias("m")).agg(
        *[F.min(F.when(F.col("_cum") >= F.lit(q) * F.col("_n"), F.col("temp_c"))).alias(f"q{i}") for i, q in enumerate(qs)]
    )


def test_approx_percentiles_within_rank_and_value_bounds(spark, root):
    fact = Warehouse(spark, root).fact_cold_chain_readings.where(F.col("temp_c").isNotNull()).select(
        "warehouse_name", F.trunc(F.to_date("reading_ts_utc"), "month").alias("month"), "temp_c")
    approx = jobs.approx_temperature_percentiles(spark, root)
    for q, col in [(0.5, "p50_temp_c"), (0.95, "p95_temp_c")]:
        exact = _exact_quantiles(fact, [q - 0.01, q + 0.01, q])
        cond = approx["warehouse_name"].eqNullSafe(exact["w"]) & (approx["month"] == exact["m"])
        rows = approx.join(exact, cond, "left").collect()
        assert len(rows) == approx.count()
        for r in rows:
            est = r[col]
            assert r.q0 <= est <= r.q1
            assert abs(est - r.q2) <= 0.02 * abs(r.q2) + 1e-12
