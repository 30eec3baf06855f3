"""The multi-pass exact median equals Spark's single-buffer exact percentile."""

import random

import pytest
from pyspark.sql import functions as F

from provena.operators.aggregates import group_median


def _percentile_median(df):
    m = F.percentile(F.col("v").cast("double"), F.lit(0.5))
    return {r[0]: r[1] for r in df.groupBy("g").agg(m.alias("m")).where("m IS NOT NULL").collect()}


@pytest.mark.parametrize("span", [10, 10**9, 10**12, 2**62])
@pytest.mark.parametrize("cells,pick_span", [(1 << 16, 1 << 20), (256, 256)])
def test_matches_percentile_whatever_the_spread(spark, span, cells, pick_span):
    # Small cells and pick span force many refining passes on the larger groups.
    rng = random.Random(span)
    rows = []
    for group, n in [(None, 5), ("one", 1), ("two", 2), ("odd", 7), ("hot", 5000)]:
        for _ in range(n):
            rows.append((group, 12345 if rng.random() < 0.3 else rng.randint(-span // 2, span // 2)))
    rows += [("only_nulls", None), ("one", None)]
    df = spark.createDataFrame(rows, "g string, v long")
    got = {r[0]: r[1] for r in group_median(df, ["g"], "v", cells=cells, pick_span=pick_span).collect()}
    assert got == _percentile_median(df)
    assert "only_nulls" not in got and None in got


def test_two_keys_and_a_repeated_value(spark):
    rows = [("w", d, 7) for d in range(3) for _ in range(50)] + [("w", 0, 8)]
    df = spark.createDataFrame(rows, "w string, d int, v long")
    got = sorted(tuple(r) for r in group_median(df, ["w", "d"], "v", "med", cells=2, pick_span=4).collect())
    assert got == [("w", 0, 7.0), ("w", 1, 7.0), ("w", 2, 7.0)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "g string, v long")
    assert group_median(df, ["g"], "v").collect() == []
