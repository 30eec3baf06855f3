"""Hard negatives against a comparison with every row."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from provena.llm import hard_negatives
from provena.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def plain(rows, positives=5, negatives=10):
    whole = {i: (label, [math.floor(256 * x) for x in vector]) for i, vector, label, _ in rows if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    result = []
    for anchor in (i for i in whole if i % 10 == 0):
        ranked = sorted((-score(anchor, i), i) for i in whole if i != anchor)
        for high, positive in [(s, i) for s, i in ranked if whole[i][0] == whole[anchor][0]][:positives]:
            inside = [(-s, i) for s, i in ranked if whole[i][0] != whole[anchor][0] and 30 * -high <= 100 * -s <= 90 * -high]
            result += [(anchor, positive, k, i, -high, s) for k, (s, i) in enumerate(inside[:negatives], 1)]
    return sorted(result)


@pytest.mark.parametrize("per_shard", [1 << 16, 150])
def test_equals_comparing_all_rows(spark, monkeypatch, per_shard):
    monkeypatch.setattr(hard_negatives, "ROWS_PER_SHARD", per_shard)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(6, 9))
    vectors = [(centres[k % 6] + draw.normal(size=9) * (0.3 if k % 2 else 1)).astype("f4").tolist() for k in range(400)]
    vectors[100:160] = [vectors[0]] * 60  # made-up copies that fill a cell with equal scores
    rows = [(k, vector, k % 4, "taken") for k, vector in enumerate(vectors)]
    rows += [(400, None, 1, None), (410, [1.0, None], 1, None), (420, [float("nan")] * 9, 1, None), (430, [float("inf")] * 9, 2, None), (440, vectors[3], None, None), (450, [1.0, 2.0], 3, None), (460, [], 3, None), (470, [0.0] * 9, 0, None)]
    rows += [(480, [3e5] * 9, 1, None), (481, [2e5] * 9, 1, None), (482, [1.5e5] * 9, 2, None)]  # products beyond what doubles hold
    found = mine_hard_negatives(spark.createDataFrame(rows + rows[:30], SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows)


def test_without_usable_rows(spark):
    for rows in ([], [(0, None, 1, None)], [(0, [1.0], 1, None)]):
        assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []
