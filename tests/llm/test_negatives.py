"""Hard negatives against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import negatives

ANCHORS = [0, 5, 10, 15, 20, 333, 9_999]


def brute_force(rows, anchors, positives=5, k=10):
    out = set()
    for a in anchors:
        own = [(label, v) for i, label, v in rows if i == a]
        if not own:
            continue
        label, q = min(own)
        scores = [(-sum(x * y for x, y in zip(q, v)), i, other) for i, other, v in rows]
        for minus, positive in sorted((s, i) for s, i, other in scores if other == label and i != a)[:positives]:
            fits = sorted((s, i) for s, i, other in scores if other != label and 30 * -minus <= 100 * -s <= 90 * -minus)
            out |= {(a, positive, rank, i, -minus, -s) for rank, (s, i) in enumerate(fits[:k], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"BLOCK": 40, "LEAF": 8, "CHILDREN": 2, "ANCHORS": 3, "PAGE": 4}])
@pytest.mark.parametrize("scale", [100, 10**7])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, sizes, scale):
    for name, value in sizes.items():
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(label), (scale * (centres[label] + rng.normal(size=6))).astype(int).tolist()) for i, label in enumerate(rng.integers(0, 4, 300))]
    rows += [(400 + i, 1, rows[0][2]) for i in range(60)]  # one vector many times
    rows += [(600, 2, [0] * 6), (601, 3, [scale])]
    vectors = spark.createDataFrame([(*r, "kept") for r in rows], "vec_id long, label long, vector array<bigint>, block string").repartition(4)
    got = negatives.hard_negatives(vectors, vectors.where(F.col("vec_id").isin(ANCHORS))).collect()
    assert len(got) == len(set(got)) > 50
    assert {tuple(r) for r in got} == brute_force(rows, ANCHORS)


def test_nothing_to_mine(spark):
    vectors = spark.createDataFrame([(1, 1, [3, 4]), (2, 1, [3, 4])], "vec_id long, label long, vector array<bigint>")
    assert negatives.hard_negatives(vectors, vectors).count() == 0
    assert negatives.hard_negatives(vectors.limit(0), vectors).count() == 0
    assert negatives.hard_negatives(vectors, vectors.limit(0)).count() == 0


def test_boxes_bound_every_product():
    rng = np.random.default_rng(0)
    x, q = rng.integers(-9, 9, (50, 5)), rng.integers(-9, 9, (7, 5))
    least, greatest = negatives.intervals(q, x.min(axis=0)[None], x.max(axis=0)[None])
    assert (least <= q @ x.T).all() and (q @ x.T <= greatest).all()
    assert sorted(negatives.tile_order(x, 4)) == list(range(50))
