import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import hard_negatives

SCHEMA = "id long, label int, vector array<float>, score string"


def plain_negatives(rows, asks, positives, negatives):
    whole = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, _ in rows
             if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, label, a in whole:
        if not asks(anchor):
            continue
        near = sorted((-sum(p * q for p, q in zip(a, v)), i, y) for i, y, v in whole)
        for p, positive, _ in [x for x in near if x[2] == label and x[1] != anchor][:positives]:
            inside = [x for x in near if x[2] != label and 30 * -p <= 100 * -x[0] <= 90 * -p]
            out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(inside[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [40, 100_000])
def test_negatives_as_in_plain_python(spark, block):
    r = random.Random(4)
    vectors = [[np.float32(r.gauss(0.1, 0.3)).item() for _ in range(12)] for _ in range(60)]
    rows = [(i, i % 3, vectors[i % 60], "x") for i in range(300)]  # each vector five times, so there are many ties
    odd = [(None, 1, vectors[0]), (300, None, vectors[0]), (301, 1, None), (302, 1, [None, *vectors[0][1:]]), (303, 1, [float("nan"), *vectors[0][1:]]),
           (304, 1, [float("inf")] * 12), (305, 1, []), (310, 2, vectors[1][:5]), (320, 7, [0.0] * 12), (330, 0, [-x for x in vectors[3]])]
    rows += [(*x, "x") for x in odd]
    df = spark.createDataFrame(rows, SCHEMA)
    found = hard_negatives.mine(df, F.col("id") % 10 == 0, positives=4, negatives=6, block=block)
    found = [tuple(x) for x in found.collect()]
    assert len(set(found)) == len(found) > 500
    assert set(found) == plain_negatives(rows, lambda i: i % 10 == 0, 4, 6)


def test_packed_products_are_exact():
    r = np.random.default_rng(1)
    for most in (1, 160, 30_000, 1 << 28):
        anchors, rows = r.integers(-most, most + 1, (7, 64)), r.integers(-most, most + 1, (31, 64))
        assert (hard_negatives.scores(anchors, rows) == anchors @ rows.T).all()
        rows[:] = most
        anchors[:3], anchors[3:] = most, -most
        assert (hard_negatives.scores(anchors, rows) == anchors @ rows.T).all()
    assert hard_negatives.fields(np.full((1, 64), 160), np.array([[-160, 160]]))[0] > 1


def test_nothing_to_mine(spark):
    df = spark.createDataFrame([(1, 1, [0.5], "x"), (2, 1, [0.5], "x"), (1, 1, [0.5], "x")], SCHEMA)
    assert hard_negatives.mine(df, F.lit(True)).count() == 0
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
