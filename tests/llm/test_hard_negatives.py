"""Hard negatives against sorting all scores, on small random vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.hard_negatives import embedding_negatives, exact_products, mine_negatives


@pytest.mark.parametrize("top,dim", [(1, 1), (300, 64), (10**5, 700), (2**30, 1), (2**24, 900)])
def test_products_are_exact(top, dim):
    rng = np.random.default_rng(top)
    a, b = rng.integers(-top, top + 1, (7, dim)), rng.integers(-top, top + 1, (9, dim))
    a[0], b[0], b[1] = top, top, -top
    assert (exact_products(a, b) == a @ b.T).all()


def plain_negatives(rows, is_anchor, positives=5, negatives=10):
    found = []
    for anchor, label, v in rows:
        if not is_anchor(anchor):
            continue
        others = sorted(((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in rows if i != anchor))
        for score, positive, _ in [o for o in others if o[2] == label][:positives]:
            hard = [o for o in others if o[2] != label and 30 * -score <= -100 * o[0] <= 90 * -score][:negatives]
            found += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(hard, 1)]
    return sorted(found)


def test_equals_sorting_all_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(i, int(rng.integers(4)), rng.integers(-3, 9, 6).tolist()) for i in range(300)]
    rows += [(i, i % 4, rows[0][2]) for i in range(300, 340)]  # many ties
    vectors = spark.createDataFrame(rows, "id long, label int, v array<long>").repartition(3)
    got = sorted(map(tuple, mine_negatives(vectors, F.col("id") % 20 == 0).collect()))
    assert got == plain_negatives(rows, lambda i: i % 20 == 0) and len(got) > 500


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    schema = "vec_id long, embedding array<float>, label int, score string"
    good = [(0, [1.0, 0.5], 1), (1, [1.0, 0.5], 1), (2, [0.5, 0.25], 2), (3, [0.5, 0.25], 3)]
    odd = [(4, None, 1), (5, [nan, 1.0], 1), (6, [inf, 1.0], 2), (7, [None, 1.0], 2), (8, [1.0, 0.5], None),
           (None, [1.0, 0.5], 1), (2, [0.5, 0.25], 2), (0, [1.0, 0.5], 1), (9, [1.0], 1), (10, [], 1), (11, [3e38, 1.0], 2)]
    table = spark.createDataFrame([(*r, "extra") for r in good + odd], schema)
    got = [tuple(r) for r in embedding_negatives(table).orderBy("rank").collect()]
    positive, negative = 256**2 + 128**2, (256**2 + 128**2) // 2
    assert got == [(0, 1, 1, 2, positive, negative), (0, 1, 2, 3, positive, negative)]
    assert embedding_negatives(table.limit(0)).count() == 0
