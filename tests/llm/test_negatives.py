import random

import numpy as np
from pyspark.sql import functions as F

from kassa.llm.negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score string, anchor string"


def expected(rows: list, positives: int = 5, negatives: int = 3) -> list:
    """Score every pair.  Ids are distinct here."""
    whole = [(i, np.floor(256 * np.array(v, dtype=np.float32).astype(float)), g) for i, v, g in rows
             if g is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for i, v, g in whole:
        if i % 5 == 0:
            scored = sorted((-int(v @ w), j, h) for j, w, h in whole if j != i)
            for p, j, _ in [s for s in scored if s[2] == g][:positives]:
                within = [s for s in scored if s[2] != g and 50 * -p <= 100 * -s[0] <= 95 * -p][:negatives]
                found += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(within)]
    return sorted(found)


def table(spark, rows: list):
    return spark.createDataFrame([(i, v, g, "x", None, "y") for i, v, g in rows], SCHEMA).repartition(4)


def mined(spark, rows: list) -> list:
    return sorted(map(tuple, mine_hard_negatives(table(spark, rows), F.col("vec_id") % 5 == 0).collect()))


def test_same_rows_as_scoring_every_pair(spark):
    """Clustered and scattered vectors, many equal ones, nulls and infinities."""
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(20)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in centres[i % 6]], i % 4) for i in range(300)]
    rows += [(300 + i, centres[0], i % 2) for i in range(60)]
    rows += [(400, None, 1), (405, [None] * 20, 1), (410, [float("nan")] + [1.0] * 19, 1), (415, centres[1], None),
             (420, [float("inf")] * 20, 1), (425, [0.0] * 20, 1), (430, centres[2], 99), (435, [-x for x in centres[0]], 0)]
    found = mined(spark, rows)
    assert found == expected(rows)
    assert len(found) > 500


def test_lone_rows_and_an_empty_table(spark):
    rows = [(5, [1.0, 0.5], 1), (6, [1.0], 1), (7, [0.7, 0.0], 2)]
    assert mined(spark, rows) == [(5, 6, 1, 7, 65536, 45824)]
    assert mined(spark, rows[:1]) == []
    assert mined(spark, []) == []
    assert len(mined(spark, rows + rows)) == 12  # 2 anchors, 3 positives, 2 negatives
