"""Hard negatives against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from cohortclimate.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int"


def expected(rows):
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    result = []
    for a in (i for i in usable if i % 5 == 0):
        scores = sorted((-sum(x * y for x, y in zip(usable[a][1], v)), i, label)
                        for i, (label, v) in usable.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2] == usable[a][0]][:hn.POSITIVES]:
            fits = [(-n, i) for n, i, label in scores
                    if label != usable[a][0] and 50 * -p <= 100 * -n <= 95 * -p][:hn.NEGATIVES]
            result += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(fits, 1)]
    return sorted(result)


def mined(spark, rows):
    df = spark.createDataFrame([(i, v, label, "x", 1) for i, v, label in rows], SCHEMA)
    return sorted(tuple(r) for r in hn.hard_negatives(df, F.col("vec_id") % 5 == 0).collect())


def vectors(n, seed=4):
    """Vectors in eighths around few centres, so that scores often tie."""
    rng = random.Random(seed)
    centres = [[rng.choice((-1.0, 0.0, 1.0)) for _ in range(6)] for _ in range(5)]
    return [(i, [c + rng.randrange(-3, 4) / 8 for c in rng.choice(centres)], rng.randrange(3)) for i in range(n)]


def test_negatives_equal_all_pairs_in_one_task_and_in_many(spark, monkeypatch):
    rows = [*vectors(150), (200, None, 1), (205, [1.0, None, 0.0], 1), (210, [1.0, float("nan")], 1),
            (215, [float("inf"), 1.0], 1), (220, [1.0, 1.0], None), (225, [1.0, 1.0], 1), (230, [], 2)]
    found = mined(spark, rows)
    assert found == expected(rows) and found
    monkeypatch.setattr(hn, "GROUP", 7)
    monkeypatch.setattr(hn, "SHARE", 40)
    assert mined(spark, rows) == found


def test_repeated_rows_count_once_and_small_tables_give_no_rows(spark):
    rows = vectors(40)
    assert mined(spark, [*rows, *rows]) == expected(rows)
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1), (1, [1.0], 1)]) == []
    assert mined(spark, [(1, [1.0], 1), (2, [1.0], 2)]) == []
