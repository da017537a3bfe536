"""New households go to the nearest saved segment, whatever else is delivered with them."""

import random

import numpy as np

from widetable.plans.segments import save_segments, score_segments

SCHEMA = "household_id long, loc string, a string, b string, flat string"


def _rows(rng, ids):
    return [(i, "x", str(rng.randrange(50)), rng.choice(["1.5", "-2", "none", None]), "7") for i in ids]


def _vectors(rows):
    number = lambda x: float(x) if x and x != "none" else 0.0
    return np.array([[number(r[2]), number(r[3]), number(r[4])] for r in rows])


def test_scores_are_distances_to_the_most_similar_earlier_household(spark):
    rng = random.Random(5)
    earlier, new = _rows(rng, range(60)), _rows(rng, range(100, 140))
    saved = save_segments(spark.createDataFrame(earlier, SCHEMA))
    x, y = _vectors(earlier), _vectors(new)
    deviation = x.std(axis=0, ddof=1)
    scale = np.divide(1, deviation, out=np.zeros(3), where=deviation > 0)
    want = (((y[:, None] - x[None]) * scale) ** 2).sum(axis=2).min(axis=1)
    got = {r.household_id: r for r in score_segments(spark, saved, spark.createDataFrame(new * 2, SCHEMA)).collect()}
    assert sorted(got) == [r[0] for r in new]
    assert np.allclose([got[r[0]].sq_distance for r in new], want)
    alone = score_segments(spark, saved, spark.createDataFrame(new[:1], SCHEMA)).collect()
    assert alone == [got[new[0][0]]]


def test_few_or_no_earlier_households(spark):
    new = spark.createDataFrame(_rows(random.Random(6), range(3)), SCHEMA)
    nothing = save_segments(new.limit(0))
    assert sorted(map(tuple, score_segments(spark, nothing, new).collect())) == [(i, None, None) for i in range(3)]
    one = save_segments(new.limit(1))  # one row has no deviation, so all vectors are zero
    assert sorted(map(tuple, score_segments(spark, one, new).collect())) == [(i, 0, 0.0) for i in range(3)]
    assert score_segments(spark, one, new.limit(0)).count() == 0
