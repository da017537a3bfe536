"""Estimates equal a least-squares solve with the penalty written as extra rows."""

import numpy as np

from widetable.operators.ridge import cross_estimates
from widetable.plans import household

SCHEMA = "id long, fold int, label double, features array<double>"


def _want(x, y, fold, penalty):
    out = np.full(len(x), np.nan)
    for f in np.unique(fold):
        fit = (fold != f) & ~np.isnan(y)
        if fit.any():
            a = np.column_stack([x[fit], np.ones(fit.sum())])
            extra = np.sqrt(penalty) * np.eye(x.shape[1], x.shape[1] + 1)
            w = np.linalg.lstsq(np.vstack([a, extra]), np.append(y[fit], np.zeros(x.shape[1])), rcond=None)[0]
            out[fold == f] = x[fold == f] @ w[:-1] + w[-1]
    return out


def test_household_estimates(spark, small_dir):
    got = sorted(household.household_viewing_estimates(spark, small_dir).collect())
    vectors = {r.household_id: r.scaled for r in household.scaled_vectors(spark, small_dir)[0].collect()}
    assert [r.household_id for r in got] == sorted(vectors)
    x = np.array([vectors[r.household_id] for r in got])
    y = np.array([np.nan if r.live_minutes is None else r.live_minutes for r in got])
    want = _want(x, y, np.array([r.household_id % 5 for r in got]), 1.0)
    assert np.allclose([r.estimate for r in got], want, rtol=1e-6, atol=1e-6)


def test_far_means_collinear_and_missing_labels(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(40, 3)) + [1e5, 0, -3]
    x = np.column_stack([x, x[:, 1], np.full(40, 2.0)])  # a repeated and a constant attribute
    y, fold = x[:, 1] * 4 + rng.normal(size=40), np.arange(40) % 3
    y[::7] = np.nan
    rows = [(i, int(fold[i]), None if np.isnan(y[i]) else float(y[i]), x[i].tolist()) for i in range(40)]
    got = sorted(cross_estimates(spark.createDataFrame(rows, SCHEMA), 3, 0.5).collect())
    assert np.allclose([r.estimate for r in got], _want(x, y, fold, 0.5), atol=1e-5)


def test_nothing_to_fit_on(spark):
    rows = [(1, 0, 5.0, [1.0]), (2, 0, None, [2.0]), (3, 1, None, [3.0])]
    got = sorted(cross_estimates(spark.createDataFrame(rows, SCHEMA), 2).collect())
    assert [r.estimate for r in got] == [None, None, 5.0]  # the only label is in fold 0
    unlabelled = spark.createDataFrame(rows[1:], SCHEMA)
    assert [r.estimate for r in cross_estimates(unlabelled, 2).collect()] == [None, None]
    assert cross_estimates(unlabelled.limit(0), 2).count() == 0
