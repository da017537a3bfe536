"""Principal axes against a direct eigendecomposition of the sample covariance."""

import numpy as np

from widetable.plans import household


def test_pca_matches_numpy(spark, small_dir):
    vecs, cols = household.scaled_vectors(spark, small_dir)
    x = np.array([r.scaled for r in vecs.collect()])
    k = 5
    fit = household.household_pca_fit(spark, small_dir, k=k).collect()
    cov = np.cov(x, rowvar=False)
    lam, vec = np.linalg.eigh(cov)
    order = np.argsort(lam)[::-1]
    lam, vec = lam[order], vec[:, order]
    share = lam / lam.sum()
    pos = {c: i for i, c in enumerate(cols)}
    for j in range(k):
        rows = [r for r in fit if r.component == j]
        assert abs(rows[0].explained_variance - share[j]) < 1e-8
        unique = lam[j] > 1e-9 * lam[0] and (j == 0 or abs(lam[j] - lam[j - 1]) > 1e-9 * lam[0]) and (
            j + 1 >= len(lam) or abs(lam[j] - lam[j + 1]) > 1e-9 * lam[0])
        if not unique:
            continue
        ours = np.zeros(len(cols))
        for r in rows:
            ours[pos[r.attribute]] = r.loading
        ref = vec[:, j]
        ref = ref * np.sign(ref[np.argmax(np.abs(ref))])
        assert np.allclose(ours, ref, atol=1e-6)


def test_scores_are_projections(spark, small_dir):
    vecs, cols = household.scaled_vectors(spark, small_dir)
    k = 3
    fit = household.household_pca_fit(spark, small_dir, k=k).collect()
    w = np.zeros((len(cols), k))
    pos = {c: i for i, c in enumerate(cols)}
    for r in fit:
        w[pos[r.attribute], r.component] = r.loading
    scores = household.household_pca_reduce(spark, small_dir, k=k).collect()
    first = {r.household_id: np.array(r.scaled) for r in vecs.collect()}
    for r in scores[:60]:
        assert abs(first[r.household_id] @ w[:, r.component] - r.score) < 1e-8 * (1 + abs(r.score))
