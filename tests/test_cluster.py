"""Segmentation ends on a stable partition; planted clusters are recovered."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from widetable.operators import cluster
from widetable.operators.viewing import typed_tunings
from widetable.plans import household
from widetable.sources import read_tunings


def _check_stable(x: np.ndarray, labels: np.ndarray):
    ks = sorted(set(labels.tolist()))
    centres = np.array([x[labels == k].mean(0) for k in ks])
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(2)
    own = d2[np.arange(len(x)), [ks.index(k) for k in labels]]
    assert np.all(own <= d2.min(1) + 1e-9 * (1 + d2.min(1)))


def test_planted_blobs_are_recovered(spark):
    # Made-up points: three tight groups far apart, with repeated rows.
    rng = np.random.default_rng(1)
    pts = []
    for cx in (0.0, 50.0, 2500.0):
        for _ in range(40):
            pts.append([cx + rng.normal(scale=0.1), rng.normal(scale=0.1)])
    pts += pts[:5]
    df = spark.createDataFrame([(i, [float(a), float(b)]) for i, (a, b) in enumerate(pts)], "id long, v array<double>")
    centres, _ = cluster.stable_kmeans(df, "v", 3)
    got = cluster.assign(df, "v", centres).select("id", "cluster").collect()
    labels = np.array([r.cluster for r in sorted(got)])
    x = np.array(pts)
    truth = np.array([0 if p[0] < 25 else 1 if p[0] < 1000 else 2 for p in pts])
    for t in range(3):
        assert len(set(labels[truth == t].tolist())) == 1
    _check_stable(x, labels)


def test_k_is_capped_by_distinct_vectors(spark):
    df = spark.createDataFrame([(i, [float(i % 3)]) for i in range(12)], "id long, v array<double>")
    centres, _ = cluster.stable_kmeans(df, "v", 200)
    assert len(centres) == 3
    centres, _ = cluster.stable_kmeans(df.where("v[0] = 2"), "v", 200)
    assert centres.tolist() == [[2.0]]


def test_household_segmentation_is_stable(spark, small_dir):
    seg = household.household_segmentation(spark, small_dir, k=5)
    vecs, _ = household.scaled_vectors(spark, small_dir)
    joined = vecs.dropDuplicates(["household_id"]).join(seg, "household_id").collect()
    x = np.array([r.scaled for r in joined])
    labels = np.array([r.cluster for r in joined])
    assert seg.count() == vecs.select("household_id").distinct().count()
    # Centres are means over all rows (repeats included); repeats are whole copies of a
    # household, so weighting by copies keeps the check exact.
    all_rows = vecs.join(seg, "household_id").collect()
    xa = np.array([r.scaled for r in all_rows])
    la = np.array([r.cluster for r in all_rows])
    _check_stable(xa, la)
    sq = {r.household_id: r.sq_distance for r in joined}
    for k in set(labels.tolist()):
        c = xa[la == k].mean(0)
        for r in [r for r in joined if r.cluster == k][:3]:
            assert abs(((np.array(r.scaled) - c) ** 2).sum() - sq[r.household_id]) < 1e-6 * (1 + sq[r.household_id])


def test_segment_profile_matches_member_means(spark, small_dir):
    prof = household.household_segment_profile(spark, small_dir, k=4).collect()
    seg = {r.household_id: r.cluster for r in household.household_segmentation(spark, small_dir, k=4).collect()}
    hw = household.households(spark, small_dir)
    cols = household.kept_columns(spark, small_dir)
    rows = household.household_feature_vectors(spark, small_dir).collect()
    x = np.array([r.features for r in rows])
    labels = np.array([seg[r.household_id] for r in rows])
    panel = x.mean(0)
    for r in prof:
        j = cols.index(r.attribute)
        members = x[labels == r.cluster]
        assert r.rows == len(members)
        assert abs(r.segment_mean - members[:, j].mean()) <= 1e-9 * (1 + abs(r.segment_mean))
        assert abs(r.panel_mean - panel[j]) <= 1e-9 * (1 + abs(panel[j]))
    assert hw.count() == len(rows)


def test_segment_reports_match_their_members(spark, small_dir):
    seg = {r.household_id: r.cluster for r in household.household_segmentation(spark, small_dir, k=5).collect()}
    vecs, cols = household.scaled_vectors(spark, small_dir)
    rows = vecs.collect()
    x = np.array([r.scaled for r in rows])
    labels = np.array([seg[r.household_id] for r in rows])
    means = {k: x[labels == k].mean(0) for k in set(labels.tolist())}
    centres = {(r.cluster, r.attribute): r.value for r in household.household_kmeans_centers(spark, small_dir, k=5).collect()}
    assert len(centres) == len(means) * len(cols)
    for k, mean in means.items():
        assert np.allclose([centres[k, c] for c in cols], mean)
    cost = household.household_kmeans_cost(spark, small_dir, k=5).first()
    assert np.isclose(cost.wssse, sum(((x[labels == k] - m) ** 2).sum() for k, m in means.items()))
    sizes = {r.cluster: r.households for r in household.household_segment_sizes(spark, small_dir, k=5).collect()}
    assert sizes == Counter(seg.values())

    minutes = defaultdict(list)
    for r in typed_tunings(read_tunings(spark, small_dir)).select("household_id", "live_mins").collect():
        if r.household_id in seg:
            minutes[seg[r.household_id]].append((r.household_id, r.live_mins))
    for r in household.segment_viewing_profile(spark, small_dir, k=5).collect():
        members = minutes.pop(r.cluster)
        known = [m for _, m in members if m is not None]
        assert (r.viewing_rows, r.households) == (len(members), len({h for h, _ in members}))
        assert np.isclose(r.mean_live_mins, np.mean(known))
    assert not minutes


def test_sweep_costs_fall_to_zero(spark):
    # Made-up points: four places, so one cluster costs their spread and four cost nothing.
    points = [0.0, 1.0, 10.0, 11.0] * 5
    df = spark.createDataFrame([([p],) for p in points], "v array<double>")
    costs = {r.k: (r.clusters, r.wssse) for r in cluster.sweep_costs(spark, df, "v", [1, 4, 9]).collect()}
    assert costs[1] == (1, pytest.approx(np.var(points) * len(points)))
    assert costs[4] == costs[9] == (4, pytest.approx(0.0, abs=1e-9))


def test_sweep_fits_share_their_passes(spark, monkeypatch):
    # Made-up points without groups, on which each fit needs several passes.
    points = np.random.default_rng(3).random((400, 2)) * 10
    df = spark.createDataFrame([(p.tolist(),) for p in points], "v array<double>")
    vectors = df.select(array_to_vector("v").alias("features"))
    fits = {k: KMeans(k=k, seed=1, maxIter=1000).fit(vectors).summary for k in (3, 6, 9)}
    passes, one_pass = [], cluster._cluster_sums
    monkeypatch.setattr(cluster, "_cluster_sums", lambda *a: passes.append(1) or one_pass(*a))
    costs = {r.k: r.wssse for r in cluster.sweep_costs(spark, df, "v", list(fits)).collect()}
    assert len(passes) == max(f.numIter for f in fits.values())
    assert costs == {k: pytest.approx(f.trainingCost, rel=1e-4) for k, f in fits.items()}


def test_far_from_zero_clusters_come_to_rest(spark):
    # Made-up points whose sums lose more digits than the centres may move.
    df = spark.createDataFrame([([1e9 + i % 7 + 100 * (i % 3)],) for i in range(500)], "v array<double>")
    centres, _ = cluster.stable_kmeans(df, "v", 3)
    assert sorted(np.round(centres[:, 0] - 1e9).tolist()) == [3.0, 103.0, 203.0]
