import numpy as np
import pytest
from pyspark.sql import functions as F

from tillsight.operators import evaluation, kmeans
from tillsight.plans import segments as seg

from test_kmeans import NINE, POINT_SCHEMA

LABELLED_SCHEMA = POINT_SCHEMA + ", cluster int"


def labelled_of(spark, rows):
    rows = [(int(r[0]), float(r[1]), float(r[2]), float(r[3]), int(r[4])) for r in rows]
    df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    return df.withColumn("_pid", F.monotonically_increasing_id())


def scores(spark, labelled, tile_rows=evaluation.TILE_ROWS):
    dispersion = evaluation.cluster_dispersion(labelled)
    terms, valid = evaluation.silhouette_terms(labelled, tile_rows=tile_rows)
    return (evaluation.mean_silhouette(terms, valid).first().silhouette,
            evaluation.calinski_harabasz(dispersion).first()[0],
            evaluation.davies_bouldin(dispersion).first()[0])


def numpy_scores(x, labels):
    """Published formulas, computed directly."""
    ks = np.unique(labels)
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(2))
    sil = []
    for i in range(len(x)):
        own = labels == labels[i]
        if own.sum() == 1:
            sil.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in ks if c != labels[i])
        sil.append(0.0 if a == b == 0 else (b - a) / max(a, b))
    means = np.array([x[labels == c].mean(0) for c in ks])
    sizes = np.array([(labels == c).sum() for c in ks])
    overall = x.mean(0)
    between = (sizes * ((means - overall) ** 2).sum(1)).sum()
    within = sum(((x[labels == c] - means[j]) ** 2).sum() for j, c in enumerate(ks))
    n, k = len(x), len(ks)
    ch = 1.0 if within == 0 else (between / (k - 1)) / (within / (n - k))
    s = np.array([np.sqrt(((x[labels == c] - means[j]) ** 2).sum(1)).mean()
                  for j, c in enumerate(ks)])
    r = []
    for i in range(k):
        ratios = [0.0 if np.allclose(means[i], means[j]) else
                  (s[i] + s[j]) / np.sqrt(((means[i] - means[j]) ** 2).sum())
                  for j in range(k) if j != i]
        r.append(max(ratios))
    return float(np.mean(sil)), float(ch), float(np.mean(r))


def test_nine_customers(spark):
    rows = [(*r, i // 3) for i, r in enumerate(NINE)]
    sil, ch, db = scores(spark, labelled_of(spark, rows))
    assert sil == pytest.approx(0.915579, abs=1e-6)
    assert ch == pytest.approx(920.335634, rel=1e-8)
    assert db == pytest.approx(0.084122, abs=1e-6)


def test_single_point_cluster(spark):
    rows = [(1, 0.0, 0.0, 0.0, 0), (2, 2.0, 0.0, 0.0, 0), (3, 10.0, 0.0, 0.0, 1)]
    labelled = labelled_of(spark, rows)
    sil, ch, db = scores(spark, labelled)
    assert sil == pytest.approx(0.516667, abs=1e-6)
    assert ch == pytest.approx(27.0)
    assert db == pytest.approx(0.111111, abs=1e-6)
    per_cluster = {r.cluster: r.within_ss for r in evaluation.cluster_dispersion(labelled).collect()}
    assert sum(per_cluster.values()) == pytest.approx(2.0)


def test_undefined_scores_are_null(spark):
    rows = [(1, 0.0, 0.0, 0.0, 0), (2, 1.0, 0.0, 0.0, 0)]
    assert scores(spark, labelled_of(spark, rows)) == (None, None, None)
    rows = [(1, 0.0, 0.0, 0.0, 0), (2, 1.0, 0.0, 0.0, 1)]
    assert scores(spark, labelled_of(spark, rows)) == (None, None, None)


def test_scores_match_numpy_on_tiles(spark, small):
    labelled = seg.fixed_start_clustering(seg.clean_points(spark, small)).labelled
    rows = labelled.collect()
    x = np.array([[r.recency_days, r.frequency, r.monetary_value] for r in rows])
    labels = np.array([r.cluster for r in rows])
    expected = numpy_scores(x, labels)
    one_tile = scores(spark, labelled)
    many_tiles = scores(spark, labelled, tile_rows=7)
    for got in (one_tile, many_tiles):
        assert got == pytest.approx(expected, rel=1e-9)


def test_renumbering_does_not_change_scores(spark, small):
    labelled = seg.fixed_start_clustering(seg.clean_points(spark, small)).labelled
    swapped = labelled.withColumn("cluster", (F.lit(2) - F.col("cluster")).cast("int"))
    assert scores(spark, swapped) == pytest.approx(scores(spark, labelled), rel=1e-12)


def test_between_plus_within_is_single_cluster_inertia(spark, small):
    points = seg.clean_points(spark, small)
    labelled = seg.fixed_start_clustering(points).labelled
    disp = evaluation.cluster_dispersion(labelled).collect()
    n = sum(r.size for r in disp)
    overall = np.array([sum(r.size * r[c] for r in disp) / n
                        for c in ("recency_days", "frequency", "monetary_value")])
    between = sum(r.size * ((np.array([r.recency_days, r.frequency, r.monetary_value])
                             - overall) ** 2).sum() for r in disp)
    within = sum(r.within_ss for r in disp)
    assert between + within == pytest.approx(kmeans.single_cluster_inertia(points), rel=1e-9)


def test_sampled_silhouette_is_exact_when_all_points_fit(spark, small):
    exact = seg.silhouette(spark, small).first().silhouette
    sampled = seg.silhouette_sampled(spark, small).first()
    assert sampled.silhouette == pytest.approx(exact, rel=1e-12)
    estimate = seg.silhouette_sampled(spark, small, sample_points=25).first()
    assert estimate.sampled_points == 25


def test_separation_law_gives_davies_bouldin(spark, small):
    pairs = seg.centroid_separation(spark, small).collect()
    worst = {}
    for p in pairs:
        worst[p.cluster_i] = max(worst.get(p.cluster_i, 0.0), p.ratio)
    db = seg.davies_bouldin(spark, small).first()[0]
    assert np.mean(list(worst.values())) == pytest.approx(db, rel=1e-12)
