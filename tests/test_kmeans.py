import numpy as np
import pytest

from tillsight.operators import kmeans
from tillsight.plans import segments as seg

NINE = [
    (1, 2, 9, 30000), (2, 5, 8, 31000), (3, 8, 10, 32000),
    (4, 30, 4, 11000), (5, 40, 3, 12000), (6, 50, 5, 13000),
    (7, 200, 1, 500), (8, 250, 1, 1000), (9, 300, 1, 1500),
]
POINT_SCHEMA = "customer_id bigint, recency_days double, frequency double, monetary_value double"


def points_of(spark, rows):
    df = spark.createDataFrame([tuple(float(v) if i else int(v) for i, v in enumerate(r))
                                for r in rows], POINT_SCHEMA)
    return kmeans.prepare_points(df)


def fixed_start_numpy(x, ids, k, updates=10, distinct=True):
    """Reference implementation of the fixed-start procedure in NumPy."""
    order = sorted(range(len(x)), key=lambda i: (ids[i], *x[i]))
    starts = []
    for i in order:
        if not distinct or not any(np.array_equal(x[i], s) for s in starts):
            starts.append(x[i].copy())
        if len(starts) == k:
            break
    centres = np.array(starts)
    for _ in range(updates):
        labels = ((x[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
        for c in range(k):
            if (labels == c).any():
                centres[c] = x[labels == c].mean(0)
    labels = ((x[:, None, :] - centres[None]) ** 2).sum(2).argmin(1)
    inertia = ((x - centres[labels]) ** 2).sum()
    return centres, labels, inertia


def test_seeded_fit_on_nine_customers(spark):
    points = points_of(spark, NINE)
    fit = kmeans.seeded_kmeans(points, [3])[3]
    assert fit.sizes == [3, 3, 3]
    assert [c[2] for c in fit.centres] == pytest.approx([1000, 12000, 31000])
    assert fit.inertia == pytest.approx(4_505_222, rel=1e-9)
    assert kmeans.single_cluster_inertia(points) == pytest.approx(1_386_610_670, rel=1e-9)


def test_elbow_needs_enough_distinct_points(spark):
    with pytest.raises(kmeans.KMeansInputError):
        seg.seeded_elbow(points_of(spark, NINE))
    with pytest.raises(kmeans.KMeansInputError):
        seg.fixed_start_elbow(points_of(spark, NINE))


def test_infinite_feature_is_rejected(spark):
    df = spark.createDataFrame([(1, 1.0, 1.0, float("inf")), (2, 1.0, 1.0, 1.0)], POINT_SCHEMA)
    with pytest.raises(kmeans.KMeansInputError):
        kmeans.prepare_points(df)


def test_repeated_rows_count_as_separate_points(spark):
    rows = NINE + [NINE[0], NINE[0]]
    fit = kmeans.fixed_start_kmeans(points_of(spark, rows), [3])[3]
    assert sum(fit.sizes) == 11


@pytest.mark.parametrize("k", [1, 3, 5])
def test_fixed_start_matches_numpy(spark, small, k):
    points = seg.clean_points(spark, small)
    rows = points.collect()
    x = np.array([[r.recency_days, r.frequency, r.monetary_value] for r in rows])
    ids = [r.customer_id for r in rows]
    centres, labels, inertia = fixed_start_numpy(x, ids, k)
    fit = kmeans.fixed_start_kmeans(points, [k])[k]
    assert fit.inertia == pytest.approx(inertia, rel=1e-9)
    renumber = {old: new for new, old in enumerate(fit.start_index)}
    got = {(r.customer_id, r.recency_days, r.frequency, r.monetary_value): r.cluster
           for r in kmeans.assign_result(points, fit).collect()}
    for i, r in enumerate(rows):
        assert got[(r.customer_id, r.recency_days, r.frequency, r.monetary_value)] == \
            renumber[labels[i]]


def test_fixed_start_elbow_batches_like_single_fits(spark, small):
    points = seg.clean_points(spark, small)
    together = kmeans.fixed_start_kmeans(points, [2, 4])
    alone = kmeans.fixed_start_kmeans(points, [4])
    assert together[4].inertia == pytest.approx(alone[4].inertia, rel=1e-12)


def test_seeded_fit_properties(spark, small):
    points = seg.clean_points(spark, small)
    clustering = seg.seeded_clustering(points)
    fit = clustering.fit
    assert all(s > 0 for s in fit.sizes) and sum(fit.sizes) == points.count()
    monetary = [c[2] for c in fit.centres]
    assert monetary == sorted(monetary)
    rows = clustering.rows().collect()
    x = np.array([[r.recency_days, r.frequency, r.monetary_value] for r in rows])
    labels = np.array([r.cluster for r in rows])
    means = np.array([x[labels == c].mean(0) for c in range(3)])
    d2 = ((x[:, None, :] - means[None]) ** 2).sum(2)
    own = d2[np.arange(len(x)), labels]
    assert np.all(own <= d2.min(1) * (1 + 1e-9) + 1e-9)
    inertia = ((x - means[labels]) ** 2).sum()
    assert fit.inertia == pytest.approx(inertia, rel=1e-9)
    single = kmeans.fixed_start_kmeans(points, [3])[3]
    assert fit.inertia <= single.inertia * (1 + 1e-12)
    one_restart = kmeans.seeded_kmeans(points, [3], restarts=1)[3]
    assert fit.inertia <= one_restart.inertia * (1 + 1e-12)


def test_seeded_elbow_is_bounded_by_single_cluster(spark, small):
    points = seg.clean_points(spark, small)
    elbow = {r.k: r.inertia for r in seg.seeded_elbow(points, ks=(1, 2, 3)).collect()}
    assert 0 <= elbow[3] <= elbow[1] and elbow[2] <= elbow[1]


def test_partitioning_does_not_change_fits(spark, small):
    points = seg.clean_points(spark, small)
    one, many = (kmeans.fixed_start_kmeans(p, [3])[3] for p in (points.coalesce(1), points.repartition(7)))
    assert many.sizes == one.sizes
    assert many.inertia == pytest.approx(one.inertia, rel=1e-12)


def test_unconverged_fit_is_reported_with_centres_that_match_its_labels(spark, small):
    points = seg.clean_points(spark, small)
    with pytest.warns(kmeans.UnconvergedWarning):
        fit = kmeans.seeded_kmeans(points, [5], restarts=1, max_iter=1)[5]
    assert not fit.converged
    counts = {r["cluster"]: r["count"] for r in
              kmeans.assign_result(points, fit).groupBy("cluster").count().collect()}
    assert [counts.get(i, 0) for i in range(5)] == fit.sizes


def test_start_centres_are_the_first_distinct_points(spark):
    rows = [(1, 1, 1, 1), (1, 0, 9, 9), (2, 1, 1, 1), (3, 0, 9, 9), (4, 5, 5, 5)]
    points = points_of(spark, rows)
    assert kmeans.first_distinct_points(points, 3, ["customer_id"]) == [[0, 9, 9], [1, 1, 1], [5, 5, 5]]
    assert kmeans.first_distinct_points(points, 3, ["customer_id"], distinct=False) == [
        [0, 9, 9], [1, 1, 1], [1, 1, 1]]
    with pytest.raises(kmeans.KMeansInputError):
        kmeans.first_distinct_points(points, 4, ["customer_id"])
