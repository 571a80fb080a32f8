import pytest
from tillsight.plans import segments as seg


def test_segments_keep_rows_and_follow_means(spark, small):
    named = seg.customer_segments_fixed_start(spark, small)
    assert named.count() == seg.clean_rfm_features(spark, small).count()
    profiles = {r.cluster: r for r in seg.cluster_profiles(spark, small).collect()}
    for r in named.collect():
        assert r.description == profiles[r.cluster].description
    summary = seg.segment_summary(spark, small).collect()
    assert sum(r.row_count for r in summary) == named.count()


def test_preview_is_first_ten_in_customer_order(spark, small):
    preview = seg.assignment_preview(spark, small).collect()
    everything = seg.segment_scatter_points(spark, small).orderBy(
        "customer_id", "recency_days", "frequency", "monetary_value").collect()
    assert [(r.customer_id, r.cluster) for r in preview] == [
        (r.customer_id, r.cluster) for r in everything[:10]]


def test_profiles_ascend_in_money(spark, small):
    profiles = seg.segment_profiles(spark, small).orderBy("cluster").collect()
    money = [r.monetary_value for r in profiles]
    assert money == sorted(money) and [r.cluster for r in profiles] == [0, 1, 2]
    assert sum(r.size for r in profiles) == seg.clean_rfm_features(spark, small).count()


def test_inertia_agrees_with_fit(spark, small):
    fit = seg.kmeans_fit(spark, small).collect()
    inertia = seg.kmeans_inertia(spark, small).first()
    assert inertia.k == 3 and inertia.inertia >= 0
    assert sum(r.size for r in fit) == seg.clean_rfm_features(spark, small).count()
    elbow = {r.k: r.inertia for r in seg.elbow_curve(spark, small).collect()}
    assert elbow[3] == pytest.approx(inertia.inertia, rel=1e-9)
