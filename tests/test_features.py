import math

import pytest

from helpers import assert_same_rows, duckdb_rows
from tillsight.operators import features as feat
from tillsight.plans import segments

FEED_QUERIES = [
    (segments.clean_rfm_features, segments.CLEAN_RFM_FEATURES_SQL),
    (segments.rfm_feature_rejects, segments.RFM_FEATURE_REJECTS_SQL),
    (segments.rfm_feature_stats, segments.RFM_FEATURE_STATS_SQL),
    (segments.repeated_feed_customers, segments.REPEATED_FEED_CUSTOMERS_SQL),
]


@pytest.mark.parametrize("query,sql", FEED_QUERIES, ids=lambda x: getattr(x, "__name__", ""))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_feed_queries_match_sql(spark, request, which, query, sql):
    folder = request.getfixturevalue(which)
    got = query(spark, folder).collect()
    assert_same_rows(got, duckdb_rows(folder, sql, ["rfm_feed"]), digits=9)


# Feature texts in the forms the feed delivers, made up for the test.
COERCION_CASES = [
    ("12", 12.0), (" 12\t", 12.0), ("1e3", 1000.0), ("1.2345e+03", 1234.5), ("12.", 12.0),
    (".5", 0.5), ("-3", -3.0), ("1234.5000000000000000000000", 1234.5),
    ("inf", math.inf), ("-Infinity", -math.inf),
    ("abc", None), ("1,000", None), ("", None), (None, None), ("NaN", None), ("N/A", None),
    ("-", None), ("1d", None), ("1f", None), ("0x1p3", None), ("1e", None),
]


def test_number_parsing(spark):
    feed = spark.createDataFrame([(i, text, "1", "1") for i, (text, _) in enumerate(COERCION_CASES)],
                                 "customer_id bigint, recency_days string, frequency string, "
                                 "monetary_value string")
    parsed = {r.customer_id: r.recency_days for r in feat.parsed_features(feed).collect()}
    for i, (text, expected) in enumerate(COERCION_CASES):
        assert parsed[i] == expected, text
    clean_ids = {r.customer_id for r in feat.clean_features(feed).collect()}
    assert clean_ids == {i for i, (_, e) in enumerate(COERCION_CASES) if e is not None}
    rejects = {r.customer_id: r.rejected_features for r in feat.feature_rejects(feed).collect()}
    assert set(rejects) == {i for i, (_, e) in enumerate(COERCION_CASES) if e is None}
    assert all(v == ["recency_days"] for v in rejects.values())


def test_rejects_list_every_missing_feature_in_order(spark):
    feed = spark.createDataFrame([(1, "x", "", None), (2, "1", "2", "3"), (2, "1", "2", "3")],
                                 "customer_id bigint, recency_days string, frequency string, "
                                 "monetary_value string")
    rows = feat.feature_rejects(feed).collect()
    assert [(r.customer_id, r.rejected_features) for r in rows] == [
        (1, ["recency_days", "frequency", "monetary_value"])]
    assert feat.clean_features(feed).count() == 2


def test_vectors_keep_order_and_repeats(spark, small):
    clean = segments.clean_rfm_features(spark, small).collect()
    vectors = segments.rfm_feature_vectors(spark, small).collect()
    assert sorted((r.customer_id, tuple(r.features)) for r in vectors) == sorted(
        (r.customer_id, (r.recency_days, r.frequency, r.monetary_value)) for r in clean)


def test_stats_law_matches_single_cluster_inertia(spark, small):
    from tillsight.operators import kmeans

    stats = segments.rfm_feature_stats(spark, small).collect()
    n = stats[0].row_count
    points = kmeans.prepare_points(segments.clean_rfm_features(spark, small))
    assert n * sum(r.population_variance for r in stats) == pytest.approx(
        kmeans.single_cluster_inertia(points), rel=1e-9)
