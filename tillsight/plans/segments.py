"""Segmentation jobs: stored RFM rows to k-means clusters, names and scores.

Two clusterings are offered. The seeded one is the production segmentation:
best of ten k-means++ restarts, Lloyd steps to convergence. The fixed-start one
is deterministic (first distinct points as start centres, ten updates, a final
assignment), which makes its output reproducible anywhere, including in SQL.

The DataFrame-level functions take any table of points (an id and the three
features as doubles); the folder-level functions read ``rfm_feed.parquet``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import FEATURES
from tillsight.functions.segments import DEFAULT_RULES, SegmentRules
from tillsight.operators import evaluation, features as feat, kmeans, segments
from tillsight.operators.kmeans import KMeansResult
from tillsight.sources.tables import rfm_feed_table

POINT_COLUMNS = ("customer_id", *FEATURES)

# A feature text read as a number in SQL, by the same rule as the Spark jobs:
# trimmed of spaces and tabs, a signed decimal with optional exponent, or
# infinity; anything else is NULL.
_NUMBER_SQL = """CASE
  WHEN regexp_full_match(trim({c}, ' ' || chr(9)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
    THEN CAST(trim({c}, ' ' || chr(9)) AS DOUBLE)
  WHEN regexp_full_match(lower(trim({c}, ' ' || chr(9))), '[+-]?(inf|infinity)')
    THEN CASE WHEN starts_with(trim({c}, ' ' || chr(9)), '-') THEN -CAST('infinity' AS DOUBLE)
              ELSE CAST('infinity' AS DOUBLE) END
END"""

_PARSED_FEED_SQL = (
    "SELECT customer_id, "
    + ", ".join(_NUMBER_SQL.format(c=c) + f" AS {c}" for c in FEATURES)
    + " FROM rfm_feed")

CLEAN_RFM_FEATURES_SQL = (
    f"SELECT * FROM ({_PARSED_FEED_SQL}) p "
    "WHERE recency_days IS NOT NULL AND frequency IS NOT NULL AND monetary_value IS NOT NULL")

RFM_FEATURE_REJECTS_SQL = (
    "SELECT customer_id, recency_days, frequency, monetary_value, "
    "list_filter([CASE WHEN r IS NULL THEN 'recency_days' END, "
    "CASE WHEN f IS NULL THEN 'frequency' END, "
    "CASE WHEN m IS NULL THEN 'monetary_value' END], lambda x: x IS NOT NULL) AS rejected_features "
    "FROM (SELECT *, " + _NUMBER_SQL.format(c="recency_days") + " AS r, "
    + _NUMBER_SQL.format(c="frequency") + " AS f, "
    + _NUMBER_SQL.format(c="monetary_value") + " AS m FROM rfm_feed) parsed "
    "WHERE r IS NULL OR f IS NULL OR m IS NULL")

RFM_FEATURE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, count(*) AS row_count, avg({c}) AS mean_value, "
    f"var_pop({c}) AS population_variance, min({c}) AS min_value, max({c}) AS max_value "
    f"FROM ({CLEAN_RFM_FEATURES_SQL}) clean" for c in FEATURES)

REPEATED_FEED_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS row_count,
       count(DISTINCT (recency_days, frequency, monetary_value)) AS distinct_rows
FROM rfm_feed GROUP BY customer_id HAVING count(*) > 1
"""

FEED_TABLE_SQL = "SELECT customer_id, recency_days, frequency, monetary_value FROM rfm_feed"

ELBOW_KS = tuple(range(1, 11))
SEGMENT_K = 3


@dataclass
class Clustering:
    """Points (with row ids), the fit and the labelled points."""

    points: DataFrame
    fit: KMeansResult
    labelled: DataFrame

    def rows(self) -> DataFrame:
        """One row per point: the id, the features and the cluster."""
        return self.labelled.select(*POINT_COLUMNS, "cluster")


def clean_points(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, checkpointed clustering points from the stored RFM rows."""
    return kmeans.prepare_points(feat.clean_features(rfm_feed_table(spark, folder)))


def clustering_of(points: DataFrame, fit: KMeansResult) -> Clustering:
    """Prepared points labelled by a finished fit."""
    return Clustering(points, fit, kmeans.assign_result(points, fit))


def fixed_start_clustering(points: DataFrame, k: int = SEGMENT_K,
                           distinct_start: bool = True) -> Clustering:
    """Deterministic k-means of prepared points (see ``kmeans.fixed_start_kmeans``)."""
    return clustering_of(points, kmeans.fixed_start_kmeans(points, [k], distinct_start=distinct_start)[k])


def seeded_clustering(points: DataFrame, k: int = SEGMENT_K, restarts: int = 10,
                      seed: int = 42) -> Clustering:
    """Best of ``restarts`` seeded k-means fits of prepared points."""
    return clustering_of(points, kmeans.seeded_kmeans(points, [k], restarts=restarts, seed=seed)[k])


def centres_frame(spark: SparkSession, fit: KMeansResult, with_inertia: bool) -> DataFrame:
    """The k centres of a fit as a DataFrame (k rows, built from the driver's
    copy of the centres)."""
    rows = []
    for i in range(fit.k):
        row = [i, *[float(v) for v in fit.centres[i]], int(fit.sizes[i])]
        if with_inertia:
            row.append(float(fit.cluster_inertia[i]))
        rows.append(tuple(row))
    schema = ("cluster int, recency_days double, frequency double, monetary_value double, "
              "size bigint" + (", inertia double" if with_inertia else ""))
    return spark.createDataFrame(rows, schema)


def elbow_frame(spark: SparkSession, inertias: dict[int, float]) -> DataFrame:
    return spark.createDataFrame([(int(k), float(v)) for k, v in sorted(inertias.items())],
                                 "k int, inertia double")


def fixed_start_elbow(points: DataFrame, ks: Sequence[int] = ELBOW_KS,
                      distinct_start: bool = True) -> DataFrame:
    """Fixed-start inertia for every k, all fits advanced in the same passes."""
    fits = kmeans.fixed_start_kmeans(points, list(ks), distinct_start=distinct_start)
    return elbow_frame(points.sparkSession, {k: f.inertia for k, f in fits.items()})


def seeded_sweep(points: DataFrame, ks: Sequence[int] = ELBOW_KS, restarts: int = 10,
                 seed: int = 42) -> tuple[DataFrame, dict[int, KMeansResult]]:
    """The elbow curve over ``ks`` and the fits behind it, all advanced together.

    The inertia of k = 1 is exact (n times the summed variances) and needs no fit.
    """
    others = [k for k in ks if k != 1]
    fits = kmeans.seeded_kmeans(points, others, restarts=restarts, seed=seed) if others else {}
    inertias = {k: f.inertia for k, f in fits.items()}
    if 1 in ks:
        inertias[1] = kmeans.single_cluster_inertia(points)
    return elbow_frame(points.sparkSession, inertias), fits


def seeded_elbow(points: DataFrame, ks: Sequence[int] = ELBOW_KS, restarts: int = 10,
                 seed: int = 42) -> DataFrame:
    """Best-of-restarts inertia for every k."""
    return seeded_sweep(points, ks, restarts, seed)[0]


def named_segments(clustering: Clustering, rules: SegmentRules = DEFAULT_RULES) -> DataFrame:
    """Every point with its cluster and the cluster's business name."""
    rows = clustering.rows()
    profiles = segments.cluster_profiles(rows, rules)
    return segments.attach_descriptions(rows, profiles).select(
        *POINT_COLUMNS, "cluster", "description")


def validation_scores(labelled: DataFrame) -> DataFrame:
    """Silhouette, Calinski-Harabasz and Davies-Bouldin of labelled points
    (with row ids) in one row."""
    dispersion = evaluation.cluster_dispersion(labelled)
    terms, valid = evaluation.silhouette_terms(labelled)
    sil = evaluation.mean_silhouette(terms, valid).select("silhouette")
    ch = evaluation.calinski_harabasz(dispersion)
    db = evaluation.davies_bouldin(dispersion)
    key = F.lit(1).alias("_one")
    return (sil.select(key, "*").join(ch.select(key, "*"), "_one")
            .join(db.select(key, "*"), "_one").drop("_one"))


# Folder-level jobs over rfm_feed.parquet --------------------------------------

def clean_rfm_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stored RFM rows with all three features read as numbers."""
    return feat.clean_features(rfm_feed_table(spark, folder))


def rfm_feature_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Stored RFM rows the segmentation drops, with the offending features."""
    return feat.feature_rejects(rfm_feed_table(spark, folder))


def rfm_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows as unscaled three-element feature vectors."""
    return feat.feature_vectors(clean_rfm_features(spark, folder))


def rfm_feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, variance and range of each clean feature."""
    return feat.feature_stats(clean_rfm_features(spark, folder))


def repeated_feed_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers the stored RFM table holds more than once."""
    return feat.repeated_customers(rfm_feed_table(spark, folder))


def kmeans_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its deterministic three-cluster assignment."""
    return fixed_start_clustering(clean_points(spark, folder)).rows()


def kmeans_fixed_start_centres(spark: SparkSession, folder: str) -> DataFrame:
    """Centres, sizes and squared-error sums of the deterministic fit."""
    fit = fixed_start_clustering(clean_points(spark, folder)).fit
    return centres_frame(spark, fit, with_inertia=True)


def elbow_curve_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic inertia for k = 1 to 10."""
    return fixed_start_elbow(clean_points(spark, folder))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean features and name of each deterministic cluster."""
    return segments.cluster_profiles(fixed_start_clustering(clean_points(spark, folder)).rows())


def customer_segments_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its deterministic cluster and the cluster's name."""
    return named_segments(fixed_start_clustering(clean_points(spark, folder)))


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters, rows, customers and mean features per segment name."""
    return segments.segment_summary(customer_segments_fixed_start(spark, folder))


def cluster_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Within-cluster spread of each deterministic cluster."""
    return evaluation.cluster_dispersion(fixed_start_clustering(clean_points(spark, folder)).rows())


def centroid_separation(spark: SparkSession, folder: str) -> DataFrame:
    """Distances between deterministic cluster means and their ratios."""
    return evaluation.centroid_separation(cluster_dispersion(spark, folder))


def calinski_harabasz(spark: SparkSession, folder: str) -> DataFrame:
    """Calinski-Harabasz index of the deterministic clusters."""
    return evaluation.calinski_harabasz(cluster_dispersion(spark, folder))


def davies_bouldin(spark: SparkSession, folder: str) -> DataFrame:
    """Davies-Bouldin index of the deterministic clusters."""
    return evaluation.davies_bouldin(cluster_dispersion(spark, folder))


def silhouette_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette terms of every clean row under the deterministic clusters."""
    labelled = fixed_start_clustering(clean_points(spark, folder)).labelled
    terms, _ = evaluation.silhouette_terms(labelled)
    return terms.select(*POINT_COLUMNS, "cluster", "a", "b", "score")


def silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of the deterministic clusters, Euclidean distance."""
    labelled = fixed_start_clustering(clean_points(spark, folder)).labelled
    terms, valid = evaluation.silhouette_terms(labelled)
    return evaluation.mean_silhouette(terms, valid).select("silhouette")


def silhouette_by_cluster(spark: SparkSession, folder: str) -> DataFrame:
    """Mean silhouette of each deterministic cluster."""
    labelled = fixed_start_clustering(clean_points(spark, folder)).labelled
    terms, _ = evaluation.silhouette_terms(labelled)
    return terms.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                        F.avg("score").alias("silhouette"))


SILHOUETTE_SAMPLE_POINTS = 10_000


def silhouette_sampled(spark: SparkSession, folder: str,
                       sample_points: int = SILHOUETTE_SAMPLE_POINTS, seed: int = 42) -> DataFrame:
    """Silhouette estimated from ``sample_points`` uniformly drawn points,
    each scored exactly against all points.

    The sample is the points with the smallest seeded hash of their row id, a
    top-n read that needs no shuffle; with fewer points than the sample size
    every point is scored and the value is exact. Work grows with sample size
    times points instead of points squared.
    """
    labelled = fixed_start_clustering(clean_points(spark, folder)).labelled
    sample = (labelled.orderBy(F.xxhash64(F.lit(seed), F.col("_pid")), "_pid")
              .limit(sample_points))
    terms, valid = evaluation.silhouette_terms(labelled, sample=sample)
    return evaluation.mean_silhouette(terms, valid)


def kmeans_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Centres and sizes of the best of ten seeded three-cluster fits."""
    fit = seeded_clustering(clean_points(spark, folder)).fit
    return centres_frame(spark, fit, with_inertia=False)


def kmeans_inertia(spark: SparkSession, folder: str) -> DataFrame:
    """Inertia of the best seeded three-cluster fit at its final centres."""
    fit = seeded_clustering(clean_points(spark, folder)).fit
    return elbow_frame(spark, {SEGMENT_K: fit.inertia})


def elbow_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Best-of-ten seeded inertia for k = 1 to 10."""
    return seeded_elbow(clean_points(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its seeded cluster and the cluster's name."""
    return named_segments(seeded_clustering(clean_points(spark, folder)))


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean features and name of each seeded cluster."""
    return segments.cluster_profiles(seeded_clustering(clean_points(spark, folder)).rows())


def segment_scatter_points(spark: SparkSession, folder: str) -> DataFrame:
    """All clean points with their seeded cluster: the data of a 3-D chart."""
    return seeded_clustering(clean_points(spark, folder)).rows()


PREVIEW_ROWS = 10


def first_assignments(rows: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """The first customer and cluster pairs of labelled rows, in customer order."""
    return rows.orderBy(*POINT_COLUMNS).limit(count).select("customer_id", "cluster")


def assignment_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten (customer, cluster) pairs of the seeded segmentation."""
    return first_assignments(seeded_clustering(clean_points(spark, folder)).rows())


def cluster_validation_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette, Calinski-Harabasz and Davies-Bouldin of the seeded fit."""
    return validation_scores(seeded_clustering(clean_points(spark, folder)).labelled)
