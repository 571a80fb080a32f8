"""Cluster quality scores on labelled points: dispersion, centroid separation,
Calinski-Harabasz, Davies-Bouldin and the silhouette.

Per-cluster statistics are two aggregate passes: cluster means first, then
distances to them, with the k-row mean table broadcast (k is the number of
clusters of a fit, a small bound). The k rows are computed once; the scores made
of them stay DataFrame operations.

The silhouette (Rousseeuw, 1987) needs, for every point, the sum of plain
Euclidean distances to every point of every cluster, which is quadratic work.
Points are hashed into tiles of at most ``tile_rows`` rows; every (left tile,
right tile) pair is one group, so each point is copied once per tile of the
other side, never once per partner. Tiles are as large as a task's time allows, since
copies shrink with their size. A vectorised NumPy kernel computes the
block of distances of each group in memory and emits only one sum per (left
point, right cluster); Spark sums those over tiles. No group holds more than
two tiles, and no pair of points becomes a row.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight import FEATURES
from tillsight.operators import kernels

# Kernels run on executors that may not have this package installed.
cloudpickle.register_pickle_by_value(kernels)

# Most rows of one silhouette tile. A group holds two tiles, a few megabytes, and
# computes up to 4 billion distances, well under a minute's work.
TILE_ROWS = 65_536
# Smaller inputs are cut into this many tiles while each keeps 2048 rows, so that
# their pairs still keep many tasks busy.
_SPREAD_TILES, _SPREAD_ROWS = 8, 2048


def cluster_means(labelled: DataFrame, features: Sequence[str] = FEATURES,
                  cluster_col: str = "cluster") -> DataFrame:
    """Size and mean features of every cluster with points."""
    return labelled.groupBy(cluster_col).agg(
        F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in features])


def cluster_dispersion(labelled: DataFrame, features: Sequence[str] = FEATURES,
                       cluster_col: str = "cluster") -> DataFrame:
    """Per cluster: size, mean features, squared-error sum and mean distance
    to the mean (the S of Davies-Bouldin). Computed at once: every score made of
    these k rows reuses them."""
    means = cluster_means(labelled, features, cluster_col)
    centre = means.select(cluster_col, *[F.col(c).alias(f"_c_{c}") for c in features])
    sq = None
    for c in features:
        term = (F.col(c) - F.col(f"_c_{c}")) ** 2
        sq = term if sq is None else sq + term
    # The mean table has one row per cluster label, bounded by the number of
    # clusters of the fit that produced the labels.
    spread = (labelled.join(F.broadcast(centre), cluster_col)
              .groupBy(cluster_col)
              .agg(F.sum(sq).alias("within_ss"), F.avg(F.sqrt(sq)).alias("mean_distance")))
    rows = (means.join(spread, cluster_col)
            .select(F.col(cluster_col).cast("int").alias("cluster"), "size", *features,
                    "within_ss", "mean_distance"))
    return labelled.sparkSession.createDataFrame(rows.collect(), rows.schema)


def calinski_harabasz(dispersion: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Caliński and Harabasz (1974): (B / (k - 1)) / (W / (n - k)).

    B weighs each cluster mean's squared distance to the overall mean by the
    cluster size, W sums the squared errors; 1.0 when W = 0 and NULL unless
    2 <= k <= n - 1.
    """
    everything = Window.partitionBy()
    n = F.sum("size").over(everything)
    between = None
    for c in features:
        overall = F.sum(F.col("size") * F.col(c)).over(everything) / n
        term = (F.col(c) - overall) ** 2
        between = term if between is None else between + term
    parts = dispersion.select("size", "within_ss", (F.col("size") * between).alias("b"))
    totals = parts.agg(F.sum("size").alias("n"), F.count(F.lit(1)).alias("k"),
                       F.sum("b").alias("b"), F.sum("within_ss").alias("w"))
    valid = (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 1)
    score = F.when(F.col("w") == 0, F.lit(1.0)).otherwise(
        (F.col("b") / (F.col("k") - 1)) / (F.col("w") / (F.col("n") - F.col("k"))))
    return totals.select(F.when(valid, score).cast("double").alias("calinski_harabasz"))


def centroid_separation(dispersion: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Every ordered pair of different clusters: distance between their means
    and the Davies-Bouldin ratio (S_i + S_j) / distance, 0 for coinciding means.

    Pairs are made by exploding each cluster's list of all cluster ids and
    joining on the id, an equi-join over the k-row table.
    """
    everything = Window.partitionBy()
    left = dispersion.select(
        F.col("cluster").alias("cluster_i"), F.col("mean_distance").alias("s_i"),
        *[F.col(c).alias(f"i_{c}") for c in features],
        F.collect_set("cluster").over(everything).alias("_all"))
    left = left.withColumn("cluster_j", F.explode("_all")).drop("_all")
    right = dispersion.select(
        F.col("cluster").alias("cluster_j"), F.col("mean_distance").alias("s_j"),
        *[F.col(c).alias(f"j_{c}") for c in features])
    pairs = left.join(right, "cluster_j").filter(F.col("cluster_i") != F.col("cluster_j"))
    sq = None
    for c in features:
        term = (F.col(f"i_{c}") - F.col(f"j_{c}")) ** 2
        sq = term if sq is None else sq + term
    distance = F.sqrt(sq)
    return pairs.select(
        "cluster_i", "cluster_j", distance.alias("distance"),
        F.when(distance == 0, F.lit(0.0))
        .otherwise((F.col("s_i") + F.col("s_j")) / distance).alias("ratio"))


def davies_bouldin(dispersion: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Davies and Bouldin (1979): the mean over clusters of their largest
    separation ratio; NULL unless 2 <= k <= n - 1."""
    worst = (centroid_separation(dispersion, features)
             .groupBy(F.col("cluster_i").alias("cluster")).agg(F.max("ratio").alias("r")))
    totals = dispersion.select("cluster", "size").join(worst, "cluster", "left").agg(
        F.sum("size").alias("n"), F.count(F.lit(1)).alias("k"), F.avg("r").alias("db"))
    valid = (F.col("k") >= 2) & (F.col("k") <= F.col("n") - 1)
    return totals.select(F.when(valid, F.col("db")).cast("double").alias("davies_bouldin"))


def _tile_count(rows: int, tile_rows: int) -> int:
    return max(1, math.ceil(rows / tile_rows), min(_SPREAD_TILES, rows // _SPREAD_ROWS))


def silhouette_terms(labelled: DataFrame, features: Sequence[str] = FEATURES,
                     cluster_col: str = "cluster", sample: DataFrame | None = None,
                     tile_rows: int = TILE_ROWS) -> tuple[DataFrame, bool]:
    """Silhouette terms a, b and score for every point (or every point of
    ``sample``, scored against all points), and whether the partition has
    2 <= k <= n - 1 clusters with points, the condition for a defined mean.

    ``labelled`` must carry a unique row id ``_pid``; ``sample`` is a subset
    of its rows. a is the mean distance to the other points of the own
    cluster, b the smallest mean distance to another cluster with points;
    score = (b - a) / max(a, b), 0 for a point alone in its cluster or with
    a = b = 0. b and score are NULL when fewer than two clusters have points.
    """
    sizes = labelled.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("n_other"))
    size_rows = sizes.collect()
    n = sum(r["n_other"] for r in size_rows)
    scored = labelled if sample is None else sample
    m = n if sample is None else scored.count()
    left_tiles, right_tiles = _tile_count(m, tile_rows), _tile_count(n, tile_rows)
    cols = ["_pid", F.col(cluster_col).cast("int").alias("cluster"), *features]
    # Each scored point is copied to every right tile, each point to every
    # left tile: copies grow with the number of tiles, not of partners.
    left = (scored.select(*cols)
            .withColumn("bi", F.pmod(F.xxhash64("_pid"), F.lit(left_tiles)))
            .withColumn("bj", F.explode(F.sequence(F.lit(0), F.lit(right_tiles - 1)))))
    # The right side gets its own column names: both sides come from one
    # plan, and shared attributes would let the optimizer prune one side.
    right_features = [f"_r{j}" for j in range(len(features))]
    right = (labelled.select(F.col("_pid").alias("_rpid"),
                             F.col(cluster_col).cast("int").alias("_rcluster"),
                             *[F.col(c).alias(r) for c, r in zip(features, right_features)])
             .withColumn("bj", F.pmod(F.xxhash64("_rpid", F.lit(1)), F.lit(right_tiles)))
             .withColumn("bi", F.explode(F.sequence(F.lit(0), F.lit(left_tiles - 1)))))
    kernel = functools.partial(kernels.distance_sums, features=list(features),
                               right_features=right_features, right_cluster="_rcluster")
    sums = (left.groupBy("bi", "bj").cogroup(right.groupBy("bi", "bj"))
            .applyInPandas(kernel, "_pid long, other int, total double")
            .groupBy("_pid", "other").agg(F.sum("total").alias("total")))
    # One row per cluster of the fit: a small, bounded table.
    sizes_b = F.broadcast(sizes.select(F.col(cluster_col).cast("int").alias("other"), "n_other"))
    per_point = (scored.select("_pid", F.col(cluster_col).cast("int").alias("_own"))
                 .join(sums, "_pid").join(sizes_b, "other"))
    own = F.col("other") == F.col("_own")
    folded = per_point.groupBy("_pid").agg(
        F.max(F.when(own, F.col("n_other"))).alias("_n_own"),
        F.max(F.when(own, F.col("total"))).alias("_s_own"),
        F.min(F.when(~own, F.col("total") / F.col("n_other"))).alias("b"))
    a = F.when(F.col("_n_own") > 1, F.col("_s_own") / (F.col("_n_own") - 1)).otherwise(0.0)
    result = scored.join(folded, "_pid").withColumn("a", a)
    alone = F.col("_n_own") <= 1
    score = (F.when(F.col("b").isNull(), F.lit(None).cast("double"))
             .when(alone | ((F.col("a") == 0) & (F.col("b") == 0)), F.lit(0.0))
             .otherwise((F.col("b") - F.col("a")) / F.greatest(F.col("a"), F.col("b"))))
    valid = 2 <= len(size_rows) <= n - 1
    return result.withColumn("score", score).drop("_n_own", "_s_own"), valid


def mean_silhouette(terms: DataFrame, valid: bool) -> DataFrame:
    """Mean score over the scored points and their number; the mean is NULL
    unless the partition is valid (2 <= k <= n - 1)."""
    return terms.agg(F.when(F.lit(valid), F.avg("score")).cast("double").alias("silhouette"),
                     F.count(F.lit(1)).alias("sampled_points"))
