"""Euclidean k-means on DataFrame columns, many fits per pass.

MLlib's ``KMeans`` runs one fit at a time, rejects k = 1, has no restarts and
reports the cost of the step before the last. The segmentation job needs the
best of ten seeded restarts for each k from 1 to 10, so this module advances
every fit together: one pass over the cached points assigns each point to its
nearest centre under every fit and reduces each task's points to one partial
row per (fit, cluster), which Spark sums. Only the per-cluster sums, at most the total
number of centres, return to the Spark driver, which computes the next centres.

Two ways to start:

* fixed start: the first k distinct points in a given order; then a fixed
  number of updates and a final assignment (deterministic, reproducible in SQL);
* seeded start: a bounded weighted sample that keeps outliers likely (a lightweight
  coreset; Bachem, Lucic and Krause, 2018) is fitted first, one restart per task, with
  k-means++ centres (Arthur and Vassilvitskii, 2007); then Lloyd steps over all points
  until no point changes cluster. The sample only saves passes over the data.
"""

from __future__ import annotations

import functools
import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight import FEATURES
from tillsight.functions.scalars import nearest_centre, squared_distance
from tillsight.operators import kernels
from tillsight.session import checkpointed

# Kernels run on executors that may not have this package installed.
cloudpickle.register_pickle_by_value(kernels)

Centre = list[float]


class KMeansInputError(ValueError):
    """The points cannot be clustered: an infinite feature or too few
    distinct points for the requested number of clusters."""


class TooFewPointsError(KMeansInputError):
    """Only ``distinct`` different points, fewer than the clusters asked for."""

    def __init__(self, distinct: int, k: int):
        super().__init__(f"{distinct} distinct points, fewer than the {k} clusters asked for")
        self.distinct = distinct


class UnconvergedWarning(UserWarning):
    """A fit used up its iterations while points still changed cluster."""


@dataclass
class KMeansResult:
    """A finished fit, clusters renumbered by ascending ordering feature.

    ``centres`` are the centres of the final assignment, ``means`` the means
    of the points assigned to them (equal once Lloyd steps have converged),
    ``sizes`` and ``cluster_inertia`` their point counts and squared-distance
    sums. ``start_index`` maps each cluster to its index before renumbering.
    ``converged`` tells whether Lloyd steps ran until no point moved.
    """

    k: int
    centres: list[Centre]
    means: list[Centre | None]
    sizes: list[int]
    cluster_inertia: list[float]
    start_index: list[int]
    iterations: int
    converged: bool

    @property
    def inertia(self) -> float:
        return float(sum(self.cluster_inertia))


@dataclass
class _Fit:
    key: object
    centres: list[Centre]
    previous: list[Centre] | None = None
    done: bool = False
    iterations: int = 0
    stats: dict = field(default_factory=dict)


def prepare_points(df: DataFrame, features: Sequence[str] = FEATURES,
                   id_col: str = "customer_id") -> DataFrame:
    """Points for clustering: the id, the features as doubles and a row id.

    The row id tells repeated rows apart (they stay separate points). The
    result is checkpointed to the shared folder, because every Lloyd step
    rereads it. Raises ``KMeansInputError`` on an infinite feature.
    """
    cols = [F.col(c).cast("double").alias(c) for c in features]
    points = df.select(F.col(id_col), *cols).withColumn("_pid", F.monotonically_increasing_id())
    points = checkpointed(points)
    infinite = F.lit(False)
    for c in features:
        infinite = infinite | F.isnan(F.col(c)) | (F.abs(F.col(c)) == float("inf"))
    bad = points.filter(infinite).limit(1).count()
    if bad:
        raise KMeansInputError("a feature is infinite or NaN; k-means needs finite values")
    return points


def _point(features: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in features]


@contextmanager
def _cached(points: DataFrame) -> Iterator[DataFrame]:
    """Points held in memory while a fit passes over them."""
    held = points.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()


def _lloyd_pass(points: DataFrame, fits: list[_Fit], features: Sequence[str]) -> None:
    """One pass: assign under each fit's centres and aggregate per cluster.

    Every task reduces its points to one partial row per (fit, cluster) with
    a vectorised kernel; Spark sums the partials. The centres travel with the
    task closure, so nothing is recompiled when they move. Fills
    ``fit.stats[cluster] = (n, sums, sse, changed, (far_d, far_point))``
    where ``changed`` counts points whose cluster differs from the one under
    the previous centres; without previous centres every point counts.
    """
    dims = len(features)
    payload = [(np.asarray(f.centres, dtype=float),
                np.asarray(f.previous, dtype=float) if f.previous else None)
               for f in fits]
    kernel = functools.partial(kernels.lloyd_partials, features=list(features), fits=payload)
    partials = points.select(*features).mapInPandas(kernel, kernels.lloyd_schema(dims))
    for fit in fits:
        fit.stats = {}
    sums = [F.sum(f"s{j}").alias(f"s{j}") for j in range(dims)]
    far = F.max(F.struct("far_d", *[f"f{j}" for j in range(dims)])).alias("far")
    rows = (partials.groupBy("fit", "cluster")
            .agg(F.sum("n").alias("n"), *sums, F.sum("sse").alias("sse"),
                 F.sum("changed").alias("changed"), far)
            .collect())
    for r in rows:
        point = [r["far"][f"f{j}"] for j in range(dims)]
        fits[r["fit"]].stats[r["cluster"]] = (
            r["n"], [r[f"s{j}"] for j in range(dims)], r["sse"], r["changed"],
            (r["far"]["far_d"], point))


def _update(fit: _Fit, relocate_empty: bool) -> None:
    """Move each centre to the mean of its points; empty clusters keep their
    centre, or are moved to the farthest points when ``relocate_empty``."""
    new = []
    empty = []
    for i, centre in enumerate(fit.centres):
        stat = fit.stats.get(i)
        if stat is None or stat[0] == 0:
            new.append(list(centre))
            empty.append(i)
        else:
            n, sums = stat[0], stat[1]
            new.append([s / n for s in sums])
    if relocate_empty and empty:
        far = sorted((s[4] for s in fit.stats.values()), key=lambda t: -t[0])
        for i, (_, point) in zip(empty, far):
            new[i] = list(point)
    fit.previous, fit.centres = fit.centres, new
    fit.iterations += 1


def _run(points: DataFrame, fits: list[_Fit], features: Sequence[str], max_updates: int,
         until_stable: bool, relocate_empty: bool) -> None:
    """Lloyd steps. A fit is done once no point changed cluster: its centres are then
    the means of their points, and the statistics of that pass are final."""
    for _ in range(max_updates):
        active = [f for f in fits if not f.done]
        if not active:
            break
        _lloyd_pass(points, active, features)
        for fit in active:
            fit.done = (until_stable and len(fit.stats) == len(fit.centres)
                        and sum(s[3] for s in fit.stats.values()) == 0)
            if not fit.done:
                _update(fit, relocate_empty)
            if not until_stable:
                fit.previous = None


def _finish(points: DataFrame, fits: list[_Fit], features: Sequence[str],
            order_feature: int) -> list[KMeansResult]:
    """Final assignment at the last centres for fits that need one, then renumbering
    by the ordering feature of the centres."""
    if moved := [f for f in fits if not f.done]:
        for fit in moved:
            fit.previous = None
        _lloyd_pass(points, moved, features)
    results = []
    for fit in fits:
        k = len(fit.centres)
        sizes, inertia, means = [], [], []
        for i in range(k):
            stat = fit.stats.get(i)
            if stat is None:
                sizes.append(0)
                inertia.append(0.0)
                means.append(None)
            else:
                sizes.append(int(stat[0]))
                inertia.append(float(stat[2]))
                means.append([s / stat[0] for s in stat[1]])
        order = sorted(range(k), key=lambda i: (fit.centres[i][order_feature], i))
        results.append(KMeansResult(
            k=k, centres=[fit.centres[i] for i in order], means=[means[i] for i in order],
            sizes=[sizes[i] for i in order], cluster_inertia=[inertia[i] for i in order],
            start_index=order, iterations=fit.iterations, converged=fit.done))
    return results


def first_distinct_points(points: DataFrame, k: int, order: Sequence[str],
                          features: Sequence[str] = FEATURES,
                          distinct: bool = True) -> list[Centre]:
    """The first ``k`` points in ``order`` (distinct feature triples when
    ``distinct``). Only k rows reach the Spark driver.

    Raises ``KMeansInputError`` if the data has fewer than ``k`` such points.
    """
    if distinct:
        points = points.groupBy(*features).agg(F.min(F.struct(*order)).alias("_first"))
        order = ["_first"]
    rows = points.orderBy(*order, *features).limit(k).select(*features).collect()
    if len(rows) < k:
        raise TooFewPointsError(len(rows), k)
    return [[float(v) for v in r] for r in rows]


def fixed_start_kmeans(points: DataFrame, ks: Sequence[int], updates: int = 10,
                       order: Sequence[str] = ("customer_id",),
                       features: Sequence[str] = FEATURES, distinct_start: bool = True,
                       order_feature: int = 2) -> dict[int, KMeansResult]:
    """Deterministic k-means for each k in ``ks``, all advanced together.

    Start centres are the first k distinct points by ``order`` then the
    features; ``updates`` Lloyd steps follow (ties to the lower index, an
    empty cluster keeps its centre), then a final assignment. Clusters are
    renumbered by ascending ``features[order_feature]`` of the final centres,
    ties by start index.
    """
    kmax = max(ks)
    with _cached(points) as held:
        starts = first_distinct_points(held, kmax, order, features, distinct_start)
        fits = [_Fit(key=k, centres=[list(c) for c in starts[:k]]) for k in ks]
        _run(held, fits, features, updates, until_stable=False, relocate_empty=False)
        return dict(zip(ks, _finish(held, fits, features, order_feature)))


# Expected size of the weighted sample on which seeded fits start.
SAMPLE_POINTS = 20_000


def weighted_sample(points: DataFrame, features: Sequence[str] = FEATURES, size: int = SAMPLE_POINTS,
                    seed: int = 42) -> np.ndarray:
    """About ``size`` points at most, as rows of features and weight.

    Half of a point's chance is the same for all, half grows with its squared distance
    to the mean, so points far out are hardly ever missed. The weight is one over the
    chance: sums over the sample estimate sums over all points. Tables of up to half
    the size are taken whole.
    """
    moments = points.agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"m_{c}") for c in features],
                         *[F.var_pop(c).alias(f"v_{c}") for c in features]).first()
    n, spread = moments["n"], sum(moments[f"v_{c}"] or 0.0 for c in features)
    if not n:
        return np.zeros((0, len(features) + 1))
    away = squared_distance(_point(features), [moments[f"m_{c}"] for c in features])
    share = (1 + away / spread if spread > 0 else F.lit(2.0)) / (2 * n)
    chance = F.least(F.lit(1.0), size * share)
    draw = F.shiftrightunsigned(F.xxhash64("_pid", F.lit(seed)), 11) / F.lit(float(1 << 53))
    drawn = points.filter(draw < chance).orderBy("_pid").select(*features, (1 / chance).alias("_weight"))
    return drawn.toPandas().to_numpy(float)


def seeded_starts(points: DataFrame, specs: Sequence[tuple[int, int]],
                  features: Sequence[str] = FEATURES) -> list[list[Centre]]:
    """Start centres for every (k, seed) in ``specs``: fits of a weighted sample, each
    worked out by one task. Raises ``KMeansInputError`` if there are fewer distinct
    points than clusters."""
    sample, most = weighted_sample(points, features), max(k for k, _ in specs)
    if len(np.unique(sample[:, :-1], axis=0)) < most:
        extra = first_distinct_points(points, most, list(features), features)
        sample = np.vstack([sample, np.c_[np.array(extra), np.ones(most)]])
    spark = points.sparkSession
    asked = spark.createDataFrame([(i, k, seed) for i, (k, seed) in enumerate(specs)], "fit int, k int, seed long")
    tasks = min(len(specs), spark.sparkContext.defaultParallelism)
    kernel = functools.partial(kernels.sample_fits, sample=sample)
    rows = asked.repartition(tasks).mapInPandas(kernel, "fit int, centres array<array<double>>").collect()
    found = {r["fit"]: r["centres"] for r in rows}
    return [found[i] for i in range(len(specs))]


def seeded_kmeans(points: DataFrame, ks: Sequence[int], restarts: int = 10, seed: int = 42,
                  max_iter: int = 300, features: Sequence[str] = FEATURES,
                  order_feature: int = 2) -> dict[int, KMeansResult]:
    """Best of ``restarts`` seeded k-means fits for each k in ``ks``.

    Restart r uses seed ``seed + r`` for its start; Lloyd steps over all points run
    until no point changes cluster, moving a centre that loses all its points
    to the farthest point. A kept fit that ``max_iter`` steps did not settle has
    ``converged`` False and raises an ``UnconvergedWarning``. The restart with the
    lowest inertia, measured at its final centres, is kept. Clusters are
    renumbered by ascending ``features[order_feature]``.
    """
    specs = [(k, seed + r) for k in ks for r in range(restarts)]
    with _cached(points) as held:
        starts = seeded_starts(held, specs, features)
        fits = [_Fit(key=spec, centres=start) for spec, start in zip(specs, starts)]
        _run(held, fits, features, max_iter, until_stable=True, relocate_empty=True)
        results = _finish(held, fits, features, order_feature)
    best: dict[int, KMeansResult] = {}
    for (k, _), result in zip(specs, results):
        if k not in best or result.inertia < best[k].inertia:
            best[k] = result
    if moving := [k for k, result in best.items() if not result.converged]:
        warnings.warn(f"points still changed cluster after {max_iter} steps for k = {moving}",
                      UnconvergedWarning, stacklevel=2)
    return best


def assign_result(points: DataFrame, result: KMeansResult,
                  features: Sequence[str] = FEATURES, name: str = "cluster") -> DataFrame:
    """Adds each point's cluster under a finished fit, numbered as in the
    result. Nearest centre ties go to the lower index before renumbering, as
    in the fit's own final assignment."""
    by_start = [None] * result.k
    for new_index, old_index in enumerate(result.start_index):
        by_start[old_index] = (new_index, result.centres[new_index])
    centres = [c for _, c in by_start]
    relabel = F.array(*[F.lit(i) for i, _ in by_start])
    nearest = nearest_centre(_point(features), centres)
    return points.withColumn(name, F.element_at(relabel, nearest + 1).cast("int"))


def assign_clusters(points: DataFrame, centres: Sequence[Centre],
                    features: Sequence[str] = FEATURES, name: str = "cluster") -> DataFrame:
    """Adds the index of the nearest centre (ties to the lower index).

    A projection with the centres as literals: no join, no shuffle.
    """
    return points.withColumn(name, nearest_centre(_point(features), list(centres)).cast("int"))


def single_cluster_inertia(points: DataFrame, features: Sequence[str] = FEATURES) -> float:
    """Sum of squared distances to the overall mean: n times the summed
    population variances, computed with Spark's numerically stable merge."""
    row = points.agg(F.count(F.lit(1)).alias("n"),
                     *[F.var_pop(c).alias(c) for c in features]).first()
    if not row["n"]:
        return 0.0
    return float(row["n"]) * sum(float(row[c]) for c in features)
