"""Vectorised per-task kernels for the clustering operators.

They depend only on NumPy and pandas and are pickled by value, so executors
need nothing installed beyond PySpark's own Python requirements. Each kernel
reduces one task's Arrow batches to a handful of partial rows; Spark merges
the partials with an ordinary aggregate.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """n x k squared Euclidean distances, summed feature by feature in order."""
    diff = x[:, None, :] - centres[None, :, :]
    return (diff * diff).sum(axis=2)


def lloyd_schema(dims: int) -> str:
    sums = ", ".join(f"s{j} double" for j in range(dims))
    far = ", ".join(f"f{j} double" for j in range(dims))
    return (f"fit int, cluster int, n long, {sums}, sse double, changed long, "
            f"far_d double, {far}")


def lloyd_partials(batches: Iterator[pd.DataFrame], features: Sequence[str],
                   fits: Sequence[tuple[np.ndarray, np.ndarray | None]]) -> Iterator[pd.DataFrame]:
    """One task's share of a Lloyd step for every fit.

    For each fit (centres, previous centres) and cluster: point count,
    feature sums, squared-error sum, points whose cluster differs from the
    one under the previous centres, and the point farthest from its centre.
    Ties go to the lower centre index.
    """
    dims = len(features)
    acc = []
    for centres, _ in fits:
        k = len(centres)
        acc.append({"n": np.zeros(k, np.int64), "s": np.zeros((k, dims)),
                    "sse": np.zeros(k), "changed": np.zeros(k, np.int64),
                    "far_d": np.full(k, -1.0), "far": np.zeros((k, dims))})
    for pdf in batches:
        if pdf.empty:
            continue
        x = pdf[list(features)].to_numpy(dtype=np.float64)
        rows = np.arange(len(x))
        for (centres, previous), a in zip(fits, acc):
            k = len(centres)
            d2 = squared_distances(x, centres)
            label = d2.argmin(axis=1)
            dmin = d2[rows, label]
            a["n"] += np.bincount(label, minlength=k)
            for j in range(dims):
                a["s"][:, j] += np.bincount(label, weights=x[:, j], minlength=k)
            a["sse"] += np.bincount(label, weights=dmin, minlength=k)
            if previous is None:
                a["changed"] += np.bincount(label, minlength=k)
            else:
                before = squared_distances(x, previous).argmin(axis=1)
                a["changed"] += np.bincount(label, weights=(label != before), minlength=k
                                            ).astype(np.int64)
            for c in np.unique(label):
                members = np.flatnonzero(label == c)
                top = members[dmin[members].argmax()]
                if dmin[top] > a["far_d"][c]:
                    a["far_d"][c] = dmin[top]
                    a["far"][c] = x[top]
    out = []
    for f, a in enumerate(acc):
        for c in np.flatnonzero(a["n"] > 0):
            out.append([f, int(c), int(a["n"][c]), *a["s"][c].tolist(), float(a["sse"][c]),
                        int(a["changed"][c]), float(a["far_d"][c]), *a["far"][c].tolist()])
    columns = (["fit", "cluster", "n"] + [f"s{j}" for j in range(dims)]
               + ["sse", "changed", "far_d"] + [f"f{j}" for j in range(dims)])
    frame = pd.DataFrame(out, columns=columns)
    yield frame.astype({"fit": "int32", "cluster": "int32", "n": "int64", "changed": "int64"})


def _plus_plus_centres(x: np.ndarray, weight: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """k-means++ centres: each further one is drawn by weight times squared distance to
    the nearest centre so far."""
    chosen = [rng.choice(len(x), p=weight / weight.sum())]
    nearest = ((x - x[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k:
        chance = weight * nearest
        chosen.append(rng.choice(len(x), p=chance / chance.sum()))
        nearest = np.minimum(nearest, ((x - x[chosen[-1]]) ** 2).sum(axis=1))
    return x[chosen]


def sample_fits(batches: Iterator[pd.DataFrame], sample: np.ndarray, steps: int = 300) -> Iterator[pd.DataFrame]:
    """Weighted k-means of a sample (features, weight) for each row of fit, k and seed.

    Lloyd steps run until no point changes cluster; a cluster that loses all its points
    is moved to the point farthest from its centre.
    """
    x, weight = sample[:, :-1], sample[:, -1]
    for pdf in batches:
        found = []
        for k, seed in zip(pdf["k"], pdf["seed"]):
            centres = _plus_plus_centres(x, weight, k, np.random.default_rng([seed, k]))
            label = None
            for _ in range(steps):
                d2 = squared_distances(x, centres)
                before, label = label, d2.argmin(axis=1)
                if before is not None and (label == before).all():
                    break
                mass = np.bincount(label, weights=weight, minlength=k)
                for j in range(x.shape[1]):
                    total = np.bincount(label, weights=weight * x[:, j], minlength=k)
                    centres[:, j] = np.where(mass > 0, total / np.where(mass > 0, mass, 1.0), centres[:, j])
                for c in np.flatnonzero(mass == 0):
                    centres[c] = x[d2.min(axis=1).argmax()]
            found.append(centres.tolist())
        yield pd.DataFrame({"fit": pdf["fit"], "centres": found})


def distance_sums(left: pd.DataFrame, right: pd.DataFrame, features: Sequence[str],
                  right_features: Sequence[str], right_cluster: str,
                  cells: int = 1 << 18) -> pd.DataFrame:
    """Sum of Euclidean distances from each left point to the right points of
    each cluster. Exact differences, at most about ``cells`` at a time."""
    if left.empty or right.empty:
        return pd.DataFrame({"_pid": pd.Series(dtype="int64"),
                             "other": pd.Series(dtype="int32"),
                             "total": pd.Series(dtype="float64")})
    right = right.sort_values(right_cluster, kind="stable")
    lx = left[list(features)].to_numpy(dtype=np.float64)
    rx = right[list(right_features)].to_numpy(dtype=np.float64).T.copy()
    labels, first = np.unique(right[right_cluster].to_numpy(), return_index=True)
    totals = np.empty((len(lx), len(labels)))
    rows = max(1, cells // len(right))
    for start in range(0, len(lx), rows):
        part = lx[start:start + rows]
        square = np.zeros((len(part), len(right)))
        for j in range(len(rx)):
            diff = part[:, j, None] - rx[j]
            diff *= diff
            square += diff
        totals[start:start + rows] = np.add.reduceat(np.sqrt(square, out=square), first, axis=1)
    return pd.DataFrame({
        "_pid": np.repeat(left["_pid"].to_numpy(), len(labels)).astype("int64"),
        "other": np.tile(labels, len(lx)).astype("int32"),
        "total": totals.reshape(-1),
    })
