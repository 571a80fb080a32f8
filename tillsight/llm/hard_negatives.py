"""Hard negatives for training embedding models: rows of another label that score
nearly as high as an anchor's own positives.

Scores are exact inner products of vectors scaled to integers. The best rows are found
by Fagin's threshold algorithm. A tile of rows keeps one list per dimension, sorted by
that component. For an anchor, the lists are read from the end that its sign favours; a
row that comes up is scored in full. Rows that have not come up yet can score no more
than the threshold, the product of the anchor with the components last read. The search
ends once the threshold is strictly below the last score wanted in every window, since
an equal score could still win a tie.

Anchors and rows are dealt into tiles of bounded size. Every pair of tiles is one group
and sends on only its best rows, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import stored

ANCHOR_TILE, ROW_TILE = 1024, 4096
_FIRST_DEPTH = 8


class SortedLists:
    """Rows of one tile with a sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.lists = np.argsort(-vectors, axis=0, kind="stable").T  # largest first

    def accesses(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, int | None]]:
        """Reads the lists deeper and deeper: newly seen rows, and the most that a row
        not yet seen can score (None if none is left)."""
        n = len(self.ids)
        used = np.flatnonzero(anchor)
        forward, weight = anchor[used, None] > 0, anchor[used]
        seen, depth = np.zeros(n, bool), 0 if len(used) else n
        while depth < n:
            end = min(n, max(_FIRST_DEPTH, 4 * depth))
            places = np.arange(depth, end)
            rows = self.lists[used[:, None], np.where(forward, places, n - 1 - places)]
            fresh = np.zeros(n, bool)
            fresh[rows.ravel()] = True
            fresh &= ~seen
            seen |= fresh
            depth = n if seen.all() else end
            yield np.flatnonzero(fresh), None if depth == n else int(weight @ self.vectors[rows[:, -1], used])
        if not seen.all():  # an anchor without direction scores 0 with every row
            yield np.flatnonzero(~seen), None

    def best(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int | None, int | None]],
             wanted: int) -> list[list[tuple[int, int]]]:
        """For each window of scores (lowest, highest; None is unbounded), the
        ``wanted`` first allowed rows in it as (score, id): highest score first, then
        smallest id."""
        rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for fresh, threshold in self.accesses(anchor):
            fresh = fresh[allowed[fresh]]
            rows = np.r_[rows, fresh]
            scores = np.r_[scores, self.vectors[fresh] @ anchor]
            if threshold is not None and all(self._settled(scores, w, wanted, threshold) for w in windows):
                break
        out = []
        for low, high in windows:
            fit = np.flatnonzero(_within(scores, low, high))
            if len(fit) > wanted:  # drop what lies below the last wanted score
                fit = fit[scores[fit] >= np.partition(scores[fit], len(fit) - wanted)[len(fit) - wanted]]
            order = fit[np.lexsort((self.ids[rows[fit]], -scores[fit]))][:wanted]
            out.append(list(zip(scores[order].tolist(), self.ids[rows[order]].tolist(), strict=True)))
        return out

    @staticmethod
    def _settled(scores: np.ndarray, window: tuple[int | None, int | None], wanted: int, threshold: int) -> bool:
        low, high = window
        if low is not None and threshold < low:
            return True
        fit = scores[_within(scores, low, high)]
        return len(fit) >= wanted and threshold < np.partition(fit, len(fit) - wanted)[len(fit) - wanted]


def _within(scores: np.ndarray, low: int | None, high: int | None) -> np.ndarray:
    fit = np.ones(len(scores), bool)
    if low is not None:
        fit &= scores >= low
    if high is not None:
        fit &= scores <= high
    return fit


def _lists(rows: pd.DataFrame) -> SortedLists:
    return SortedLists(rows["row_id"].to_numpy(), rows["row_label"].to_numpy(), np.stack(rows["row_vector"].to_list()))


def _tiled(rows: DataFrame, own: int, other: int, mine: str, theirs: str) -> DataFrame:
    """Each row in its own tile, once for every tile of the other side. Tile numbers are
    integers on both sides: equal numbers of different types go to different partitions."""
    return (rows.withColumn(mine, F.pmod(F.xxhash64(rows.columns[0]), F.lit(own)).cast("int"))
            .withColumn(theirs, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))))


def mine_hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", positives: int = 5, negatives: int = 5, low_percent: int = 80,
                        high_percent: int = 100, scale: int = 256, anchor_tile: int = ANCHOR_TILE,
                        row_tile: int = ROW_TILE) -> DataFrame:
    """Hard negatives for the rows that meet the condition ``anchors``.

    Components become ``floor(scale * x)``. An anchor's positives are its best
    ``positives`` other rows of its label. For each of them, the negatives are the best
    ``negatives`` rows of other labels that score between ``low_percent`` and
    ``high_percent`` of the positive's score. Equal scores go by the smaller id. Returns
    anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.

    Rows with a null id or label, or with a null, empty or non-finite vector, take no
    part. Vectors are compared only with vectors of their length. Rows with the anchor's
    own id are not its positives. Scores must fit into 64 bits.
    """
    x = F.col(vector_col)
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    part = (F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(x) > 0) & ~broken)
    rows = stored(vectors.filter(part).select(
        F.col(id_col).cast("long").alias("row_id"), F.col(label_col).cast("long").alias("row_label"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("row_vector"),
        F.coalesce(anchors, F.lit(False)).alias("anchor")), "scaled-vectors")
    size = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors")).first()
    row_tiles, anchor_tiles = max(1, -(-size["rows"] // row_tile)), max(1, -(-size["anchors"] // anchor_tile))
    queries = rows.filter("anchor").select(F.col("row_id").alias("anchor_id"), F.col("row_label").alias("label"),
                                           F.col("row_vector").alias("vector"))
    candidates = _tiled(rows.drop("anchor"), row_tiles, anchor_tiles, "i", "j").withColumn("d", F.size("row_vector"))

    def against_all(asked: DataFrame, search, schema: str) -> DataFrame:
        tiles = _tiled(asked, anchor_tiles, row_tiles, "j", "i").withColumn("d", F.size("vector"))
        return tiles.groupBy("i", "j", "d").cogroup(candidates.groupBy("i", "j", "d")).applyInPandas(search, schema)

    def nearest(asked: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(tile):
            lists = _lists(tile)
            for a in asked.itertuples():
                allowed = (lists.labels == a.label) & (lists.ids != a.anchor_id)
                (found,) = lists.best(a.vector, allowed, [(None, None)], positives)
                out += [(a.anchor_id, i, score) for score, i in found]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"])

    def hardest(asked: pd.DataFrame, tile: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(tile):
            lists = _lists(tile)
            for a in asked.itertuples():
                windows = [(-(-low_percent * p // 100), high_percent * p // 100) for p in a.positive_scores.tolist()]
                found = lists.best(a.vector, lists.labels != a.label, windows, negatives)
                out += [(a.anchor_id, p, i, p_score, score)
                        for p, p_score, own in zip(a.positive_ids, a.positive_scores, found, strict=True)
                        for score, i in own]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = (against_all(queries, nearest, "anchor_id long, positive_id long, positive_score long")
              .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives)
              .groupBy("anchor_id").agg(F.collect_list("positive_id").alias("positive_ids"),
                                        F.collect_list("positive_score").alias("positive_scores")))
    asked = stored(queries.join(chosen, "anchor_id"), "anchors")
    found = against_all(asked, hardest, "anchor_id long, positive_id long, negative_id long, positive_score long, "
                                        "negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
