"""Near-duplicate vectors by NN-descent.

Every vector keeps a short list of close neighbours. The lists start from random
hyperplanes: all vectors on the same side of all of them are compared, large
buckets tile by tile. Then neighbours of neighbours are compared, round after
round, until no list gains a closer neighbour. Vectors may have more links than a
list can hold. So links are counted over the whole group a vector is connected
with, again in tiles. Only counts leave a tile, so a large group costs time but
neither memory nor rows.

In the end a sample of vectors is compared with all others. If too many of their
links are missing, more hyperplanes are drawn.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.common import settled, stored
from tillsight.llm.components import components

SIMILARITY = 0.98
NEIGHBOURS = 8
BLOCK = 512
MISSED = 1e-4       # chance that no set of hyperplanes keeps a linked pair together
AUDITED = 2000      # vectors of the audit, compared with all others
LEAST_RECALL = 0.99


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 in double precision; null where there is none."""
    for batch in batches:
        out = []
        for v in batch["embedding"].to_pylist():
            unit = None
            if v and None not in v:
                x = np.array(v, float)
                largest = np.abs(x).max()
                if np.isfinite(largest) and largest > 0:
                    x = x / largest
                    unit = (x / np.sqrt(x @ x)).tobytes()
            out.append(unit)
        yield pa.RecordBatch.from_arrays([batch["row_id"], batch["vec_id"], batch["label"], pa.array(out, pa.binary())],
                                         ["row_id", "vec_id", "label", "unit"])


def _matrix(units: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist())).reshape(len(units), -1)


def _local_groups(linked: np.ndarray) -> np.ndarray:
    """The first member that each member is connected with, from a matrix of links."""
    group = np.arange(len(linked))
    while True:
        least = np.where(linked, group[None, :], len(group)).min(1)
        least = np.minimum(least, group)
        least = least[least]
        if (least == group).all():
            return group
        group = least


def _near(ids: np.ndarray, x: np.ndarray, similarity: float, floor: float) -> list[np.ndarray]:
    """Compare vectors with each other: links that connect them, and for each
    its closest neighbours of similarity ``floor`` or more."""
    cos = x @ x.T
    np.fill_diagonal(cos, -2)
    group = _local_groups(cos >= similarity)
    joined = np.flatnonzero(group != np.arange(len(ids)))
    k = min(NEIGHBOURS, len(ids) - 1)
    # equally close ones are picked at random, or all copies would name the same few
    mixed = np.random.default_rng(len(ids)).random(cos.shape) * 1e-10 - cos
    best = np.argpartition(mixed, k - 1, axis=1)[:, :k] if k else np.zeros((len(ids), 0), int)
    near = np.take_along_axis(cos, best, 1)
    row, column = np.nonzero(near >= floor)
    return [np.concatenate([ids[joined], ids[row]]), np.concatenate([ids[group[joined]], ids[best[row, column]]]),
            np.concatenate([np.full(len(joined), np.nan), near[row, column]])]


def _compare(similarity: float, floor: float, by: tuple[str, ...] = ()) -> Callable[[pa.Table], pa.Table]:
    """Compare the rows of a table that agree in the numbers ``by``."""
    def block(table: pa.Table) -> pa.Table:
        ids, x, cuts = table["row_id"].to_numpy(), _matrix(table["unit"]), [0, len(table)]
        if by:
            keys = np.array([table[c].to_numpy() for c in by])
            order = np.lexsort(keys)
            ids, x, keys = ids[order], x[order], keys[:, order]
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1), len(ids)]
        found = [_near(ids[a:b], x[a:b], similarity, floor) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pa.table([np.concatenate(c) for c in zip(*found, strict=True)], ["a", "b", "cosine"])
    return block


_FOUND = "a long, b long, cosine double"  # cosine NaN: connected, by way of others


def _blocks(rows: DataFrame, by: list[str]) -> DataFrame:
    """Add a part number. Any two rows of a group of ``by`` meet in a part: a group
    of more than ``BLOCK`` rows is cut into tiles, with a part for every two."""
    sizes = (rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
             .select(*by, F.ceil(F.col("n") / BLOCK).alias("tiles")))
    tiled = rows.join(sizes, by).withColumn("tile", F.pmod(F.xxhash64("row_id", *by), "tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
                      lambda t: (t != F.col("tile")) | (F.col("tiles") == 1))
    return (tiled.withColumn("other", F.explode(others))
            .withColumn("part", F.least("tile", "other") * F.col("tiles") + F.greatest("tile", "other"))
            .drop("tiles", "tile", "other"))


def _planes(first: int, tables: int, bits: int):
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = np.array([len(u) // 8 for u in batch["unit"].to_pylist()])
            for size in np.unique(lengths):
                own = batch.take(pa.array(np.flatnonzero(lengths == size)))
                x = _matrix(own["unit"])
                for t in range(first, first + tables):
                    normal = np.random.default_rng([t, int(size)]).standard_normal((size, bits))
                    key = (x @ normal > 0) @ (1 << np.arange(bits, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [own["row_id"], own["label"], pa.array(np.full(len(x), t, np.int32)),
                         pa.array(key.astype(np.int64)), pa.array(np.full(len(x), size, np.int32)), own["unit"]],
                        ["row_id", "label", "plane_set", "side", "size", "unit"])
    return sides


def _closest(found: DataFrame) -> DataFrame:
    """The list of each vector: its ``NEIGHBOURS`` closest among those found."""
    near = (found.filter(~F.isnan("cosine")).groupBy("a", "b")
            .agg(F.max(F.round("cosine", 9)).alias("cosine")))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), F.xxhash64("a", "b")))
    return near.withColumn("rank", rank).filter(F.col("rank") <= NEIGHBOURS).drop("rank")


def _refine(vectors: DataFrame, lists: DataFrame, tasks: int, similarity: float, floor: float) -> DataFrame:
    """Compare the neighbours of each vector with each other."""
    both = lists.select("a", "b").unionByName(lists.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both.unionByName(lists.select("a", F.col("a").alias("b"))).distinct()
    rows = around.select(F.col("a").alias("centre"), F.col("b").alias("row_id")).join(
        vectors.select("row_id", "unit"), "row_id")
    home = F.pmod(F.xxhash64("centre", "part"), F.lit(tasks))
    return (_blocks(rows, ["centre"]).groupBy(home.alias("home"), F.length("unit").alias("size"))
            .applyInArrow(_compare(similarity, floor, ("centre", "part")), _FOUND))


def _tile_counts(similarity: float):
    def count(table: pa.Table) -> pa.Table:
        group, ids, mine = (table[c].to_numpy() for c in ("component", "row_id", "mine"))
        order = np.argsort(group, kind="stable")
        x, ids, mine = _matrix(table["unit"])[order], ids[order], mine[order]
        cuts = np.flatnonzero(np.diff(group[order], prepend=group.min() - 1, append=group.max() + 1))
        rows, counts = [], []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            own, other = np.flatnonzero(mine[a:b]) + a, np.flatnonzero(~mine[a:b]) + a
            links = x[own] @ x[other].T >= similarity
            rows.append(ids[own])
            counts.append((links & (ids[own][:, None] != ids[other][None, :])).sum(1))
        return pa.table({"row_id": np.concatenate(rows), "n": np.concatenate(counts).astype(np.int64)})
    return count


def _count_links(vectors: DataFrame, groups: DataFrame, similarity: float) -> DataFrame:
    """Links of each vector inside its group, counted tile by tile."""
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / (4 * BLOCK)).cast("int").alias("tiles"))
    members = (groups.select(F.col("node").alias("row_id"), "component").join(sizes, "component")
               .join(vectors.select("row_id", "unit"), "row_id")
               .withColumn("tile", F.pmod(F.xxhash64("row_id"), "tiles").cast("int")))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    # small groups share a task; a large one has a task for every pair of tiles
    home = F.when(F.col("tiles") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(4096)))
    shared = [home.alias("home"), (F.col("tiles") > 1).alias("large"), "component", "row_id", "unit"]
    mine = members.select(*shared, F.col("tile").alias("i"), other.alias("j"), F.lit(True).alias("mine"))
    theirs = members.select(*shared, other.alias("i"), F.col("tile").alias("j"), F.lit(False).alias("mine"))
    return (mine.unionByName(theirs).groupBy("home", "large", "i", "j", F.length("unit").alias("size"))
            .applyInArrow(_tile_counts(similarity), "row_id long, n long")
            .groupBy("row_id").agg(F.sum("n").alias("n_links")))


def _recall(vectors: DataFrame, groups: DataFrame, counts: DataFrame, similarity: float) -> float:
    """Share of its links that was found for a vector, on average over those of
    ``AUDITED`` vectors that have links. At most one is taken from each group, so
    that a large group cannot hide what is missing elsewhere."""
    group = F.coalesce("component", "row_id")
    sample = (vectors.select("row_id").join(groups.withColumnRenamed("node", "row_id"), "row_id", "left")
              .groupBy(group.alias("group")).agg(F.min_by("row_id", F.xxhash64("row_id")).alias("row_id"))
              .orderBy(F.xxhash64("row_id")).limit(AUDITED).select("row_id"))
    asked = (vectors.join(F.broadcast(sample), "row_id").join(counts, "row_id", "left")
             .select("row_id", "label", "unit", "n_links").collect())
    queries: dict[tuple, list] = {}
    for r in asked:
        queries.setdefault((r["label"], len(r["unit"])), []).append((r["row_id"], bytes(r["unit"])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            units = batch["unit"].to_pylist()
            at: dict[tuple, list[int]] = {}
            for i, key in enumerate(zip(batch["label"].to_pylist(), map(len, units), strict=True)):
                at.setdefault(key, []).append(i)
            ids = batch["row_id"].to_numpy()
            for key in at.keys() & queries.keys():
                own = np.array([i for i, _ in queries[key]])
                x = np.frombuffer(b"".join(units[i] for i in at[key])).reshape(len(at[key]), -1)
                q = np.frombuffer(b"".join(u for _, u in queries[key])).reshape(len(own), -1)
                links = (q @ x.T >= similarity) & (own[:, None] != ids[at[key]][None, :])
                total.update(dict(zip(own.tolist(), links.sum(1).tolist(), strict=True)))
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()), pa.array(total.values(), pa.int64())],
                                         ["row_id", "n"])

    there = {r["row_id"]: r["n"] for r in vectors.select("row_id", "label", "unit")
             .mapInArrow(search, "row_id long, n long").groupBy("row_id").agg(F.sum("n").alias("n")).collect()}
    shares = [min(1.0, (r["n_links"] or 0) / there[r["row_id"]]) for r in asked if there.get(r["row_id"])]
    return sum(shares) / len(shares) if shares else 1.0


def near_duplicate_vectors(embeddings: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per input row: vec_id, n_links, component_id, kept.

    Vectors are linked if their labels are equal and not null and their cosine is
    at least ``similarity``. Vectors that are null, empty or zero, or hold null or
    non-finite components, have no links; neither have vectors of different
    lengths. component_id is the smallest id connected by links, and that vector
    is kept. Repeated rows are linked like any others.
    """
    id_type, label_type = (embeddings.schema[c].dataType.simpleString() for c in ("vec_id", "label"))
    rows = stored(embeddings.select(F.monotonically_increasing_id().alias("row_id"), "vec_id", "label", "embedding")
                  .mapInArrow(_unit_vectors, f"row_id long, vec_id {id_type}, label {label_type}, unit binary"), "vectors")
    vectors = rows.filter("label IS NOT NULL AND unit IS NOT NULL").select("row_id", "label", "unit")
    floor = 2 * similarity**2 - 1  # two links in a row cannot lead further away than this
    size = vectors.count()
    bits = max(1, math.ceil(math.log2(max(2, size) / BLOCK)))
    together = (1 - math.acos(similarity) / math.pi) ** bits
    tables = math.ceil(math.log(MISSED) / math.log(1 - together))
    lists, links, drawn, closeness = None, None, 0, None
    while True:
        sides = vectors.mapInArrow(_planes(drawn, tables, bits), f"row_id long, label {label_type}, plane_set int, "
                                                                 "side long, size int, unit binary")
        by = ["label", "plane_set", "side", "size"]
        found = stored(_blocks(sides, by).groupBy(*by, "part").applyInArrow(_compare(similarity, floor), _FOUND), "neighbours")
        drawn += tables
        while True:
            new = found.filter(F.isnan("cosine") | (F.col("cosine") >= similarity)).select("a", "b")
            links = new if links is None else links.unionByName(new)
            lists = stored(_closest(found if lists is None else found.unionByName(lists)), "neighbour-lists")
            # grows with every neighbour that is added or replaced by a closer one
            now = lists.agg(F.sum(((F.col("cosine") + 2) * 10**9).cast("decimal(28,0)"))).first()[0]
            if now == closeness:
                break
            closeness = now
            found = stored(_refine(vectors, lists, size // BLOCK + 1, similarity, floor), "neighbours")
        groups = settled(lambda: components(links), "vector-groups")
        counts = stored(_count_links(vectors, groups, similarity), "link-counts")
        if _recall(vectors, groups, counts, similarity) >= LEAST_RECALL:
            break
    placed = (rows.select("row_id", "vec_id").join(groups.withColumnRenamed("node", "row_id"), "row_id", "left")
              .join(counts, "row_id", "left")
              .select("row_id", "vec_id", F.coalesce("component", "row_id").alias("component"),
                      F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    placed = stored(placed, "placed-vectors")
    order = F.struct(F.col("vec_id").isNull(), F.col("vec_id"))
    first = placed.groupBy("component").agg(F.min(order).getField("vec_id").alias("component_id"))
    return (placed.join(first, "component")
            .select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))
