"""Near-duplicate documents by ProbMinHash, banding and verification.

A document is a bag of five-word shingles, weighted by how often they occur. Each
shingle is a Poisson process whose rate is its weight: its arrivals fall into
the registers of the signature, and each register keeps the shingle that came
first. Two documents agree in a register with their probability Jaccard
similarity. Arrivals that come after all registers are taken cannot matter, so
most shingles stop after one or two.

Documents with equal bags form one class. Classes that agree in a whole band of
registers are candidates. In each bucket of candidates one class, the hub, is first
compared with all others, which settles most buckets: all members are connected, or
only one is left. The members of the others are compared with each other inside a task,
a tile of members at a time. Matrix products of their shingles bound the similarity of
all pairs of two tiles at once; only pairs that could still join two groups are worked
out exactly, and only links leave the task. So a large group is never expanded into
rows of pairs, and no pair that could join two groups is skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import settled, stored, whole_text
from tillsight.llm.components import components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 25, 5
#: Signatures agree in this much less than the similarity of their documents with a
#: probability of about 2e-6, far less often than no band agrees. With 1, every
#: candidate is verified on its text.
SIGNATURE_ERROR = 0.2
TILE = 2048  # members of a bucket compared with as many others at once
_MASK = (1 << 48) - 1
_COLUMNS = 2048  # shingles in one matrix product
_MAX_DOCS = 2048


def _mix(x: np.ndarray) -> np.ndarray:
    """A full avalanche of 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        if len(self) > 2_000_000:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_bags(texts: list[str], hashes: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, 48-bit shingle, count) of every distinct shingle, sorted.

    Words are what white space separates, in lower case. A text of fewer than
    five words is one shingle; a text without words has none.
    """
    words = [t.lower().split() for t in texts]
    lengths = np.array([len(w) for w in words], np.int64)
    own = np.fromiter((hashes[w] for d in words for w in d), np.uint64, int(lengths.sum()))
    ends = np.cumsum(lengths)
    size = np.minimum(lengths, SHINGLE_WORDS)
    value = np.zeros(len(own), np.uint64)
    at = np.arange(len(own))
    doc = np.repeat(np.arange(len(texts)), lengths)
    for k in range(SHINGLE_WORDS):
        here = at + k < ends[doc]
        value[here] = _mix(value[here] * np.uint64(0x9E3779B97F4A7C15) + own[at[here] + k] + np.uint64(k + 1))
    full = at + size[doc] <= ends[doc]
    keys = (doc[full].astype(np.uint64) << np.uint64(48)) | (value[full] & np.uint64(_MASK))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64(_MASK), counts


def signatures(doc: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n: int,
               size: int = BANDS * BAND_ROWS) -> np.ndarray:
    """ProbMinHash signatures of n weighted bags, one row each."""
    first = np.full((n, size), np.inf)
    owner = np.zeros((n, size), np.uint64)
    time, state = np.zeros(len(doc)), _mix(shingle + np.uint64(0x9E3779B97F4A7C15))
    while len(doc):
        state = _mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / weight
        register = (_mix(state ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(size)).astype(np.int64)
        cell = doc * size + register
        np.minimum.at(first.reshape(-1), cell, time)
        won = first.reshape(-1)[cell] == time
        owner.reshape(-1)[cell[won]] = shingle[won]
        alive = time < first.max(axis=1)[doc]
        doc, shingle, weight, time, state = (x[alive] for x in (doc, shingle, weight, time, state))
    return owner


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two bags (shingles, counts)."""
    common, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = a[1][i].astype(float), b[1][j].astype(float)
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    ratio = x / y
    # for a shared shingle d, sum over all others of max(x' / x, y' / y)
    upto = np.searchsorted(ratio, ratio, side="left")
    below_y = np.concatenate([[0.0], np.cumsum(y)])[upto]
    from_x = x.sum() - np.concatenate([[0.0], np.cumsum(x)])[upto]
    total = (from_x + a[1].sum() - x.sum()) / x + (below_y + b[1].sum() - y.sum()) / y
    return float((1 / total).sum())


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for whole in batches:
        for begin in range(0, whole.num_rows, _MAX_DOCS):
            batch = whole.slice(begin, _MAX_DOCS)
            doc, shingle, count = shingle_bags(batch["text"].to_pylist(), hashes)
            n = batch.num_rows
            owner = signatures(doc, shingle, count, n)
            brief = [row.tobytes() for row in _mix(owner).astype(np.uint16)]
            owner = owner.reshape(n, BANDS, BAND_ROWS)
            band = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (n, BANDS)).copy()
            for k in range(BAND_ROWS):
                band = _mix(band * np.uint64(0x9E3779B97F4A7C15) + owner[:, :, k])
            cuts = np.searchsorted(doc, np.arange(n + 1))
            bags = [hashlib.blake2b(shingle[a:b].tobytes() + count[a:b].tobytes(), digest_size=16).digest()
                    if b > a else None for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["row_id"], batch["doc_id"], batch["text"], pa.array(bags, pa.binary()), pa.array(brief, pa.binary()),
                 pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS,
                                          pa.array(band.reshape(-1).view(np.int64)))],
                ["row_id", "doc_id", "text", "bag", "signature", "bands"])


def _agreement(batch: pa.RecordBatch) -> np.ndarray:
    """Share of registers in which the two signatures of each row agree."""
    a, b = (np.frombuffer(b"".join(batch[side].to_pylist()), np.uint16).reshape(-1, BANDS * BAND_ROWS)
            for side in ("signature_a", "signature_b"))
    return (a == b).mean(axis=1)


@cache
def _known_words() -> _WordHashes:
    """One table of word hashes for all groups that a worker process compares."""
    return _WordHashes()


def _products(row: np.ndarray, feature: np.ndarray, weight: np.ndarray, left: np.ndarray, right: np.ndarray,
              n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of bags: how many features both have, and their summed weights."""
    _, column, seen = np.unique(feature, return_inverse=True, return_counts=True)
    useful = seen[column] > 1  # no other bag has the rest
    row, weight = row[useful], weight[useful]
    _, column = np.unique(column[useful], return_inverse=True)
    order = np.argsort(column, kind="stable")
    row, weight, column = row[order], weight[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    summed = np.zeros_like(shared)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        part = slice(*np.searchsorted(column, [start, start + _COLUMNS]))
        has = np.zeros((n, _COLUMNS), np.float32)
        has[row[part], column[part] - start] = 1
        shared += has[left] @ has[right].T
        if (weight[part] > 0).any():
            heavy = np.zeros_like(has)
            heavy[row[part], column[part] - start] = weight[part]
            summed += heavy[left] @ has[right].T + has[left] @ heavy[right].T
    return shared, summed


def _most_similar(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, left: np.ndarray,
                  right: np.ndarray, n: int) -> np.ndarray:
    """An upper bound on the similarity of each bag of ``left`` with each of ``right``;
    exact where shared shingles occur equally often in both.

    Over the shared shingles, with counts a and b, the similarity is at most the sum of
    max(a, b), divided by all counts less the sum of min(a, b). With every occurrence as
    a feature of its own (first, second, ...), the sum of min(a, b) is the number of
    shared features. The sum of a + b gives the other one.
    """
    total = np.bincount(doc, count, n).astype(np.float32)
    again = np.repeat(np.arange(len(doc)), count - 1)
    nth = np.arange(len(again)) - np.repeat(np.cumsum(count - 1) - (count - 1), count - 1)
    first, extra = _products(doc, shingle, count - 1, left, right, n)
    later, _ = _products(doc[again], _mix(shingle[again] + (nth + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                         np.zeros(len(again), np.int64), left, right, n)
    least = first + later
    most = 2 * first + extra - least
    return most / np.maximum(total[left][:, None] + total[right] - least, 1)


def joining_pairs(texts: list[str], group: np.ndarray, left: np.ndarray, right: np.ndarray,
                  least: float) -> Iterator[tuple[int, int]]:
    """Pairs of a ``left`` and a ``right`` text, by place, whose similarity of ``least``
    or more joins two groups. After them, no such pair is left."""
    doc, shingle, count = shingle_bags(texts, _known_words())
    cuts = np.searchsorted(doc, np.arange(len(texts) + 1))
    bags = [(shingle[a:b], count[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    bounds = _most_similar(doc, shingle, count, left, right, len(texts))
    _, group = np.unique(group, return_inverse=True)
    for i, bound in zip(left.tolist(), bounds, strict=True):
        may = (bound >= least - 1e-4) & (group[right] != group[i])
        while may.any():
            at = int(np.where(may, bound, -1).argmax())
            j = int(right[at])
            if probability_jaccard(bags[i], bags[j]) >= least - 1e-12:
                yield i, j
                group[group == group[j]] = group[i]
                may &= group[right] != group[i]
            else:
                may[at] = False


def _compare_tiles(least: float):
    def compare(rows: pa.Table) -> pa.Table:
        node, tile = (rows[c].to_numpy() for c in ("node", "tile"))
        first = np.flatnonzero(tile == rows["low"][0].as_py())
        second = np.flatnonzero(tile == rows["high"][0].as_py())
        found = list(joining_pairs(rows["text"].to_pylist(), rows["component"].to_numpy(), first, second, least))
        pairs = node[np.array(found, np.int64).reshape(-1, 2)]
        return pa.table({"a": pairs.min(1), "b": pairs.max(1)})
    return compare


def _similar(least: float, signature_error: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for whole in batches:
            for begin in range(0, whole.num_rows, _MAX_DOCS):
                batch = whole.slice(begin, _MAX_DOCS)
                batch = batch.filter(pa.array(_agreement(batch) >= least - signature_error))
                sides = []
                for side in ("text_a", "text_b"):
                    texts = batch[side].to_pylist()
                    distinct = {t: i for i, t in enumerate(dict.fromkeys(texts))}
                    doc, shingle, count = shingle_bags(list(distinct), hashes)
                    cuts = np.searchsorted(doc, np.arange(len(distinct) + 1))
                    sides.append([(shingle[cuts[i]:cuts[i + 1]], count[cuts[i]:cuts[i + 1]])
                                  for i in map(distinct.__getitem__, texts)])
                near = [probability_jaccard(a, b) >= least - 1e-12 for a, b in zip(*sides, strict=True)]
                yield pa.RecordBatch.from_arrays([batch["a"].filter(pa.array(near, pa.bool_())),
                                                  batch["b"].filter(pa.array(near, pa.bool_()))], ["a", "b"])
    return verify


def _linked(entries: DataFrame, texts: DataFrame, similarity: float, signature_error: float) -> DataFrame:
    """The groups (node, component) that verified links make of the members of
    all buckets."""
    hubs = stored(entries.groupBy("bucket").agg(F.min("node").alias("hub")), "hubs")
    pairs = (entries.join(hubs, "bucket").filter("node != hub")
             .select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("row_id").alias(side), F.col("text").alias(f"text_{side}"),
                                        F.col("signature").alias(f"signature_{side}")), side)
    found = stored(pairs.mapInArrow(_similar(similarity, signature_error), "a long, b long"), "similar")
    groups = settled(lambda: components(found), "groups")
    # the hub has met everyone; what is left may still be in several groups
    rest = stored(entries.join(hubs.select("bucket", F.col("hub").alias("node")), ["bucket", "node"], "left_anti")
                  .join(groups, "node", "left")
                  .select("bucket", "node", F.coalesce("component", "node").alias("component")), "unsettled")
    mixed = (rest.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.min("component").alias("x"),
                                        F.max("component").alias("y")).filter("x != y")
             .select("bucket", F.ceil(F.col("size") / TILE).cast("int").alias("tiles")))
    tile, other = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"), F.col("other")
    members = (rest.join(mixed, "bucket").withColumn("tile", tile)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
               .select("bucket", "node", "component", "tile", F.least("tile", other).alias("low"),
                       F.greatest("tile", other).alias("high"))
               .join(texts.select(F.col("row_id").alias("node"), "text"), "node"))
    more = stored(members.groupBy("bucket", "low", "high").applyInArrow(_compare_tiles(similarity), "a long, b long"),
                  "joining-links")
    if more.isEmpty():
        return groups
    known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return settled(lambda: components(known.unionByName(more)), "groups")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    similarity: float = SIMILARITY, signature_error: float = SIGNATURE_ERROR) -> DataFrame:
    """One row per input row: doc_id, class_id, group_size, kept.

    class_id is the smallest id among the documents that are connected by
    similarities of ``similarity`` or more; that document is kept. Null texts and
    texts without words resemble nothing. Repeated rows are in one class.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("doc_id"),
                              whole_text(text_col).alias("text"))
                  .mapInArrow(_sign, f"row_id long, doc_id {id_type}, text string, bag binary, signature binary, "
                                     "bands array<long>"), "signatures")
    bags = rows.filter("bag IS NOT NULL")
    classes = stored(bags.groupBy("bag").agg(F.min("row_id").alias("node")), "classes")
    entries = (bags.select("row_id", "bands").join(classes.select(F.col("node").alias("row_id")), "row_id", "left_semi")
               .select(F.col("row_id").alias("node"), F.posexplode("bands").alias("band", "value"))
               .select(F.struct("band", "value").alias("bucket"), "node"))
    entries = stored(entries, "band-entries")
    shared = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("bucket")
    entries = stored(entries.join(shared, "bucket", "left_semi"), "buckets")
    texts = stored(rows.select("row_id", "text", "signature").join(
        entries.select(F.col("node").alias("row_id")).distinct().hint("shuffle_hash"), "row_id", "left_semi"),
        "candidate-texts")
    groups = settled(lambda: _linked(entries, texts, similarity, signature_error), "document-groups")
    placed = rows.select("row_id", "doc_id", "bag").join(classes, "bag", "left").join(groups, "node", "left")
    placed = stored(placed.select("row_id", "doc_id", F.coalesce("component", "node", "row_id").alias("component")),
                    "document-groups")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("row_id"))
    first = placed.groupBy("component").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return (placed.join(first, "component")
            .select("doc_id", F.col("first.doc_id").alias("class_id"), "group_size",
                    (F.col("row_id") == F.col("first.row_id")).alias("kept")))
