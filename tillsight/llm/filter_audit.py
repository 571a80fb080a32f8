"""What each of several filters removes, in every order they could run in.

A document that fails a filter is removed at that filter's place in the order, unless
an earlier one has removed it. So its removal step is the minimum, over the filters it
fails, of their places: a min-plus product of the mask matrix (0 where a kind of
document fails a filter, infinite elsewhere) and the position matrix (the place of each
filter in each order, that is the inverse permutations). Spark reduces the documents to
one count per part, labels and set of failed filters; the product and the weighted
counts at each step then take a bounded matrix per part, however many documents it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import stored, text_slices, whole_text

FILTERS = "ABCDE"
MOST_FILTERS = 6  # 720 orders
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"#$%&*|"


def failed_text_filters(text: str) -> int:
    """Which filters on the text itself a document fails, as bits: 1 for fewer than
    200 words, 2 for under half of the words being different, 4 for over three per cent
    capital letters among the characters, 8 for a character of ``#$%&*|``."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text)) << 2 | (len(raw.translate(None, _MARKS)) < len(raw)) << 3)


def failed_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: part (its ``lang``, null as empty), good and toxic (from
    ``labels``) and failed, the filters it fails as bits. Bit 16 is a text that a
    document with a smaller id also has.

    Null texts count as empty. Documents without an id never fail as copies, and
    documents without a label are neither good nor toxic; of contradicting labels the
    higher one counts. Further columns play no part.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole):
                texts = batch["text"].to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"], batch["part"], pa.array([failed_text_filters(t) for t in texts], pa.int32()),
                     pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())],
                    ["doc_id", "part", "failed", "digest"])

    marks = stored(docs.select("doc_id", whole_text("lang").alias("part"), whole_text("text").alias("text"))
                   .mapInArrow(read, f"doc_id {id_type}, part string, failed int, digest binary"), "text-filters")
    # The join key holds the id, so a text with very many copies is no hot key.
    first = marks.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (marks.join(first, ["digest", "doc_id"], "left").join(known, "doc_id", "left")
            .select("part", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"),
                    F.when(copy, F.col("failed") + 16).otherwise(F.col("failed")).alias("failed")))


def removal_steps(masks: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step, from 0, at which each order removes each kind of document: the min-plus
    product of ``masks`` (kinds x filters, true where failed) and the places of the
    filters in ``orders`` (orders x filters). The number of filters where it stays."""
    count = orders.shape[1]
    places = np.argsort(orders, axis=1)  # the inverse of each permutation
    cost = np.where(masks, 0, count)
    steps = np.full((len(masks), len(orders)), count)
    for f in range(count):
        steps = np.minimum(steps, cost[:, f, None] + places[None, :, f])
    return steps


_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_part(kinds: pd.DataFrame, names: Sequence[str]) -> pd.DataFrame:
    """All orders and steps for one part, given its ``kinds`` of documents with columns
    part, good, toxic, failed and n."""
    count = len(names)
    orders = np.array(list(permutations(range(count))))
    masks = kinds["failed"].to_numpy()[:, None] >> np.arange(count) & 1 > 0
    n = kinds["n"].to_numpy(np.int64)
    steps = removal_steps(masks, orders)
    at = np.arange(len(orders))

    def lost(weights: np.ndarray) -> np.ndarray:
        out = np.zeros((len(orders), count + 1), np.int64)
        np.add.at(out, (np.broadcast_to(at, steps.shape), steps), weights[:, None])
        return out[:, :count]

    removed = lost(n)
    failing = (n[:, None] * masks).sum(0)[orders]
    alone = (n[:, None] * (masks & (masks.sum(1) == 1)[:, None])).sum(0)[orders]
    shapley = np.zeros(count, np.int64)
    np.add.at(shapley, orders, removed)
    # a failing document is removed here, or was removed earlier
    values = (n.sum() - removed.cumsum(1), removed, failing - removed, alone, lost(n * kinds["good"].to_numpy(bool)),
              lost(n * kinds["toxic"].to_numpy(bool)), shapley[orders])
    return pd.DataFrame({
        "part": kinds["part"].iloc[0], "filter_order": np.repeat(["".join(names[f] for f in o) for o in orders], count),
        "step": np.tile(np.arange(1, count + 1, dtype=np.int32), len(orders)),
        **{name: v.ravel() for name, v in zip(_COUNTS, values, strict=True)}})


def audit_filters(failed: DataFrame, names: Sequence[str] = FILTERS) -> DataFrame:
    """How filters interact, from documents with columns part, good, toxic and failed
    (bit i set if filter i of ``names`` rejects the document).

    One row per part, order of the filters (their names joined) and step from 1, with
    counts of documents: kept after the step, removed by it, redundant (its filter
    rejects them, but they are gone already), unique_fails (no other filter rejects
    them), good_lost and toxic_lost (good and toxic ones it removes) and shapley (what
    its filter removes, summed over all orders). An empty table has no parts.
    """
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"between 1 and {MOST_FILTERS} filters can be audited, not {len(names)}")
    names = list(names)
    kinds = failed.groupBy("part", "good", "toxic", "failed").agg(F.count(F.lit(1)).alias("n"))
    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return kinds.groupBy("part").applyInPandas(lambda part: audit_part(part, names),
                                               f"part string, filter_order string, step int, {counts}")
