"""Packing token sequences into training sequences of fixed capacity.

How many pieces there are of each length is all that packing needs to know, and
that histogram has at most ``capacity`` rows however large the corpus is. On it
the configuration linear program is solved: a configuration is a set of lengths
that fit into one sequence, and every length must be covered as often as it
occurs. Multiplicative weights raise the value of lengths that are still
uncovered, and a knapsack dynamic program finds the best configurations at those
values. They are used in whole sequences, and the few pieces left over go where
they fit best. Where there are many short pieces, best fit alone may need fewer
sequences; then its plan is taken.

The pieces themselves never move for this: each knows its rank among those of
its length, and the rank says which sequence it belongs to.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tillsight.llm.bpe import plain_word_ids, split_marks
from tillsight.llm.common import stored, whole_text

CAPACITY = 2048
END_OF_DOCUMENT = b"\0\0\0\0"
_ODD_SPACES = re.compile("[\x1c-\x1f]")
_RANK_BITS = 40


class WordEncoder:
    """Ids of texts under a tokenizer that never looks across white space, as
    little-endian 32-bit numbers. Every distinct word is encoded once."""

    def __init__(self, file: str, cached_words: int = 2_000_000):
        self.file, self.cached_words = file, cached_words
        self._known: dict[str, bytes] = {}

    def __reduce__(self):
        return _shared_encoder, (self.file, self.cached_words)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        t = Tokenizer.from_file(self.file)
        t.no_truncation()
        t.no_padding()
        return t

    @cached_property
    def _model(self) -> BPE:
        return self._tokenizer.model

    def _word(self, word: str) -> bytes:
        # in lower case, a capitalised word shares the ids of the plain one
        if word.isalpha() and max(word) < "\u0100":
            low = word.lower()
            if low not in self._known:
                self._known[low] = array("I", plain_word_ids(self._model, low)).tobytes()
            return self._known[low]
        return self._encode(word)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __call__(self, text: str) -> bytes:
        if _ODD_SPACES.search(text):  # these separate words for Python but not for tokenizers
            return self._encode(text)
        known, words = self._known, text.split()
        if len(known) > self.cached_words:
            known.clear()
        for w in [w for w in words if w not in known]:
            parts = split_marks(w)
            for x in parts:
                if x not in known:
                    known[x] = self._word(x)
            known[w] = b"".join([known[x] for x in parts])
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=2)
def _shared_encoder(file: str, cached_words: int) -> WordEncoder:
    """One encoder for all tasks that a worker process runs."""
    return WordEncoder(file, cached_words)


def token_pieces(docs: DataFrame, file: str, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The tokens of each text and a closing id 0, cut into pieces of at most
    ``capacity``: doc_id, piece, start, length, ids (little-endian 32-bit
    numbers), and part and place, which number the pieces of equal length."""
    encoder = WordEncoder(file)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows: dict[str, list] = {c: [] for c in ("at", "piece", "start", "length", "ids", "place")}
            for at, text in enumerate(batch["text"].to_pylist()):
                ids = encoder(text) + END_OF_DOCUMENT
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    n = len(own) // 4
                    for c, v in zip(rows, (at, piece, start // 4, n, own, seen[n]), strict=True):
                        rows[c].append(v)
                    seen[n] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows["at"], pa.int64())), pa.array(rows["piece"], pa.int32()),
                 *(pa.array(rows[c], pa.int64()) for c in ("start", "length")),
                 pa.array(rows["ids"], pa.binary()), pa.array([part] * len(rows["at"]), pa.int32()),
                 pa.array(rows["place"], pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "part", "place"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text"))
            .mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary, "
                             "part int, place long"))


def _best_fillings(values: np.ndarray, capacity: int) -> list[int]:
    """For each room, the last length of the filling worth most (0: leave one
    place empty): an unbounded knapsack, where ``values[i]`` is the value of
    length i. Among equals the longest length wins."""
    best, last = np.zeros(capacity + 1), [0] * (capacity + 1)
    for room in range(1, capacity + 1):
        # best value with each length from room down to 1 placed last
        total = values[room:0:-1] + best[:room]
        pick = int(total.argmax())
        if total[pick] > best[room - 1]:
            best[room], last[room] = total[pick], room - pick
        else:
            best[room] = best[room - 1]
    return last


def cover(counts: np.ndarray, rounds: int, rate: float = 1.0) -> dict[tuple, int]:
    """How often to use each configuration so that the lengths are covered, close
    to the optimum of the configuration linear program.

    Each round prices the lengths anew, the higher the less of them is covered.
    Every length that is not covered yet, longest first, then gets the filling
    worth most beside it, for an eighth of the pieces that this can take; after
    ``rounds`` rounds, for all of them. It ends when no configuration can be had
    whole any more: few pieces are left then.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    left, used, done = counts.astype(np.int64), defaultdict(int), 0
    while left.any():
        share = left / np.maximum(counts, 1)
        # a piece is worth its length, more where little of it is covered; long
        # pieces are worth more than short ones together, as they are harder to place
        weight = np.where(left > 0, np.exp(rate * (share - 1)), 0)
        last = _best_fillings(weight * lengths * (1 + lengths / (2 * capacity)), capacity)
        progress = False
        for length in np.flatnonzero(left)[::-1].tolist():
            chosen, room = Counter([length]), capacity - length
            while room > 0:
                if last[room]:
                    chosen[last[room]] += 1
                room -= last[room] or 1
            times = min(int(left[n]) // k for n, k in chosen.items())
            if times:
                times = times if done >= rounds else -(-times // 8)
                for n, k in chosen.items():
                    left[n] -= k * times
                used[tuple(sorted(chosen.items(), reverse=True))] += times
                progress = True
        done += 1
        if not progress:
            break
    return used


def _best_fit(counts: np.ndarray, filled: list[tuple[tuple[int, ...], int]],
              capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Add the pieces of ``counts``, longest first, to the sequences where they
    leave the least room. Sequences are (lengths, how many of them)."""
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for lengths, n in filled:
        by_room[capacity - sum(lengths)].append((lengths, n))
    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            room = min((r for r in by_room if r >= length), default=None)
            if room is None:
                fit = min(capacity // length, left)
                by_room[capacity - fit * length].append(((length,) * fit, left // fit))
                left %= fit
                continue
            lengths, n = by_room[room].pop()
            if n > left:
                by_room[room].append((lengths, n - left))
            elif not by_room[room]:
                del by_room[room]
            by_room[room - length].append(((*lengths, length), min(n, left)))
            left -= min(n, left)
    return [x for group in by_room.values() for x in group]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY,
                   rounds: int = 200) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many of them) that hold every piece
    of a histogram of lengths exactly once."""
    counts = np.zeros(capacity + 1)
    for length, n in histogram.items():
        counts[length] = n
    left, filled = counts.copy(), []
    for chosen, n in cover(counts, rounds).items():
        filled.append((tuple(length for length, k in chosen for _ in range(k)), n))
        for length, k in chosen:
            left[length] -= k * n
    plans = _best_fit(left, filled, capacity), _best_fit(counts, [], capacity)
    return min(plans, key=lambda plan: sum(n for _, n in plan))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to stored ``token_pieces``. Offsets follow
    each other without gaps. An empty table stays empty."""
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    # one row for each length, at most ``capacity`` of them
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs, next_id, rank = [], 0, Counter()
    for lengths, n in plan_sequences(histogram, capacity):
        offset = 0
        for length in lengths:
            runs.append(((length << _RANK_BITS) + rank[length], next_id, offset))
            rank[length] += n
            offset += length
        next_id += n
    shared = spark.sparkContext.broadcast(np.array(sorted(runs), np.int64).reshape(-1, 3))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, ids, offsets = shared.value.T
        for batch in batches:
            key = ((batch["length"].to_numpy() << _RANK_BITS) + batch["place"].to_numpy()
                   + batch["first"].to_numpy())
            run = np.searchsorted(starts, key, side="right") - 1
            names = [c for c in batch.schema.names if c not in ("part", "place", "first")]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(ids[run] + key - starts[run]), pa.array(offsets[run])],
                [*names, "sequence_id", "offset"])

    numbered = pieces.join(firsts.hint("shuffle_hash"), ["length", "part"])
    fields = [f"`{c}` {t}" for c, t in numbered.dtypes if c not in ("part", "place", "first")]
    return numbered.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def pack_documents(docs: DataFrame, file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize and pack the texts of ``docs`` into as few sequences as it can.

    One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.
    A text that is null or empty is the closing id alone. Repeated rows are
    packed as often as they occur.
    """
    return pack(stored(token_pieces(docs, file, capacity), "token-pieces"), capacity)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace the ids of stored pieces by their CRC-32."""
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def unpack(packed: DataFrame) -> Iterator[tuple[int, bytes]]:
    """The sequences of a small packed table in order, for inspection."""
    rows = packed.orderBy("sequence_id", "offset").toLocalIterator()
    current, ids = None, b""
    for r in rows:
        if r["sequence_id"] != current:
            if current is not None:
                yield current, ids
            current, ids = r["sequence_id"], b""
        ids += bytes(r["ids"])
    if current is not None:
        yield current, ids

