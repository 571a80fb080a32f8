"""Repeated passages by content-defined chunking.

Every text is cut into chunks where a gear rolling hash says so, which makes
the cuts move along with inserted or deleted text. Chunks with the same digest
are copies; the first one of the corpus stays. Chunks are short, so a single
repeated one says little: text is removed only where adjacent repeated chunks
make up a passage of ``min_passage`` bytes or more.

Only digests and positions are shuffled to find the copies. The counts per
digest are summed in each task first, so a line that most documents share costs
one row per task. Two different chunks may have equal digests of 64 bits once in a very
large corpus. A single chunk is shorter than the shortest passage, so such an accident
removes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.common import settled, stored, whole_text
from tillsight.llm.gear import cut_points

CHUNK_BITS, LEAST_CHUNK, MOST_CHUNK = 5, 16, 96
MIN_PASSAGE = 100


def _digest(chunk: bytes) -> int:
    return xxhash.xxh3_64_intdigest(chunk) - 2**63


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts = batch["row_id"].to_pylist(), batch["text"].to_pylist()
        for row, text in zip(rows, texts, strict=True):
            data = text.encode()
            ends = cut_points(np.frombuffer(data, np.uint8), CHUNK_BITS, LEAST_CHUNK, MOST_CHUNK)
            starts = [0, *ends[:-1]] if ends else []
            yield pa.RecordBatch.from_pydict({
                "row_id": np.full(len(ends), row, np.int64),
                "start": np.array(starts, np.int32), "end": np.array(ends, np.int32),
                "digest": np.array([_digest(data[a:b]) for a, b in zip(starts, ends, strict=True)],
                                   np.int64)})


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the adjacent repeated chunks of each row into passages, cut those
    that are long enough and of which an earlier copy stays out of the text."""
    for batch in batches:
        out = []
        for doc_id, text, chunks in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "chunks")),
                                        strict=True):
            data = text.encode()
            runs: list[list[int]] = []
            for c in sorted(chunks or [], key=lambda c: c["start"]):
                if runs and runs[-1][1] == c["start"]:
                    runs[-1][1] = c["end"]
                    runs[-1][2].append(c)
                else:
                    runs.append([c["start"], c["end"], [c]])
            runs = [r for r in runs if r[1] - r[0] >= MIN_PASSAGE]
            cuts: list[list[int]] = []
            for c in (c for r in runs for c in r[2] if not c["first"]):
                if cuts and cuts[-1][1] == c["start"]:
                    cuts[-1][1] = c["end"]
                else:
                    cuts.append([c["start"], c["end"]])
            kept = b"".join(data[a:b] for a, b in zip([0, *(c[1] for c in cuts)],
                                                      [*(c[0] for c in cuts), len(data)], strict=True))
            out.append({"doc_id": doc_id, "n_bytes": len(data),
                        "n_repeated": sum(r[1] - r[0] for r in runs),
                        "n_removed": sum(b - a for a, b in cuts), "n_spans": len(cuts),
                        "spans": ",".join(f"{a}:{b}" for a, b in cuts),
                        "kept": kept.decode(errors="ignore"),
                        "kept_sha256": hashlib.sha256(kept).hexdigest()})
        yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
            [(f.name, batch.schema.field("doc_id").type if f.name == "doc_id" else f.type)
             for f in _RESULT]))


_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_repeated", pa.int64()),
                     ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("spans", pa.string()),
                     ("kept", pa.string()), ("kept_sha256", pa.string())])


def _repeated_chunks(rows: DataFrame) -> DataFrame:
    """The chunks of each row that occur more than once, and which are the first ones."""
    chunks = stored(rows.select("row_id", "text").mapInArrow(
        _chunks, "row_id long, start int, end int, digest long"), "chunks")
    # Most chunks occur once, so digests are counted before any positions are shuffled.
    shared = chunks.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("digest")
    copies = stored(chunks.join(shared, "digest", "left_semi"), "repeated-chunks")
    first = copies.groupBy("digest").agg(F.min(F.struct("row_id", "start")).alias("first"))
    is_first = F.struct("row_id", "start").eqNullSafe(F.col("first"))
    return (copies.join(first, "digest").select("row_id", F.struct("start", "end", is_first.alias("first")).alias("c"))
            .groupBy("row_id").agg(F.collect_list("c").alias("chunks")))


def remove_repeated_chunks(docs: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per input row with the text that is left.

    Columns: doc_id, n_bytes, n_repeated (bytes in passages that occur more than
    once), n_removed and n_spans (without the first copy), spans (start:end in
    UTF-8 bytes), kept (the text left, without characters that a cut split) and
    kept_sha256 (digest of the bytes left). Null and empty texts have nothing
    to remove. Repeated rows are copies like any others: the first one stays.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"),
                              F.col(id_col).alias("doc_id"), whole_text(text_col).alias("text")),
                  "chunk-texts")
    repeated = settled(lambda: _repeated_chunks(rows), "document-chunks")
    id_type = dict(rows.dtypes)["doc_id"]
    return (rows.join(repeated.hint("shuffle_hash"), "row_id", "left")
            .select("doc_id", "text", "chunks")
            .mapInArrow(_passages, f"doc_id {id_type}, n_bytes long, n_repeated long, n_removed long, "
                                   "n_spans long, spans string, kept string, kept_sha256 string"))
