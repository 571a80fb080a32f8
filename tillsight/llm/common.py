"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import scratch_path

#: Text that a worker turns into Python objects at once.
SLICE_BYTES = 4 << 20


def whole_text(column: str) -> Column:
    """The text of a row, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


class _Folders(threading.local):
    """Folders that ``stored`` wrote in this thread and nothing has removed yet."""

    def __init__(self) -> None:
        self.paths: list[str] = []


_written = _Folders()


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query that ends meanwhile."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as compressed Parquet in the shared scratch folder and read
    it back: later passes neither recompute it nor depend on any executor, so
    its shuffle files go at once."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with _shuffles_removed(spark):
        df.write.option("compression", "zstd").parquet(path)
    _written.paths.append(path)
    return spark.read.schema(df.schema).parquet(path)


def settled(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove all tables stored on the way to it."""
    first = len(_written.paths)
    result = stored(make(), name)
    spark = result.sparkSession
    for path in _written.paths[first:-1]:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
    del _written.paths[first:-1]
    return result


def slices(sizes: Sequence[int], most: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive slices of rows whose sizes add up to at most ``most``; a larger
    row is a slice of its own. Bounds a worker's memory however long texts are."""
    start = total = 0
    for i, size in enumerate(sizes):
        if total + size > most and i > start:
            yield slice(start, i)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield slice(start, len(sizes))


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of an Arrow batch in slices of at most ``most`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
    for s in slices(sizes, most):
        yield batch.slice(s.start, s.stop - s.start)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
