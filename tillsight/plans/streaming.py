"""Streaming jobs over a folder of Parquet tables.

Each job reads ``pos.parquet`` as a stream, runs until every line available
has been processed (an ``availableNow`` trigger), and returns the current
table. Checkpoints and the per-batch output live in fresh folders under the
shared scratch root; a long-running deployment passes its own folders to the
functions of ``tillsight.streaming.rfm`` and keeps the query running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight import FEATURES
from tillsight.functions.scalars import nearest_centre
from tillsight.plans.segments import clean_points, fixed_start_clustering
from tillsight.session import scratch_path
from tillsight.sources.tables import read_product, table_path
from tillsight.streaming import rfm as stream

ASSIGNMENT_SCHEMA = ("customer_id bigint, recency_days double, frequency double, "
                     "monetary_value double, cluster int")


def exact_path_glob(path: str) -> str:
    """A glob matching exactly ``path``, so the streaming file source accepts
    a single Parquet file as well as a folder of them."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _run(spark: SparkSession, folder: str, deduplicate: bool, transform, name: str,
         schema: str, columns) -> DataFrame:
    product = read_product(spark, table_path(folder, "product"))
    lines = stream.read_sales_stream(spark, exact_path_glob(table_path(folder, "pos")))
    state = stream.customer_state(lines, product, deduplicate_lines=deduplicate)
    out = scratch_path(spark, name)
    query = stream.start_table_stream(state, f"{out}/table", f"{out}/checkpoint", transform,
                                      state_on_disk=deduplicate)
    query.awaitTermination()
    return stream.current_table(spark, f"{out}/table", schema, columns=columns)


def rfm_streaming(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table kept current from the stream of sales lines."""
    return _run(spark, folder, False, stream.rfm_rows, "rfm-stream",
                stream.RFM_TABLE_SCHEMA, stream.RFM_COLUMNS)


def rfm_streaming_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table kept current, each resent line id counted once."""
    return _run(spark, folder, True, stream.rfm_rows, "rfm-stream-dedup",
                stream.RFM_TABLE_SCHEMA, stream.RFM_COLUMNS)


def segment_assignment(centres: list[list[float]]):
    """Batch transform: RFM rows of changed customers with known recency and
    money, and the nearest of the fixed ``centres`` (ties to the lower
    number)."""
    def transform(changed: DataFrame) -> DataFrame:
        rows = stream.rfm_rows(changed)
        points = (rows.filter(F.col("recency_days").isNotNull()
                              & F.col("monetary_value").isNotNull())
                  .select("customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES]))
        return points.withColumn(
            "cluster", nearest_centre([F.col(c) for c in FEATURES], centres).cast("int"))
    return transform


def streaming_segment_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's segment kept current as sales lines stream in, using
    the deterministic centres learned from the stored RFM rows."""
    centres = fixed_start_clustering(clean_points(spark, folder)).fit.centres
    return _run(spark, folder, False, segment_assignment(centres), "segment-stream",
                ASSIGNMENT_SCHEMA, ("customer_id", *FEATURES, "cluster"))
