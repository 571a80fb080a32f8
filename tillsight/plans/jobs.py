"""The two stored jobs and the jobs built from both stages.

* RFM job: sales lines and prices to RFM rows, appended to
  ``data_warehouse.rfm_dataset``.
* Segmentation job: stored RFM rows to named k-means segments, appended to
  ``data_warehouse.customer_segments``, with the elbow curve and three
  validation scores as side outputs. A scoring failure leaves the scores NULL
  and does not stop the job.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight import FEATURES
from tillsight.functions.scalars import parse_number
from tillsight.functions.segments import DEFAULT_RULES, SegmentRules
from tillsight.operators import kmeans, rfm, segments
from tillsight.operators.merge import RfmStore
from tillsight.plans import segments as seg
from tillsight.session import scratch_path
from tillsight.sinks.warehouse import Warehouse
from tillsight.sources.tables import rfm_feed_table, sales_tables

RFM_TABLE = "data_warehouse.rfm_dataset"
SEGMENTS_TABLE = "data_warehouse.customer_segments"
RFM_SCHEMA = ("customer_id bigint, recency_days bigint, frequency bigint, "
              "monetary_value decimal(35,4)")
SEGMENTS_SCHEMA = ("customer_id bigint, recency_days double, frequency double, "
                   "monetary_value double, cluster int, description string")
SCORES_SCHEMA = "silhouette double, calinski_harabasz double, davies_bouldin double"

log = logging.getLogger(__name__)


class Store(Protocol):
    """Where jobs store and find tables: a ``Warehouse`` or a ``Database``."""

    def read(self, table: str, schema: str | None = None) -> DataFrame: ...

    def append(self, df: DataFrame, table: str) -> int: ...


def run_rfm_job(spark: SparkSession, folder: str, warehouse: Store,
                table: str = RFM_TABLE, analysis_date: str = rfm.ANALYSIS_DATE) -> int:
    """Compute RFM rows from ``pos`` and ``product`` and append them."""
    pos, product = sales_tables(spark, folder)
    return warehouse.append(rfm.rfm_dataset(pos, product, analysis_date, sort=False), table)


@dataclass
class SegmentationResult:
    """What one segmentation run stored and reports; without clean rows the segments
    are empty and the reports None. ``elbow`` stops at the number of distinct points."""
    segments: DataFrame
    rows_written: int
    elbow: DataFrame | None = None
    scores: DataFrame | None = None
    profiles: DataFrame | None = None

    def preview(self, rows: int = seg.PREVIEW_ROWS) -> DataFrame:
        """The first customer and cluster pairs in customer order."""
        return seg.first_assignments(self.segments, rows)


def numeric_features(stored: DataFrame) -> DataFrame:
    """Clean points from a stored RFM table: text features are parsed by the
    feed rules, numeric ones cast; rows with a missing feature drop."""
    def number(column: str) -> Column:
        is_text = isinstance(stored.schema[column].dataType, T.StringType)
        return (parse_number(column) if is_text else F.col(column).cast("double")).alias(column)

    points = stored.select("customer_id", *[number(c) for c in FEATURES])
    return points.na.drop(subset=list(FEATURES))


def segment_stored_rows(stored: DataFrame, warehouse: Store | None,
                        table: str = SEGMENTS_TABLE, rules: SegmentRules = DEFAULT_RULES,
                        with_side_outputs: bool = True) -> SegmentationResult:
    """Cluster stored RFM rows (k = 3, best of 10 seeded restarts), name the
    clusters and append the named rows. The elbow curve shares the fits of its sweep
    with the segments; it and the validation scores can be left out."""
    spark = stored.sparkSession
    clean = numeric_features(stored)
    if clean.isEmpty():
        return SegmentationResult(spark.createDataFrame([], SEGMENTS_SCHEMA), 0)
    points = kmeans.prepare_points(clean)
    elbow = None
    if with_side_outputs:
        try:
            elbow, fits = seg.seeded_sweep(points)
        except kmeans.TooFewPointsError as few:
            if few.distinct < seg.SEGMENT_K:
                raise
            elbow, fits = seg.seeded_sweep(points, range(1, few.distinct + 1))
        clustering = seg.clustering_of(points, fits[seg.SEGMENT_K])
    else:
        clustering = seg.seeded_clustering(points)
    named = seg.named_segments(clustering, rules)
    written = warehouse.append(named, table) if warehouse is not None else 0
    result = SegmentationResult(named, written, elbow)
    if with_side_outputs:
        result.profiles = segments.cluster_profiles(clustering.rows(), rules)
        try:
            scores = seg.validation_scores(clustering.labelled).collect()
        except Exception as exc:  # the rows are stored; a report must not undo that
            log.warning("cluster scores unavailable: %s", exc)
            scores = [(None, None, None)]
        result.scores = spark.createDataFrame(scores, SCORES_SCHEMA)
    return result


def run_segmentation_job(spark: SparkSession, folder: str, warehouse: Store,
                         table: str = SEGMENTS_TABLE, rules: SegmentRules = DEFAULT_RULES,
                         with_side_outputs: bool = True) -> SegmentationResult:
    """Segment the stored RFM rows of ``rfm_feed.parquet`` and append them."""
    return segment_stored_rows(rfm_feed_table(spark, folder), warehouse, table, rules,
                               with_side_outputs)


def run_both_jobs(spark: SparkSession, folder: str, warehouse: Store,
                  with_side_outputs: bool = True) -> tuple[int, SegmentationResult]:
    """Sales to stored RFM rows, then the stored table to stored segments. Returns the
    RFM rows written and the segmentation."""
    rows = run_rfm_job(spark, folder, warehouse)
    stored = warehouse.read(RFM_TABLE, RFM_SCHEMA)
    return rows, segment_stored_rows(stored, warehouse, with_side_outputs=with_side_outputs)


def rfm_dataset(spark: SparkSession, folder: str, warehouse: Store | None = None) -> DataFrame:
    """Run the RFM job and return the stored table in customer order, without rows if
    nothing was ever stored. Without a warehouse the job stores into a new one."""
    warehouse = warehouse or Warehouse(spark, scratch_path(spark, "warehouse"))
    run_rfm_job(spark, folder, warehouse)
    return warehouse.read(RFM_TABLE, RFM_SCHEMA).orderBy("customer_id")


def customer_segments(spark: SparkSession, folder: str, warehouse: Store | None = None) -> DataFrame:
    """Run the segmentation job with all its outputs and return the rows it
    stored. Without a warehouse the job stores into a new one."""
    if warehouse is not None:
        return run_segmentation_job(spark, folder, warehouse).segments
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    run_segmentation_job(spark, folder, warehouse)
    return warehouse.read(SEGMENTS_TABLE, SEGMENTS_SCHEMA)


def sales_to_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Both stages in order into a new warehouse: RFM rows appended, read back
    and segmented; returns the stored segments."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    run_both_jobs(spark, folder, warehouse, with_side_outputs=False)
    return warehouse.read(SEGMENTS_TABLE, SEGMENTS_SCHEMA)


def _sales_points(spark: SparkSession, folder: str) -> DataFrame:
    pos, product = sales_tables(spark, folder)
    return rfm.rfm_features(rfm.rfm_dataset(pos, product, sort=False))


def sales_segments_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Deterministic named segments of the customers found in the sales."""
    points = kmeans.prepare_points(_sales_points(spark, folder))
    return seg.named_segments(seg.fixed_start_clustering(points))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of the sales scored against the deterministic centres learned
    from the stored RFM rows; the centres are not moved."""
    centres = seg.fixed_start_clustering(seg.clean_points(spark, folder)).fit.centres
    return kmeans.assign_clusters(_sales_points(spark, folder), centres)


MERGE_SPLIT = "2024-07-01 00:00:00"


def rfm_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """A stored RFM table built from the lines recorded before the split,
    then refreshed by merging the lines recorded after it."""
    pos, product = sales_tables(spark, folder)
    split = F.lit(MERGE_SPLIT).cast("timestamp_ntz")
    store = RfmStore(spark, scratch_path(spark, "rfm-store"))
    store.merge("recorded-before-split", pos.filter(F.col("recorded_at") < split), product)
    store.merge("recorded-after-split", pos.filter(F.col("recorded_at") >= split), product)
    return store.table()
