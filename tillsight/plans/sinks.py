"""Export and storage jobs: CSV round trips and the warehouse tables' columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.plans import jobs
from tillsight.plans.sales import rfm_dataset
from tillsight.session import scratch_path
from tillsight.sinks.files import export_csv, read_csv
from tillsight.sinks.warehouse import Warehouse, describe_columns
from tillsight.sources.tables import RFM_FEED_SCHEMA, rfm_feed_table

RFM_CSV_SCHEMA = ("customer_id bigint, recency_days bigint, frequency bigint, "
                  "monetary_value decimal(35,4)")


def feed_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The stored RFM rows written to a new CSV folder, text untouched, and
    read back by header."""
    out = scratch_path(spark, "rfm-feed-csv")
    export_csv(rfm_feed_table(spark, folder), out)
    return read_csv(spark, out, RFM_FEED_SCHEMA)


def rfm_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The RFM table written to a new CSV folder and read back typed."""
    out = scratch_path(spark, "rfm-csv")
    export_csv(rfm_dataset(spark, folder), out)
    return read_csv(spark, out, RFM_CSV_SCHEMA)


def warehouse_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Columns and kinds of the two warehouse tables as the RFM and the
    segmentation jobs create them in a new warehouse."""
    warehouse = Warehouse(spark, scratch_path(spark, "warehouse"))
    jobs.run_rfm_job(spark, folder, warehouse)
    jobs.run_segmentation_job(spark, folder, warehouse, with_side_outputs=False)
    tables = {name.rsplit(".", 1)[-1]: warehouse.read(name).schema
              for name in (jobs.RFM_TABLE, jobs.SEGMENTS_TABLE)}
    return describe_columns(spark, tables)
