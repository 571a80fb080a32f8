"""Readers for the three point-of-sale tables, with declared schemas.

Declaring the schema means a file with drifted column types fails at read time
instead of silently changing the arithmetic (money stays exact decimal, times
stay zoneless). Only the columns a job selects are read from Parquet; filters
on them are pushed into the scan by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Sales lines: one row per product within one purchase.
POS_SCHEMA = (
    "line_id bigint, customer_id bigint, product_code string, "
    "quantity decimal(12,2), purchase_time timestamp_ntz, recorded_at timestamp_ntz"
)

# Price catalogue; product_code is not unique.
PRODUCT_SCHEMA = (
    "product_code string, product_name string, category string, "
    "price decimal(12,2), updated_at timestamp_ntz"
)

# Stored RFM rows as text, appended by an external warehouse on every load.
RFM_FEED_SCHEMA = (
    "customer_id bigint, recency_days string, frequency string, monetary_value string"
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_pos(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(POS_SCHEMA).parquet(path)


def read_product(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCT_SCHEMA).parquet(path)


def read_rfm_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RFM_FEED_SCHEMA).parquet(path)


def sales_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The ``pos`` and ``product`` tables of a folder of Parquet tables."""
    return (read_pos(spark, table_path(folder, "pos")),
            read_product(spark, table_path(folder, "product")))


def rfm_feed_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ``rfm_feed`` table of a folder of Parquet tables."""
    return read_rfm_feed(spark, table_path(folder, "rfm_feed"))
