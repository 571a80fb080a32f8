"""Recency, frequency and monetary value per customer.

One ``groupBy`` computes all three. The distinct purchase count makes Spark
aggregate first by (customer, purchase time) and then by customer, with partial
aggregation before each shuffle, so a house loyalty card holding a tenth of all
lines is split across tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.scalars import analysis_timestamp, whole_days_between
from tillsight.operators.pricing import MAX_BROADCAST_ROWS, valued_lines

# Date the recency of every customer is measured against.
ANALYSIS_DATE = "2025-01-01 00:00:00"

RFM_COLUMNS = ("customer_id", "recency_days", "frequency", "monetary_value")


def customer_aggregates(valued: DataFrame, customer_col: str = "customer_id",
                        time_col: str = "purchase_time",
                        value_col: str | None = "transaction_value",
                        approximate_frequency: bool = False,
                        sketch_size: int = 12) -> DataFrame:
    """Latest purchase, distinct purchase count and money total per customer.

    A purchase is one purchase timestamp: lines sharing a time are one
    purchase, NULL times count for nothing. The money total skips NULL values
    and is NULL when all are NULL. ``approximate_frequency`` swaps the exact
    distinct count for a HyperLogLog sketch of 2 to the ``sketch_size`` registers,
    which saves the shuffle by (customer, time) on very large tables.
    """
    time = F.col(time_col)
    moment = F.timestamp_diff("MICROSECOND", analysis_timestamp("1970-01-01"), time)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(moment, sketch_size))
    frequency = (F.coalesce(estimate, F.lit(0)) if approximate_frequency
                 else F.count_distinct(time))
    aggs = [F.max(time).alias("last_purchase"), frequency.alias("frequency")]
    if value_col is not None:
        aggs.append(F.sum(value_col).alias("monetary_value"))
    return valued.groupBy(F.col(customer_col).alias("customer_id")).agg(*aggs)


def with_recency(aggregates: DataFrame, analysis_date: str = ANALYSIS_DATE) -> DataFrame:
    """Adds whole days from the last purchase to the analysis date."""
    return aggregates.withColumn(
        "recency_days",
        whole_days_between(F.col("last_purchase"), analysis_timestamp(analysis_date)))


def rfm_from_valued(valued: DataFrame, analysis_date: str = ANALYSIS_DATE,
                    sort: bool = True, approximate_frequency: bool = False) -> DataFrame:
    """RFM rows from valued (customer_id, purchase_time, transaction_value) pairs."""
    rfm = with_recency(customer_aggregates(
        valued, approximate_frequency=approximate_frequency), analysis_date)
    rfm = rfm.select(*RFM_COLUMNS)
    return rfm.orderBy("customer_id") if sort else rfm


def rfm_dataset(pos: DataFrame, product: DataFrame, analysis_date: str = ANALYSIS_DATE,
                sort: bool = True, approximate_frequency: bool = False,
                max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """One RFM row per known customer with at least one priced line.

    Lines without a customer drop, every line pairs with each catalogue row of
    its exact code, and each pair is worth quantity times price. Recency is
    whole 24-hour days to ``analysis_date`` (later purchases give negative
    values), frequency the number of distinct purchase times and monetary value
    the exact decimal sum. ``sort`` orders the rows by customer, which costs a
    range shuffle; jobs that feed clustering leave it off.
    """
    valued = valued_lines(pos, product,
                          columns=("customer_id", "product_code", "quantity", "purchase_time"),
                          max_broadcast_rows=max_broadcast_rows)
    return rfm_from_valued(valued, analysis_date, sort, approximate_frequency)


def rfm_features(rfm: DataFrame) -> DataFrame:
    """RFM rows as clustering points: rows with unknown recency or money drop,
    the three features become doubles."""
    return (rfm.filter(F.col("recency_days").isNotNull() & F.col("monetary_value").isNotNull())
            .select("customer_id",
                    F.col("recency_days").cast("double").alias("recency_days"),
                    F.col("frequency").cast("double").alias("frequency"),
                    F.col("monetary_value").cast("double").alias("monetary_value")))
