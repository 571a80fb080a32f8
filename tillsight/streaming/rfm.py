"""Keeping the per-customer RFM table current from a stream of sales lines.

The stream is priced by a stream-static join with the catalogue and reduced
by one update-mode aggregation per customer. A distinct purchase count is
not a streaming aggregate, so the plan unions two branches of priced lines:
every line (carrying its value), and the first line of each (customer,
purchase time) key (kept by ``dropDuplicates``, whose state remembers keys
already seen). The aggregate takes money from the first branch and counts
purchases from the second. No watermark is set: a line counts however late
it arrives, and the state keeps one entry per customer and per purchase key.
The variant that ignores resent copies puts ``dropDuplicates("line_id")``
first in the branch that carries money, again without a watermark, so a copy
arriving days later is still recognised. A copy repeats the purchase of its
line, so the other branch needs no line ids. State that keeps an entry for
every line outgrows the memory of the executors; such a stream keeps it in
RocksDB on their disks.

Each micro-batch writes the rows of the customers it changed to
``<table>/batch=<id>``, overwriting that folder if the batch is replayed, so
a restart from the checkpoint neither loses nor double-counts lines. The
current table is the latest row of each customer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tillsight.functions.scalars import analysis_timestamp, whole_days_between
from tillsight.operators.pricing import MAX_BROADCAST_ROWS, bounded_broadcast, catalogue_prices
from tillsight.operators.rfm import ANALYSIS_DATE, RFM_COLUMNS
from tillsight.sources.tables import POS_SCHEMA


# State in RocksDB, with one bound on its memory for all tasks of an executor.
_STATE_STORE = "spark.sql.streaming.stateStore"
DISK_STATE = {
    f"{_STATE_STORE}.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "500",
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold inside the block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_sales_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines as a stream of Parquet files with the declared schema.

    ``path`` is a folder of files (or a glob); new files are picked up in
    arrival order, ``max_files_per_trigger`` at a time.
    """
    reader = spark.readStream.schema(POS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def customer_state(lines: DataFrame, product: DataFrame, deduplicate_lines: bool = False,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Streaming aggregate per customer: last purchase, distinct purchase
    count and money total of the lines read so far."""
    prices = bounded_broadcast(catalogue_prices(product), max_broadcast_rows)

    def priced(lines: DataFrame) -> DataFrame:
        return (lines.join(prices, "product_code", "inner")
                .select("customer_id", "purchase_time",
                        (F.col("quantity") * F.col("price")).alias("value")))

    known = (lines.filter(F.col("customer_id").isNotNull())
             .select("line_id", "customer_id", "product_code", "quantity", "purchase_time"))
    counted = known.dropDuplicates(["line_id"]) if deduplicate_lines else known
    every_line = priced(counted).withColumn("first_of_purchase", F.lit(False))
    first_lines = (priced(known).dropDuplicates(["customer_id", "purchase_time"])
                   .withColumn("value", F.lit(None).cast(every_line.schema["value"].dataType))
                   .withColumn("first_of_purchase", F.lit(True)))
    both = every_line.unionByName(first_lines)
    return both.groupBy("customer_id").agg(
        F.max("purchase_time").alias("last_purchase"),
        F.count(F.when(F.col("first_of_purchase"), F.col("purchase_time"))).alias("frequency"),
        F.sum("value").alias("monetary_value"))


def rfm_rows(state: DataFrame, analysis_date: str = ANALYSIS_DATE) -> DataFrame:
    """RFM columns from the per-customer aggregate."""
    return state.select(
        "customer_id",
        whole_days_between(F.col("last_purchase"), analysis_timestamp(analysis_date))
        .alias("recency_days"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("monetary_value").cast("decimal(35,4)").alias("monetary_value"))


def start_table_stream(state: DataFrame, table_path: str, checkpoint: str,
                       transform: Callable[[DataFrame], DataFrame],
                       available_now: bool = True, state_on_disk: bool = False) -> StreamingQuery:
    """Run the aggregate into a folder of per-batch updates.

    ``transform`` turns each batch's changed aggregate rows into the stored
    rows. With ``available_now`` the query processes what is there and stops.
    ``state_on_disk`` keeps the state in RocksDB, for state larger than memory.
    """
    def write_batch(changed: DataFrame, batch_id: int) -> None:
        transform(changed).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    with _settings(state.sparkSession, DISK_STATE if state_on_disk else {}):
        return writer.start()  # the query keeps the settings it starts with


def current_table(spark: SparkSession, table_path: str, schema: str,
                  key: str = "customer_id", columns: Sequence[str] = RFM_COLUMNS) -> DataFrame:
    """Latest stored row of every key across the per-batch folders."""
    try:
        updates = spark.read.schema(schema + ", batch bigint").parquet(table_path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    latest = Window.partitionBy(key).orderBy(F.col("batch").desc())
    return (updates.withColumn("_rank", F.row_number().over(latest))
            .filter(F.col("_rank") == 1).select(*columns))


RFM_TABLE_SCHEMA = ("customer_id bigint, recency_days bigint, frequency bigint, "
                    "monetary_value decimal(35,4)")
