"""A stored per-customer RFM table refreshed by merging batches of sales.

Recomputing RFM over all history for every new batch reads the whole sales
table again; merging reads only the batch. Money adds up and the last
purchase is the later of the two, but a distinct purchase count cannot be
added: a timestamp may occur in both the stored history and the batch. The
store therefore keeps, beside the RFM rows, the set of (customer, purchase
time) keys already counted, and a batch adds only keys it anti-joins away.

Layout under the store folder (all Parquet, written by Spark):

* ``rfm/version=<n>``: customer_id, last_purchase, frequency, monetary_value;
* ``purchases/batch=<id>``: purchase keys first seen in that batch;
* ``batches/batch=<id>``: one marker row per merged batch, written last, so
  a merge counts only once its marker exists. Merging a batch id that has a
  marker does nothing, which makes a repeated merge harmless.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.pricing import MAX_BROADCAST_ROWS, valued_lines
from tillsight.operators.rfm import ANALYSIS_DATE, RFM_COLUMNS, with_recency

_STATE_SCHEMA = ("customer_id bigint, last_purchase timestamp_ntz, frequency bigint, "
                 "monetary_value decimal(35,4)")


@dataclass(frozen=True)
class RfmStore:
    spark: SparkSession
    root: str

    def _read(self, name: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def merged_batches(self) -> list[tuple[str, int]]:
        """(batch id, state version) of every committed merge; a handful of
        rows per merge, read on the Spark driver."""
        # declared, or an id like 007 or 2024-07-01 would come back as another type
        markers = self._read("batches", "version int, batch string")
        if markers is None:
            return []
        return [(r["batch"], r["version"]) for r in markers.select("batch", "version").collect()]

    def state(self) -> DataFrame:
        """The current RFM state: customer, last purchase, frequency, money."""
        merged = self.merged_batches()
        if not merged:
            return self.spark.createDataFrame([], _STATE_SCHEMA)
        version = max(v for _, v in merged)
        return (self.spark.read.parquet(f"{self.root}/rfm/version={version}")
                .select(*[F.col(c) for c in ("customer_id", "last_purchase", "frequency",
                                             "monetary_value")]))

    def table(self, analysis_date: str = ANALYSIS_DATE) -> DataFrame:
        """The stored RFM table with recency against ``analysis_date``."""
        return with_recency(self.state(), analysis_date).select(*RFM_COLUMNS)

    def merge(self, batch_id: str, pos: DataFrame, product: DataFrame,
              max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> bool:
        """Merge the sales lines ``pos`` as batch ``batch_id``; returns False
        when that batch was merged before and nothing changed."""
        merged = self.merged_batches()
        if any(b == batch_id for b, _ in merged):
            return False
        version = max((v for _, v in merged), default=0) + 1
        valued = valued_lines(pos, product,
                              columns=("customer_id", "product_code", "quantity", "purchase_time"),
                              max_broadcast_rows=max_broadcast_rows)
        keys = (valued.filter(F.col("purchase_time").isNotNull())
                .select("customer_id", "purchase_time").distinct())
        committed = [f"{self.root}/purchases/batch={b}" for b, _ in merged]
        if committed:
            # Only keys of committed merges count; a merge that stopped before
            # its marker left keys that its rerun overwrites.
            known = self.spark.read.parquet(*committed)
            keys = keys.join(known.select("customer_id", "purchase_time"),
                             ["customer_id", "purchase_time"], "left_anti")
        keys.write.mode("overwrite").parquet(f"{self.root}/purchases/batch={batch_id}")
        new_keys = (self.spark.read.parquet(f"{self.root}/purchases/batch={batch_id}")
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_purchases")))
        batch = (valued.groupBy("customer_id")
                 .agg(F.max("purchase_time").alias("b_last"),
                      F.sum("transaction_value").alias("b_money"))
                 .join(new_keys, "customer_id", "left"))
        old = self.state()
        joined = old.join(batch, "customer_id", "full_outer")
        money = F.when(F.col("monetary_value").isNull() & F.col("b_money").isNull(),
                       F.lit(None)).otherwise(
            F.coalesce(F.col("monetary_value"), F.lit(0)) + F.coalesce(F.col("b_money"), F.lit(0)))
        state = joined.select(
            "customer_id",
            F.greatest("last_purchase", "b_last").alias("last_purchase"),
            (F.coalesce(F.col("frequency"), F.lit(0))
             + F.coalesce(F.col("new_purchases"), F.lit(0))).cast("bigint").alias("frequency"),
            money.cast("decimal(35,4)").alias("monetary_value"))
        state.write.mode("overwrite").parquet(f"{self.root}/rfm/version={version}")
        marker = self.spark.createDataFrame([(version,)], "version int")
        marker.write.mode("overwrite").parquet(f"{self.root}/batches/batch={batch_id}")
        return True
