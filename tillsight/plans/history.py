"""Jobs over what earlier runs stored: segment names run by run, and the RFM rows
that the streaming job wrote batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import scratch_path
from tillsight.sources.tables import table_path

_UPDATE_COLUMNS = ("customer_id", "batch_id", "recency_days", "frequency", "monetary_value")


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per pair of names in each two runs that follow each other."""
    runs = spark.read.parquet(table_path(folder, "segment_runs"))
    named = runs.select("run_at", "customer_id", "description").distinct()
    # one row for each run ever made
    times = [r["run_at"] for r in runs.select("run_at").distinct().orderBy("run_at").collect()]
    steps = spark.createDataFrame(list(zip(times, times[1:], strict=False)),
                                  "from_run timestamp_ntz, to_run timestamp_ntz")
    before = named.join(steps, named["run_at"] == steps["from_run"]).select(
        "from_run", "to_run", "customer_id", F.col("description").alias("from_description"))
    after = named.select(F.col("run_at").alias("to_run"), "customer_id", F.col("description").alias("to_description"))
    return (before.join(after, ["to_run", "customer_id"])
            .groupBy("from_run", "to_run", "from_description", "to_description")
            .agg(F.count(F.lit(1)).alias("customers")))


SEGMENT_MIGRATION_SQL = """
WITH n AS (SELECT DISTINCT run_at, customer_id, description FROM segment_runs),
     s AS (SELECT run_at, lead(run_at) OVER (ORDER BY run_at) AS next_run FROM (SELECT DISTINCT run_at FROM n))
SELECT a.run_at, b.run_at, a.description, b.description, count(DISTINCT a.customer_id)
FROM n a JOIN s USING (run_at) JOIN n b ON b.run_at = s.next_run AND b.customer_id = a.customer_id
GROUP BY ALL
"""


def current_rfm_rows(updates: DataFrame) -> DataFrame:
    """The latest row of each customer. Rows of one batch that differ are ranked by
    higher frequency, fewer recency days and more money, unknown values last."""
    best = F.max_by(F.struct(*_UPDATE_COLUMNS), F.struct(
        "batch_id", "frequency", -F.col("recency_days"), "monetary_value"))
    return updates.groupBy(F.col("customer_id").alias("_customer")).agg(best.alias("r")).select("r.*")


CURRENT_RFM_ROWS_SQL = """
SELECT customer_id, batch_id, recency_days, frequency, monetary_value FROM rfm_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_id DESC, frequency DESC NULLS LAST,
  recency_days ASC NULLS LAST, monetary_value DESC NULLS LAST) = 1
"""


class UpdateStore:
    """RFM updates in folders of one store, of which the markers in ``folds`` say
    which are replaced.

    A fold first writes its rows to a folder of their own and then a marker that
    names the folders it stands for. Until the marker is there readers see the
    old folders, so a fold that fails halfway changes nothing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _markers(self) -> list:
        try:
            return self.spark.read.schema("written string, replaced array<string>").parquet(
                f"{self.root}/folds").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return []
            raise

    def _log(self, written: str, replaced: list[str]) -> None:
        self.spark.createDataFrame([(written, replaced)], "written string, replaced array<string>").coalesce(
            1).write.mode("append").parquet(f"{self.root}/folds")

    def folders(self) -> list[str]:
        markers = self._markers()
        gone = {f for m in markers for f in m["replaced"]}
        return sorted({m["written"] for m in markers} - gone)

    def append(self, updates: DataFrame) -> None:
        path = scratch_path(self.spark, "updates").rsplit("/", 1)[1]
        updates.select(*_UPDATE_COLUMNS).write.parquet(f"{self.root}/{path}")
        self._log(path, [])

    def read(self) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.root}/{f}" for f in self.folders()])

    def fold(self) -> bool:
        """Fold all stored updates into one row per customer; False if the store
        holds nothing but the last fold."""
        old = self.folders()
        if not old or len(old) == 1 and old[0].startswith("folded"):
            return False
        path = scratch_path(self.spark, "folded").rsplit("/", 1)[1]
        current_rfm_rows(self.read()).write.parquet(f"{self.root}/{path}")
        self._log(path, old)
        return True


def rfm_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Load the streaming updates into a store, fold them, and return the store."""
    store = UpdateStore(spark, scratch_path(spark, "update-store"))
    store.append(spark.read.parquet(table_path(folder, "rfm_updates")))
    store.fold()
    return store.read()
