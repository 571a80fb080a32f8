"""Appending job results to warehouse tables.

A warehouse is either the session catalog (``root=None``: namespaces and
tables created with ``CREATE NAMESPACE`` and ``saveAsTable``) or a folder of
Parquet tables laid out as ``<root>/<namespace>/<table>``. Either way:

* empty input writes nothing and creates nothing;
* missing namespaces and tables are created;
* rows append, matched to existing columns by name, so a rerun adds a second
  copy of every row;
* column types are reduced to three kinds first: numbers (booleans as 0/1),
  zoneless timestamps (dates widened) and text (anything else, nested values
  as JSON).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER, TIMESTAMP, TEXT = "number", "timestamp", "text"


def column_kind(data_type: T.DataType) -> str:
    """Warehouse kind of a Spark type."""
    if isinstance(data_type, (T.NumericType, T.BooleanType)):
        return NUMBER
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return TIMESTAMP
    return TEXT


def warehouse_types(df: DataFrame) -> DataFrame:
    """One projection casting every column to its warehouse kind."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        t = field.dataType
        if isinstance(t, T.BooleanType):
            c = c.cast("int")
        elif isinstance(t, T.DateType):
            c = c.cast("timestamp_ntz")
        elif isinstance(t, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        elif column_kind(t) == TEXT and not isinstance(t, T.StringType):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """Where job results are stored; ``root=None`` means the session catalog."""

    spark: SparkSession
    root: str | None = None

    def _path(self, table: str) -> str:
        namespace, name = table.rsplit(".", 1)
        return f"{self.root.rstrip('/')}/{namespace}/{name}"

    def exists(self, table: str) -> bool:
        if self.root is None:
            return self.spark.catalog.tableExists(table)
        try:
            self.spark.read.parquet(self._path(table)).schema
            return True
        except AnalysisException:
            return False

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """A stored table. With its ``schema``, a table that was never stored, since
        empty results store nothing, reads as one without rows."""
        if schema is not None and not self.exists(table):
            return self.spark.createDataFrame([], schema)
        if self.root is None:
            return self.spark.table(table)
        return self.spark.read.parquet(self._path(table))

    def append(self, df: DataFrame, table: str) -> int:
        """Append ``df`` to ``table`` (``namespace.name``); returns the rows
        written. The input is persisted so the emptiness check and the write
        share one computation."""
        typed = warehouse_types(df).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = typed.count()
            if rows == 0:
                return 0
            if self.root is None:
                namespace, name = table.rsplit(".", 1)
                self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}")
                typed.write.mode("append").saveAsTable(f"{_quote(namespace)}.{_quote(name)}")
            else:
                if self.exists(table):
                    existing = self.read(table).columns
                    if sorted(existing) != sorted(typed.columns):
                        raise ValueError(f"columns of {table} are {existing}, "
                                         f"not {typed.columns}")
                    typed = typed.select(*[F.col(_quote(c)) for c in existing])
                typed.write.mode("append").parquet(self._path(table))
            return rows
        finally:
            typed.unpersist()


def describe_columns(spark: SparkSession, tables: dict[str, T.StructType]) -> DataFrame:
    """One row per column of each table: name as written, 1-based position
    and warehouse kind."""
    rows = [(table, field.name, i + 1, column_kind(field.dataType))
            for table, schema in tables.items() for i, field in enumerate(schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, column_name string, ordinal int, kind string")
