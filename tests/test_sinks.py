import uuid

import pytest
from pyspark.sql import functions as F

from tillsight.plans import sales, sinks
from tillsight.sinks.files import export_csv, read_csv
from tillsight.sinks.warehouse import Warehouse, column_kind, warehouse_types


def test_warehouse_append_rules(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    empty = spark.createDataFrame([], "a bigint, `b c` string")
    assert wh.append(empty, "ns.t") == 0 and not (tmp_path / "wh").exists()
    df = spark.createDataFrame([(1, "x", True)], "a bigint, `b c` string, flag boolean")
    assert wh.append(df, "ns.t") == 1
    assert wh.append(df.select("flag", "`b c`", "a"), "ns.t") == 1
    rows = wh.read("ns.t").collect()
    assert sorted(tuple(r) for r in rows) == [(1, "x", 1), (1, "x", 1)]
    assert wh.read("ns.t").columns == ["a", "b c", "flag"]


def test_catalog_append_creates_namespace_and_doubles(spark):
    ns = f"ns_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark)
    df = spark.createDataFrame([(1, 2.5)], "customer_id bigint, v double")
    wh.append(df, f"{ns}.t")
    wh.append(df.select("v", "customer_id"), f"{ns}.t")
    assert spark.table(f"{ns}.t").count() == 2


def test_warehouse_kinds(spark):
    df = spark.createDataFrame([(1, 1.5, True, "x", [1])],
                               "i bigint, d double, b boolean, s string, arr array<int>")
    df = df.withColumns({"t": F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"),
                         "dt": F.current_date()})
    kinds = [column_kind(f.dataType) for f in warehouse_types(df).schema.fields]
    assert kinds == ["number", "number", "number", "text", "text", "timestamp", "timestamp"]


def test_column_types_of_created_tables(spark, small):
    rows = sinks.warehouse_column_types(spark, small).collect()
    got = [(r.table_name, r.column_name, r.ordinal, r.kind) for r in rows]
    rfm = ["customer_id", "recency_days", "frequency", "monetary_value"]
    assert got == ([("rfm_dataset", c, i + 1, "number") for i, c in enumerate(rfm)]
                   + [("customer_segments", c, i + 1, "number") for i, c in
                      enumerate(rfm + ["cluster"])]
                   + [("customer_segments", "description", 6, "text")])


# Text values made up for the test: separators, quotes, blanks and padding.
AWKWARD = [(1, "1,234.50", 'say "hi"', ""), (2, None, " 12\t", "x"), (2, None, " 12\t", "x")]


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    schema = "customer_id bigint, recency_days string, frequency string, monetary_value string"
    df = spark.createDataFrame(AWKWARD, schema)
    export_csv(df, str(tmp_path / "out"))
    back = read_csv(spark, str(tmp_path / "out"), schema).collect()
    assert sorted(map(tuple, back), key=str) == sorted(AWKWARD, key=str)
    first = next((tmp_path / "out").glob("part-*.csv")).read_text().splitlines()
    assert first[0] == "customer_id,recency_days,frequency,monetary_value"


def test_feed_and_rfm_csv_exports(spark, small):
    feed = sorted(map(tuple, spark.read.parquet(f"{small}/rfm_feed.parquet").collect()), key=str)
    assert sorted(map(tuple, sinks.feed_csv_export(spark, small).collect()), key=str) == feed
    rfm = sorted(map(tuple, sales.rfm_dataset(spark, small).collect()), key=str)
    assert sorted(map(tuple, sinks.rfm_csv_export(spark, small).collect()), key=str) == rfm


def _url():
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex[:10]};create=true"
