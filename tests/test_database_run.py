"""Both stages inside an in-memory database, and the command line."""

import uuid

import pytest

from tillsight.__main__ import main
from tillsight.plans import jobs
from tillsight.session import scratch_path
from tillsight.sinks.warehouse import Warehouse
from tillsight.sources.tables import POS_SCHEMA, PRODUCT_SCHEMA


def _database(pos, product):
    url = f"jdbc:derby:memory:run_{uuid.uuid4().hex[:10]};create=true"
    pos.write.jdbc(url, '"pos"')
    product.write.jdbc(url, '"product"')
    return url


def test_nothing_to_store_in_a_warehouse(spark, tmp_path):
    spark.createDataFrame([], POS_SCHEMA).write.parquet(str(tmp_path / "pos.parquet"))
    spark.createDataFrame([], PRODUCT_SCHEMA).write.parquet(str(tmp_path / "product.parquet"))
    found = jobs.rfm_dataset(spark, str(tmp_path))
    assert found.columns == ["customer_id", "recency_days", "frequency", "monetary_value"] and found.count() == 0
    assert jobs.sales_to_segments(spark, str(tmp_path)).count() == 0


def test_command_line_segments_what_rfm_stored(spark, small, capsys):
    folder = scratch_path(spark, "command-line")
    main(["rfm", "--tables", small, "--warehouse", folder])
    main(["segments", "--warehouse", folder])
    warehouse = Warehouse(spark, folder)
    kept = warehouse.read(jobs.RFM_TABLE).na.drop().count()
    assert warehouse.read(jobs.SEGMENTS_TABLE).count() == kept > 0
    assert f"appended {kept} rows to {jobs.SEGMENTS_TABLE}" in capsys.readouterr().out
