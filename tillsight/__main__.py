"""Run the stored jobs from the command line (or with spark-submit).

    python -m tillsight rfm --tables DIR [--warehouse DIR]
    python -m tillsight segments [--warehouse DIR] [--feed FILE]
    python -m tillsight both --tables DIR [--warehouse DIR]

``rfm`` appends RFM rows computed from DIR/pos.parquet and DIR/product.parquet to
data_warehouse.rfm_dataset. ``segments`` clusters that table, or the RFM rows of another
warehouse with ``--feed``, and appends named segments to data_warehouse.customer_segments.
``both`` runs one after the other. Without ``--warehouse`` the session catalog is used.

With ``--database URL`` every job reads and stores in a relational database instead, where
the sales are tables "pos" and "product". The password comes from the environment variable
that ``--password-variable`` names.

The segmentation prints its scores, profiles and first assignments; ``--elbow-csv`` keeps
the elbow curve.
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import SparkSession

from tillsight.plans import database, jobs
from tillsight.session import build_session
from tillsight.sinks.files import export_csv
from tillsight.sinks.jdbc import Database
from tillsight.sinks.warehouse import Warehouse
from tillsight.sources.tables import read_rfm_feed


def _arguments(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillsight")
    parser.add_argument("job", choices=["rfm", "segments", "both"])
    parser.add_argument("--tables", help="folder of pos.parquet and product.parquet")
    parser.add_argument("--warehouse", help="folder of warehouse tables; default: catalog")
    parser.add_argument("--feed", help="Parquet table of RFM rows to segment in place of the stored ones")
    parser.add_argument("--database", metavar="URL", help="JDBC address to read from and store in")
    parser.add_argument("--user", help="database user")
    parser.add_argument("--password-variable", metavar="NAME", help="environment variable holding the password")
    parser.add_argument("--connections", type=int, default=8, help="parallel reads of a stored database table")
    parser.add_argument("--elbow-csv", help="new folder for the elbow curve as CSV")
    args = parser.parse_args(argv)
    if args.database and (args.tables or args.warehouse or args.feed):
        parser.error("--database goes with none of --tables, --warehouse and --feed")
    if not args.database and args.job != "segments" and not args.tables:
        parser.error(f"{args.job} needs --tables or --database")
    return args


def _run(spark: SparkSession, args: argparse.Namespace) -> tuple[int | None, jobs.SegmentationResult | None]:
    """RFM rows and segmentation of the chosen job; None for a stage that did not run."""
    rows = result = None
    if args.database:
        login = {"user": args.user} if args.user else {}
        if args.password_variable:
            login["password"] = os.environ[args.password_variable]
        if args.job != "segments":
            rows = database.rfm_job_over_jdbc(spark, args.database, properties=login)
        if args.job != "rfm":
            store = Database(spark, args.database, login, args.connections)
            result = jobs.segment_stored_rows(store.read(jobs.RFM_TABLE, jobs.RFM_SCHEMA), store)
        return rows, result
    warehouse = Warehouse(spark, args.warehouse)
    if args.job != "segments":
        rows = jobs.run_rfm_job(spark, args.tables, warehouse)
    if args.job != "rfm":
        stored = read_rfm_feed(spark, args.feed) if args.feed else warehouse.read(jobs.RFM_TABLE, jobs.RFM_SCHEMA)
        result = jobs.segment_stored_rows(stored, warehouse)
    return rows, result


def main(argv: list[str] | None = None) -> None:
    args = _arguments(argv)
    rows, result = _run(build_session(f"tillsight-{args.job}"), args)
    if rows is not None:
        print(f"appended {rows} rows to {jobs.RFM_TABLE}")
    if result is None:
        return
    print(f"appended {result.rows_written} rows to {jobs.SEGMENTS_TABLE}")
    if result.rows_written:
        print("silhouette {}, Calinski-Harabasz {}, Davies-Bouldin {}".format(*result.scores.first()))
        result.profiles.orderBy("cluster").show(truncate=False)
        result.preview().show()
        if args.elbow_csv:
            export_csv(result.elbow, args.elbow_csv)


if __name__ == "__main__":
    main()
