"""Run the orders sync and the catalogue refresh against a warehouse folder or database.

    python -m retailflow.sync --source /data/shop --warehouse /data/warehouse [--set-aside]
    python -m retailflow.sync --source jdbc:postgresql://shop/db --warehouse jdbc:postgresql://reports/db

Each run resumes from the warehouse's sync log; a failure in one load is
recorded and the other still runs.  Prints each table's latest status.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from retailflow.sources import DatabaseTables, SourceTables
from retailflow.sync.database import DatabaseWarehouse
from retailflow.sync.jobs import Warehouse, backfill_orders, refresh_products, sync_orders


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Sync the orders and products targets from the shop's tables.")
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet source tables, or a JDBC URL")
    parser.add_argument("--warehouse", required=True, help="folder of the targets and the sync log, or a JDBC URL")
    parser.add_argument("--jdbc-driver", help="class of the JDBC driver, if its URL doesn't imply it")
    parser.add_argument("--set-aside", action="store_true", help="quarantine rows without a full key")
    parser.add_argument("--lookback-days", type=float, default=0, help="re-read orders changed this long before the last run's newest")
    parser.add_argument("--backfill-from", help="reload orders changed after this UTC time, e.g. 2024-01-01")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("retailflow-sync").getOrCreate()
    properties = {"driver": args.jdbc_driver} if args.jdbc_driver else {}
    if args.source.startswith("jdbc:"):
        src = DatabaseTables(spark, args.source, properties)
    else:
        src = SourceTables.parquet(spark, args.source)
    if args.warehouse.startswith("jdbc:"):
        warehouse = DatabaseWarehouse(spark, args.warehouse, properties)
    else:
        warehouse = Warehouse(spark, args.warehouse)
    warehouse.log.ensure()
    if args.backfill_from:
        backfill_orders(src, warehouse, datetime.fromisoformat(args.backfill_from))
    else:
        sync_orders(src, warehouse, set_aside=args.set_aside, lookback=timedelta(days=args.lookback_days))
    refresh_products(src, warehouse)
    for row in warehouse.log.status().orderBy("table_name").collect():
        print(f"{row['table_name']}: {row['status']} rows={row['rows_synced']} "
              f"last_sync_at={row['last_sync_at']} error={row['error']}")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
