"""Incremental and full sync jobs with an append-only run log."""
from retailflow.sync.history import CatalogHistory
from retailflow.sync.jobs import (
    SyncResult,
    Warehouse,
    backfill_orders,
    refresh_products,
    replace_orders,
    run_all_syncs,
    sync_orders,
    upsert_orders,
)
from retailflow.sync.log import SyncLog

__all__ = [
    "CatalogHistory",
    "SyncLog",
    "SyncResult",
    "Warehouse",
    "backfill_orders",
    "refresh_products",
    "replace_orders",
    "run_all_syncs",
    "sync_orders",
    "upsert_orders",
]
