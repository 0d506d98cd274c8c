"""Reference SQL (DuckDB) for the reports on the order change feed."""

from retailflow.plans.orders_sql import ELIGIBLE_ORDERS_SQL

LATE_ORDER_CHANGES_SQL = f"""
WITH a AS (
  SELECT o.id, o.display_id, o.updated_at,
         (SELECT min(c.arrived_at) FROM order_change c WHERE c.order_id = o.id AND c.updated_at = o.updated_at
          AND c.operation = 'upsert' AND c.variant_id IS NULL) AS arrived_at
  FROM shop_order o
), w AS (
  SELECT COALESCE(max(e.updated_at), TIMESTAMPTZ '2000-01-01 00:00:00+00') AS watermark
  FROM ({ELIGIBLE_ORDERS_SQL}) e JOIN a ON a.id = e.id
  WHERE a.arrived_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
)
SELECT a.* FROM a, w WHERE a.updated_at <= w.watermark AND a.arrived_at > TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""
