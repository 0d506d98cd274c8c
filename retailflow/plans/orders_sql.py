"""Reference SQL for the order-side plans, in DuckDB's dialect.

Each constant states, over the source tables registered as views under
their own names, what the plan of the same name in ``orders.py`` returns.
Tests run both and compare; the SQL is an independent statement of the
semantics, not a second implementation the jobs use.
"""

from __future__ import annotations

from retailflow.functions.text import WHITESPACE

# The 29 stripped whitespace code points as a DuckDB string expression.
WS_SQL = "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"


def clean_sql(expr: str) -> str:
    """DuckDB: strip the whitespace set, then map 'nan', 'None' and '' to NULL."""
    stripped = f"trim({expr}, {WS_SQL})"
    return f"CASE WHEN {stripped} IN ('nan', 'None', '') THEN NULL ELSE {stripped} END"


def json_text_sql(expr: str, key: str) -> str:
    """DuckDB: a top-level JSON field as text, numbers exactly as written."""
    path = f"'$.\"{key}\"'"
    number = f"regexp_extract({expr}, '\"{key}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"
    return (
        f"CASE WHEN json_valid({expr}) AND json_type({expr}) = 'OBJECT' THEN "
        f"CASE WHEN json_type({expr}, {path}) IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE') "
        f"THEN {number} ELSE json_extract_string({expr}, {path}) END END"
    )


def platform_sql(user_agent: str) -> str:
    return (
        f"CASE WHEN {user_agent} ILIKE 'okhttp%' THEN 'android' "
        f"WHEN {user_agent} ILIKE 'iphone' THEN 'iphone' ELSE 'web' END"
    )


def eligible_orders_sql(watermark: str = "2000-01-01 00:00:00") -> str:
    return f"""
SELECT o.id, o.display_id, o.updated_at, count(*) AS payu_sessions
FROM shop_order o
JOIN shop_customer c ON c.id = o.customer_id
JOIN payment_session ps ON ps.cart_id = o.cart_id
WHERE o.updated_at > TIMESTAMPTZ '{watermark}+00'
  AND o.ts_order_status IS NOT NULL
  AND o.ts_order_status NOT IN ('not placed', 'payment pending')
  AND c.ts_pincode IS NOT NULL AND c.ts_pincode <> '888888'
  AND ps.provider_id = 'payu'
GROUP BY o.id, o.display_id, o.updated_at
"""


def extract_orders_since_sql(watermark: str = "2000-01-01 00:00:00") -> str:
    """Built in steps: which orders count, what was paid for each, what was sold, and then one row for each pair."""
    next_day = "CAST(CAST(timezone('UTC', {0}) AS DATE) + 1 AS TIMESTAMP)"
    agent = json_text_sql("cart.context", "user_agent")
    return f"""
WITH counted AS (
  SELECT * FROM shop_order WHERE id IN (SELECT id FROM ({eligible_orders_sql(watermark)}) e)
),
discounts AS (SELECT reference_id AS id, sum(discount_value) AS minor FROM loyalty_ledger GROUP BY ALL),
paid AS (
  SELECT counted.id, {json_text_sql("s.data", "mode")} AS mode,
    CAST(CAST(COALESCE(s.amount, 0) + COALESCE(discounts.minor, 0) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(11,2)) AS total_amount
  FROM counted
  JOIN (SELECT * FROM payment_session WHERE provider_id = 'payu') s USING (cart_id)
  LEFT JOIN discounts ON discounts.id = counted.id
),
catalogued AS (
  SELECT v.id AS variant_id, product.id AS product_id, product.ts_style AS style
  FROM product_variant v LEFT JOIN product ON product.id = v.product_id
),
sold AS (
  SELECT order_id AS id, catalogued.variant_id, product_id, style, description AS size, CAST(quantity AS BIGINT) AS quantity,
    CAST(CAST(unit_price AS DECIMAL(10,2)) * quantity * 0.01 AS DECIMAL(11,2)) AS line_item_amount
  FROM line_item LEFT JOIN catalogued USING (variant_id)
),
described AS (
  SELECT counted.*, first_name, phone, shop_customer.ts_pincode, address.city, address.province, {platform_sql(agent)} AS platform
  FROM counted
  JOIN shop_customer ON shop_customer.id = customer_id
  LEFT JOIN address ON address.id = billing_address_id
  LEFT JOIN cart ON cart.id = cart_id
)
SELECT display_id AS order_id, timezone('UTC', created_at) AS order_date, {next_day.format("shipped_at")} AS dispatch_date,
  {next_day.format("delivered_at")} AS delivered_date, customer_id, first_name AS retailer_name, phone AS contact, style,
  variant_id, product_id, size, quantity, distributor_name AS distributor, line_item_amount, total_amount, mode, city,
  province, ts_pincode, platform
FROM described JOIN paid USING (id) LEFT JOIN sold USING (id)
"""


_CLEANED = ("city", "province", "retailer_name", "distributor", "platform", "style", "size", "mode")
_ORDER_COLUMNS = (
    "order_id", "order_date", "dispatch_date", "delivered_date", "customer_id", "retailer_name",
    "contact", "style", "variant_id", "product_id", "size", "quantity", "distributor",
    "line_item_amount", "total_amount", "mode", "city", "province", "ts_pincode", "platform",
)
_RANKED = ("quantity", "line_item_amount", "total_amount", "size", "mode")


def order_lines_sql(watermark: str = "2000-01-01 00:00:00") -> str:
    select = ", ".join(clean_sql(c) + f" AS {c}" if c in _CLEANED else c for c in _ORDER_COLUMNS)
    rest = [c for c in _ORDER_COLUMNS if c not in _RANKED and c not in ("order_id", "variant_id")]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in (*_RANKED, *rest))
    cols = ", ".join(_ORDER_COLUMNS)
    return f"""
WITH cleaned AS (SELECT {select} FROM ({extract_orders_since_sql(watermark)}) x),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, variant_id ORDER BY {order}) AS rn FROM cleaned
)
SELECT {cols} FROM ranked WHERE rn = 1
"""


ORDER_LINES_SQL = order_lines_sql()
EXTRACT_ORDERS_SINCE_SQL = extract_orders_since_sql()
ELIGIBLE_ORDERS_SQL = eligible_orders_sql()

ORDER_PLATFORM_SQL = f"""
SELECT id AS cart_id, ua AS user_agent, {platform_sql("ua")} AS platform
FROM (SELECT id, {json_text_sql("context", "user_agent")} AS ua FROM cart) t
"""

ORDER_LOYALTY_DISCOUNT_SQL = """
SELECT reference_id, CAST(sum(discount_value) AS BIGINT) AS discount_value
FROM loyalty_ledger GROUP BY reference_id
"""

LINE_ITEM_AMOUNTS_SQL = """
SELECT order_id, variant_id, CAST(quantity AS BIGINT) AS quantity, unit_price,
       CAST(CAST(unit_price AS DECIMAL(10,2)) * quantity * 0.01 AS DECIMAL(11,2)) AS line_item_amount
FROM line_item
"""

ORDER_TOTALS_SQL = """
SELECT o.id AS order_id, ps.id AS session_id, ps.amount, ll.discount_value,
       CAST(CAST(COALESCE(ps.amount, 0) + COALESCE(ll.discount_value, 0) AS DECIMAL(20,0)) * 0.01
            AS DECIMAL(11,2)) AS total_amount
FROM shop_order o
JOIN payment_session ps ON ps.cart_id = o.cart_id AND ps.provider_id = 'payu'
LEFT JOIN (SELECT reference_id, CAST(sum(discount_value) AS BIGINT) AS discount_value
           FROM loyalty_ledger GROUP BY reference_id) ll ON ll.reference_id = o.id
"""

DISPATCH_DELIVERY_DATES_SQL = """
SELECT id, timezone('UTC', created_at) AS order_date,
       CAST(CAST(timezone('UTC', shipped_at) AS DATE) + 1 AS TIMESTAMP) AS dispatch_date,
       CAST(CAST(timezone('UTC', delivered_at) AS DATE) + 1 AS TIMESTAMP) AS delivered_date
FROM shop_order
"""

PAYMENT_SESSION_MODE_SQL = f"""
SELECT id, cart_id, provider_id, {json_text_sql("data", "mode")} AS mode FROM payment_session
"""

ORDER_KEY_VIOLATIONS_SQL = f"""
SELECT order_id, variant_id, count(*) AS rows,
       CASE WHEN order_id IS NULL OR variant_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS problem
FROM ({EXTRACT_ORDERS_SINCE_SQL}) x
GROUP BY order_id, variant_id
HAVING order_id IS NULL OR variant_id IS NULL OR count(*) > 1
"""

EXCLUDED_ORDERS_BY_REASON_SQL = """
SELECT id, display_id, reason FROM (
  SELECT o.id, o.display_id,
    CASE
      WHEN o.updated_at <= TIMESTAMPTZ '2000-01-01 00:00:00+00' THEN 'not_changed'
      WHEN o.ts_order_status IS NULL OR o.ts_order_status IN ('not placed', 'payment pending') THEN 'status'
      WHEN c.id IS NULL THEN 'no_customer'
      WHEN c.ts_pincode IS NULL OR c.ts_pincode = '888888' THEN 'test_or_missing_pincode'
      WHEN NOT EXISTS (SELECT 1 FROM payment_session ps WHERE ps.cart_id = o.cart_id AND ps.provider_id = 'payu')
        THEN 'no_payu_session'
    END AS reason
  FROM shop_order o LEFT JOIN shop_customer c ON c.id = o.customer_id
) t WHERE reason IS NOT NULL
"""

QUARANTINE_NULL_KEY_LINES_SQL = f"""
SELECT * FROM ({ORDER_LINES_SQL}) f WHERE order_id IS NULL OR variant_id IS NULL
"""


def keyed_order_lines_sql(watermark: str = "2000-01-01 00:00:00") -> str:
    """Order lines whose order_id and variant_id are both set: what a sync loads."""
    return f"SELECT * FROM ({order_lines_sql(watermark)}) f WHERE order_id IS NOT NULL AND variant_id IS NOT NULL"


# The orders target after a sync from empty, a stream, or a JDBC upsert.
KEYED_ORDER_LINES_SQL = keyed_order_lines_sql()
# The orders target after a backfill from 1990-01-01.
BACKFILL_ORDER_LINES_SQL = keyed_order_lines_sql("1990-01-01 00:00:00")

# The watermark after one sync from empty: the newest eligible order change.
READ_SYNC_WATERMARK_SQL = f"""
SELECT timezone('UTC', max(updated_at)) AS last_sync_at FROM ({ELIGIBLE_ORDERS_SQL}) e
"""

EMPTY_BATCH_SYNC_SQL = f"""
SELECT 'orders' AS table_name, timezone('UTC', max(updated_at)) AS last_sync_at, CAST(0 AS BIGINT) AS rows_synced,
       'success' AS status, CAST(NULL AS VARCHAR) AS error
FROM ({ELIGIBLE_ORDERS_SQL}) e
"""

SYNC_RUN_METRICS_SQL = f"""
WITH x AS (SELECT count(*) AS n FROM ({EXTRACT_ORDERS_SINCE_SQL}) e),
f AS (SELECT count(*) AS n,
             count(*) FILTER (WHERE order_id IS NULL OR variant_id IS NULL) AS unkeyed
      FROM ({ORDER_LINES_SQL}) l)
SELECT x.n AS rows_extracted, x.n - f.n AS duplicates_dropped, f.unkeyed AS rows_set_aside,
       CAST(0 AS BIGINT) AS rows_replaced, f.n - f.unkeyed AS rows_loaded
FROM x, f
"""
