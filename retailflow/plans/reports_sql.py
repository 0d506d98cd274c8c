"""Reference SQL for the reports and data-quality checks, in DuckDB's dialect.

``F`` below is the order-line fact with the default watermark and ``C`` the
cleaned catalogue, both stated in SQL too, so each constant reads only the
source tables registered as views under their names.
"""

from __future__ import annotations

from retailflow.plans.catalog_sql import PRICE_CHANGE_HISTORY_SQL, PRODUCT_CATALOG_SQL
from retailflow.plans.orders_sql import EXTRACT_ORDERS_SINCE_SQL, ORDER_LINES_SQL, WS_SQL, clean_sql

_F = f"WITH f AS ({ORDER_LINES_SQL})"
_FC = f"WITH f AS ({ORDER_LINES_SQL}), c AS ({PRODUCT_CATALOG_SQL})"
_REV = "CAST(sum(line_item_amount) AS DECIMAL(21,2))"
_QTY = "CAST(sum(quantity) AS BIGINT)"

DAILY_SALES_SQL = f"""{_F}
SELECT CAST(order_date AS DATE) AS day, count(DISTINCT order_id) AS orders, count(*) AS lines,
       {_QTY} AS quantity, {_REV} AS revenue
FROM f GROUP BY 1
"""

MONTHLY_PLATFORM_SALES_SQL = f"""{_F}
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, platform, count(DISTINCT order_id) AS orders,
       count(*) AS lines, {_REV} AS revenue
FROM f GROUP BY 1, 2
"""

DISTRIBUTOR_REVENUE_SQL = f"""{_F}
SELECT distributor, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS retailers,
       {_QTY} AS quantity, {_REV} AS revenue
FROM f GROUP BY 1
"""

PROVINCE_CITY_SALES_SQL = f"""{_F}
SELECT province, city, count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS retailers,
       {_REV} AS revenue
FROM f GROUP BY 1, 2
"""

TOP_VARIANTS_BY_QUANTITY_SQL = f"""{_F}
SELECT CAST(row_number() OVER (ORDER BY quantity DESC, variant_id) AS INTEGER) AS rank,
       variant_id, product_id, quantity, orders
FROM (SELECT variant_id, max(product_id) AS product_id, COALESCE({_QTY}, 0) AS quantity,
             count(DISTINCT order_id) AS orders
      FROM f WHERE variant_id IS NOT NULL GROUP BY variant_id) v
ORDER BY quantity DESC, variant_id LIMIT 20
"""

RETAILER_SUMMARY_SQL = f"""{_F}
SELECT customer_id, max(retailer_name) AS retailer_name, count(DISTINCT order_id) AS orders,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at, {_QTY} AS quantity, {_REV} AS revenue
FROM f GROUP BY 1
"""

CATEGORY_SALES_SQL = f"""{_FC}
SELECT c.category_level_1, c.category_level_2, count(DISTINCT f.variant_id) AS variants,
       count(DISTINCT f.order_id) AS orders, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.line_item_amount) AS DECIMAL(21,2)) AS revenue
FROM f JOIN c ON c.variant_id = f.variant_id GROUP BY 1, 2
"""

STYLE_SALES_SQL = f"""{_F}
SELECT style, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
       {_QTY} AS quantity, {_REV} AS revenue
FROM f GROUP BY 1
"""

PAYMENT_MODE_MIX_SQL = f"""{_F}
SELECT mode, count(DISTINCT order_id) AS orders, count(*) AS lines FROM f GROUP BY 1
"""

DELIVERY_LEAD_TIMES_SQL = f"""{_F},
o AS (SELECT order_id, max(order_date) AS od, max(delivered_date) AS dd, max(province) AS province
      FROM f WHERE delivered_date IS NOT NULL GROUP BY order_id)
SELECT province, count(*) AS orders, avg(CAST(dd AS DATE) - CAST(od AS DATE)) AS avg_days,
       CAST(min(CAST(dd AS DATE) - CAST(od AS DATE)) AS INTEGER) AS min_days,
       CAST(max(CAST(dd AS DATE) - CAST(od AS DATE)) AS INTEGER) AS max_days
FROM o GROUP BY 1
"""

RETAILER_COHORT_RETENTION_SQL = f"""{_F},
a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month FROM f),
co AS (SELECT customer_id, min(month) AS cohort_month FROM a GROUP BY 1),
g AS (SELECT co.cohort_month,
             CAST((year(a.month) - year(co.cohort_month)) * 12 + month(a.month) - month(co.cohort_month) AS INTEGER)
               AS months_since,
             count(*) AS retailers
      FROM a JOIN co USING (customer_id) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, g.retailers, s.retailers AS cohort_size
FROM g LEFT JOIN g s ON s.cohort_month = g.cohort_month AND s.months_since = 0
"""

RETAILER_REORDER_INTERVALS_SQL = f"""{_F},
o AS (SELECT DISTINCT customer_id, order_id, order_date FROM f),
w AS (SELECT *, lag(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_id,
             lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS previous_order_date
      FROM o)
SELECT customer_id, order_id, previous_order_id,
       (epoch_us(order_date) - epoch_us(previous_order_date)) / 86400000000.0 AS days_since_previous
FROM w WHERE previous_order_id IS NOT NULL
"""

VARIANT_DAILY_DEMAND_SQL = f"""{_F}
SELECT variant_id, CAST(order_date AS DATE) AS day, {_QTY} AS quantity, count(*) AS lines,
       count(DISTINCT order_id) AS orders
FROM f WHERE variant_id IS NOT NULL GROUP BY 1, 2
"""

PRICE_REALIZATION_SQL = f"""{_FC},
p AS (SELECT f.variant_id, f.quantity, f.line_item_amount, c.price FROM f JOIN c ON c.variant_id = f.variant_id
      WHERE c.price IS NOT NULL AND f.quantity IS NOT NULL AND f.line_item_amount IS NOT NULL),
g AS (SELECT variant_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
             CAST(sum(line_item_amount) AS DECIMAL(21,2)) AS charged,
             CAST(sum(CAST(quantity AS DECIMAL(20,0)) * price) AS DECIMAL(38,2)) AS list_value
      FROM p GROUP BY 1)
SELECT *, CASE WHEN list_value <> 0 THEN CAST(charged AS DOUBLE) / CAST(list_value AS DOUBLE) END AS realization
FROM g
"""

DISTRIBUTOR_MONTHLY_GROWTH_SQL = f"""{_F},
m AS (SELECT distributor, CAST(date_trunc('month', order_date) AS DATE) AS month,
             COALESCE(CAST(sum(line_item_amount) AS DECIMAL(21,2)), 0) AS revenue
      FROM f GROUP BY 1, 2)
SELECT m.distributor, m.month, m.revenue, p.revenue AS previous_revenue,
       CAST(m.revenue - p.revenue AS DECIMAL(22,2)) AS change
FROM m LEFT JOIN m p ON p.distributor IS NOT DISTINCT FROM m.distributor
                    AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = m.month
"""

PRODUCT_LAUNCH_PERFORMANCE_SQL = f"""{_FC},
pr AS (SELECT DISTINCT product_id, launch_date FROM c WHERE launch_date IS NOT NULL),
s AS (SELECT c.product_id, c.launch_date, count(DISTINCT f.order_id) AS orders,
             CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.line_item_amount) AS DECIMAL(21,2)) AS revenue
      FROM f JOIN c ON c.variant_id = f.variant_id
      WHERE c.launch_date IS NOT NULL AND f.order_date >= c.launch_date
        AND f.order_date < c.launch_date + INTERVAL 90 DAY
      GROUP BY 1, 2)
SELECT pr.product_id, pr.launch_date, COALESCE(s.orders, 0) AS orders, COALESCE(s.quantity, 0) AS quantity,
       COALESCE(s.revenue, CAST(0 AS DECIMAL(21,2))) AS revenue
FROM pr LEFT JOIN s ON s.product_id = pr.product_id AND s.launch_date = pr.launch_date
"""

ORDER_TOTAL_RECONCILIATION_SQL = f"""{_F}
SELECT order_id, max(total_amount) AS total_amount, {_REV} AS lines_amount,
       CAST(max(total_amount) - CAST(sum(line_item_amount) AS DECIMAL(21,2)) AS DECIMAL(22,2)) AS difference,
       count(*) AS lines
FROM f GROUP BY 1
"""

DANGLING_LINE_VARIANTS_SQL = """
SELECT li.variant_id, count(*) AS lines, count(DISTINCT li.order_id) AS orders
FROM line_item li
WHERE li.variant_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_variant pv WHERE pv.id = li.variant_id)
GROUP BY 1
"""

DUPLICATE_PAYMENT_SESSIONS_SQL = """
SELECT cart_id, count(*) AS session_rows, count(DISTINCT id) AS distinct_sessions,
       count(*) FILTER (WHERE provider_id = 'payu') AS payu_rows,
       count(*) - count(DISTINCT (id, cart_id, provider_id, amount, data)) AS exact_repeats
FROM payment_session GROUP BY cart_id HAVING count(*) > 1
"""

REPEATED_LINE_ITEMS_SQL = """
SELECT order_id, variant_id, count(*) AS rows,
       count(DISTINCT (order_id, variant_id, description, quantity, unit_price)) AS distinct_rows,
       count(DISTINCT quantity) AS distinct_quantities, CAST(max(quantity) AS BIGINT) AS max_quantity
FROM line_item GROUP BY order_id, variant_id HAVING count(*) > 1
"""

LOYALTY_MONTHLY_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', l.created_at)) AS DATE) AS month, count(*) AS entries,
       CAST(COALESCE(sum(discount_value) FILTER (WHERE discount_value > 0), 0) AS BIGINT) AS granted,
       CAST(COALESCE(sum(discount_value) FILTER (WHERE discount_value < 0), 0) AS BIGINT) AS reversed,
       count(*) FILTER (WHERE o.id IS NULL) AS orphan_entries
FROM loyalty_ledger l LEFT JOIN shop_order o ON o.id = l.reference_id
GROUP BY 1
"""

_PROFILED = ("city", "province", "retailer_name", "distributor", "platform", "style", "size", "mode")

TEXT_CLEANING_PROFILE_SQL = f"WITH x AS ({EXTRACT_ORDERS_SINCE_SQL})\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_before, "
    f"count(*) FILTER (WHERE ({clean_sql(c)}) IS NULL) AS null_after, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND (({clean_sql(c)}) IS NULL OR ({clean_sql(c)}) <> {c})) "
    f"AS trimmed FROM x"
    for c in _PROFILED
)

APPROX_TOP_VARIANTS_SQL = """
SELECT variant_id, count(*) / (SELECT count(*) FROM line_item) AS approx_share
FROM line_item WHERE variant_id IS NOT NULL GROUP BY variant_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM line_item)
"""

PAYMENT_PROVIDER_SPELLINGS_SQL = f"""
WITH pc AS (SELECT provider_id, cart_id, count(*) AS n FROM payment_session GROUP BY provider_id, cart_id)
SELECT pc.provider_id, lower(trim(pc.provider_id, {WS_SQL})) AS normalized, pc.provider_id = 'payu' AS counted,
       CAST(sum(pc.n) AS BIGINT) AS sessions, count(DISTINCT pc.cart_id) AS carts, count(DISTINCT o.id) AS orders
FROM pc LEFT JOIN shop_order o ON o.cart_id = pc.cart_id
GROUP BY pc.provider_id
"""

PRICE_AT_ORDER_TIME_SQL = f"""{_F}, h AS ({PRICE_CHANGE_HISTORY_SQL}),
p AS (SELECT variant_id, price, CAST(created_at AS TIMESTAMP) AS since FROM h)
SELECT f.order_id, f.variant_id, f.order_date, f.line_item_amount, p.price AS list_price,
       CAST(f.line_item_amount - CAST(f.quantity AS DECIMAL(10,0)) * p.price AS DECIMAL(38,2)) AS difference
FROM (SELECT * FROM f WHERE variant_id IS NOT NULL) f
ASOF LEFT JOIN p ON p.variant_id = f.variant_id AND f.order_date >= p.since
"""

STYLES_ORDERED_TOGETHER_SQL = f"""{_F},
s AS (SELECT DISTINCT order_id, style FROM f WHERE style IS NOT NULL),
n AS (SELECT style, count(*) AS orders FROM s GROUP BY 1),
t AS (SELECT a.style, b.style AS companion, count(*) AS together
      FROM s a JOIN s b ON b.order_id = a.order_id AND b.style <> a.style GROUP BY 1, 2),
r AS (SELECT t.*, together / (x.orders + y.orders - together) AS strength
      FROM t JOIN n x ON x.style = t.style JOIN n y ON y.style = t.companion)
SELECT style, companion, row_number() OVER (PARTITION BY style ORDER BY strength DESC, companion) AS place, together, strength
FROM r QUALIFY place <= 10
"""
RETAILER_STYLE_SUGGESTIONS_SQL = f"""{_F},
own AS (SELECT DISTINCT customer_id, style FROM f WHERE style IS NOT NULL),
p AS ({STYLES_ORDERED_TOGETHER_SQL}),
c AS (SELECT own.customer_id, p.companion AS style, p.style AS because, p.strength FROM own JOIN p ON p.style = own.style
      WHERE NOT EXISTS (SELECT 1 FROM own o WHERE o.customer_id = own.customer_id AND o.style = p.companion)
      QUALIFY row_number() OVER (PARTITION BY own.customer_id, p.companion ORDER BY p.strength DESC, p.style) = 1)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY strength DESC, style) AS place, style, because, strength
FROM c QUALIFY place <= 10
"""
