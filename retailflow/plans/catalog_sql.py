"""Reference SQL for the catalogue plans, in DuckDB's dialect.

Each constant states what the plan of the same name in ``catalog.py``
returns, over the source tables registered as views under their names.
"""

from __future__ import annotations

from retailflow.plans.orders_sql import ORDER_LINES_SQL, clean_sql

_BASE = """
SELECT * FROM money_amount
WHERE region_id IS NULL AND price_list_id IS NULL AND (min_quantity IS NULL OR min_quantity = 1)
"""

LATEST_BASE_PRICE_SQL = f"""
SELECT variant_id, CAST(CAST(amount AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) AS price, created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY variant_id ORDER BY created_at DESC NULLS FIRST,
                                                              amount DESC NULLS LAST) AS rn
  FROM ({_BASE}) b
) r WHERE rn = 1
"""

CATEGORY_PATH_SPLIT_SQL = """
SELECT id, handle, split_part(handle, '/', 1) AS level_1, split_part(handle, '/', 2) AS level_2,
       split_part(handle, '/', 3) AS level_3
FROM product_category
"""

PRODUCT_CATEGORY_LEVELS_SQL = f"""
SELECT pcp.product_id, max(s.level_1) AS category_level_1, max(s.level_2) AS category_level_2,
       max(s.level_3) AS category_level_3
FROM product_category_product pcp JOIN ({CATEGORY_PATH_SPLIT_SQL}) s ON s.id = pcp.product_category_id
GROUP BY pcp.product_id
"""

EXTRACT_PRODUCTS_SNAPSHOT_SQL = f"""
SELECT p.id AS product_id, p.ts_style AS style, p.title AS product_title,
       timezone('UTC', p.created_at) AS launch_date, pv.id AS variant_id, pv.title AS size, pb.price,
       cl.category_level_1, cl.category_level_2, cl.category_level_3
FROM product p
JOIN product_variant pv ON pv.product_id = p.id
LEFT JOIN ({LATEST_BASE_PRICE_SQL}) pb ON pb.variant_id = pv.id
LEFT JOIN ({PRODUCT_CATEGORY_LEVELS_SQL}) cl ON cl.product_id = p.id
WHERE p.deleted_at IS NULL AND pv.deleted_at IS NULL
"""

PRODUCT_CATALOG_SQL = f"""
SELECT product_id, {clean_sql("style")} AS style, {clean_sql("product_title")} AS product_title, launch_date,
       variant_id, {clean_sql("size")} AS size, price,
       {clean_sql("category_level_1")} AS category_level_1, {clean_sql("category_level_2")} AS category_level_2,
       {clean_sql("category_level_3")} AS category_level_3
FROM ({EXTRACT_PRODUCTS_SNAPSHOT_SQL}) x
"""

PRICE_TIE_GROUPS_SQL = f"""
WITH b AS ({_BASE}),
g AS (SELECT variant_id, created_at, count(*) AS rows, count(DISTINCT amount) AS distinct_amounts
      FROM b GROUP BY variant_id, created_at),
w AS (SELECT variant_id, bool_or(created_at IS NULL) AS has_null, max(created_at) AS latest
      FROM b GROUP BY variant_id)
SELECT g.variant_id, g.created_at, g.rows, g.distinct_amounts,
       CASE WHEN w.has_null THEN g.created_at IS NULL ELSE g.created_at = w.latest END AS is_winning
FROM g JOIN w USING (variant_id) WHERE g.rows > 1
"""

PRICE_CHANGE_HISTORY_SQL = f"""
WITH g AS (
  SELECT variant_id, created_at, CAST(CAST(max(amount) AS DECIMAL(20,0)) * 0.01 AS DECIMAL(19,2)) AS price
  FROM ({_BASE}) b WHERE created_at IS NOT NULL AND amount IS NOT NULL GROUP BY variant_id, created_at
)
SELECT variant_id, created_at, price, previous_price, CAST(price - previous_price AS DECIMAL(20,2)) AS change
FROM (SELECT *, lag(price) OVER (PARTITION BY variant_id ORDER BY created_at) AS previous_price FROM g) t
"""

CATALOG_PRICE_COVERAGE_SQL = f"""
SELECT category_level_1, count(*) AS variants, count(price) AS priced_variants,
       count(*) - count(price) AS unpriced_variants, min(price) AS min_price, max(price) AS max_price
FROM ({PRODUCT_CATALOG_SQL}) c GROUP BY category_level_1
"""

ORDERS_MISSING_FROM_CATALOG_SQL = f"""
WITH f AS ({ORDER_LINES_SQL}),
o AS (SELECT variant_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity
      FROM f WHERE variant_id IS NOT NULL GROUP BY variant_id)
SELECT o.variant_id,
       CASE WHEN pv.deleted_at IS NOT NULL THEN 'variant_deleted'
            WHEN p.id IS NOT NULL AND p.deleted_at IS NOT NULL THEN 'product_deleted'
            ELSE 'product_missing' END AS reason,
       o.lines, o.quantity
FROM o
LEFT JOIN product_variant pv ON pv.id = o.variant_id
LEFT JOIN product p ON p.id = pv.product_id
WHERE o.variant_id NOT IN (SELECT variant_id FROM ({PRODUCT_CATALOG_SQL}) c)
"""

# Every pair of variants of a product is compared; prices are far apart from a ratio of 20 on.
CATALOG_PRICE_OUTLIERS_SQL = f"""
WITH c AS (SELECT product_id, variant_id, price FROM ({PRODUCT_CATALOG_SQL}) WHERE price IS NOT NULL)
SELECT a.product_id, a.variant_id, a.price, count(*) AS others,
       count(*) FILTER (WHERE a.price <> b.price AND greatest(a.price, b.price) >= 20 * least(a.price, b.price)) AS far_others
FROM c a JOIN c b ON b.product_id = a.product_id AND b.variant_id <> a.variant_id
GROUP BY 1, 2, 3 HAVING 2 * far_others > others
"""
