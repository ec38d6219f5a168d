"""Plain SQL statements of what the retail jobs return.

They are written for DuckDB over the raw tables registered as views under
their own names, and serve as an independent statement of each result for
the tests.  Money averages use integer cents, so rounding matches the
jobs' exact half-up rounding.
"""

STG_CATEGORIES_SQL = """
SELECT category_id, category_name, parent_category, created_at FROM raw_categories
"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, order_date, status AS order_status, payment_method, shipping_address,
       billing_address, discount_amount, tax_amount, shipping_cost, total_amount, currency,
       created_at, updated_at, subtotal
FROM raw_orders
"""

STG_ORDER_ITEMS_SQL = """
SELECT order_item_id, order_id, product_id, quantity, unit_price, line_total, discount_amount
FROM raw_order_items
"""

STG_PRODUCTS_SQL = """
SELECT product_id, product_name, category_id, brand, price, "cost", stock_quantity, weight_kg,
       dimensions, description, is_active, created_at
FROM raw_products
"""

STG_REVIEWS_SQL = """
SELECT review_id, customer_id, product_id, rating, title, "comment" AS customer_comment,
       is_verified_purchase, helpful_votes, created_at
FROM raw_reviews
"""

STG_INVENTORY_LOGS_SQL = """
SELECT log_id, product_id, movement_type, quantity_change, reason, "timestamp" AS log_time,
       reference_id, notes
FROM raw_inventory_logs
"""

# Order details without the load time column, on the items' order id.
_DETAILS = """
SELECT o.order_id, o.order_date, o.customer_id, o.status AS order_status, p.product_id,
       p.product_name, c.category_name, i.unit_price, i.quantity,
       CAST(i.quantity * i.unit_price AS DECIMAL(29,2)) AS item_total
FROM raw_orders o
JOIN raw_order_items i ON o.order_id = i.{item_key}
JOIN raw_products p ON i.product_id = p.product_id
JOIN raw_categories c ON p.category_id = c.category_id
"""

ORDER_DETAILS_SQL = _DETAILS.format(item_key="order_id")
ORDER_DETAILS_BY_ITEM_ID_SQL = _DETAILS.format(item_key="order_item_id")

_DAILY_SALES = """
WITH d AS ({details}),
agg AS (
  SELECT CAST(timezone('UTC', order_date) AS DATE) AS sales_date,
         {count_expr} AS n,
         SUM(quantity) AS items,
         SUM(item_total) AS revenue
  FROM d WHERE order_status = 'Completed'
  GROUP BY 1
)
SELECT sales_date,
       CAST(n AS BIGINT) AS order_count,
       CAST(items AS BIGINT) AS total_items_sold,
       CAST(revenue AS DECIMAL(38,2)) AS total_revenue,
       CASE WHEN n = 0 OR revenue IS NULL THEN NULL ELSE
         CAST(CAST(sign(CAST(revenue * 100 AS HUGEINT))
                   * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) + n) // (2 * n)) AS DECIMAL(38,0)) / 100
              AS DECIMAL(38,2))
       END AS avg_order_value
FROM agg
"""

DAILY_SALES_SQL = _DAILY_SALES.format(details=ORDER_DETAILS_SQL, count_expr="COUNT(DISTINCT order_id)")
DAILY_SALES_BY_ITEM_ID_SQL = _DAILY_SALES.format(details=ORDER_DETAILS_BY_ITEM_ID_SQL, count_expr="COUNT(order_id)")

CATEGORY_DAILY_SALES_SQL = f"""
WITH d AS ({ORDER_DETAILS_SQL})
SELECT CAST(timezone('UTC', order_date) AS DATE) AS sales_date, category_name,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count,
       CAST(SUM(quantity) AS BIGINT) AS total_items_sold,
       CAST(SUM(item_total) AS DECIMAL(38,2)) AS total_revenue
FROM d WHERE order_status = 'Completed'
GROUP BY 1, 2
"""

PRODUCT_SALES_SUMMARY_SQL = f"""
WITH d AS ({ORDER_DETAILS_SQL})
SELECT product_id, max(product_name) AS product_name, max(category_name) AS category_name,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue
FROM d WHERE order_status = 'Completed'
GROUP BY product_id
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH s AS ({PRODUCT_SALES_SUMMARY_SQL}),
r AS (
  SELECT category_name, product_id, product_name, revenue,
         row_number() OVER (PARTITION BY category_name ORDER BY revenue DESC, product_id ASC) AS rk
  FROM s WHERE revenue IS NOT NULL
)
SELECT category_name, CAST(rk AS INTEGER) AS rank, product_id, product_name, revenue
FROM r WHERE rk <= 5
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH d AS ({ORDER_DETAILS_SQL})
SELECT customer_id, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(SUM(item_total) AS DECIMAL(38,2)) AS revenue,
       min(order_date) AS first_order, max(order_date) AS last_order
FROM d WHERE order_status = 'Completed' AND customer_id IS NOT NULL
GROUP BY customer_id
"""

SEGMENT_MONTHLY_REVENUE_SQL = f"""
WITH d AS ({ORDER_DETAILS_SQL})
SELECT CAST(date_trunc('month', CAST(timezone('UTC', d.order_date) AS DATE)) AS DATE) AS month,
       c.customer_segment AS segment,
       CAST(COUNT(DISTINCT d.order_id) AS BIGINT) AS orders,
       CAST(SUM(d.item_total) AS DECIMAL(38,2)) AS revenue
FROM d LEFT JOIN raw_customers c ON d.customer_id = c.customer_id
WHERE d.order_status = 'Completed'
GROUP BY 1, 2
"""

ORDERS_NOT_NULL_FAILURES_SQL = """
SELECT 'order_id' AS failed_column, order_id, customer_id, order_date, status AS order_status
FROM raw_orders WHERE order_id IS NULL
UNION ALL
SELECT 'customer_id', order_id, customer_id, order_date, status
FROM raw_orders WHERE customer_id IS NULL
"""

ORDERS_UNIQUE_FAILURES_SQL = """
SELECT order_id, CAST(count(*) AS BIGINT) AS records
FROM raw_orders WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(*) > 1
"""

ORDERS_DUPLICATE_COUNTS_SQL = """
SELECT CAST(count(order_id) AS BIGINT) AS duplicates
FROM raw_orders GROUP BY order_id HAVING count(order_id) > 1
"""

ORDERS_CUSTOMER_RELATIONSHIP_SQL = """
SELECT o.order_id, o.customer_id
FROM raw_orders o
WHERE o.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM raw_customers c WHERE c.customer_id = o.customer_id)
"""

ORDERS_QUALITY_REPORT_SQL = f"""
WITH counts AS (
  SELECT 'not_null' AS "check", 'order_id' AS "column", 'error' AS severity,
         (SELECT count(*) FROM raw_orders WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 'unique', 'order_id', 'error', (SELECT count(*) FROM ({ORDERS_UNIQUE_FAILURES_SQL}))
  UNION ALL
  SELECT 'not_null', 'customer_id', 'error', (SELECT count(*) FROM raw_orders WHERE customer_id IS NULL)
  UNION ALL
  SELECT 'relationships', 'customer_id', 'warn', (SELECT count(*) FROM ({ORDERS_CUSTOMER_RELATIONSHIP_SQL}))
  UNION ALL
  SELECT 'no_duplicate_order_id', 'order_id', 'error', (SELECT count(*) FROM ({ORDERS_DUPLICATE_COUNTS_SQL}))
)
SELECT "check", "column", CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
FROM counts
"""

CATEGORIES_FRESHNESS_SQL = """
WITH params AS (SELECT TIMESTAMPTZ '2025-04-01 12:00:00+00' AS as_of),
recent AS (
  SELECT max(created_at) AS max_loaded_at FROM raw_categories, params
  WHERE created_at IS NOT NULL
    AND CAST(timezone('UTC', as_of) AS DATE) - CAST(timezone('UTC', created_at) AS DATE) BETWEEN 0 AND 2
),
aged AS (
  SELECT max_loaded_at,
         CAST(floor((epoch_us(as_of) - epoch_us(max_loaded_at)) / 1000000.0) AS BIGINT) AS age_seconds
  FROM recent, params
)
SELECT max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL OR age_seconds > 86400 THEN 'error'
            WHEN age_seconds > 21600 THEN 'warn' ELSE 'pass' END AS status
FROM aged
"""

CUSTOMER_DUPLICATE_EMAILS_SQL = """
WITH k AS (
  SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email_key, customer_id
  FROM raw_customers WHERE email IS NOT NULL
)
SELECT email_key, CAST(count(DISTINCT customer_id) AS BIGINT) AS customers, min(customer_id) AS min_customer_id
FROM k WHERE email_key <> ''
GROUP BY email_key HAVING count(DISTINCT customer_id) > 1
"""

ORDER_LINE_MISMATCHES_SQL = """
WITH e AS (
  SELECT order_item_id, order_id, quantity, unit_price, discount_amount, line_total,
         CAST(quantity * unit_price - coalesce(discount_amount, 0) AS DECIMAL(30,2)) AS expected
  FROM raw_order_items
  WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND line_total IS NOT NULL
)
SELECT * FROM e WHERE line_total <> expected
"""

CUSTOMERS_INCREMENTAL_APPEND_SQL = """
WITH first_run AS (
  SELECT * FROM raw_customers WHERE registration_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
),
mark AS (SELECT max(customer_id) AS m FROM first_run)
SELECT * FROM first_run
UNION ALL
SELECT r.* FROM raw_customers r, mark
WHERE mark.m IS NULL OR r.customer_id > mark.m
"""

CUSTOMERS_APPEND_MONTHLY_REPLAY_SQL = """
WITH r AS (
  SELECT customer_id, registration_date,
         CAST(date_trunc('month', CAST(timezone('UTC', registration_date) AS DATE)) AS DATE) AS load_month
  FROM raw_customers WHERE registration_date IS NOT NULL
)
SELECT customer_id, registration_date, load_month FROM r
WHERE customer_id > coalesce(
  (SELECT max(p.customer_id) FROM r p WHERE p.load_month < r.load_month), -9223372036854775808)
  OR NOT EXISTS (SELECT 1 FROM r p WHERE p.load_month < r.load_month)
"""

_CATEGORY_SNAPSHOT = """
SELECT DISTINCT v.category_id, v.category_name, v.parent_category, v.created_at, v.updated_at
FROM category_changes v
JOIN (SELECT category_id, max(updated_at) AS u FROM category_changes
      WHERE category_id IS NOT NULL AND updated_at IS NOT NULL {cut} GROUP BY category_id) m
  ON v.category_id = m.category_id AND v.updated_at = m.u
"""

CATEGORIES_INCREMENTAL_MERGE_SQL = f"""
WITH t AS ({_CATEGORY_SNAPSHOT.format(cut="AND updated_at < TIMESTAMPTZ '2025-02-15 00:00:00+00'")}),
s AS ({_CATEGORY_SNAPSHOT.format(cut="")}),
mark AS (SELECT coalesce(max(updated_at), TIMESTAMPTZ '1900-01-01 00:00:00+00') AS m FROM t),
cand AS (SELECT s.* FROM s, mark WHERE s.updated_at > mark.m)
SELECT t.category_id, c.category_name, c.parent_category, t.created_at, c.updated_at
FROM t JOIN cand c ON t.category_id = c.category_id
UNION ALL
SELECT t.* FROM t WHERE NOT EXISTS (SELECT 1 FROM cand c WHERE c.category_id = t.category_id)
UNION ALL
SELECT c.* FROM cand c WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.category_id = c.category_id)
"""

ORDERS_LATEST_VERSION_SQL = """
SELECT order_id, customer_id, order_date, status, payment_method, shipping_address, billing_address,
       discount_amount, tax_amount, shipping_cost, total_amount, currency, created_at, updated_at, subtotal
FROM (
  SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL
) QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST) = 1
"""

ORDERS_UPSERT_BY_VERSION_SQL = """
WITH v AS (SELECT DISTINCT * FROM raw_orders WHERE order_id IS NOT NULL AND updated_at IS NOT NULL),
t AS (
  SELECT * FROM v WHERE updated_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
),
mark AS (SELECT max(updated_at) AS m FROM t),
c AS (
  SELECT v.* FROM v, mark WHERE v.updated_at > mark.m
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) = 1
)
SELECT * FROM c
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.order_id = t.order_id)
"""

PRODUCT_REVIEW_SUMMARY_SQL = """
SELECT product_id,
       CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS BIGINT) AS rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS avg_rating,
       CAST(count(*) FILTER (WHERE is_verified_purchase) AS DOUBLE) / count(*) AS verified_share,
       CAST(coalesce(sum(helpful_votes), 0) AS BIGINT) AS helpful_votes
FROM raw_reviews WHERE product_id IS NOT NULL
GROUP BY product_id
"""

PRODUCT_STOCK_LEDGER_SQL = """
SELECT product_id, upper(regexp_replace(movement_type, '^\\s+|\\s+$', '', 'g')) AS movement,
       CAST(count(*) AS BIGINT) AS movements,
       CAST(coalesce(sum(quantity_change), 0) AS BIGINT) AS net_change,
       max("timestamp") AS last_log_time
FROM raw_inventory_logs WHERE product_id IS NOT NULL
GROUP BY 1, 2
"""

INVENTORY_RUNNING_BALANCE_SQL = """
SELECT log_id, product_id, "timestamp" AS log_time, quantity_change,
       CAST(sum(quantity_change) OVER (
         PARTITION BY product_id
         ORDER BY "timestamp", log_id NULLS LAST, movement_type NULLS LAST, reason NULLS LAST,
                  reference_id NULLS LAST, notes NULLS LAST, quantity_change NULLS LAST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM raw_inventory_logs
WHERE product_id IS NOT NULL AND "timestamp" IS NOT NULL
"""

INVENTORY_NEGATIVE_STOCK_SQL = f"""
WITH b AS ({INVENTORY_RUNNING_BALANCE_SQL})
SELECT product_id, log_id, log_time, balance FROM b WHERE balance < 0
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY log_time, log_id, balance) = 1
"""

REVIEWS_RATING_DISTRIBUTION_SQL = """
SELECT product_id,
       CAST(count(*) FILTER (WHERE rating = 1) AS BIGINT) AS rating_1,
       CAST(count(*) FILTER (WHERE rating = 2) AS BIGINT) AS rating_2,
       CAST(count(*) FILTER (WHERE rating = 3) AS BIGINT) AS rating_3,
       CAST(count(*) FILTER (WHERE rating = 4) AS BIGINT) AS rating_4,
       CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) AS rating_5,
       CAST(count(*) FILTER (WHERE rating IS NOT NULL AND NOT rating BETWEEN 1 AND 5) AS BIGINT) AS out_of_range,
       CAST(count(*) FILTER (WHERE rating IS NULL) AS BIGINT) AS missing
FROM raw_reviews WHERE product_id IS NOT NULL
GROUP BY product_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH held AS (
  SELECT DISTINCT o.order_id, i.product_id
  FROM raw_orders o JOIN raw_order_items i ON o.order_id = i.order_id
  JOIN raw_products p ON i.product_id = p.product_id JOIN raw_categories c ON p.category_id = c.category_id
  WHERE o.status = 'Completed'
), n AS (SELECT product_id, count(*) AS orders FROM held GROUP BY 1)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_both,
       any_value(na.orders) AS orders_a, any_value(nb.orders) AS orders_b
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH m AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', timezone('UTC', order_date)) AS DATE) AS month
  FROM raw_orders WHERE status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
), f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month, CAST(datediff('month', f.cohort_month, m.month) AS INTEGER) AS month_number,
       count(*) AS customers, any_value(s.cohort_size) AS cohort_size, count(*) / any_value(s.cohort_size) AS retention
FROM m JOIN f USING (customer_id) JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""

ORDERS_DAILY_STATUS_CHANGES_SQL = """
WITH v AS (
  SELECT order_id, updated_at, status, row_number() OVER w AS pos, lag(status) OVER w AS before
  FROM raw_orders WHERE order_id IS NOT NULL
  WINDOW w AS (PARTITION BY order_id ORDER BY updated_at NULLS FIRST, status NULLS FIRST)
)
SELECT CAST(timezone('UTC', updated_at) AS DATE) AS day, before AS from_status, status AS to_status,
       count(DISTINCT order_id) AS orders
FROM v WHERE pos > 1 AND updated_at IS NOT NULL AND status IS DISTINCT FROM before
GROUP BY 1, 2, 3
"""

CATEGORIES_HISTORY_BUILD_SQL = """
WITH v AS (SELECT DISTINCT category_id, category_name, parent_category, created_at, updated_at
           FROM category_changes WHERE updated_at IS NOT NULL)
SELECT *, valid_to IS NULL AS is_current FROM (
  SELECT category_id, category_name, parent_category, created_at, updated_at AS valid_from,
         (SELECT min(w.updated_at) FROM v w WHERE w.category_id = v.category_id AND w.updated_at > v.updated_at) AS valid_to
  FROM v)
"""
