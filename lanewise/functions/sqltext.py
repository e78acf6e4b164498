"""SQL text fragments shared by the reference SQL of the queries.

Each query module keeps a SQL statement (DuckDB dialect, tables registered as views under their
extract names) that states what the query returns independently of the Spark plan; the tests run
both and compare. These fragments keep the common rules written once.
"""

TS_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"


def ts(col: str) -> str:
    """Strict timestamp parse: yyyy-MM-dd HH:mm:ss, otherwise NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '{TS_RE}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def days(a: str, b: str) -> str:
    """Whole days, floored."""
    return f"CAST(floor((epoch({a}) - epoch({b})) / 86400) AS BIGINT)"


def frac_days(a: str, b: str) -> str:
    return f"((epoch({a}) - epoch({b})) / 86400.0)"


def week_end(col: str) -> str:
    return f"(CAST(date_trunc('week', {col}) AS DATE) + 6)"


def month(col: str) -> str:
    return f"strftime({col}, '%Y-%m')"


# Orders with parsed timestamps, copies removed.
ORDERS_CTE = f"""orders_t AS (
  SELECT order_id, customer_id, order_status,
         {ts('order_purchase_timestamp')} AS order_purchase_timestamp,
         {ts('order_approved_at')} AS order_approved_at,
         {ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
         {ts('order_delivered_customer_date')} AS order_delivered_customer_date,
         {ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM purchases)
)"""

# The delivered item-grain master rows without the weekly features.
MASTER_BASE_CTE = ORDERS_CTE + f""",
lines_d AS (SELECT DISTINCT * FROM order_lines),
hol AS (SELECT CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                    THEN try_strptime(date, '%Y-%m-%d') END AS hdate FROM holidays),
ord AS (
  SELECT o.*, s.customer_zip_code_prefix, s.customer_city, s.customer_state
  FROM orders_t o LEFT JOIN shoppers s ON o.customer_id = s.customer_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
    AND o.order_delivered_customer_date IS NOT NULL
),
master_base AS (
  SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, o.order_delivered_carrier_date,
         o.order_delivered_customer_date, o.order_estimated_delivery_date,
         l.order_item_id, l.product_id, l.seller_id, l.shipping_limit_date, l.price, l.freight_value,
         o.customer_zip_code_prefix, o.customer_city, o.customer_state,
         {days('o.order_delivered_customer_date', 'o.order_purchase_timestamp')} AS lead_time_days,
         {days('o.order_estimated_delivery_date', 'o.order_purchase_timestamp')} AS estimated_lead_time_days,
         {days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} AS days_diff_estimated,
         CASE WHEN {days('o.order_delivered_customer_date', 'o.order_estimated_delivery_date')} > 0
              THEN 1 ELSE 0 END AS is_late,
         (SELECT count(*) FROM hol WHERE hol.hdate >= o.order_purchase_timestamp
                 AND hol.hdate <= o.order_delivered_customer_date) AS holidays_in_transit
  FROM ord o JOIN lines_d l ON o.order_id = l.order_id
)"""

# Item rows of the exploration views: lines, inner orders, inner customers, left reviews.
EXPLORE_CTE = ORDERS_CTE + """,
explore AS (
  SELECT l.*, o.customer_id, o.order_status, o.order_purchase_timestamp,
         o.order_delivered_customer_date, o.order_estimated_delivery_date,
         s.customer_unique_id, s.customer_state, r.review_id, r.review_score
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN orders_t o ON l.order_id = o.order_id
  JOIN (SELECT DISTINCT * FROM shoppers) s ON o.customer_id = s.customer_id
  LEFT JOIN (SELECT DISTINCT * FROM reviews) r ON r.order_id = o.order_id
)"""
