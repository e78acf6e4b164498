"""Fusion of orders, order lines, customers and holidays into the item-grain master table.

Plan shape (one lazy plan, written once by the ETL job):

* orders: filter to delivered rows with both times parsed *before* removing copies (copies are
  identical, so the filter commutes), copies removed with a shuffle on ``order_id``;
* customers attached to the order grain (smaller than the item grain) by ``customer_id``;
* order lines, copies removed with a shuffle on ``order_id`` that the join then reuses;
* logistics features and the holiday count are computed on the order grain before the lines join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lanewise.functions.timefx import parse_day, parse_ts, week_end, whole_days
from lanewise.functions import sqltext as Q

ORDER_TIMES = [
    "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

CUSTOMER_COLUMNS = ["customer_zip_code_prefix", "customer_city", "customer_state"]

MASTER_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_item_id", "product_id",
    "seller_id", "shipping_limit_date", "price", "freight_value", *CUSTOMER_COLUMNS,
    "lead_time_days", "estimated_lead_time_days", "days_diff_estimated", "is_late",
    "holidays_in_transit",
]

WEEKLY_COLUMNS = [
    "weekly_active_sellers", "weekly_active_customers", "weekly_product_variety", "weekly_gmv",
    "weekly_avg_basket_size", "weekly_avg_price", "weekly_avg_freight_value",
]


def coerce_order_times(orders: DataFrame, columns=ORDER_TIMES) -> DataFrame:
    """Parse the order timestamps; unparseable values become NULL (never an error)."""
    present = [c for c in columns if c in orders.columns]
    return orders.withColumns({c: parse_ts(c) for c in present})


def delivered_only(orders: DataFrame) -> DataFrame:
    """Orders with status exactly 'delivered' and both purchase and delivery times present."""
    return orders.filter(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull())


def fill_category(df: DataFrame, default: str = "Unknown") -> DataFrame:
    """Missing product categories become a default label."""
    if "product_category_name" in df.columns:
        return df.fillna({"product_category_name": default})
    return df


def drop_if_exists(df: DataFrame, columns) -> DataFrame:
    """Drop the listed columns that exist; absent names are ignored."""
    return df.drop(*[c for c in columns if c in df.columns])


def logistics_features(df: DataFrame) -> DataFrame:
    """Lead time, estimated lead time, delay against the estimate (whole days, floored) and late flag."""
    diff = whole_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return df.withColumns({
        "lead_time_days": whole_days("order_delivered_customer_date", "order_purchase_timestamp"),
        "estimated_lead_time_days": whole_days("order_estimated_delivery_date", "order_purchase_timestamp"),
        "days_diff_estimated": diff,
    }).withColumn("is_late", F.when(F.col("days_diff_estimated") > 0, 1).otherwise(0))


def holiday_days(holidays: DataFrame) -> DataFrame:
    """Holiday dates parsed to timestamps at 00:00; a repeated row is kept (it counts twice)."""
    return holidays.select(parse_day("date").alias("hday")).filter(F.col("hday").isNotNull())


def holiday_counts(holidays: DataFrame) -> Column:
    """The holiday calendar as one value: its first day and, for every day from there to the last, the holidays so far.

    A scalar subquery: planning runs no job, and a query that drops the count never reads the holidays.
    """
    one = holiday_days(holidays).agg(F.to_date(F.min("hday")).alias("first"), F.to_date(F.max("hday")).alias("last"),
                                     F.collect_list(F.to_date("hday")).alias("days"))
    so_far = F.transform(F.sequence("first", "last"), lambda day: F.size(F.filter("days", lambda h: h <= day)))
    return one.select(F.struct("first", so_far.alias("n")).alias("calendar")).scalar()


def holidays_in_transit(df: DataFrame, holidays: DataFrame, start: str = "order_purchase_timestamp",
                        end: str = "order_delivered_customer_date",
                        out: str = "holidays_in_transit") -> DataFrame:
    """Count holiday rows h with start <= h <= end (inclusive, on raw timestamps).

    A holiday begins at 00:00, so the count is that of the days up to the end less that of the days before the first
    midnight at or after the start: two look-ups for each row, whatever the length of the calendar.
    """
    calendar = holiday_counts(holidays)

    def up_to(day: Column) -> Column:
        at = F.least(F.datediff(day, calendar["first"]), F.size(calendar["n"]) - 1)
        return F.when(at >= 0, F.get(calendar["n"], at)).otherwise(0)

    begins = F.to_date(F.col(start))
    before = F.when(F.col(start) == F.to_timestamp(begins), F.date_sub(begins, 1)).otherwise(begins)
    count = F.when(F.col(end) >= F.col(start), up_to(F.to_date(F.col(end))) - up_to(before)).otherwise(0)
    return df.withColumn(out, F.greatest(count, F.lit(0)).cast("bigint"))


MASTER_ORDER_TIMES = ["order_purchase_timestamp", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date"]


def typed_orders(purchases: DataFrame) -> DataFrame:
    """Orders of every status with the times that the master keeps, parsed; copies are not removed."""
    return coerce_order_times(purchases.select("order_id", "customer_id", "order_status", *MASTER_ORDER_TIMES))


def delivered_orders(purchases: DataFrame) -> DataFrame:
    """Delivered orders with parsed times, exact copies removed (one row per order_id).

    The filter runs before copies are removed (copies are identical), and only the columns the
    master keeps are carried into the de-duplication.
    """
    return delivered_only(typed_orders(purchases)).select("order_id", "customer_id", *MASTER_ORDER_TIMES).distinct()


def distinct_lines(order_lines: DataFrame) -> DataFrame:
    """Order lines without copies.

    Copies are collapsed map-side by the partial aggregate of ``distinct`` before any shuffle (a
    pre-shuffle ``repartition("order_id")`` would send every copy of a hot order to one task and
    pin the join to a partitioning adaptive execution cannot split); the join that follows
    shuffles the unique lines on ``order_id`` and a skewed order is split there.
    """
    return order_lines.distinct()


def attach_customers(orders: DataFrame, shoppers: DataFrame, columns=CUSTOMER_COLUMNS,
                     how: str = "left") -> DataFrame:
    """Customer attributes by customer_id (left: NULL when the customer is unknown)."""
    return orders.join(shoppers.select("customer_id", *columns), "customer_id", how)


def master_base(purchases: DataFrame, order_lines: DataFrame, shoppers: DataFrame | None,
                holidays: DataFrame, counts: Observation | None = None) -> DataFrame:
    """Delivered item-grain master rows with logistics features, without the weekly features.

    ``purchases`` and ``order_lines`` are the raw extracts (copies allowed), ``shoppers`` unique by
    customer_id. Product attributes are not part of the master (they are dropped by the column
    pruning of the master layout), so the catalog join is not planned here. Without ``shoppers`` the
    customer columns are left out, and with them a join of all orders.

    With ``counts`` the orders of every status are fused and the filter comes last, so that the rows before and after it are counted
    while the result is computed, in its last stage.
    """
    orders = delivered_orders(purchases) if counts is None else typed_orders(purchases).distinct()
    if shoppers is not None:
        orders = attach_customers(orders, shoppers)
    orders = logistics_features(orders)
    orders = holidays_in_transit(orders, holidays)
    lines = distinct_lines(order_lines)
    kept = [c for c in MASTER_COLUMNS if shoppers is not None or c not in CUSTOMER_COLUMNS]
    fused = orders.join(lines, "order_id", "inner")
    if counts is not None:
        fused = delivered_only(fused.observe(counts, *row_counts()))
    return fused.select(*kept)


def ordered_rows(purchases: DataFrame, order_lines: DataFrame, shoppers: DataFrame | None = None) -> DataFrame:
    """(order_id, order_purchase_timestamp) of the orders in the master, and customer_state if there are ``shoppers``.

    For jobs that count orders: of the lines only the order ids are read and shuffled. Copies of an order may remain.
    """
    orders = delivered_only(typed_orders(purchases))
    kept = ["order_id", "order_purchase_timestamp"]
    if shoppers is not None:
        orders, kept = attach_customers(orders, shoppers, ["customer_state"]), [*kept, "customer_state"]
    return orders.select(*kept).join(order_lines.select("order_id").distinct(), "order_id", "left_semi")


def weekly_activity(master: DataFrame, prefix: str = "", keys: tuple[str, ...] = ()) -> DataFrame:
    """Per key and purchase week: distinct sellers, customers, products; value; mean item no., price, freight."""
    return (master.groupBy(*keys, week_end("order_purchase_timestamp").alias("week_end")).agg(
        F.countDistinct("seller_id").alias(f"{prefix}active_sellers"),
        F.countDistinct("customer_id").alias(f"{prefix}active_customers"),
        F.countDistinct("product_id").alias(f"{prefix}product_variety"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias(f"{prefix}gmv"),
        F.avg("order_item_id").alias(f"{prefix}avg_basket_size"),
        F.avg("price").alias(f"{prefix}avg_price"),
        F.avg("freight_value").alias(f"{prefix}avg_freight_value")))


def add_weekly_features(master: DataFrame) -> DataFrame:
    """Join the weekly activity of each row's purchase week back to the row.

    The weekly table has one row per calendar week (bounded by the date span, not by the row
    count), so it is broadcast; the master is not shuffled again.
    """
    weekly = weekly_activity(master, prefix="weekly_")
    out = (master.withColumn("week_end", week_end("order_purchase_timestamp"))
           .join(F.broadcast(weekly), "week_end", "left"))
    return out.select(*MASTER_COLUMNS, *WEEKLY_COLUMNS)


def row_counts() -> list[Column]:
    """Rows after fusion, after the delivered filter, and after dropping rows without purchase or delivery time."""
    delivered = F.col("order_status") == "delivered"
    kept = delivered & F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    return [F.count(F.lit(1)).alias("fused_rows"), F.count_if(delivered).alias("delivered_rows"), F.count_if(kept).alias("kept_rows")]


def filter_report(purchases: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Row accounting of the cleanup, one aggregation pass over all order lines with their order.

    Customers are not joined: each order has one at most, so they cannot change a count.
    """
    orders = coerce_order_times(purchases).distinct()
    fused = orders.join(distinct_lines(order_lines), "order_id", "inner")
    return (fused.agg(*row_counts())
            .withColumn("dropped_rows", F.col("fused_rows") - F.col("kept_rows")))


MASTER_SQL = f"""WITH {Q.MASTER_BASE_CTE},
wk AS (
  SELECT {Q.week_end('order_purchase_timestamp')} AS wk,
         count(DISTINCT seller_id) AS weekly_active_sellers,
         count(DISTINCT customer_id) AS weekly_active_customers,
         count(DISTINCT product_id) AS weekly_product_variety,
         sum(price) AS weekly_gmv, avg(order_item_id) AS weekly_avg_basket_size,
         avg(price) AS weekly_avg_price, avg(freight_value) AS weekly_avg_freight_value
  FROM master_base GROUP BY 1
)
SELECT m.*, wk.weekly_active_sellers, wk.weekly_active_customers, wk.weekly_product_variety,
       wk.weekly_gmv, wk.weekly_avg_basket_size, wk.weekly_avg_price, wk.weekly_avg_freight_value
FROM master_base m JOIN wk ON {Q.week_end('m.order_purchase_timestamp')} = wk.wk"""

FILTER_REPORT_SQL = f"""WITH {Q.ORDERS_CTE},
fused AS (
  SELECT o.* FROM (SELECT DISTINCT * FROM order_lines) l JOIN orders_t o ON l.order_id = o.order_id
)
SELECT count(*) AS fused_rows,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_rows,
       count(*) FILTER (WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
                        AND order_delivered_customer_date IS NOT NULL) AS kept_rows,
       count(*) - count(*) FILTER (WHERE order_status = 'delivered'
                        AND order_purchase_timestamp IS NOT NULL
                        AND order_delivered_customer_date IS NOT NULL) AS dropped_rows
FROM fused"""
