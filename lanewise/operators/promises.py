"""Who causes late deliveries, and which delivery time could have been promised, from master rows (one per delivered order line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import sqltext as Q
from lanewise.functions.timefx import month_label, parse_ts


def late_handover_board(master: DataFrame) -> DataFrame:
    """Late orders of each customer state by cause: the seller handed over after the limit of a line, or the carrier took too long.

    A late order without a hand-over time or without any limit is ``unknown``.
    """
    orders = master.filter("customer_state IS NOT NULL").groupBy("order_id", "customer_state", "order_delivered_carrier_date", "is_late") \
        .agg(F.min(parse_ts("shipping_limit_date")).alias("due"))
    late, slow = F.col("is_late") == 1, F.col("order_delivered_carrier_date") > F.col("due")  # null where either is unknown
    counts = orders.groupBy("customer_state").agg(
        F.count("*").alias("total_orders"), F.count_if(late).alias("late_orders"), F.count_if(late & slow).alias("seller_late"),
        F.count_if(late & ~slow).alias("carrier_late"), F.count_if(late & slow.isNull()).alias("unknown"))
    known = F.col("seller_late") + F.col("carrier_late")
    return counts.withColumn("seller_late_percent", F.when(known > 0, F.lit(100.0) * F.col("seller_late") / known))


def delivery_promise_backtest(master: DataFrame, late_percent: int = 5) -> DataFrame:
    """For each customer state and purchase month, the days that at most ``late_percent`` of its past orders took longer, tried on the month's orders.

    Past orders were bought and delivered before the month begins. Everything is read off counts per state, month and lead time, whose
    number doesn't grow with the orders.
    """
    orders = master.filter("customer_state IS NOT NULL").select(
        "customer_state", "order_id", F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("month"), F.col("lead_time_days").alias("days"), "is_late",
        "estimated_lead_time_days", F.greatest("order_purchase_timestamp", "order_delivered_customer_date").alias("over")).distinct()
    key = ["customer_state", "month"]
    known = orders.groupBy("customer_state", F.add_months(F.trunc("over", "month"), 1).alias("month"), "days").agg(F.count("*").alias("n"))
    span = orders.agg(F.min("month").alias("first"), F.max("month").alias("last")).select(F.struct("first", "last")).scalar()
    grid = known.select("customer_state", "days").distinct() \
        .select("*", F.explode(F.sequence(span["first"], span["last"], F.expr("interval 1 month"))).alias("month"))
    so_far = F.sum("n").over(Window.partitionBy("customer_state", "days").orderBy("month"))
    past = grid.join(known, [*key, "days"], "left").withColumn("n", so_far).filter("n > 0")
    longer = F.sum("n").over(Window.partitionBy(*key).orderBy(F.desc("days"))) - F.col("n")
    past = past.withColumns({"longer": longer, "all": F.sum("n").over(Window.partitionBy(*key))})
    promise = past.filter(100 * F.col("longer") <= late_percent * F.col("all")).groupBy(*key).agg(F.greatest(F.min("days"), F.lit(0)).alias("promise_days"))
    months = orders.groupBy(*key, "days").agg(F.count("*").alias("n"), F.sum("is_late").alias("late"), F.sum("estimated_lead_time_days").alias("due"),
                                              F.count("estimated_lead_time_days").alias("with_due"))
    total = F.sum("n")
    return months.join(promise, key, "left").groupBy(*key, "promise_days").agg(
        total.alias("orders"), (F.lit(100.0) * F.sum(F.when(F.col("days") > F.col("promise_days"), F.col("n")).when(F.col("promise_days").isNotNull(), 0)) / total)
        .alias("promise_late_percent"), (F.lit(100.0) * F.sum("late") / total).alias("late_percent"),
        F.when(F.sum("with_due") > 0, F.sum("due") / F.sum("with_due")).alias("avg_estimated_days")) \
        .select("customer_state", month_label("month").alias("order_month"), "orders", "promise_days", "promise_late_percent", "late_percent", "avg_estimated_days")


# ---- reference SQL -------------------------------------------------------------------------

LATE_HANDOVER_BOARD_SQL = f"""WITH {Q.MASTER_BASE_CTE},
o AS (SELECT order_id, customer_state, is_late, order_delivered_carrier_date AS c, count({Q.ts('shipping_limit_date')}) AS limits,
             bool_or(order_delivered_carrier_date > {Q.ts('shipping_limit_date')}) AS slow
      FROM master_base WHERE customer_state IS NOT NULL GROUP BY ALL),
g AS (SELECT customer_state, is_late = 1 AS late, CASE WHEN is_late = 0 THEN '' WHEN c IS NULL OR limits = 0 THEN 'u' WHEN slow THEN 's' ELSE 'c' END AS g FROM o)
SELECT customer_state, count(*) AS total_orders, count(*) FILTER (WHERE late) AS late_orders, count(*) FILTER (WHERE g = 's') AS seller_late,
       count(*) FILTER (WHERE g = 'c') AS carrier_late, count(*) FILTER (WHERE g = 'u') AS unknown,
       100.0 * count(*) FILTER (WHERE g = 's') / nullif(count(*) FILTER (WHERE g IN ('s', 'c')), 0) AS seller_late_percent
FROM g GROUP BY customer_state"""

DELIVERY_PROMISE_BACKTEST_SQL = f"""WITH {Q.MASTER_BASE_CTE},
o AS (SELECT DISTINCT order_id, customer_state AS s, date_trunc('month', order_purchase_timestamp) AS m, order_purchase_timestamp AS p,
             order_delivered_customer_date AS d, lead_time_days AS lead, is_late, estimated_lead_time_days AS est FROM master_base WHERE customer_state IS NOT NULL),
sm AS (SELECT DISTINCT s, m FROM o),
past AS (SELECT sm.s, sm.m, list(lead) AS leads FROM sm JOIN o ON o.s = sm.s AND o.p < sm.m AND o.d < sm.m GROUP BY ALL),
pr AS (SELECT s, m, (SELECT min(x) FROM range(0, 1000) r(x) WHERE 100 * len(list_filter(leads, lambda v: v > x)) <= 5 * len(leads)) AS promise FROM past)
SELECT o.s AS customer_state, strftime(o.m, '%Y-%m') AS order_month, count(*) AS orders, promise AS promise_days,
       CASE WHEN promise IS NOT NULL THEN 100.0 * count(*) FILTER (WHERE lead > promise) / count(*) END AS promise_late_percent,
       100.0 * sum(is_late) / count(*) AS late_percent, avg(est) AS avg_estimated_days
FROM o LEFT JOIN pr ON pr.s = o.s AND pr.m = o.m GROUP BY o.s, o.m, promise"""
