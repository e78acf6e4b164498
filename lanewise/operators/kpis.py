"""Dashboard KPIs and board queries over the item-grain master table.

All of them are one or two hash aggregations with map-side partial aggregation. Distinct order
counts are planned as (group, order_id) pre-aggregation, so a state holding a large share of the
rows is still spread over many tasks. Windows run only over already-aggregated tables whose size
is bounded by states x months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import sqltext as Q
from lanewise.functions.timefx import month_label, week_end


def _rate(num, den):
    return F.try_divide(F.lit(100.0) * num, den)


def kpi_by_state(master: DataFrame) -> DataFrame:
    """Per customer state: distinct orders, mean freight, mean lead time, late items, late rate.

    The late rate sums the item-level flag and divides by distinct orders (so it can exceed 100
    for multi-item orders), as the board defines it.
    """
    g = (master.filter(F.col("customer_state").isNotNull())
         .groupBy("customer_state").agg(
             F.countDistinct("order_id").alias("total_orders"),
             F.avg("freight_value").alias("avg_freight_value"),
             F.avg("lead_time_days").alias("avg_lead_time_days"),
             F.coalesce(F.sum("is_late"), F.lit(0)).cast("bigint").alias("total_late_orders")))
    return g.withColumn("late_rate_percent", _rate(F.col("total_late_orders"), F.col("total_orders")))


def kpi_by_month(master: DataFrame) -> DataFrame:
    """Per purchase month (yyyy-MM): distinct orders, revenue, mean lead time."""
    return (master.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(month_label("order_purchase_timestamp").alias("order_month")).agg(
                F.countDistinct("order_id").alias("total_orders"),
                F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
                F.avg("lead_time_days").alias("avg_lead_time")))


def late_rate_by_state_orders(master: DataFrame) -> DataFrame:
    """Late rate on the order grain: an order is late if any of its items is late."""
    per_order = (master.filter(F.col("customer_state").isNotNull())
                 .groupBy("customer_state", "order_id").agg(F.max("is_late").alias("late")))
    g = per_order.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("late") == 1).alias("late_orders"))
    return g.withColumn("late_rate_percent", _rate(F.col("late_orders"), F.col("total_orders")))


def top_states(kpi_state: DataFrame, n: int = 10) -> DataFrame:
    """The n states with most orders (ties by state), ranked from 1. Planned as a top-k."""
    top = kpi_state.orderBy(F.desc("total_orders"), F.asc("customer_state")).limit(n)
    w = Window.orderBy(F.desc("total_orders"), F.asc("customer_state"))
    return top.select(F.row_number().over(w).alias("rank_no"), "customer_state", "total_orders",
                      "late_rate_percent", "avg_lead_time_days")


def region_vs_benchmark(kpi_state: DataFrame, benchmark: str = "SP") -> DataFrame:
    """Each state's lead time and late rate relative to a benchmark state (ratio 1 for itself)."""
    everyone = Window.partitionBy()  # kpi_state has one row per state: a bounded, tiny table
    is_b = F.col("customer_state") == F.lit(benchmark)
    b_lead = F.max(F.when(is_b, F.col("avg_lead_time_days"))).over(everyone)
    b_late = F.max(F.when(is_b, F.col("late_rate_percent"))).over(everyone)
    present = F.max(is_b.cast("int")).over(everyone)
    x = kpi_state.select("customer_state", "avg_lead_time_days", "late_rate_percent",
                         b_lead.alias("_bl"), b_late.alias("_bt"), present.alias("_p"))
    def ratio(v, b):
        return F.when(b != 0, F.try_divide(v, b))

    return x.filter(F.col("_p") == 1).select(
        "customer_state", "avg_lead_time_days", "late_rate_percent",
        ratio(F.col("avg_lead_time_days"), F.col("_bl")).alias("lead_ratio"),
        ratio(F.col("late_rate_percent"), F.col("_bt")).alias("late_ratio"))


def _month_index(col):
    return F.year(col) * 12 + F.month(col) - 1


def rising_delay_lanes(master: DataFrame, k: int = 3) -> DataFrame:
    """State-months whose late rate has risen strictly for at least k consecutive calendar months."""
    sm = (master.filter(F.col("customer_state").isNotNull())
          .groupBy("customer_state", F.trunc("order_purchase_timestamp", "month").alias("m")).agg(
              F.countDistinct("order_id").alias("orders"),
              F.coalesce(F.sum("is_late"), F.lit(0)).alias("late")))
    sm = sm.withColumns({"late_rate_percent": _rate(F.col("late"), F.col("orders")),
                         "idx": _month_index(F.col("m"))})
    w = Window.partitionBy("customer_state").orderBy("idx")
    up = ((F.lag("idx").over(w) == F.col("idx") - 1)
          & (F.col("late_rate_percent") > F.lag("late_rate_percent").over(w)))
    sm = sm.withColumn("up", F.coalesce(up, F.lit(False)))
    sm = sm.withColumn("grp", F.sum(F.when(F.col("up"), 0).otherwise(1)).over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    sm = sm.withColumn("rising_months", (F.row_number().over(
        Window.partitionBy("customer_state", "grp").orderBy("idx")) - 1).cast("int"))
    return sm.filter(F.col("rising_months") >= k).select(
        "customer_state", F.date_format("m", "yyyy-MM").alias("order_month"),
        "late_rate_percent", "rising_months")


def regional_share(master: DataFrame) -> DataFrame:
    """Each state's share of the month's revenue (shares of a month sum to 100)."""
    g = (master.filter(F.col("customer_state").isNotNull())
         .groupBy(month_label("order_purchase_timestamp").alias("order_month"), "customer_state")
         .agg(F.sum("price").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("order_month"))
    return g.withColumn("share_percent", F.when(total != 0, _rate(F.col("revenue"), total)))


def monthly_calendar(df: DataFrame, month_col: str) -> DataFrame:
    """Every month start from the first to the last month of ``month_col`` (one-row aggregate, exploded)."""
    return (df.agg(F.min(month_col).alias("a"), F.max(month_col).alias("b"))
            .filter(F.col("a").isNotNull())
            .select(F.explode(F.sequence("a", "b", F.expr("interval 1 month"))).alias(month_col)))


def yoy_growth(master: DataFrame) -> DataFrame:
    """Monthly revenue, gap-filled with 0, against the same month one year earlier."""
    monthly = (master.filter(F.col("order_purchase_timestamp").isNotNull())
               .groupBy(F.trunc("order_purchase_timestamp", "month").alias("m"))
               .agg(F.sum("price").alias("revenue")))
    cal = monthly_calendar(monthly, "m")
    full = cal.join(monthly, "m", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    prev = full.select(F.add_months("m", 12).alias("m"), F.col("revenue").alias("prev_year_revenue"))
    out = full.join(prev, "m", "left")
    growth = F.when(F.col("prev_year_revenue") != 0, F.try_divide(
        F.lit(100.0) * (F.col("revenue") - F.col("prev_year_revenue")), F.col("prev_year_revenue")))
    return out.select(F.date_format("m", "yyyy-MM").alias("order_month"), "revenue",
                      "prev_year_revenue", growth.alias("growth_percent"))


def invoicing_phasing(master: DataFrame, lag_days: dict[str, int] | None = None) -> DataFrame:
    """Share of delivered revenue per state, invoice month and week of month.

    invoice date = delivery date + the state's document lag (a parameter map; 0 when absent).
    The map is a literal in the plan, so no join is needed.
    """
    lag = F.lit(0)
    if lag_days:
        m = F.create_map(*[x for kv in sorted(lag_days.items()) for x in (F.lit(kv[0]), F.lit(int(kv[1])))])
        lag = F.coalesce(F.try_element_at(m, F.col("customer_state")), F.lit(0))
    x = (master.filter(F.col("order_delivered_customer_date").isNotNull())
         .withColumn("inv", F.date_add(F.to_date("order_delivered_customer_date"), lag)))
    g = x.groupBy("customer_state", F.date_format("inv", "yyyy-MM").alias("invoice_month"),
                  F.ceil(F.dayofmonth("inv") / 7).cast("int").alias("week_of_month")) \
        .agg(F.sum("price").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("customer_state", "invoice_month"))
    return g.withColumn("share_percent", F.when(total != 0, _rate(F.col("revenue"), total)))


def approx_weekly_distinct(master: DataFrame, lg_k: int = 14) -> DataFrame:
    """Weekly distinct sellers, customers, products from mergeable HyperLogLog sketches.

    Each group keeps at most 2^lg_k registers (sparse while the count is small, so small weeks
    are exact); the relative standard error of a dense sketch is about 1.04 / sqrt(2^lg_k),
    0.8 % for lg_k = 14. Sketches merge across partial aggregates, so the shuffle carries one
    sketch per (partition, week), never the ids.
    """
    def est(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")
    return (master.groupBy(week_end("order_purchase_timestamp").alias("week_end")).agg(
        F.count(F.lit(1)).alias("rows"),
        est("seller_id").alias("sellers_est"),
        est("customer_id").alias("customers_est"),
        est("product_id").alias("products_est")))


def approx_lead_quantiles(master: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per-state quartiles of lead time from mergeable quantile sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("lead_time_days", [0.25, 0.5, 0.75], accuracy)
    g = (master.filter(F.col("customer_state").isNotNull())
         .groupBy("customer_state").agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("customer_state", "n", *[F.col("q")[i].cast("bigint").alias(n)
                                             for i, n in enumerate(["q1", "median", "q3"])])


# ---- reference SQL -------------------------------------------------------------------------

KPI_STATE_SQL = f"""WITH {Q.MASTER_BASE_CTE}
SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       avg(freight_value) AS avg_freight_value, avg(lead_time_days) AS avg_lead_time_days,
       CAST(sum(is_late) AS BIGINT) AS total_late_orders,
       100.0 * sum(is_late) / count(DISTINCT order_id) AS late_rate_percent
FROM master_base WHERE customer_state IS NOT NULL GROUP BY customer_state"""

KPI_MONTH_SQL = f"""WITH {Q.MASTER_BASE_CTE}
SELECT {Q.month('order_purchase_timestamp')} AS order_month, count(DISTINCT order_id) AS total_orders,
       sum(price) AS revenue, avg(lead_time_days) AS avg_lead_time
FROM master_base GROUP BY 1"""

LATE_RATE_BY_STATE_ORDERS_SQL = f"""WITH {Q.MASTER_BASE_CTE}
SELECT customer_state, count(DISTINCT order_id) AS total_orders,
       count(DISTINCT CASE WHEN is_late = 1 THEN order_id END) AS late_orders,
       100.0 * count(DISTINCT CASE WHEN is_late = 1 THEN order_id END) / count(DISTINCT order_id)
         AS late_rate_percent
FROM master_base WHERE customer_state IS NOT NULL GROUP BY customer_state"""

_KPI_STATE_CTE = f"""{Q.MASTER_BASE_CTE},
kpi AS (
  SELECT customer_state, count(DISTINCT order_id) AS total_orders,
         avg(lead_time_days) AS avg_lead_time_days,
         100.0 * sum(is_late) / count(DISTINCT order_id) AS late_rate_percent
  FROM master_base WHERE customer_state IS NOT NULL GROUP BY customer_state
)"""

TOP_STATES_SQL = f"""WITH {_KPI_STATE_CTE}
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, customer_state) AS INTEGER) AS rank_no,
       customer_state, total_orders, late_rate_percent, avg_lead_time_days
FROM kpi ORDER BY total_orders DESC, customer_state LIMIT 10"""

REGION_VS_BENCHMARK_SQL = f"""WITH {_KPI_STATE_CTE},
b AS (SELECT avg_lead_time_days AS bl, late_rate_percent AS bt FROM kpi WHERE customer_state = 'SP')
SELECT customer_state, avg_lead_time_days, late_rate_percent,
       CASE WHEN b.bl <> 0 THEN avg_lead_time_days / b.bl END AS lead_ratio,
       CASE WHEN b.bt <> 0 THEN late_rate_percent / b.bt END AS late_ratio
FROM kpi, b"""

RISING_DELAY_LANES_SQL = f"""WITH {Q.MASTER_BASE_CTE},
sm AS (
  SELECT customer_state, date_trunc('month', order_purchase_timestamp) AS m,
         100.0 * sum(is_late) / count(DISTINCT order_id) AS r
  FROM master_base WHERE customer_state IS NOT NULL GROUP BY 1, 2
),
f AS (
  SELECT *, year(m) * 12 + month(m) AS idx,
         coalesce(lag(year(m) * 12 + month(m)) OVER w = year(m) * 12 + month(m) - 1
                  AND r > lag(r) OVER w, false) AS up
  FROM sm WINDOW w AS (PARTITION BY customer_state ORDER BY m)
),
g AS (SELECT *, sum(CASE WHEN up THEN 0 ELSE 1 END) OVER (PARTITION BY customer_state ORDER BY m
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f),
h AS (SELECT *, CAST(row_number() OVER (PARTITION BY customer_state, grp ORDER BY m) - 1 AS INTEGER)
                 AS rising_months FROM g)
SELECT customer_state, strftime(m, '%Y-%m') AS order_month, r AS late_rate_percent, rising_months
FROM h WHERE rising_months >= 3"""

REGIONAL_SHARE_SQL = f"""WITH {Q.MASTER_BASE_CTE},
g AS (SELECT {Q.month('order_purchase_timestamp')} AS order_month, customer_state, sum(price) AS revenue
      FROM master_base WHERE customer_state IS NOT NULL GROUP BY 1, 2)
SELECT order_month, customer_state, revenue,
       CASE WHEN sum(revenue) OVER (PARTITION BY order_month) <> 0
            THEN 100.0 * revenue / sum(revenue) OVER (PARTITION BY order_month) END AS share_percent
FROM g"""

YOY_GROWTH_SQL = f"""WITH {Q.MASTER_BASE_CTE},
mo AS (SELECT date_trunc('month', order_purchase_timestamp) AS m, sum(price) AS revenue
       FROM master_base GROUP BY 1),
cal AS (SELECT unnest(generate_series((SELECT min(m) FROM mo), (SELECT max(m) FROM mo),
                                      INTERVAL 1 MONTH)) AS m),
full_ AS (SELECT cal.m, coalesce(mo.revenue, 0.0) AS revenue FROM cal LEFT JOIN mo ON cal.m = mo.m)
SELECT strftime(a.m, '%Y-%m') AS order_month, a.revenue, p.revenue AS prev_year_revenue,
       CASE WHEN p.revenue <> 0 THEN 100.0 * (a.revenue - p.revenue) / p.revenue END AS growth_percent
FROM full_ a LEFT JOIN full_ p ON p.m = a.m - INTERVAL 12 MONTH"""

INVOICING_PHASING_SQL = f"""WITH {Q.MASTER_BASE_CTE},
x AS (SELECT customer_state, price, CAST(order_delivered_customer_date AS DATE) AS inv
      FROM master_base),
g AS (SELECT customer_state, strftime(inv, '%Y-%m') AS invoice_month,
             CAST(ceil(day(inv) / 7.0) AS INTEGER) AS week_of_month, sum(price) AS revenue
      FROM x GROUP BY 1, 2, 3)
SELECT *, 100.0 * revenue / sum(revenue) OVER (PARTITION BY customer_state, invoice_month) AS share_percent
FROM g"""
