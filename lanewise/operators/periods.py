"""Weekly prices, working days and active customers, from master rows (one per delivered order line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import sqltext as Q
from lanewise.functions.timefx import parse_day, week_end
from lanewise.operators.series import week_span


def product_price_moves(master: DataFrame) -> DataFrame:
    """First and last price of every product and week, and the change since the product last sold.

    Rows of a week are ordered by purchase time, order and line. The first and last are aggregates, so a product that sells very often is
    summed up where its rows lie; only one row for each of its weeks meets in a task.
    """
    order = F.struct("order_purchase_timestamp", "order_id", "order_item_id")
    weeks = master.groupBy("product_id", week_end("order_purchase_timestamp").alias("week_end")).agg(
        F.count("*").alias("units"), F.min_by("price", order).alias("opening_price"), F.max_by("price", order).alias("closing_price"))
    before = F.lag("closing_price").over(Window.partitionBy("product_id").orderBy("week_end"))
    return weeks.withColumn("before", before).withColumn(
        "change_percent", F.when(F.col("before") != 0, F.lit(100.0) * (F.col("opening_price") - F.col("before")) / F.col("before"))).drop("before")


#: Holidays of single states, as month and day of every year or as a full date.
REGIONAL_HOLIDAYS = {"SP": ["07-09"], "RJ": ["04-23"], "RS": ["09-20"]}


def working_calendar(span: Column, regions: DataFrame, holidays: DataFrame, regional: dict[str, list[str]]) -> DataFrame:
    """(region, first, so_far): for every day of ``span`` from ``first`` on, the region's working days up to and including it."""
    closed = F.lit(False)
    for region, days in regional.items():
        closed |= (F.col("region") == region) & (F.date_format("day", "MM-dd").isin(days) | F.date_format("day", "yyyy-MM-dd").isin(days))
    national = holidays.select(F.to_date(parse_day("date")).alias("day")).distinct().withColumn("national", F.lit(True))
    days = regions.select("region", F.explode(F.sequence(span["first"], span["last"])).alias("day")).join(national, "day", "left")
    open_ = (F.weekday("day") < 5) & F.col("national").isNull() & ~closed
    so_far = F.sum(open_.cast("int")).over(Window.partitionBy("region").orderBy("day"))
    return days.select("region", "day", so_far.alias("n")).groupBy("region").agg(
        F.min("day").alias("first"), F.array_sort(F.collect_list(F.struct("day", "n"))).alias("so_far"))


def working_day_lead_time(master: DataFrame, holidays: DataFrame, regional: dict[str, list[str]] = REGIONAL_HOLIDAYS) -> DataFrame:
    """Working days of every order from purchase to delivery, as promised, and after the promised day.

    Running counts of working days per region turn each span into the difference of two look-ups; there is no range join. States without
    holidays of their own share one region. Null and empty spans of an existing promise count 0.
    """
    dates = {"bought": "order_purchase_timestamp", "done": "order_delivered_customer_date", "due": "order_estimated_delivery_date"}
    orders = master.select("order_id", "customer_state", *[F.to_date(c).alias(k) for k, c in dates.items()]).distinct()
    orders = orders.withColumn("region", F.when(F.col("customer_state").isin(list(regional)), F.col("customer_state")).otherwise(""))
    span = orders.agg(F.min(F.least(*dates)).alias("first"), F.max(F.greatest(*dates)).alias("last")).select(F.struct("first", "last")).scalar()
    regions = orders.sparkSession.createDataFrame([("",), *[(r,) for r in regional]], "region string")
    calendar = working_calendar(span, regions, holidays, regional)

    def up_to(day: str) -> Column:
        return F.get("so_far", F.datediff(day, "first"))["n"]

    def between(a: str, b: str) -> Column:
        return F.when(F.col(b).isNotNull() & F.col(a).isNotNull(), F.greatest(up_to(b) - up_to(a), F.lit(0))).cast("long")
    # one number for each region and day
    return orders.join(F.broadcast(calendar), "region").select(
        "order_id", "customer_state", between("bought", "done").alias("working_days"), between("bought", "due").alias("promised_working_days"),
        between("due", "done").alias("late_working_days"))


#: Base-2 logarithm of the ids that a weekly sketch keeps: counts are within about 0.4 %.
SKETCH = 16


def weekly_sketches(master: DataFrame, shoppers: DataFrame) -> DataFrame:
    """(week_end, customers, sellers): theta sketches of the persons and sellers with rows in each week, gaps included."""
    rows = master.select("customer_id", "seller_id", week_end("order_purchase_timestamp").alias("week_end"))
    rows = rows.join(shoppers.select("customer_id", "customer_unique_id"), "customer_id", "left")
    weeks = rows.groupBy("week_end").agg(F.theta_sketch_agg("customer_unique_id", SKETCH).alias("customers"),
                                         F.theta_sketch_agg("seller_id", SKETCH).alias("sellers"))
    return week_span(weeks, []).join(weeks, "week_end", "left")


def active_in_windows(sketches: DataFrame) -> DataFrame:
    """Customers and sellers active in the 4 and 13 weeks up to each week, and customers who also were in the 13 weeks before.

    Answered from the saved ``weekly_sketches`` alone; each is sent to the windows that it lies in.
    """
    ages = F.explode(F.sequence(F.lit(0), F.lit(25))).alias("age")
    seen = sketches.select("week_end", "customers", "sellers", ages).withColumn("week_end", F.date_add("week_end", F.col("age") * 7))

    def union(column: str, first: int, last: int) -> Column:
        return F.theta_union_agg(F.when(F.col("age").between(first, last), F.col(column)), SKETCH)
    windows = seen.groupBy("week_end").agg(union("customers", 0, 3).alias("c4"), union("customers", 0, 12).alias("c13"),
                                           union("customers", 13, 25).alias("before"), union("sellers", 0, 12).alias("s13"))

    def count(sketch: Column | str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double")
    return sketches.select("week_end").join(windows, "week_end").select(
        "week_end", count("c4").alias("customers_4w"), count("c13").alias("customers_13w"),
        count(F.theta_intersection("c13", "before")).alias("returning_13w"), count("s13").alias("sellers_13w"))


# ---- reference SQL -------------------------------------------------------------------------

PRODUCT_PRICE_MOVES_SQL = f"""WITH {Q.MASTER_BASE_CTE},
r AS (SELECT *, {Q.week_end('order_purchase_timestamp')} AS week_end FROM master_base),
n AS (SELECT product_id, week_end, price, row_number() OVER o AS i, count(*) OVER (PARTITION BY product_id, week_end) AS n
      FROM r WINDOW o AS (PARTITION BY product_id, week_end ORDER BY order_purchase_timestamp, order_id, order_item_id)),
w AS (SELECT product_id, week_end, max(n) AS units, max(price) FILTER (WHERE i = 1) AS opening_price, max(price) FILTER (WHERE i = n) AS closing_price
      FROM n GROUP BY ALL),
p AS (SELECT *, lag(closing_price) OVER (PARTITION BY product_id ORDER BY week_end) AS p FROM w)
SELECT product_id, week_end, units, opening_price, closing_price, 100.0 * (opening_price - p) / nullif(p, 0) AS change_percent FROM p"""

WORKING_DAY_LEAD_TIME_SQL = f"""WITH {Q.MASTER_BASE_CTE},
o AS (SELECT DISTINCT order_id, customer_state AS s, CAST(order_purchase_timestamp AS DATE) AS p, CAST(order_delivered_customer_date AS DATE) AS d,
             CAST(order_estimated_delivery_date AS DATE) AS e FROM master_base),
day AS (SELECT CAST(unnest(generate_series((SELECT min(least(p, d, e)) FROM o), (SELECT max(greatest(p, d, e)) FROM o), INTERVAL 1 DAY)) AS DATE) AS t),
work AS (SELECT t, strftime(t, '%m-%d') AS md FROM day WHERE isodow(t) < 6 AND t NOT IN (SELECT CAST(hdate AS DATE) FROM hol WHERE hdate IS NOT NULL))
SELECT order_id, s AS customer_state, count(*) FILTER (WHERE t > p AND t <= d) AS working_days,
       CASE WHEN e IS NOT NULL THEN count(*) FILTER (WHERE t > p AND t <= e) END AS promised_working_days,
       CASE WHEN e IS NOT NULL THEN count(*) FILTER (WHERE t > e AND t <= d) END AS late_working_days
FROM o LEFT JOIN work ON t > least(p, e) AND t <= greatest(d, e)
     AND coalesce(s || ' ' || md NOT IN ('SP 07-09', 'RJ 04-23', 'RS 09-20'), true)
GROUP BY order_id, s, p, d, e"""


ACTIVE_CUSTOMER_WINDOWS_SQL = f"""WITH {Q.MASTER_BASE_CTE},
r AS (SELECT DISTINCT {Q.week_end('order_purchase_timestamp')} AS w, customer_unique_id AS c, seller_id AS s
      FROM master_base LEFT JOIN shoppers USING (customer_id)),
weeks AS (SELECT CAST(unnest(generate_series((SELECT min(w) FROM r), (SELECT max(w) FROM r), INTERVAL 7 DAY)) AS DATE) AS week_end),
a AS (SELECT week_end, c, s, date_diff('day', w, week_end) // 7 AS age FROM weeks JOIN r ON w <= week_end AND w > week_end - INTERVAL 182 DAY),
p AS (SELECT week_end, c, min(age) < 13 AND max(age) > 12 AS back FROM a WHERE c IS NOT NULL GROUP BY ALL)
SELECT week_end, CAST(count(DISTINCT c) FILTER (WHERE age < 4) AS DOUBLE) AS customers_4w, CAST(count(DISTINCT c) FILTER (WHERE age < 13) AS DOUBLE) AS customers_13w,
       CAST((SELECT count(*) FROM p WHERE p.week_end = weeks.week_end AND back) AS DOUBLE) AS returning_13w,
       CAST(count(DISTINCT s) FILTER (WHERE age < 13) AS DOUBLE) AS sellers_13w
FROM weeks LEFT JOIN a USING (week_end) GROUP BY week_end"""
