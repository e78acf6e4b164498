"""Exploration profiles: merged item rows, delivery statistics, review shares, null and numeric profiles,
customer boards, order/review attachment and order validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import sqltext as Q
from lanewise.functions.stats import exact_quantiles, value_histogram
from lanewise.functions.timefx import TS_PATTERN, fractional_days, parse_ts
from lanewise.operators.fusion import ORDER_TIMES, coerce_order_times


def explore_rows(orders: DataFrame, lines: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Lines joined to their order and customer (both inner), then to each review of the order (left).

    Inputs are copy-free (see ``lanewise.sources.tables.read_distinct``) and ``orders`` carries
    parsed timestamps. An order with two reviews contributes its lines twice, as the exploration
    tables count them. Orders are joined to customers first (order grain), then to lines and
    reviews on ``order_id`` so both of the latter share one hash partitioning.
    """
    o = orders.join(customers.select("customer_id", "customer_unique_id", "customer_state"),
                    "customer_id", "inner")
    r = reviews.select("order_id", "review_id", "review_score")
    return lines.join(o, "order_id", "inner").join(r, "order_id", "left")


def with_delivery_measures(rows: DataFrame) -> DataFrame:
    """delivery_days (fractional), late flag (delay > 0, false when a time is missing)."""
    delay = fractional_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return rows.withColumns({
        "delivery_days": fractional_days("order_delivered_customer_date", "order_purchase_timestamp"),
        "late": F.coalesce(delay > 0, F.lit(False)),
    })


def monthly_gmv(rows: DataFrame) -> DataFrame:
    """Per calendar month (month-end date), empty months included: distinct orders and GMV."""
    x = rows.filter(F.col("order_purchase_timestamp").isNotNull()) \
        .withColumn("month_end", F.last_day("order_purchase_timestamp"))
    g = x.groupBy("month_end").agg(F.countDistinct("order_id").alias("orders"),
                                   F.sum("price").alias("gmv"))
    cal = (g.agg(F.min("month_end").alias("a"), F.max("month_end").alias("b"))
           .filter(F.col("a").isNotNull())
           .select(F.explode(F.sequence(F.trunc("a", "month"), F.trunc("b", "month"),
                                        F.expr("interval 1 month"))).alias("m"))
           .select(F.last_day("m").alias("month_end")))
    out = cal.join(g, "month_end", "left")
    return out.select("month_end", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                      F.coalesce("gmv", F.lit(0.0)).alias("gmv"),
                      (F.coalesce("gmv", F.lit(0.0)) / F.lit(1e6)).alias("gmv_millions"))


def _delivery_stats(df: DataFrame, keys: list[str]) -> DataFrame:
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"),
                              F.avg("delivery_days").alias("avg_delivery_days"),
                              F.count_if("late").alias("_late"))
    return g.withColumn("late_rate_pct", F.try_divide(F.lit(100.0) * F.col("_late"), F.col("row_count"))) \
        .drop("_late")


def state_stats(rows: DataFrame) -> DataFrame:
    """Per state: rows, mean fractional delivery days, late share (all statuses in the denominator)."""
    return _delivery_stats(with_delivery_measures(rows), ["customer_state"])


def late_overview(rows: DataFrame) -> DataFrame:
    """Whole-table mean delivery days and late share."""
    return _delivery_stats(with_delivery_measures(rows), []).select(
        "row_count", "avg_delivery_days", "late_rate_pct")


def state_spotlight(rows: DataFrame, states=("SP", "RJ")) -> DataFrame:
    """State statistics for the listed states only (the filter is applied before aggregating)."""
    return state_stats(rows.filter(F.col("customer_state").isin(list(states))))


def review_distribution(rows: DataFrame) -> DataFrame:
    """Share of each review score among the rows; rows without a score are left out of the denominator."""
    g = rows.filter(F.col("review_score").isNotNull()).groupBy("review_score") \
        .agg(F.count(F.lit(1)).alias("row_count"))
    return g.withColumn("percent", F.lit(100.0) * F.col("row_count")
                        / F.sum("row_count").over(Window.partitionBy()))


def lead_by_score_box(rows: DataFrame) -> DataFrame:
    """Box-plot statistics of fractional delivery days per review score, exact and distributed."""
    x = with_delivery_measures(rows).filter(
        F.col("review_score").isNotNull() & F.col("delivery_days").isNotNull()) \
        .select("review_score", "delivery_days")
    hist = value_histogram(x, ["review_score"], "delivery_days")
    base = hist.groupBy("review_score").agg(F.max("n").alias("n"), (F.sum(F.col("v") * F.col("cnt")) / F.max("n")).alias("mean_days"))
    q = exact_quantiles(x, ["review_score"], "delivery_days", {"q1": 0.25, "median": 0.5, "q3": 0.75}, hist)
    fences = q.withColumns({"_iqr": F.col("q3") - F.col("q1")}).withColumns({
        "_lo": F.col("q1") - 1.5 * F.col("_iqr"), "_hi": F.col("q3") + 1.5 * F.col("_iqr")})
    # one row per score: a bounded parameter-sized table joined to the histogram
    h = hist.join(F.broadcast(fences.select("review_score", "_lo", "_hi")), "review_score")
    wh = h.groupBy("review_score").agg(
        F.min(F.when(F.col("v") >= F.col("_lo"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_hi"), F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < F.col("_lo")) | (F.col("v") > F.col("_hi")), F.col("cnt"))
              .otherwise(0)).cast("bigint").alias("outliers"))
    return base.join(q, "review_score").join(wh, "review_score").select(
        "review_score", "n", "mean_days", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count and share per column of every table (one aggregation pass per table), only > 0."""
    parts = []
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stack = F.expr("stack({}, {})".format(
            len(cols), ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols)))).alias("column_name", "null_count")
        parts.append(agg.select(F.lit(name).alias("table_name"), stack, "_rows"))
    u = reduce(DataFrame.unionByName, parts)
    return u.filter(F.col("null_count") > 0).select(
        "table_name", "column_name", "null_count",
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_percent"))


def describe_numeric(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles, max per numeric column, nulls ignored.

    Each table is unpivoted to (column, value) rows and all columns are described by one grouped
    aggregation; quartiles come from the value histogram (``lanewise.functions.stats``).
    """
    long = reduce(DataFrame.unionByName, [
        df.select(F.lit(name).alias("table_name"), F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols
        ])).alias("kv")).select("table_name", "kv.column_name", "kv.value")
        for name, (df, cols) in tables.items()])
    keys = ["table_name", "column_name"]
    base = long.groupBy(*keys).agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    q = exact_quantiles(long, keys, "value", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return base.join(q, keys, "left").select(*keys, "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def order_frequency(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """How many persons placed exactly c orders, for each c."""
    per_person = (orders.select("order_id", "customer_id")
                  .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
                  .groupBy("customer_unique_id").agg(F.countDistinct("order_id").alias("order_count")))
    return per_person.groupBy("order_count").agg(F.count(F.lit(1)).alias("persons"))


def customer_board(orders: DataFrame, lines: DataFrame, customers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per person: orders, items, volume (price + freight) and mean review score.

    Lines and reviews are pre-aggregated to the order grain (map-side combine) before the
    order-grain joins, which share the ``order_id`` partitioning.
    """
    li = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("_items"),
                                       F.sum(F.col("price") + F.col("freight_value")).alias("_vol"))
    rv = reviews.groupBy("order_id").agg(F.sum("review_score").alias("_ss"),
                                         F.count("review_score").alias("_sc"))
    o = (orders.select("order_id", "customer_id")
         .join(customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
         .join(li, "order_id", "left").join(rv, "order_id", "left"))
    g = o.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.sum("_vol"), F.lit(0.0)).alias("volume"),
        F.sum("_ss").alias("_ss"), F.sum("_sc").alias("_sc"))
    return g.select("customer_unique_id", "orders", "items", "volume",
                    F.when(F.col("_sc") > 0, F.col("_ss") / F.col("_sc")).alias("avg_review_score"))


def left_join_spread(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``keys``, written so that a hot key on either side is split.

    Adaptive execution splits a skewed key on both sides of an inner join but only on the left
    side of a left outer join. So the matched rows come from an inner join, and the left rows
    without a partner from an anti join against the right side's distinct keys (de-duplicated
    map-side, so a hot right key sends one row per map task); the union is the left join.
    """
    matched = left.join(right, keys, "inner")
    unmatched = left.join(right.select(*keys).distinct(), keys, "left_anti")
    fill = {f.name: F.lit(None).cast(f.dataType) for f in right.schema.fields if f.name not in keys}
    return matched.unionByName(unmatched.withColumns(fill))


def order_reviews(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every order with each of its reviews; orders without a review keep one row with NULLs."""
    return left_join_spread(orders.select("order_id", "order_status"),
                            reviews.select("order_id", "review_id", "review_score", "review_creation_date"),
                            ["order_id"])


def fractional_delay(orders: DataFrame) -> DataFrame:
    """Per delivered order: delivery and delay in fractional days and a late flag."""
    o = orders.filter((F.col("order_status") == "delivered")
                      & F.col("order_purchase_timestamp").isNotNull()
                      & F.col("order_delivered_customer_date").isNotNull())
    delay = fractional_days("order_delivered_customer_date", "order_estimated_delivery_date")
    return o.select("order_id",
                    fractional_days("order_delivered_customer_date", "order_purchase_timestamp").alias("delivery_days"),
                    delay.alias("delay_days"),
                    F.coalesce(delay > 0, F.lit(False)).alias("is_late"))


def quarantine_checks(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per failing (order, check): bad timestamps per column, delivery before purchase,
    customer unknown. ``raw_orders`` are copy-free order headers with timestamps still as text."""
    bad = [F.when(F.col(c).isNotNull() & ~F.coalesce(F.col(c).rlike(TS_PATTERN) & parse_ts(c).isNotNull(),
                                                      F.lit(False)), F.lit(c))
           for c in ORDER_TIMES]
    ts_rows = (raw_orders.select("order_id", F.explode(F.filter(F.array(*bad), lambda v: v.isNotNull()))
                                 .alias("bad_column"))
               .select("order_id", F.lit("bad_timestamp").alias("reason"), "bad_column"))
    p = parse_ts("order_purchase_timestamp")
    d = parse_ts("order_delivered_customer_date")
    early = (raw_orders.filter(p.isNotNull() & d.isNotNull() & (d < p))
             .select("order_id", F.lit("delivered_before_purchase").alias("reason"),
                     F.lit(None).cast("string").alias("bad_column")))
    unknown = (raw_orders.join(customers.select("customer_id"), "customer_id", "left_anti")
               .select("order_id", F.lit("unknown_customer").alias("reason"),
                       F.lit(None).cast("string").alias("bad_column")))
    return ts_rows.unionByName(early).unionByName(unknown)


def passing_orders(raw_orders: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Typed order headers of the orders that passed every check."""
    return coerce_order_times(raw_orders.join(quarantine.select("order_id"), "order_id", "left_anti"))


# ---- reference SQL -------------------------------------------------------------------------

_EXPLORE_MEASURES = f"""{Q.EXPLORE_CTE},
em AS (
  SELECT *, {Q.frac_days('order_delivered_customer_date', 'order_purchase_timestamp')} AS delivery_days,
         coalesce({Q.frac_days('order_delivered_customer_date', 'order_estimated_delivery_date')} > 0, false) AS late
  FROM explore
)"""

MONTHLY_GMV_SQL = f"""WITH {Q.EXPLORE_CTE},
g AS (SELECT last_day(order_purchase_timestamp) AS month_end, count(DISTINCT order_id) AS orders,
             sum(price) AS gmv FROM explore WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT last_day(unnest(generate_series(date_trunc('month', (SELECT min(month_end) FROM g)),
                 date_trunc('month', (SELECT max(month_end) FROM g)), INTERVAL 1 MONTH))) AS month_end)
SELECT CAST(cal.month_end AS DATE) AS month_end, coalesce(orders, 0) AS orders, coalesce(gmv, 0.0) AS gmv,
       coalesce(gmv, 0.0) / 1000000.0 AS gmv_millions
FROM cal LEFT JOIN g ON cal.month_end = g.month_end"""

STATE_STATS_SQL = f"""WITH {_EXPLORE_MEASURES}
SELECT customer_state, count(*) AS row_count, avg(delivery_days) AS avg_delivery_days,
       100.0 * count(*) FILTER (WHERE late) / count(*) AS late_rate_pct
FROM em GROUP BY customer_state"""

LATE_OVERVIEW_SQL = f"""WITH {_EXPLORE_MEASURES}
SELECT count(*) AS row_count, avg(delivery_days) AS avg_delivery_days,
       100.0 * count(*) FILTER (WHERE late) / count(*) AS late_rate_pct
FROM em"""

STATE_SPOTLIGHT_SQL = f"""WITH {_EXPLORE_MEASURES}
SELECT customer_state, count(*) AS row_count, avg(delivery_days) AS avg_delivery_days,
       100.0 * count(*) FILTER (WHERE late) / count(*) AS late_rate_pct
FROM em WHERE customer_state IN ('SP', 'RJ') GROUP BY customer_state"""

REVIEW_DISTRIBUTION_SQL = f"""WITH {Q.EXPLORE_CTE},
g AS (SELECT review_score, count(*) AS row_count FROM explore WHERE review_score IS NOT NULL GROUP BY 1)
SELECT review_score, row_count, 100.0 * row_count / sum(row_count) OVER () AS percent FROM g"""

LEAD_BY_SCORE_BOX_SQL = f"""WITH {_EXPLORE_MEASURES},
x AS (SELECT review_score, delivery_days AS v FROM em WHERE review_score IS NOT NULL AND delivery_days IS NOT NULL),
q AS (SELECT review_score, count(*) AS n, avg(v) AS mean_days,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM x GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.review_score, n, mean_days, q1, median, q3,
       min(v) FILTER (WHERE v >= lo) AS lower_whisker, max(v) FILTER (WHERE v <= hi) AS upper_whisker,
       count(*) FILTER (WHERE v < lo OR v > hi) AS outliers
FROM f JOIN x ON f.review_score = x.review_score
GROUP BY f.review_score, n, mean_days, q1, median, q3"""


def _null_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
        f"100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_percent FROM {table}" for c in cols)


def _null_profile_sql() -> str:
    from lanewise.sources.tables import SCHEMAS
    names = ["purchases", "order_lines", "shoppers", "catalog", "merchants", "reviews", "holidays",
             "term_dictionary"]
    body = " UNION ALL ".join(_null_sql(t, SCHEMAS[t].fieldNames()) for t in names)
    return f"SELECT * FROM ({body}) WHERE null_count > 0"


NULL_PROFILE_SQL = _null_profile_sql()

DESCRIBE_COLUMNS = {
    "order_lines": ["order_item_id", "price", "freight_value"],
    "catalog": ["product_name_lenght", "product_description_lenght", "product_photos_qty",
                "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"],
}

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, "
    f"quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM {t}"
    for t, cols in DESCRIBE_COLUMNS.items() for c in cols)

ORDER_FREQUENCY_SQL = """WITH p AS (SELECT DISTINCT order_id, customer_id FROM purchases),
per AS (SELECT s.customer_unique_id, count(DISTINCT p.order_id) AS c
        FROM p JOIN shoppers s ON p.customer_id = s.customer_id GROUP BY 1)
SELECT c AS order_count, count(*) AS persons FROM per GROUP BY c"""

CUSTOMER_BOARD_SQL = """WITH p AS (SELECT DISTINCT order_id, customer_id FROM purchases),
l AS (SELECT order_id, count(*) AS items, sum(price + freight_value) AS vol
      FROM (SELECT DISTINCT * FROM order_lines) GROUP BY 1),
r AS (SELECT order_id, sum(review_score) AS ss, count(review_score) AS sc
      FROM (SELECT DISTINCT * FROM reviews) GROUP BY 1)
SELECT s.customer_unique_id, count(*) AS orders, CAST(coalesce(sum(l.items), 0) AS BIGINT) AS items,
       coalesce(sum(l.vol), 0.0) AS volume,
       CASE WHEN sum(r.sc) > 0 THEN sum(r.ss) / sum(r.sc) END AS avg_review_score
FROM p JOIN shoppers s ON p.customer_id = s.customer_id
LEFT JOIN l ON l.order_id = p.order_id LEFT JOIN r ON r.order_id = p.order_id
GROUP BY s.customer_unique_id"""

ORDER_REVIEWS_SQL = """SELECT p.order_id, p.order_status, r.review_id, r.review_score, r.review_creation_date
FROM (SELECT DISTINCT order_id, order_status FROM purchases) p
LEFT JOIN (SELECT DISTINCT * FROM reviews) r ON r.order_id = p.order_id"""

FRACTIONAL_DELAY_SQL = f"""WITH {Q.ORDERS_CTE}
SELECT order_id,
       {Q.frac_days('order_delivered_customer_date', 'order_purchase_timestamp')} AS delivery_days,
       {Q.frac_days('order_delivered_customer_date', 'order_estimated_delivery_date')} AS delay_days,
       coalesce({Q.frac_days('order_delivered_customer_date', 'order_estimated_delivery_date')} > 0, false) AS is_late
FROM orders_t WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL"""

QUARANTINE_ORDERS_SQL = "WITH p AS (SELECT DISTINCT * FROM purchases) " + " UNION ALL ".join(
    [f"SELECT order_id, 'bad_timestamp' AS reason, '{c}' AS bad_column FROM p "
     f"WHERE {c} IS NOT NULL AND ({Q.ts(c)}) IS NULL" for c in ORDER_TIMES]
    + [f"SELECT order_id, 'delivered_before_purchase', NULL FROM p WHERE "
       f"({Q.ts('order_delivered_customer_date')}) < ({Q.ts('order_purchase_timestamp')})",
       "SELECT order_id, 'unknown_customer', NULL FROM p WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)"])
