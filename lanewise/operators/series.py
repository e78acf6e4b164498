"""Weekly demand series as long panels ``(keys..., week_end, y)``.

Every operator takes ``keys`` (possibly empty) and partitions its windows by them, so one call
handles any number of series; the single national series is the panel without keys. Per-series
statistics are computed with partitioned window aggregates rather than joins, so an empty key
list never turns into a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanewise.functions import sqltext as Q
from lanewise.functions.timefx import week_end

DEFAULT_START = "2017-01-01"
DEFAULT_END = "2018-05-20"


def _week():
    return F.expr("interval 7 days")


def _w(keys, order="week_end"):
    return Window.partitionBy(*keys).orderBy(order)


def weekly_counts(master: DataFrame, keys: list[str] = (), ts: str = "order_purchase_timestamp",
                  id_col: str = "order_id", out: str = "order_count") -> DataFrame:
    """Distinct ids per key and Monday..Sunday week (labelled by its Sunday); rows with null keys drop."""
    keys = list(keys)
    x = master
    for k in keys:
        x = x.filter(F.col(k).isNotNull())
    return x.groupBy(*keys, week_end(ts).alias("week_end")).agg(F.countDistinct(id_col).alias(out))


def week_span(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every week from each key's first to last week (a per-key aggregate, exploded)."""
    keys = list(keys)
    return (df.groupBy(*keys).agg(F.min("week_end").alias("_a"), F.max("week_end").alias("_b"))
            .select(*keys, F.explode(F.sequence("_a", "_b", _week())).alias("week_end")))


def gap_fill(df: DataFrame, keys: list[str], fill: dict[str, object]) -> DataFrame:
    """Insert missing weeks of each series (own span) with the given fill values."""
    keys = list(keys)
    full = week_span(df, keys).join(df, [*keys, "week_end"], "left")
    return full.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in fill.items()})


def cut(df: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Keep weeks with start <= week_end <= end (None = open)."""
    c = F.lit(True)
    if start is not None:
        c = c & (F.col("week_end") >= F.to_date(F.lit(str(start))))
    if end is not None:
        c = c & (F.col("week_end") <= F.to_date(F.lit(str(end))))
    return df.filter(c)


def weekly_series(master: DataFrame, keys: list[str] = (), start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Gap-filled weekly distinct-order counts, cut to the study window."""
    counts = weekly_counts(master, keys)
    return cut(gap_fill(counts, keys, {"order_count": 0}), start, end) \
        .withColumn("order_count", F.col("order_count").cast("bigint"))


BUSINESS_COLUMNS = ["active_sellers", "active_customers", "product_variety", "gmv", "avg_basket_size",
                    "avg_price", "avg_freight_value"]


def weekly_business(master: DataFrame) -> DataFrame:
    """Weekly activity (every week from first to last, empty weeks 0 in every column)."""
    from lanewise.operators.fusion import weekly_activity
    wk = weekly_activity(master)
    filled = gap_fill(wk, [], {c: 0 for c in BUSINESS_COLUMNS[:3]} | {c: 0.0 for c in BUSINESS_COLUMNS[3:]})
    return filled.select("week_end", *[F.col(c).cast("bigint") for c in BUSINESS_COLUMNS[:3]],
                         *[F.col(c).cast("double") for c in BUSINESS_COLUMNS[3:]])


def as_y(series: DataFrame, value: str = "order_count") -> DataFrame:
    return series.withColumn("y", F.col(value).cast("double"))


def lag_features(series: DataFrame, keys: list[str] = (), lags=(1, 2, 3), y: str = "y") -> DataFrame:
    """y with its values k weeks earlier; rows lacking any lag are dropped."""
    w = _w(keys)
    x = series.withColumns({f"lag_{k}": F.lag(y, k).over(w) for k in lags})
    return x.dropna(subset=[f"lag_{k}" for k in lags])


def differences(series: DataFrame, keys: list[str] = (), y: str = "y") -> DataFrame:
    """First and second differences and the series restored from first value + running sum."""
    w = _w(keys)
    x = series.withColumn("diff1", F.col(y) - F.lag(y, 1).over(w))
    x = x.withColumn("diff2", F.col("diff1") - F.lag("diff1", 1).over(w))
    first = F.first(y).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    run = F.sum(F.coalesce("diff1", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return x.withColumn("restored", first + run)


def sliding_windows(series: DataFrame, keys: list[str] = (), n: int = 8, y: str = "y") -> DataFrame:
    """The n preceding values (oldest first) as ``history`` and this week's value as ``target``."""
    hist = F.collect_list(y).over(_w(keys).rowsBetween(-n, -1))
    x = series.withColumn("history", hist).withColumn("target", F.col(y))
    return x.filter(F.size("history") == n)


def chrono_split(series: DataFrame, keys: list[str] = (), test: int = 12, val: int = 0) -> DataFrame:
    """Label the last ``test`` weeks 'test', the ``val`` before them 'val', the rest 'train'."""
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("week_end")))
    return series.withColumn("_rn", rn).withColumn(
        "split", F.when(F.col("_rn") <= test, "test").when(F.col("_rn") <= test + val, "val")
        .otherwise("train")).drop("_rn")


def future_weeks(last: Column, h: int) -> Column:
    """Array of the h Sundays after ``last``."""
    return F.sequence(F.date_add(last, 7), F.date_add(last, 7 * h), _week())


def naive_forecast(series: DataFrame, keys: list[str] = (), h: int = 12, y: str = "y") -> DataFrame:
    """History rows plus h forecast rows repeating the last observed value."""
    keys = list(keys)
    hist = series.select(*keys, F.col("week_end").alias("date"), F.col(y).cast("double").alias("order_count"),
                         F.lit("History").alias("type"))
    last = series.groupBy(*keys).agg(F.max("week_end").alias("_l"), F.max_by(y, "week_end").alias("_v"))
    fc = last.select(*keys, F.explode(future_weeks(F.col("_l"), h)).alias("date"),
                     F.col("_v").cast("double").alias("order_count"), F.lit("Forecast").alias("type"))
    return hist.unionByName(fc)


def minmax_scale(split: DataFrame, keys: list[str] = (), y: str = "y") -> DataFrame:
    """Scale to 0..1 with bounds from the train rows of each series."""
    w = Window.partitionBy(*keys)
    lo = F.min(F.when(F.col("split") == "train", F.col(y))).over(w)
    hi = F.max(F.when(F.col("split") == "train", F.col(y))).over(w)
    x = split.withColumns({"_lo": lo, "_hi": hi})
    scaled = F.when(F.col("_hi") == F.col("_lo"), F.col(y) - F.col("_lo")) \
        .otherwise((F.col(y) - F.col("_lo")) / (F.col("_hi") - F.col("_lo")))
    return x.withColumn("scaled", scaled).drop("_lo", "_hi")


def multivariate_panel(business: DataFrame, orders: DataFrame, start=DEFAULT_START) -> DataFrame:
    """Weekly features + orders from ``start``, last week dropped, peak flag, log1p and difference."""
    x = business.join(orders, "week_end", "left").withColumn(
        "order_count", F.coalesce(F.col("order_count"), F.lit(0)))
    x = x.filter(F.col("week_end") >= F.to_date(F.lit(start)))
    everyone = Window.partitionBy()  # one row per week of one series: bounded by the calendar
    x = x.withColumn("_last", F.max("week_end").over(everyone)).filter(F.col("week_end") < F.col("_last"))
    peak = F.row_number().over(Window.orderBy(F.desc("order_count"), F.asc("week_end")))
    x = x.withColumn("black_friday_peak", F.when(peak == 1, 1).otherwise(0))
    cols = BUSINESS_COLUMNS + ["order_count"]
    w = Window.orderBy("week_end")
    x = x.withColumns({c: F.log1p(F.col(c).cast("double")) for c in cols})
    x = x.withColumns({c: F.col(c) - F.lag(c, 1).over(w) for c in cols})
    return x.filter(F.col("order_count").isNotNull()).select("week_end", *cols, "black_friday_peak")


def acf(series: DataFrame, keys: list[str] = (), nlags: int = 26, y: str = "y") -> DataFrame:
    """Autocorrelation at lags 0..nlags per series, in one windowed pass (no self-join)."""
    keys = list(keys)
    w = _w(keys)
    m = F.avg(y).over(Window.partitionBy(*keys))
    x = series.withColumn("_d", F.col(y) - m)
    x = x.withColumns({f"_l{k}": F.lead("_d", k).over(w) for k in range(nlags + 1)})
    g = x.groupBy(*keys).agg(F.sum(F.col("_d") * F.col("_d")).alias("_den"),
                             *[F.sum(F.col("_d") * F.col(f"_l{k}")).alias(f"_n{k}") for k in range(nlags + 1)])
    lagged = F.explode(F.array(*[F.struct(F.lit(k).alias("lag"), F.col(f"_n{k}").alias("n"))
                                 for k in range(nlags + 1)])).alias("p")
    g = g.select(*keys, "_den", lagged)
    return g.select(*keys, F.col("p.lag").cast("int").alias("lag"),
                    F.when(F.col("_den") != 0, F.col("p.n") / F.col("_den")).alias("acf"))


def forecast_metrics(df: DataFrame, keys: list[str], actual: str = "actual", predicted: str = "forecast") -> DataFrame:
    """MAE, RMSE and MAPE (percent, weeks with actual != 0) over rows where both values exist; nulls if none has."""
    err = F.nanvl(F.col(actual).cast("double"), F.lit(None)) - F.nanvl(F.col(predicted).cast("double"), F.lit(None))
    return df.groupBy(*keys).agg(
        F.count(err).alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (F.lit(100.0) * F.avg(F.when(F.col(actual) != 0, F.abs(err) / F.abs(F.col(actual))))).alias("mape"))


def naive_backtest(split: DataFrame, keys: list[str] = (), y: str = "y") -> DataFrame:
    """Predict every test week with the last train value; one metrics row per series."""
    keys = list(keys)
    w = Window.partitionBy(*keys)
    last_train = F.max_by(F.when(F.col("split") == "train", F.col(y)),
                          F.when(F.col("split") == "train", F.col("week_end"))).over(w)
    x = split.withColumn("forecast", last_train).filter(F.col("split") == "test") \
        .withColumn("actual", F.col(y)).withColumn("model", F.lit("naive"))
    m = forecast_metrics(x, [*keys, "model"])
    return m.select(*keys, "model", "n_test", "mae", "rmse", "mape")


def sundays(start: str, end: str) -> list[dt.date]:
    """Sundays in [start, end] (driver-side helper for tests and parameters)."""
    a = dt.date.fromisoformat(start)
    a += dt.timedelta(days=(6 - a.weekday()) % 7)
    out = []
    while a <= dt.date.fromisoformat(end):
        out.append(a)
        a += dt.timedelta(days=7)
    return out


# ---- reference SQL -------------------------------------------------------------------------

_WEEKLY_CTE = f"""{Q.MASTER_BASE_CTE},
wc AS (SELECT {Q.week_end('order_purchase_timestamp')} AS week_end, count(DISTINCT order_id) AS c
       FROM master_base GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(week_end) FROM wc), (SELECT max(week_end) FROM wc),
                                            INTERVAL 7 DAY)) AS DATE) AS week_end),
ws AS (SELECT cal.week_end, coalesce(wc.c, 0) AS order_count FROM cal LEFT JOIN wc ON cal.week_end = wc.week_end
       WHERE cal.week_end BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'),
wy AS (SELECT week_end, CAST(order_count AS DOUBLE) AS y FROM ws)"""

WEEKLY_SERIES_SQL = f"WITH {_WEEKLY_CTE} SELECT week_end, order_count FROM ws"

WEEKLY_SERIES_BY_STATE_SQL = f"""WITH {Q.MASTER_BASE_CTE},
wc AS (SELECT customer_state, {Q.week_end('order_purchase_timestamp')} AS week_end, count(DISTINCT order_id) AS c
       FROM master_base WHERE customer_state IS NOT NULL GROUP BY 1, 2),
span AS (SELECT customer_state, min(week_end) AS a, max(week_end) AS b FROM wc GROUP BY 1),
cal AS (SELECT customer_state, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS week_end FROM span)
SELECT cal.customer_state, cal.week_end, coalesce(wc.c, 0) AS order_count
FROM cal LEFT JOIN wc ON cal.customer_state = wc.customer_state AND cal.week_end = wc.week_end
WHERE cal.week_end BETWEEN DATE '{DEFAULT_START}' AND DATE '{DEFAULT_END}'"""

_BUSINESS_CTE = f"""{Q.MASTER_BASE_CTE},
wk AS (SELECT {Q.week_end('order_purchase_timestamp')} AS week_end,
              count(DISTINCT seller_id) AS active_sellers, count(DISTINCT customer_id) AS active_customers,
              count(DISTINCT product_id) AS product_variety, sum(price) AS gmv,
              avg(order_item_id) AS avg_basket_size, avg(price) AS avg_price,
              avg(freight_value) AS avg_freight_value, count(DISTINCT order_id) AS order_count
       FROM master_base GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series((SELECT min(week_end) FROM wk), (SELECT max(week_end) FROM wk),
                                            INTERVAL 7 DAY)) AS DATE) AS week_end),
wb AS (SELECT cal.week_end, coalesce(active_sellers, 0) AS active_sellers,
              coalesce(active_customers, 0) AS active_customers, coalesce(product_variety, 0) AS product_variety,
              coalesce(gmv, 0.0) AS gmv, coalesce(avg_basket_size, 0.0) AS avg_basket_size,
              coalesce(avg_price, 0.0) AS avg_price, coalesce(avg_freight_value, 0.0) AS avg_freight_value,
              coalesce(order_count, 0) AS order_count
       FROM cal LEFT JOIN wk ON cal.week_end = wk.week_end)"""

WEEKLY_BUSINESS_SQL = f"""WITH {_BUSINESS_CTE}
SELECT week_end, active_sellers, active_customers, product_variety, gmv, avg_basket_size, avg_price,
       avg_freight_value FROM wb"""

LAG_FEATURES_SQL = f"""WITH {_WEEKLY_CTE},
l AS (SELECT week_end, y, lag(y, 1) OVER w AS lag_1, lag(y, 2) OVER w AS lag_2, lag(y, 3) OVER w AS lag_3
      FROM wy WINDOW w AS (ORDER BY week_end))
SELECT * FROM l WHERE lag_3 IS NOT NULL"""

SERIES_DIFFERENCES_SQL = f"""WITH {_WEEKLY_CTE},
d AS (SELECT week_end, y, y - lag(y) OVER (ORDER BY week_end) AS diff1 FROM wy)
SELECT week_end, y, diff1, diff1 - lag(diff1) OVER (ORDER BY week_end) AS diff2,
       first(y) OVER (ORDER BY week_end ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         + sum(coalesce(diff1, 0)) OVER (ORDER BY week_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS restored
FROM d"""

SLIDING_WINDOWS_SQL = f"""WITH {_WEEKLY_CTE},
s AS (SELECT week_end, list(y) OVER (ORDER BY week_end ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS history,
             y AS target FROM wy)
SELECT * FROM s WHERE len(history) = 8"""

_SPLIT_CTE = f"""{_WEEKLY_CTE},
sp AS (SELECT week_end, y, CASE WHEN row_number() OVER (ORDER BY week_end DESC) <= 12 THEN 'test' ELSE 'train' END
              AS split FROM wy)"""

CHRONO_SPLIT_SQL = f"WITH {_SPLIT_CTE} SELECT * FROM sp"

NAIVE_FORECAST_SQL = f"""WITH {_WEEKLY_CTE},
last AS (SELECT max(week_end) AS l, arg_max(y, week_end) AS v FROM wy)
SELECT week_end AS date, y AS order_count, 'History' AS type FROM wy
UNION ALL
SELECT CAST(l + INTERVAL (7 * i) DAY AS DATE), v, 'Forecast' FROM last, range(1, 13) t(i)"""

MINMAX_SCALE_SQL = f"""WITH {_SPLIT_CTE},
b AS (SELECT min(y) AS lo, max(y) AS hi FROM sp WHERE split = 'train')
SELECT week_end, y, split, CASE WHEN hi = lo THEN y - lo ELSE (y - lo) / (hi - lo) END AS scaled FROM sp, b"""

MULTIVARIATE_PANEL_SQL = f"""WITH {_BUSINESS_CTE},
k AS (SELECT * FROM wb WHERE week_end >= DATE '{DEFAULT_START}'),
k2 AS (SELECT * FROM k WHERE week_end < (SELECT max(week_end) FROM k)),
f AS (SELECT *, CASE WHEN row_number() OVER (ORDER BY order_count DESC, week_end) = 1 THEN 1 ELSE 0 END AS peak
      FROM k2),
d AS (SELECT week_end,
  ln(1 + active_sellers) - lag(ln(1 + active_sellers)) OVER w AS active_sellers,
  ln(1 + active_customers) - lag(ln(1 + active_customers)) OVER w AS active_customers,
  ln(1 + product_variety) - lag(ln(1 + product_variety)) OVER w AS product_variety,
  ln(1 + gmv) - lag(ln(1 + gmv)) OVER w AS gmv,
  ln(1 + avg_basket_size) - lag(ln(1 + avg_basket_size)) OVER w AS avg_basket_size,
  ln(1 + avg_price) - lag(ln(1 + avg_price)) OVER w AS avg_price,
  ln(1 + avg_freight_value) - lag(ln(1 + avg_freight_value)) OVER w AS avg_freight_value,
  ln(1 + order_count) - lag(ln(1 + order_count)) OVER w AS order_count,
  CAST(peak AS INTEGER) AS black_friday_peak
  FROM f WINDOW w AS (ORDER BY week_end))
SELECT * FROM d WHERE order_count IS NOT NULL"""

ACF_SQL = f"""WITH {_WEEKLY_CTE},
x AS (SELECT row_number() OVER (ORDER BY week_end) AS t, y - avg(y) OVER () AS d FROM wy),
den AS (SELECT sum(d * d) AS s FROM x),
lags AS (SELECT CAST(k AS INTEGER) AS lag FROM range(0, 27) r(k))
SELECT lags.lag, CASE WHEN den.s <> 0 THEN (SELECT sum(a.d * b.d) FROM x a JOIN x b ON b.t = a.t + lags.lag) / den.s END
       AS acf
FROM lags, den"""

BACKTEST_NAIVE_METRICS_SQL = f"""WITH {_SPLIT_CTE},
p AS (SELECT arg_max(y, week_end) AS v FROM sp WHERE split = 'train'),
t AS (SELECT y AS a, p.v AS f FROM sp, p WHERE split = 'test')
SELECT 'naive' AS model, count(*) AS n_test, avg(abs(a - f)) AS mae, sqrt(avg((a - f) * (a - f))) AS rmse,
       100.0 * avg(CASE WHEN a <> 0 THEN abs(a - f) / abs(a) END) AS mape FROM t"""
