"""National holiday calendar computed from its rules, for the years the order data spans.

The holiday extract normally comes from a public-holiday service. The same national calendar can
be computed instead: holidays on fixed dates plus the movable feasts counted from Easter Sunday,
which is found with the Gregorian computus (Meeus/Jones/Butcher) as integer arithmetic on a year
column. The calendar is one row per (year, rule): it grows with the years covered, not the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.timefx import parse_day, parse_ts

# Brazilian national holidays on fixed dates: (month, day, local name, English name, first year if not long ago).
FIXED_HOLIDAYS = [
    (1, 1, "Ano Novo", "New Year"),
    (4, 21, "Dia do Herói Nacional", "National Hero Day"),
    (5, 1, "Dia do Trabalho", "Labour Day"),
    (9, 7, "Independência", "Independence Day"),
    (10, 12, "Dia da Padroeira", "Patron Saint Day"),
    (11, 2, "Finados", "All Souls' Day"),
    (11, 15, "Dia da República", "Republic Day"),
    (12, 25, "Natal", "Christmas Day"),
    (11, 20, "Dia da Consciência Negra", "Black Awareness Day", 2024),
]

# Brazilian national holidays that move with Easter: (days from Easter Sunday, local, English name).
EASTER_HOLIDAYS = [
    (-48, "Carnaval", "Carnival"),
    (-47, "Carnaval", "Carnival"),
    (-2, "Sexta-feira Santa", "Good Friday"),
    (0, "Páscoa", "Easter Sunday"),
    (60, "Corpus Christi", "Corpus Christi"),
]


def easter_sunday(year) -> Column:
    """Date of Easter Sunday in the Gregorian calendar for an integer year column."""
    y = F.col(year) if isinstance(year, str) else year

    def div(a, b):
        return F.floor(a / F.lit(b)).cast("int")

    a = F.pmod(y, F.lit(19))
    b, c = div(y, 100), F.pmod(y, F.lit(100))
    d, e = div(b, 4), F.pmod(b, F.lit(4))
    f = div(b + 8, 25)
    g = div(b - f + 1, 3)
    h = F.pmod(19 * a + b - d - g + 15, F.lit(30))
    i, k = div(c, 4), F.pmod(c, F.lit(4))
    ell = F.pmod(32 + 2 * e + 2 * i - h - k, F.lit(7))
    m = div(a + 11 * h + 22 * ell, 451)
    n = h + ell - 7 * m + 114
    return F.make_date(y, div(n, 31), F.pmod(n, F.lit(31)) + 1)


def _rules() -> Column:
    """All rules as one literal array of structs (14 entries)."""
    fixed = [F.struct(F.lit(mo).alias("month"), F.lit(dd).alias("day"), F.lit(None).cast("int").alias("offset"),
                      F.lit(loc).alias("localName"), F.lit(en).alias("name"), F.lit(since[0] if since else 1).alias("since"))
             for mo, dd, loc, en, *since in FIXED_HOLIDAYS]
    movable = [F.struct(F.lit(None).cast("int").alias("month"), F.lit(None).cast("int").alias("day"),
                        F.lit(off).alias("offset"), F.lit(loc).alias("localName"), F.lit(en).alias("name"), F.lit(1).alias("since"))
               for off, loc, en in EASTER_HOLIDAYS]
    return F.array(*fixed, *movable)


def national_holidays(years: DataFrame, year_col: str = "year") -> DataFrame:
    """Holiday rows ``(date 'yyyy-MM-dd', localName, name)`` for every year in ``years``.

    The same layout as the holiday extract, so the result can stand in for it.
    """
    r = F.col("r")
    day = F.when(r["offset"].isNull(), F.make_date(F.col(year_col), r["month"], r["day"])) \
        .otherwise(F.date_add(easter_sunday(year_col), r["offset"]))
    return (years.select(F.col(year_col).cast("int").alias(year_col)).distinct()
            .select(year_col, F.explode(_rules()).alias("r")).filter(F.col(year_col) >= r["since"])
            .select(F.date_format(day, "yyyy-MM-dd").alias("date"), r["localName"].alias("localName"),
                    r["name"].alias("name")))


def order_years(purchases: DataFrame) -> DataFrame:
    """Every calendar year from the first purchase to the last purchase, delivery or estimate.

    One global aggregate (partial per task, then one row), then one row per year.
    """
    times = [parse_ts(c) for c in ("order_purchase_timestamp", "order_delivered_customer_date",
                                   "order_estimated_delivery_date")]
    span = purchases.agg(F.min(F.year(times[0])).alias("lo"),
                         F.max(F.greatest(*[F.year(t) for t in times])).alias("hi"))
    return (span.filter(F.col("lo").isNotNull())
            .select(F.explode(F.sequence("lo", "hi")).alias("year")))


def reconcile(computed: DataFrame, listed: DataFrame, years: DataFrame) -> DataFrame:
    """Computed calendar next to the holiday extract for the same years.

    Rows are matched on (date, name); ``computed`` / ``listed`` tell which side holds each row.
    Repeated rows of the extract count once; extract rows with unreadable dates are left out.
    """
    table = (listed.select(F.date_format(parse_day("date"), "yyyy-MM-dd").alias("date"), "localName", "name")
             .filter(F.col("date").isNotNull()).distinct()
             .join(F.broadcast(years), F.year(F.to_date("date")) == years["year"], "left_semi")
             .withColumn("listed", F.lit(True)))
    calc = computed.withColumn("computed", F.lit(True))
    out = calc.join(table, ["date", "name"], "full")
    return out.select(
        "date", F.coalesce(calc["localName"], table["localName"]).alias("localName"), "name",
        F.coalesce("computed", F.lit(False)).alias("computed"),
        F.coalesce("listed", F.lit(False)).alias("listed"))


# ---- reference SQL -------------------------------------------------------------------------

def _rules_values() -> str:
    def q(s):
        return "'" + s.replace("'", "''") + "'"
    rows = [f"({mo}, {dd}, NULL, {q(loc)}, {q(en)}, {since[0] if since else 1})" for mo, dd, loc, en, *since in FIXED_HOLIDAYS]
    rows += [f"(NULL, NULL, {off}, {q(loc)}, {q(en)}, 1)" for off, loc, en in EASTER_HOLIDAYS]
    return ",\n  ".join(rows)


def _holiday_calendar_sql() -> str:
    from lanewise.functions.sqltext import ts
    return f"""WITH o AS (
  SELECT {ts('order_purchase_timestamp')} AS p, {ts('order_delivered_customer_date')} AS d,
         {ts('order_estimated_delivery_date')} AS e FROM purchases),
span AS (SELECT min(year(p)) AS lo, max(greatest(year(p), year(d), year(e))) AS hi FROM o),
years AS (SELECT unnest(range(lo, hi + 1)) AS y FROM span WHERE lo IS NOT NULL),
c1 AS (SELECT y, y % 19 AS a, y // 100 AS b, y % 100 AS c FROM years),
c2 AS (SELECT *, b // 4 AS d, b % 4 AS e, (b + 8) // 25 AS f FROM c1),
c3 AS (SELECT *, (b - f + 1) // 3 AS g, c // 4 AS i, c % 4 AS k FROM c2),
c4 AS (SELECT *, (19 * a + b - d - g + 15) % 30 AS h FROM c3),
c5 AS (SELECT *, (32 + 2 * e + 2 * i - h - k) % 7 AS l FROM c4),
c6 AS (SELECT *, (a + 11 * h + 22 * l) // 451 AS m FROM c5),
easter AS (SELECT y, make_date(y, (h + l - 7 * m + 114) // 31, (h + l - 7 * m + 114) % 31 + 1) AS es FROM c6),
rules(month, day, off, localName, name, since) AS (VALUES
  {_rules_values()}),
calc AS (
  SELECT strftime(CASE WHEN off IS NULL THEN make_date(y, month, day) ELSE es + off END, '%Y-%m-%d') AS date,
         localName, name
  FROM easter JOIN rules ON y >= since),
tab AS (
  SELECT DISTINCT strftime(CASE WHEN regexp_full_match(date, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
                                THEN try_strptime(date, '%Y-%m-%d') END, '%Y-%m-%d') AS date, localName, name
  FROM holidays),
tab_y AS (SELECT * FROM tab WHERE date IS NOT NULL AND year(CAST(date AS DATE)) IN (SELECT y FROM years))
SELECT coalesce(c.date, t.date) AS date, coalesce(c.localName, t.localName) AS localName,
       coalesce(c.name, t.name) AS name, c.date IS NOT NULL AS computed, t.date IS NOT NULL AS listed
FROM calc c FULL JOIN tab_y t ON c.date = t.date AND c.name = t.name"""


HOLIDAY_CALENDAR_SQL = _holiday_calendar_sql()
