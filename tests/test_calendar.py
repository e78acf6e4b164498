"""Computed national holiday calendar: Easter dates and agreement with the holiday extract."""

import datetime as dt

from pyspark.sql import functions as F

from lanewise.plans import etl
from lanewise.sources import holidays as calendar

from .conftest import data_dir


def test_easter_sunday_known_years(spark):
    known = {1818: "1818-03-22", 1943: "1943-04-25", 2000: "2000-04-23", 2016: "2016-03-27",
             2019: "2019-04-21", 2024: "2024-03-31", 2038: "2038-04-25", 2285: "2285-03-22"}
    df = spark.createDataFrame([(y,) for y in known], "year int")
    got = {r["year"]: r["e"].isoformat() for r in df.select("year", calendar.easter_sunday("year").alias("e")).collect()}
    assert got == known


def test_thirteen_holidays_per_year_fourteen_since_2024_and_one_easter(spark):
    years = spark.createDataFrame([(2017,), (2017,), (2030,)], "year int")
    rows = calendar.national_holidays(years).collect()
    assert len(rows) == 27
    easter = sorted(r["date"] for r in rows if r["name"] == "Easter Sunday")
    assert easter == ["2017-04-16", "2030-04-21"]
    for r in rows:
        dt.date.fromisoformat(r["date"])


def test_calendar_equals_holiday_extract(spark):
    """The extract is the public-holiday service's answer for 2016-2018; the rules give the same days."""
    out = etl.holiday_calendar(spark, data_dir("sf0.001"))
    rows = out.collect()
    assert rows and all(r["computed"] and r["listed"] for r in rows)
    years = {r["date"][:4] for r in rows}
    assert {"2016", "2017", "2018"} <= years


def test_years_follow_delivery_into_next_year(spark):
    p = spark.createDataFrame(
        [("a", "2018-12-30 10:00:00", "2019-01-03 10:00:00", "2019-01-10 00:00:00"),
         ("b", "bad", None, None)],
        "order_id string, order_purchase_timestamp string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string")
    assert [r["year"] for r in calendar.order_years(p).orderBy("year").collect()] == [2018, 2019]
    assert calendar.order_years(p.filter(F.col("order_id") == "b")).count() == 0
