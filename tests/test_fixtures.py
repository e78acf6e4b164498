"""Small literal fixtures: cleaning, logistics features, weekly features, KPIs, text."""

import datetime as dt

import pytest

from lanewise.functions.textfx import clean_text
from lanewise.operators import fusion, kpis, series, text


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_bad_timestamps_become_null(spark):
    df = spark.createDataFrame(
        [("2018-01-01 10:00:00", "2018-01-01 11:00:00"), ("2018-01-01 10:00:00", "not-a-date"),
         ("2018-01-01 10:00:00", "0000-00-00 00:00:00"), ("2018-01-01 10:00:00", "2018-02-30 10:00:00"),
         ("2018-01-01 10:00:00", "2018-01-01T10:00:00Z"), ("2018-01-01 10:00:00", "01/02/2018 10:00"),
         ("2018-01-01 10:00:00", ""), ("2018-01-01 10:00:00", None)],
        "order_purchase_timestamp string, order_approved_at string")
    out = fusion.coerce_order_times(df).collect()
    assert out[0]["order_approved_at"] == ts("2018-01-01 11:00:00")
    assert all(r["order_approved_at"] is None for r in out[1:])
    assert all(r["order_purchase_timestamp"] == ts("2018-01-01 10:00:00") for r in out)


def test_delivered_filter_and_category_default(spark):
    df = spark.createDataFrame(
        [("delivered", ts("2018-01-01 00:00:00"), ts("2018-01-05 00:00:00"), None),
         ("shipped", ts("2018-01-01 00:00:00"), ts("2018-01-06 00:00:00"), "furniture"),
         ("delivered", ts("2018-01-01 00:00:00"), None, "electronics"),
         ("delivered", ts("2018-01-01 00:00:00"), ts("2018-01-07 00:00:00"), None)],
        "order_status string, order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, "
        "product_category_name string")
    out = fusion.fill_category(fusion.delivered_only(df)).collect()
    assert len(out) == 2
    assert {r["product_category_name"] for r in out} == {"Unknown"}


def _orders(spark, rows):
    return spark.createDataFrame(rows, "order_purchase_timestamp timestamp, order_delivered_customer_date timestamp, "
                                       "order_estimated_delivery_date timestamp")


@pytest.mark.parametrize("p,d,e,lead,est,diff,late", [
    ("2018-01-01 00:00:00", "2018-01-05 00:00:00", "2018-01-04 00:00:00", 4, 3, 1, 1),
    ("2018-01-01 00:00:00", "2018-01-03 00:00:00", "2018-01-04 00:00:00", 2, 3, -1, 0),
    # 2 h before the estimate is -1 whole day, 23 h after is 0: neither is late
    ("2018-01-01 00:00:00", "2018-01-03 22:00:00", "2018-01-04 00:00:00", 2, 3, -1, 0),
    ("2018-01-01 00:00:00", "2018-01-04 23:00:00", "2018-01-04 00:00:00", 3, 3, 0, 0),
])
def test_logistics_features(spark, p, d, e, lead, est, diff, late):
    r = fusion.logistics_features(_orders(spark, [(ts(p), ts(d), ts(e))])).first()
    assert (r["lead_time_days"], r["estimated_lead_time_days"], r["days_diff_estimated"], r["is_late"]) == \
        (lead, est, diff, late)


def test_null_estimate_is_not_late(spark):
    r = fusion.logistics_features(_orders(spark, [(ts("2018-01-01 00:00:00"), ts("2018-01-05 00:00:00"), None)])).first()
    assert r["days_diff_estimated"] is None and r["is_late"] == 0


def _hol(spark, dates):
    return spark.createDataFrame([(d, "x", "x") for d in dates], "date string, localName string, name string")


@pytest.mark.parametrize("purchase,dates,expect", [
    ("2018-01-01 00:00:00", ["2018-01-02"], 1),
    ("2018-01-01 00:00:00", ["2018-01-10"], 0),
    ("2018-01-02 10:00:00", ["2018-01-02"], 0),        # bought at 10:00 on the holiday: not counted
    ("2018-01-01 00:00:00", ["2018-01-02", "2018-01-02"], 2),   # listed twice counts twice
    ("2018-01-01 00:00:00", ["2018-01-01", "2018-01-05"], 2),   # both ends inclusive
    ("2018-01-01 00:00:00", [], 0),
])
def test_holidays_in_transit(spark, purchase, dates, expect):
    df = _orders(spark, [(ts(purchase), ts("2018-01-05 00:00:00"), ts("2018-01-04 00:00:00"))])
    assert fusion.holidays_in_transit(df, _hol(spark, dates)).first()["holidays_in_transit"] == expect


def test_holidays_count_from_midnight_to_midnight(spark):
    dates = ["2018-01-01", "2018-01-02", "2018-01-02", "2018-03-30", "2018-12-25"]
    rows = [(ts(p), ts(d), None) for p, d in [
        ("2017-12-31 10:00:00", "2018-01-01 00:00:00"), ("2018-01-01 00:00:00", "2018-01-02 00:00:00"),
        ("2018-01-01 00:00:01", "2018-12-31 00:00:00"), ("2019-01-01 00:00:00", "2019-02-01 00:00:00"),
        ("2017-01-01 00:00:00", "2017-02-01 00:00:00"), ("2018-02-01 00:00:00", "2018-01-01 00:00:00")]]
    df = _orders(spark, rows)
    got = [r["holidays_in_transit"] for r in fusion.holidays_in_transit(df, _hol(spark, dates)).collect()]
    assert got == [1, 3, 4, 0, 0, 0]
    assert {r["holidays_in_transit"] for r in fusion.holidays_in_transit(df, _hol(spark, [])).collect()} == {0}


def test_weekly_features(spark):
    rows = [(ts("2018-01-01 00:00:00"), "o1", "s1", "c1", "p1", 1, 100.0, 10.0),
            (ts("2018-01-03 00:00:00"), "o2", "s1", "c2", "p2", 1, 200.0, 20.0),
            (ts("2018-01-08 00:00:00"), "o3", "s2", "c3", "p1", 2, 150.0, 15.0)]
    df = spark.createDataFrame(rows, "order_purchase_timestamp timestamp, order_id string, seller_id string, "
                                     "customer_id string, product_id string, order_item_id int, price double, "
                                     "freight_value double")
    wk = {r["week_end"]: r for r in fusion.weekly_activity(df).collect()}
    a, b = wk[dt.date(2018, 1, 7)], wk[dt.date(2018, 1, 14)]
    assert (a["active_sellers"], a["active_customers"], a["product_variety"], a["gmv"], a["avg_basket_size"],
            a["avg_price"], a["avg_freight_value"]) == (1, 2, 2, 300.0, 1.0, 150.0, 15.0)
    assert (b["active_sellers"], b["active_customers"], b["product_variety"], b["gmv"], b["avg_basket_size"]) == \
        (1, 1, 1, 150.0, 2.0)
    # an empty week inside the span is filled with zeros
    more = df.unionByName(spark.createDataFrame([(ts("2018-01-24 00:00:00"), "o4", "s1", "c1", "p1", 1, 10.0, 1.0)],
                                                df.schema))
    filled = {r["week_end"]: r for r in series.weekly_business(more).collect()}
    assert filled[dt.date(2018, 1, 21)]["active_sellers"] == 0 and filled[dt.date(2018, 1, 21)]["gmv"] == 0.0
    assert len(filled) == 4


def test_drop_if_exists(spark):
    df = spark.createDataFrame([("o1", "delivered", 1.0)], "order_id string, order_status string, price double")
    assert fusion.drop_if_exists(df, ["order_status", "not_there"]).columns == ["order_id", "price"]


def _kpi_rows(spark):
    rows = [("SP", "o1", 10.0, 5, 0, 100.0, ts("2018-01-01 00:00:00")),
            ("SP", "o2", 12.0, 6, 0, 150.0, ts("2018-01-15 00:00:00")),
            ("RJ", "o3", 20.0, 12, 1, 200.0, ts("2018-01-10 00:00:00")),
            ("RJ", "o4", 30.0, 16, 0, 250.0, ts("2018-02-05 00:00:00"))]
    return spark.createDataFrame(rows, "customer_state string, order_id string, freight_value double, "
                                       "lead_time_days bigint, is_late int, price double, "
                                       "order_purchase_timestamp timestamp")


def test_kpi_by_state_and_month(spark):
    st = {r["customer_state"]: r for r in kpis.kpi_by_state(_kpi_rows(spark)).collect()}
    assert st["SP"]["total_orders"] == 2 and st["SP"]["avg_freight_value"] == 11.0
    assert st["SP"]["avg_lead_time_days"] == 5.5 and st["SP"]["late_rate_percent"] == 0.0
    assert st["RJ"]["avg_lead_time_days"] == 14.0 and st["RJ"]["late_rate_percent"] == 50.0
    mo = {r["order_month"]: r for r in kpis.kpi_by_month(_kpi_rows(spark)).collect()}
    assert (mo["2018-01"]["total_orders"], mo["2018-01"]["revenue"]) == (3, 450.0)
    assert (mo["2018-02"]["total_orders"], mo["2018-02"]["revenue"]) == (1, 250.0)


def test_late_rate_grains(spark):
    rows = [("SP", "o1", 1.0, 5, 1, 1.0, ts("2018-01-01 00:00:00")),
            ("SP", "o1", 1.0, 5, 1, 1.0, ts("2018-01-01 00:00:00"))]
    df = spark.createDataFrame(rows, _kpi_rows(spark).schema)
    assert kpis.kpi_by_state(df).first()["late_rate_percent"] == 200.0
    assert kpis.late_rate_by_state_orders(df).first()["late_rate_percent"] == 100.0


@pytest.mark.parametrize("raw,check", [
    ("PRODUTO BOM ENTREGA RÁPIDA", lambda s: s == s.lower() and "rápida" in s),
    ("ótimo produto qualidade excelente", lambda s: "ótimo" in s.split()),
    ("produto! #123 @entrega", lambda s: s == "produto entrega"),
    ("entrega do produto de qualidade que chegou", lambda s: not {"do", "de", "que"} & set(s.split())),
    ("o produto foi entregue na casa", lambda s: all(len(t) > 2 for t in s.split())),
    (None, lambda s: s == ""), ("", lambda s: s == ""), ("de do da que", lambda s: s == ""),
    ("bom,mas", lambda s: s == "bommas"),
    ("linha\r\nnova\tcoluna", lambda s: s == "linha nova coluna"),
    ("ótimo 👍 produto 😡", lambda s: s == "ótimo produto"),
])
def test_clean_text(spark, raw, check):
    df = spark.createDataFrame([(raw,)], "m string")
    assert check(df.select(clean_text("m").alias("c")).first()["c"])


CORPUS = ["produto muito bom qualidade excelente entrega rápida",
          "entrega rápida produto chegou antes prazo",
          "qualidade produto excelente recomendo muito",
          "produto errado veio diferente cor problema",
          "atraso entrega produto ainda não chegou"]


def test_tfidf_corpus(spark):
    docs = spark.createDataFrame([(str(i), "o", m, True) for i, m in enumerate(CORPUS)],
                                 "review_id string, order_id string, m string, has_message boolean")
    docs = docs.select("review_id", "order_id", clean_text("m").alias("cleaned"))
    top = text.tfidf_top_terms(docs, [], top_n=10).orderBy("rank_no").collect()
    assert 0 < len(top) <= 10
    scores = [r["score"] for r in top]
    assert all(s > 0 for s in scores) and scores == sorted(scores, reverse=True)
    assert {"produto", "entrega", "qualidade", "rápida", "atraso"} & {r["term"] for r in top}


def test_ngrams_positions(spark):
    docs = spark.createDataFrame([("r", "o", "aaa bbb ccc"), ("e", "o", "")],
                                 "review_id string, order_id string, cleaned string")
    got = sorted((r["pos"], r["n"], r["ngram"]) for r in text.ngrams(docs).collect())
    assert got == [(0, 1, "aaa"), (0, 2, "aaa bbb"), (0, 3, "aaa bbb ccc"), (1, 1, "bbb"), (1, 2, "bbb ccc"),
                   (2, 1, "ccc")]


def test_cloud_weights_last_listed_wins(spark):
    kw = spark.createDataFrame([(5, 1, "rapido", 0.9, "fast"), (5, 2, "rápido", 0.8, "fast"),
                                (5, 3, "produto", 0.7, "product")],
                               "review_score int, rank_no int, keyword_pt string, tfidf_score double, translation_en string")
    got = {r["display_term"]: r["weight"] for r in text.cloud_weights(kw).collect()}
    assert got == {"fast": 0.8, "product": 0.7}
    empty = spark.createDataFrame([], kw.schema)
    assert text.cloud_weights(empty).count() == 0


def test_forecast_history_and_future(spark):
    start = dt.date(2017, 1, 8)
    rows = [(start + dt.timedelta(days=7 * i), float(i)) for i in range(60)]
    s = spark.createDataFrame(rows, "week_end date, y double")
    out = series.naive_forecast(s, h=6).collect()
    hist = [r for r in out if r["type"] == "History"]
    fc = [r for r in out if r["type"] == "Forecast"]
    assert len(hist) == 60 and len(fc) == 6
    assert min(r["date"] for r in fc) > max(r["date"] for r in hist)
    assert all(r["order_count"] == 59.0 for r in fc)
