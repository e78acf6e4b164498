"""Laws and invariants of the model, sketch and file queries on the odd and small tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lanewise.operators import forecast as FC
from lanewise.operators import fusion, kpis, topics
from lanewise.plans import dashboards, etl, forecasting, series, textmining
from lanewise.sources.tables import SCHEMAS

from .conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.01")


def test_kpi_laws(spark, small):
    m = etl.master_rows(spark, small)
    st = dashboards.kpi_state(spark, small).agg(F.sum("total_orders")).first()[0]
    assert st == m.filter(F.col("customer_state").isNotNull()).select("order_id").distinct().count()
    rev = dashboards.kpi_month(spark, small).agg(F.sum("revenue")).first()[0]
    assert math.isclose(rev, m.agg(F.sum("price")).first()[0], rel_tol=1e-9)
    late = dashboards.late_rate_by_state_orders(spark, small).collect()
    assert all(0 <= r["late_rate_percent"] <= 100 for r in late)
    shares = dashboards.regional_share(spark, small).groupBy("order_month").agg(F.sum("share_percent")).collect()
    assert all(abs(r[1] - 100) < 1e-6 for r in shares)


def test_master_law_weekly_and_report(spark, small):
    master = etl.build_master(spark, small)
    rep = etl.filter_report(spark, small).first()
    assert rep["kept_rows"] == master.count()
    wk = {r["week_end"]: r for r in series.weekly_business(spark, small).collect()}
    from lanewise.functions.timefx import week_end
    for r in master.select(week_end("order_purchase_timestamp").alias("w"), "weekly_active_sellers",
                           "weekly_gmv").distinct().collect():
        assert wk[r["w"]]["active_sellers"] == r["weekly_active_sellers"]
        assert math.isclose(wk[r["w"]]["gmv"], r["weekly_gmv"], rel_tol=1e-9)


def test_series_laws(spark, small):
    d = series.series_differences(spark, small).collect()
    assert all(abs(r["restored"] - r["y"]) < 1e-9 for r in d)
    sp = series.chrono_split(spark, small).groupBy("split").count().collect()
    assert {r[0]: r[1] for r in sp} == {"train": 61, "test": 12}
    mm = series.minmax_scale(spark, small).collect()
    lo = min(r["y"] for r in mm if r["split"] == "train")
    hi = max(r["y"] for r in mm if r["split"] == "train")
    assert all(abs(lo + r["scaled"] * (hi - lo) - r["y"]) < 1e-9 for r in mm)
    acf = {r["lag"]: r["acf"] for r in series.acf(spark, small).collect()}
    assert acf[0] == pytest.approx(1.0)


def test_holt_winters_laws(spark, small):
    hw = forecasting.holt_winters(spark, small).collect()
    assert len(hw) == 12
    a, b, g = hw[0]["alpha"], hw[0]["beta"], hw[0]["gamma"]
    fixed = forecasting.holt_winters_fixed(spark, small, a, b, g).filter(F.col("kind") == "forecast").collect()
    assert sorted((r["week_end"], round(r["value"], 9)) for r in fixed) == \
        sorted((r["week_end"], round(r["forecast"], 9)) for r in hw)
    res = forecasting.hw_residuals(spark, small).collect()
    assert all(r["residual"] + r["fitted"] == r["y"] for r in res)
    assert math.isclose(sum(r["residual"] ** 2 for r in res), hw[0]["sse"], rel_tol=1e-9)


def test_holt_winters_short_series_falls_back_to_mean(spark):
    import datetime as dt
    rows = [(dt.date(2018, 1, 7) + dt.timedelta(days=7 * i), float(i)) for i in range(10)]
    s = spark.createDataFrame(rows, "week_end date, y double")
    out = FC.hw_forecasts(FC.holt_winters_table(s)).collect()
    assert len(out) == 12 and all(r["forecast"] == 4.5 and r["alpha"] is None for r in out)


def test_hybrid_and_benchmark(spark, small):
    h = forecasting.hybrid_forecast(spark, small).collect()
    fc = [r for r in h if r["type"] == "Forecast"]
    assert len(fc) == 12 and all(math.isfinite(r["order_count"]) for r in fc)
    hist = {r["date"]: r["order_count"] for r in h if r["type"] == "History"}
    ws = {r["week_end"]: float(r["order_count"]) for r in series.weekly_series(spark, small).collect()}
    assert hist == ws
    bm = {r["model"]: r for r in forecasting.benchmark_models(spark, small).collect()}
    assert set(bm) == set(forecasting.MODEL_NAMES)
    assert sum(r["is_best"] for r in bm.values()) == 1
    naive = series.backtest_naive_metrics(spark, small).first()
    assert bm["naive"]["mae"] == round(naive["mae"], 4) and bm["naive"]["mape"] == round(naive["mape"], 4)


def test_approximate_queries_within_bounds(spark, small):
    m = etl.master_rows(spark, small)
    from lanewise.functions.timefx import week_end
    exact = {r[0]: r[1:] for r in m.groupBy(week_end("order_purchase_timestamp")).agg(
        F.countDistinct("seller_id"), F.countDistinct("customer_id"), F.countDistinct("product_id")).collect()}
    for r in kpis.approx_weekly_distinct(m).collect():
        for est, ex in zip(r[2:], exact[r["week_end"]]):
            assert abs(est - ex) <= 0.05 * ex
    q = {r["customer_state"]: r for r in kpis.approx_lead_quantiles(m).collect()}
    vals = {}
    for r in m.filter(F.col("customer_state").isNotNull()).select("customer_state", "lead_time_days").collect():
        vals.setdefault(r[0], []).append(r[1])
    for st, v in vals.items():
        v.sort()
        n = len(v)
        assert q[st]["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = sum(1 for x in v if x < q[st][name])
            hi = sum(1 for x in v if x <= q[st][name])
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_word_vectors_and_topics(spark, tmp_path):
    d = data_dir("sf0.01")
    path = str(tmp_path / "w2v")
    v = textmining.train_word2vec(spark, d, path)
    rows = v.collect()
    toks = textmining.corpus(spark, d).select(F.explode(F.split("cleaned", " ")).alias("t")).filter("t != ''") \
        .groupBy("t").count().filter("count >= 5").collect()
    assert {r["word"] for r in rows} == {r["t"] for r in toks}
    assert all(len(r["vector"]) == 150 and all(math.isfinite(x) for x in r["vector"]) for r in rows)
    again = {r["word"]: r["vector"] for r in textmining.train_word2vec(spark, d, path).collect()}
    assert again == {r["word"]: r["vector"] for r in rows}
    te = textmining.topic_expand(spark, d, path).collect()
    by_topic = {}
    for r in te:
        by_topic.setdefault(r["topic"], []).append(r)
    assert all(len(x) <= 20 for x in by_topic.values())
    for t, xs in by_topic.items():
        assert not {r["keyword_pt"] for r in xs} & set(topics.TOPIC_SEEDS[t])
        sims = [r["similarity_score"] for r in sorted(xs, key=lambda r: r["rank_no"])]
        assert sims == sorted(sims, reverse=True)
    mx = textmining.topic_term_max(spark, d, path).collect()
    best = {}
    for r in te:
        pol = "positive" if r["topic"].startswith("positive") else "negative"
        k = (pol, r["translation_en"])
        best[k] = max(best.get(k, -2), r["similarity_score"])
    assert all(abs(best[(r["polarity"], r["translation_en"])] - r["weight"]) < 1e-12 for r in mx)


def test_file_round_trips(spark, tmp_path):
    d = data_dir("odd")
    src = spark.read.parquet(os.path.join(d, "shoppers.parquet"))
    back = etl.export_shoppers_json(spark, d, str(tmp_path / "json"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    cat = spark.read.parquet(os.path.join(d, "catalog.parquet"))
    xml = etl.export_products_xml(spark, d, str(tmp_path / "xml"))
    assert xml.columns == [c.replace("_", "") for c in cat.columns]
    assert sorted(map(tuple, xml.collect()), key=str) == sorted(map(tuple, cat.collect()), key=str)


def test_hot_copy_group_and_hot_order_keep_whole_rows(spark, capsys):
    """Made-up extract rows: one order's copies are a third of the purchases, one order has 30 lines."""
    t0 = "2018-01-02 10:00:00"
    hot = ("hot", "c1", "delivered", t0, None, "2018-01-03 10:00:00", "2018-01-08 09:00:00", "2018-01-07 00:00:00")
    big = ("big", "c2", "delivered", t0, None, None, "2018-01-05 10:00:00", "2018-01-10 00:00:00")
    others = [(f"o{i}", f"c{i % 3 + 1}", "shipped" if i % 4 == 0 else "delivered", f"2018-01-0{i % 9 + 1} 08:00:00",
               None, None, None if i % 7 == 0 else "2018-01-20 08:00:00", "2018-01-15 00:00:00") for i in range(80)]
    raw_p = [hot] * 40 + [big] + others + others[:5]
    raw_l = [("hot", 1, "p1", "s1", t0, 10.0, 1.0)] * 40 \
        + [("big", k, "p2", "s2", t0, 5.0, 0.5) for k in range(1, 31)] \
        + [(f"o{i}", 1, "p3", "s1", t0, 1.0, 0.1) for i in range(80)] + [("o1", 1, "p3", "s1", t0, 1.0, 0.1)] * 3
    shoppers = spark.createDataFrame([("c1", "u1", "1", "x", "SP"), ("c2", "u2", "2", "y", "RJ"),
                                      ("c3", "u3", "3", "z", "SP")], SCHEMAS["shoppers"])
    holidays = spark.createDataFrame([("2018-01-01", "Ano Novo", "New Year")], SCHEMAS["holidays"])
    m = fusion.master_base(spark.createDataFrame(raw_p, SCHEMAS["purchases"]),
                           spark.createDataFrame(raw_l, SCHEMAS["order_lines"]), shoppers, holidays)
    delivered = {r[0] for r in raw_p if r[2] == "delivered" and r[6] is not None}
    expected = sorted({(r[0], r[1]) for r in raw_l if r[0] in delivered})
    assert sorted((r["order_id"], r["order_item_id"]) for r in m.collect()) == expected
    # copies are collapsed by a partial aggregate, never by a user repartition ahead of it
    m.explain("formatted")
    assert "REPARTITION_BY_COL" not in capsys.readouterr().out


@pytest.mark.parametrize("splits", [1, 4, 64])
def test_exact_ranks_and_quantiles_with_a_hot_group(spark, splits):
    """Made-up values: group 'hot' holds most rows, with repeated values; a NULL group and NULL values."""
    import random

    from lanewise.functions import stats
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 400)) / 4) for _ in range(3000)] \
        + [("cold", float(v)) for v in (5, 1, 1, 3)] + [(None, 2.0), (None, 2.0), (None, 9.0), ("cold", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    h = stats.value_histogram(df, ["g"], "x", splits=splits).collect()
    groups = {}
    for g, x in rows:
        if x is not None:
            groups.setdefault(g, []).append(x)
    want = {}
    for g, xs in groups.items():
        xs.sort()
        for v in set(xs):
            lo = xs.index(v) + 1
            want[(g, v)] = (xs.count(v), lo, lo + xs.count(v) - 1, len(xs))
    assert {(r["g"], r["v"]): (r["cnt"], r["lo"], r["hi"], r["n"]) for r in h} == want
    q = {r["g"]: r for r in stats.exact_quantiles(df, ["g"], "x", {"q1": 0.25, "med": 0.5}).collect()}
    for g, xs in groups.items():
        for name, p in (("q1", 0.25), ("med", 0.5)):
            pos = p * (len(xs) - 1)
            lo, hi = xs[math.floor(pos)], xs[math.ceil(pos)]
            assert math.isclose(q[g][name], lo + (pos - math.floor(pos)) * (hi - lo))
    whole = stats.exact_quantiles(df, [], "x", {"med": 0.5}).first()["med"]
    xs = sorted(x for _, x in rows if x is not None)
    pos = 0.5 * (len(xs) - 1)
    assert math.isclose(whole, xs[math.floor(pos)] + (pos - math.floor(pos)) * (xs[math.ceil(pos)] - xs[math.floor(pos)]))


def test_left_join_spread_equals_left_join(spark):
    """Made-up rows: a hot key with many right rows, left copies, keys without partners, NULL keys."""
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)], "k string, x int")
    right = spark.createDataFrame([("a", 10.0)] * 50 + [("b", 20.0), ("b", None), ("z", 30.0), (None, 40.0)],
                                  "k string, y double")
    from lanewise.operators import profiling
    got = sorted(map(tuple, profiling.left_join_spread(left, right, ["k"]).select("k", "x", "y").collect()),
                 key=str)
    want = sorted(map(tuple, left.join(right, "k", "left").select("k", "x", "y").collect()), key=str)
    assert got == want and len(got) == 2 * 50 + 2 + 1 + 1

