"""Streams whose rows repeat very often."""

from pyspark.sql import functions as F

from lanewise.functions.timefx import parse_ts
from lanewise.sources.tables import SCHEMAS
from lanewise.streaming import ingest, merge


def test_an_order_repeated_very_often_counts_once(spark, tmp_path):
    day = "2018-01-03 10:00:00"
    rows = spark.range(0, 4000, numPartitions=4).select(
        F.when(F.col("id") % 3 == 0, F.concat(F.lit("o"), F.col("id"))).otherwise("hot").alias("order_id"), F.lit("c").alias("customer_id"),
        F.lit("delivered").alias("order_status"), *[F.lit(day).alias(c) for c in SCHEMAS["purchases"].fieldNames()[3:]])
    landing = str(tmp_path / "landing")
    rows.write.parquet(landing)
    orders = ingest.orders_dedupe_stream(spark, landing, str(tmp_path / "orders"), str(tmp_path / "progress"), files_per_trigger=2)
    assert sorted(r["order_id"] for r in orders.collect()) == sorted(["hot", *(f"o{i}" for i in range(0, 4000, 3))])
    rows.limit(10).write.mode("append").parquet(landing)  # seen before
    orders = ingest.orders_dedupe_stream(spark, landing, str(tmp_path / "orders"), str(tmp_path / "progress"))
    assert orders.count() == 1335
    shoppers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    weeks = ingest.weekly_orders_stream(spark, landing, shoppers, str(tmp_path / "weeks"), str(tmp_path / "weeks_progress"), files_per_trigger=2)
    assert [r["orders"] for r in weeks.collect()] == [1335]


def test_invoices_do_not_depend_on_the_order_of_arrival(spark, tmp_path):
    """Orders made up for the test: lines long before and after their header, a header whose pick-up time comes later, copies in other batches."""
    def header(order, carrier):
        return (order, "c", "shipped", "2018-01-01 10:00:00", None, carrier, None, "2018-01-20 00:00:00")

    def line(order, item, seller, price):
        return (order, item, "p", seller, "2018-01-09 00:00:00", price, 0.5)
    late, soon = "2018-01-05 08:00:00", "2018-01-03 08:00:00"
    orders = [[header("a", late), header("b", None)], [header("a", late), header("x", soon)], [header("b", soon), header("d", "05/01/2018 08:00")]]
    lines = [[line("b", 1, "s", 1.0)], [line("a", 1, "s", 2.0), line("a", 2, "s", 3.0), line("b", 1, "s", 1.0), line("d", 1, "s", 9.0)],
             [line("a", 3, "t", 4.0), line("a", 2, "s", 3.0), line("y", 1, "s", 9.0)]]
    want = [("a", "s", late, 2, 6.0), ("a", "t", late, 1, 4.5), ("b", "s", soon, 1, 1.5)]
    for run, step in (("forward", 1), ("backward", -1)):
        base = tmp_path / run
        for o, li in zip(orders[::step], lines):  # each pair lands before a restart of the job
            spark.createDataFrame(o, SCHEMAS["purchases"]).coalesce(1).write.mode("append").parquet(f"{base}/orders")
            spark.createDataFrame(li, SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(f"{base}/lines")
            got = ingest.pickup_invoices(spark, f"{base}/orders", f"{base}/lines", f"{base}/out", f"{base}/progress")
        assert sorted((r[0], r[1], str(r[2]), r[3], r[4]) for r in got.collect()) == want


def test_a_stream_keeps_few_parts_of_state(spark, tmp_path):
    spark.createDataFrame([("o", "c", "delivered", *["2018-01-03 10:00:00"] * 5)], SCHEMAS["purchases"]).write.parquet(str(tmp_path / "landing"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        assert ingest.orders_dedupe_stream(spark, str(tmp_path / "landing"), str(tmp_path / "orders"), str(tmp_path / "progress")).count() == 1
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [p for p in (tmp_path / "progress" / "state" / "0").iterdir() if p.name.isdigit()]
    assert len(parts) <= max(spark.sparkContext.defaultParallelism, 8)


def test_seen_ids_are_kept_on_disk_unless_the_session_names_a_store(spark, tmp_path):
    def run(name, *orders):
        rows = [(o, "c", "delivered", *["2018-01-03 10:00:00"] * 5) for o in orders]
        spark.createDataFrame(rows, SCHEMAS["purchases"]).write.mode("append").parquet(str(tmp_path / name / "landing"))
        found = ingest.orders_dedupe_stream(spark, *(str(tmp_path / name / f) for f in ("landing", "orders", "progress")))
        return sorted(r["order_id"] for r in found.collect()), {f.suffix for f in (tmp_path / name / "progress" / "state").rglob("[0-9]*.*")} - {".crc"}
    provider = "spark.sql.streaming.stateStore.providerClass"
    assert run("new", "a", "b") == (["a", "b"], {".changelog"})
    assert spark.conf.get(provider, None) is None
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider")
    try:
        assert run("old", "a", "b") == (["a", "b"], {".delta"})
    finally:
        spark.conf.unset(provider)
    for name, kind in (("new", ".changelog"), ("old", ".delta")):  # a restart goes on with the store of the first start
        assert run(name, "b", "c") == (["a", "b", "c"], {kind})


def test_weekly_orders_keep_seen_ids_on_disk(spark, tmp_path):
    spark.createDataFrame([("o", "c", "delivered", *["2018-01-03 10:00:00"] * 5)] * 2, SCHEMAS["purchases"]).write.parquet(str(tmp_path / "landing"))
    shoppers = spark.createDataFrame([("c", "SP")], "customer_id string, customer_state string")
    weeks = ingest.weekly_orders_stream(spark, str(tmp_path / "landing"), shoppers, str(tmp_path / "weeks"), str(tmp_path / "progress"))
    assert [r["orders"] for r in weeks.collect()] == [1]
    assert {f.suffix for f in (tmp_path / "progress" / "state").rglob("[0-9]*.*")} - {".crc"} == {".changelog"}


def test_a_merge_writes_no_saved_row_again(spark, tmp_path):
    """Orders of one week made up for the test: the second batch brings a late line of the first order, a copy and a new order."""
    def header(order):
        return (order, f"c-{order}", "delivered", "2018-01-03 10:00:00", None, None, "2018-01-08 10:00:00", "2018-01-20 00:00:00")

    def line(order, item):
        return (order, item, "p", f"s{item}", "2018-01-09 00:00:00", 2.0, 0.5)
    shoppers = spark.createDataFrame([("c-a", "u", "01", "x", "SP")], SCHEMAS["shoppers"])
    holidays = spark.createDataFrame([("2018-01-05", "h", "h")], SCHEMAS["holidays"])
    state = tmp_path / "state"

    def add(batch, orders, lines):
        merge.merge_batch(spark, str(state), batch, spark.createDataFrame(orders, SCHEMAS["purchases"]), spark.createDataFrame(lines, SCHEMAS["order_lines"]), shoppers, holidays)
        return sorted((r["order_id"], r["order_item_id"], r["weekly_active_customers"], r["weekly_active_sellers"], r["weekly_gmv"]) for r in merge.read_master(spark, str(state)).collect())
    assert add(7, [header("a"), header("b")], [line("a", 1), line("b", 1)]) == [("a", 1, 2, 1, 4.0), ("b", 1, 2, 1, 4.0)]
    saved = {f: f.stat().st_mtime_ns for f in state.rglob("*.parquet")}
    want = [(o, i, 3, 2, 8.0) for o, i in (("a", 1), ("a", 2), ("b", 1), ("c", 1))]
    assert add(3, [header("b"), header("c")], [line("a", 2), line("c", 1)]) == want
    assert {f: f.stat().st_mtime_ns for f in saved if f.exists()} == saved
    assert add(3, [header("d")], [line("d", 1)]) == want  # merged before


def test_only_whole_and_possible_times_are_parsed(spark, capsys):
    """Times made up for the test."""
    good = {"2018-01-03 10:00:00": 1514973600, "2020-02-29 12:00:00": 1582977600, "0000-01-01 00:00:00": -62167219200, "9999-12-31 23:59:59": 253402300799}
    bad = ["2018-01-03 10:00:00\n", "2018-01-03 10:00:0\n", " 2018-01-03 10:00:00", "2018-01-03 10:00:00 ", "2018-01-03T10:00:00", "2018-01-03", "", None,
           "2018-02-30 10:00:00", "0000-00-00 00:00:00", "2018-01-03 24:00:00", "2018-01-03 23:59:60"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", F.unix_seconds(parse_ts("t")).alias("s"))
    assert {r["t"]: r["s"] for r in rows.collect()} == good | dict.fromkeys(bad)
    rows.explain()
    plan = capsys.readouterr().out
    assert "cast(" in plan and "gettimestamp" not in plan.lower()  # a parser with a format is slower
