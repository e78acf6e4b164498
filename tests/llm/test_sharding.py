import pytest
from pyspark.sql import functions as F

from lanewise.llm.sharding import assign


@pytest.mark.parametrize("limit", [300, 5000, 10**9])
def test_shards_fit_and_are_no_deeper_than_needed(spark, limit):
    rows = [(i, "é" * (i % 40), "x") for i in range(3000)] + [(7, "y" * 20, "x")] * 1500 + [(9000, "z" * 6000, "x"), (9001, None, "x"), (None, "null", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(6)
    got = assign(docs, limit).toPandas()
    assert len(got) == len(rows)
    assert got["doc_id"].fillna(-1).value_counts().to_dict() == docs.toPandas()["doc_id"].fillna(-1).value_counts().to_dict()
    assert got["n_bytes"].sum() == sum(len((t or "").encode()) for _, t, _ in rows)
    size = got.groupby("shard")["n_bytes"].agg(["sum", lambda s: (s > 0).sum()])
    assert (got.groupby("shard")["shard_bytes"].agg(["min", "max"]).eq(size["sum"], axis=0)).all().all()
    assert ((size["sum"] <= limit) | (size.iloc[:, 1] == 1)).all()
    names = sorted(size.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))  # each hash has one shard
    for name in names:  # a shard and all beside it under the same parent are too large for one
        if name:
            under = size[[n.startswith(name[:-1]) for n in size.index]]
            assert under["sum"].sum() > limit


def test_no_rows(spark):
    assert assign(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_of_one_key_stay_together_while_they_fit(spark):
    docs = spark.range(2000).select((F.col("id") % 200).alias("doc_id"), F.lit("ten bytes.").alias("text"))
    got = assign(docs, 3000)
    assert got.groupBy("doc_id").agg(F.count_distinct("shard").alias("n")).agg(F.max("n")).first()[0] == 1
