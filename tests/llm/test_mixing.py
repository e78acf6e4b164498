import numpy as np
import pytest

from pyspark.sql import functions as F

from lanewise.llm.mixing import corpus_rates, keep_mixed, measure, mixed_documents, rake, rates, sample, tempered


def test_raking_meets_every_marginal():
    rng = np.random.default_rng(0)
    cells = [np.repeat(np.arange(4), 15), np.tile(np.repeat(np.arange(3), 5), 4), np.tile(np.arange(5), 12)]
    tokens = rng.uniform(1, 1000, 60)
    targets = [rng.dirichlet(np.ones(n) * 5) for n in (4, 3, 5)]
    factors = rake(tokens, cells, targets)
    weight = tokens * np.prod([f[c] for f, c in zip(factors, cells)], axis=0)
    for c, t in zip(cells, targets):
        np.testing.assert_allclose(np.bincount(c, weight), t, atol=1e-8)


@pytest.fixture
def corpus(spark):
    rng = np.random.default_rng(4)
    rows = [(i, "w " * int(rng.integers(1, 60)), str(rng.choice(["en", "de"], p=[0.8, 0.2])), "big" if rng.random() < 0.4 else f"s{i % 5}", "p") for i in range(20000)]
    rows = [(i, t, None if i % 50 == 0 else lang, s, p) for i, t, lang, s, p in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, probability string")


def test_sample_meets_the_targets(corpus):
    told = measure(corpus)
    targets = {"source": {"big": 0.25, "s1": 0.3}, "lang": {"de": 0.3, "en": 0.65}}
    kept = sample(told, rates(told, targets)).toPandas()
    total = kept["n_tokens"].sum()
    for column, wanted in targets.items():
        for value, share in wanted.items():
            assert kept.loc[kept[column] == value, "n_tokens"].sum() / total == pytest.approx(share, abs=0.02)
    assert kept["probability"].max() <= 1 + 1e-12
    weights = kept["n_tokens"] / kept["probability"]
    assert weights.sum() == pytest.approx(told.groupBy().sum("n_tokens").first()[0], rel=0.05)


def test_budget_and_repeatability(corpus):
    told = measure(corpus)
    found = rates(told, {"source": tempered(told, "source", 0.5)}, budget=50000)
    first, second = (sorted(r["doc_id"] for r in sample(df, found).collect()) for df in (corpus, corpus.repartition(7)))
    assert first == second
    assert sample(told, found).groupBy().sum("n_tokens").first()[0] == pytest.approx(50000, rel=0.1)


def test_rows_without_an_id_are_drawn_one_by_one(docs_of):
    docs = docs_of([(None, f"text {i}") for i in range(1000)])
    assert 400 < sample(docs, {"source": {None: 0.5}}).count() < 600


def test_odd_rows(spark, docs_of, tmp_path):
    texts = [None, "", "a license", "x@y.z", "a | b | c", "w " * 100000, (5, "w " * 100000)]
    docs_of(texts, extra=("topic",)).write.parquet(f"{tmp_path}/odd/documents.parquet")
    got = mixed_documents(spark, f"{tmp_path}/odd")
    assert got.columns == ["doc_id", "source", "lang", "topic", "n_tokens", "probability"]
    assert {r["doc_id"]: r["topic"] for r in got.collect()} == {0: "prose", 1: "prose", 2: "legal", 3: "contact", 4: "table", 5: "prose"}
    docs_of(["x"]).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert mixed_documents(spark, f"{tmp_path}/none").count() == 0


def shares(told, rates, column):
    """The share of the tokens that each value has after weighting, and before."""
    columns = ["source", "lang", "topic"]
    cells = told.groupBy(*columns).agg(F.sum("n_tokens").alias("n")).toPandas().merge(rates.toPandas(), on=columns)
    new, old = (cells.assign(w=w).groupby(column, dropna=False)["w"].sum() for w in (cells["n"] * cells["rate"], cells["n"]))
    return new / new.sum(), old / old.sum()


def test_corpus_rates_temper_every_marginal(corpus):
    told = measure(corpus)
    found, gap = corpus_rates(told, {"source": 0.5, "lang": 0.7, "topic": 1.0})
    assert gap < 1e-5 and found.agg(F.max("rate")).first()[0] == pytest.approx(1)
    for column, power in (("source", 0.5), ("lang", 0.7)):
        new, old = shares(told, found, column)
        named = old[old.index.notna()]
        np.testing.assert_allclose(new[new.index.notna()], named**power / (named**power).sum() * named.sum(), atol=1e-4)
    kept = keep_mixed(told, found).groupBy("source").agg(F.sum("n_tokens").alias("n")).toPandas().set_index("source")["n"]
    np.testing.assert_allclose(kept / kept.sum(), shares(told, found, "source")[0][kept.index], atol=0.02)


def test_any_number_of_sources(spark):
    docs = spark.range(400_000).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"), F.when(F.col("id") % 3 > 0, "en").otherwise("de").alias("lang"),
                                       F.when(F.col("id") < 100_000, "hot").otherwise(F.concat(F.lit("s"), F.col("id") % 200_000)).alias("source"))
    found, gap = corpus_rates(measure(docs))
    assert gap < 1e-3 and found.select("source").distinct().count() == 200_001


def test_targets_that_cannot_be_met_together(spark):
    rows = [(i, "w " * (i % 9 + 1), f"l{i % 4}", f"s{i % 4}") for i in range(4000)] + [(i, "w " * 30, "l0", "s0") for i in range(4000, 5000)]
    told = measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))  # one language for each source
    found, gap = corpus_rates(told, {"source": 0.3, "lang": 0.9, "topic": 1.0})
    rate = found.toPandas()["rate"]
    assert gap > 0.01 and rate.between(0.02, 1).all()
    new, old = shares(told, found, "source")
    assert old["s0"] > new["s0"] > 0.25
