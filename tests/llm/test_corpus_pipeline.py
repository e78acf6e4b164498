import numpy as np
import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# columns of a user, named like those that the stages add for themselves
OTHERS = ["_id", "_row", "_own", "score", "lang_pred", "topic", "probability", "rest"]


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Documents made up for the test, and what each stage keeps of them."""
    rng = np.random.default_rng(10)
    vocabulary = np.array(["".join(rng.choice(list("abcdefghilmno"), rng.integers(2, 9))) for _ in range(2000)])
    texts = [" ".join(rng.choice(vocabulary, rng.integers(60, 300))) for _ in range(300)]
    texts += [texts[5], texts[6] + " more", None, "", "!?", texts[7] + " " + " ".join(rng.choice(vocabulary, 400))]
    rows = [(i, t, "en" if i % 3 else None, "hot" if i % 2 else f"s{i % 5}", len(t or ""), *[f"{c} {i}" for c in OTHERS]) for i, t in enumerate(texts)]
    top = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {c} string" for c in OTHERS)).write.parquet(f"{top}/documents.parquet")
    docs, out = spark.read.parquet(f"{top}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, top).write.parquet(f"{top}/{name}")
        docs = spark.read.parquet(f"{top}/{name}")
        out[name] = docs.toPandas()
    return top, out


def test_every_stage_takes_effect(stages):
    _, out = stages
    ids = {name: set(df["doc_id"]) for name, df in out.items()}
    assert ids["language"] == set(range(302)) | {305} and set(out["language"]["lang"]) == {"en"}
    assert ids["near_duplicates"] == ids["language"] - {300, 301}
    assert ids["repeated_passages"] == ids["near_duplicates"]
    text = out["repeated_passages"].set_index("doc_id")["text"]
    assert len(text[305].split()) < 450 and len(out["language"].set_index("doc_id")["text"][305].split()) > 450
    assert ids["mixing"] < ids["repeated_passages"] and ids["packing"] == ids["mixing"]
    for name, df in out.items():
        if name != "packing":
            assert list(df.columns) == COLUMNS + OTHERS
            assert all((df[c] == df["doc_id"].map(lambda i, c=c: f"{c} {i}")).all() for c in OTHERS)


def test_run_equals_the_stages(spark, stages):
    top, out = stages
    assert corpus_pipeline.run(spark, top).count() == len(out["packing"])


def test_repeated_rows_and_rows_without_an_id(spark, docs_of, prose):
    a, b, c, d, e = (prose(80) for _ in range(5))
    texts = [(1, a), (1, a), (1, a), (2, b), (2, c), (None, a), (None, d), (None, d), (None, e), (7, e), (8, b + " more")]
    kept = corpus_pipeline.drop_near_duplicates(spark, docs_of(texts), "")
    assert kept.columns == COLUMNS
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {(1, a), (2, b), (2, c), (None, d), (7, e)} and kept.count() == 5


def test_no_documents(spark, docs_of, tmp_path):
    docs_of(["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
