"""Word vectors: counts against a plain loop, equal results however the texts are dealt, and safe reuse of saved models."""

from collections import Counter

import numpy as np
import pytest

from lanewise.operators import topics
from lanewise.plans import textmining
from lanewise.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: words of one group stand together, and all stand beside the word 'each'."""
    rng = np.random.default_rng(2)
    return [" ".join(f"g{g}w{rng.integers(0, 6)}" if rng.random() < 0.8 else "each" for _ in range(12)) for g in range(5) for _ in range(80)] \
        + ["", "alone", "rare each", *["single"] * 5]


def cleaned(spark, texts, parts=3):
    return spark.createDataFrame([(t,) for t in texts], "cleaned string").repartition(parts)


def test_neighbours_are_those_of_a_plain_loop(spark, texts):
    want = Counter()
    for text in texts:
        words = text.split()
        for i, a in enumerate(words):
            for j, b in enumerate(words):
                if i != j and abs(i - j) <= 5:
                    want[a, b] += 6 - abs(i - j)
    got = topics.neighbour_counts(cleaned(spark, texts)).collect()
    assert {(r["a"], r["b"]): r["n"] for r in got} == want and len(got) == len(want)


def cosines(rows):
    rows = sorted(rows)
    v = np.array([r[1] for r in rows])
    v = v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)
    return [r[0] for r in rows], v @ v.T


def test_partitions_do_not_matter_and_groups_are_found(spark, texts):
    (words, one), (again, eight) = (cosines(map(tuple, topics.train_word_vectors(cleaned(spark, texts, n), vector_size=20).collect())) for n in (1, 8))
    assert words == again == sorted({"each", "single"} | {f"g{g}w{i}" for g in range(5) for i in range(6)})
    assert np.abs(one - eight).max() < 1e-3
    group = np.array([w[:2] for w in words])
    for i, w in enumerate(words):
        if w[0] == "g":
            others = np.delete(np.arange(len(words)), i)
            assert group[others[np.argsort(-one[i, others])[:5]]].tolist() == [w[:2]] * 5
    assert not one[words.index("single")].any()
    assert topics.train_word_vectors(cleaned(spark, ["few words"])).count() == 0


def test_new_reviews_give_new_vectors_and_half_a_model_is_not_used(spark, texts, tmp_path):
    data, model = tmp_path / "data", str(tmp_path / "model")

    def save(words):  # reviews made up for the test
        rows = [(str(i), str(i), 5, None, t, "2018-01-01 00:00:00", "2018-01-01 00:00:00") for i, t in enumerate(words)]
        spark.createDataFrame(rows, SCHEMAS["reviews"]).write.mode("overwrite").parquet(f"{data}/reviews.parquet")
    save(["bonito produto caro"] * 6)
    (tmp_path / "model" / "vectors-0").mkdir(parents=True)  # as a run leaves it that stops while it saves
    first = {r["word"]: r["vector"] for r in textmining.train_word2vec(spark, str(data), model).collect()}
    assert set(first) == {"bonito", "produto", "caro"}
    assert {r["word"]: r["vector"] for r in textmining.train_word2vec(spark, str(data), model).collect()} == first
    assert len(list((tmp_path / "model").glob("vectors-*"))) == 2
    save(["bonito produto barato"] * 6)
    assert {r["word"] for r in textmining.train_word2vec(spark, str(data), model).collect()} == {"bonito", "produto", "barato"}


def test_comments_go_to_the_closest_topic(spark):
    """Vectors and comments made up for the test: repeated words count again, ties go by name, unknown words and zero vectors tell nothing."""
    vectors = {"cedo": [3.0, 0.0, 0.0], "caro": [0.0, 2.0, 0.0], "feio": [0.0, 1.0, 1.0], "zero": [0.0, 0.0, 0.0], "contra": [-1.0, -1.0, 0.0]}
    seeds = {"b_time": ["cedo", "unknown"], "a_price": ["caro"], "c_none": ["missing"]}
    texts = {"1": "cedo caro caro", "2": "caro cedo", "3": "unknown", "4": "", "5": "zero unknown", "6": "feio feio cedo cedo cedo", "7": "contra", "8": "caro caro cedo"}
    docs = spark.createDataFrame([(k, k, t) for k, t in texts.items()], "review_id string, order_id string, cleaned string")
    vecs = spark.createDataFrame(list(vectors.items()), "word string, vector array<float>")
    got = {r["review_id"]: (r["topic"], r["similarity"]) for r in topics.comment_topics(docs, vecs, seeds).collect()}

    unit = {w: np.array(v) / max(np.linalg.norm(v), 1e-300) for w, v in vectors.items()}
    for key, text in texts.items():
        mean = sum((unit[w] for w in text.split() if w in unit), np.zeros(3))
        if not text:
            assert key not in got
        elif not mean.any():
            assert got[key] == (None, None)
        else:
            cosine, name = max((round(float(mean @ unit[s[0]] / np.linalg.norm(mean)), 12), -i) for i, (_, s) in enumerate(sorted(seeds.items())[:2]))
            assert got[key][0] == sorted(seeds)[-name] and abs(got[key][1] - cosine) < 1e-9
    assert got["1"] == got["8"]
    assert {tuple(r) for r in topics.comment_topics(docs, vecs, {"none": ["missing"]}).select("topic", "similarity").collect()} == {(None, None)}
    shares = topics.topic_shares(spark.createDataFrame([("SP", "a"), ("SP", "a"), ("SP", None), (None, "a")], "customer_state string, topic string"))
    assert {tuple(r) for r in shares.collect()} == {("SP", "a", 2, 2 / 3), ("SP", None, 1, 1 / 3), (None, "a", 1, 1.0)}


def test_vectors_are_not_shuffled_unless_they_are_very_many(spark, monkeypatch):
    """Comments made up for the test, more words than one batch of rows holds."""
    vecs = spark.createDataFrame([(f"w{i}", [float(i % 7), 1.0, float(i % 3)]) for i in range(50)], "word string, vector array<float>")
    docs = spark.range(4000).selectExpr("cast(id as string) review_id", "cast(id % 9 as string) order_id",
                                        "concat_ws(' ', transform(sequence(0, id % 11), i -> concat('w', (id * 13 + i * i) % 60))) cleaned")
    seeds = {"a": ["w1"], "b": ["w5", "w6"]}
    few = topics.comment_topics(docs, vecs, seeds)
    plan = few._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan[plan.index("MapInArrow"):plan.index("BroadcastHashJoin", plan.index("MapInArrow"))]
    monkeypatch.setattr(topics, "BROADCAST_WORDS", 0)
    many = topics.comment_topics(docs, vecs, seeds)
    one, other = ({(r[0], r[1]): r[2:] for r in df.collect()} for df in (few, many))
    assert one == other and len(one) == 4000 and {t for t, _ in one.values()} >= {"a", "b"}
