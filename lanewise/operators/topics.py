"""Word vectors and topic expansion.

Skip-gram vectors factorise the matrix of how much more often two words stand near each other than by chance. That matrix is counted with
``groupBy`` and factorised with MLlib's ALS, so no task ever sees the whole corpus and the order in which its parts arrive does not matter.
Topic expansion scores every vocabulary word against each topic centroid in one pass: the centroids (topics x dimension
numbers, a parameter-sized table) are embedded in the plan as literal arrays, so there is no join
and no word-pair product; the per-topic top-k is a ranked window with a partial group limit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lanewise.operators.text import DOC_KEY, UNTRANSLATED, tokens_of, translate
from lanewise.session import checkpoint

# Topic seeds: Portuguese words that anchor each review theme.
TOPIC_SEEDS = {
    "positive_delivery": ["rápido", "antes", "prazo"],
    "positive_product": ["bom", "ótimo", "excelente", "qualidade"],
    "negative_delivery": ["recebi", "atraso", "ainda", "chegou"],
    "negative_product": ["errado", "veio", "diferente", "problema"],
}


#: Parts into which the vocabulary is dealt to number its words.
PARTS = 1024


def vocabulary(docs: DataFrame, min_count: int = 5) -> DataFrame:
    """(word, id) of every token that occurs at least ``min_count`` times in ``docs`` (column ``cleaned``); ids count from 0."""
    words = docs.select(F.explode(tokens_of()).alias("word")).groupBy("word").count().filter(F.col("count") >= min_count) \
        .select("word", F.pmod(F.xxhash64("word"), F.lit(PARTS)).alias("part"))
    before = words.groupBy("part").count().select(
        "part", (F.sum("count").over(Window.orderBy("part")) - F.col("count")).alias("before"))  # PARTS rows at most
    nth = F.row_number().over(Window.partitionBy("part").orderBy("word"))
    return words.withColumn("nth", nth).join(F.broadcast(before), "part").select("word", (F.col("before") + F.col("nth") - 1).cast("int").alias("id"))


def neighbour_counts(docs: DataFrame, window: int = 5) -> DataFrame:
    """(a, b, n) for every two words that stand within ``window`` tokens of each other; the nearer they are, the more a place counts."""
    x = docs.select(tokens_of().alias("t"))
    shifted = [F.slice("t", k + 1, F.greatest(F.size("t"), F.lit(0))).alias(f"s{k}") for k in range(window + 1)]
    x = x.select(*shifted).select(F.explode(F.arrays_zip(*[f"s{k}" for k in range(window + 1)])).alias("z")).select("z.*")
    pairs = F.array(*[F.struct(F.least("s0", f"s{k}").alias("a"), F.greatest("s0", f"s{k}").alias("b"), F.lit(window + 1 - k).alias("n"),
                               F.col(f"s{k}").isNotNull().alias("near")) for k in range(1, window + 1)])
    one_way = x.select(F.explode(F.filter(pairs, lambda p: p.near)).alias("p")).groupBy("p.a", "p.b").agg(F.sum("p.n").alias("n"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b", (2 * F.col("n")).alias("n")))) \
        .otherwise(F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n")))
    return one_way.select(F.explode(both).alias("p")).select("p.*")


def train_word_vectors(docs: DataFrame, vector_size: int = 150, window: int = 5, min_count: int = 5, seed: int = 42,
                       max_iter: int = 10) -> DataFrame:
    """(word, vector array<float>) of every token with at least ``min_count`` occurrences in ``docs`` (column ``cleaned``).

    Two words are tied by their positive pointwise mutual information. A word without such a tie gets the zero vector. The same texts give
    the same vectors however they are partitioned, up to rounding: cosines between words agree to 1e-3.
    """
    words = checkpoint(vocabulary(docs, min_count))
    ids = [words.select(F.col("word").alias(c), F.col("id").alias(f"id_{c}")) for c in ("a", "b")]
    near = checkpoint(neighbour_counts(docs, window).join(ids[0], "a").join(ids[1], "b").select("id_a", "id_b", "n"))
    each = checkpoint(near.groupBy("id_a").agg(F.sum("n").alias("n_a")))
    total = each.agg(F.sum("n_a")).first()[0]
    if total is None:
        return words.select("word", F.array_repeat(F.lit(0.0).cast("float"), vector_size).alias("vector"))
    tie = F.log(F.col("n") * F.lit(float(total)) / F.col("n_a") / F.col("n_b"))
    ties = near.join(each, "id_a").join(each.select(F.col("id_a").alias("id_b"), F.col("n_a").alias("n_b")), "id_b") \
        .select("id_a", "id_b", tie.alias("tie")).filter(F.col("tie") > 0)
    als = ALS(rank=vector_size, maxIter=max_iter, regParam=0.1, implicitPrefs=True, alpha=1.0, seed=seed,
              userCol="id_a", itemCol="id_b", ratingCol="tie")
    factors = als.fit(ties).userFactors
    none = F.array_repeat(F.lit(0.0).cast("float"), vector_size)
    return words.join(factors, "id", "left").select("word", F.coalesce("features", none).alias("vector"))


def load_or_train(spark: SparkSession, path: str, source: str, docs: DataFrame, **kw) -> DataFrame:
    """The vectors saved in the folder ``path`` for ``source``; if there are none they are trained on ``docs`` and saved.

    ``source`` names the texts in their present state. Every model has a folder of its own and is listed in ``models`` once it is
    complete, so a run that stops halfway leaves nothing that a later one would read.
    """
    try:
        saved = spark.read.schema("source string, folder string").json(f"{path}/models").filter(F.col("source") == source).first()
    except AnalysisException:  # there is no list yet; any other error is not hidden
        saved = None
    if saved is None:
        folder = f"vectors-{uuid.uuid4().hex[:12]}"
        train_word_vectors(docs, **kw).write.parquet(f"{path}/{folder}")
        spark.createDataFrame([(source, folder)], "source string, folder string").coalesce(1).write.mode("append").json(f"{path}/models")
    else:
        folder = saved["folder"]
    return spark.read.parquet(f"{path}/{folder}")


def _unit(col):
    c = F.transform(col, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.transform(c, lambda x: F.when(norm > 0, x / norm).otherwise(F.lit(0.0)))


def topic_centroids(vecs: DataFrame, seeds: dict[str, list[str]] = TOPIC_SEEDS) -> dict[str, list[float]]:
    """Mean of the unit vectors of each topic's seeds present in the vocabulary.

    Only the seed words' vectors are read (an IN filter), and the result is topics x dimension
    numbers, so it is brought to the driver and embedded in the scoring plan.
    """
    all_seeds = sorted({w for ws in seeds.values() for w in ws})
    rows = (vecs.filter(F.col("word").isin(all_seeds))
            .select("word", _unit(F.col("vector")).alias("u")).collect())
    unit = {r["word"]: r["u"] for r in rows}
    out = {}
    for topic, words in seeds.items():
        present = [unit[w] for w in words if w in unit]
        if present:
            dim = len(present[0])
            out[topic] = [sum(v[i] for v in present) / len(present) for i in range(dim)]
    return out


def topic_expand(vecs: DataFrame, dictionary: DataFrame, seeds: dict[str, list[str]] = TOPIC_SEEDS,
                 top_n: int = 20) -> DataFrame:
    """The top_n non-seed words by cosine similarity to each topic centroid, with translations."""
    cents = topic_centroids(vecs, seeds)
    if not cents:
        return vecs.sparkSession.createDataFrame(
            [], "topic string, rank_no int, keyword_pt string, similarity_score double, translation_en string")
    u = vecs.select("word", _unit(F.col("vector")).alias("u"))
    scored = []
    for topic, c in cents.items():
        cn = sum(x * x for x in c) ** 0.5
        carr = F.array(*[F.lit(float(x)) for x in c])
        dot = F.aggregate(F.zip_with(F.col("u"), carr, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x)
        sim = dot / F.lit(cn) if cn > 0 else F.lit(None).cast("double")
        excluded = F.col("word").isin(seeds[topic])
        scored.append(F.when(~excluded, F.struct(F.lit(topic).alias("topic"), sim.alias("sim"))))
    x = u.select("word", F.explode(F.filter(F.array(*scored), lambda s: s.isNotNull())).alias("s"))
    x = x.select(F.col("s.topic").alias("topic"), F.col("word").alias("keyword_pt"),
                 F.col("s.sim").alias("similarity_score"))
    rk = F.row_number().over(Window.partitionBy("topic").orderBy(F.desc("similarity_score"), F.asc("keyword_pt")))
    x = x.withColumn("rank_no", rk.cast("int")).filter(F.col("rank_no") <= top_n)
    x = translate(x, dictionary, "keyword_pt", "translation_en", missing=UNTRANSLATED)
    return x.select("topic", "rank_no", "keyword_pt", "similarity_score", "translation_en")


def topic_term_max(topics: DataFrame, top_n: int = 50) -> DataFrame:
    """Per polarity (topic name prefix) and translated term, the best similarity; top_n per polarity."""
    pol = F.when(F.col("topic").startswith("positive"), "positive") \
        .when(F.col("topic").startswith("negative"), "negative")
    g = topics.withColumn("polarity", pol).filter(F.col("polarity").isNotNull()) \
        .groupBy("polarity", "translation_en").agg(F.max("similarity_score").alias("weight"))
    rk = F.row_number().over(Window.partitionBy("polarity").orderBy(F.desc("weight"), F.asc("translation_en")))
    return g.withColumn("_r", rk).filter(F.col("_r") <= top_n).select("polarity", "translation_en", "weight")


#: Words whose vectors may be broadcast, some 0.7 kB each.
BROADCAST_WORDS = 200_000


def _closest(centroids: dict[str, list[float]]):
    """For ``mapInArrow``: the topic closest to each comment, whose words (``DOC_KEY``, vector) stand one after another."""
    names, c = list(centroids), np.array(list(centroids.values()))
    c = c / np.sqrt(np.einsum("ij,ij->i", c, c))[:, None]

    def score(rows: pa.Table, starts: np.ndarray) -> list[pa.RecordBatch]:
        v = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1).astype(float)
        norm = np.sqrt(np.einsum("ij,ij->i", v, v))[:, None]
        total = np.add.reduceat(np.divide(v, norm, out=np.zeros_like(v), where=norm > 0), starts, axis=0)
        length = np.sqrt(np.einsum("ij,ij->i", total, total))
        told = length > 0
        cosine = np.clip(np.einsum("ij,kj->ik", total[told], c) / length[told, None], -1, 1)
        best = cosine.argmax(axis=1)  # the first of equals
        return rows.select(DOC_KEY).take(pa.array(starts[told])).append_column("topic", pa.array(names).take(pa.array(best))) \
            .append_column("similarity", pa.array(cosine.max(axis=1))).combine_chunks().to_batches()

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # words of the last comment, which may go on in the next batch
        for batch in chain(batches, [None]):
            parts = [t for t in (held, batch) if t is not None and t.num_rows]
            if not parts:
                continue
            rows = pa.concat_tables([t if isinstance(t, pa.Table) else pa.Table.from_batches([t]) for t in parts])
            new = np.zeros(rows.num_rows, bool)
            new[0] = True
            for k in DOC_KEY:
                new[1:] |= pc.fill_null(pc.not_equal(rows[k][1:], rows[k][:-1]), True).to_numpy()
            starts = np.flatnonzero(new)
            if batch is not None:
                held, rows, starts = rows.slice(starts[-1]), rows.slice(0, starts[-1]), starts[:-1]
            if len(starts):
                yield from score(rows, starts)
    return closest


def comment_topics(docs: DataFrame, vecs: DataFrame, seeds: dict[str, list[str]] = TOPIC_SEEDS) -> DataFrame:
    """(review_id, order_id, topic, similarity): the topic closest to each comment of ``docs`` with cleaned text.

    A comment's vector is the mean of the unit vectors of its words, repeated ones included; of equally close topics the first by name counts.
    Both are null where no word of the comment has a vector or no topic has one. The vectors are broadcast to the comments, so that none is
    shuffled; only those of a vocabulary beyond ``BROADCAST_WORDS`` are.
    """
    told = docs.filter(F.col("cleaned") != "").select(*DOC_KEY, "cleaned")
    cents = {t: c for t, c in sorted(topic_centroids(vecs, seeds).items()) if any(c)}
    if not cents:
        return told.select(*DOC_KEY, F.lit(None).cast("string").alias("topic"), F.lit(None).cast("double").alias("similarity"))
    # in order of the alphabet, so that the order of a comment's words does not even change the rounding
    words = told.groupBy(*DOC_KEY).agg(F.array_sort(F.flatten(F.collect_list(tokens_of()))).alias("words")).select(*DOC_KEY, F.explode("words").alias("word"))
    if vecs.count() <= BROADCAST_WORDS:
        met = words.join(F.broadcast(vecs), "word")  # keeps the order of the words
    else:
        met = words.join(vecs, "word").repartition(*DOC_KEY).sortWithinPartitions(*DOC_KEY, "word")
    best = met.select(*DOC_KEY, "vector").mapInArrow(_closest(cents), "review_id string, order_id string, topic string, similarity double")
    return told.select(*DOC_KEY).join(best, DOC_KEY, "left").select(*DOC_KEY, "topic", "similarity")


def topic_shares(comments: DataFrame) -> DataFrame:
    """(customer_state, topic, comments, share): how the comments of every state spread over the topics; null is a topic and a state of its own."""
    n = comments.groupBy("customer_state", "topic").agg(F.count("*").alias("comments"))
    return n.withColumn("share", F.col("comments") / F.sum("comments").over(Window.partitionBy("customer_state")))
