"""Review-text jobs: cleaning, n-grams, TF-IDF keywords, translations, word vectors, topics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.operators import text as T
from lanewise.operators import topics
from lanewise.session import checkpoint, shared_dir, work_dir
from lanewise.sources import files
from lanewise.sources.tables import read_distinct, read_table


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per (review_id, order_id), copies removed.

    Only the columns the text jobs use are read and compared (copies share their keys, so the
    projection has copies exactly where the table has).
    """
    return T.cleaned_reviews(read_distinct(spark, data_dir, "reviews", ["review_score", "review_comment_message"]))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews whose message is present (documents that clean to '' included)."""
    return cleaned(spark, data_dir).filter(F.col("has_message"))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned(spark, data_dir).select("review_id", "order_id", "review_score", "cleaned")


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ngrams(cleaned(spark, data_dir))


def top_tfidf(spark: SparkSession, data_dir: str, top_n: int = 25, vocab_size: int = 1000) -> DataFrame:
    return T.tfidf_top_terms(corpus(spark, data_dir), [], vocab_size=vocab_size, top_n=top_n)


def tfidf_by_score(spark: SparkSession, data_dir: str, top_n: int = 50, vocab_size: int = 1000,
                   out_dir: str | None = None) -> DataFrame:
    """Top keywords of every review score in one job, with English translations.

    Each score's table is also written as CSV with header (partitioned by score).
    """
    top = T.tfidf_top_terms(corpus(spark, data_dir), ["review_score"], vocab_size=vocab_size, top_n=top_n)
    top = top.select("review_score", "rank_no", F.col("term").alias("keyword_pt"), F.col("score").alias("tfidf_score"))
    out = T.translate(top, read_table(spark, data_dir, "term_dictionary"), "keyword_pt", "translation_en")
    out = checkpoint(out.select("review_score", "rank_no", "keyword_pt", "tfidf_score", "translation_en"))
    out.repartition("review_score").write.mode("overwrite").partitionBy("review_score") \
        .option("header", True).csv(os.path.join(out_dir or work_dir(spark, "keywords"), "keywords_by_score"))
    return out


def translate_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.translate_tokens(cleaned(spark, data_dir), read_table(spark, data_dir, "term_dictionary"))


def cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.cloud_weights(tfidf_by_score(spark, data_dir))


def word_vectors(spark: SparkSession, data_dir: str, model_dir: str | None = None, **kw) -> DataFrame:
    """(word, vector) trained on the review corpus, or as saved in ``model_dir`` by an earlier run over the same files."""
    files_used = read_table(spark, data_dir, "reviews").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files_used.agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()
    return topics.load_or_train(spark, model_dir or os.path.join(shared_dir(spark), "lanewise-out", "word-vectors"), f"{state[0]} files, {state[1]}, {kw}",
                                corpus(spark, data_dir), **kw)


def train_word2vec(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One row per vocabulary word with its 150-dimensional vector; the model is saved and reused while the reviews stay as they are."""
    return word_vectors(spark, data_dir, model_dir)


def topic_expand(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    vecs = word_vectors(spark, data_dir, model_dir)
    return files.save_report(topics.topic_expand(vecs, read_table(spark, data_dir, "term_dictionary")), "topics", out_dir)


def topic_term_max(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    return topics.topic_term_max(topic_expand(spark, data_dir, model_dir))


def comment_topic_map(spark: SparkSession, data_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The delivery or product topic closest to every review comment, with the state of the customer who wrote it.

    The share of each topic among the comments of a state is saved as ``topic_shares``.
    """
    told = topics.comment_topics(cleaned(spark, data_dir), word_vectors(spark, data_dir, model_dir))
    buyers = read_distinct(spark, data_dir, "purchases", ["customer_id"]) \
        .join(read_distinct(spark, data_dir, "shoppers", ["customer_id", "customer_state"]), "customer_id").select("order_id", "customer_state")
    out = checkpoint(told.join(buyers, "order_id", "left").select("review_id", "order_id", "customer_state", "topic", "similarity"))
    files.save_report(topics.topic_shares(out), "topic_shares", out_dir)
    return out
