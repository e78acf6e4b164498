"""From raw documents to training sequences, one stage after another.

Every stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it has kept. ``run`` writes
what a stage returns to the shared folder and hands the stored table to the next, so a lost executor costs no more than a part of
one stage. All stages but the last return the columns that they are given; other columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import language, minhash, mixing, packing, repeats, tokens
from lanewise.llm.columns import DOCUMENT, beside
from lanewise.session import work_dir


#: From this score on, the network's answer takes the place of another label. On held-out documents it was then always right.
SURE = 0.95


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with a language; those that are null or have no letter go.

    A missing ``lang`` is filled in, and one that the network is sure is wrong is replaced. Repeated rows are treated alike.
    """
    network = language.fit(docs.select("doc_id", "text", "lang"))

    def told(own: DataFrame) -> DataFrame:
        found = language.identify(own, network).filter(F.col("lang_pred") != language.UNKNOWN)
        better = F.col("lang").isNull() | (F.col("score") >= SURE)
        return found.withColumn("lang", F.when(better, F.col("lang_pred")).otherwise(F.col("lang"))).select(own.columns)
    return beside(docs, DOCUMENT, told)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group that shares at least 80 % of its five-word shingles: the one with the smallest doc_id.

    Repeated rows count as such a group, and rows without a doc_id are compared like all others.
    """
    return minhash.without_near_duplicates(docs, size=5, threshold=0.8)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words and more that an earlier document has; null texts stay as they are."""
    return repeats.without_repeats(docs, min_words=50)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which large sources and languages weigh less and every topic as much as before.

    Rows with a null source or language keep their share, rows without text stay, repeated rows are kept or left together.
    """
    rates, _ = mixing.corpus_rates(mixing.measure(docs))
    return beside(docs, DOCUMENT, lambda own: mixing.keep_mixed(own.withColumn("topic", mixing.topic(F.col("text"))), rates).select(own.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 1024. A null text is its end token alone, repeated rows are packed each time."""
    return packing.pack(docs, tokens.tokenizer_file())


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", drop_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` in ``data_dir``; returns the packed pieces."""
    docs, out = spark.read.parquet(f"{data_dir}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
