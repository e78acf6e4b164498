"""Passages that repeat across documents, found by equal content-defined chunks and followed word by word to their ends."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.columns import DOCUMENT, beside
from lanewise.llm.words import Words, mix, powers, slices, words_of
from lanewise.session import checkpoint, work_dir

_STEP = np.uint64(0x9FB21C651E98DF25)
_BACK = np.uint64(pow(int(_STEP), -1, 2**64))
_LOW = 2**32 - 1
_ROWS = "digest long, body long, doc_id long, own long, place long, span long"


class Runs:
    """Hashes of any runs of words in constant time each."""

    def __init__(self, words: Words) -> None:
        n = len(words.hash)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(words.hash * powers(_STEP, n), out=self.sums[1:])
        self.back = powers(_BACK, n)

    def __call__(self, at: np.ndarray, n: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[at + n] - self.sums[at]) * self.back[at])


def gear(words: Words, reach: int) -> np.ndarray:
    """A rolling hash at each word: it shifts in one word at a time and has forgotten a word after ``reach`` of them."""
    out = words.hash.copy()
    for k in range(1, reach):
        out[:-k] += words.hash[k:] << np.uint64(16 * k)
    return mix(out)


def lowest(value: np.ndarray, reach: int) -> np.ndarray:
    """For each place the one with the least value from there on among ``reach`` (a power of two), the last of equal ones."""
    least, width = np.arange(len(value)), 1
    while width < reach:
        a, b = least[:-width], least[width:]
        least = np.where(value[b] <= value[a], b, a)
        width *= 2
    return least


def stretches(words: Words, runs: Runs, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(digest of a chunk, first word, number of words) of stretches that hold every window of ``min_words`` words once.

    Chunks are cut by content: one begins where the gear hash is lowest among the first words of a window, and ends where it is lowest among some
    words further on. Both cuts lie in the window and depend on nothing outside, so equal windows have equal chunks wherever they stand, and an
    insertion moves only the cuts beside it. Neighbouring windows with the same chunk make a stretch.
    """
    first = 1 << (max(1, 2 * min_words // 3).bit_length() - 1)
    spare = min_words - first
    last, memory = 1 << max(0, (spare // 2).bit_length() - 1), 1 + spare // 8
    shortest = max(1, spare - last - memory + 2)
    n = len(words.hash) - min_words + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none
    value = gear(words, memory)
    at = np.flatnonzero(words.doc[:n] == words.doc[min_words - 1:])
    begin = lowest(value, first)[at]
    new = np.flatnonzero(np.diff(begin, prepend=-1))
    begin = begin[new]
    # only the last window of one word has its cut at the end of all words
    end = lowest(np.append(value, np.zeros(last, np.uint64)), last)[begin + shortest]
    return runs(begin, end - begin), at[new], np.diff(new, append=len(at)) + min_words - 1


def table(batch: pa.RecordBatch, words: Words, digest: np.ndarray, body: np.ndarray, at: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
    """Runs of words as rows: place is first word and number of words, span is first and last byte, 32 bits each."""
    doc = words.doc[at]
    base = words.offsets[doc]
    return pa.RecordBatch.from_arrays([
        pa.array(digest.astype(np.int64)), pa.array(body.astype(np.int64)), batch.column("doc_id").take(pa.array(doc)),
        batch.column("own").take(pa.array(doc)), pa.array((at - words.first[doc]) << 32 | n),
        pa.array((words.start[at] - base) << 32 | (words.end[at + n - 1] - base)),
    ], ["digest", "body", "doc_id", "own", "place", "span"])


def chunked(texts: DataFrame, min_words: int) -> DataFrame:
    """The stretches of each text; ``body`` is the hash of all words of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = words_of(batch.column("text"))
            runs = Runs(words)
            digest, at, n = stretches(words, runs, min_words)
            if len(at):
                yield table(batch, words, digest, runs(at, n), at, n)

    return texts.mapInArrow(run, _ROWS)


def windows(texts: DataFrame, min_words: int) -> DataFrame:
    """Every window in the stretches ``places`` of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            words = words_of(batch.column("text"))
            places = batch.column("places")
            doc = np.repeat(np.arange(batch.num_rows), places.value_lengths().to_numpy(zero_copy_only=False))
            place = places.flatten().to_numpy()
            n = (place & _LOW) - min_words + 1
            within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(words.first[doc] + (place >> 32), n) + within
            digest = Runs(words)(at, min_words)
            yield table(batch, words, digest, digest, at, np.full(len(at), min_words))

    return texts.mapInArrow(run, _ROWS)


def shared(rows: DataFrame) -> DataFrame:
    """The rows whose digest several documents have, with the smallest doc_id that has it and whether its bodies differ."""
    # stored, so that the join shuffles both sides anew and a digest found in very many texts can be split
    found = checkpoint(rows.groupBy("digest").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                                  (F.min("body") != F.max("body")).alias("differ"))
                       .filter("low < high").select("digest", "low", "differ"))
    return rows.join(found, "digest").select("doc_id", "own", "place", "span", (F.col("doc_id") == F.col("low")).alias("kept"), "differ")


def own(doc_id: str = "doc_id") -> Column:
    """Tells apart texts that have the same doc_id."""
    return F.xxhash64(doc_id, F.col("text").cast("string"))


def spans_of(docs: DataFrame, min_words: int) -> DataFrame:
    """(doc_id, own, start, end, n_words, kept), see ``repeated_spans``."""
    texts = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"), own().alias("own"))
    found = checkpoint(shared(chunked(texts, min_words)))
    # where a common chunk stands in different stretches, only some of the windows may be the same
    unclear = found.filter("differ").groupBy("own").agg(F.collect_set("place").alias("places"))
    # stored in columns, which take less room than the texts that another shuffle would move
    path = work_dir(docs.sparkSession, "windows")
    windows(texts.join(unclear, "own"), min_words).drop("body").write.parquet(path)
    single = shared(docs.sparkSession.read.schema(_ROWS).parquet(path).withColumn("body", F.col("digest")))
    rows = found.filter("NOT differ").union(single).select(
        "doc_id", "own", "kept", F.shiftright("place", 32).alias("word"), F.col("place").bitwiseAND(_LOW).alias("n"),
        F.shiftright("span", 32).alias("start"), F.col("span").bitwiseAND(_LOW).alias("end"))
    order = Window.partitionBy("own", "doc_id", "kept").orderBy("word", "n")
    before = F.max(F.col("word") + F.col("n")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("new", F.coalesce(F.col("word") > before, F.lit(True)).cast("int"))
    return rows.withColumn("part", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy("own", "doc_id", "kept", "part") \
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max(F.col("word") + F.col("n")) - F.min("word")).alias("n_words")) \
        .select("doc_id", "own", "start", "end", "n_words", "kept")


def repeated_spans(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """(doc_id, start, end, n_words, kept): passages of ``min_words`` words and more that stand in several documents, by byte range of the text.

    Every such passage is found, from its first word to its last, and nothing shorter. ``kept`` marks what no document with a smaller
    doc_id has. All else has an earlier copy: each of its words lies in ``min_words`` words in a row that such a document has, too.
    Where the end of one passage is the beginning of another, a kept and another row may overlap. Repeats inside one document are no
    matter. Letter case and white space do not count. Null, empty and blank texts, rows without a doc_id and an empty table give no
    rows; a repeated row counts once; other columns are not read.
    """
    return spans_of(docs, min_words).drop("own")


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with every repeated passage cut from all documents but the first that has it.

    A document of which nothing is left goes; one without repeats stays as it is, null text included. Rows without a doc_id come after
    all others; rows with the same doc_id are not compared with one another. ``n_chars``, where present, follows the new text. Other columns
    pass through, whatever their names.
    """
    return beside(docs, DOCUMENT, lambda own: _without_repeats(own, min_words))


def _without_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    late = F.xxhash64(F.col("text").cast("string")).bitwiseOR(2**62).bitwiseAND(2**63 - 1)
    keyed = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), late))
    spans = spans_of(keyed.select(F.col("_id").alias("doc_id"), "text"), min_words).filter("NOT kept").groupBy(F.col("own").alias("_own")) \
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    rows = keyed.join(spans, own("_id") == F.col("_own"), "left").drop("_id", "_own")
    at = rows.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            spans = batch.column("_spans").to_pylist()
            texts = batch.column("text").to_pylist() if any(spans) else batch.column("text")
            for i, cuts in enumerate(spans):
                if cuts:
                    raw, out, done = texts[i].encode(), [], 0
                    for c in cuts:
                        out.append(raw[done:c["start"]])
                        done = c["end"]
                    texts[i] = b"".join([*out, raw[done:]]).decode().strip()
            columns = batch.columns[:-1]
            columns[at] = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string())
            left = pa.array([not cuts or bool(texts[i]) for i, cuts in enumerate(spans)])
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1]).filter(left)

    out = rows.mapInArrow(run, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that several documents share, with the copy that stays."""
    return repeated_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))
