"""Fingerprints from spots: common words and some others, each with the chain of content words that follows it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lanewise.llm.words import Words, mix, powers, slices, words_of

#: Common words of English, German, French and Spanish, after which a chain begins.
ANCHORS = """the of and to in is that it for was with as be this by at are
der die und den von zu das mit
de la le et des les un en que pour
el los del y las con por una""".split()
#: Content words in a chain.
CHAIN = 2
#: One in so many content words, chosen by its hash, begins a chain too, so that texts without common words have chains.
EVERY = 4
#: Sets whose sizes rule out this likeness are not compared.
FLOOR = 0.05

_STEP = powers(np.uint64(0xA0761D6478BD642F), CHAIN + 1)


def signatures(words: Words, anchors: np.ndarray) -> list[np.ndarray]:
    """The sorted distinct signatures of each text, 32 bits each.

    They are its chains and its first word, whatever else the text holds, so a part that stays the same keeps its signatures. A text
    without words has none.
    """
    common = np.isin(words.hash, anchors)
    content = np.flatnonzero(~common)
    spot = np.flatnonzero(common | (words.hash % np.uint64(EVERY) == 0))
    next_content = np.searchsorted(content, spot, side="right")
    whole = next_content + CHAIN <= len(content)
    spot, next_content = spot[whole], next_content[whole]
    whole = words.doc[content[next_content + CHAIN - 1]] == words.doc[spot] if len(spot) else whole[:0]
    spot, next_content = spot[whole], next_content[whole]
    value = words.hash[spot] * _STEP[0]
    for k in range(CHAIN):
        value += words.hash[content[next_content + k]] * _STEP[k + 1]
    value = (mix(value) >> np.uint64(32)).astype(">u4")
    first = np.searchsorted(spot, words.first)
    out = []
    for d, (a, b) in enumerate(zip(first[:-1], first[1:])):
        begin = words.hash[words.first[d]:words.first[d + 1]][:1] >> np.uint64(32)
        out.append(np.unique(np.concatenate([value[a:b], begin.astype(">u4")])).astype(">u4"))
    return out


def length_part(n: int, floor: float = FLOOR) -> int:
    """The partition of a set by its length. Sets that are not in the same or neighbouring ones are less alike than ``floor``."""
    return int(math.log(n) / -math.log(floor)) if n else -2


def jaccard(a: np.ndarray, b: np.ndarray, floor: float = FLOOR) -> float:
    """Likeness of two signature sets; 0 where their lengths alone keep it below ``floor``. Two empty sets are alike."""
    few, many = sorted((len(a), len(b)))
    if not many:
        return 1.0
    if abs(length_part(few, floor) - length_part(many, floor)) > 1 or few < floor * many:
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def fingerprint(df: DataFrame, texts: Mapping[str, str], likeness: Mapping[str, tuple[str, str]] | None = None) -> DataFrame:
    """``df`` with the text columns named in ``texts`` replaced by fingerprints under their new names.

    A fingerprint is the text's sorted signatures in hexadecimal, so equal texts have equal ones and
    letter case and white space do not count. A new name of None drops the column after use. ``likeness``
    names columns to add: the Jaccard similarity, 0 to 1, of the signatures of two of the text columns. A null text counts as
    empty and has the empty fingerprint. Other columns pass through as they are; repeated rows and
    empty tables need no care.
    """
    likeness = dict(likeness or {})
    rest = [f for f in df.schema if f.name not in texts]
    made = [T.StructField(new, T.StringType()) for new in texts.values() if new]
    schema = T.StructType([*rest, *made, *(T.StructField(name, T.DoubleType()) for name in likeness)])
    largest = next(iter(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = np.unique(words_of(pa.array(ANCHORS)).hash)
        for batch in (s for b in batches for s in slices(b, largest)):
            sets = {name: signatures(words_of(batch.column(name)), anchors) for name in texts}
            columns = [batch.column(f.name) for f in rest]
            columns += [pa.array([s.tobytes().hex() for s in sets[name]], pa.string()) for name, new in texts.items() if new]
            columns += [pa.array([jaccard(x, y) for x, y in zip(sets[a], sets[b])], pa.float64()) for a, b in likeness.values()]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.select(*(f.name for f in rest), *texts).mapInArrow(run, schema)


def with_next(docs: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each document with the text of the next one by doc_id, the last with that of the first.

    The texts are shuffled once, by ranges of doc_id; a copy of each range's first document goes to the range before. Null texts
    count as empty. Rows without a doc_id take no part; rows with equal ids follow one another by text; a single document is
    its own next; other columns are not read.
    """
    rows = docs.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    many = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted({int(x) for x in rows.select("doc_id").approxQuantile("doc_id", [i / many for i in range(1, many)], 0.25 / many)})
    part = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<long>"), lambda c: c <= F.col("doc_id")))
    # one row for each range
    first = sorted((r["part"], r["low"]) for r in rows.select("doc_id", part.alias("part")).groupBy("part").agg(F.min("doc_id").alias("low")).collect())
    before = {low: first[i - 1][0] for i, (_, low) in enumerate(first)}
    copy = F.when(F.col("doc_id").isin(list(before)), F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("doc_id")]) if before else F.lit(None)
    places = F.array_compact(F.array(F.struct(part.alias("part"), F.lit(False).alias("copy")), F.when(copy.isNotNull(), F.struct(copy.cast("int").alias("part"), F.lit(True).alias("copy")))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([*([last] if last else []), batch]).combine_chunks()
            now, then = table.slice(0, table.num_rows - 1), table.slice(1)
            follows = pc.and_(pc.equal(now["part"], then["part"]), pc.invert(now["copy"]))
            out = pa.table([now["doc_id"], now["text"], then["text"]], ["doc_id", "text", "next_text"]).filter(follows)
            yield from out.to_batches()
            last = batch.slice(batch.num_rows - 1)

    return rows.select("doc_id", "text", F.inline(places)).repartition("part").sortWithinPartitions("part", "copy", "doc_id", "text") \
        .mapInArrow(run, "doc_id long, text string, next_text string")


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its last quarter replaced by the beginning of the next document.

    ``near_edited`` and ``near_next`` tell how alike the document is to its edited text, which it should be, and to the next document.
    """
    docs = with_next(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumn("n_chars", F.length("text").cast("long"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - F.col("new")), F.substring("next_text", F.lit(1), F.col("new")))
    docs = docs.withColumn("new", F.floor(F.col("n_chars") / 4).cast("int")).withColumn("edited", edited)
    docs = docs.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "text", "edited", "next_text")
    return fingerprint(docs, {"text": "fingerprint", "edited": "edited_fingerprint", "next_text": None},
                       {"near_edited": ("text", "edited"), "near_next": ("text", "next_text")})
