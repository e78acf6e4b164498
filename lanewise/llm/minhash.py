"""Near-duplicate texts: MinHash bands propose, a sequential Bayesian test prunes, full sets decide."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.components import connected
from lanewise.llm.groups import bounds, by_key
from lanewise.llm.words import mix, shingles, slices, words_of
from lanewise.session import checkpoint

BANDS = 24
ROWS = 5
HASHES = BANDS * ROWS
#: Signatures are compared in batches of so many values; after each the posterior may end the comparison.
BATCH = 40
#: A pair is given up when the posterior probability that it reaches the threshold falls below this.
MISS = 1e-4
#: Texts, and shingles of all of them, that are compared within one task at a time. A larger bucket is dealt into blocks of this size.
BLOCK = 4096
BLOCK_SHINGLES = 4_000_000

_rng = np.random.default_rng(20)
_FACTOR = _rng.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SEED = _rng.integers(0, 2**32, HASHES, dtype=np.uint32)


def signature(shingle_hashes: np.ndarray) -> np.ndarray:
    x = (shingle_hashes >> np.uint64(32)).astype(np.uint32)
    return ((x[:, None] ^ _SEED) * _FACTOR).min(axis=0)


@lru_cache(maxsize=None)
def least_matches(threshold: float, miss: float = MISS) -> tuple[tuple[int, int], ...]:
    """(values compared, fewest equal ones to go on) after each batch.

    The prior of the similarity s is uniform. Two signature bytes agree with probability
    s + (1 - s) / 256. The first count whose posterior gives s >= threshold at least ``miss`` is kept.
    """
    s = (np.arange(2000) + 0.5) / 2000
    p = s + (1 - s) / 256
    out = []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            log = m * np.log(p) + (n - m) * np.log1p(-p)
            like = np.exp(log - log.max())
            if like[s >= threshold].sum() >= miss * like.sum():
                out.append((n, m))
                break
    return tuple(out)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, sig, bands) of each text; equal sets have equal (set_a, set_b)."""
    schema = "doc_id long, n_shingles long, set_a long, set_b long, sig binary, bands array<long>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (s for b in batches for s in slices(b)):
            ids = batch.column("doc_id").to_numpy()
            sets = shingles(words_of(batch.column("text")), size)
            mins = np.zeros((len(sets), HASHES), np.uint32)
            keys = np.zeros((len(sets), 2), np.uint64)
            for i, s in enumerate(sets):
                if len(s):
                    mins[i] = signature(s)
                    keys[i] = s.sum(), np.bitwise_xor.reduce(mix(s))
                else:  # a text without words is like no other
                    keys[i] = int(ids[i]) & (2**64 - 1), 0
            band = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(sets), 1), np.uint64)
            for r in range(ROWS):
                band = mix(band * np.uint64(31) + mins[:, r::ROWS])
            n = np.array([len(s) for s in sets], np.int64)
            low = (mins * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n), pa.array(keys[:, 0].astype(np.int64)), pa.array(keys[:, 1].astype(np.int64)),
                pa.array([x.tobytes() for x in low], pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, (len(n) + 1) * BANDS, BANDS, dtype=np.int32), band.astype(np.int64).ravel()),
            ], ["doc_id", "n_shingles", "set_a", "set_b", "sig", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id IS NOT NULL") \
        .mapInArrow(run, schema)


def buckets(texts: DataFrame) -> DataFrame:
    """(key, blocks, doc_id) of the sketched texts that share a band with another, and the number of blocks for their bucket.

    Buckets of several bands that hold the same texts count once.
    """
    keys = texts.filter("n_shingles > 0").select("doc_id", "n_shingles", F.explode("bands").alias("key"))
    who = F.xxhash64("doc_id").cast("decimal(38,0)")
    found = keys.groupBy("key").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"), F.sum(who).alias("who"), F.min("doc_id").alias("low")) \
        .filter("n > 1").groupBy("n", "size", "who", "low").agg(F.min("key").alias("key"))
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK, F.col("size") / BLOCK_SHINGLES)).cast("int")
    return keys.join(found.select("key", blocks.alias("blocks")), "key").select("key", "blocks", "doc_id")


def dealt(member: DataFrame) -> DataFrame:
    """Cells (cell, side, group, doc_id) that compare the texts of each block; a bucket of several blocks is dealt out twice.

    The second deal mixes the blocks of the first, which joins the parts of a large group of near copies.
    """
    deals = F.when(F.col("blocks") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    member = member.select("*", F.explode(deals).alias("deal"))
    block = F.pmod(F.xxhash64("doc_id", "deal"), "blocks")
    return member.select(F.xxhash64("key", "deal", block).alias("cell"), F.col("doc_id").alias("side"), F.col("doc_id").alias("group"), "doc_id")


def remaining(member: DataFrame, joined: DataFrame) -> DataFrame:
    """Cells (cell, side, group, doc_id) for every pair of a bucket of several blocks that ``joined`` (node, component) leaves apart.

    At least one text of such a pair lies outside the bucket's largest group, so only those texts are compared with all the others.
    """
    member = checkpoint(member.join(joined, F.col("doc_id") == F.col("node"), "left")
                        .select("key", "blocks", "doc_id", F.coalesce("component", "doc_id").alias("group")))
    groups = member.groupBy("key", "blocks", "group").agg(F.count("*").alias("n")).groupBy("key", "blocks") \
        .agg(F.sum("n").alias("n"), F.max(F.struct("n", "group")).alias("top")).filter("n > top.n")
    share = (F.col("n") - F.col("top.n")) / F.col("n")
    groups = checkpoint(groups.select("key", F.col("top.group").alias("top"), F.ceil(share * F.col("blocks")).cast("int").alias("outer_blocks")))
    member = member.join(groups, "key")
    inner, outer = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"), F.pmod(F.xxhash64("doc_id", F.lit(1)), "outer_blocks").cast("int")
    each = member.select("key", F.lit(0).cast("long").alias("side"), "group", "doc_id", inner.alias("inner"),
                         F.explode(F.sequence(F.lit(0), F.col("outer_blocks") - 1)).alias("outer"))
    apart = member.filter("group <> top").select("key", F.lit(1).cast("long").alias("side"), "group", "doc_id", outer.alias("outer"),
                                                 F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("inner"))
    return each.unionByName(apart).select(F.xxhash64("key", "inner", "outer").alias("cell"), "side", "group", "doc_id")


def linked(sig: np.ndarray, sets: list[np.ndarray], threshold: float, side: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links between texts of different sides that join the same texts as all such links would, without listing those inside a joined group.

    ``group`` tells which texts are joined already.
    Text by text: the earlier ones outside its group that survive the size bound and the Bayesian test,
    likest first, are checked on full sets until one links; then its group counts as joined.
    """
    percent = round(100 * threshold)
    size = np.array([len(s) for s in sets])
    group = group.copy()
    out = []
    steps = least_matches(threshold)
    for i in range(1, len(sets)):
        ok = np.minimum(size[:i], size[i]) * 100 >= percent * np.maximum(size[:i], size[i])
        ok &= (group[:i] != group[i]) & (side[:i] != side[i])
        left = np.flatnonzero(ok)
        same, done = np.zeros(len(left), np.int64), 0
        for n, least in steps:
            same = same + (sig[left, done:n] == sig[i, done:n]).sum(axis=1)
            keep = same >= least
            left, same, done = left[keep], same[keep], n
        left = left[np.argsort(-same, kind="stable")]
        while len(left):
            j = left[0]
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (size[i] + size[j] - both):
                out.append((i, int(j)))
                group[group == group[j]] = group[i]
                left = left[group[left] != group[i]]
            else:
                left = left[1:]
    return out


def compared(cells: DataFrame, docs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Verified links (a, b) between the texts of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_key(batches, "cell"):
            ids, side, group = (table[c].to_numpy() for c in ("doc_id", "side", "group"))
            sig = np.frombuffer(b"".join(table["sig"].to_pylist()), np.uint8).reshape(-1, HASHES)
            sets = [s for b in table.combine_chunks().to_batches() for p in slices(b) for s in shingles(words_of(p.column("text")), size)]
            found = []
            for a, b in bounds(table["cell"].to_numpy()):
                found += [(ids[a + i], ids[a + j]) for i, j in linked(sig[a:b], sets[a:b], threshold, side[a:b], group[a:b])]
            if found:
                x = np.array(found, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x[:, 0]), pa.array(x[:, 1])], ["a", "b"])

    rows = cells.join(texts.select("doc_id", "sig"), "doc_id") \
        .join(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "doc_id")
    return rows.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(run, "a long, b long")


def links(docs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Verified links (a, b) that join the same texts as all links between texts with different sets.

    Texts in a bucket of several blocks are first compared block by block. Only those that are not joined then are compared across blocks,
    so the work for a large group of near copies grows with the group, not with its square.
    """
    member = checkpoint(buckets(texts))
    found = checkpoint(compared(dealt(member), docs, texts, size, threshold))
    large = member.filter("blocks > 1")
    if large.isEmpty():
        return found
    return found.union(compared(remaining(large, connected(found)), docs, texts, size, threshold))


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for the texts in ``docs`` (doc_id, text).

    Two texts are linked when their sets of ``size``-word shingles have a Jaccard similarity of at least
    ``threshold`` (a whole percentage). ``component_id`` is the smallest doc_id that links lead to, the own
    one included, and ``kept`` marks that document. Texts with equal sets are collapsed before any
    comparison. A null, empty or blank text has no shingles and no links. Rows without a doc_id take no
    part; doc_id is taken to be unique, and a repeated row counts once; other columns are not read. An empty table gives an empty result.
    """
    told = checkpoint(sketches(docs, size))
    first = checkpoint(told.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep")))  # stored, so that a join can split a large group
    texts = told.join(first, ["set_a", "set_b"]).filter("doc_id = rep").select("doc_id", "n_shingles", "sig", "bands") \
        .dropDuplicates(["doc_id"])
    texts = checkpoint(texts)
    joined = connected(links(docs, texts, size, threshold))
    out = told.join(first, ["set_a", "set_b"]).join(joined, F.col("rep") == F.col("node"), "left")
    component = F.coalesce("component", "rep")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")) \
        .distinct()


def without_near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row of each group of ``near_duplicates``: the one with the smallest doc_id, or one without a doc_id if all are.

    Rows are told apart by all their columns, so doc_id may be null or stand in several rows. Of equal rows one stays.
    """
    row = "_row"
    while row in docs.columns:
        row += "_"
    # a hash passes over nulls, so which columns are null counts as well
    rows = docs.withColumn(row, F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), size, threshold)
    told = rows.groupBy(F.col(row).alias("row")).agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row", "n")).alias("first")
    kept = checkpoint(told.join(groups, F.col("row") == F.col("doc_id")).groupBy("component_id").agg(first)
                      .select(F.col("first.row").alias(row), F.col("first.n").alias("n")))
    once = rows.join(kept.filter("n = 1"), row, "left_semi")
    again = rows.join(kept.filter("n > 1"), row, "left_semi").dropDuplicates([row])
    return once.union(again).drop(row)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents that share at least 80 % of their two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=2, threshold=0.8)
