"""The trie of all beginnings that conversations share, built from fingerprints of turn sequences.

The fingerprint of a sequence of turns is a polynomial in their digests. Those of two sequences give that of their concatenation, so
partitions are scanned side by side, and a conversation that branches off another is fingerprinted from the parts of both without
its text ever being put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lanewise.llm.turns import in_order
from lanewise.session import checkpoint

PRIME = 2**127 - 1
BASE = 0x4F1BBCDCBFA53E0AF9CE60302E76E41B
INVERSE = pow(BASE, -1, PRIME)
EMPTY = bytes(16)

#: Nodes of one conversation, or ids of one node, that are added up together before the sums are.
RUN = 4096


def joined(first: int, second: int, n: int) -> int:
    """The fingerprint of a sequence followed by another one of n turns."""
    return (first * pow(BASE, n, PRIME) + second) % PRIME


def _number(value: bytes | None) -> int:
    return int.from_bytes(value or EMPTY, "big")


def _columns(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*rows), fields)], [n for n, _ in fields])


def carried(ends: list[Row]) -> dict[int, tuple[int, int, int]]:
    """{part: (conv_id, turns, fingerprint)} of what the parts before it hold of the first conversation of a part."""
    before, out = (None, 0, 0), {}
    for r in sorted(ends, key=lambda r: r["part"]):
        if r["first"] == before[0]:
            out[r["part"]] = before
        n, total = r["end"]["nth"], _number(r["end"]["total"])
        if r["last"] == before[0]:
            n, total = before[1] + n, joined(before[2], total, n)
        before = (r["last"], n, total)
    return out


def fingerprints(turns: DataFrame) -> DataFrame:
    """(conv_id, nth, total, digest, bytes) of every turn: ``total`` is the fingerprint of the conversation up to it, nth counts from 1."""
    schema = "conv_id long, nth long, total binary, digest binary, bytes long"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, conv, nth, total = TaskContext.get().partitionId(), None, 0, 0
        for batch in batches:
            rows = []
            for c, digest, size in zip(*(column.to_pylist() for column in batch.columns)):
                if c != conv:
                    conv, nth, total = c, 0, 0
                nth, total = nth + 1, (total * BASE + _number(digest)) % PRIME
                rows.append((c, nth, total.to_bytes(16, "big"), digest, size, part))
            if rows:
                yield _columns(rows, f"{schema}, part int")

    # only the digests leave the JVM
    own = checkpoint(in_order(turns).select("conv_id", turn_digest(), F.octet_length("text").cast("long").alias("bytes"))
                     .mapInArrow(scan, f"{schema}, part int"))
    # one row for each part
    before = carried(own.groupBy("part").agg(
        F.min("conv_id").alias("first"), F.max("conv_id").alias("last"),
        F.max_by(F.struct("nth", "total"), F.struct("conv_id", "nth")).alias("end")).collect())
    if not before:
        return own.drop("part")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for c, nth, total, digest, size, part in zip(*(column.to_pylist() for column in batch.columns)):
                conv, n, start = before.get(part, (None, 0, 0))
                if c == conv:
                    nth, total = n + nth, joined(start, _number(total), nth).to_bytes(16, "big")
                rows.append((c, nth, total, digest, size))
            if rows:
                yield _columns(rows, schema)

    return checkpoint(own.mapInArrow(extend, schema))


def turn_digest():
    """128 bits of the SHA-256 of a turn's role and text."""
    whole = F.concat(F.octet_length("role").cast("string"), F.lit(" "), F.col("role"), F.col("text"))
    return F.unhex(F.substring(F.sha2(whole, 256), 1, 32)).alias("digest")


def branches(own: DataFrame, forks: DataFrame | None) -> DataFrame:
    """(conv_id, depth, node, parent, digest, bytes) of every turn of every conversation as it reads with its fork's head.

    ``node`` and ``parent`` are the fingerprints of the conversation up to this turn and up to the one before it.
    """
    schema = "conv_id long, depth long, node binary, parent binary, digest binary, bytes long"
    start = F.lit(EMPTY)
    if forks is None:
        rows = own.select("conv_id", F.col("nth").alias("depth"), "total", "digest", "bytes", start.alias("mine"), start.alias("base"), F.lit(0).alias("n"))
    else:
        forks = forks.filter(F.col("head") > 0).select("conv_id", "base_id", "head")
        base = own.withColumnRenamed("conv_id", "base_id")
        heads = forks.join(base, "base_id").filter(F.col("nth") <= F.col("head")) \
            .select("conv_id", F.col("nth").alias("depth"), "total", "digest", "bytes")
        # where the head ends, and what the conversation's own fingerprint is up to the turn that it replaces
        end = heads.groupBy("conv_id").agg(F.max(F.struct("depth", "total")).alias("end"))
        mine = forks.join(own, "conv_id").filter(F.col("nth") == F.col("head")).select("conv_id", F.col("total").alias("mine"))
        plan = checkpoint(forks.join(end, "conv_id", "left").join(mine, "conv_id", "left").select(
            "conv_id", "head", F.coalesce("end.depth", F.lit(0)).alias("held"), F.coalesce("end.total", start).alias("base"),
            F.coalesce("mine", start).alias("mine")))
        n = F.col("nth") - F.coalesce("head", F.lit(0))
        tails = own.join(plan, "conv_id", "left").withColumn("n", n).filter(F.col("n") > 0)
        rows = tails.select("conv_id", (F.coalesce("held", F.lit(0)) + F.col("n")).alias("depth"), "total", "digest", "bytes", "mine", "base", "n") \
            .unionByName(heads.select("*", start.alias("mine"), start.alias("base"), F.lit(0).alias("n")))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for c, depth, total, digest, size, mine, base, n in zip(*(column.to_pylist() for column in batch.columns)):
                node = _number(total)
                if mine != base:
                    node = joined(_number(base) - _number(mine), node, n)
                parent = (node - _number(digest)) * INVERSE % PRIME
                out.append((c, depth, node.to_bytes(16, "big"), parent.to_bytes(16, "big"), digest, size))
            if out:
                yield _columns(out, schema)

    return rows.mapInArrow(combine, schema)


def id_digests(ids: DataFrame) -> DataFrame:
    """(depth, node, ends_sha256): the SHA-256 of each node's conv_ids in ascending order, in decimal and with commas between them.

    The ids are sorted and written out by many tasks, so that the one that digests those of a very common conversation has little left to do.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, last = [], None
        for batch in batches:
            for conv, depth, node in zip(*(column.to_pylist() for column in batch.columns)):
                if last != (depth, node) or len(rows[-1][3]) == RUN:
                    rows.append((depth, node, conv, []))
                    last = depth, node
                rows[-1][3].append(str(conv))
            if len(rows) > 1:
                yield _columns([(*r, ",".join(texts)) for *r, texts in rows[:-1]], "depth long, node binary, first long, ids string")
                rows = rows[-1:]
        if rows:
            yield _columns([(*r, ",".join(texts)) for *r, texts in rows], "depth long, node binary, first long, ids string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state, out = None, None, []
        for batch in batches:
            for depth, node, text in zip(*(column.to_pylist() for column in batch.columns)):
                if last == (depth, node):
                    state.update(f",{text}".encode())
                    continue
                if last:
                    out.append((*last, state.hexdigest()))
                last, state = (depth, node), hashlib.sha256(text.encode())
            if out:
                yield _columns(out, "depth long, node binary, ends_sha256 string")
                out = []
        if last:
            yield _columns([(*last, state.hexdigest())], "depth long, node binary, ends_sha256 string")

    key = ["depth", "node"]
    runs = ids.select("conv_id", *key).repartitionByRange(*key, "conv_id").sortWithinPartitions(*key, "conv_id") \
        .mapInArrow(write, "depth long, node binary, first long, ids string")
    return runs.repartition(*key).sortWithinPartitions(*key, "first").select(*key, "ids") \
        .mapInArrow(digest, "depth long, node binary, ends_sha256 string")


def verify(turns: DataFrame, nodes: DataFrame) -> None:
    """Raise an error if two different texts, or two different sequences of turns, have one fingerprint."""
    whole = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    texts = turns.select(whole.alias("turn")).select("turn", "turn.*").groupBy(turn_digest()).agg(F.min("turn").alias("a"), F.max("turn").alias("b"))
    same = nodes.groupBy("depth", "node").count()
    if not texts.filter(F.col("a") != F.col("b")).isEmpty() or not same.filter(F.col("count") > 1).isEmpty():
        raise ArithmeticError("two different conversations have the same fingerprint")


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``forks`` (conv_id, base_id, head) names conversations that branch off another one: their first ``head`` turns are those of base_id as it
    is stored (all, if it has fewer), followed by their own from turn head + 1 on. See ``in_order`` for the order of turns, nulls and
    repeated rows. An empty table gives an empty result; other columns are not read.

    Columns: conv_id (the smallest with this beginning), depth (turns; 0 is the root, which every conversation has), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes below this one, or itself), saved_tokens (bytes of text that need not be
    computed again below and at this node, if each node is computed once), ends_sha256 (see ``id_digests``; of the conversations that end here).

    A node belongs to its smallest conversation, which then also has all nodes of its own further down. Sums over a subtree therefore are
    sums over the conversations that pass the node, less what the owner has above it.
    """
    key = ["depth", "node"]
    own = fingerprints(turns)
    rows = branches(own, forks)
    root = own.filter(F.col("nth") == 1).select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit(EMPTY).alias("node"),
                                                F.lit(None).cast("binary").alias("parent"), F.lit(EMPTY).alias("digest"), F.lit(0).cast("long").alias("bytes"))
    rows = checkpoint(rows.unionByName(root))
    nodes = checkpoint(rows.groupBy(*key, "parent", "digest", "bytes").agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")))
    verify(turns.filter(F.col("conv_id").isNotNull()), nodes)

    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    below = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    saved = (F.col("n_convs") - 1) * F.col("bytes")
    nodes = checkpoint(nodes.join(above, ["depth", "parent"], "left").join(below, key, "left").select(
        *key, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), saved.alias("saved"),
        F.floor(F.col("depth") / RUN).alias("run")))

    # what the owner's nodes above this one save: whole runs of nodes, then those of the same run
    runs = nodes.groupBy("conv_id", "run").agg(F.sum("saved").alias("all"), F.min("n_children").alias("least"))
    runs = checkpoint(runs.withColumn("runs_above", F.sum("all").over(Window.partitionBy("conv_id").orderBy("run")) - F.col("all")))
    within = F.sum("saved").over(Window.partitionBy("conv_id", "run").orderBy("depth")) - F.col("saved")
    nodes = nodes.withColumn("within", within).join(runs.select("conv_id", "run", "runs_above"), ["conv_id", "run"])

    owners = checkpoint(runs.groupBy("conv_id").agg(F.sum("all").alias("saved"), (F.min("least") == 0).cast("long").alias("leaf"))
                        .filter((F.col("saved") > 0) | (F.col("leaf") > 0)))
    sums = rows.select("conv_id", *key).join(owners, "conv_id").groupBy(*key).agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("n_leaves"))
    last = rows.groupBy("conv_id").agg(F.max(F.struct(*key)).alias("end")).select("conv_id", "end.*")
    return nodes.join(sums, key).join(id_digests(last), key, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        (F.col("saved_below") - F.col("runs_above") - F.col("within")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
