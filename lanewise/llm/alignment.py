"""Where two tokenizers cut the same text, which of their tokens end together, and how often two ids do so.

One tokenizer is a byte-level BPE of the ``tokenizers`` library (A), the other a ``sentencepiece`` model with byte fallback (B), which puts
a space before each text. A therefore reads the text with a space before it, and both see the same bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.tokens import encode, encoder, token_bytes, tokenizer_file
from lanewise.llm.words import slices
from lanewise.session import work_dir

#: Links that are stored together. A text with more has a block of its own.
BLOCK = 1 << 17
#: Blocks in a file. Reading one takes as much memory as all its blocks.
FILE = 16
#: Bytes of text whose words are looked up together, and characters of distinct words that are encoded at once.
SLICE, CHUNK = 1 << 19, 1 << 16
#: Distinct parts that a task remembers from one slice to the next before it forgets them all.
REMEMBERED = 300_000
#: Neither tokenizer joins a character to the space after it, unless that is white space itself. So a text falls into parts that are encoded alike
#: wherever they stand.
PARTS = re.compile(r"(?<=\S) (?!\Z)")

BLOCKS = ("block long, doc_id array<long>, n_a array<long>, n_b array<long>, n_links array<long>, groups_sha256 array<string>, "
          "link array<int>, pair array<long>, times array<long>")


@lru_cache(maxsize=None)
def pieces(path: str) -> tuple[sentencepiece.SentencePieceProcessor, np.ndarray]:
    """The sentencepiece model of the file and the bytes of each of its pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    words = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return model, np.array([bytes([int(w[3:5], 16)]) if model.is_byte(i) else w.replace("▁", " ").encode()
                            for i, w in enumerate(words)], object)


@lru_cache(maxsize=None)
def _sizes(path: str) -> np.ndarray:
    return np.array([len(w) for w in pieces(path)[1]], np.int64)


@lru_cache(maxsize=None)
def _written(n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Each id of A as text with ',' after it, then with '|', then each id of B with ',' and with ';'; and the lengths of these texts."""
    texts = [f"{i}{end}" for n, ends in ((n_a, ",|"), (n_b, ",;")) for end in ends for i in range(n)]
    return np.array(texts, object), np.array([len(t) for t in texts], np.int64)


#: Of some parts of a text: tokens of A, tokens of B and number of links of each, all their links in order, and the groups of each.
Aligned = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str | None]]


def align(parts: list[str], bpe_path: str, piece_path: str) -> Aligned:
    """How the tokens of each part of a text match; its groups are None where a tokenizer doesn't give its bytes back.

    A link is a token of A and a token of B that end at the same byte, as A's id * 2**32 + B's id. These ends cut both
    sequences into groups, written as ``a1,a2|b1;a3|b2,b3``. All parts but the last must end with something other than white space.
    """
    coder, (model, words_b) = encoder(bpe_path), pieces(piece_path)
    text = " ".join(parts)
    raw = f" {text}".encode()
    ids = encode(coder, " " + text, special=False)
    a, b = np.array(ids, np.int64), np.array(model.encode(text), np.int64)
    if coder.decode_bytes(ids) != raw or b"".join(words_b[b].tolist()) != raw:
        half = len(parts) // 2
        if not half:
            return *np.zeros((3, 1), np.int64), np.zeros(0, np.int64), [None]
        *numbers, groups = zip(*(align(some, bpe_path, piece_path) for some in (parts[:half], parts[half:])))
        return *map(np.concatenate, numbers), [*chain(*groups)]
    end_a, end_b = np.cumsum(token_bytes(bpe_path)[a]), np.cumsum(_sizes(piece_path)[b])
    at = np.searchsorted(end_b, end_a)
    last_a = np.flatnonzero(end_b[at] == end_a)
    last_b = at[last_a]

    # each group's tokens of A, then those of B
    texts, lengths = _written(coder.n_vocab, len(words_b))
    out = np.empty(len(a) + len(b), np.int64)
    cut_a, cut_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    cut_a[last_a], cut_b[last_b] = 1, 1
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    out[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = a + coder.n_vocab * cut_a
    out[np.arange(len(b)) + last_a[group_b] + 1] = 2 * coder.n_vocab + b + len(words_b) * cut_b
    written, place = "".join(texts[out].tolist()), np.append(0, np.cumsum(lengths[out]))

    byte = np.append(np.flatnonzero(np.frombuffer(raw, np.int8) >= -64), len(raw))  # where each character begins
    stop = byte[np.cumsum([len(p) + 1 for p in parts])]
    to_a, to_b, to_link = (np.append(0, np.searchsorted(ends, stop, "right")) for ends in (end_a, end_b, end_a[last_a]))
    cuts = place[to_a + to_b].tolist()
    return (np.diff(to_a), np.diff(to_b), np.diff(to_link), (a[last_a] << 32) + b[last_b],
            [written[start:end - 1] for start, end in zip(cuts, cuts[1:])])


class Known:
    """The alignment of distinct parts of texts, each encoded once."""

    def __init__(self, bpe_path: str, piece_path: str):
        self.paths, self.number, self.groups = (bpe_path, piece_path), {}, []
        self.counts, self.links = np.zeros((3, 0), np.int64), np.zeros(0, np.int64)

    def add(self, parts: list[str]) -> None:
        """Encode those of the parts that are new, many at a time."""
        found, chunk, size = [], [], 0
        new = [part for part in dict.fromkeys(parts) if part not in self.number]
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        for part in new:
            chunk.append(part)
            size += len(part)
            if size >= CHUNK or part[-1].isspace():
                found.append(align(chunk, *self.paths))
                chunk, size = [], 0
        if chunk:
            found.append(align(chunk, *self.paths))
        if found:
            *counts, links, groups = zip(*found)
            self.counts = np.hstack([self.counts, [np.concatenate(c) for c in counts]])
            self.links = np.concatenate([self.links, *links])
            self.groups += chain(*groups)


def align_texts(texts: list[str | None], known: Known) -> Iterator[tuple[int, int, np.ndarray, str]]:
    """(tokens of A, tokens of B, links, SHA-256 of the groups) of each text; zeros and '' where it has no tokens."""
    split = [PARTS.split(text) if text else [] for text in texts]
    parts = [*chain(*split)]
    known.add(parts)
    number = np.fromiter(map(known.number.__getitem__, parts), np.int64, len(parts))
    groups = [known.groups[i] for i in number.tolist()]
    first = np.cumsum(known.counts[2]) - known.counts[2]
    n_links = known.counts[2][number]
    links = known.links[np.repeat(first[number] - np.cumsum(n_links) + n_links, n_links) + np.arange(n_links.sum())]
    ends = np.append(0, np.cumsum([len(s) for s in split], dtype=np.int64))
    sums = np.hstack([np.zeros((3, 1), np.int64), np.cumsum(known.counts[:, number], axis=1)])[:, ends].T.tolist()
    for start, end, (a0, b0, l0), (a1, b1, l1) in zip(ends.tolist(), ends[1:].tolist(), sums, sums[1:]):
        own = groups[start:end]
        if not own or None in own:
            yield 0, 0, np.zeros(0, np.int64), ""
        else:
            yield a1 - a0, b1 - b0, links[l0:l1], hashlib.sha256(";".join(own).encode()).hexdigest()


def align_blocks(docs: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """The alignment of every text, some million links to a row (see BLOCKS).

    ``pair`` holds the distinct links of the block and ``times`` how often each occurs; ``link`` is the place in ``pair`` of every link of
    every text, in order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, held, known = TaskContext.get().partitionId() << 32, [], 0, Known(bpe_path, piece_path)

        def stored() -> pa.RecordBatch:
            ids, n_a, n_b, links, digests = zip(*rows)
            pair, link, times = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            values = [[block], *([x] for x in (ids, n_a, n_b, [len(x) for x in links], digests, link.astype(np.int32), pair, times))]
            types = [pa.int64(), *[pa.list_(pa.int64())] * 4, pa.list_(pa.string()), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 2]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)], [f.split()[0] for f in BLOCKS.split(", ")])

        for batch in (s for b in batches for s in slices(b, most=SLICE)):
            if len(known.number) > REMEMBERED:
                known = Known(bpe_path, piece_path)
            texts = align_texts(batch.column("text").to_pylist(), known)
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), texts):
                rows.append((doc_id, *found))
                held += len(rows[-1][3]) + 1
                if held >= BLOCK:
                    yield stored()
                    block, rows, held = block + 1, [], 0
        if rows:
            yield stored()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, BLOCKS)


def link_counts(blocks: DataFrame) -> DataFrame:
    """(a, b, n_links, is_best) of every linked pair of ids; the best ones of an id of B are linked to it most often."""
    each = blocks.select(F.explode(F.arrays_zip("pair", "times")).alias("p")).groupBy(F.col("p.pair").alias("pair")) \
        .agg(F.sum("p.times").alias("n_links"))
    each = each.select(F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b"), "n_links")
    most = F.max("n_links").over(Window.partitionBy("b"))  # one row at most for each id of A
    return each.withColumn("is_best", F.col("n_links") == most)


def aligned(docs: DataFrame, bpe_path: str, piece_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every row of ``docs`` (doc_id, text).

    n_best counts the links whose pair of ids is the most frequent one of B's id over all texts (ties included), count_sum adds up how often
    each link's pair is linked over all texts. Each group ends with one link, so there are as many. A null or empty text, and one that a
    tokenizer changes, has zeros and ''. Repeated rows are aligned and counted each time; other columns are not read; an empty table
    gives an empty result.
    """
    path = work_dir(docs.sparkSession, "alignment")
    align_blocks(docs, bpe_path, piece_path).write.option("maxRecordsPerFile", FILE).parquet(path)  # read twice
    blocks = docs.sparkSession.read.parquet(path)
    used = blocks.select(F.col("block").alias("part"), F.posexplode("pair").alias("place", "pair")) \
        .select("part", "place", F.shiftright("pair", 32).cast("int").alias("a"), F.col("pair").bitwiseAND(2**32 - 1).cast("int").alias("b"))
    known = used.join(link_counts(blocks), ["a", "b"]).select("part", "place", "n_links", "is_best")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        one = {name: block.column(name).combine_chunks().flatten() for name in block.column_names if name not in ("block", "pair", "times")}
        place, n, best = (known.column(c).to_numpy() for c in ("place", "n_links", "is_best"))
        count, top = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
        count[place], top[place] = n, best
        link, n_links = one.pop("link").to_numpy(), one["n_links"].to_numpy()
        ends = np.append(0, np.cumsum(n_links))
        sums = {name: np.diff(np.append(0, np.cumsum(x[link]))[ends]) for name, x in (("n_best", top), ("count_sum", count))}
        return pa.table({"doc_id": one["doc_id"], "n_a": one["n_a"], "n_b": one["n_b"], "n_groups": one["n_links"],
                         "n_links": one["n_links"], **sums, "groups_sha256": one["groups_sha256"]})

    return blocks.groupBy("block").cogroup(known.groupBy("part")).applyInArrow(
        score, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the tokens of two public tokenizers agree on every document."""
    path = tokenizer_file()
    return aligned(spark.read.parquet(f"{data_dir}/documents.parquet"), path, os.path.join(os.path.dirname(path), "piece_bpe_32k.model"))
