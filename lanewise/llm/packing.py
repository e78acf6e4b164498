"""Pack tokenised documents into as few fixed-length sequences as possible.

Pieces of one length are interchangeable, so the packing is worked out on the histogram of lengths (at
most one count for each length up to that of a sequence) and is the same work for any number of documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lanewise.llm.tokens import encode, encoder, tokenizer_file
from lanewise.llm.words import slices
from lanewise.session import checkpoint

#: Lengths above this share of a sequence are grouped; the shorter ones fill what is left.
LARGE = 1 / 16
#: Groups of about equally many large pieces; a group counts as one size, that of its longest piece.
GROUPS = 256


def pieces(docs: DataFrame, path: str, length: int = 1024, end_token: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, task, nth) of every document's pieces.

    A document is its token ids and ``end_token``. If it is longer than a sequence, all pieces but the
    first are as long as a sequence. ``nth`` counts the pieces of one length within a task.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, task = encoder(path), TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for batch in (s for b in batches for s in slices(b)):
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(coder, text or "")
                ids.append(end_token)
                raw, n = np.array(ids, "<u4").tobytes(), len(ids)
                cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    rows.append((i, p, a, b - a, zlib.crc32(raw[4 * a:4 * b]), task, seen[b - a]))
                    seen[b - a] += 1
            at, piece, *rest = (np.array(x, np.int64) for x in zip(*rows))
            rest[3] = rest[3].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, rest)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def fill(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Indexes of sizes that fill ``room`` best, none more often than it is left; larger sizes first on a tie."""
    reach = np.zeros(room + 1, bool)
    reach[0] = True
    last = np.full(room + 1, -1)  # the size that first reached a total
    for i, s in enumerate(sizes):
        for _ in range(min(left[i], room // s)):
            new = np.zeros(room + 1, bool)
            new[s:] = reach[:room + 1 - s]
            new &= ~reach
            if not new.any():
                break
            last[new] = i
            reach |= new
        if reach[room]:
            break
    total, out = int(np.flatnonzero(reach).max()), []
    while total:
        out.append(int(last[total]))
        total -= sizes[out[-1]]
    return out


def configurations(sizes: list[int], left: list[int], length: int) -> list[tuple[list[int], int]]:
    """Lists of size indexes that fit one sequence, and how often to use each, until nothing is left.

    Each begins with the largest size left and is filled up from the others as fully as they allow.
    """
    left, out = list(left), []
    while any(left):
        big = max(i for i, n in enumerate(left) if n)
        left[big] -= 1
        order = [i for i in range(len(sizes) - 1, -1, -1) if left[i] and sizes[i] <= length - sizes[big]]
        chosen = [order[k] for k in fill(length - sizes[big], [sizes[i] for i in order], [left[i] for i in order])]
        left[big] += 1
        uses = {i: [big, *chosen].count(i) for i in {big, *chosen}}
        times = min(left[i] // n for i, n in uses.items())
        for i, n in uses.items():
            left[i] -= n * times
        out.append(([big, *chosen], times))
    return out


def plan(counts: dict[int, int], length: int) -> pd.DataFrame:
    """Where the pieces go: (length, rank, sequence, offset, times), sorted by length and rank.

    The pieces of a length with ranks from ``rank`` on, ``times`` of them, go to the sequences from
    ``sequence`` on, one each, at ``offset``.
    """
    large = sorted(n for n in counts if n > length * LARGE)
    # linear grouping: about equally many pieces to a group, which counts as its longest length
    total, seen, groups = sum(counts[n] for n in large), 0, {}
    for n in large:
        groups.setdefault(seen * GROUPS // total, []).append(n)
        seen += counts[n]
    groups = list(groups.values())
    found = configurations([g[-1] for g in groups], [sum(counts[n] for n in g) for g in groups], length)

    used = dict.fromkeys(counts, 0)
    out: list[tuple[int, int, int, int, int]] = []
    sequences, free = 0, {}  # free: room left to the runs of sequences (first, times) that have it

    def take(n: int, first: int, times: int, offset: int) -> None:
        out.append((n, used[n], first, offset, times))
        used[n] += times

    # the actual lengths take the places of their group, longest first; runs with the same content stay together
    for chosen, times in found:
        runs = [(sequences, times, 0)]
        sequences += times
        for g in chosen:
            split = []
            for first, many, offset in runs:
                while many:
                    n = next(x for x in reversed(groups[g]) if used[x] < counts[x])
                    some = min(many, counts[n] - used[n])
                    take(n, first, some, offset)
                    split.append((first, some, offset + n))
                    first, many = first + some, many - some
            runs = split
        for first, many, offset in runs:
            free.setdefault(length - offset, []).append((first, many))

    # best fit: each short length goes to the sequences with the least room that holds it
    for n in sorted((n for n in counts if n <= length * LARGE), reverse=True):
        while used[n] < counts[n]:
            room = min((r for r in free if r >= n), default=None)
            if room is None:
                many = -(-(counts[n] - used[n]) // (length // n))
                free[length] = [(sequences, many)]
                sequences += many
                room = length
            first, many = free[room].pop()
            if not free[room]:
                del free[room]
            missing = counts[n] - used[n]
            each = min(room // n, missing)
            some = min(many, missing // each)
            for k in range(each):
                take(n, first, some, length - room + k * n)
            free.setdefault(room - each * n, []).append((first, some))
            if many > some:
                free.setdefault(room, []).append((first + some, many - some))
    return pd.DataFrame(out, columns=["length", "rank", "sequence", "offset", "times"]).sort_values(["length", "rank"], ignore_index=True)


def pack(docs: DataFrame, path: str, length: int = 1024, end_token: int = 2) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of ``docs`` (doc_id, text).

    See ``pieces`` for how documents are cut. Within a sequence the pieces stand one after another from
    offset 0. A null or empty text is its end token alone; repeated rows are packed each time; other columns
    are not read; an empty table gives an empty result.
    """
    cut = checkpoint(pieces(docs, path, length, end_token))
    each = cut.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    each = each.select("task", "length", "n", F.coalesce(before, F.lit(0)).alias("before"))
    # one row for each length at most
    counts = {r["length"]: r["n"] for r in each.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = plan(counts, length)
    key = places["length"].to_numpy() * 2**48 + places["rank"].to_numpy()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            rank = rows.pop("before") + rows.pop("nth")
            p = np.searchsorted(key, rows["length"].to_numpy() * 2**48 + rank.to_numpy(), "right") - 1
            rows["sequence_id"] = places["sequence"].to_numpy()[p] + rank.to_numpy() - places["rank"].to_numpy()[p]
            rows["offset"] = places["offset"].to_numpy()[p]
            yield rows

    return cut.join(each.drop("n"), ["task", "length"]) \
        .select("doc_id", "piece", "start", "length", "ids_crc32", "before", "nth") \
        .mapInPandas(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents as sequences of at most 1024 tokens, each document ended by token 2."""
    return pack(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
