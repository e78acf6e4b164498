"""Byte-level BPE tokens of whole texts, and their attribution to the sections of a document."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm.words import slices, utf8

#: Splits a text before pairs are merged: contractions, words, numbers, other signs, white space.
SPLIT = r"""'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+$|\s+(?!\S)|\s"""
#: A run of white space too long for that pattern. All but its last character is one piece, which the pattern would give, too.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


@lru_cache(maxsize=None)
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE file of the ``tokenizers`` library, with the same ids.

    Its vocabulary spells each byte as a printable character, and its ids follow the order of the
    merges.
    """
    with open(path, encoding="utf-8") as f:
        file = json.load(f)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in word): i for word, i in file["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode(coder: tiktoken.Encoding, text: str, special: bool = True) -> list[int]:
    """The ids of a text. The string of a special token stands for that token, as by default in ``tokenizers``, or else for itself."""
    ids, at, allowed = [], 0, coder.special_tokens_set if special else set()
    for run in LONG_BLANKS.finditer(text):
        closed = run.end() == len(text) or text.startswith(tuple(allowed), run.end())
        end = run.end() - (not closed)  # the last one may belong to the word after it
        ids += coder.encode(text[at:run.start()], allowed_special=allowed, disallowed_special=()) + coder._encode_single_piece(text[run.start():end])
        at = end
    return ids + coder.encode(text[at:], allowed_special=allowed, disallowed_special=())


def tokenizer_file(folder: str | None = None) -> str:
    """The BPE file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=None)
def token_bytes(path: str) -> np.ndarray:
    """Number of bytes of each token."""
    coder = encoder(path)
    return np.array([len(coder.decode_single_token_bytes(i)) for i in range(coder.n_vocab)], np.int64)


def attribute(start: np.ndarray, end: np.ndarray, low: np.ndarray, high: np.ndarray, rule: str = "most") -> np.ndarray:
    """The section of each token, or -1 where none overlaps it.

    Tokens span characters [start, end), sections [low, high); sections are in order and do not overlap.
    A token that crosses into another section goes to the one with "most" of its characters (the
    earlier on a tie), or to the "first" or the "last" that it touches.
    """
    first = np.searchsorted(high, start, "right")
    last = np.searchsorted(low, end, "left") - 1
    owner = np.where(first <= last, last if rule == "last" else first, -1)
    if rule == "most":
        for t in np.flatnonzero(first < last):
            k = np.arange(first[t], last[t] + 1)
            owner[t] = k[np.argmax(np.minimum(high[k], end[t]) - np.maximum(low[k], start[t]))]
    return owner


def count_by_section(docs: DataFrame, path: str, sections: str | None = None, rule: str = "most") -> DataFrame:
    """(doc_id, section, start, end, n_tokens) for each section of each text.

    Every text is encoded once and whole; its tokens are then given to sections by character span, see
    ``attribute``. ``sections`` names a column of array<struct<start long, end long>> in characters,
    ordered and disjoint; by default the sections are the lines, each with its line end. Tokens
    outside all sections are counted under section -1, whose span is null. A null or empty text, or a
    null array, has no sections of its own and gives no row unless tokens are left over. Repeated rows
    are counted each time; other columns are not read; an empty table gives an empty result.
    """
    spans = F.col(sections) if sections else F.lit(None).cast("array<struct<start:long,end:long>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, width = encoder(path), token_bytes(path)
        for batch in (s for b in batches for s in slices(b)):
            out: list[list[np.ndarray]] = [[], [], [], [], []]
            data, offsets = utf8(batch.column("text"))
            given = batch.column("spans").to_pylist() if sections else None
            for i, text in enumerate(batch.column("text").to_pylist()):
                raw = data[offsets[i]:offsets[i + 1]]
                if not len(raw):
                    continue
                char = np.cumsum((raw & 0xC0) != 0x80)
                stop = np.cumsum(width[np.array(encode(coder, text), np.int64)])
                begin = np.concatenate([[0], stop[:-1]])
                if given:
                    low, high = (np.array([s[k] for s in given[i] or []], np.int64) for k in ("start", "end"))
                else:
                    high = char[raw == 10]
                    high = high if len(high) and high[-1] == char[-1] else np.append(high, char[-1])
                    low = np.concatenate([[0], high[:-1]])
                owner = attribute(char[begin] - 1, char[stop - 1], low, high, rule)
                n = np.bincount(owner + 1, minlength=len(low) + 1)
                rest = int(n[0] == 0)  # no row for tokens outside when there are none
                rows = len(n) - rest
                for column, values in zip(out, (np.full(rows, i), np.arange(rest - 1, len(low)), np.append(-1, low)[rest:],
                                                np.append(-1, high)[rest:], n[rest:])):
                    column.append(values)
            if out[0]:
                row, section, low, high, n = (np.concatenate(x) for x in out)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array(row)), pa.array(section.astype(np.int32)),
                    pa.array(low, mask=section < 0), pa.array(high, mask=section < 0), pa.array(n.astype(np.int64)),
                ], ["doc_id", "section", "start", "end", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), spans.alias("spans")) \
        .mapInArrow(run, "doc_id long, section int, start long, end long, n_tokens long")


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that each line of each document costs; they add up to the tokens of the whole text."""
    return count_by_section(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file())
