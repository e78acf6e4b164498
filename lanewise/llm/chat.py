"""Conversations as training text: marks around every turn, and a loss mask over the answers.

A control string inside a text would read as a mark, so it is escaped: a backslash after its first character breaks it. Where the text already has
backslashes there it gets one more, so that taking one away gives every text back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.llm.groups import bounds, by_key
from lanewise.llm.turns import in_order
from lanewise.llm.words import utf8
from lanewise.session import checkpoint

#: A longer conversation is formatted in several parts of about this many bytes.
PART = 1 << 22
#: Texts from this length on are copied one by one, shorter ones all at once.
LONG = 1 << 14


@dataclass(frozen=True)
class Template:
    """``start`` role ``middle`` text ``end`` for every turn; the texts of ``trained`` roles are learnt.

    ``others`` are further strings that tokenizers may take for control tokens.
    """

    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    others: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)

    def pattern(self, held: str) -> str:
        """A control string whose first character is followed by ``held``."""
        marks = (self.start, self.middle, self.end, *self.others)
        first = {m[0] for m in marks}
        if any(c in first | {"\\"} for m in marks for c in m[1:]):
            raise ValueError("a control string may not hold a backslash or, further on, another one's first character")
        rest = "|".join(re.escape(m[1:]) for m in marks)
        return f"([{re.escape(''.join(sorted(first)))}]){held}({rest})"

    def escape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self.pattern(r"(\\*)"), r"\1\\\2\3")

    def unescape(self, texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, self.pattern(r"\\(\\*)"), r"\1\2\3")


def place(out: np.ndarray, begin: np.ndarray, texts: pa.Array) -> None:
    """Copy every text to its place in ``out``."""
    data, offsets = utf8(texts)
    size = np.diff(offsets)
    for i in np.flatnonzero(size >= LONG):
        out[begin[i]:begin[i] + size[i]] = data[offsets[i]:offsets[i + 1]]
    short = size < LONG
    n = size[short]
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    out[np.repeat(begin[short], n) + within] = data[np.repeat(offsets[:-1][short], n) + within]


def assemble(role: pa.Array, text: pa.Array, groups: list[tuple[int, int]], template: Template) -> tuple[pa.Array, pa.Array]:
    """The formatted text of each group of turns, and where its answers stand in it (in characters)."""
    trained = np.isin(np.array(role.to_pylist(), object), template.trained)
    role, text = template.escape(role), template.escape(text)
    marks = [template.start, template.middle, template.end]
    size, chars = (np.stack([np.full(len(text), measure(marks[0])), sizes(role), np.full(len(text), measure(marks[1])), sizes(text),
                             np.full(len(text), measure(marks[2]))], axis=1).astype(np.int64)
                   for measure, sizes in ((lambda m: len(m.encode()), pc.binary_length), (len, pc.utf8_length)))
    ends, end_chars = np.cumsum(size).reshape(size.shape), np.cumsum(chars).reshape(chars.shape)
    begin = ends - size
    out = np.empty(ends[-1, -1], np.uint8)
    for k, mark in zip((0, 2, 4), marks):
        letters = np.frombuffer(mark.encode(), np.uint8)
        out[begin[:, k, None] + np.arange(len(letters))] = letters
    place(out, begin[:, 1], role)
    place(out, begin[:, 3], text)

    first, last = np.array(groups).T
    offsets = np.append(begin[first, 0], len(out)).astype(np.int32)
    formatted = pa.StringArray.from_buffers(len(groups), pa.py_buffer(offsets), pa.py_buffer(out))
    origin = np.repeat((end_chars - chars)[first, 0], last - first)
    low, high = ((x - origin)[trained] for x in (end_chars[:, 3] - chars[:, 3], end_chars[:, 3]))
    counts = np.append(0, np.cumsum(trained))[np.append(first, len(text))].astype(np.int32)
    return formatted, pa.ListArray.from_arrays(counts, pa.StructArray.from_arrays([low, high], ["start", "end"]))


FORMATTED = "conv_id long, part long, whole boolean, text string, loss array<struct<start:long,end:long>>"


def format_turns(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, part, whole, text, loss) of every conversation in ``turns`` (conv_id, turn, role, text).

    ``loss`` holds the spans of ``text``, in characters, on which a model is trained. A conversation is one row, but for a very long one and those at
    the border of two tasks, which may have several ``part``s to be read in their order; ``whole`` marks those that surely have one.
    See ``in_order`` for the order of turns, nulls and repeated rows; an empty table gives an empty result; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last = TaskContext.get().partitionId() << 32, None
        waiting = None  # the last conversation so far: another part of it may follow
        for table in by_key(batches, "conv_id", PART):
            ids, role, text = (table.column(c).combine_chunks() for c in ("conv_id", "role", "text"))
            groups = bounds(ids.to_numpy())
            own = ids.take(pa.array([a for a, _ in groups]))
            whole = np.ones(len(groups), bool)
            whole[0] = last is not None and own[0].as_py() != last
            if waiting is not None:
                yield waiting if whole[0] else waiting.set_column(2, "whole", pa.array([False]))
            last = own[-1].as_py()
            out = pa.RecordBatch.from_arrays([own, pa.array(part + np.arange(len(groups))), pa.array(whole), *assemble(role, text, groups, template)],
                                             ["conv_id", "part", "whole", "text", "loss"])
            part += len(groups)
            if len(groups) > 1:
                yield out.slice(0, len(groups) - 1)
            waiting = out.slice(len(groups) - 1)
        if waiting is not None:
            yield waiting.set_column(2, "whole", pa.array([False]))

    return in_order(turns).select("conv_id", "role", "text").mapInArrow(run, FORMATTED)


def read_turns(text: str, template: Template = Template()) -> tuple[list[str], list[str]]:
    """The roles and texts of a formatted text."""
    turns = [t[len(template.start):].split(template.middle, 1) for t in text.split(template.end)[:-1]]
    roles, texts = zip(*turns) if turns else ((), ())
    return template.unescape(pa.array(roles, pa.string())).to_pylist(), template.unescape(pa.array(texts, pa.string())).to_pylist()


SUMS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def checksums(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Digests of what ``format_turns`` has written, as a reader gets it back: one row for each conversation.

    turns_sha256 covers role, line end, text and line end of every turn; loss_chars and loss_sha256 the text under the loss mask without its escapes;
    formatted_chars counts the characters of the formatted text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: list = [None]

        def closed() -> list[tuple]:
            return [] if sums[0] is None else [(sums[0], sums[1], sums[2].hexdigest(), sums[3], sums[4].hexdigest(), sums[5], None, None, None)]

        for batch in batches:
            out = []
            for conv, part, ready, text, loss in zip(*(column.to_pylist() for column in batch.columns)):
                if not ready:
                    out.append((conv, *[None] * 5, part, text, loss))
                    continue
                if conv != sums[0]:
                    out += closed()
                    sums = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                roles, texts = read_turns(text, template)
                learnt = "".join(template.unescape(pa.array([text[s["start"]:s["end"]] for s in loss], pa.string())).to_pylist())
                sums[1] += len(texts)
                sums[2].update("".join(f"{r}\n{t}\n" for r, t in zip(roles, texts)).encode())
                sums[3] += len(learnt)
                sums[4].update(learnt.encode())
                sums[5] += len(text)
            if out:
                yield _batch(out)
        if closed():
            yield _batch(closed())

    schema = f"{SUMS}, part long, text string, loss array<struct<start:long,end:long>>"
    # conversations in one row are done where they are; only the parts of the others are brought together
    first = checkpoint(formatted.select("conv_id", "part", F.col("whole").alias("ready"), "text", "loss").mapInArrow(run, schema))
    rest = first.filter(F.col("part").isNotNull()).repartition("conv_id").sortWithinPartitions("conv_id", "part") \
        .select("conv_id", "part", F.lit(True).alias("ready"), "text", "loss").mapInArrow(run, schema)
    return first.filter(F.col("part").isNull()).unionByName(rest).drop("part", "text", "loss")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), spans]
    names = [f.split()[0] for f in SUMS.split(", ")] + ["part", "text", "loss"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
