"""Licence notices in texts, found by a positional index of rare words. DataFrame functions only."""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.session import checkpoint

#: A word: digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Names of licences; each place where one stands counts.
NAMES = {"mit": ["[mit license]"], "apache": ["[apache license]"], "gpl": ["[general public license]"]}

#: Notices by which a text takes a licence. The phrases in brackets must be there word for word.
NOTICES = {
    "mit": ["[permission] is [hereby granted free of charge] to any person obtaining a copy of this software"],
    "apache": ["[licensed under] the [apache license] version 2 0"],
    "gpl": ["this program is [free software] you can [redistribute it and or modify] it under the terms of the gnu general public license"],
    "bsd": ["[redistribution and use in source and binary forms] with or without modification are permitted"],
    "mpl": ["this source code form is subject to the terms of the [mozilla public license]"],
    "cc-by": ["[licensed under cc by 4 0]", "[creative commons attribution 4 0]"],
    "cc-by-nc": ["[licensed under cc by nc] 4 0", "[creative commons attribution noncommercial] 4 0"],
    "cc-by-sa": ["[licensed under cc by sa] 4 0", "[creative commons attribution sharealike] 4 0"],
}
#: Words of notices that are too common to be indexed outside a bracket.
COMMON = "a and are by can in is it of or the this to with you".split()


def lower_words(text: Column) -> Column:
    """The words of a text in order, A-Z in lower case; none for a null."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(F.coalesce(lower, F.lit("")), F.lit(f"({WORD})"))


def templates(names: Mapping[str, Sequence[str]], notices: Mapping[str, Sequence[str]]) -> list[tuple[str, bool, dict[int, str], dict[int, str]]]:
    """(label, whether it is a name, indexed words by place, those of bracketed phrases) of every template."""
    out = []
    for base, group in ((True, names), (False, notices)):
        for label, text in ((k, t) for k, v in group.items() for t in v):
            words, must, inside = {}, {}, False
            for place, word in enumerate(text.split()):
                inside |= word[0] == "["
                if inside or word not in COMMON:
                    words[place] = word.strip("[]")
                if inside:
                    must[place] = words[place]
                inside &= word[-1] != "]"
            out.append((label, base, words, must))
    return out


def scan(docs: DataFrame, names: Mapping[str, Sequence[str]] = NAMES, notices: Mapping[str, Sequence[str]] = NOTICES) -> DataFrame:
    """(doc_id, n_words, places, labels, score) of every row of ``docs`` (doc_id, text).

    ``places`` lists (start, label, base, score): where a template begins, in words from 0, whether it is one of ``names``, and the share of
    its indexed words that stand there, weighted by rarity. ``labels`` are those of all places, ``score`` is the best of them or 0.

    A text is searched for the templates whose rarest bracketed word, by the whole corpus, it has. The postings of a template's words
    are intersected at the same relative position, and a place counts if all bracketed phrases are complete. A null or empty text
    has no words; repeated rows are scanned each on its own; other columns are not read; an empty table gives an empty result.
    """
    known = templates(names, notices)
    indexed = sorted({w for _, _, words, _ in known for w in words.values()})
    words = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), lower_words(F.col("text")).alias("words"))
    at = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))), lambda x: x.word.isin(indexed))
    texts = checkpoint(words.select("doc_id", "row", F.size("words").cast("long").alias("n_words"), at.alias("hits")))

    # one count for each indexed word
    seen = {r["word"]: r["count"] for r in texts.select(F.explode(F.array_distinct("hits.word")).alias("word")).groupBy("word").count().collect()}
    total = texts.count()
    idf = {w: math.log((total + 1) / (seen.get(w, 0) + 0.5)) for w in indexed}
    index, wanted = [], []
    for number, (label, base, words, must) in enumerate(known):
        rarest = max(must.values(), key=idf.__getitem__)
        wanted.append(F.when(F.array_contains("hits.word", rarest), F.lit(number)))
        whole = sum(idf[w] for w in words.values())
        index += [(word, number, label, base, place, idf[word] / whole, place in must, len(must)) for place, word in words.items()]
    fields = ("word", "template", "label", "base", "place", "share", "must", "all_must")
    index = docs.sparkSession.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(x).alias(f) for f, x in zip(fields, r)]) for r in index])))

    places = texts.select("row", "hits", F.array_compact(F.array(*wanted)).alias("wanted")).filter(F.size("wanted") > 0) \
        .select("row", "wanted", F.inline("hits")).join(F.broadcast(index), "word").filter(F.array_contains("wanted", F.col("template"))) \
        .groupBy("row", "template", "label", "base", "all_must", (F.col("at") - F.col("place")).cast("long").alias("start")) \
        .agg(F.count_if("must").alias("must"), F.least(F.sum("share"), F.lit(1.0)).alias("score")).filter("must = all_must") \
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "label", "base", "score"))).alias("places"))
    found = F.coalesce("places", F.array().cast(places.schema["places"].dataType))
    return texts.join(places, "row", "left").select("doc_id", "n_words", found.alias("places")) \
        .select("*", F.array_sort(F.array_distinct("places.label")).alias("labels"), F.coalesce(F.array_max("places.score"), F.lit(0.0)).alias("score"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names in every document: how many, where the first and the last stand, and the labels of all notices."""
    found = scan(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("places", lambda p: p.base)
    return found.withColumn("named", base).select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.start").alias("first_word"), F.array_max("named.start").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct("named.label"))).alias("base_labels"), F.concat_ws(",", "labels").alias("labels"), "score")
