"""Columns that an operator does not read."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Columns of a table of documents.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def beside(docs: DataFrame, read: Collection[str], function: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What ``function`` makes of ``docs``, with all columns but those it may ``read`` passed through, whatever their names.

    They travel in one struct, so they can't clash with columns that ``function`` adds for itself.
    """
    rest = [c for c in docs.columns if c not in read]
    if not rest:
        return function(docs)
    packed = docs.select(*[c for c in docs.columns if c in read], F.struct(*[F.col(f"`{c}`") for c in rest]).alias("rest"))
    return function(packed).select(*[F.col(c) if c in read else F.col("rest")[c].alias(c) for c in docs.columns])
