"""Mix sources to target weights: rake token weights to several marginals, then sample by the rates that follow."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.session import checkpoint

#: Exponents that even out the shares of a corpus: 1 leaves them as they are, 0 makes them equal.
POWERS = {"source": 0.9, "lang": 0.9, "topic": 1.0}
#: How far the marginals pull where they can't all be met: 1 would let the factors grow without end.
PULL = 0.8

#: Target share of the tokens for values of each column.
Targets = Mapping[str, Mapping[str, float]]


def topic(text: Column) -> Column:
    """What a text is about, by its marks: licence terms, contact data, tables, or prose."""
    return F.when(text.rlike("(?i)licen[sc]e"), "legal").when(text.rlike(r"\w@\w"), "contact").when(text.contains(" | "), "table").otherwise("prose")


def measure(docs: DataFrame) -> DataFrame:
    """(doc_id, source, lang, topic, n_tokens) of every row; tokens are runs of characters other than white space.

    A null text has no tokens and the topic prose. The rows are written to the shared folder, since raking reads them again.
    """
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    return checkpoint(docs.select("doc_id", "source", "lang", topic(F.col("text")).alias("topic"), tokens.alias("n_tokens")))


def tempered(measured: DataFrame, column: str, power: float) -> dict[str, float]:
    """Targets for the values of ``column``: their shares of the tokens to the power of ``power``, scaled to a sum of 1.

    Nulls keep their share. All values come to the driver; ``corpus_rates`` evens out columns with any number of them.
    """
    found = measured.groupBy(column).agg(F.sum("n_tokens").alias("n")).filter("n > 0").collect()
    total = sum(r["n"] for r in found)
    named = {r[column]: (r["n"] / total)**power for r in found if r[column] is not None}
    rest = sum(r["n"] for r in found if r[column] is None) / total if found else 0
    return {value: x / sum(named.values()) * (1 - rest) for value, x in sorted(named.items())}


def rake(tokens: np.ndarray, cells: list[np.ndarray], targets: list[np.ndarray], tolerance: float = 1e-9, rounds: int = 1000) -> list[np.ndarray]:
    """A factor for each group of each marginal, such that tokens times factors have the target sums.

    ``cells[d][i]`` is the group of cell ``i`` in marginal ``d``. Iterative proportional fitting: scale one marginal after the other to its targets
    until none moves. A target of a group without tokens is shared out among the others.
    """
    factors = [np.ones(len(t)) for t in targets]
    for _ in range(rounds):
        moved = 0.0
        for d, target in enumerate(targets):
            weight = tokens * np.prod([f[c] for f, c in zip(factors, cells)], axis=0)
            now = np.bincount(cells[d], weight, len(target))
            wanted = np.where(now > 0, target, 0)
            step = np.divide(wanted / max(wanted.sum(), 1e-300), now, out=np.ones(len(target)), where=now > 0)
            factors[d] = factors[d] * step
            moved = max(moved, np.abs(step - 1).max())
        if moved < tolerance:
            break
    return factors


def rates(measured: DataFrame, targets: Targets, budget: int | None = None) -> dict[str, dict[str | None, float]]:
    """For each column of ``targets`` a factor for each value, None standing for all others.

    Their product is the probability with which to keep a row. ``budget`` is the expected number of tokens; by default, and at
    most, it is as large as the targets allow without taking any row twice. Values without a target share what the others leave
    of 1. Only one sum for each combination of targets comes to the driver.
    """
    columns, groups = list(targets), {c: [*targets[c], None] for c in targets}
    kept = [F.when(F.col(c).isin(list(targets[c])), F.col(c)).alias(c) for c in columns]
    sums = measured.groupBy(*kept).agg(F.sum("n_tokens").alias("_n")).filter("_n > 0").collect()
    if not sums:
        return {c: dict.fromkeys(groups[c], 1.0) for c in columns}
    code = {c: {value: i for i, value in enumerate(groups[c])} for c in columns}
    cells = [np.array([code[c][r[c]] for r in sums]) for c in columns]
    tokens = np.array([r["_n"] for r in sums], float)
    factors = rake(tokens, cells, [np.array([*targets[c].values(), max(0.0, 1 - sum(targets[c].values()))]) for c in columns])
    rate = np.prod([f[i] for f, i in zip(factors, cells)], axis=0)
    scale = 1 / rate.max()
    if budget is not None:
        scale = min(scale, budget / (rate * tokens).sum())
    factors[0] = factors[0] * scale
    return {c: dict(zip(groups[c], f.tolist())) for c, f in zip(columns, factors)}


def sample(docs: DataFrame, rates: Mapping[str, Mapping[str | None, float]], seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the draw keeps, with the column ``probability`` of each.

    The draw follows from a hash of doc_id, so a repeated run or a lost executor changes nothing; repeated rows are kept or left together.
    A row without a doc_id is drawn by a hash of its columns.
    ``docs`` has the columns that ``rates`` names; a null counts as a value without a target. All other columns pass through, except
    an old one named probability.
    """
    spark, probability = docs.sparkSession, F.lit(1.0)
    names = [c for c in docs.columns if c != "probability"]
    for i, (column, factors) in enumerate(rates.items()):
        # one row for each target that the caller gave
        table = spark.createDataFrame([(v, f) for v, f in factors.items() if v is not None], f"_value{i} string, _factor{i} double")
        docs = docs.join(F.broadcast(table), F.col(column) == F.col(f"_value{i}"), "left")
        probability = probability * F.coalesce(f"_factor{i}", F.lit(factors[None]))
    return drawn(docs, names, probability, seed)


def drawn(docs: DataFrame, names: list[str], probability: Column, seed: int) -> DataFrame:
    """The rows whose hash lies below their probability."""
    draw = F.shiftrightunsigned(F.xxhash64(F.coalesce("doc_id", F.xxhash64(*names)), F.lit(seed)), 11) / F.lit(2.0**53)
    return docs.select(*names, F.least(probability, F.lit(1.0)).alias("probability")).filter(draw < F.col("probability"))


def corpus_rates(measured: DataFrame, powers: Mapping[str, float] = POWERS, rounds: int = 60, tolerance: float = 1e-6) -> tuple[DataFrame, float]:
    """(the columns of ``powers``, rate): the probability with which to keep the rows of each combination, and the gap to the targets.

    Every column's shares of the tokens are raked to themselves to its power, nulls keeping theirs. The first column may have any number of values: its
    factors follow from those of the others and are worked out where its rows lie. The others, such as languages and topics, come to the driver.
    Some targets can't be met together, as where each source has one language; the closest mix then stands in. The gap is the
    largest difference between a share and its target that is left.
    """
    wide, *narrow = powers
    cells = checkpoint(measured.groupBy(*powers).agg(F.sum("n_tokens").alias("n")).filter("n > 0"))
    kinds = cells.groupBy(*narrow).agg(F.sum("n").cast("double").alias("n")).orderBy(*narrow).collect()
    if not kinds:
        return cells.select(*powers, F.lit(1.0).alias("rate")), 0.0
    share = np.array([r["n"] for r in kinds])
    total = float(share.sum())
    groups, targets = [], []
    for c in narrow:
        values = sorted({r[c] for r in kinds}, key=lambda v: (v is None, v))
        groups.append(np.array([values.index(r[c]) for r in kinds]))
        now = np.bincount(groups[-1], share / total)
        named = np.array([v is not None for v in values])
        target = np.where(named, now**powers[c], 0)
        targets.append(np.where(named, target / max(target.sum(), 1e-300) * now[named].sum(), now))

    spark = measured.sparkSession
    codes = spark.createDataFrame([(i, *[r[c] for c in narrow]) for i, r in enumerate(kinds)],
                                  ", ".join(["code int", *[f"_{c} {measured.schema[c].dataType.simpleString()}" for c in narrow]]))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in narrow]
    rows = cells.join(F.broadcast(codes), reduce(Column.__and__, same)).groupBy(wide).agg(
        (F.sum("n") / total).alias("share"), F.collect_list(F.struct("code", (F.col("n") / total).alias("n"))).alias("cells"))
    rows = checkpoint(rows.withColumn("target", F.when(F.col(wide).isNull(), F.col("share")).otherwise(F.pow("share", F.lit(powers[wide])))))
    named = rows.filter(F.col(wide).isNotNull()).agg(F.sum("share").alias("share"), F.sum("target").alias("target")).first()
    target = F.when(F.col(wide).isNull(), F.col("target")).otherwise(F.col("target") * F.lit((named["share"] or 0.0) / (named["target"] or 1.0)))

    def weighted(factors: list[np.ndarray], pull: float) -> DataFrame:
        kind = F.lit(np.prod([f[g] for f, g in zip(factors, groups)], axis=0))
        weight = F.aggregate("cells", F.lit(0.0), lambda sum_, c: sum_ + c["n"] * F.get(kind, c["code"]))
        x = rows.select(wide, F.pow(target / weight, F.lit(pull)).alias("factor"), F.explode("cells").alias("c"))
        return x.select(wide, "c.*", (F.col("factor") * F.get(kind, F.col("c.code"))).alias("rate"))

    for pull in (1.0, PULL):
        factors = [np.ones(len(t)) for t in targets]
        for _ in range(rounds):
            sums = {r["code"]: r["n"] for r in weighted(factors, pull).groupBy("code").agg(F.sum(F.col("n") * F.col("rate")).alias("n")).collect()}
            now = np.array([sums[i] for i in range(len(kinds))])
            gap, moved = max(np.abs(np.bincount(g, now) - t).max() for g, t in zip(groups, targets)), 0.0
            for d, (g, t) in enumerate(zip(groups, targets)):
                without = np.bincount(g, now / factors[d][g])
                new = (t / without)**pull
                now, moved = now * (new / factors[d])[g], max(moved, np.abs(new / factors[d] - 1).max())
                factors[d] = new
            if moved < tolerance:
                break
        if gap < 1e-3:
            break
    found = checkpoint(weighted(factors, pull).join(F.broadcast(codes), "code").select(wide, *[F.col(f"_{c}").alias(c) for c in narrow], "rate"))
    most = found.agg(F.max("rate")).first()[0]
    return found.withColumn("rate", F.col("rate") / most), float(gap)


def keep_mixed(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``sample`` by the table that ``corpus_rates`` gives. Rows without tokens, and combinations that it lacks, are kept."""
    names, columns = [c for c in docs.columns if c != "probability"], [c for c in rates.columns if c != "rate"]
    rates = rates.select(F.col("rate").alias("_rate"), *[F.col(c).alias(f"_{c}") for c in columns])
    joined = docs.select(*names).join(rates, reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), "left")
    return drawn(joined, names, F.coalesce("_rate", F.lit(1.0)), seed)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mix in which large sources and languages weigh less than in the corpus."""
    measured = measure(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return keep_mixed(measured, corpus_rates(measured)[0])
