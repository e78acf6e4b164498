import hashlib
from collections import defaultdict

import numpy as np
import pytest

from lanewise.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, node string"


def plain_trie(turns, forks):
    """Every node with its members, from the sequences spelled out."""
    convs = defaultdict(list)
    for c, turn, role, text in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(rows)] for c, rows in convs.items()}
    plan = {c: (base, head) for c, base, head in forks}
    whole = {}
    for c, own in convs.items():
        base, head = plan.get(c, (None, 0))
        whole[c] = tuple(convs.get(base, [])[:head] + own[head:])
    members = defaultdict(list)
    for c, seq in whole.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        return [node] + [n for child in children[node] for n in below(child)]
    out = set()
    for node, who in members.items():
        tree = below(node)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in tree if n)
        ends = ",".join(map(str, sorted(c for c in who if whole[c] == node)))
        out.add((min(who), len(node), min(members[node[:-1]]) if node else None, len(who), len(children[node]),
                 sum(not children[n] for n in tree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.fixture
def chats():
    """Chat turns made up for the test: few distinct texts, so that many beginnings are shared."""
    rng = np.random.default_rng(4)
    rows = [(c, t, ["user", "assistant"][t % 2], "é" * int(rng.integers(1, 3))) for c in range(80) for t in range(rng.integers(1, 12))]
    rows += [(100 + c, t, "user", "same") for c in range(30) for t in range(2)]
    rows += [(7, 300 + t, "user", str(t % 2)) for t in range(200)]  # a long one
    return rows + [(3, None, None, None), (3, None, "user", "b"), (3, 0, "user", "a"), (3, 0, "user", "a"), (None, 1, "user", "x"), (-4, 0, None, "")]


@pytest.mark.parametrize("run", [3, prefixes.RUN])
def test_equals_spelled_out_sequences(spark, chats, monkeypatch, run):
    monkeypatch.setattr(prefixes, "RUN", run)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", run != 3)  # else the long conversation is in one partition
    table = spark.createDataFrame([(*r, "x") for r in chats], TURNS).repartition(5)
    ids = {r[0] for r in chats if r[0] is not None}
    forks = [(c, c - c % 5, c % 9) for c in sorted(ids) if c % 4] + [(4, 999, 3)]
    got = prefixes.prefix_trie(table, spark.createDataFrame(forks, "conv_id long, base_id long, head int")).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == plain_trie(chats, forks)
    if run == 3:
        assert set(map(tuple, prefixes.prefix_trie(table).collect())) == plain_trie(chats, [])
        assert prefixes.fingerprints(table).filter("conv_id = 7").agg({"nth": "max"}).first()[0] > 200
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_equal_fingerprints_of_different_turns_are_noticed(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "PRIME", 3)
    monkeypatch.setattr(prefixes, "BASE", 2)
    monkeypatch.setattr(prefixes, "INVERSE", 2)
    table = spark.createDataFrame([(c, t, "user", f"{c} {t}", "") for c in range(9) for t in range(2)], TURNS)  # made up
    with pytest.raises(ArithmeticError):
        prefixes.prefix_trie(table)


def test_no_rows(spark):
    assert prefixes.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
