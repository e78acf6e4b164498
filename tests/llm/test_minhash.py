import re

import numpy as np
import pytest

from lanewise.llm import minhash
from lanewise.llm.minhash import least_matches, near_duplicates


def brute(texts, size, percent):
    """(id, set size, smallest reachable id) by comparing every pair."""
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + size]) for k in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[:n]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return sorted((i, len(sets[i]), group[i], group[i] == i) for i in ids)


def edited(rng, text, share):
    words = text.split(" ")
    for k in rng.integers(0, len(words), int(len(words) * share)):
        words[k] = "new" + str(k)
    return " ".join(words)


@pytest.mark.parametrize("size, block", [(2, 4096), (5, 4096), (2, 5)])
def test_groups_equal_brute_force(docs_of, prose, monkeypatch, size, block):
    monkeypatch.setattr(minhash, "BLOCK", block)
    rng = np.random.default_rng(6)
    texts = []
    for n in (4, 30, 90, 200, 200):
        text = prose(n)
        texts += [text] + [edited(rng, text, s) for s in (0.01, 0.02, 0.03, 0.05, 0.2, 0.5)]
    hot = prose(60)
    texts += [hot + " " + prose(1) for _ in range(25)] + [hot] * 10
    chain = prose(120).split(" ")
    texts += [" ".join(chain[k:k + 60]) for k in range(0, 50, 4)]
    texts += [None, "", " \n ", "one", "ONE", "one two", " ", "É", "é", "x\0y z", "long " + prose(20000)]
    pairs = [(int(i), t) for i, t in zip(rng.permutation(len(texts)) * 3, texts)]
    got = near_duplicates(docs_of(pairs + pairs[:2], extra=("rep", "sig", "n")), size, 0.8)
    assert sorted(tuple(r) for r in got.collect()) == brute(pairs, size, 80)


def test_a_large_group_of_near_copies_is_not_compared_block_by_block(spark, docs_of, prose, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 20)
    sent = []
    compared = minhash.compared

    def counted(cells, *rest):
        sent.append((cells.count(), cells.groupBy("cell").count().agg({"count": "max"}).first()[0]))
        return compared(cells, *rest)
    monkeypatch.setattr(minhash, "compared", counted)
    hot = prose(300)
    pairs = [(i, f"{hot} own{i}") for i in range(400)]
    got = near_duplicates(docs_of(pairs), 5, 0.8).collect()
    assert {r["component_id"] for r in got} == {0} and len(got) == 400
    texts = minhash.sketches(docs_of(pairs), 5)
    n_buckets = minhash.buckets(texts).select("key").distinct().count()
    assert sum(n for n, _ in sent) <= 2 * 400 * n_buckets  # each text twice for each bucket; pairs of blocks would send it 20 times
    assert max(most or 0 for _, most in sent) < 60


def test_no_rows(docs_of):
    assert near_duplicates(docs_of(["x"]).limit(0)).count() == 0


def test_the_sequential_test_rarely_gives_up_a_true_pair():
    rng = np.random.default_rng(7)
    steps = dict(least_matches(0.8))
    equal = rng.random((200000, minhash.HASHES)) < 0.8
    lost = np.zeros(len(equal), bool)
    for n, least in steps.items():
        lost |= equal[:, :n].sum(axis=1) < least
    assert lost.mean() < 0.002
