import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm.repeats import Runs, repeated_spans, stretches, without_repeats
from lanewise.llm.words import words_of


def test_a_shared_passage_is_found_wherever_it_stands(docs_of, prose):
    shared = [prose(n) for n in (51, 60, 300)]
    texts = [f"{prose(40 + 13 * i)} {p} {prose(7 * i)}" for i in range(12) for p in shared] + [p for p in shared] + [prose(200) for _ in range(20)]
    rows = repeated_spans(docs_of(texts)).collect()
    found = {}
    for r in rows:
        found.setdefault(r["doc_id"], []).append(texts[r["doc_id"]].encode()[r["start"]:r["end"]].decode())
    for i in range(39):
        passage = shared[i % 3]
        hit = max(found[i], key=len)
        assert passage in hit and len(hit.split()) <= len(passage.split()) + 2  # a word beside it may be the same by chance
    assert not any(i in found for i in range(39, 59))
    assert {r["doc_id"] for r in rows if r["kept"]} == {0, 1, 2}


def test_an_insertion_parts_a_passage(docs_of, prose):
    text = prose(400)
    words = text.split(" ")
    other = " ".join(words[:200] + ["inserted"] + words[200:])
    rows = repeated_spans(docs_of([text, other])).filter("doc_id = 1").collect()
    assert sorted(r["n_words"] for r in rows) == [200, 200]


def test_cutting_leaves_one_copy_and_clean_texts_alone(docs_of, prose):
    passage, clean = prose(80), prose(100)
    texts = [(4, prose(60) + " " + passage), (9, prose(60) + " " + passage + " " + prose(30)), (11, passage), (2, clean), (20, None), (21, ""), (22, " \n"),
             (30, "so, so " * 500), (31, "é" * 9)]
    df = docs_of(texts, extra=("start", "digest", "_id", "_own", "_spans", "rest"))
    out = {r["doc_id"]: r for r in without_repeats(df).collect()}
    assert set(out) == {4, 9, 2, 20, 21, 22, 30, 31}
    assert all(out[i]["text"] == t for i, t in texts if i in (4, 2, 20, 21, 22, 30, 31))
    assert len(out[9]["text"].split()) == 90 and out[9]["n_chars"] == len(out[9]["text"])
    assert without_repeats(df).schema.names == df.schema.names


def test_shorter_passages_stay(docs_of, prose):
    short, full = prose(49), prose(50)
    texts = [f"{prose(30)} a{i} {short} b{i} {prose(30)} c{i} {full} d{i} {prose(30)}" for i in range(3)]
    assert {(r["doc_id"], r["n_words"], r["kept"]) for r in repeated_spans(docs_of(texts)).collect()} == {(0, 50, True), (1, 50, False), (2, 50, False)}


def test_a_stray_phrase_does_not_take_the_first_copy(docs_of, prose):
    passage = prose(120)
    phrases = [" ".join(passage.split()[a:a + 35]) for a in (0, 40, 80)]
    texts = [f"{prose(20)} a{i} {p} b{i} {prose(20)}" for i, p in enumerate(phrases)] + [f"{prose(20)} c{i} {passage} d{i} {prose(20)}" for i in range(3)]
    out = {r["doc_id"]: r["text"] for r in without_repeats(docs_of(texts)).collect()}
    assert [out[i] for i in range(4)] == texts[:4]
    assert all(len(out[i].split()) == 42 for i in (4, 5))


def test_spans_are_those_of_all_windows(docs_of, prose):
    rng = np.random.default_rng(8)
    parts = [prose(n).split() for n in rng.integers(5, 70, 12)]
    texts = [[w for p in rng.integers(0, 12, 6) for w in parts[p]] for _ in range(40)]
    first, last = {}, {}
    for i, t in enumerate(texts):
        for a in range(len(t) - 49):
            first.setdefault(tuple(t[a:a + 50]), i)
            last[tuple(t[a:a + 50])] = i
    wanted = {True: set(), False: set()}
    for i, t in enumerate(texts):
        for a in range(len(t) - 49):
            w = tuple(t[a:a + 50])
            if first[w] < last[w]:
                wanted[first[w] == i].update((i, b) for b in range(a, a + 50))
    found = {True: set(), False: set()}
    for r in repeated_spans(docs_of([" ".join(t) for t in texts])).collect():
        raw = " ".join(texts[r["doc_id"]]).encode()
        a = len(raw[:r["start"]].split())
        assert r["n_words"] == len(raw[r["start"]:r["end"]].split()) >= 50
        found[r["kept"]].update((r["doc_id"], b) for b in range(a, a + r["n_words"]))
    assert found == wanted


def test_rows_without_an_id_or_with_the_same_one(docs_of, prose):
    passage, ends = prose(60), [prose(20) for _ in range(5)]
    texts = [(i, f"{e} {passage}") for i, e in zip((3, 7, 7, None, None), ends)]
    out = sorted(r["text"] for r in without_repeats(docs_of(texts)).collect())
    assert out == sorted([texts[0][1], *ends[1:]])


def test_no_rows(docs_of):
    assert without_repeats(docs_of(["x"]).limit(0)).count() == 0


def test_a_word_said_over_and_over_is_a_repeat(docs_of, prose):
    texts = [prose(30) + " so" * n for n in (70, 90, 0, 0)] + [prose(9) + " on and on" * 40, prose(3) + " on and on" * 55]
    assert {r["doc_id"] for r in repeated_spans(docs_of(texts)).collect()} == {0, 1, 4, 5}


@pytest.mark.parametrize("min_words", [1, 2, 3, 7, 16, 50, 90])
def test_equal_windows_have_equal_chunks_inside_them(prose, min_words):
    passage = prose(min_words).split()
    texts = [" ".join(prose(a).split() + passage + prose(b).split()) for a, b in ((1, 70), (33, 1), (0, 0), (5, 5))]
    words = words_of(pa.array(texts))
    digest, at, n = stretches(words, Runs(words), min_words)
    covered = [(i, set(range(a, a + k - min_words + 1)), int(d)) for d, a, k, i in zip(digest, at, n, words.doc[at])]
    starts = [int(words.first[i]) + t.split().index(passage[0]) if min_words > 3 else None for i, t in enumerate(texts)]
    if min_words > 3:
        assert len({d for i, places, d in covered if starts[i] in places}) == 1
    assert sum(len(p) for _, p, _ in covered) == sum(len(t.split()) - min_words + 1 for t in texts)
