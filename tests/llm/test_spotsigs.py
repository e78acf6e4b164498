import hashlib

import numpy as np

from lanewise.llm.spotsigs import fingerprint, fingerprinted_documents, jaccard


def test_edits_follow_the_next_document(spark, docs_of, prose, tmp_path):
    texts = [(3 * i - 5, f"the {prose(60)} of {prose(9)}") for i in range(60)] + [(500, None), (501, ""), (502, "ab"), (503, "word " * 20000), (None, "gone")]
    docs_of(texts, extra=("part", "copy", "fingerprint")).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in fingerprinted_documents(spark, str(tmp_path)).collect()}
    real = [(i, t or "") for i, t in texts if i is not None]
    assert sorted(got) == [i for i, _ in real]
    for (i, text), (_, after) in zip(real, real[1:] + real[:1]):
        new = len(text) // 4
        edited = text[:len(text) - new] + after[:new]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[i]["near_next"] <= 1 and 0 <= got[i]["near_edited"] <= 1
    own = [r for r in got.values() if 100 < r["n_chars"] < 2000]
    assert np.mean([r["near_edited"] for r in own]) > np.mean([r["near_next"] for r in own]) + 0.3


def test_a_text_without_common_words_is_like_its_edited_self(spark, docs_of, prose, tmp_path):
    texts = [" | ".join(prose(n).upper().split()) if i % 2 == 0 else "the " + " of the ".join(prose(60).split()) for i, n in enumerate([5, 0, 40, 0, 90, 0, 400, 0])]
    docs_of(texts).write.parquet(f"{tmp_path}/documents.parquet")
    near = {r["doc_id"]: r["near_edited"] for r in fingerprinted_documents(spark, str(tmp_path)).collect()}
    assert near[0] > 0 and min(near[i] for i in (2, 4, 6)) > 0.3


def test_one_document_is_its_own_next(spark, docs_of, tmp_path):
    docs_of(["the quick brown fox"]).write.parquet(f"{tmp_path}/one/documents.parquet")
    assert fingerprinted_documents(spark, f"{tmp_path}/one").first()["near_next"] == 1
    docs_of(["x"]).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert fingerprinted_documents(spark, f"{tmp_path}/none").count() == 0


def test_equal_texts_have_equal_fingerprints(docs_of, prose):
    text = "the " + prose(40)
    rows = fingerprint(docs_of([text, text, text.upper(), None, "", "of the"]), {"text": "print"}).collect()
    p = {r["doc_id"]: r["print"] for r in rows}
    assert p[0] == p[1] and p[3] == p[4] == "" and p[5] not in ("", p[0])


def test_pruning_changes_nothing_above_the_floor():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (np.unique(rng.integers(0, 60, rng.integers(0, 50))) for _ in "ab")
        both, union = len(np.intersect1d(a, b)), len(np.union1d(a, b))
        exact = both / union if union else 1.0
        got = jaccard(a, b, 0.5)
        assert got == exact or got == 0 and exact < 0.5
