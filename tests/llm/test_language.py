import numpy as np
import pytest

from lanewise.llm.language import fit, identified_documents, identify


@pytest.fixture(scope="module")
def labelled(spark):
    """Three languages made up for the test, each with words of its own letters."""
    rng = np.random.default_rng(9)
    letters = {"aa": "abcdeéè", "bb": "aeiklmn", "cc": "стовнар"}
    rows = []
    for i in range(900):
        lang = ["aa", "bb", "cc"][i % 3]
        words = ["".join(rng.choice(list(letters[lang]), rng.integers(1, 8))) for _ in range(rng.integers(20, 200))]
        rows.append((i, " ".join(words), lang if i % 10 else None))
    rows += [(2000, None, "aa"), (2001, "", "aa"), (2002, "12 !? \U0001f600", "aa"), (2003, rows[2][1] * 50, "cc"), (2003, rows[2][1] * 50, "cc"), (2004, "é", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)


def test_held_out_accuracy(spark, labelled, tmp_path):
    labelled.write.parquet(f"{tmp_path}/documents.parquet")
    got = identified_documents(spark, str(tmp_path)).toPandas()
    assert len(got) == labelled.count()
    own = got[got.held_out & (got.doc_id < 900)]
    assert len(own) > 100 and (own.lang_pred == [["aa", "bb", "cc"][i % 3] for i in own.doc_id]).mean() > 0.97
    odd = got[got.doc_id >= 2000].sort_values("doc_id").lang_pred.tolist()
    assert odd[:5] == ["und", "und", "und", "cc", "cc"] and odd[5] != "und"
    assert got.score.between(0, 1).all()


def test_nothing_to_learn_from(labelled):
    none = labelled.filter("lang = 'zz'")
    assert fit(none) is None
    assert {r["lang_pred"] for r in identify(labelled, None).collect()} == {"und"}
    assert identify(none, None).count() == 0
