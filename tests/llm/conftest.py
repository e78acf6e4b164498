import numpy as np
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes a table of documents from texts, or from (doc_id, text) pairs."""
    def make(texts, extra=()):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        rows = [(i, t, None, None, None if t is None else len(t), *extra) for i, t in pairs]
        return spark.createDataFrame(rows, DOCS + "".join(f", {n} string" for n in extra)).repartition(3)
    return make


@pytest.fixture
def prose():
    """Makes texts of invented words, for the test."""
    rng = np.random.default_rng(5)
    words = np.array(["".join(rng.choice(list("abcdefghilmnoprstuvéß"), rng.integers(2, 9))) for _ in range(3000)])
    return lambda n: " ".join(rng.choice(words, n))
