import math
import os
import tempfile

import duckdb
import pytest

from lanewise.operators.text import with_stop_words
from lanewise.session import build_session

TABLES = ["purchases", "order_lines", "shoppers", "catalog", "merchants", "reviews", "holidays",
          "term_dictionary"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", shuffle_partitions=8,
                      checkpoint_dir=tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


def duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def assert_matches(df, sql: str, folder: str, rel: float = 1e-9):
    """Spark result equals the DuckDB result as a multiset of rows (floats within tolerance)."""
    got = [tuple(r) for r in df.collect()]
    con = duck(folder)
    exp = con.execute(with_stop_words(sql)).fetchall()
    cols = df.columns
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"

    def key(r):
        return tuple((x is None, str(_norm(x))) for x in r)

    def skey(r):
        return tuple((x is None, "" if x is None else (round(x, 4) if isinstance(x, float) else str(_norm(x))))
                     for x in r)
    got_s = sorted(got, key=skey)
    exp_s = sorted(exp, key=skey)
    for g, e in zip(got_s, exp_s):
        for c, a, b in zip(cols, g, e):
            a, b = _norm(a), _norm(b)
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (c, g, e)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-6), (c, g, e)
            else:
                assert a == b, (c, g, e)
    return got
