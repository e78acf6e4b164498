import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lanewise.llm.packing import pack, plan
from lanewise.llm.tokens import tokenizer_file


@pytest.mark.parametrize("length", [64, 1024])
def test_pieces_hold_the_documents_and_sequences_are_gapless(docs_of, prose, length):
    texts = [prose(int(n)) for n in np.random.default_rng(8).integers(1, 400, 120)] + [None, "", "<|endoftext|> it's 1234  \n\n x\t", "\U0001f600 é", prose(9000), "a" * 5000, "x" + "\n" * 2_000_000 + " y"]
    rows = pack(docs_of(texts + [(3, texts[3])], extra=("task", "length")), tokenizer_file(), length).toPandas()
    coder = Tokenizer.from_file(tokenizer_file())
    assert len(rows[rows.doc_id == 3]) % 2 == 0
    for i, text in enumerate(texts):
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == i].drop_duplicates("piece").sort_values("piece")
        assert own.start.tolist() == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() == len(ids)
        assert (own.length[1:] == length).all() and own.length.max() <= length
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)] == own.ids_crc32.tolist()
    for _, one in rows.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *np.cumsum(one.length)[:-1]] and one.length.sum() <= length
    least = -(-int(rows.length.sum()) // length)
    assert rows.sequence_id.nunique() <= 1.03 * least + 1


@pytest.mark.parametrize("counts", [{5: 3}, {600: 10, 500: 3}, {1024: 7, 1: 9}, {513: 1000, 511: 1000}, {}])
def test_plan_places_every_piece_once(counts):
    used = defaultdict(list)
    for r in plan(counts, 1024).itertuples():
        for i in range(r.times):
            used[r.sequence + i].append((r.offset, r.length))
    assert sorted(n for s in used.values() for _, n in s) == sorted(n for n, k in counts.items() for _ in range(k))
    assert all(max(o + n for o, n in s) <= 1024 for s in used.values())


def test_no_rows(docs_of):
    assert pack(docs_of(["x"]).limit(0), tokenizer_file()).count() == 0
