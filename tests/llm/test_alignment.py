import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from lanewise.llm import alignment
from lanewise.llm.tokens import tokenizer_file

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def plain_tokens(text):
    """(id, bytes) of both tokenizers' tokens, spelled out one by one; none where they change the text."""
    coder = Tokenizer.from_file(tokenizer_file())
    coder.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(x for x in range(256) if x not in printable)}
    read = coder.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte[c] for c in t)) for i, t in zip(read.ids, read.tokens)]
    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    b = [(i, bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode())
         for i, p in ((i, model.id_to_piece(i)) for i in model.encode(text))]
    whole = (" " + text).encode()
    return (a, b) if text and all(b"".join(w for _, w in x) == whole for x in (a, b)) else ([], [])


def plain_groups(a, b):
    """Groups of tokens up to each byte where both end."""
    groups, own, other, at_a, at_b, b = [], [], [], 0, 0, list(b)
    for i, word in a:
        own.append(i)
        at_a += len(word)
        while b and at_b + len(b[0][1]) <= at_a:
            other.append(b[0][0])
            at_b += len(b.pop(0)[1])
        if at_a == at_b:
            groups.append((own, other))
            own, other = [], []
    return groups


@pytest.mark.parametrize("chunk", [alignment.CHUNK, 40])
def test_equals_token_by_token_alignment(docs_of, prose, monkeypatch, chunk):
    monkeypatch.setattr(alignment, "CHUNK", chunk)
    monkeypatch.setattr(alignment, "BLOCK", 500)
    texts = [prose(n) for n in (1, 7, 60, 300)] + [
        None, "", " ", "▁ changed by one tokenizer", "<|endoftext|> </s><s>[INST]", "\U0001f9ff\U0001f468‍\U0001f469 x\U0001f9ff", "日本語 テキスト ½²",
        "a  b\n\n\tc \r\n", "a ", " a  ", "ends with a space and more  ", "a\x1c b\x85 c\u3000 d \u3000e", "\x00\x1f é", " " * 3000, "it's 12345,678 times", "x" * 2000]
    texts += [texts[2]] * 3 + [(3, texts[3])]
    table = docs_of(texts, extra=("block", "n_a"))
    rows = {(r["doc_id"], r["n_a"]): r for r in alignment.aligned(table, tokenizer_file(), PIECES).collect()}
    groups = [(i, plain_groups(*plain_tokens(t or ""))) for i, t in (x if isinstance(x, tuple) else (k, x) for k, x in enumerate(texts))]
    count = Counter((a[-1], b[-1]) for _, g in groups for a, b in g)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for i, g in groups:
        links = [(a[-1], b[-1]) for a, b in g]
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in g)
        n_a, n_b = sum(len(a) for a, _ in g), sum(len(b) for _, b in g)
        assert tuple(rows[i, n_a]) == (i, n_a, n_b, len(g), len(g), sum(count[x] == best[x[1]] for x in links), sum(count[x] for x in links),
                                       hashlib.sha256(written.encode()).hexdigest() if g else ""), texts[i]


def test_no_rows(docs_of):
    assert alignment.aligned(docs_of(["x"]).limit(0), tokenizer_file(), PIECES).count() == 0


def test_no_file_of_alignments_grows_with_the_texts(docs_of, prose, monkeypatch, tmp_path):
    monkeypatch.setattr(alignment, "BLOCK", 20)
    monkeypatch.setattr(alignment, "FILE", 2)
    monkeypatch.setattr(alignment, "work_dir", lambda *_: str(tmp_path / "blocks"))
    assert alignment.aligned(docs_of([prose(40)] * 30), tokenizer_file(), PIECES).count() == 30
    assert max(pq.ParquetFile(f).metadata.num_rows for f in (tmp_path / "blocks").glob("*.parquet")) <= 2
