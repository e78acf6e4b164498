import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lanewise.llm import chat

TURNS = "conv_id long, turn long, role string, text string, part string"
TEMPLATE = chat.Template()


@pytest.fixture
def chats(prose):
    """Chat turns made up for the test, with control strings and half-escaped ones in texts and roles."""
    marks = ["<|im_start|>", "<|im_end|>", "<|im_sep|>", "</s>", "[INST]", "<\\/s>", "<\\\\|im_end|>", "<", "[", "\\", "<|im_", "é\U0001f600\n"]
    rng = np.random.default_rng(3)

    def text():
        return "".join(rng.choice(marks, rng.integers(0, 6))) + prose(int(rng.integers(0, 20)))
    rows = [(c, t, ["user", "assistant", "system", "<|im_sep|>"][int(rng.integers(0, 4))], text()) for c in range(60) for t in range(rng.integers(1, 6))]
    rows += [(20, t, "assistant" if t % 2 else "user", text()) for t in range(10, 300)] + [(61, 0, "assistant", prose(9000)), (61, None, None, None)]
    return rows + [(62, 1, "user", "a"), (62, 1, "user", "a"), (62, 1, "assistant", ""), (None, 1, "user", "x")]


@pytest.mark.parametrize("most", [200, chat.PART])
def test_formatted_text_gives_every_turn_back(spark, chats, monkeypatch, most):
    monkeypatch.setattr(chat, "PART", most)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", most > 200)
    table = spark.createDataFrame([(*r, "x") for r in chats], TURNS).repartition(5)
    formatted = chat.format_turns(table)
    want = defaultdict(list)
    for c, turn, role, text in sorted((r for r in chats if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        want[c].append((role or "", text or ""))
    got, learnt, size = defaultdict(list), defaultdict(str), defaultdict(int)
    rows = sorted(formatted.collect(), key=lambda r: (r["conv_id"], r["part"]))
    for r in rows:
        got[r["conv_id"]] += zip(*chat.read_turns(r["text"]))
        learnt[r["conv_id"]] += "".join(TEMPLATE.unescape(pa.array([r["text"][s["start"]:s["end"]] for s in r["loss"]], pa.string())).to_pylist())
        size[r["conv_id"]] += len(r["text"])
        assert not r["whole"] or sum(x["conv_id"] == r["conv_id"] for x in rows) == 1
    assert got == want and (most > 200 or len(rows) > len(want)) and sum(r["whole"] for r in rows) > 20
    assert learnt == {c: "".join(t for r, t in turns if r == "assistant") for c, turns in want.items()}
    digest = {c: hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest() for c, turns in want.items()}
    sums = [tuple(r) for r in chat.checksums(formatted).collect()]
    assert sorted(sums) == [(c, len(want[c]), digest[c], len(learnt[c]), hashlib.sha256(learnt[c].encode()).hexdigest(), size[c]) for c in sorted(want)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)


def test_escaped_texts_hold_no_control_string():
    marks = [TEMPLATE.start, TEMPLATE.middle, TEMPLATE.end, *TEMPLATE.others]
    texts = [a + b for a in ["", "<", "<\\", "[\\\\", "x"] for m in marks for b in (m, m[1:], m + m, m[:2] + "\\" + m[2:])]
    escaped = TEMPLATE.escape(pa.array(texts)).to_pylist()
    assert not any(m in t for m in marks for t in escaped)
    assert TEMPLATE.unescape(pa.array(escaped)).to_pylist() == texts
    with pytest.raises(ValueError):
        chat.Template(end="<|a<").pattern("")


def test_no_rows(spark):
    formatted = chat.format_turns(spark.createDataFrame([], TURNS))
    assert formatted.count() == 0 and chat.checksums(formatted).count() == 0
