import numpy as np
from tokenizers import Tokenizer

from lanewise.llm.tokens import attribute, count_by_section, encode, encoder, tokenizer_file


def test_ids_equal_those_of_the_tokenizers_library(prose):
    coder = Tokenizer.from_file(tokenizer_file())
    texts = [prose(300), "  a  b\n\n\tc \r\n", "it's IT'S we'll", "<|endoftext|>", "a <|endoftext|>  b<|endoftext|>", "x" * 3000, "\U0001f468‍\U0001f469 ½ ²3 ١٢   　x", " \n ", "a \x85 b\x1c c",
             " " * 2_000_000, "x" + " \n" * 60_000 + "y", "<|endoftext|>" + "\t" * 60_000 + "<|endoftext|>", "\u3000" * 60_000 + " 1"]
    for text in texts:
        assert encode(encoder(tokenizer_file()), text) == coder.encode(text, add_special_tokens=False).ids, text[:50]


def test_lines_add_up_to_the_whole_text(docs_of, prose):
    texts = [prose(50) + "\n\n" + prose(3) + "\n", "\n", None, "", "é\nè \U0001f600", prose(30000), "x" + " " * 2_000_000 + "y", "<|endoftext|>\n"]
    rows = count_by_section(docs_of(texts + [(4, texts[4])], extra=("section", "spans")), tokenizer_file()).toPandas()
    coder = encoder(tokenizer_file())
    for i, text in enumerate(texts):
        own = rows[rows.doc_id == i].sort_values("section")
        assert own.n_tokens.sum() == len(encode(coder, text or "")) * (2 if i == 4 else 1)
        own = own.drop_duplicates("section")
        assert "".join((text or "")[a:b] for a, b in zip(own.start, own.end)) == (text or "")


def test_tokens_across_a_boundary_follow_the_rule():
    start, end = np.array([0, 4, 8, 14]), np.array([4, 8, 14, 16])
    low, high = np.array([0, 5, 9]), np.array([5, 9, 13])
    assert attribute(start, end, low, high, "first").tolist() == [0, 0, 1, -1]
    assert attribute(start, end, low, high, "last").tolist() == [0, 1, 2, -1]
    assert attribute(start, end, low, high, "most").tolist() == [0, 1, 2, -1]


def test_own_sections_and_rest(spark):
    df = spark.createDataFrame([(0, "one two three", [(0, 3), (4, 7)]), (1, "one", None), (2, None, [(0, 1)]), (3, "", [])],
                               "doc_id long, text string, part array<struct<start:long,end:long>>")
    got = sorted(tuple(r)[:5] for r in count_by_section(df, tokenizer_file(), "part").collect() if r["n_tokens"])
    assert [(r[0], r[1]) for r in got] == [(0, -1), (0, 0), (0, 1), (1, -1)]
    assert count_by_section(df.limit(0), tokenizer_file()).count() == 0
