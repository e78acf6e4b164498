import re

import pytest

from lanewise.llm.licenses import WORD, licensed_documents, scan

PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}


def brute(text):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at = sorted((i, name) for p, name in PHRASES.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p)
    return len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({n for _, n in at}))


def test_names_equal_brute_force(spark, docs_of, tmp_path):
    texts = [None, "", "!!", "MIT License", "mit\nlicense, apache-license; General  Public License!", "license mit", "Größe mit Éa LİCENSE mit license",
             "mit license mit license " * 50, "general public", "the mit licence", "x " * 3000 + "Apache License", "mit license" + "\0" + "apache license",
             "mit 3license", "MIT License", "Kit license \U0001f600 mit license", "mit license"]
    docs_of(texts + [(3, "MIT License")], extra=("labels", "words", "row")).write.parquet(f"{tmp_path}/documents.parquet")
    got = licensed_documents(spark, str(tmp_path))
    assert sorted(map(str, [tuple(r)[:6] for r in got.collect()])) == sorted(map(str, [(i, *brute(t)) for i, t in [*enumerate(texts), (3, "MIT License")]]))
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= {*r["labels"].split(","), ""} for r in got.collect())


def test_notices_need_their_key_phrases(docs_of):
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    texts = [grant, grant.replace("free", "full"), "Licensed under CC BY-NC 4.0.", "licensed under cc", "and " + "Redistribution and use in source and binary forms, with changes"]
    rows = {r["doc_id"]: r for r in scan(docs_of(texts)).collect()}
    assert [rows[i]["labels"] for i in range(5)] == [["mit"], [], ["cc-by-nc"], [], ["bsd"]]
    assert rows[0]["score"] == pytest.approx(1) and rows[1]["score"] == 0 and 0 < rows[4]["score"] < 1
    assert rows[4]["places"][0]["start"] == 1


def test_no_rows(docs_of):
    assert scan(docs_of(["x"]).limit(0)).count() == 0
