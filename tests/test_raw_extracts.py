"""Extracts in source formats: values survive, broken files are skipped as a whole, and unused columns are not read."""

import json

import pytest

from lanewise.sources import raw
from lanewise.sources.tables import SCHEMAS

# texts made up for the test: quotes, separators, line ends, outer blanks, backslashes
TEXTS = ['say "hi", ok', "a\nb", "a\r\nb\rc", "  x ", "", None, "\U0001f600é", "007", "\\", 'ends with "', "0000-00-00 00:00:00", "a\\\"b", ",", "null", "\t"]


def test_csv_gives_every_text_back(spark, tmp_path):
    rows = [(str(i), str(i), i, t, TEXTS[-i - 1], "2018-01-01", None) for i, t in enumerate(TEXTS)]
    raw.write_csv(spark.createDataFrame(rows, SCHEMAS["reviews"]).repartition(2), str(tmp_path / "reviews"))
    assert sorted(map(tuple, raw.read_csv(spark, str(tmp_path / "reviews"), SCHEMAS["reviews"]).collect()), key=lambda r: r[2]) == rows


def test_csv_reads_chosen_columns_only(spark, tmp_path, capsys):
    raw.write_csv(spark.createDataFrame([("r", "o", 5, None, "bom\n", "d", "t")], SCHEMAS["reviews"]), str(tmp_path / "reviews"))
    df = raw.read_csv(spark, str(tmp_path / "reviews"), SCHEMAS["reviews"], ["review_comment_message"])
    assert [tuple(r) for r in df.collect()] == [("bom\n",)]
    df.explain("formatted")
    assert "ReadSchema: struct<review_comment_message:string>" in capsys.readouterr().out


def save(folder, name, text):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(text)


@pytest.mark.parametrize("good", [2, 0])
def test_one_broken_response_is_skipped_and_named(spark, tmp_path, good):
    folder = tmp_path / "holidays"
    want = [{"date": f"201{y}-01-01", "localName": "Ano Novo", "name": "New Year", "types": ["Public"]} for y in range(good)]
    for h in want:
        save(folder, f"{h['date'][:4]}.json", json.dumps([h, h], indent=1))
    save(folder, "cut.json", json.dumps([{"date": "2030-01-01", "name": "x"}] * 3)[:50])
    rows, broken = raw.read_json_arrays(spark, str(folder), SCHEMAS["holidays"])
    assert sorted(r["date"] for r in rows.collect()) == sorted([h["date"] for h in want] * 2) and rows.schema == SCHEMAS["holidays"]
    assert [r["file"].rsplit("/", 1)[1] for r in broken.collect()] == ["cut.json"]
