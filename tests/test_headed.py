"""Files whose columns stand in another order, lack some or have lines of the wrong width."""

from __future__ import annotations

import datetime as dt

from cinelake import layout
from cinelake.plans.headed import read_by_header

# Lines made up for the test.
FILES = {
    "load_date=2026-01-05/a.csv": 'ID|nomeartista|extra\nid|nomeartista|extra\n1|"Ana|x\n2|"Bo" | y \n3|too|many|fields\n4\n',
    "load_date=2026-01-05/b.csv": "nomeartista|id\nAna|5\n|6\n",
    "load_date=2026-01-12/c.csv": "id|ano|nomeartista\n",
}


def test_lines_find_their_columns(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "landed" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    root = str(tmp_path)
    report = read_by_header(spark, str(tmp_path / "landed"), root, "movies", ["id", "nomeartista", "ano"])
    first, second = dt.date(2026, 1, 5), dt.date(2026, 1, 12)
    assert sorted(map(tuple, report.collect())) == [
        (first, 7, 2, ["id", "nomeartista"], ["ano"], 4),
        (second, 0, 0, ["nomeartista", "ano"], [], 0),
    ]
    accepted = spark.read.parquet(layout.accepted_lines(root, "movies"))
    assert {tuple(r) for r in accepted.collect()} == {
        (first, "id", "nomeartista", None), (first, "1", '"Ana', None), (first, "2", '"Bo" ', None), (first, "5", "Ana", None), (first, "6", None, None)
    }
    aside = spark.read.parquet(layout.quarantine(root, "lines-movies")).collect()
    assert {(r.line, r.file_path.rsplit("/", 1)[-1]) for r in aside} == {("3|too|many|fields", "a.csv"), ("4", "a.csv")}
