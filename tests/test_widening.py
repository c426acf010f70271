"""The stored document schema and its table against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from cinelake.plans import widening
from tests import brute


def kind(value):
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int):
        return "bigint" if -(2**63) <= value < 2**63 else "double"
    return {float: "double", list: "array", dict: "object", str: "string"}[type(value)]


def plain_changes(documents):
    """``documents``: pairs of load date and document."""
    kinds, types, changes = {}, {}, set()
    for day in sorted({d for d, _ in documents if d}):
        for _, doc in (x for x in documents if x[0] == day):
            for field, value in doc.items():
                if value is not None:
                    kinds.setdefault(field, set()).add(kind(value))
        for field, found in kinds.items():
            new = min(found) if len(found) == 1 else "double" if found == {"bigint", "double"} else "string"
            if types.get(field) != new:
                changes.add((day, field, new, types.get(field)))
                types[field] = new
    return changes


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_changes_of_each_load_date(spark, data_dir, tmp_path, name):
    folder, root = str(data_dir / name), str(tmp_path)
    documents = [(d["load_date"], d["_raw"]) for d in brute.documents(folder) if isinstance(d["_raw"], dict)]
    got = widening.widen_document_schema(spark, folder, root)
    assert {tuple(r) for r in got.collect()} == plain_changes(documents) and got.count() == len(plain_changes(documents))
    table = widening.widened_documents(spark, root)
    assert table.count() == sum(day is not None for day, _ in documents)
    titles = sorted(str(doc.get("title")) for day, doc in documents if day)
    assert sorted(str(r.title) for r in table.select("title").collect()) == titles


# Documents made up for the test: fields come, widen, differ in case only and hold objects.
LOADS = {
    "2026/01/05": [{"n": 1, "a": True, "x": None}, {"n": 2}],
    "2026/01/12": [{"n": 3, "N": "upper", "load_date": "own"}],
    "2026/01/19": [{"n": 0.5, "tags": [1, {"k": "é"}]}],
    "2026/01/26": [{"a": "yes", "n": 2**70, "x": {"y": 1}}],
}


def files(spark, days):
    rows = [(f"raw/{day}/f.json", json.dumps({"movies": LOADS[day]})) for day in days]
    return spark.createDataFrame(rows + [("raw/loose.json", '{"movies":[{"loose":1}]}')], "file_path string, content string")


def stamps(root):
    found = [os.path.join(d, f) for d, _, names in os.walk(f"{root}/Trusted/Parquet/Movies/Widened/documents") for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def test_later_loads_widen_the_table(spark, tmp_path):
    root, days = str(tmp_path / "steps"), list(LOADS)
    folders = []
    for n in range(1, len(days) + 1):
        before = stamps(root)
        widening.add_loads(files(spark, days[:n]), root)
        assert before.items() <= stamps(root).items()
        folders.append([load.folder for load in widening._loads(spark, root)])
    assert folders[1][:1] == folders[0]  # new fields leave the earlier files in use
    assert not set(folders[2]) & set(folders[1])  # a changed type does not
    documents = [(dt.date.fromisoformat(day.replace("/", "-")), doc) for day, docs in LOADS.items() for doc in docs]
    want = plain_changes(documents)
    assert {tuple(r) for r in widening.schema_changes(spark, root).collect()} == want
    table = widening.widened_documents(spark, root)
    assert table.columns == ["load_date", "a", "n", "N_2", "load_date_2", "tags", "x"]
    got = table.selectExpr("n", "a", "N_2", "load_date_2", "to_json(tags)", "to_json(x)").collect()
    assert sorted(map(str, map(tuple, got))) == sorted(
        map(str, [(1.0, "true", None, None, None, None), (2.0, *[None] * 5), (3.0, None, "upper", "own", None, None), (0.5, None, None, None, '[1,{"k":"é"}]', None), (float(2**70), "yes", None, None, None, '{"y":1}')])
    )

    # Nothing new changes nothing, and a date that comes late has the later ones added anew.
    state = widening._state(spark, root).current_version()
    widening.add_loads(files(spark, days), root)
    assert widening._state(spark, root).current_version() == state
    late = str(tmp_path / "late")
    widening.add_loads(files(spark, [days[0], days[3]]), late)
    widening.add_loads(files(spark, days), late)
    assert {tuple(r) for r in widening.schema_changes(spark, late).collect()} == want
    assert widening.widened_documents(spark, late).count() == 5


def test_no_documents(spark, tmp_path):
    widening.add_loads(files(spark, []), str(tmp_path))
    assert widening.schema_changes(spark, str(tmp_path)).count() == widening.widened_documents(spark, str(tmp_path)).count() == 0
