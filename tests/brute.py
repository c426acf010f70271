"""Plain-Python versions of the lake's selection rules, to test the Spark jobs against."""

from __future__ import annotations

import datetime as dt
import json
import re

import pandas as pd

DATE_FOLDER = re.compile(r"(?:^|/)([0-9]{4})/([0-9]{2})/([0-9]{2})(?:/|$)")
FIELDS = [
    "adult", "backdrop_path", "id", "title", "original_language", "original_title", "overview", "poster_path",
    "media_type", "genre_ids", "popularity", "release_date", "video", "vote_average", "vote_count", "imdb_id",
]
CSV = [
    "id", "titulopincipal", "titulooriginal", "anolancamento", "tempominutos", "genero", "notamedia", "numerovotos",
    "generoartista", "personagem", "nomeartista", "anonascimento", "anofalecimento", "profissao", "titulosmaisconhecidos",
]


def folder_date(path: str):
    m = DATE_FOLDER.search(path)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def documents(tables_dir: str) -> list[dict]:
    """Every document of every readable envelope file, with file_path and load_date."""
    files = pd.read_parquet(f"{tables_dir}/envelope_files.parquet")
    out = []
    for path, content in zip(files.file_path, files.content):
        if not path.endswith(".json"):
            continue
        try:
            value = json.loads(content)
        except ValueError:
            continue
        if not isinstance(value, dict) or not isinstance(value.get("movies"), list):
            continue
        for doc in value["movies"]:
            row = {f: doc.get(f) for f in FIELDS}
            row["file_path"] = path
            row["load_date"] = folder_date(path)
            row["_raw"] = doc
            out.append(row)
    return out


def _desc_key(v):
    return (0, 0) if v is None else (1, v)


def chosen_documents(tables_dir: str) -> dict[str, dict]:
    best: dict[str, dict] = {}
    for d in documents(tables_dir):
        if d["imdb_id"] is None:
            continue
        key = (d["load_date"], _desc_key(d["vote_count"]), _desc_key(d["popularity"]), d["file_path"])
        if d["imdb_id"] not in best or key > best[d["imdb_id"]][0]:
            best[d["imdb_id"]] = (key, d)
    return {k: v[1] for k, v in best.items()}


def _asc_key(v):
    return (0, "") if v is None else (1, v)


def current_lines(df: pd.DataFrame, complete_only: bool = False) -> dict[str, dict]:
    if complete_only:
        df = df.dropna(subset=CSV)
    best: dict[str, tuple] = {}
    for row in df.to_dict("records"):
        row = {k: (None if isinstance(v, float) and pd.isna(v) else v) for k, v in row.items()}
        key = (
            -row["load_date"].toordinal() if hasattr(row["load_date"], "toordinal") else row["load_date"],
            -pd.Timestamp(row["landed_at"]).value,
            _asc_key(row["nomeartista"]),
            _asc_key(row["personagem"]),
        )
        if row["id"] not in best or key < best[row["id"]][0]:
            best[row["id"]] = (key, row)
    return {k: v[1] for k, v in best.items()}


def dot_decimal(text):
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    return float(text)


def whole(text):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    return int(text)
