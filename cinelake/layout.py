"""Zone paths of the lake, built from a root URI and a load date.

All readers and writers take their paths from here, so the layout is defined
once.  The root is any Hadoop-compatible URI (a local folder, ``s3a://...``,
``abfss://...``).
"""

from __future__ import annotations

import datetime as dt


def _date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def dated(prefix: str, load_date, name: str | None = None) -> str:
    """``<prefix>/YYYY/MM/DD[/<name>]`` for a load date."""
    d = _date(load_date)
    path = f"{prefix.rstrip('/')}/{d:%Y/%m/%d}"
    return f"{path}/{name}" if name else path


ENTITY_FOLDERS = {"movies": "Movies", "series": "Series"}


def raw_csv_dir(root: str, entity: str, load_date) -> str:
    """Folder of one entity's landed CSV for a load date."""
    return dated(f"{root}/Raw/Local/CSV/{ENTITY_FOLDERS[entity]}", load_date, f"{entity}.csv")


def raw_json_dir(root: str, load_date) -> str:
    """Folder of one load date's JSON envelope files."""
    return dated(f"{root}/Raw/Local/JSON/Movies", load_date)


def raw_json_root(root: str) -> str:
    return f"{root}/Raw/Local/JSON/Movies"


def trusted_csv(root: str) -> str:
    """Trusted Parquet table converted from the movie CSV."""
    return f"{root}/Trusted/Parquet/Movies/CSV/trusted-movies-csv-imdb.parquet"


def trusted_csv_dated(root: str, load_date) -> str:
    """Per-date folder of the cleaned trusted movie table (used by backfills)."""
    return dated(f"{root}/Trusted/Parquet/Movies/CSV", load_date)


def trusted_series(root: str) -> str:
    return f"{root}/Trusted/Parquet/Series/CSV"


def trusted_filled_dated(root: str, load_date) -> str:
    """Dated folder of the typed, null-filled trusted movie table."""
    return dated(f"{root}/Trusted/Parquet/Movies", load_date)


def trusted_json(root: str) -> str:
    """Trusted movie documents, one row per document."""
    return f"{root}/Trusted/Parquet/Movies/JSON"


def trusted_json_clean(root: str) -> str:
    return f"{root}/Trusted/Parquet/Movies/JSON2"


def trusted_json_lines(root: str) -> str:
    """Compacted service replies, one Parquet file."""
    return f"{root}/Trusted/Parquet/Movies/JSONLines"


def trusted_json_inferred(root: str) -> str:
    """Movie documents with every field that they hold."""
    return f"{root}/Trusted/Parquet/Movies/JSON4"


def title_history(root: str) -> str:
    """Past and present states of each title."""
    return f"{root}/Processed-Trusted/Parquet/Movies/history"


def trusted_current_credits(root: str) -> str:
    return f"{root}/Trusted/Parquet/Movies/CurrentCredits"


def trusted_current_movies(root: str) -> str:
    return f"{root}/Trusted/Parquet/Movies/CurrentDocuments"


def quarantine(root: str, what: str) -> str:
    return f"{root}/Quarantine/{what}"


def processed_wide(root: str) -> str:
    """The wide result of the star schema."""
    return f"{root}/Processed-Trusted/Parquet/Movies/resultedparquet"


def processed_wide_dated(root: str, load_date) -> str:
    return dated(f"{root}/Processed-Trusted/Parquet/Movies/daily", load_date)


def title_catalog(root: str) -> str:
    """One JSON document per title."""
    return f"{root}/Published/JSON/Titles"


def packed_json_root(root: str) -> str:
    """Movie documents packed into few JSON-lines files per load date."""
    return f"{root}/Raw/Local/JSONLines/Movies"


def typed_lines(root: str, dataset: str) -> str:
    """Lines of all load dates with the types that fit them."""
    return f"{root}/Trusted/Parquet/{ENTITY_FOLDERS[dataset]}/Typed"


def widened_documents(root: str) -> str:
    """Movie documents of all load dates in one schema that later dates may widen."""
    return f"{root}/Trusted/Parquet/Movies/Widened/documents"


def widened_schema(root: str) -> str:
    """The stored schema of :func:`widened_documents`."""
    return f"{root}/Trusted/Parquet/Movies/Widened/schema"


def accepted_lines(root: str, dataset: str) -> str:
    """Lines read by the names in their file's header."""
    return f"{root}/Trusted/Parquet/{ENTITY_FOLDERS[dataset]}/ByHeader"
