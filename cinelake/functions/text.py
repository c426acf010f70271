"""Text normalisation and tokenising.

Title matching needs Unicode compatibility decomposition and case folding,
which Spark SQL has no built-in for; these run as Arrow-batched pandas UDFs.
Word extraction stays JVM-side.
"""

from __future__ import annotations

import functools
import json
import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def normalize_title_text(text: str | None) -> str | None:
    """NFKD-decompose, drop combining marks, case-fold, trim, collapse spaces."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return _SPACE_RUN.sub(" ", bare.casefold().strip())


@F.pandas_udf(T.StringType())
def normalize_title(s: pd.Series) -> pd.Series:
    """Column version of :func:`normalize_title_text`."""
    return s.map(normalize_title_text, na_action="ignore")


_LETTER_RUN = r"\p{L}+"


def letter_words(c) -> Column:
    """Maximal runs of Unicode letters, lower-cased; an empty array for NULL."""
    col = F.col(c) if isinstance(c, str) else c
    words = F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(_LETTER_RUN), 0)
    return F.transform(words, casefold)


@functools.cache
def _folds() -> dict[str, str]:
    """Case folds of the characters whose fold is not their lower case, and of sigma,
    whose lower case depends on its place in the word."""
    folds = {ch: ch.casefold() for ch in map(chr, range(sys.maxunicode + 1)) if ch.casefold() != ch.lower()}
    return folds | {"Σ": "σ"}


def casefold(c: Column) -> Column:
    """Unicode case folding of a column: lower case, and character by character where
    the text holds one that folds differently, such as sharp s or a ligature."""
    folds = F.create_map(*[F.lit(text) for pair in _folds().items() for text in pair])
    folded = F.transform(F.split(c, ""), lambda ch: F.coalesce(F.try_element_at(folds, ch), F.lower(ch)))
    return F.when(c.rlike(f"[{''.join(_folds())}]"), F.array_join(folded, "")).otherwise(F.lower(c))


def _canonical(value):
    if isinstance(value, dict):
        return {k: _canonical(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_canonical(v) for v in value]
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    return float(value)


def canonical_json_text(text: str | None) -> str | None:
    """One text per JSON value: keys sorted, numbers by value, arrays in order."""
    if text is None:
        return None
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return json.dumps(_canonical(value), sort_keys=True, ensure_ascii=False, separators=(",", ":"))


@F.pandas_udf(T.StringType())
def canonical_json(s: pd.Series) -> pd.Series:
    """Column version of :func:`canonical_json_text`."""
    return s.map(canonical_json_text, na_action="ignore")
