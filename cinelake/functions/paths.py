"""Columns built from or read out of lake paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A YYYY/MM/DD folder anywhere in a path.
_DATE_FOLDER = r"(?:^|/)([0-9]{4}/[0-9]{2}/[0-9]{2})(?:/|$)"


def load_date_from_path(path) -> Column:
    """The load date given by the ``YYYY/MM/DD`` folder of a path, else NULL."""
    p = F.col(path) if isinstance(path, str) else path
    return F.try_to_date(F.regexp_extract(p, _DATE_FOLDER, 1), "yyyy/MM/dd")


def dated_path(prefix: str, load_date, name: str) -> Column:
    """``<prefix>/YYYY/MM/DD/<name>`` from a date column."""
    d = F.col(load_date) if isinstance(load_date, str) else load_date
    return F.concat_ws("/", F.lit(prefix.rstrip("/")), F.date_format(d, "yyyy/MM/dd"), F.lit(name))


def format_template(template: str, *columns) -> Column:
    """Fill a printf-style template per row, e.g. a request URL or a file name."""
    return F.format_string(template, *[F.col(c) if isinstance(c, str) else c for c in columns])


def url_template(template: str, key, **fixed: str) -> Column:
    """A request URL per key: ``{key}`` is replaced by the URL-encoded key and
    ``{name}`` by each fixed (already safe) value.  Secrets never go in here."""
    k = F.col(key) if isinstance(key, str) else key
    text = template
    for name, value in fixed.items():
        text = text.replace("{" + name + "}", value)
    head, _, tail = text.partition("{key}")
    return F.concat(F.lit(head), F.url_encode(k), F.lit(tail))
