"""Parse the text fields of credit lines into numbers and lists.

Credit files keep every field as text.  Numbers are parsed only when the text
is a plain number, so markers such as ``\\N`` or a decimal comma (``7,3``)
give NULL instead of an error, whatever the session's ANSI setting.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelake.schemas import NULL_MARKER

# A whole number: digits with an optional leading minus.
WHOLE_NUMBER = r"^-?[0-9]+\z"
# A dot-decimal number: a whole number with an optional dot fraction.
DOT_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
# Java regex of white space, used to trim list pieces.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c, type_: str = "bigint") -> Column:
    """The field as an integer when it is a plain whole number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(type_))


def dot_decimal(c) -> Column:
    """The field as a double when it is a plain dot-decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DOT_DECIMAL), c.try_cast("double"))


def null_tokens(c, tokens: Iterable[str]) -> Column:
    """NULL when the field is exactly one of ``tokens`` (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def trim_space(c) -> Column:
    """Trim white space (not only the space character) from both ends."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def split_list(c, lower: bool = True) -> Column:
    """Split a comma list into trimmed pieces, dropping empty pieces and ``\\N``.

    Used for genre and profession lists.  A NULL field gives an empty array.
    """
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), trim_space)
    kept = F.filter(pieces, lambda p: (p != "") & (p != NULL_MARKER))
    return F.transform(kept, F.lower) if lower else kept


def distinct_list(c, lower: bool = True) -> Column:
    """As :func:`split_list`, each piece once."""
    return F.array_distinct(split_list(c, lower))
