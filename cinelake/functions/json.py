"""JSON columns: parse service bodies and envelope files, serialise documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.schemas import DOCUMENT_SCHEMA, ENVELOPE_FIELD


#: Field of the mark that is put behind a text to see whether it ends where it should.
END = "_end_of_text"
STRICT = {"allowSingleQuotes": "false"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_parse(body, schema: T.DataType | str = DOCUMENT_SCHEMA) -> Column:
    """Parse a JSON text column with a declared schema.

    Absent fields and JSON null give NULL, undeclared fields are dropped, and
    text that is not a JSON object of that shape gives NULL, never an error.
    """
    return F.when(is_json_object(body), F.from_json(_col(body), schema))


def _closed(text: Column) -> tuple[Column, Column]:
    """The text as the first element of an array, before an object that holds a mark, and
    the mark.  Only if the text is one whole JSON value does the mark come second."""
    mark = F.concat(F.lit("end after "), F.length(text))
    return F.concat(F.lit("["), text, F.lit(',{"' + END + '":"'), mark, F.lit('"}]')), mark


def is_json_object(body) -> Column:
    """True when the text is exactly one JSON object, white space around it aside.

    Text after the object, a second object and a cut-off end are all refused, as are
    single quotes.
    """
    b = _col(body)
    closed, mark = _closed(b)
    parts = F.from_json(closed, T.ArrayType(T.StringType()), STRICT)
    last = F.from_json(F.get(parts, F.lit(1)), T.StructType([T.StructField(END, T.StringType())]))[END]
    return F.coalesce(b.rlike(r"^\s*\{") & (F.size(parts) == 2) & (last == mark), F.lit(False))


def json_serialize(c) -> Column:
    """Serialise a struct as compact JSON, keeping JSON nulls and non-ASCII text."""
    return F.to_json(_col(c), {"ignoreNullFields": "false"})


def envelope_documents(content, element: T.DataType = DOCUMENT_SCHEMA) -> Column:
    """The ``movies`` array of an envelope file's text, or NULL if the text is
    not one JSON object with such an array.  ``element`` may be ``StringType``
    to keep each document as its JSON text.  The text is parsed once."""
    text = _col(content)
    closed, mark = _closed(text)
    fields = [T.StructField(ENVELOPE_FIELD, T.ArrayType(element)), T.StructField(END, T.StringType())]
    parts = F.from_json(closed, T.ArrayType(T.StructType(fields)), STRICT)
    # A function over the parsed array, so that it is not parsed anew for every use.
    whole = F.filter(F.array(parts), lambda p: (F.size(p) == 2) & (F.get(p, F.lit(1))[END] == mark))
    return F.when(text.rlike(r"^\s*\{"), F.get(F.get(whole, F.lit(0)), F.lit(0))[ENVELOPE_FIELD])
