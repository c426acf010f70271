"""Title facts: the current line of each title with its fields parsed.

Most catalogue reports describe a title by its current line (latest landing,
latest write, then smallest artist name and character).  This module parses
that line once: ``rating`` (dot-decimal), ``votes`` (whole number), ``year``
and ``runtime`` (integers) and ``genres`` (distinct, trimmed, lower-cased).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions.parse import distinct_list, dot_decimal, whole_number
from cinelake.operators.latest import current_lines


def title_facts(credits: DataFrame) -> DataFrame:
    """One row per title: ``id, titulopincipal, genero, rating, votes, year, runtime, genres``."""
    current = current_lines(
        credits, payload=["titulopincipal", "genero", "notamedia", "numerovotos", "anolancamento", "tempominutos"]
    )
    return current.select(
        "id",
        "titulopincipal",
        "genero",
        dot_decimal("notamedia").alias("rating"),
        whole_number("numerovotos").alias("votes"),
        whole_number("anolancamento", "int").alias("year"),
        whole_number("tempominutos", "int").alias("runtime"),
        distinct_list("genero").alias("genres"),
    )


def title_genres(facts: DataFrame) -> DataFrame:
    """One row per (title, genre) of the current line."""
    return facts.select("*", F.explode("genres").alias("genre")).drop("genres")


def decade(year) -> F.Column:
    y = F.col(year) if isinstance(year, str) else year
    return (y - F.pmod(y, F.lit(10))).cast("int")
