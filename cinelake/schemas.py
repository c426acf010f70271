"""Declared schemas of the lake's inputs and outputs."""

from pyspark.sql import types as T

# The fifteen fields of a movie credit line, in file order.  The header of the
# source file misspells the primary title as "tituloPincipal"; the lake keeps
# that spelling, lower-cased, as the raw column name.
CREDIT_FIELDS = [
    "id",
    "titulopincipal",
    "titulooriginal",
    "anolancamento",
    "tempominutos",
    "genero",
    "notamedia",
    "numerovotos",
    "generoartista",
    "personagem",
    "nomeartista",
    "anonascimento",
    "anofalecimento",
    "profissao",
    "titulosmaisconhecidos",
]

# Series lines carry one more field, the end year.
SERIES_FIELDS = CREDIT_FIELDS + ["anotermino"]

# Title-level fields of a credit line: they describe the title, not the artist,
# so every line of a title in one landing should agree on them.
TITLE_LEVEL_FIELDS = [
    "titulopincipal",
    "titulooriginal",
    "anolancamento",
    "tempominutos",
    "genero",
    "notamedia",
    "numerovotos",
]

# Markers the credit files use for a missing value.  They are text, not NULL,
# unless a reader is asked to treat them as missing.
NULL_MARKER = "\\N"
NA_MARKER = "NA"

# The null markers a pandas-style reader treats as missing by default, plus
# the two markers the credit files use.  Matching is exact and case-sensitive.
DEFAULT_NULL_TOKENS = [
    "",
    "\\N",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "1.#IND",
    "1.#QNAN",
]

# The typed 16-column schema declared for the filled trusted credit table.
# CSV readers bind it by position.
FILLED_CREDIT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("titulopincipal", T.StringType()),
        T.StructField("titulooriginal", T.StringType()),
        T.StructField("anolancamento", T.LongType()),
        T.StructField("tempominutos", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("notamedia", T.DoubleType()),
        T.StructField("numerovotos", T.LongType()),
        T.StructField("generoartista", T.StringType()),
        T.StructField("personagem", T.StringType()),
        T.StructField("nomeartista", T.StringType()),
        T.StructField("anonascimento", T.StringType()),
        T.StructField("anofalecimento", T.StringType()),
        T.StructField("profissao", T.StringType()),
        T.StructField("titulosmaisconhecidos", T.StringType()),
        T.StructField("anotermino", T.StringType()),
    ]
)

# Columns of the filled table that get a zero, a "0" text, or the text "null"
# in place of NULL.
FILL_ZERO_NUMBERS = ["anolancamento", "notamedia", "numerovotos"]
FILL_ZERO_TEXT = ["tempominutos", "anonascimento", "anofalecimento"]
FILL_NULL_TEXT = [
    "titulopincipal",
    "titulooriginal",
    "genero",
    "generoartista",
    "personagem",
    "nomeartista",
    "profissao",
    "titulosmaisconhecidos",
]

# The declared movie document: the fields the service returns that the lake
# keeps, with the title key it was fetched by (imdb_id) last.
DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("adult", T.BooleanType()),
        T.StructField("backdrop_path", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("poster_path", T.StringType()),
        T.StructField("media_type", T.StringType()),
        T.StructField("genre_ids", T.ArrayType(T.IntegerType())),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video", T.BooleanType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.IntegerType()),
        T.StructField("imdb_id", T.StringType()),
    ]
)
DOCUMENT_FIELDS = [f.name for f in DOCUMENT_SCHEMA.fields]

# A batch envelope: one JSON object per file holding up to 1000 documents.
ENVELOPE_FIELD = "movies"
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(ENVELOPE_FIELD, T.ArrayType(DOCUMENT_SCHEMA))]
)

# Fields the cleaned trusted movie table drops.
CLEAN_DROPPED_FIELDS = ["adult", "backdrop_path", "poster_path", "video", "vote_count"]
CLEAN_ZEROED_FIELDS = ["id", "popularity", "vote_average", "vote_count"]
