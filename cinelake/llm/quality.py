"""Quality rules whose thresholds follow the corpus.

Every document is measured with SQL functions.  For each language and source,
mergeable quantile sketches describe how a few ratios are spread over that
group, and a document is rejected when one of its ratios lies far above its own
group's usual range.  A fixed cutoff would punish a source for its normal
style, and a plain percentile would always reject someone, even where all
documents are clean; these fences reject nobody in a homogeneous group.  Only a
group that is junk as a whole needs a rule of its own: no fence lies above a
ceiling that is the same for all groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.workspace import stored

SPACES = r"[ \t-\r]+"
WORD_CHARACTER = r"[^ \t-\r]"
SYMBOLS = "[#*$%&|<>]"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Share that is compared with its group -> numerator, denominator, and how far
#: above its usual value every group tolerates it.
SHARES: dict[str, tuple[str, str, float]] = {
    "symbol_share": ("n_symbols", "word_chars", 0.05),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.50),
    "repeat_share": ("n_repeat_words", "n_words", 0.35),
}

#: No group's fence is higher.  Code, tables and verse stay below; of the texts
#: above, every third character is a symbol or most of the text is a repetition.
CEILINGS = {"symbol_share": 0.30, "dup_line_share": 0.60, "repeat_share": 0.50}


def window_hashes(words: str, bits: str) -> Column:
    """Sorted hashes of all windows of three words, each with its position in the
    low ``bits``; NULL for fewer than four words, where no window can repeat."""
    w = F.col(words)
    hashes = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.call_function(
            "shiftleft", F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), F.col(bits)
        ).bitwiseOR(i.cast("long")),
    )
    return F.when(F.size(w) > 3, F.sort_array(hashes))


def repeated_windows(hashes: str, bits: str) -> Column:
    """Sorted positions of the windows found at least twice.

    In the sorted ``hashes`` equal windows are neighbours that differ in their
    low ``bits``, the position, only.
    """
    h = F.col(hashes)
    same = lambda x, y: F.coalesce(F.call_function("shiftright", x.bitwiseXOR(y), F.col(bits)) == 0, F.lit(False))
    found = F.filter(h, lambda x, k: same(x, F.get(h, k + 1)) | same(x, F.get(h, k - 1)))
    position = F.call_function("shiftleft", F.lit(1).cast("long"), F.col(bits)) - 1
    return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(position)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` and
    ``n_lines`` (lines with a word), all long and 0 for a NULL or empty text.

    Columns of ``docs`` with one of these names are replaced.
    """
    docs = docs.drop(*COUNTS, "n_lines")
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    split = docs.withColumns({"_w": F.array_remove(F.split(whole, SPACES), ""), "_l": lines})
    hashed = split.withColumn("_b", F.length(F.bin(F.size("_w")))).withColumn("_h", window_hashes("_w", "_b"))
    twice = hashed.withColumn("_p", repeated_windows("_h", "_b"))
    p = F.col("_p")
    covered = F.aggregate(
        F.transform(p, lambda x, k: F.least(F.lit(3).cast("long"), F.coalesce(F.get(p, k + 1) - x, F.lit(3)))), F.lit(0).cast("long"), lambda a, x: a + x
    )
    return twice.withColumns(
        {
            "n_words": F.size("_w").cast("long"),
            "word_chars": F.length(F.array_join("_w", "")).cast("long"),
            "n_symbols": (F.size(F.split(whole, SYMBOLS)) - 1).cast("long"),
            "n_dup_lines": (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "n_lines": F.size("_l").cast("long"),
        }
    ).drop("_w", "_l", "_b", "_h", "_p")


def share(name: str) -> Column:
    """A measured share; NULL where its denominator is 0."""
    part, whole, _ = SHARES[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def fences(
    measured: DataFrame, lang: str = "lang", source: str = "source", least_docs: int = 100, spreads: float = 4.0, least_common: float = 0.02
) -> DataFrame:
    """The largest tolerated value of each share per language and source:
    ``lang, source`` and ``<share>_fence``, one row per pair, NULLs included.

    Two sketches per pair and share, of all values and of those above 0, are merged
    into two per language.  A pair with fewer than ``least_docs`` documents uses
    its language's sketches.

    Most documents have no symbols or repetitions at all, so quantiles of all
    values are often 0.  What is usual is therefore the median or, if higher, the
    lower quartile of the values above 0, provided that at least ``least_common``
    of the documents have one: then tables among prose are a style of the source.
    The fence lies above the usual value by the tolerance of :data:`SHARES` or by
    ``spreads`` times the distance from the lowest tenth of the values above 0,
    whichever is more: bad documents have high shares, so the lower values tell
    the normal spread even where many documents are bad.  A source of junk does
    not excuse itself: the fence is at most the share's value in :data:`CEILINGS`.
    """
    above = {f"{s}_above": F.when(share(s) > 0, share(s)) for s in SHARES}
    values = {s: share(s) for s in SHARES} | above
    pairs = measured.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        *[F.kll_sketch_agg_double(value).alias(name) for name, value in values.items()]
    )
    languages = pairs.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in values])
    both = pairs.alias("p").join(languages.alias("l"), F.col("p.lang").eqNullSafe(F.col("l.lang"))).drop(F.col("l.lang"))

    def fence(name: str) -> Column:
        size = F.kll_sketch_get_n_double
        at = lambda sketch, rank: F.when(size(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(rank)))
        own = size(name) >= least_docs
        used = F.when(own, F.col(name)).otherwise(F.col(f"{name}_all"))
        positive = F.when(own, F.col(f"{name}_above")).otherwise(F.col(f"{name}_above_all"))
        common = size(positive) >= least_common * size(used)
        usual = F.greatest(at(used, 0.5), F.when(common, at(positive, 0.25)))
        spread = F.when(common, spreads * (usual - at(positive, 0.1)))
        return F.least(F.lit(CEILINGS[name]), usual + F.greatest(F.lit(SHARES[name][2]), spread))

    return both.select("lang", "source", *[fence(s).alias(f"{s}_fence") for s in SHARES])


def judge(measured: DataFrame, limits: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Add ``base_failed`` (fewer than 50 words, or over half of them in repeated
    windows) and ``kept`` (not failed, and no share above its fence)."""
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col("_lang")) & F.col(source).eqNullSafe(F.col("_source")), "left")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    beyond = F.lit(False)
    for name in SHARES:
        beyond = beyond | F.coalesce(share(name) > F.col(f"{name}_fence"), F.lit(False))
    return joined.withColumns({"base_failed": failed, "kept": ~failed & ~beyond}).drop(
        "_lang", "_source", *[f"{s}_fence" for s in SHARES]
    )


def apply_quality_rules(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", carry_text: bool = True) -> DataFrame:
    """``docs`` with its counts (:func:`measure`), ``base_failed`` and ``kept``.

    The measured rows are written to the shared folder once, since the limits
    need all of them before the first can be judged; without ``carry_text`` the
    text is left out of that table and of the result.  The limits are a table of
    one row per language and source, also written, so that Spark knows its size
    and broadcasts it only if it is small.  An empty table gives no rows;
    repeated rows are judged alike.
    """
    counted = measure(docs, text)
    counted = stored(counted if carry_text else counted.drop(text), "quality-measured")
    return judge(counted, stored(fences(counted, lang, source), "quality-limits"), lang, source)
