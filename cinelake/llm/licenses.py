"""Fuzzy search for short license notices.

A notice of which up to k characters may differ, cut into k + 1 parts, has at
least one part unchanged.  These parts are searched exactly, which is fast; only
around a hit does the regex library match the whole notice with a bounded number
of errors and say where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@dataclass(frozen=True)
class Notice:
    """``phrase``: lower-case words with one space between; ``errors``: characters
    that may be missing, added or changed, but not in ``own``, the part that tells this
    licence from others."""

    label: str
    phrase: str
    errors: int = 0
    own: str = ""

    @property
    def seeds(self) -> list[tuple[int, str]]:
        """Start and text of the parts, one of which every match contains."""
        first, parts = len(self.own) if self.phrase.startswith(self.own) else 0, self.errors + 1
        n = len(self.phrase) - first
        cuts = [0, *(first + n * i // parts for i in range(1, parts + 1))]
        return [(a, self.phrase[a:b]) for a, b in zip(cuts, cuts[1:])]

    @property
    def pattern(self) -> regex.Pattern:
        """Matches the notice between spaces with at most its errors on either side of
        ``own``, as few as possible."""
        before, own, after = self.phrase.partition(self.own) if self.own else ("", "", self.phrase)
        fuzzy = lambda part: rf"(?:{part}){{e<={self.errors}}}" if part else ""
        return regex.compile(rf"(?b)(?<= ){fuzzy(before)}{own}{fuzzy(after)}(?= )")


#: Names that count as they are written.
EXACT = (
    Notice("gpl", "gnu general public license"),
    Notice("apache", "apache license"),
    Notice("cc-by", "cc by"),
    Notice("mit", "mit license"),
)
#: Notices found with errors anywhere: no other licence has a phrase like them.
FUZZY = (
    Notice("apache", "apache licence"),
    Notice("apache", "apache license", 1),
    Notice("mit", "mit licence"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 6),
    Notice("bsd", "redistribution and use in source and binary forms", 4),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 6),
    Notice("cc-by", "creative commons attribution", 2),
    Notice("public-domain", "released into the public domain", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
)
#: Notices that only a name tells from those of other licences, so it allows no error.
SHORT = (
    Notice("gpl", "gnu general public license", 3, own="gnu "),
    Notice("gpl", "gnu public license", 2, own="gnu "),
    Notice("lgpl", "gnu lesser general public license", 3, own="gnu lesser "),
    Notice("agpl", "gnu affero general public license", 3, own="gnu affero "),
    Notice("mpl", "mozilla public license", 2, own="mozilla "),
    Notice("apache", "licensed under the apache license", 3, own=" apache "),
    Notice("mit", "released under the mit license", 3, own=" mit "),
    Notice("mit", "mit license", 1, own="mit "),
)

#: Bytes of words in lower case; every other ASCII character separates words.
LOWER = bytes(c if c > 127 or chr(c).isdigit() or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))

SPAN = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("exact", T.BooleanType()),
        T.StructField("word", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("score", T.DoubleType()),
    ]
)


class Scanner:
    """Finds notices in texts."""

    def __init__(self, exact: tuple[Notice, ...] = EXACT, fuzzy: tuple[Notice, ...] = FUZZY + SHORT):
        self.exact = [(n, f" {n.phrase} ".encode()) for n in exact]
        self.fuzzy = [(n, [seed.encode() for _, seed in n.seeds], n.pattern) for n in fuzzy]

    def scan(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words, and a span for each place of a notice.

        Words are runs of digits, letters and characters beyond ASCII, in lower
        case; a span's ``word`` is the number of its first one, from 0.  A fuzzy
        match that only repeats an exact one is left out.
        """
        words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
        line = b" " + b" ".join(words) + b" "
        spans = []
        for notice, phrase in self.exact:
            at, word = line.find(phrase), -1
            seen = 0
            while at >= 0:
                word += line.count(b" ", seen, at + 1)
                seen = at + 1
                spans.append({"label": notice.label, "exact": True, "word": word, "text": notice.phrase, "score": 1.0})
                at = line.find(phrase, at + 1)
        known = {(s["label"], s["word"]) for s in spans}
        decoded = None
        for notice, seeds, pattern in self.fuzzy:
            if any(seed in line for seed in seeds):
                decoded = line.decode("utf-8", "replace") if decoded is None else decoded
                for span in self._matches(notice, pattern, decoded):
                    if (span["label"], span["word"]) not in known:
                        known.add((span["label"], span["word"]))
                        spans.append(span)
        return len(words), spans

    @staticmethod
    def _matches(notice: Notice, pattern: regex.Pattern, line: str) -> Iterator[dict]:
        """Verified matches around the seeds, from left to right."""
        windows = []
        for offset, seed in notice.seeds:
            at = line.find(seed)
            while at >= 0:
                start = at - offset - notice.errors - 1
                windows.append((max(0, start), start + len(notice.phrase) + 2 * notice.errors + 2))
                at = line.find(seed, at + 1)
        done, counted, word = 0, 0, -1
        for start, end in sorted(set(windows)):
            found = pattern.search(line, max(start, done), min(end, len(line))) if end > done else None
            if found and sum(found.fuzzy_counts) <= notice.errors:
                word += line.count(" ", counted, found.start())
                counted = done = found.start()
                done = found.end()
                score = 1 - sum(found.fuzzy_counts) / len(notice.phrase)
                yield {"label": notice.label, "exact": False, "word": word, "text": found[0], "score": score}


def scan_licenses(docs: DataFrame, text: str = "text", carry_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words`` and ``spans``, an array of ``label, exact, word,
    text, score``; 0 and empty for a NULL or empty text.  Nothing is shuffled."""
    docs = docs.drop("n_words", "spans")
    kept = [f for f in docs.schema.fields if carry_text or f.name != text]
    schema = T.StructType([*kept, T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(SPAN))])
    kind = pa.list_(pa.struct([("label", pa.string()), ("exact", pa.bool_()), ("word", pa.int64()), ("text", pa.string()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner()
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch.column(text)]
            rest = batch if carry_text else batch.drop_columns([text])
            columns = [pa.array([n for n, _ in found], pa.int64()), pa.array([spans for _, spans in found], kind)]
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], names=[*rest.schema.names, "n_words", "spans"])

    return docs.mapInArrow(run, schema)
