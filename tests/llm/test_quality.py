"""Quality counts against a plain count, and the thresholds on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from cinelake.llm import quality
from cinelake.workspace import stored


def plain_counts(text: str | None) -> tuple[int, ...]:
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_counts_match_a_plain_count(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x x", "#  é| <b>\x0b&\r\n\n#  é| <b>\x0b&\r", "😀 😀\n😀 😀\n \n "]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dé\t", "#", "  "]) for _ in range(n)) for n in (5, 40, 300, 20_000)]
    rows = [(i, t, "n_words is replaced") for i, t in enumerate(texts)]
    got = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).select("doc_id", *quality.COUNTS).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == {i: plain_counts(t) for i, t in enumerate(texts)}


def test_thresholds_follow_language_and_source(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(80))
    symbols = lambda: " ".join("#" * 3 + "".join(rng.choices("abcdefghij", k=3)) for _ in range(80))
    rows = [(i, prose(), "en", "web") for i in range(150)]
    rows += [(1000, symbols(), "en", "web"), (1001, "too short", "en", "web"), (1002, "again and again " * 40, "en", "web")]
    rows += [(2000 + i, prose(), None, None) for i in range(3)] + [(3000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality.apply_quality_rules(docs).collect()}
    assert len(judged) == len(rows)
    assert {i for i, (_, kept) in judged.items() if not kept} == {1000, 1001, 1002, 3000}
    assert {i for i, (failed, _) in judged.items() if failed} == {1001, 1002, 3000}
    assert quality.apply_quality_rules(docs.limit(0)).count() == 0


def with_symbols(rng: random.Random, share: float) -> str:
    """80 words of six characters, about ``share`` of them symbols."""
    marks = ["#"] * round(480 * share)
    characters = marks + rng.choices("abcdefghij", k=480 - len(marks))
    rng.shuffle(characters)
    return " ".join("".join(characters[i : i + 6]) for i in range(0, 480, 6))


def test_a_source_is_compared_with_itself_unless_it_is_junk(spark):
    rng = random.Random(8)
    rows = [(i, with_symbols(rng, 0), "en", "web") for i in range(400)]
    rows += [(1000 + i, with_symbols(rng, rng.uniform(0.09, 0.11)), "en", "code") for i in range(120)]
    rows += [(2000 + i, with_symbols(rng, 0.4), "en", "junk") for i in range(120)]
    rows += [(3000, with_symbols(rng, 0.1), "en", "web"), (3001, with_symbols(rng, 0.25), "en", "code")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in quality.apply_quality_rules(docs).where("kept").collect()}
    assert kept == set(range(400)) | set(range(1000, 1120))


def test_sources_that_are_mostly_free_of_symbols_and_repeats_get_their_own_fences(spark):
    rng = random.Random(9)
    # Made-up sources: every tenth text of the forum is a table and repeats a line.
    line = "\nas said before\nas said before"
    rows = [(i, with_symbols(rng, 0), "en", "news") for i in range(200)] + [(500, with_symbols(rng, 0.1), "en", "news")]
    rows += [(1000 + i, with_symbols(rng, 0 if i % 10 else 0.1) + ("" if i % 10 else line), "en", "forum") for i in range(200)]
    rows += [(2000 + i, with_symbols(rng, 0.4), "en", "forum") for i in range(9)]
    docs = stored(quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")), "measured")
    limits = stored(quality.fences(docs), "limits")
    found = {r.source: r for r in limits.collect()}
    for share in quality.SHARES:
        assert found["forum"][f"{share}_fence"] > found["news"][f"{share}_fence"], share
    kept = {r.doc_id for r in quality.judge(docs, limits).where("kept").collect()}
    assert kept == set(range(200)) | set(range(1000, 1200))
