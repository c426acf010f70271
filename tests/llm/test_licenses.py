"""Notices against a word-by-word search, and with planted errors."""

import random
import re

from cinelake.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(n.label, i) for n in licenses.EXACT for i in range(len(words)) if words[i : i + len(n.phrase.split())] == n.phrase.split()]
    return len(words), sorted(places)


def test_exact_places_equal_a_search_word_by_word():
    rng = random.Random(3)
    parts = ["MIT", "License", "mit license", "CC BY", "cc-by", "GNU General Public License", "Apache", "apache\nLICENSE", "été", "the", "by", "_", "v2", "ſ", "İ"]
    for _ in range(400):
        text = rng.choice([" ", ", ", "\x0b"]).join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        n, spans = licenses.Scanner().scan(text)
        assert (n, sorted((s["label"], s["word"]) for s in spans if s["exact"])) == plain(text)


def test_errors_up_to_the_bound_are_found_and_no_more():
    rng, scanner = random.Random(6), licenses.Scanner(exact=())
    for notice in licenses.FUZZY:
        for errors in range(notice.errors + 1):
            phrase = list(notice.phrase)
            for at in rng.sample(range(1, len(phrase) - 1), errors):
                phrase[at] = "x"
            _, spans = scanner.scan("Some words before " + "".join(phrase) + " and after")
            assert any(s["label"] == notice.label and s["word"] == 3 for s in spans), "".join(phrase)
    _, spans = scanner.scan("We emit license plates; the public library and the general public were reserved.")
    assert spans == []


def test_short_names_are_found_with_one_error():
    labels = lambda text: [(s["label"], s["exact"], s["word"]) for s in licenses.Scanner().scan(text)[1]]
    # Misspelt on purpose.
    assert labels("Under Apache Lisense 2.0") == [("apache", False, 1)]
    assert labels("the Apche License") == [("apache", False, 1)]
    assert labels("See: MIT Licnse, or MIT xicense.") == [("mit", False, 1), ("mit", False, 4)]
    assert labels("The MIT License") == [("mit", True, 1)]
    assert labels("We emit license plates, omit license fees and limit licenses; MIT lisenze") == []


def test_rows_keep_their_columns(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "Released under the MIT Licence. " * 2000, 5), (3, "CC BY", 5), (3, "CC BY", 5)]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, spans int")).collect()
    assert sorted((r.doc_id, r.n_words, len(r.spans)) for r in got) == [(1, 0, 0), (2, 0, 0), (3, 2, 1), (3, 2, 1), (3, 10000, 4000)]


def test_other_licences_do_not_count_as_a_near_one():
    """Sentences made up for the test."""
    scan = lambda text: sorted({s["label"] for s in licenses.Scanner().scan(text)[1]})
    for name in ("BSD", "GPL", "MPL", "ISC", "emit"):
        assert scan(f"Released under the {name} license.") == [], name
    assert scan("any public license") == scan("the general public license") == scan("licensed under the patch license") == []
    assert scan("relased under the MIT licence") == ["mit"] and scan("Licenced under the Apache License") == ["apache"]
    assert scan("GNU Genral Public Licence") == ["gpl"] and scan("Mozilla Publc License") == ["mpl"]
