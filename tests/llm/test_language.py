"""Forward-backward against summing over all label paths, and held-out accuracy."""

from itertools import product

import numpy as np

from cinelake.llm import language


def test_label_shares_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(1)
    moves, sizes = rng.normal(size=(3, 3)), np.array([1, 7, 2, 5, 4])
    scores = rng.normal(size=(sizes.sum(), 3))
    got = language.label_shares(scores, moves, sizes, block=2)
    at = 0
    for size, shares in zip(sizes, got):
        s, want, total = scores[at : at + size], np.zeros(3), 0.0
        for path in product(range(3), repeat=int(size)):
            enter = np.exp(moves[:, path[0]]).sum()
            weight = enter * np.exp(sum(s[t, y] for t, y in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            want += weight * np.bincount(path, minlength=3) / size
        assert np.allclose(shares, want / total, atol=1e-5)
        at += size


def test_held_out_documents_are_recognised(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("held", language.held_out(language.F.col("doc_id")))
    model = language.learn(docs.where("not held"))
    rows = language.identify(docs.where("held"), model).where("lang is not null and text is not null").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_a_switch_inside_a_text_is_followed(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn(docs)
    by_lang = {r.lang: " ".join(r.text.split()[:60]) for r in docs.where("lang is not null and length(text) > 900").limit(200).collect()}
    texts = [by_lang["en"] + " " + by_lang["fr"], by_lang["de"]]
    mixed, plain = language.Labeller(model).shares(texts)
    share = dict(zip(model.languages, mixed))
    assert 0.3 < share["en"] < 0.7 and 0.3 < share["fr"] < 0.7
    assert plain[model.languages.index("de")] > 0.9


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", "a"), (2, "der Hund und die Katze", "de", "b"), (3, None, "en", "c"), (4, "", None, "d"), (5, "123 !?", "de", "e"), (1, "the cat and the dog", "en", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert got[3].score == got[5].score == 0
    assert language.learn(docs.limit(0)) is None
    assert {r.lang_pred for r in language.identify(docs, None).collect()} == {"und"}


def test_numerals_are_no_letters():
    assert language.words_of("½ ² ③ Ⅷ 12 _") == [] and language.words_of("Été x² 一") == ["été", "x", "一"]
