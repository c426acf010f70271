"""Every stage of the corpus pipeline on odd rows, made up for the test, and on none."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, fingerprint string"


def test_stages_take_odd_rows_and_empty_tables(spark):
    rng = random.Random(1)
    words = {"en": "the house and river with stone".split(), "de": "das haus und der fluss mit".split()}
    prose = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice("aeiou") * rng.randint(0, 3) for _ in range(90))
    rows = [(i, prose(lang), lang, rng.choice(["web", None])) for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(50, rows[0][1], "en", "web"), (50, rows[0][1], "en", "web"), (51, None, None, None), (52, "", "en", "web")]
    docs = spark.createDataFrame([(*r, 1, "own", None) for r in rows], SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        kept = stage(spark, docs, "")
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids <= {r[0] for r in rows}, name
        if name != "tokens":
            assert kept.schema == docs.schema, name
        if name in ("quality rules", "language"):
            assert set(range(40)) <= ids and not {51, 52} & ids, name
        if name == "near duplicates":
            assert {0, 1} <= ids and 50 not in ids


def test_documents_without_any_language_label_are_kept(spark):
    texts = ["The house by the river.", "été", "12 + 3", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", 1, "own", None) for i, t in enumerate(texts)], SCHEMA)
    kept = corpus_pipeline.keep_known_language(spark, docs, "")
    assert kept.schema == docs.schema and {r.doc_id for r in kept.collect()} == {0, 1}
