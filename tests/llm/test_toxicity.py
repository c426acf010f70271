"""The ordinal model's gradient, and accuracy on documents it has not seen."""

import numpy as np

from cinelake.llm import toxicity


MODEL = toxicity.Model({"bad": 0}, np.array([5.0]), 0.0, np.array([2.0, 3.0]))


def test_grades_come_out_in_order():
    rng = np.random.default_rng(0)
    counts = rng.normal(size=(3000, 4))
    noise = rng.logistic(size=3000)
    score = counts @ [2.0, -1.0, 0.0, 0.5] + noise
    weights, thresholds = toxicity.fit(counts, np.digitize(score, [0.0, 2.0]), penalty=0.0)
    assert np.allclose(weights, [2.0, -1.0, 0.0, 0.5], atol=0.25) and 1.5 < np.diff(thresholds)[0] < 2.5


def test_unseen_toxic_documents_are_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = toxicity.learn(docs, labels.where("doc_id % 2 = 0"))
    rows = toxicity.grade(docs.join(labels.where("doc_id % 2 = 1").withColumnRenamed("toxic", "label"), "doc_id"), model).collect()
    toxic, clean = ([r for r in rows if r.label == x] for x in (1, 0))
    assert sum(r.toxic for r in toxic) > 0.8 * len(toxic)
    assert sum(r.toxic for r in clean) < 0.02 * len(clean)
    assert np.mean([r.severity for r in toxic]) > 10 * np.mean([r.severity for r in clean])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "fine words", "x")], "doc_id long, text string, toxic string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.learn(docs, none) is None
    for model in (None, MODEL):
        got = toxicity.grade(docs, model).collect()
        assert len(got) == 3 and not any(r.toxic for r in got)
    bad = docs.selectExpr("doc_id", "repeat('Bad ', 100000) as text")
    assert all(r.toxic and 1 < r.severity <= 2 for r in toxicity.grade(bad, MODEL).collect())
