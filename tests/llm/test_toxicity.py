"""Toxicity scores: accuracy on held-out labels, and the label model on votes made for the test."""

import numpy as np

from sitewright.llm.linear import LinearModel
from sitewright.llm.tables import read_table
from sitewright.llm.toxicity import infer_labels, score_texts, scored_documents
from tests.conftest import sf_dir


def test_held_out_labels(spark):
    scores = scored_documents(spark, sf_dir("0.1"))
    rows = scores.join(read_table(spark, sf_dir("0.1"), "labels"), "doc_id").where("held_out").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(toxic) > 0.85 and np.mean(clean) < 0.03
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_label_model_finds_the_class_behind_noisy_votes():
    random = np.random.default_rng(5)
    toxic = random.random(20_000) < 0.1
    rates = [(0.7, 0.01), (0.6, 0.02), (0.5, 0.01), (0.4, 0.02), (0.3, 0.3)]  # the last one knows nothing
    said = np.stack([random.random(len(toxic)) < np.where(toxic, a, b) for a, b in rates], 1)
    said = np.concatenate([said, said[:, :1]], 1)  # a voter that repeats the first
    votes, back, counts = np.unique(said @ (1 << np.arange(6)), return_inverse=True, return_counts=True)
    inferred = infer_labels(votes, counts, 6)[back]
    assert np.mean((inferred > 0.5) == toxic) > 0.97


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 2.0), (2, "", 2.0), (2, "", 2.0), (3, "x" * 200_000, None)],
                                 "doc_id long, text string, score double")
    model = LinearModel(np.zeros(1 << 18), -1.0)
    rows = score_texts(docs, model).collect()
    assert len(rows) == 4 and len({r.score for r in rows}) == 1
    assert score_texts(docs.limit(0), model).count() == 0
