"""Toxicity scores on invented texts in which a few made-up insults mark the toxic ones."""

import random

import numpy as np
import pytest

from panelspark.llm import toxicity

DOCS = "doc_id long, text string, features string, probability int"
INSULTS = ["grumbor", "snivelak", "drontzel"]  # made up for the test


def made_up_docs(n=900, seed=4):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 9))) for _ in range(500)]
    docs, labels = [], []
    for i in range(n):
        text, toxic = rng.choices(words, k=rng.randint(20, 200)), i % 5 == 0
        for _ in range(3 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(INSULTS) + rng.choice(["", ",", "!", "ish", "en"]))
        docs.append((i, " ".join(text), None, 1))
        labels.append((i, int(toxic)))
    return docs, labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = made_up_docs()
    known = labels[:600] + [(7, None), (8, 2), (None, 1)]
    return toxicity.learn_toxicity(spark.createDataFrame(docs, DOCS), spark.createDataFrame(known, "doc_id long, toxic int"))


def test_held_out_texts_are_told_apart(spark, model):
    docs, labels = made_up_docs()
    scored = {r["row"]["doc_id"]: r["score"] for r in model.score(spark.createDataFrame(docs[600:], DOCS)).collect()}
    right = [(scored[i] >= 0.5) == toxic for i, toxic in labels[600:]]
    assert np.mean(right) > 0.97


def test_odd_texts_have_scores(spark, model):
    clean = made_up_docs()[0][1][1]
    odd = [None, "", " \n", "!!! ???", "é" * 100_000, clean, f"{clean} Gr.u.m.b.0.r GRUMB0R snivelakken {clean}"]
    rows = [(i, text, "x", None) for i, text in enumerate(odd)]
    scores = {r["row"]["doc_id"]: r["score"] for r in model.score(spark.createDataFrame(rows + rows, DOCS)).collect()}
    assert len(scores) == len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert scores[5] < 0.5 < scores[6]  # disguised, but read as the words they stand for


def test_missing_labels_give_the_usual_share(spark):
    docs = spark.createDataFrame(made_up_docs(20)[0], DOCS)
    for labels, usual in (([], 0.0), ([(1, 1), (2, 1)], 1.0), ([(1, 0)], 0.0)):
        report = toxicity.toxicity_report(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert {r["score"] for r in report.collect()} <= {usual, 0.0}
    assert toxicity.toxicity_report(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
