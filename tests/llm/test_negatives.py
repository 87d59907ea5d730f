"""Hard negatives against a ranking of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelspark.llm import negatives

SCHEMA = "vec_id long, label long, embedding array<double>, id string, leaf int"


def made_up_vectors(n=3000, seed=2):
    """Invented whole-number vectors around a few centres, a third of them equal."""
    rng = np.random.default_rng(seed)
    centres = rng.integers(-60, 60, (12, 6))
    points = centres[rng.integers(0, 12, n)] + rng.integers(-12, 12, (n, 6))
    points[rng.random(n) < 0.33] = points[0]
    return [(i, int(rng.integers(0, 4)), [float(x) for x in v], None, i) for i, v in enumerate(points)]


def ranked(rows, is_anchor, n=5, percent=80):
    out = set()
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    length = max(len(r[2]) for r in rows)
    vectors = np.array([r[2] + [0.0] * (length - len(r[2])) for r in rows])
    for a in np.flatnonzero([is_anchor(i) for i in ids]):
        score = vectors @ vectors[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:n]:
            fits = [i for i in order if labels[i] != labels[a] and percent * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(ids[a], ids[p], rank + 1, ids[i], score[p], score[i]) for rank, i in enumerate(fits[:n])}
    return out


@pytest.mark.parametrize("part", [4096, 100])
def test_equals_a_ranking_of_all_rows(spark, monkeypatch, part):
    monkeypatch.setattr(negatives, "PART", part)  # small parts make a deep tree and divided leaves
    monkeypatch.setattr(negatives, "BRANCHES", 5)
    rows = made_up_vectors()
    odd = [(None, 1, [1.0] * 6, None, 0), (5001, None, [1.0] * 6, None, 0), (5002, 1, None, None, 0), (5003, 1, [1.0, None], None, 0),
           (5004, 1, [float("nan")] * 6, None, 0), rows[50], rows[50]]
    short = [(5005, 2, [50.0, 20.0], None, 0), (5006, 3, [], None, 0)]
    table = spark.createDataFrame(rows + odd + short, SCHEMA).repartition(4)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 50 == 0).collect()]
    assert len(got) == len(set(got)) > 500
    assert set(got) == ranked(rows + short, lambda i: i % 50 == 0)


def test_distant_subtrees_are_left_out():
    rng = np.random.default_rng(1)
    points = np.concatenate([rng.normal(c, 1, (300, 3)) for c in (0, 100, 200, 300)])
    tree = negatives.SplitTree(points, 1200, [], rng)
    tree.measure(points, 1e-6, np.zeros(100, np.int64))
    reached = {leaf for leaf, _ in tree.in_reach(points[:1], np.array([0.0]), np.array([20.0]))}
    assert {int(x) for x in tree.leaf_of(points[:300])} <= reached
    assert not reached & {int(x) for x in tree.leaf_of(points[300:])}


def test_tables_without_pairs(spark):
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    alone = spark.createDataFrame([(0, 1, [1.0], None, 0), (1, 2, [1.0], None, 0)], SCHEMA)
    assert negatives.hard_negatives(alone, F.lit(True)).count() == 0
