"""Periodic runs against a search that tries every period."""

import random

from panelspark.llm import periodic

SCHEMA = "doc_id long, text string, runs string, row int"


def every_period(words, least=12):
    """Start, length and smallest period of every run, from comparing words each period apart."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i + period - start
            if length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_texts():
    """Invented texts: random words of small and large vocabularies, periodic stretches, Fibonacci words."""
    rng = random.Random(11)
    texts = []
    for _ in range(400):
        words = [str(i) for i in rng.choices(range(rng.choice([1, 2, 3, 5, 60])), k=rng.choice([1, 5, 12, 13, 40, 90]))]
        if rng.random() < 0.6:
            part = words[:rng.randint(1, 9)]
            words = words[:rng.randint(0, 30)] + (part * 30)[:rng.randint(8, 60)] + words[:rng.randint(0, 30)]
        texts.append(words)
    a, b = ["a"], ["a", "b"]
    for _ in range(9):
        a, b = b, b + a
    return [*texts, b, ["é", "x"] * 40, ["same"] * 5000, list("abc") * 700 + list("abd") * 700]


def test_runs_equal_those_of_every_period(spark):
    texts = made_up_texts()
    sizes = [len(words) > 3000 for words in texts]
    rows = [(i, random.Random(i).choice([" ", "\n", " \t "]).join(words), "x", i) for i, words in enumerate(texts)]
    found = {r["row"]["doc_id"]: r for r in periodic.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert len(found) == len(rows)
    for i, words in enumerate(texts):
        want = every_period(words) if not sizes[i] else {True: [(0, 5000, 1)]}.get(len(set(words)) == 1, [(0, 2102, 3), (2100, 2100, 3)])
        assert [tuple(run) for run in found[i]["runs"]] == want, " ".join(words)[:200]
        gone = {k for start, length, period in want for k in range(start + period, start + length)}
        assert found[i]["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in gone)
        assert found[i]["row"]["row"] == i


def test_report_names_the_longest_run(spark):
    texts = ["a b " * 10 + "x " + "c d e " * 7 + "y " + "f g h " * 7, None, "  \n", "one two three"]
    rows = [(i, text, None, None) for i, text in enumerate(texts)]
    got = {r["doc_id"]: r for r in periodic.run_report(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    assert tuple(got[0])[1:6] == (3, 21, 21, 3, 7000)  # as long as the last run, but earlier
    for i in (1, 2, 3):
        assert tuple(got[i])[1:6] == (0, None, None, None, None)
    assert got[1]["runs_sha256"] == got[2]["runs_sha256"] == got[1]["collapsed_sha256"]
    assert periodic.run_report(spark.createDataFrame([], SCHEMA)).count() == 0
