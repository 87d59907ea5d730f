"""Quality counts, near duplicates, repeated passages, the mix and model scores against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelspark.llm import lm, mixing, ngrams, passages, quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, _kept int, set_id string"


def made_up_docs(seed=5, n=120):
    """Invented texts: random words, near and exact copies, shared passages, and odd rows."""
    rng = random.Random(seed)
    words = ["w%d" % i for i in range(400)] + ["é", "Ab", "ab", "\x1c", "x" * 50]
    passage = " ".join(rng.choices(words, k=40))
    texts = []
    for i in range(n):
        kind = rng.random()
        if texts and kind < 0.25:
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        elif kind < 0.45:
            texts.append(" ".join(rng.choices(words, k=rng.randint(1, 60))) + "\n" + passage + " " + " ".join(rng.choices(words, k=rng.randint(0, 30))))
        else:
            texts.append(rng.choice([" ", "\n", "  \t"]).join(rng.choices(words, k=rng.choice([1, 3, 4, 5, 6, 12, 80, 300]))))
    texts += [None, "", " \n ", "a a a a a a a a a a " * 12, "one two three four", "One two three Four", "long " * 20000]
    rows = [(i * 3, t, "en", "s%d" % (i % 3), None, "x") for i, t in enumerate(texts)]
    return rows + [rows[5], rows[5], (None, texts[0], None, None, 1, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), SCHEMA).repartition(5)


def test_counts_equal_a_plain_count(spark, docs):
    def plain(text):
        text = text or ""
        words, seen, again = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        times, cover = Counter(runs), set()
        for i, run in enumerate(runs):
            if times[run] > 1:
                cover.update(range(i, i + 8))
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(cover)

    want = Counter((r[0], *plain(r[1])) for r in made_up_docs())
    rows = quality.document_quality(docs).collect()
    assert Counter(tuple(r)[:6] for r in rows) == want
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 20 or 100 * r["n_repeat_words"] > 30 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_junk_is_rejected_and_ordinary_text_kept(spark):
    rng = random.Random(1)
    usual = [(i, " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(60)), "en", "a", None, None) for i in range(200)]
    junk = [(1000 + i, t.replace(" ", "%% ##"), *rest) for i, (_, t, *rest) in enumerate(usual[:60])]  # a quarter of the group
    kept = {r["doc_id"] for r in quality.keep_good(spark.createDataFrame(usual + junk, SCHEMA)).collect()}
    assert kept == set(range(200))


def components(rows, percent=75):
    sets = {}
    for i, text, *_ in rows:
        if i is not None:
            words = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
            sets[i] = frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    least, changed = {i: i for i in sets}, True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("percent", [75, 50])
def test_components_equal_all_pairs(docs, percent):
    rows = ngrams.near_duplicates(docs, percent=percent).collect()
    want = components(made_up_docs(), percent)
    assert len(rows) == len(made_up_docs())
    for r in rows:
        if r["doc_id"] is None:
            assert r["component_id"] is None
        else:
            assert (r["n_shingles"], r["component_id"]) == want[r["doc_id"]]


def test_similar_sets_always_share_a_key():
    rng = np.random.default_rng(3)
    for _ in range(3000):
        n, percent = int(rng.choice([1, 2, 3, 4, 7, 15, 16, 17, 60, 64, 90, 300, 1100])), int(rng.choice([60, 75, 90]))
        a = rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)
        gone = rng.integers(0, n // 4 + 1)
        b = np.concatenate([a[gone:], rng.integers(0, 1 << 63, rng.integers(0, n // 4 + 1), np.uint64)])
        a, b = np.unique(a), np.unique(b)
        if not len(b) or 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
            continue
        level = lambda x: ((x >> np.uint64(7)) % np.uint64(5)).astype(np.uint8)
        assert np.intersect1d(ngrams.all_keys(a, level(a), percent)[0], ngrams.all_keys(b, level(b), percent)[0]).size


def test_a_set_writes_keys_for_a_quarter_of_its_shingles():
    values = np.unique(np.random.default_rng(4).integers(0, 1 << 63, 1000, np.uint64))
    assert len(ngrams.all_keys(values, np.zeros(len(values), np.uint8), 75)[0]) == len(values) // 4 + 1


def test_one_document_of_each_group_stays(docs):
    want = components(made_up_docs())
    rows = ngrams.keep_first(docs)
    assert rows.columns == docs.columns
    ids = [r["doc_id"] for r in rows.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(i for i, (_, c) in want.items() if i == c)
    assert ids.count(None) == 2


@pytest.fixture
def small_batches(spark):
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "7")
    yield
    spark.conf.set(setting, before)


@pytest.mark.parametrize("share, most_seen", [(passages.SHARE, passages.MOST_SEEN), (3, 1 << 20), (1 << 20, 4), (3, 4)])
def test_repeated_passages_go(docs, small_batches, monkeypatch, share, most_seen):
    """Also where anchors are spread over tasks, and where a task forgets windows."""
    monkeypatch.setattr(passages, "SHARE", share)
    monkeypatch.setattr(passages, "MOST_SEEN", most_seen)
    seen, want = set(), {}
    for i, text in sorted({(r[0], r[1]) for r in made_up_docs() if r[0] is not None}):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            run = tuple(words[k:k + 20])
            gone.update(range(k, k + 20) if run in seen else ())
            seen.add(run)
        want[i] = len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)
    for r in passages.remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", "kept").collect():
        if r["doc_id"] is not None:
            assert tuple(r)[1:] == want[r["doc_id"]]
        else:  # comes last, so a copy loses all that the first text has
            assert r["n_removed"] == (r["n_words"] if r["n_words"] >= 20 else 0)


def test_targets_stop_at_the_cap():
    targets = mixing.capped_targets({"a": 100, "b": 1000, "c": 1000, None: 0}, {"a": 5, "b": 2, "c": 1, None: 5}, 3150, 2)
    assert targets == pytest.approx({"a": 200, "b": 2950 * 2 / 3, "c": 2950 / 3, None: 0})


def test_flow_fills_overlapping_sources_with_least_repetition():
    # "both" can serve either source, so nothing has to be repeated.
    taken = mixing.route({"a": 10, "both": 10, "b": 10}, {"a": ["a"], "both": ["a", "b"], "b": ["b"]}, {"a": 20, "b": 10}, 2)
    assert taken == {"a": 10, "both": 10, "b": 10}
    assert mixing.route({"a": 10}, {"a": ["a"]}, {"a": 50}, 2) == {"a": 20}


def test_mix_comes_near_its_targets_and_is_repeatable(spark, docs):
    rows = spark.createDataFrame([(i, " ".join(["w"] * (1 + i % 30)), "en", f"s{i % 4}" if i % 9 else None, None, None) for i in range(4000)], SCHEMA)
    report = mixing.mix_report(rows).collect()
    total, target = Counter(), {}
    for r in report:
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        total[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(total[s] - target[s]) <= 30 for s in target)
    assert sorted(map(tuple, mixing.mix_report(rows.repartition(7)).collect())) == sorted(map(tuple, report))
    taken = Counter(r["doc_id"] for r in mixing.mixed(rows).collect())
    assert taken == {r["doc_id"]: r["taken"] // r["size"] for r in report if r["taken"]}
    assert mixing.mix_report(docs).count() == len(made_up_docs())


@pytest.mark.parametrize("frequent, commonest", [(lm.FREQUENT, lm.COMMONEST), (100, 8), (0, 8)])
def test_scores_equal_plain_counts(docs, monkeypatch, frequent, commonest):
    monkeypatch.setattr(lm, "FREQUENT", frequent)
    monkeypatch.setattr(lm, "COMMONEST", commonest)
    held = defaultdict(list)
    for i, text, *_ in made_up_docs():
        if i is not None:
            held[i].append(WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    single = Counter(w for texts in held.values() for t in texts for w in t)
    pairs = {i: Counter(p for t in texts for p in zip(t, t[1:])) for i, texts in held.items()}
    every, total = sum(pairs.values(), Counter()), sum(single.values())
    for r in lm.backoff_scores(docs).collect():
        want = 0.0
        for text in held[r["doc_id"]]:
            for before, word in zip([None, *text], text):
                others = every[before, word] - pairs[r["doc_id"]][before, word] if before else 0
                want += math.log(others / single[before]) if others > 0 else math.log(lm.BACKOFF * single[word] / total)
        n = sum(map(len, held[r["doc_id"]]))
        assert r["n_words"] == n
        assert r["log_score"] == pytest.approx(want, abs=1e-5 * n + 1e-6)


def test_each_word_has_its_own_count(spark):
    rows = spark.createDataFrame([(i, f"u{i}") for i in range(6000)], "doc_id long, text string")
    scores = [r["log_score"] for r in lm.backoff_scores(rows).collect()]
    assert scores == pytest.approx([math.log(lm.BACKOFF / 6000)] * 6000)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (quality.document_quality, quality.keep_good, ngrams.near_duplicates, ngrams.keep_first, passages.remove_repeats,
                   passages.without_repeats, mixing.mix_report, mixing.mixed, lm.backoff_scores):
        assert result(none).count() == 0, result


def test_texts_that_share_a_doc_id_are_told_apart(spark):
    """Invented texts: each odd id has a text just too far from its neighbour's and one close to it."""
    rng = random.Random(2)
    rows = []
    for i in range(0, 60, 2):
        text = ["v%d" % rng.randrange(10 ** 6) for _ in range(64)]
        far, near = text.copy(), text.copy()
        far[20] = far[40] = near[30] = "changed"
        rows += [(i, " ".join(text)), (i + 1, " ".join(far)), (i + 1, " ".join(near))]
    found = ngrams.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"]) for r in found) == Counter(
        pair for i in range(0, 60, 2) for pair in ((i, i), (i + 1, i), (i + 1, i + 1)))
