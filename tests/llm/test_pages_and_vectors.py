"""URL verdicts, WARC archives and near-duplicate vectors on small made-up tables."""

import glob
import hashlib
import os
import random

import numpy as np
import pytest

from panelspark.llm import urls, vectors, warc
from panelspark.llm.shared import shared_folder

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_listed_rules_and_parts_of_urls(spark):
    cases = [
        ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("https://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("x://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"),
        ("http://b.example.com/de/", "b.example.com", "/de/", "example.com/de/", "block"),
        ("http://fr.org/fr", "fr.org", "/fr", None, "allow"),
        ("http://net", "net", "", None, "allow"),
        ("http://h?u=://net/", "h", "", None, "allow"),
        ("http://net/a\nb://c", "net", "/a\nb://c", "net/", "block"),
        ("no scheme", "", "", None, "allow"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0], 0) for i, c in enumerate(cases)] + [(0, cases[0][0], 1)], "page_id long, url string, tokens int")
    labelled = spark.createDataFrame([], "url string, blocked boolean")
    rows = urls.filter_urls(pages, labelled, RULES).collect()
    assert len(rows) == len(cases) + 1
    for r in rows:
        assert tuple(r)[1:] == cases[r["page_id"]][1:]


def test_mined_rules_hold_on_other_urls(spark):
    # Made up: ads under /promo/ of one host are blocked, all else is fine.
    def url(i, bad):
        return f"http://{'shop' if bad or i % 3 else 'news'}.test/{'promo' if bad else 'item'}/{i}"
    labelled = spark.createDataFrame([(url(i, i % 4 == 0), i % 4 == 0) for i in range(400)] + [(None, None)], "url string, blocked boolean")
    pages = spark.createDataFrame([(i, url(i, i % 4 == 0)) for i in range(400, 480)], "page_id long, url string")
    verdicts = {r["page_id"]: r["verdict"] for r in urls.filter_urls(pages, labelled, RULES).collect()}
    assert verdicts == {i: "allow" if i % 4 else "block" for i in range(400, 480)}


def test_bad_sites_are_blocked_where_most_urls_are_fine(spark):
    # Made up: one site is bad but for its manual, and a small one is wholly bad.
    labelled = [(f"http://site{i % 50}.com/item/{i}", False) for i in range(12000)]
    labelled += [(f"http://spam.com/item/{i}", True) for i in range(400)] + [(f"http://spam.com/manual/{i}", False) for i in range(40)]
    labelled += [(f"http://small.com/item/{i}", True) for i in range(40)]
    want = {"http://site3.com/item/x": "allow", "http://new.com/item/x": "allow", "http://spam.com/item/x": "block",
            "http://spam.com/x": "block", "http://spam.com/manual/x": "allow", "http://small.com/item/x": "block"}
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    rows = urls.filter_urls(pages, spark.createDataFrame(labelled, "url string, blocked boolean"), {"other.org/": "allow"}).collect()
    assert {list(want)[r["page_id"]]: r["verdict"] for r in rows} == want


def test_long_common_paths_make_few_rules(spark):
    # Made up: 30 bad pages share a path of 20 segments.
    path = "/".join("dir%d" % i for i in range(20))
    labelled = spark.createDataFrame([(f"http://a.test/{path}/{i}", True) for i in range(30)] + [(f"http://b.test/{i}", False) for i in range(90)],
                                     "url string, blocked boolean")
    rules, _ = urls.mine_rules(labelled)
    assert rules.count() < 10
    want = {f"http://a.test/{path}/x": "block", "http://c.test/dir7/x": "block", "http://b.test/x": "allow", "http://a.test/": "block"}
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    rows = urls.filter_urls(pages, labelled, {"other.org/": "allow"}).collect()
    assert {list(want)[r["page_id"]]: r["verdict"] for r in rows} == want


def test_archive_round_trip_with_magic_inside_pages(spark):
    rng = random.Random(4)
    record = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: %d\r\n\r\n"
    odd = [None, "", "short", "short", "WARC/1.1\r\n", "x" * 100 + "WARC/1.1\r\n" + "y" * 50, record % 5 + "inner\r\n\r\n" + "tail " * 30,
           "é" * 60, "é" * 60, record % 10 ** 9, "a" * 99, "a" * 99, "\r\n\r\n" * 40, "p" * 200 + record % 4, "p" * 200 + record % 4]
    rows = [(i, f"http://x/{i}\r\nWARC-Type: fake" if i % 7 == 0 else None, h, i) for i, h in enumerate(odd)]
    rows += [(i, "http://y/", "".join(rng.choices("ab\r\n<", k=rng.randint(0, 2000))) * rng.randint(1, 2), i) for i in range(100, 400)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    path = shared_folder(spark, "test-warc")
    warc.write_archive(pages.repartition(2), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many readers start inside the files
    try:
        found = {r["page_id"]: tuple(r)[1:] for r in warc.page_records(warc.read_archive(spark, path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    first = {}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        lead = first.setdefault(data, i) if len(data) >= 100 else i
        assert found.pop(i) == (len(data), hashlib.sha256(data).hexdigest(), "response" if lead == i else "revisit", None if lead == i else lead), i
    assert not found
    assert all(open(f, "rb").read(10) == b"WARC/1.1\r\n" for f in glob.glob(os.path.join(path.removeprefix("file://"), "part-*")) if os.path.getsize(f))


@pytest.mark.parametrize("crowded", [5000, 3])
def test_vector_links_equal_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(vectors, "CROWDED", crowded)
    rng = np.random.default_rng(1)
    base = rng.normal(size=(60, 10))
    near = base[rng.integers(0, 60, 120)] + rng.normal(size=(120, 10)) * 0.12
    values = [v.tolist() for v in np.concatenate([base, near, base[:5], base[:5] * 3])]
    rows = [(i, v, i % 2) for i, v in enumerate(values)] + [
        (900, None, 0), (901, [], 0), (902, [0.0] * 10, 0), (903, [None] * 10, 0), (904, [float("nan")] * 10, 0), (905, values[0], None),
        (906, [float("inf")] * 10, 0), (907, values[0][:3], 0), (None, values[0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    links = {i: set() for i, *_ in rows}
    for i, v, a in rows[:190]:
        for j, w, b in rows[:190]:
            if i != j and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98 - 1e-12:
                links[i].add(j)
    for r in vectors.near_duplicate_vectors(table).collect():
        reached, todo = {r["vec_id"]}, [r["vec_id"]]
        while todo:
            new = links[todo.pop()] - reached
            reached |= new
            todo += new
        least = min(reached, key=lambda x: (x is None, x))
        assert (r["n_links"], r["component_id"], r["kept"]) == (len(links[r["vec_id"]]), least, r["vec_id"] == least), r
