"""Operators that compare documents, against brute force on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cinedine.llm import boilerplate, leaks, mixing, near_copies, revisits
from cinedine.llm.components import connected_components
from cinedine.llm.joins import join_spread

SCHEMA = "doc_id long, text string, source string, n_chars long, hash string"


def _docs(spark, texts, sources=None):
    rows = [(i, t, (sources or ["a"] * len(texts))[i], len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def _prose(rng, n):
    return [rng.choice("ab cd ef gh ij kl mn op qr st uv wx yz".split()) for _ in range(n)]


def test_any_four_places_contain_a_triple():
    triples = [set(t) for t in near_copies.place_triples()]
    assert len(triples) == 20
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(1)
    base = [_prose(rng, 300) for _ in range(4)]
    texts = [None, "", "one two", "One TWO"]
    for words in base:
        for _ in range(12):
            copy = list(words)
            copy[rng.randrange(300)] = "changed"
            texts.append(" ".join(copy))
    prints = [near_copies.fingerprint(t, 4) % 2**64 for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    docs = _docs(spark, texts)
    got = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs).collect()}
    assert got == dict(enumerate(group))
    kept = near_copies.drop_near_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (90, 91), (None, 3)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {91: 90}


def test_leaks_equal_brute_force(spark):
    rng = random.Random(2)
    items = [" ".join(_prose(rng, n)) for n in (12, 25, 10, 4)] + [None, "..."]
    texts = [None, "", "short"]
    for _ in range(40):
        item = rng.choice(items[:4]).split()
        at = rng.randrange(len(item))
        texts.append(" ".join(_prose(rng, rng.randrange(30)) + item[at : at + rng.randrange(1, 26)] + _prose(rng, 9)).upper())
    texts += [items[0] + " - " + items[1], texts[5]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in leaks.find_leaks(_docs(spark, texts), benchmark).collect():
        words = (texts[row.doc_id] or "").lower().replace("-", " ").split()
        hits, found = set(), set()
        for i, item in enumerate(items[:4]):
            item = item.split()
            n = min(10, len(item))
            windows = {tuple(item[k : k + n]) for k in range(len(item) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k : k + n]) in windows:
                    hits |= set(range(k, k + n))
                    found.add(str(i))
        assert (row.n_words, row.hits, row["items"]) == (len(words), sorted(hits), sorted(found)), row.doc_id
    clean = leaks.drop_leaked(_docs(spark, texts), benchmark)
    assert {0, 1, 2} <= {r.doc_id for r in clean.collect()}


@pytest.mark.parametrize("share", [0.5, 1.5, 2.0])
def test_mix_meets_its_targets(spark, share):
    rng = random.Random(3)
    texts = [None, ""] + [" ".join(_prose(rng, rng.randrange(1, 60))) for _ in range(200)]
    sources = [rng.choice(["a", "b", "b", "b", "c", None]) for _ in texts]
    docs = _docs(spark, texts, sources)
    rows = mixing.mix(docs, weights=(3, 1, 2), share=share, max_epochs=2).collect()
    assert sorted(rows) == sorted(mixing.mix(docs.repartition(3), weights=(3, 1, 2), share=share, max_epochs=2).collect())
    assert len(rows) == len(texts)
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(share * total)
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=0.51)
    assert all(r.taken <= 2 * r["size"] and r.target <= 2 * r.source_size + 1e-6 for r in rows)


def test_shared_lines_stay_once(spark):
    texts = [f"own line {i}\n  All sites say this. \n\nend {i}" for i in range(12)] + [None, ""]
    docs = _docs(spark, texts, [f"s{i}" for i in range(14)])
    cleaned = boilerplate.remove_boilerplate(docs, min_sites=10)
    got = {r.doc_id: (r.text, r.n_chars) for r in cleaned.collect()}
    assert cleaned.columns == docs.columns
    assert got[0][0] == texts[0] and got[12][0] is None and got[13][0] == ""
    assert all(got[i] == (f"own line {i}\n\nend {i}", len(f"own line {i}\n\nend {i}")) for i in range(1, 12))
    assert boilerplate.remove_boilerplate(_docs(spark, texts), min_sites=2).exceptAll(_docs(spark, texts)).count() == 0


def test_long_lines_are_shared_from_two_sites_on(spark):
    long, short = (" ".join(_prose(random.Random(4), n)) for n in (50, 49))
    texts = [f"{long}\n{short}\nend {i}" for i in range(4)] + [f"{long} once\nend"] * 2
    cleaned = boilerplate.remove_boilerplate(_docs(spark, texts, ["a", "a", "b", "b", "c", "c"]))
    got = {r.doc_id: r.text for r in cleaned.collect()}
    assert got == {i: t if i in (0, 4, 5) else f"{short}\nend {i}" for i, t in enumerate(texts)}


def test_revisits(spark):
    at = lambda day, hour=0: dt.datetime(2026, 1, day, hour)
    old, new = {"ETag": '"1"', "Content-Type": "text/html", "Date": "a"}, {"ETag": '"2"', "Content-Type": "text/plain"}
    rows = [
        (1, "http://www.Example.com/a/?b=2&a=1&utm_source=x#top", at(1), 200, old),
        (2, "https://example.com/a?a=1&b=2", at(3), 304, {"etag": 'W/"1"', "date": "b", "content-length": "0"}),
        (3, "https://example.com/a?a=1&b=2", at(3, 1), 200, new),
        (4, "https://example.com/a?a=1&b=2", at(3, 2), 304, {"etag": '"1"'}),
        (5, "https://example.com/a?a=1&b=2", at(9), 304, None),
        (6, "https://example.com/other", at(9), 304, old),
        (7, None, at(9), 304, old),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp_ntz, status int, headers map<string, string>")
    got = {r.record_id: (r.response_id, r.outcome, r.headers) for r in revisits.resolve_revisits(captures).collect()}
    assert got[2] == (1, "resolved", {"etag": 'W/"1"', "date": "b", "content-type": "text/html"})
    assert {k: v[:2] for k, v in got.items() if k != 2} == {4: (None, "changed"), 5: (None, "unproven"), 6: (None, "no_response")}


def test_shared_lines_equal_brute_force(spark):
    """Also with white space around lines, Windows line ends, and one site that holds most of the documents."""
    rng = random.Random(11)
    pool = [" ".join(_prose(rng, rng.choice([2, 5, 60]))) for _ in range(12)]
    around = ["", "\r", "\t", " ", " \r"]
    texts = ["\n".join(rng.choice(around[2:4]) + rng.choice(pool) + rng.choice(around) for _ in range(3)) for _ in range(120)]
    sites = ["hot" if rng.random() < 0.5 else f"s{rng.randrange(15)}" for _ in texts]
    strip = lambda line: line.strip(" \t\r\v\f")
    on, owner = {}, {}
    for i, text in enumerate(texts):
        for line in map(strip, text.split("\n")):
            on.setdefault(line, set()).add(sites[i])
            owner.setdefault(line, i)
    shared = {line for line, found in on.items() if len(found) >= (2 if len(line.split()) >= 50 else 10)}
    assert 0 < len(shared) < len(on)
    wanted = {i: "\n".join(x for x in t.split("\n") if strip(x) not in shared or owner[strip(x)] == i) for i, t in enumerate(texts)}
    got = {r.doc_id: r.text for r in boilerplate.remove_boilerplate(_docs(spark, texts, sites)).collect()}
    assert got == wanted


def test_a_key_with_most_rows_is_joined_once(spark):
    rows = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(5000)], "key long, id long")
    known = rows.groupBy("key").count().withColumnRenamed("count", "n").withColumn("twice", F.col("key") * 2)
    found = join_spread(rows, known, "key", "n")
    assert found.columns == ["key", "id", "twice"]
    assert found.where("twice = 2 * key").count() == found.select("id").distinct().count() == 5000
    assert join_spread(rows.limit(0), known.limit(0), "key", "n").count() == 0
