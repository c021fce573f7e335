"""The similarity join against comparing all pairs."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from cinedine.llm import jobs, shingle_join


def _plain(texts: dict, words: int = 5, percent: int = 80) -> dict:
    """n_shingles and component of each document, from all pairs that share a shingle."""
    sets, owners = {}, defaultdict(list)
    for i, text in texts.items():
        found = re.findall("[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(found[j : j + words]) for j in range(max(1, len(found) - words + 1))} if found else set()
        for shingle in sets[i]:
            owners[shingle].append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    shared = defaultdict(int)
    for ids in owners.values():
        for at, a in enumerate(ids):
            for b in ids[at + 1 :]:
                shared[a, b] += 1
    for (a, b), n in shared.items():
        if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(sets[i]), find(i)) for i in texts}


def _groups(spark, texts, **options):
    rows = [(i, t, "clash", "clash") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, size string")
    return {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_text_groups(docs, **options).collect()}


def test_chains_of_edits_and_odd_texts(spark, monkeypatch):
    """Texts that drift apart edit by edit: many pairs lie close to the threshold on both sides."""
    monkeypatch.setattr(shingle_join, "BLOCK", 16)
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + str(rng.randrange(300))
    texts = [None, "", " \t", "One two", "one  TWO", "one", "É two three four five", "é two three four five"]
    for length in (12, 60, 61, 200):
        base = [word() for _ in range(length)]
        for _ in range(3):
            drifted = list(base)
            for _ in range(14):
                for _ in range(max(1, length // 60)):
                    drifted[rng.randrange(length)] = word()
                texts.append(" ".join(drifted))
                texts.append(" ".join(drifted[: len(drifted) - rng.randrange(length // 4)]))
    rng.shuffle(texts)
    given = dict(enumerate(texts + texts[:20]))
    wanted = _plain(given)
    assert len({c for _, c in wanted.values()}) < len(given) / 2
    assert _groups(spark, given) == wanted
    assert _groups(spark, given, words=3, percent=60) == _plain(given, 3, 60)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.similar_text_groups(docs).collect() == []


def test_blocks_let_every_pair_through_that_can_be_linked():
    rng = np.random.default_rng(1)
    threshold = shingle_join.Threshold(80)
    size, root = rng.integers(5, 60, 80), rng.integers(0, 9, 80)
    place = rng.integers(0, 12, 80) % (size - threshold.least(size) + 1)
    found = shingle_join.comparable(size, place, root, threshold)
    left = size - place
    for i in range(80):
        rivals = [j for j in range(80) if root[i] != root[j] and 180 * min(left[i], left[j]) >= 80 * (size[i] + size[j])]
        assert found[i] == bool(rivals)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_whole_table(spark, folder):
    base = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jobs.similar_text_components(spark, base).collect()}
    assert got == _plain(texts)
