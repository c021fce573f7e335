"""The corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu ra se ti vo zu".split() for b in "lan mer tis gor nup".split()]


def _write(spark, folder, texts, items):
    rows = [(i, t, "en", f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_copies_leaks_and_junk_go_and_clean_documents_stay(spark, scratch):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)) + "."
    clean = [prose(80) + "\n" + prose(40) for _ in range(8)]
    long = prose(400)  # one long line that near copies share
    near = [f"{long}\n{prose(3)}" for _ in range(4)]
    item = prose(30)
    texts = [*clean, clean[0], *near, prose(30) + " " + item, "Home | News | Sport | Help | About", None, ""]
    _write(spark, scratch, texts, [item])
    mix = corpus_pipeline.run(spark, scratch).collect()
    assert sorted(r.doc_id for r in mix) == [*range(8), 9]
    assert sum(r.taken for r in mix) > 1.2 * sum(r.size for r in mix)


def test_empty_corpus(spark, scratch):
    _write(spark, scratch, [], [])
    assert corpus_pipeline.run(spark, scratch).collect() == []
