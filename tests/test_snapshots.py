"""Jobs that change a table write a complete new snapshot and leave the input alone."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from cinedine.operators import changes
from cinedine.plans import updates
from cinedine.sources.catalogue import Catalogue, check_schema
from tests.catalogue_builder import make_catalogue
from tests.oracle import data_dir, normalised


def test_cost_raise_writes_new_films_and_keeps_input(spark, tmp_path):
    base = data_dir("sf0.01")
    before = Catalogue(spark, base).films.collect()
    report = updates.raise_cost_by_cast_size(spark, base, str(tmp_path))
    written = spark.read.parquet(str(tmp_path / "films.parquet"))
    assert written.count() == len(before)
    raised = {r.film_id: r.new_cost for r in report.collect()}
    assert all(raised[r.film_id] == r.cost for r in written.collect())
    assert normalised(Catalogue(spark, base).films.collect()) == normalised(before)


def test_delete_films_drops_every_deleted_film(spark, tmp_path):
    base = data_dir("odd")
    updates.delete_films(spark, base, str(tmp_path))
    cat = Catalogue(spark, base)
    deleted = {r.film_id for r in cat.film_changes.where("op = 'delete'").collect()}
    kept = {r.film_id for r in spark.read.parquet(str(tmp_path / "films.parquet")).collect()}
    assert not (deleted & kept)
    assert kept == {r.film_id for r in cat.films.collect()} - deleted


def test_merging_the_feed_twice_changes_nothing(spark):
    cat = Catalogue(spark, data_dir("odd"))
    once = changes.apply_film_changes(cat.films, cat.film_changes)
    twice = changes.apply_film_changes(once, cat.film_changes)
    assert normalised(once.collect()) == normalised(twice.collect())


def test_schema_mismatch_fails(spark, tmp_path):
    folder = str(tmp_path)
    make_catalogue(spark, folder, {})
    target = os.path.join(folder, "genres.parquet")
    shutil.rmtree(target)
    spark.createDataFrame([(1, "Drama")], "genre_id int, genre_name string").write.parquet(target)
    with pytest.raises(ValueError):
        check_schema(spark, folder, "genres")


def test_cost_log_keeps_earlier_feeds(spark, tmp_path):
    base, out, half = data_dir("sf0.001"), str(tmp_path / "log"), str(tmp_path / "half")
    feed = Catalogue(spark, base).film_changes
    middle = feed.agg(F.expr("percentile(seq, 0.5)")).first()[0]
    feed.where(F.col("seq") <= middle).write.parquet(os.path.join(half, "film_changes.parquet"))
    for folder in (half, base, base):
        updates.audit_cost_changes(spark, folder, out)
    got = spark.read.parquet(os.path.join(out, "cost_log.parquet"))
    want = updates.audit_cost_changes(spark, base)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
