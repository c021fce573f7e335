"""Streaming jobs equal their batch counterparts, across micro-batches and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cinedine.operators import changes, stats
from cinedine.sources.catalogue import TABLE_NAMES, Catalogue, read_table
from cinedine.streaming import jobs
from tests.oracle import data_dir, normalised

FILES = 3


@pytest.fixture(scope="module")
def split_catalogue(spark, tmp_path_factory):
    """The small test catalogue with the streamed tables split over several files.

    Some rows are written twice, in different files, as replays.
    """
    folder = str(tmp_path_factory.mktemp("split"))
    base = data_dir("sf0.001")
    for name in TABLE_NAMES:
        df = read_table(spark, base, name)
        target = os.path.join(folder, f"{name}.parquet")
        if name in ("film_changes", "requests", "screenings"):
            key = "screening_id" if name == "screenings" else "seq"
            replays = df.where(F.col(key) % 7 == 0)
            df.unionByName(replays).repartition(FILES).write.parquet(target)
        else:
            df.coalesce(1).write.parquet(target)
    return folder


def same(a, b):
    assert a.columns == b.columns
    assert normalised(a.collect()) == normalised(b.collect())


def test_audit_stream_equals_batch_and_resumes(spark, split_catalogue, tmp_path):
    out = str(tmp_path / "audit")
    first = jobs.audit_cost_changes_stream(spark, split_catalogue, out, max_files_per_trigger=1)
    batch = changes.audit_cost_changes(Catalogue(spark, split_catalogue).film_changes)
    same(first, batch)
    assert len(os.listdir(os.path.join(out, "cost_log"))) >= FILES
    again = jobs.audit_cost_changes_stream(spark, split_catalogue, out, max_files_per_trigger=1)
    same(again, batch)


def test_upsert_stream_equals_merge(spark, split_catalogue, tmp_path):
    cat = Catalogue(spark, split_catalogue)
    got = jobs.film_changes_upsert_stream(spark, split_catalogue, str(tmp_path / "u"), max_files_per_trigger=1)
    same(got, changes.apply_film_changes(cat.films, cat.film_changes))


def test_per_day_stream_counts_repeats_once(spark, split_catalogue, tmp_path):
    cat = Catalogue(spark, split_catalogue)
    out = str(tmp_path / "d")
    got = jobs.screenings_per_day_stream(spark, split_catalogue, out, max_files_per_trigger=1)
    same(got.select("screening_date", "screenings", "films"), stats.screenings_per_day(cat.screenings))
    same(jobs.read_screenings_per_day(spark, out), got)


def test_queue_stream_routes_and_flags(spark, split_catalogue, tmp_path):
    cat = Catalogue(spark, split_catalogue)
    out = str(tmp_path / "q")
    got = jobs.request_queue_dedupe_stream(spark, split_catalogue, out, max_files_per_trigger=1)
    want = changes.flag_late(cat.requests, "requested_at").select("seq", "kind", "requested_at", "late")
    same(got, want)
    films = spark.read.parquet(os.path.join(out, "film"))
    assert films.where("kind <> 'film'").count() == 0


def test_hourly_stream_counts_late_rows(spark, split_catalogue, tmp_path):
    cat = Catalogue(spark, split_catalogue)
    got = jobs.changes_per_hour_stream(spark, split_catalogue, str(tmp_path / "h"), max_files_per_trigger=1)
    want = (
        cat.film_changes.groupBy(F.date_trunc("hour", "changed_at").alias("window_start"), "op")
        .agg(F.count_distinct("seq").cast("long").alias("changes"))
    )
    same(got, want.select(F.col("window_start").cast("timestamp_ntz"), "op", "changes"))


def test_registration_stream_sees_earlier_admissions(spark, split_catalogue, tmp_path):
    out = str(tmp_path / "f")
    got = jobs.register_films_stream(spark, split_catalogue, out, max_files_per_trigger=1)
    n = Catalogue(spark, split_catalogue).requests.where("kind = 'film'").select("seq").distinct().count()
    assert got.count() == n
    admitted = got.where("code = 0")
    assert admitted.select("film_id").distinct().count() == admitted.count()
