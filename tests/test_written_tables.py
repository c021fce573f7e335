"""Jobs that change a table write what their report says."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from cinedine.plans import  updates
from cinedine.sources.catalogue import SCHEMAS, Catalogue
from cinedine.sources.snapshots import default_folder, write_together
from tests.oracle import data_dir, normalised, spark_rows


def same(a, b):
    assert normalised(spark_rows(a)[1]) == normalised(spark_rows(b)[1])


@pytest.fixture(scope="module")
def base():
    return data_dir("odd")


@pytest.mark.parametrize("job,table,written,reported", [
    (updates.score_popularity, "films", ["film_id", "popularity"], ["film_id", "popularity"]),
    (updates.apply_film_changes, "films", ["film_id", "title", "cost"], ["film_id", "title", "cost"]),
    (updates.delete_drinks, "menu_entries", ["menu_id", "kind", "entry_id"], ["menu_id", "kind", "entry_id"]),
    (updates.raise_drink_prices, "menu_entries", ["menu_id", "entry_id", "price"], ["menu_id", "entry_id", "new_price"]),
])
def test_whole_table_is_reported(spark, base, tmp_path, job, table, written, reported):
    report = job(spark, base, out=str(tmp_path / "new"))
    rows = spark.read.parquet(str(tmp_path / "new" / f"{table}.parquet"))
    if job is updates.raise_drink_prices:
        rows = rows.where("kind = 'drink'")
    same(rows.select(written), report.select(reported))


def test_refreshed_films_get_their_new_popularity(spark, base, tmp_path):
    report = updates.refresh_popularity(spark, base, out=str(tmp_path)).select("film_id", "popularity")
    films = spark.read.parquet(str(tmp_path / "films.parquet")).select("film_id", "popularity")
    same(films.join(report, "film_id", "left_semi"), report)
    old = Catalogue(spark, base).films.select("film_id", "popularity")
    same(films.join(report, "film_id", "left_anti"), old.join(report, "film_id", "left_anti"))


def test_merged_films_leave_no_reference(spark, base, tmp_path):
    removed = updates.merge_duplicate_films(spark, base, out=str(tmp_path / "new"))
    for table in ("films", "roles", "screenings"):
        rows = spark.read.parquet(str(tmp_path / "new" / f"{table}.parquet"))
        assert rows.join(removed, "film_id", "left_semi").count() == 0
        assert rows.columns == SCHEMAS[table].fieldNames()


def test_cost_raise_continues_the_log(spark, base, tmp_path):
    raised = updates.raise_costs_logged(spark, base, out=str(tmp_path / "new"))
    log = spark.read.parquet(str(tmp_path / "new" / "cost_log.parquet"))
    assert log.agg(F.count("*"), F.count_distinct("log_id"), F.max("log_id")).first()[:] == (log.count(),) * 3
    films = spark.read.parquet(str(tmp_path / "new" / "films.parquet"))
    same(films.join(raised, "film_id", "left_semi").select("film_id", "cost"), raised.select("film_id", "new_cost"))


def test_intermediate_tables_need_a_shared_folder():
    assert default_folder("local[4]", "/data/warehouse", "file:/home/me") == "/data/warehouse/_checkpoints"
    assert default_folder("yarn", "/data/warehouse", "hdfs://store/user/me") == "hdfs://store/user/me/.cinedine"
    with pytest.raises(ValueError):
        default_folder("yarn", "/data/warehouse", "file:/home/me")


def test_films_get_a_popularity_with_default_and_range(spark, tmp_path):
    old = "film_id long, title string, cost long, release_year int, studio_id long, genre_id long"
    row = lambda film_id: (film_id, "Film", 1, 2026, 1, 1)
    out = str(tmp_path)
    updates.add_popularity_column(spark.createDataFrame([row(1)], old), out)
    updates.add_films(spark.createDataFrame([row(2)], old), out)
    new = old + ", popularity int"
    updates.add_films(spark.createDataFrame([(*row(3), 5), (*row(4), None)], new), out)
    for wrong in (-1, 6):
        with pytest.raises(Exception, match="between 0 and 5"):
            updates.add_films(spark.createDataFrame([(*row(5), 3), (*row(6), wrong)], new), out)
    films = spark.read.parquet(str(tmp_path / "films.parquet"))
    assert sorted((r.film_id, r.popularity) for r in films.collect()) == [(1, 0), (2, 0), (3, 5), (4, None)]


def test_tables_that_belong_together_appear_together(spark, tmp_path):
    good = spark.range(3)
    write_together({"a": good, "b": good}, str(tmp_path / "old"))
    broken = good.select(F.raise_error(F.lit("stopped")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write_together({"a": good, "b": broken}, str(tmp_path / "new"))
    assert not (tmp_path / "new").exists()
    assert sorted(os.listdir(tmp_path / "old")) == ["a.parquet", "b.parquet"]
    assert spark.read.parquet(str(tmp_path / "old" / "b.parquet")).count() == 3
    with pytest.raises(FileExistsError):
        write_together({"a": good}, str(tmp_path / "old"))
