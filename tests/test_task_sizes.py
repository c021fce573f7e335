"""Counting distinct values takes more tasks, not larger ones, when a table grows."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from cinedine.operators import common, stats
from cinedine.sources.catalogue import SCHEMAS
from cinedine.streaming import jobs
from tests.catalogue_builder import make_catalogue

DAY = dt.date(2026, 1, 1)
DAY_TIME = dt.datetime(2026, 1, 1)


@pytest.fixture()
def tables(spark, monkeypatch):
    """Forty screenings, all but two of them of film 1, with room for ten in a task."""
    monkeypatch.setattr(common, "ROWS_PER_TASK", 10)
    shown = [(i, 1 if i < 38 else 2, DAY + dt.timedelta(days=i % 5)) for i in range(40)]
    films = [(i, "a", 1, 2020, 1, 1, 0) for i in (1, 2, 3)]
    return spark.createDataFrame(films, SCHEMAS["films"]), spark.createDataFrame(shown, SCHEMAS["screenings"])


def dealt(df, capsys, tasks: int = 4) -> set[str]:
    """The keys by which the plan deals rows to four tasks, or another number of ``tasks``."""
    df.explain()
    found = re.findall(rf"hashpartitioning\(([^)]*), {tasks}\)", capsys.readouterr().out)
    return {re.sub(r"#\d+L?", "", keys) for keys in found}


def test_coverage_of_days(tables, capsys):
    films, screenings = tables
    got = stats.day_screening_coverage(screenings, films)
    assert dealt(got, capsys) >= {"screening_date, film_id"}
    assert sorted(r.films_screened for r in got.collect()) == [1, 1, 1, 2, 2]


def test_screenings_of_films(tables, capsys):
    got = stats.film_screening_counts(*tables)
    assert dealt(got, capsys) == {"film_id, screening_date"}
    assert sorted((r.film_id, r.screenings, r.days) for r in got.collect()) == [(1, 38, 5), (2, 2, 2), (3, 0, 0)]


def test_screenings_per_day(tables, capsys):
    got = stats.screenings_per_day(tables[1])
    assert dealt(got, capsys) == {"screening_date, film_id"}
    assert sorted((r.screenings, r.films) for r in got.collect()) == [(8, 1)] * 3 + [(8, 2)] * 2


def test_screenings_per_day_deals_screenings_without_sorting_them(spark, tables, capsys, monkeypatch):
    monkeypatch.setattr(common, "ROWS_PER_TASK", 1)
    got = stats.screenings_per_day(tables[1].crossJoin(spark.range(6)).drop("id"))
    assert dealt(got, capsys, tasks=200) == {"screening_date, film_id"}
    assert sorted((r.screenings, r.films) for r in got.collect()) == [(8, 1)] * 3 + [(8, 2)] * 2


def test_counts_per_day_and_film_keep_no_hash_table_of_screenings(tables, capsys):
    films, screenings = tables
    screenings = screenings.unionByName(screenings)
    per_day, per_film = stats.screenings_per_day(screenings), stats.film_screening_counts(films, screenings)
    for got, key in ((per_day, "screening_date"), (per_film, "film_id")):
        got.explain()
        grouped = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", capsys.readouterr().out)
        assert {re.sub(r"#\d+L?", "", keys) for keys in grouped} == {key}
    assert sorted((r.screenings, r.films) for r in per_day.collect()) == [(8, 1)] * 3 + [(8, 2)] * 2
    assert sorted((r.film_id, r.screenings, r.days) for r in per_film.collect()) == [(1, 38, 5), (2, 2, 2), (3, 0, 0)]


def test_per_day_stream_keeps_no_state_for_every_screening(spark, tables, tmp_path):
    shown = tables[1].collect()
    base = make_catalogue(spark, str(tmp_path / "in"), {"screenings": [*shown, *shown]})
    got = jobs.screenings_per_day_stream(spark, base, str(tmp_path / "out"))
    assert sorted((r.screenings, r.films) for r in got.collect()) == [(8, 1)] * 3 + [(8, 2)] * 2
    assert not (tmp_path / "out" / "_checkpoint" / "state").exists()
