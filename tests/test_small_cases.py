"""Small catalogues with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from cinedine.operators import changes, reports, stats
from cinedine.sources.catalogue import Catalogue
from tests.catalogue_builder import make_catalogue

D1, D2, D3 = dt.date(2018, 1, 1), dt.date(2018, 1, 2), dt.date(2018, 1, 3)


@pytest.fixture(scope="module")
def films_cat(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("films"))
    make_catalogue(
        spark,
        folder,
        {
            "genres": [(1, "Sci-fi"), (2, "Comedy")],
            "studios": [(1, "North"), (2, "South")],
            "films": [
                (1, "A", 100, 2018, 1, 1, 0),
                (2, "B", 201, 2018, 1, 1, 0),
                (3, "C", 100, 2018, 2, 2, 0),
                (4, "D", 400, 2018, 2, 2, 0),
                (5, "E", None, 2018, 1, 2, 0),
            ],
            "actors": [
                (1, "Ann", dt.date(1980, 1, 15)),
                (2, "Ben", dt.date(1990, 1, 31)),
                (3, "Cy", dt.date(2000, 6, 1)),
                (4, "Dee", dt.date(2001, 12, 31)),
            ],
            "roles": [(1, 1), (1, 3), (2, 2), (2, 3), (2, 5), (3, 4)],
            "screenings": [
                (1, 1, D1), (2, 2, D1), (3, 3, D1), (4, 4, D1), (5, 5, D1),
                (6, 1, D2), (7, 1, D2), (8, 3, D2), (9, 5, D3),
            ],
        },
    )
    return Catalogue(spark, folder)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_genre_studio_average_truncates_and_flags_missing(films_cat):
    out = reports.genre_studio_avg_cost(films_cat.films, films_cat.genres, films_cat.studios)
    got = {(r.genre_name, r.studio_name): (r.avg_cost, r.status) for r in out.collect()}
    assert got[("Sci-fi", "North")] == (150, 0)
    assert got[("Sci-fi", "South")] == (None, -2)
    assert got[("Comedy", "North")] == (None, -2)
    assert got[("Comedy", "South")] == (250, 0)


def test_cheap_film_share_counts_distinct_films_and_null_cost(films_cat):
    c = films_cat
    out = reports.cheap_film_share(c.films, c.roles, c.actors, c.screenings, 1, 150, D1, D3).collect()[0]
    assert (out.films_total, out.cheap_films, out.share) == (4, 2, 50.0)


def test_other_film_averages_both_readings(films_cat):
    out = reports.actor_other_film_averages(films_cat.roles, films_cat.films)
    assert rows(out, "actor_id", "pairwise", "complement") == [
        (1, 233, 300), (2, 210, 250), (3, 133, 133)
    ]


def test_similar_actors_keeps_the_named_actor(films_cat):
    c = films_cat
    pairwise = reports.similar_actors(c.actors, c.roles, c.films, c.screenings, "Ann", 3, 240, 2, "pairwise")
    complement = reports.similar_actors(c.actors, c.roles, c.films, c.screenings, "Ann", 3, 240, 2, "complement")
    assert rows(pairwise, "actor_id") == [(1,)]
    assert rows(complement, "actor_id") == []


def test_least_screened_films_by_scope(films_cat):
    c = films_cat
    all_time = reports.least_screened_films(c.films, c.screenings, D1, "all_time")
    assert rows(all_time, "title", "avg_cost", "status") == [("B", 300, 0), ("D", 300, 0)]
    on_date = reports.least_screened_films(c.films, c.screenings, D1, "on_date")
    assert [r[0] for r in rows(on_date, "title")] == ["A", "B", "C", "D", "E"]
    assert {r.avg_cost for r in on_date.collect()} == {200}
    refused = reports.least_screened_films(c.films, c.screenings, D2, "all_time")
    assert rows(refused, "film_id", "title", "avg_cost", "status") == [(None, None, None, -1)]


def test_youngest_eligible_actors_include_actors_without_films(films_cat):
    c = films_cat
    out = reports.youngest_eligible_actors(c.actors, c.roles, c.films)
    assert rows(out, "rank", "actor_id") == [(1, 4), (2, 3), (3, 2)]


def test_audit_scenario_insert_two_updates_and_delete(spark, tmp_path):
    t = dt.datetime(2019, 3, 1, 12, 0, 0)
    feed = [
        (1, "insert", t, 30, None, "Avengers", None, 2_000_000),
        (2, "update", t, 30, "Avengers", "Avengers", 2_000_000, 650_000),
        (3, "update", t, 30, "Avengers", "Avengers", 650_000, 1_750_000),
        (3, "update", t, 30, "Avengers", "Avengers", 650_000, 1_750_000),
        (4, "delete", t, 30, "Avengers", None, 1_750_000, None),
    ]
    folder = make_catalogue(spark, str(tmp_path), {"film_changes": feed})
    log = changes.detach_deleted_films(
        changes.audit_cost_changes(Catalogue(spark, folder).film_changes), Catalogue(spark, folder).film_changes
    )
    assert rows(log, "log_id", "film_id", "title", "action", "old_cost", "new_cost") == [
        (1, None, "Avengers", "koltseg csokkentese", 2_000_000, 650_000),
        (2, None, "Avengers", "koltseg novelese", 650_000, 1_750_000),
    ]


def test_exact_age_counts_29_february_as_1_march(spark, tmp_path):
    people = [
        ("1", "Leap", "no", dt.date(2004, 2, 29), None, None),
        ("2", "Eve", "no", dt.date(2000, 12, 31), None, None),
        ("3", "Late", "no", dt.date(2001, 1, 1), None, None),
        ("4", "Unknown", "no", None, None, None),
    ]
    folder = make_catalogue(spark, str(tmp_path), {"people": people})
    p = Catalogue(spark, folder).people
    feb28 = stats.person_ages(p, dt.date(2023, 2, 28))
    assert rows(feb28, "person_id", "year_age", "exact_age")[0] == ("1", 19, 18)
    mar1 = stats.person_ages(p, dt.date(2023, 3, 1))
    assert rows(mar1, "person_id", "exact_age")[0] == ("1", 19)
    leap = stats.person_ages(p, dt.date(2024, 2, 29))
    assert rows(leap, "person_id", "exact_age")[0] == ("1", 20)
    eve = stats.person_ages(p, dt.date(2026, 12, 30))
    assert rows(eve, "person_id", "year_age", "exact_age")[1:] == [
        ("2", 26, 25), ("3", 25, 25), ("4", None, None)
    ]
