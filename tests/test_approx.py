"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinedine.operators import approx
from cinedine.operators.stats import film_screenings
from cinedine.sources.catalogue import Catalogue
from tests.oracle import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def cat(request, spark):
    return Catalogue(spark, data_dir(request.param))


def test_heavy_films_found(cat):
    s = cat.screenings
    total = s.count()
    exact = {r.film_id: r.n / total for r in s.groupBy("film_id").agg(F.count("*").alias("n")).collect()}
    got = {r.film_id: r.share_estimate for r in approx.heavy_screened_films(s).collect()}
    assert {f for f, share in exact.items() if share >= 0.01} <= set(got)
    assert all(exact[f] >= 0.005 and abs(got[f] - exact[f]) <= 0.001 for f in got)


def test_films_per_day_within_five_percent(cat):
    s = cat.screenings.where("screening_date IS NOT NULL")
    exact = {r.screening_date: r.n for r in s.groupBy("screening_date").agg(F.count_distinct("film_id").alias("n")).collect()}
    got = {r.screening_date: r.films_estimate for r in approx.approx_films_screened_per_day(cat.screenings).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.05 * n for d, n in exact.items())


def test_actors_per_genre_within_five_percent(cat):
    exact = {
        r.genre_id: r.n
        for r in cat.roles.join(cat.films.select("film_id", "genre_id"), "film_id")
        .groupBy("genre_id").agg(F.count_distinct("actor_id").alias("n")).collect()
    }
    got = {r.genre_id: r.actors_estimate for r in approx.approx_distinct_actors_per_genre(cat.genres, cat.films, cat.roles).collect()}
    for g, est in got.items():
        n = exact.get(g, 0)
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_quantiles_have_the_right_rank(cat):
    xs = sorted(r.screenings for r in film_screenings(cat.films, cat.screenings).collect())
    n = len(xs)
    for r in approx.screening_count_quantiles(cat.films, cat.screenings).collect():
        below = sum(1 for x in xs if x < r.value)
        at_most = sum(1 for x in xs if x <= r.value)
        assert r.value in xs
        assert below <= (r.q + 0.01) * n and at_most >= (r.q - 0.01) * n
