"""Parameterised reports over the film catalogue and the restaurant menus.

Each report answers one question about a snapshot and returns status values
as columns (status -1 or -2 where a report refuses), never as exceptions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedine.functions.expressions import as_exact, tdiv, year_age
from cinedine.operators.common import (
    roles_in_catalogue,
    screening_counts,
    unique_roles,
)


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def genre_studio_avg_cost(films: DataFrame, genres: DataFrame, studios: DataFrame) -> DataFrame:
    """Truncated average film cost for every (genre, studio) pair; status -2 when none.

    The pair grid is the product of the two fixed-size dimension tables; the
    films are aggregated once per (genre_id, studio_id) before the join.
    """
    per_pair = (
        films.where(F.col("genre_id").isNotNull() & F.col("studio_id").isNotNull())
        .groupBy("genre_id", "studio_id")
        .agg(F.sum(as_exact("cost")).alias("total"), F.count("cost").alias("costed"))
    )
    grid = F.broadcast(genres.select("genre_id", "genre_name")).crossJoin(
        studios.select("studio_id", "studio_name")
    )
    avg_cost = tdiv(F.col("total"), F.col("costed")).cast("long")
    return (
        grid.join(per_pair, ["genre_id", "studio_id"], "left")
        .withColumn("avg_cost", avg_cost)
        .select(
            "genre_id",
            "genre_name",
            "studio_id",
            "studio_name",
            "avg_cost",
            F.when(F.col("avg_cost").isNull(), F.lit(-2)).otherwise(F.lit(0)).alias("status"),
        )
    )


def cheap_film_share(
    films: DataFrame,
    roles: DataFrame,
    actors: DataFrame,
    screenings: DataFrame,
    month: int,
    cost: int,
    start: str | dt.date,
    end: str | dt.date,
) -> DataFrame:
    """Of the films screened in [start, end] with a cast member born in ``month``,
    how many cost strictly less than ``cost``, and their percentage."""
    screened = (
        screenings.where(F.col("screening_date").between(F.lit(_date(start)), F.lit(_date(end))))
        .select("film_id")
        .distinct()
    )
    born = actors.where(F.month("birth_date") == month).select("actor_id")
    cast_films = roles.join(born, "actor_id", "left_semi").select("film_id").distinct()
    chosen = (
        films.select("film_id", "cost")
        .join(screened, "film_id", "left_semi")
        .join(cast_films, "film_id", "left_semi")
    )
    totals = chosen.agg(
        F.count(F.lit(1)).alias("films_total"),
        F.count_if(F.col("cost") < F.lit(cost)).alias("cheap_films"),
    )
    return totals.select(
        F.col("films_total").cast("long"),
        F.col("cheap_films").cast("long"),
        F.when(
            F.col("films_total") > 0,
            F.col("cheap_films").cast("double") * 100.0 / F.col("films_total").cast("double"),
        ).alias("share"),
    )


def _catalogue_cost_totals(films: DataFrame) -> DataFrame:
    """One row: sum (S) and count (N) of the non-null costs of all films."""
    return films.agg(
        F.coalesce(F.sum(as_exact("cost")), F.lit(0).cast("decimal(38,0)")).alias("all_sum"),
        F.count("cost").cast("decimal(38,0)").alias("all_count"),
    )


def actor_other_film_averages(roles: DataFrame, films: DataFrame) -> DataFrame:
    """Per actor, the truncated average cost of "other" films under both readings.

    ``pairwise`` = (k*S - s) div (k*N - n) pairs every role with every other
    film; ``complement`` = (S - s) div (N - n) takes the films the actor is not
    in.  Both are computed from per-actor and catalogue totals, so no pairs
    are ever built.  Arithmetic is exact in 38 digits.
    """
    per_actor = (
        roles_in_catalogue(roles, films, "cost")
        .groupBy("actor_id")
        .agg(
            F.count(F.lit(1)).cast("decimal(38,0)").alias("own_films"),
            F.coalesce(F.sum(as_exact("cost")), F.lit(0).cast("decimal(38,0)")).alias("own_sum"),
            F.count("cost").cast("decimal(38,0)").alias("own_count"),
        )
    )
    totals = F.broadcast(_catalogue_cost_totals(films))
    k, s, n = F.col("own_films"), F.col("own_sum"), F.col("own_count")
    S, N = F.col("all_sum"), F.col("all_count")
    return per_actor.crossJoin(totals).select(
        "actor_id",
        tdiv(k * S - s, k * N - n).cast("long").alias("pairwise"),
        tdiv(S - s, N - n).cast("long").alias("complement"),
    )


def actor_cheapest_films(roles: DataFrame, films: DataFrame) -> DataFrame:
    """Per actor, the film or films of lowest non-null cost, ties kept.

    The minimum comes from a partial aggregation and is joined back, so an
    actor with very many roles is not sorted inside one task.
    """
    costed = roles_in_catalogue(roles, films.where(F.col("cost").isNotNull()), "cost")
    lowest = costed.groupBy("actor_id").agg(F.min("cost").alias("cost"))
    return costed.join(lowest, ["actor_id", "cost"], "inner").select("actor_id", "film_id", "cost")


def similar_actors(
    actors: DataFrame,
    roles: DataFrame,
    films: DataFrame,
    screenings: DataFrame,
    name: str,
    max_studios: int,
    max_avg: int,
    min_screenings: int,
    others: str = "pairwise",
) -> DataFrame:
    """Actors that share a genre with the named actor(s) and pass three thresholds.

    Kept: fewer than ``max_studios`` distinct studios; an "other films" average
    below ``max_avg`` (``others`` = 'pairwise' or 'complement', see
    :func:`actor_other_film_averages`); and more than ``min_screenings``
    distinct screenings of their cheapest films.  The named actor may qualify.
    """
    if others not in ("pairwise", "complement"):
        raise ValueError("others must be 'pairwise' or 'complement'")
    in_cat = roles_in_catalogue(roles, films, "cost", "studio_id", "genre_id")
    # One aggregation per actor carries every per-actor figure; the genre set
    # of an actor is bounded by the number of distinct genres.
    per_actor = in_cat.groupBy("actor_id").agg(
        F.count_distinct("studio_id").alias("studios"),
        F.count(F.lit(1)).cast("decimal(38,0)").alias("own_films"),
        F.coalesce(F.sum(as_exact("cost")), F.lit(0).cast("decimal(38,0)")).alias("own_sum"),
        F.count("cost").cast("decimal(38,0)").alias("own_count"),
        F.min("cost").alias("min_cost"),
        F.collect_set("genre_id").alias("genres"),
    )
    named = actors.where(F.col("actor_name") == F.lit(name)).select("actor_id")
    named_genres = (
        per_actor.join(named, "actor_id", "left_semi")
        .select(F.explode("genres").alias("genre_id"))
        .agg(F.collect_set("genre_id").alias("named_genres"))
    )
    k, s, n = F.col("own_films"), F.col("own_sum"), F.col("own_count")
    S, N = F.col("all_sum"), F.col("all_count")
    other_avg = tdiv(k * S - s, k * N - n) if others == "pairwise" else tdiv(S - s, N - n)
    passing = (
        per_actor.crossJoin(F.broadcast(named_genres))
        .crossJoin(F.broadcast(_catalogue_cost_totals(films)))
        .where(
            F.arrays_overlap("genres", "named_genres")
            & (F.col("studios") < max_studios)
            & (other_avg < F.lit(max_avg))
        )
        .select("actor_id", "min_cost")
    )
    per_film = screening_counts(screenings, "n")
    cheapest = in_cat.join(
        passing.withColumnRenamed("min_cost", "cost"), ["actor_id", "cost"], "inner"
    ).select("actor_id", "film_id")
    return (
        cheapest.join(per_film, "film_id", "inner")
        .groupBy("actor_id")
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") > min_screenings)
        .select("actor_id")
    )


def least_screened_films(
    films: DataFrame,
    screenings: DataFrame,
    day: str | dt.date,
    scope: str = "all_time",
) -> DataFrame:
    """Refuse (status -1) unless every film is screened on ``day``; otherwise
    the films with the fewest screenings and their truncated average cost.

    ``scope`` = 'all_time' ranks by all screenings, 'on_date' by those of the
    day only.  The answer is always computed as one lazy plan: the coverage
    flag is a one-row aggregate that selects which branch yields rows.
    """
    if scope not in ("all_time", "on_date"):
        raise ValueError("scope must be 'all_time' or 'on_date'")
    on_day = F.col("screening_date") == F.lit(_date(day))
    counted_rows = screenings.where(on_day) if scope == "on_date" else screenings
    per_film = counted_rows.groupBy("film_id").agg(
        F.count_distinct("screening_id").alias("n"), F.bool_or(on_day).alias("on_day")
    )
    counted = (
        films.select("film_id", "title", "cost")
        .join(per_film, "film_id", "left")
        .select(
            "film_id",
            "title",
            "cost",
            F.coalesce("n", F.lit(0)).alias("n"),
            F.coalesce("on_day", F.lit(False)).alias("screened_on_day"),
        )
    )
    summary = counted.agg(
        F.min("n").alias("lowest"),
        F.coalesce(F.bool_and("screened_on_day"), F.lit(True)).alias("covered"),
    )
    tied = counted.join(F.broadcast(summary), counted["n"] == summary["lowest"], "inner")
    tied_avg = tied.agg(
        tdiv(F.sum(as_exact("cost")), F.count("cost")).cast("long").alias("avg_cost")
    )
    answered = (
        tied.crossJoin(F.broadcast(tied_avg))
        .where(F.col("covered"))
        .select("film_id", "title", "avg_cost", F.lit(0).alias("status"))
    )
    refused = summary.where(~F.col("covered")).select(
        F.lit(None).cast("long").alias("film_id"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("long").alias("avg_cost"),
        F.lit(-1).alias("status"),
    )
    return answered.unionByName(refused)


def films_by_actor_genre(
    actors: DataFrame,
    roles: DataFrame,
    films: DataFrame,
    genres: DataFrame,
    actor: str,
    genre: str,
) -> DataFrame:
    """Title, cost and studio id of the named actor's films in the named genre.

    Bag semantics: repeated roles rows and namesakes repeat output rows.
    """
    named = actors.where(F.col("actor_name") == F.lit(actor)).select("actor_id")
    genre_ids = genres.where(F.col("genre_name") == F.lit(genre)).select("genre_id")
    return (
        roles.select("actor_id", "film_id")
        .join(named, "actor_id", "inner")
        .join(films.select("film_id", "title", "cost", "studio_id", "genre_id"), "film_id", "inner")
        .join(F.broadcast(genre_ids), "genre_id", "inner")
        .select("title", "cost", "studio_id")
    )


def youngest_eligible_actors(
    actors: DataFrame,
    roles: DataFrame,
    films: DataFrame,
    max_films: int = 20,
    budget: int = 5_000_000,
    k: int = 3,
) -> DataFrame:
    """The ``k`` youngest actors with fewer than ``max_films`` films and a total
    film cost under ``budget``; actors without roles qualify.

    Films are counted from roles whether or not they are in films; the total
    adds the non-null costs of those present.  Ordered by birth date, latest
    first with unknown dates last, then by actor id.  The limit is the
    report's purpose and plans as a top-k, not a full sort.
    """
    distinct_roles = unique_roles(roles)
    per_actor = (
        distinct_roles.join(films.select("film_id", "cost"), "film_id", "left")
        .groupBy("actor_id")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.coalesce(F.sum(as_exact("cost")), F.lit(0)).cast("long").alias("total_cost"),
        )
    )
    eligible = (
        actors.select("actor_id", "actor_name", "birth_date")
        .join(per_actor, "actor_id", "left")
        .select(
            "actor_id",
            "actor_name",
            "birth_date",
            F.coalesce("films", F.lit(0)).cast("long").alias("films"),
            F.coalesce("total_cost", F.lit(0)).cast("long").alias("total_cost"),
        )
        .where((F.col("films") < max_films) & (F.col("total_cost") < F.lit(budget)))
    )
    top = eligible.orderBy(F.desc_nulls_last("birth_date"), F.asc("actor_id")).limit(k)
    order = Window.orderBy(F.desc_nulls_last("birth_date"), F.asc("actor_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "actor_id",
        "actor_name",
        "birth_date",
        "films",
        "total_cost",
    )


def people_older_than(
    people: DataFrame, gender: str, age: int, as_of: str | dt.date
) -> DataFrame:
    """People of ``gender`` (exact code) whose calendar-year age exceeds ``age``."""
    return people.where(
        (F.col("gender") == F.lit(gender))
        & (year_age(F.col("birth_date"), F.lit(_date(as_of))) > F.lit(age))
    ).select("person_id", "person_name")


def restaurant_drink_prices(
    restaurants: DataFrame, menu_entries: DataFrame, restaurant_id: int
) -> DataFrame:
    """Each drink on one restaurant's menu with its price there and the restaurant name."""
    target = restaurants.where(F.col("restaurant_id") == F.lit(restaurant_id)).select(
        "menu_id", "restaurant_name"
    )
    drinks = menu_entries.where(F.col("kind") == "drink").select(
        "menu_id", "entry_id", "entry_name", "price"
    )
    return drinks.join(F.broadcast(target), "menu_id", "inner").select(
        "entry_id", "entry_name", "price", "restaurant_name"
    )
