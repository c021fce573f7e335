"""Per-entity statistics: counts, totals and coverage over the snapshot.

Aggregations are keyed so that partial (map-side) aggregation removes repeated
rows and hot keys before any shuffle; dimension lookups join the small
aggregated side, never the raw fact rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinedine.functions.expressions import as_exact, exact_age, popularity_tier, tdiv, year_age
from cinedine.operators.common import (
    dealt_by,
    food_entries,
    roles_in_catalogue,
    screening_counts,
    tasks_for,
    unique_roles,
)


def _date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def film_screenings(films: DataFrame, screenings: DataFrame) -> DataFrame:
    """Every film with its distinct screening count (0 when never screened)."""
    return (
        films.select("film_id")
        .join(screening_counts(screenings), "film_id", "left")
        .select("film_id", F.coalesce("screenings", F.lit(0)).cast("long").alias("screenings"))
    )


def popularity_scores(films: DataFrame, screenings: DataFrame) -> DataFrame:
    """Popularity tier 1 to 5 for every film from its distinct screening count."""
    return film_screenings(films, screenings).withColumn(
        "popularity", popularity_tier(F.col("screenings"))
    )


def popularity_tier_counts(films: DataFrame, screenings: DataFrame) -> DataFrame:
    """Films and screenings per popularity tier; always the five tiers."""
    spark: SparkSession = films.sparkSession
    per_tier = popularity_scores(films, screenings).groupBy("popularity").agg(
        F.count(F.lit(1)).alias("films"), F.sum("screenings").alias("screenings")
    )
    tiers = spark.range(1, 6).select(F.col("id").cast("int").alias("popularity"))
    return F.broadcast(tiers).join(per_tier, "popularity", "left").select(
        "popularity",
        F.coalesce("films", F.lit(0)).cast("long").alias("films"),
        F.coalesce("screenings", F.lit(0)).cast("long").alias("screenings"),
    )


def film_cast_sizes(films: DataFrame, roles: DataFrame, actors: DataFrame) -> DataFrame:
    """Distinct actors per film, and how many of them are known actors."""
    known = actors.select("actor_id").distinct().withColumn("known", F.lit(1))
    per_film = (
        unique_roles(roles)
        .join(known, "actor_id", "left")
        .groupBy("film_id")
        .agg(F.count(F.lit(1)).alias("cast_size"), F.count("known").alias("known_actors"))
    )
    return films.select("film_id").join(per_film, "film_id", "left").select(
        "film_id",
        F.coalesce("cast_size", F.lit(0)).cast("long").alias("cast_size"),
        F.coalesce("known_actors", F.lit(0)).cast("long").alias("known_actors"),
    )


def _marked_screenings(screenings: DataFrame, *pair: str) -> DataFrame:
    """Film and date of each row, marked if it is the first of its screening and the first of the ``pair``.

    The pair is film_id and screening_date, in either order.  Copies are told apart
    by sorting: hash tables of screenings and of pairs take several times that memory.
    """
    by_id = Window.partitionBy(*pair).orderBy("screening_id")
    return dealt_by(screenings, *pair).select(
        *pair,
        (~F.col("screening_id").eqNullSafe(F.lag("screening_id").over(by_id))).alias("new_screening"),
        (F.row_number().over(by_id) == 1).alias("new_pair"),
    )


def film_screening_counts(films: DataFrame, screenings: DataFrame) -> DataFrame:
    """Per film: distinct screenings and days, first and last screening date.

    Told apart per (film, date), so a film holding a large share of the rows is
    spread over many tasks; a screening id fixes its date, so the counts add up.
    """
    per_film = _marked_screenings(screenings, "film_id", "screening_date").groupBy("film_id").agg(
        F.count_if("new_screening").alias("screenings"),
        F.count_if(F.col("new_pair") & F.col("screening_date").isNotNull()).alias("days"),
        F.min("screening_date").alias("first_date"),
        F.max("screening_date").alias("last_date"),
    )
    return films.select("film_id").join(per_film, "film_id", "left").select(
        "film_id",
        F.coalesce("screenings", F.lit(0)).cast("long").alias("screenings"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        "first_date",
        "last_date",
    )


def screenings_per_day(screenings: DataFrame) -> DataFrame:
    """Distinct screenings and distinct films per non-null screening date."""
    marked = _marked_screenings(screenings, "screening_date", "film_id")
    return marked.where(F.col("screening_date").isNotNull()).groupBy("screening_date").agg(
        F.count_if("new_screening").alias("screenings"),
        F.count_if("new_pair").alias("films"),
    )


def actor_cost_totals(actors: DataFrame, roles: DataFrame, films: DataFrame) -> DataFrame:
    """Per actor: catalogue films, costed films, total and truncated average cost."""
    per_actor = (
        roles_in_catalogue(roles, films, "cost")
        .groupBy("actor_id")
        .agg(
            F.count(F.lit(1)).alias("films"),
            F.count("cost").alias("costed"),
            F.sum(as_exact("cost")).alias("total"),
        )
    )
    total = F.coalesce(F.col("total"), F.lit(0).cast("decimal(38,0)"))
    costed = F.coalesce(F.col("costed"), F.lit(0))
    return actors.select("actor_id").join(per_actor, "actor_id", "left").select(
        "actor_id",
        F.coalesce("films", F.lit(0)).cast("long").alias("films"),
        costed.cast("long").alias("costed"),
        total.cast("long").alias("total_cost"),
        tdiv(total, costed).cast("long").alias("avg_cost"),
    )


def actor_studio_counts(roles: DataFrame, films: DataFrame) -> DataFrame:
    """Per actor with a catalogue film: distinct studios and genres of those films."""
    return (
        roles_in_catalogue(roles, films, "studio_id", "genre_id")
        .groupBy("actor_id")
        .agg(
            F.count_distinct("studio_id").cast("long").alias("studios"),
            F.count_distinct("genre_id").cast("long").alias("genres"),
        )
    )


def day_screening_coverage(screenings: DataFrame, films: DataFrame) -> DataFrame:
    """Per screening day: catalogue films screened, catalogue size, full coverage."""
    tasks = tasks_for(screenings)
    film_days = (
        dealt_by(screenings, "screening_date", "film_id", tasks=tasks)
        .where(F.col("screening_date").isNotNull())
        .select("screening_date", "film_id")
        .distinct()
    )
    # Dealing the films makes the join deal the film days to as many tasks, unless it broadcasts the films.
    catalogue = dealt_by(films.select("film_id"), "film_id", tasks=tasks).distinct().withColumn("in_catalogue", F.lit(1))
    per_day = (
        film_days.join(catalogue, "film_id", "left")
        .groupBy("screening_date")
        .agg(F.count("in_catalogue").cast("long").alias("films_screened"))
    )
    total = films.agg(F.count(F.lit(1)).cast("long").alias("films_total"))
    return per_day.crossJoin(F.broadcast(total)).select(
        "screening_date",
        "films_screened",
        "films_total",
        (F.col("films_screened") == F.col("films_total")).alias("all_covered"),
    )


def _priced_lines(baskets: DataFrame, restaurants: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Basket lines with the price of their food on the basket's menu (null if not priced)."""
    # The menu is looked up per basket, before the lines are exploded.
    with_menu = baskets.select("basket_id", "restaurant_id", "lines").join(
        restaurants.select("restaurant_id", "menu_id"), "restaurant_id", "left"
    )
    lines = with_menu.select(
        "basket_id", "menu_id", F.explode("lines").alias("line")
    ).select("basket_id", "menu_id", F.col("line.food_id").alias("food_id"), F.col("line.quantity").alias("quantity"))
    foods = food_entries(menu_entries).where(F.col("price").isNotNull()).select(
        "menu_id", "food_id", "price"
    )
    return lines.join(foods, ["menu_id", "food_id"], "left")


def basket_totals(baskets: DataFrame, restaurants: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Per basket: lines, items, total price and whether every line is priced."""
    per_basket = (
        _priced_lines(baskets, restaurants, menu_entries)
        .groupBy("basket_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count("price").alias("n_priced"),
            F.sum(as_exact(F.col("quantity")) * as_exact(F.col("price"))).alias("total"),
        )
    )
    items = F.aggregate(
        "lines", F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0))
    )
    return (
        baskets.select("basket_id", F.size("lines").cast("int").alias("lines"), items.alias("items"))
        .join(per_basket, "basket_id", "left")
        .select(
            "basket_id",
            "lines",
            F.coalesce("items", F.lit(0)).cast("long").alias("items"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
            (F.coalesce("n_priced", F.lit(0)) == F.col("lines")).alias("all_priced"),
        )
    )


def menu_demand(baskets: DataFrame, restaurants: DataFrame) -> DataFrame:
    """Total non-null quantity asked for per (menu_id, food_id) over all baskets."""
    with_menu = baskets.select("restaurant_id", "lines").join(
        restaurants.where(F.col("menu_id").isNotNull()).select("restaurant_id", "menu_id"), "restaurant_id", "inner"
    )
    return (
        with_menu.select("menu_id", F.explode("lines").alias("line"))
        .groupBy("menu_id", F.col("line.food_id").alias("food_id"))
        .agg(F.sum("line.quantity").alias("demand"))
    )


def menu_stock_demand(baskets: DataFrame, restaurants: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Per food on a menu: stock, demand from open baskets and the shortfall."""
    demand = F.coalesce(F.col("demand"), F.lit(0)).cast("long")
    return (
        food_entries(menu_entries)
        .join(menu_demand(baskets, restaurants), ["menu_id", "food_id"], "left")
        .select(
            "menu_id",
            "food_id",
            "stock",
            demand.alias("demand"),
            F.when(F.col("stock").isNull(), F.lit(None))
            .when(demand > F.col("stock"), demand - F.col("stock"))
            .otherwise(F.lit(0))
            .cast("long")
            .alias("shortfall"),
        )
    )


def person_ages(people: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Calendar-year age and exact age of every person on ``as_of``, by default today."""
    day = F.current_date() if as_of is None else F.lit(_date(as_of))
    return people.select(
        "person_id",
        year_age(F.col("birth_date"), day).alias("year_age"),
        exact_age(F.col("birth_date"), day).alias("exact_age"),
    )


def restaurant_menu_sharing(restaurants: DataFrame, menu_entries: DataFrame) -> DataFrame:
    """Per menu: restaurants using it, their distinct names, foods and drinks listed."""
    users = (
        restaurants.where(F.col("menu_id").isNotNull())
        .groupBy("menu_id")
        .agg(
            F.count(F.lit(1)).alias("restaurants"),
            F.count_distinct("restaurant_name").alias("names"),
        )
    )
    listed = menu_entries.groupBy("menu_id").agg(
        F.count_if(F.col("kind") == "food").alias("foods"),
        F.count_if(F.col("kind") == "drink").alias("drinks"),
    )
    return users.join(listed, "menu_id", "full").select(
        "menu_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("restaurants", "names", "foods", "drinks")],
    )


def client_basket_status(people: DataFrame, baskets: DataFrame) -> DataFrame:
    """Per person: client or not, baskets owned and items in them."""
    items = F.aggregate(
        "lines", F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x["quantity"], F.lit(0))
    )
    owned = baskets.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("baskets"), F.sum(items).alias("items")
    )
    return people.select("person_id", "user_name").join(owned, "person_id", "left").select(
        "person_id",
        F.col("user_name").isNotNull().alias("is_client"),
        F.coalesce("baskets", F.lit(0)).cast("long").alias("baskets"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )


def daily_guard_violations(screenings: DataFrame, min_per_day: int = 1, max_per_day: int = 10) -> DataFrame:
    """Days already over the daily maximum, or exactly at the minimum."""
    per_day = screenings_per_day(screenings)
    return per_day.where(
        (F.col("screenings") > max_per_day) | (F.col("screenings") == min_per_day)
    ).select(
        "screening_date",
        "screenings",
        F.when(F.col("screenings") > max_per_day, F.lit("over")).otherwise(F.lit("at_minimum")).alias("kind"),
    )


def studio_genre_recent_quota(films: DataFrame, as_of: str | dt.date, quota: int = 50, years: int = 2) -> DataFrame:
    """Per (studio, genre): films released in the last ``years`` years, and the quota flag."""
    recent = films.where(
        F.col("studio_id").isNotNull()
        & F.col("genre_id").isNotNull()
        & (F.col("release_year") > F.year(F.lit(_date(as_of))) - years)
    )
    return (
        recent.groupBy("studio_id", "genre_id")
        .agg(F.count_distinct("film_id").cast("long").alias("recent"))
        .withColumn("over_quota", F.col("recent") > quota)
    )


def top_screened_films(screenings: DataFrame, films: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` films with the most distinct screenings, ties by smaller film id."""
    counted = films.select("film_id", "title").join(
        screening_counts(screenings), "film_id", "left"
    ).withColumn("screenings", F.coalesce("screenings", F.lit(0)).cast("long"))
    top = counted.orderBy(F.desc("screenings"), F.asc("film_id")).limit(k)
    order = Window.orderBy(F.desc("screenings"), F.asc("film_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "film_id", "title", "screenings"
    )


def studio_genre_cost_matrix(films: DataFrame, studios: DataFrame, genres: DataFrame) -> DataFrame:
    """Films, costed films, total and truncated average cost per (studio, genre) in use."""
    cells = films.groupBy("studio_id", "genre_id").agg(
        F.count(F.lit(1)).alias("films"),
        F.count("cost").alias("costed"),
        F.sum(as_exact("cost")).alias("total"),
    )
    studio_names = studios.groupBy("studio_id").agg(F.min("studio_name").alias("studio_name"))
    genre_names = genres.groupBy("genre_id").agg(F.min("genre_name").alias("genre_name"))
    total = F.coalesce(F.col("total"), F.lit(0).cast("decimal(38,0)"))
    return (
        cells.join(F.broadcast(studio_names), "studio_id", "left")
        .join(F.broadcast(genre_names), "genre_id", "left")
        .select(
            "studio_id",
            "genre_id",
            "studio_name",
            "genre_name",
            F.col("films").cast("long"),
            F.col("costed").cast("long"),
            total.cast("long").alias("total_cost"),
            tdiv(total, F.col("costed")).cast("long").alias("avg_cost"),
        )
    )


def dish_suggestions(baskets: DataFrame, restaurants: DataFrame, menu_entries: DataFrame, k: int = 3) -> DataFrame:
    """For every food on a menu, the ``k`` others that most often lie in the same basket.

    Pairs are counted per restaurant before menus are looked up, so a restaurant
    with many baskets is reduced where its baskets are read.  A food's pair with
    itself counts the baskets that hold it.
    """
    foods = F.array_distinct(F.transform("lines", lambda line: line["food_id"]))
    pairs = (
        baskets.select("restaurant_id", foods.alias("foods"))
        .select("restaurant_id", "foods", F.explode("foods").alias("food_id"))
        .select("restaurant_id", "food_id", F.explode("foods").alias("suggested_food_id"))
        .groupBy("restaurant_id", "food_id", "suggested_food_id").agg(F.count("*").alias("n"))
    )
    listed = food_entries(menu_entries).select("menu_id", "food_id")
    together = (
        pairs.join(restaurants.select("restaurant_id", "menu_id"), "restaurant_id")
        .groupBy("menu_id", "food_id", "suggested_food_id").agg(F.sum("n").alias("together"))
        .join(listed, ["menu_id", "food_id"], "left_semi")
        .join(listed.withColumnRenamed("food_id", "suggested_food_id"), ["menu_id", "suggested_food_id"], "left_semi")
    )
    food = Window.partitionBy("menu_id", "food_id")
    own = F.max(F.when(F.col("food_id") == F.col("suggested_food_id"), F.col("together"))).over(food)
    best = food.orderBy(F.desc("together"), "suggested_food_id")
    return (
        together.withColumn("share", F.col("together") / own)
        .where("food_id != suggested_food_id")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("menu_id", "food_id", "rank", "suggested_food_id", "together", "share")
    )
