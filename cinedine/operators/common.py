"""Building blocks shared by several operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A task that tells this many rows apart in memory needs a few hundred MB at most.
ROWS_PER_TASK = 1 << 19
# To more tasks than this (``spark.shuffle.sort.bypassMergeThreshold``), Spark deals rows by
# sorting all that one task has read, in memory: gigabytes when files are well compressed.
MOST_TASKS = 200


def dealt_by(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt by ``keys`` to ever more tasks while a table grows, as :func:`tasks_for` says.

    The number of shuffle partitions is a setting that stays as it is while a table
    grows, so counting distinct values in them takes ever more memory.  Rows with
    equal keys meet in one task: choose keys that no large share of the rows has in common.
    """
    return rows.repartition(tasks or tasks_for(rows), *keys)


def tasks_for(rows: DataFrame) -> int:
    """How many tasks hold ``rows`` at ``ROWS_PER_TASK`` each, but no more than ``MOST_TASKS``.

    A stored table is counted from its metadata.
    """
    return min(MOST_TASKS, max(1, -(-rows.count() // ROWS_PER_TASK)))


def screening_counts(screenings: DataFrame, name: str = "screenings") -> DataFrame:
    """Distinct screening ids per film_id (films absent from films included).

    Rows are dealt by screening, so a film holding a large share of them is
    spread over many tasks before its count is merged from partial counts.
    """
    return dealt_by(screenings, "screening_id").groupBy("film_id").agg(F.count_distinct("screening_id").alias(name))


def unique_roles(roles: DataFrame) -> DataFrame:
    """Roles counted once per (actor_id, film_id)."""
    return roles.select("actor_id", "film_id").dropDuplicates(["actor_id", "film_id"])


def roles_in_catalogue(roles: DataFrame, films: DataFrame, *film_columns: str) -> DataFrame:
    """Distinct roles whose film is present in films, with the listed film columns."""
    return unique_roles(roles).join(films.select("film_id", *film_columns), "film_id", "inner")


def unique_seq(df: DataFrame) -> DataFrame:
    """One row per seq, for feeds whose replayed rows are exact copies of a seq."""
    return df.dropDuplicates(["seq"])


def screening_requests(requests: DataFrame) -> DataFrame:
    """Screening change requests, replays once, with the payload flattened."""
    return (
        unique_seq(requests.where(F.col("kind") == "screening"))
        .select(
            "seq",
            F.col("screening.op").alias("op"),
            F.col("screening.screening_id").alias("screening_id"),
            F.col("screening.film_id").alias("film_id"),
            F.col("screening.screening_date").alias("screening_date"),
        )
    )


def food_entries(menu_entries: DataFrame) -> DataFrame:
    """Food rows of the menus, one per (menu_id, entry_id) as food_id."""
    return (
        menu_entries.where(F.col("kind") == "food")
        .dropDuplicates(["menu_id", "entry_id"])
        .select("menu_id", F.col("entry_id").alias("food_id"), "price", "stock")
    )


def basket_lines(baskets: DataFrame) -> DataFrame:
    """One row per basket line, with its position; empty baskets give none."""
    return baskets.select(
        "basket_id",
        "person_id",
        "restaurant_id",
        F.posexplode("lines").alias("line_no", "line"),
    ).select(
        "basket_id",
        "person_id",
        "restaurant_id",
        "line_no",
        F.col("line.food_id").alias("food_id"),
        F.col("line.quantity").alias("quantity"),
    )
