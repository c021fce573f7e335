"""The SQL table function returns what the DataFrame operator returns."""

from __future__ import annotations

from cinedine.plans.reports import films_by_actor_genre
from cinedine.plans.sql_functions import films_by_actor_genre_sql
from tests.oracle import data_dir, normalised


def test_table_function_equals_operator(spark):
    for scale in ("sf0.01", "odd"):
        base = data_dir(scale)
        assert normalised(films_by_actor_genre_sql(spark, base).collect()) == normalised(
            films_by_actor_genre(spark, base).collect()
        )
