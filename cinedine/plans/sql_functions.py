"""The catalogue in Spark SQL: table views and a parameterised table function.

``register_catalogue`` names every table as a temporary view and defines
``films_by_actor_genre(actor, genre)``, a SQL table function returning the
title, cost and studio id of the actor's films in the genre.  Being a SQL
function, its body is inlined into the calling query, so Catalyst prunes and
pushes filters through it like any other subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinedine.sources.catalogue import TABLE_NAMES, read_table

FILMS_BY_ACTOR_GENRE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION films_by_actor_genre(actor STRING, genre STRING)
RETURNS TABLE (title STRING, cost BIGINT, studio_id BIGINT)
RETURN
  SELECT f.title, f.cost, f.studio_id
  FROM actors a
  JOIN roles r ON r.actor_id = a.actor_id
  JOIN films f ON f.film_id = r.film_id
  JOIN genres g ON g.genre_id = f.genre_id
  WHERE a.actor_name = actor AND g.genre_name = genre
"""


def register_catalogue(spark: SparkSession, base: str) -> None:
    """Register the tables of ``base`` as temporary views and the table function."""
    for name in TABLE_NAMES:
        read_table(spark, base, name).createOrReplaceTempView(name)
    spark.sql(FILMS_BY_ACTOR_GENRE_FUNCTION)


def registration_actor_films(spark: SparkSession, base: str) -> DataFrame:
    """For every film registration, the films its actor already has in the requested genre."""
    register_catalogue(spark, base)
    return spark.sql("""
        SELECT r.seq, found.* FROM
        (SELECT DISTINCT seq, film.actor_name, film.genre_name FROM requests WHERE kind = 'film') r,
        LATERAL films_by_actor_genre(r.actor_name, r.genre_name) found
    """)


REGISTRATION_ACTOR_FILMS_SQL = """
WITH r AS (SELECT DISTINCT seq, film.actor_name AS actor_name, film.genre_name AS genre_name FROM requests WHERE kind = 'film')
SELECT r.seq, f.title, f.cost, f.studio_id
FROM r JOIN actors a ON a.actor_name = r.actor_name JOIN roles o ON o.actor_id = a.actor_id
JOIN films f ON f.film_id = o.film_id JOIN genres g ON g.genre_id = f.genre_id AND g.genre_name = r.genre_name
"""


def films_by_actor_genre_sql(spark: SparkSession, base: str, actor_id: int = 1_000_000, genre: str = "Drama") -> DataFrame:
    """Call the table function for one actor's stored name and one genre."""
    register_catalogue(spark, base)
    return spark.sql(
        "SELECT * FROM films_by_actor_genre("
        "(SELECT actor_name FROM actors WHERE actor_id = :actor_id), :genre)",
        args={"actor_id": actor_id, "genre": genre},
    )
