"""Report jobs over the film catalogue and the menus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedine.operators import reports as ops
from cinedine.sources.catalogue import Catalogue

# Report constants: the actor and restaurant the reports are run for, the
# report dates and the thresholds.
REPORTED_ACTOR_ID = 1_000_000
REPORTED_RESTAURANT_ID = 1_000_000
PRICE_LIST_RESTAURANT_ID = 1_000_003
SHARE_MONTH, SHARE_COST, SHARE_START, SHARE_END = 1, 80_000, "1950-01-01", "2018-12-21"
SIMILAR_MAX_STUDIOS, SIMILAR_MAX_AVG, SIMILAR_MIN_SCREENINGS = 3, 3_000_000, 1
COVERAGE_DAY = "2016-11-07"
GENRE_NAME = "Drama"
PEOPLE_GENDER, PEOPLE_AGE, AS_OF = "no", 25, "2026-12-31"


def actor_name_of(cat: Catalogue, actor_id: int) -> Column:
    """The stored name of one actor, as a lazy scalar subquery."""
    return cat.actors.where(F.col("actor_id") == actor_id).select("actor_name").scalar()


def genre_studio_avg_cost(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.genre_studio_avg_cost(cat.films, cat.genres, cat.studios)


GENRE_STUDIO_AVG_COST_SQL = """
SELECT g.genre_id, g.genre_name, s.studio_id, s.studio_name,
       CAST(CASE WHEN p.costed > 0 THEN p.total // p.costed END AS BIGINT) AS avg_cost,
       CAST(CASE WHEN p.costed > 0 THEN 0 ELSE -2 END AS INTEGER) AS status
FROM genres g CROSS JOIN studios s
LEFT JOIN (SELECT genre_id, studio_id, SUM(CAST(cost AS HUGEINT)) AS total, COUNT(cost) AS costed
           FROM films WHERE genre_id IS NOT NULL AND studio_id IS NOT NULL
           GROUP BY genre_id, studio_id) p
  ON p.genre_id = g.genre_id AND p.studio_id = s.studio_id
"""


def cheap_film_share(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.cheap_film_share(
        cat.films, cat.roles, cat.actors, cat.screenings,
        SHARE_MONTH, SHARE_COST, SHARE_START, SHARE_END,
    )


CHEAP_FILM_SHARE_SQL = """
WITH f AS (
  SELECT film_id, cost FROM films
  WHERE film_id IN (SELECT film_id FROM screenings
                    WHERE screening_date BETWEEN DATE '1950-01-01' AND DATE '2018-12-21')
    AND film_id IN (SELECT r.film_id FROM roles r JOIN actors a ON r.actor_id = a.actor_id
                    WHERE month(a.birth_date) = 1))
SELECT CAST(count(*) AS BIGINT) AS films_total,
       CAST(count(*) FILTER (WHERE cost < 80000) AS BIGINT) AS cheap_films,
       CASE WHEN count(*) > 0
            THEN 100.0 * CAST(count(*) FILTER (WHERE cost < 80000) AS DOUBLE) / count(*) END
         AS share
FROM f
"""


def actor_other_films_avg(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.actor_other_film_averages(cat.roles, cat.films)


_ROLE_FILMS_CTE = """
rf AS (SELECT DISTINCT r.actor_id, r.film_id, f.cost, f.studio_id, f.genre_id
       FROM roles r JOIN films f ON r.film_id = f.film_id),
t AS (SELECT CAST(COALESCE(SUM(cost), 0) AS HUGEINT) AS all_sum,
             CAST(COUNT(cost) AS HUGEINT) AS all_count FROM films),
a AS (SELECT actor_id, CAST(COUNT(*) AS HUGEINT) AS k, CAST(COALESCE(SUM(cost), 0) AS HUGEINT) AS own_sum,
             CAST(COUNT(cost) AS HUGEINT) AS own_count
      FROM rf GROUP BY actor_id)
"""

ACTOR_OTHER_FILMS_AVG_SQL = f"""
WITH {_ROLE_FILMS_CTE}
SELECT actor_id,
       CAST(CASE WHEN k * all_count - own_count <> 0
                 THEN (k * all_sum - own_sum) // (k * all_count - own_count) END AS BIGINT) AS pairwise,
       CAST(CASE WHEN all_count - own_count <> 0
                 THEN (all_sum - own_sum) // (all_count - own_count) END AS BIGINT) AS complement
FROM a CROSS JOIN t
"""


def actor_cheapest_films(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.actor_cheapest_films(cat.roles, cat.films)


ACTOR_CHEAPEST_FILMS_SQL = """
WITH rf AS (SELECT DISTINCT r.actor_id, r.film_id, f.cost
            FROM roles r JOIN films f ON r.film_id = f.film_id WHERE f.cost IS NOT NULL)
SELECT actor_id, film_id, cost FROM rf
QUALIFY cost = min(cost) OVER (PARTITION BY actor_id)
"""


def _similar(spark: SparkSession, base: str, others: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.similar_actors(
        cat.actors, cat.roles, cat.films, cat.screenings,
        actor_name_of(cat, REPORTED_ACTOR_ID),
        SIMILAR_MAX_STUDIOS, SIMILAR_MAX_AVG, SIMILAR_MIN_SCREENINGS, others,
    )


def similar_actors(spark: SparkSession, base: str) -> DataFrame:
    return _similar(spark, base, "pairwise")


def similar_actors_complement(spark: SparkSession, base: str) -> DataFrame:
    return _similar(spark, base, "complement")


def _similar_sql(avg_expr: str, divisor: str) -> str:
    return f"""
WITH {_ROLE_FILMS_CTE},
named AS (SELECT actor_id FROM actors
          WHERE actor_name = (SELECT actor_name FROM actors WHERE actor_id = 1000000)),
g AS (SELECT DISTINCT genre_id FROM rf
      WHERE actor_id IN (SELECT actor_id FROM named) AND genre_id IS NOT NULL),
cand AS (SELECT DISTINCT actor_id FROM rf WHERE genre_id IN (SELECT genre_id FROM g)),
st AS (SELECT actor_id FROM rf GROUP BY actor_id HAVING count(DISTINCT studio_id) < 3),
av AS (SELECT actor_id FROM a CROSS JOIN t WHERE {divisor} <> 0 AND {avg_expr} < 3000000),
ch AS (SELECT actor_id, film_id FROM rf WHERE cost IS NOT NULL
       QUALIFY cost = min(cost) OVER (PARTITION BY actor_id)),
sc AS (SELECT ch.actor_id FROM ch JOIN screenings s ON s.film_id = ch.film_id
       GROUP BY ch.actor_id HAVING count(DISTINCT s.screening_id) > 1)
SELECT actor_id FROM cand
WHERE actor_id IN (SELECT actor_id FROM st)
  AND actor_id IN (SELECT actor_id FROM av)
  AND actor_id IN (SELECT actor_id FROM sc)
"""


SIMILAR_ACTORS_SQL = _similar_sql(
    "(k * all_sum - own_sum) // (k * all_count - own_count)", "k * all_count - own_count"
)
SIMILAR_ACTORS_COMPLEMENT_SQL = _similar_sql(
    "(all_sum - own_sum) // (all_count - own_count)", "all_count - own_count"
)


def least_screened_films(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.least_screened_films(cat.films, cat.screenings, COVERAGE_DAY, "all_time")


def least_screened_films_on_date(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.least_screened_films(cat.films, cat.screenings, COVERAGE_DAY, "on_date")


def _least_sql(count_filter: str) -> str:
    return f"""
WITH cov AS (
  SELECT (SELECT count(*) FROM films)
       = (SELECT count(*) FROM films WHERE film_id IN
           (SELECT film_id FROM screenings WHERE screening_date = DATE '2016-11-07')) AS covered),
n AS (SELECT film_id, count(DISTINCT screening_id) AS n FROM screenings {count_filter} GROUP BY film_id),
c AS (SELECT f.film_id, f.title, f.cost, COALESCE(n.n, 0) AS n FROM films f LEFT JOIN n USING (film_id)),
tied AS (SELECT * FROM c WHERE n = (SELECT min(n) FROM c)),
av AS (SELECT CAST(CASE WHEN count(cost) > 0 THEN sum(CAST(cost AS HUGEINT)) // count(cost) END AS BIGINT)
         AS avg_cost FROM tied)
SELECT film_id, title, (SELECT avg_cost FROM av) AS avg_cost, CAST(0 AS INTEGER) AS status
FROM tied WHERE (SELECT covered FROM cov)
UNION ALL
SELECT CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(-1 AS INTEGER)
WHERE NOT (SELECT covered FROM cov)
"""


LEAST_SCREENED_FILMS_SQL = _least_sql("")
LEAST_SCREENED_FILMS_ON_DATE_SQL = _least_sql("WHERE screening_date = DATE '2016-11-07'")


def films_by_actor_genre(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.films_by_actor_genre(
        cat.actors, cat.roles, cat.films, cat.genres,
        actor_name_of(cat, REPORTED_ACTOR_ID), GENRE_NAME,
    )


FILMS_BY_ACTOR_GENRE_SQL = """
SELECT f.title, f.cost, f.studio_id
FROM actors a
JOIN roles r ON r.actor_id = a.actor_id
JOIN films f ON f.film_id = r.film_id
JOIN genres g ON g.genre_id = f.genre_id
WHERE a.actor_name = (SELECT actor_name FROM actors WHERE actor_id = 1000000)
  AND g.genre_name = 'Drama'
"""


def youngest_eligible_actors(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.youngest_eligible_actors(cat.actors, cat.roles, cat.films)


YOUNGEST_ELIGIBLE_ACTORS_SQL = """
WITH rr AS (SELECT DISTINCT actor_id, film_id FROM roles),
pa AS (SELECT rr.actor_id, count(*) AS films, COALESCE(sum(f.cost), 0) AS total_cost
       FROM rr LEFT JOIN films f ON f.film_id = rr.film_id GROUP BY rr.actor_id),
e AS (SELECT a.actor_id, a.actor_name, a.birth_date,
             COALESCE(pa.films, 0) AS films, COALESCE(pa.total_cost, 0) AS total_cost
      FROM actors a LEFT JOIN pa ON pa.actor_id = a.actor_id
      WHERE COALESCE(pa.films, 0) < 20 AND COALESCE(pa.total_cost, 0) < 5000000)
SELECT CAST(row_number() OVER (ORDER BY birth_date DESC NULLS LAST, actor_id) AS INTEGER) AS rank,
       actor_id, actor_name, birth_date, CAST(films AS BIGINT) AS films,
       CAST(total_cost AS BIGINT) AS total_cost
FROM e ORDER BY rank LIMIT 3
"""


def people_older_than(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.people_older_than(cat.people, PEOPLE_GENDER, PEOPLE_AGE, AS_OF)


PEOPLE_OLDER_THAN_SQL = """
SELECT person_id, person_name FROM people
WHERE gender = 'no' AND year(DATE '2026-12-31') - year(birth_date) > 25
"""


def restaurant_drink_prices(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.restaurant_drink_prices(cat.restaurants, cat.menu_entries, PRICE_LIST_RESTAURANT_ID)


RESTAURANT_DRINK_PRICES_SQL = """
SELECT m.entry_id, m.entry_name, m.price, r.restaurant_name
FROM menu_entries m JOIN restaurants r ON m.menu_id = r.menu_id
WHERE r.restaurant_id = 1000003 AND m.kind = 'drink'
"""
