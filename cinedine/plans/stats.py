"""Statistics jobs: per film, actor, day, basket, menu and person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinedine.operators import stats as ops
from cinedine.sources.catalogue import Catalogue

AS_OF = "2026-12-31"
MIN_PER_DAY, MAX_PER_DAY = 1, 10
QUOTA, QUOTA_YEARS = 50, 2
TOP_K = 100


def popularity_tier_counts(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.popularity_tier_counts(cat.films, cat.screenings)


_SCORES_CTE = """
n AS (SELECT film_id, count(DISTINCT screening_id) AS n FROM screenings GROUP BY film_id),
sc AS (SELECT f.film_id, COALESCE(n.n, 0) AS screenings,
              CASE WHEN COALESCE(n.n, 0) <= 2 THEN 1 WHEN COALESCE(n.n, 0) = 3 THEN 2
                   WHEN COALESCE(n.n, 0) <= 5 THEN 3 WHEN COALESCE(n.n, 0) = 6 THEN 4 ELSE 5 END AS popularity
       FROM films f LEFT JOIN n USING (film_id))
"""

POPULARITY_TIER_COUNTS_SQL = f"""
WITH {_SCORES_CTE}
SELECT CAST(t.popularity AS INTEGER) AS popularity, CAST(count(sc.film_id) AS BIGINT) AS films,
       CAST(COALESCE(sum(sc.screenings), 0) AS BIGINT) AS screenings
FROM (SELECT unnest(range(1, 6)) AS popularity) t LEFT JOIN sc USING (popularity)
GROUP BY t.popularity
"""


def film_cast_sizes(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.film_cast_sizes(cat.films, cat.roles, cat.actors)


FILM_CAST_SIZES_SQL = """
WITH rr AS (SELECT DISTINCT actor_id, film_id FROM roles),
c AS (SELECT film_id, count(*) AS cast_size,
             count(*) FILTER (WHERE actor_id IN (SELECT actor_id FROM actors)) AS known_actors
      FROM rr GROUP BY film_id)
SELECT f.film_id, CAST(COALESCE(c.cast_size, 0) AS BIGINT) AS cast_size,
       CAST(COALESCE(c.known_actors, 0) AS BIGINT) AS known_actors
FROM films f LEFT JOIN c USING (film_id)
"""


def film_screening_counts(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.film_screening_counts(cat.films, cat.screenings)


FILM_SCREENING_COUNTS_SQL = """
WITH c AS (SELECT film_id, count(DISTINCT screening_id) AS screenings,
                  count(DISTINCT screening_date) AS days,
                  min(screening_date) AS first_date, max(screening_date) AS last_date
           FROM screenings GROUP BY film_id)
SELECT f.film_id, CAST(COALESCE(c.screenings, 0) AS BIGINT) AS screenings,
       CAST(COALESCE(c.days, 0) AS BIGINT) AS days, c.first_date, c.last_date
FROM films f LEFT JOIN c USING (film_id)
"""


def screenings_per_day(spark: SparkSession, base: str) -> DataFrame:
    return ops.screenings_per_day(Catalogue(spark, base).screenings)


SCREENINGS_PER_DAY_SQL = """
SELECT screening_date, CAST(count(DISTINCT screening_id) AS BIGINT) AS screenings,
       CAST(count(DISTINCT film_id) AS BIGINT) AS films
FROM screenings WHERE screening_date IS NOT NULL GROUP BY screening_date
"""


def actor_cost_totals(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.actor_cost_totals(cat.actors, cat.roles, cat.films)


ACTOR_COST_TOTALS_SQL = """
WITH rf AS (SELECT DISTINCT r.actor_id, r.film_id, f.cost FROM roles r JOIN films f USING (film_id)),
p AS (SELECT actor_id, count(*) AS films, count(cost) AS costed, sum(CAST(cost AS HUGEINT)) AS total
      FROM rf GROUP BY actor_id)
SELECT a.actor_id, CAST(COALESCE(p.films, 0) AS BIGINT) AS films,
       CAST(COALESCE(p.costed, 0) AS BIGINT) AS costed,
       CAST(COALESCE(p.total, 0) AS BIGINT) AS total_cost,
       CAST(CASE WHEN p.costed > 0 THEN p.total // p.costed END AS BIGINT) AS avg_cost
FROM actors a LEFT JOIN p USING (actor_id)
"""


def actor_studio_counts(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.actor_studio_counts(cat.roles, cat.films)


ACTOR_STUDIO_COUNTS_SQL = """
SELECT r.actor_id, CAST(count(DISTINCT f.studio_id) AS BIGINT) AS studios,
       CAST(count(DISTINCT f.genre_id) AS BIGINT) AS genres
FROM roles r JOIN films f USING (film_id) GROUP BY r.actor_id
"""


def day_screening_coverage(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.day_screening_coverage(cat.screenings, cat.films)


DAY_SCREENING_COVERAGE_SQL = """
WITH d AS (SELECT screening_date,
                  count(DISTINCT film_id) FILTER (WHERE film_id IN (SELECT film_id FROM films)) AS films_screened
           FROM screenings WHERE screening_date IS NOT NULL GROUP BY screening_date),
t AS (SELECT count(*) AS films_total FROM films)
SELECT screening_date, CAST(films_screened AS BIGINT) AS films_screened,
       CAST(films_total AS BIGINT) AS films_total, films_screened = films_total AS all_covered
FROM d CROSS JOIN t
"""


def basket_totals(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.basket_totals(cat.baskets, cat.restaurants, cat.menu_entries)


_BASKET_LINES_CTE = """
bl AS (SELECT b.basket_id, b.person_id, b.restaurant_id, u.line.food_id AS food_id,
              u.line.quantity AS quantity
       FROM baskets b, (SELECT unnest(b.lines) AS line) u),
food AS (SELECT DISTINCT menu_id, entry_id AS food_id, price, stock FROM menu_entries WHERE kind = 'food')
"""

BASKET_TOTALS_SQL = f"""
WITH {_BASKET_LINES_CTE},
pl AS (SELECT bl.basket_id, bl.quantity, fd.price
       FROM bl LEFT JOIN restaurants r ON r.restaurant_id = bl.restaurant_id
       LEFT JOIN food fd ON fd.menu_id = r.menu_id AND fd.food_id = bl.food_id AND fd.price IS NOT NULL),
agg AS (SELECT basket_id, count(price) AS n_priced, sum(CAST(quantity AS HUGEINT) * price) AS total,
               sum(quantity) AS items
        FROM pl GROUP BY basket_id)
SELECT b.basket_id, CAST(len(b.lines) AS INTEGER) AS lines, CAST(COALESCE(a.items, 0) AS BIGINT) AS items,
       CAST(COALESCE(a.total, 0) AS BIGINT) AS total, COALESCE(a.n_priced, 0) = len(b.lines) AS all_priced
FROM baskets b LEFT JOIN agg a USING (basket_id)
"""


def menu_stock_demand(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.menu_stock_demand(cat.baskets, cat.restaurants, cat.menu_entries)


MENU_STOCK_DEMAND_SQL = f"""
WITH {_BASKET_LINES_CTE},
dm AS (SELECT r.menu_id, bl.food_id, sum(bl.quantity) AS demand
       FROM bl JOIN restaurants r ON r.restaurant_id = bl.restaurant_id
       WHERE r.menu_id IS NOT NULL GROUP BY r.menu_id, bl.food_id)
SELECT f.menu_id, f.food_id, f.stock, CAST(COALESCE(dm.demand, 0) AS BIGINT) AS demand,
       CAST(CASE WHEN f.stock IS NULL THEN NULL
                 WHEN COALESCE(dm.demand, 0) > f.stock THEN COALESCE(dm.demand, 0) - f.stock
                 ELSE 0 END AS BIGINT) AS shortfall
FROM food f LEFT JOIN dm ON dm.menu_id = f.menu_id AND dm.food_id = f.food_id
"""


def person_ages(spark: SparkSession, base: str) -> DataFrame:
    return ops.person_ages(Catalogue(spark, base).people, AS_OF)


PERSON_AGES_SQL = """
SELECT person_id, CAST(year(DATE '2026-12-31') - year(birth_date) AS INTEGER) AS year_age,
       CAST(date_sub('year', CASE WHEN month(birth_date) = 2 AND day(birth_date) = 29
                                  THEN birth_date + INTERVAL 1 DAY ELSE birth_date END,
                     DATE '2026-12-31') AS INTEGER) AS exact_age
FROM people
"""


def restaurant_menu_sharing(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.restaurant_menu_sharing(cat.restaurants, cat.menu_entries)


RESTAURANT_MENU_SHARING_SQL = """
WITH m AS (SELECT menu_id FROM restaurants WHERE menu_id IS NOT NULL
           UNION SELECT menu_id FROM menu_entries WHERE menu_id IS NOT NULL)
SELECT m.menu_id,
       CAST((SELECT count(*) FROM restaurants r WHERE r.menu_id = m.menu_id) AS BIGINT) AS restaurants,
       CAST((SELECT count(DISTINCT restaurant_name) FROM restaurants r WHERE r.menu_id = m.menu_id) AS BIGINT)
         AS names,
       CAST((SELECT count(*) FROM menu_entries e WHERE e.menu_id = m.menu_id AND e.kind = 'food') AS BIGINT)
         AS foods,
       CAST((SELECT count(*) FROM menu_entries e WHERE e.menu_id = m.menu_id AND e.kind = 'drink') AS BIGINT)
         AS drinks
FROM m
"""


def client_basket_status(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.client_basket_status(cat.people, cat.baskets)


CLIENT_BASKET_STATUS_SQL = """
WITH o AS (SELECT person_id, count(*) AS baskets,
                  sum((SELECT COALESCE(sum(x.quantity), 0) FROM (SELECT unnest(lines) AS x))) AS items
           FROM baskets GROUP BY person_id)
SELECT p.person_id, p.user_name IS NOT NULL AS is_client, CAST(COALESCE(o.baskets, 0) AS BIGINT) AS baskets,
       CAST(COALESCE(o.items, 0) AS BIGINT) AS items
FROM people p LEFT JOIN o USING (person_id)
"""


def daily_guard_violations(spark: SparkSession, base: str) -> DataFrame:
    return ops.daily_guard_violations(Catalogue(spark, base).screenings, MIN_PER_DAY, MAX_PER_DAY)


DAILY_GUARD_VIOLATIONS_SQL = """
WITH d AS (SELECT screening_date, count(DISTINCT screening_id) AS screenings
           FROM screenings WHERE screening_date IS NOT NULL GROUP BY screening_date)
SELECT screening_date, CAST(screenings AS BIGINT) AS screenings,
       CASE WHEN screenings > 10 THEN 'over' ELSE 'at_minimum' END AS kind
FROM d WHERE screenings > 10 OR screenings = 1
"""


def studio_genre_recent_quota(spark: SparkSession, base: str) -> DataFrame:
    return ops.studio_genre_recent_quota(Catalogue(spark, base).films, AS_OF, QUOTA, QUOTA_YEARS)


STUDIO_GENRE_RECENT_QUOTA_SQL = """
SELECT studio_id, genre_id, CAST(count(DISTINCT film_id) AS BIGINT) AS recent,
       count(DISTINCT film_id) > 50 AS over_quota
FROM films
WHERE studio_id IS NOT NULL AND genre_id IS NOT NULL AND release_year > year(DATE '2026-12-31') - 2
GROUP BY studio_id, genre_id
"""


def top_screened_films(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.top_screened_films(cat.screenings, cat.films, TOP_K)


TOP_SCREENED_FILMS_SQL = """
WITH n AS (SELECT film_id, count(DISTINCT screening_id) AS n FROM screenings GROUP BY film_id),
c AS (SELECT f.film_id, f.title, COALESCE(n.n, 0) AS screenings FROM films f LEFT JOIN n USING (film_id))
SELECT CAST(row_number() OVER (ORDER BY screenings DESC, film_id) AS INTEGER) AS rank, film_id, title,
       CAST(screenings AS BIGINT) AS screenings
FROM c ORDER BY rank LIMIT 100
"""


def studio_genre_cost_matrix(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.studio_genre_cost_matrix(cat.films, cat.studios, cat.genres)


STUDIO_GENRE_COST_MATRIX_SQL = """
WITH c AS (SELECT studio_id, genre_id, count(*) AS films, count(cost) AS costed,
                  sum(CAST(cost AS HUGEINT)) AS total
           FROM films GROUP BY studio_id, genre_id)
SELECT c.studio_id, c.genre_id, s.studio_name, g.genre_name, CAST(c.films AS BIGINT) AS films,
       CAST(c.costed AS BIGINT) AS costed, CAST(COALESCE(c.total, 0) AS BIGINT) AS total_cost,
       CAST(CASE WHEN c.costed > 0 THEN c.total // c.costed END AS BIGINT) AS avg_cost
FROM c LEFT JOIN studios s ON s.studio_id = c.studio_id LEFT JOIN genres g ON g.genre_id = c.genre_id
"""


def dish_suggestions(spark: SparkSession, base: str) -> DataFrame:
    """The three dishes most often ordered together with each dish of a menu."""
    cat = Catalogue(spark, base)
    return ops.dish_suggestions(cat.baskets, cat.restaurants, cat.menu_entries)


DISH_SUGGESTIONS_SQL = """
WITH f AS (SELECT DISTINCT menu_id, entry_id AS food_id FROM menu_entries WHERE kind = 'food'),
b AS (SELECT DISTINCT x.basket_id, r.menu_id, x.food_id
      FROM (SELECT basket_id, restaurant_id, unnest(lines).food_id AS food_id FROM baskets) x
      JOIN restaurants r ON r.restaurant_id = x.restaurant_id
      JOIN f ON f.menu_id = r.menu_id AND f.food_id = x.food_id),
n AS (SELECT menu_id, food_id, count(*) AS baskets FROM b GROUP BY ALL),
p AS (SELECT a.menu_id, a.food_id, o.food_id AS suggested_food_id, count(*) AS together
      FROM b a JOIN b o ON o.basket_id = a.basket_id AND o.food_id <> a.food_id GROUP BY ALL)
SELECT p.menu_id, p.food_id,
       CAST(row_number() OVER (PARTITION BY p.menu_id, p.food_id ORDER BY together DESC, suggested_food_id) AS INTEGER)
         AS rank,
       suggested_food_id, together, together / n.baskets AS share
FROM p JOIN n ON n.menu_id = p.menu_id AND n.food_id = p.food_id
QUALIFY rank <= 3
"""
