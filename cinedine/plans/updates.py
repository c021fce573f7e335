"""Bulk update and change-feed jobs.

Each job returns its report.  Given ``out``, it also writes the new snapshot
there (never over its input) and returns the same report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinedine.operators import changes, updates
from cinedine.operators.tables import add_column, in_range
from cinedine.plans.reports import REPORTED_RESTAURANT_ID
from cinedine.sources.catalogue import SCHEMAS, Catalogue
from cinedine.sources.snapshots import cut_lineage, write_snapshot, write_together
from cinedine.streaming.runtime import path_exists

CAST_LIMIT, RAISE_PCT = 5, 5
RAISED_AT = "2026-12-31 00:00:00"
PRICE_LIMIT = 1000
DELETED_DRINK_VOLUME = 1000


def _restaurant_name(cat: Catalogue, restaurant_id: int):
    return cat.restaurants.where(F.col("restaurant_id") == restaurant_id).select("restaurant_name").scalar()


def raise_cost_by_cast_size(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raise by 5 % the cost of films with more than 5 distinct actors."""
    cat = Catalogue(spark, base)
    if out:
        write_snapshot(updates.films_after_cost_raise(cat.films, cat.roles, CAST_LIMIT, RAISE_PCT),
                       os.path.join(out, "films.parquet"))
    return updates.raise_cost_by_cast_size(cat.films, cat.roles, CAST_LIMIT, RAISE_PCT)


RAISE_COST_BY_CAST_SIZE_SQL = """
WITH c AS (SELECT film_id, count(DISTINCT actor_id) AS n FROM roles GROUP BY film_id)
SELECT f.film_id, CAST(COALESCE(c.n, 0) AS BIGINT) AS cast_size, f.cost AS old_cost,
       CASE WHEN COALESCE(c.n, 0) > 5 THEN CAST(CAST(f.cost AS HUGEINT) * 105 // 100 AS BIGINT)
            ELSE f.cost END AS new_cost
FROM films f LEFT JOIN c USING (film_id)
"""


def raise_costs_logged(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Raise film costs by cast size and log every film that is updated.

    Given ``out``, the raised films and the whole cost log are written there.
    """
    cat = Catalogue(spark, base)
    log = updates.cost_raise_log(cat.films, cat.roles, cat.film_changes, RAISED_AT, CAST_LIMIT, RAISE_PCT)
    if out:
        log = cut_lineage(log)
        films = updates.films_after_cost_raise(cat.films, cat.roles, CAST_LIMIT, RAISE_PCT)
        whole = changes.audit_cost_changes(cat.film_changes).unionByName(log, allowMissingColumns=True)
        write_together({"films": films, "cost_log": whole}, out)
    return log


RAISE_COSTS_LOGGED_SQL = """
WITH c AS (SELECT film_id FROM roles GROUP BY film_id HAVING count(DISTINCT actor_id) > 5),
r AS (SELECT film_id, title, cost AS old_cost, CAST(CAST(cost AS HUGEINT) * 105 // 100 AS BIGINT) AS new_cost
      FROM films WHERE film_id IN (SELECT film_id FROM c))
SELECT CAST((SELECT count(DISTINCT seq) FROM film_changes WHERE op = 'update') + row_number() OVER (ORDER BY film_id)
            AS BIGINT) AS log_id,
       film_id, title, TIMESTAMP '2026-12-31 00:00:00' AS changed_at,
       CASE WHEN old_cost > new_cost THEN 'koltseg csokkentese' ELSE 'koltseg novelese' END AS action, old_cost, new_cost
FROM r
"""


def merge_duplicate_films(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge films registered more than once into the one registered first."""
    cat = Catalogue(spark, base)
    removed = cut_lineage(updates.duplicate_films(cat.films))
    if out:
        write_together({
            "films": cat.films.join(removed, "film_id", "left_anti"),
            "roles": updates.with_kept_films(cat.roles, removed).distinct(),
            "screenings": updates.with_kept_films(cat.screenings, removed),
        }, out)
    return updates.duplicate_film_report(removed, cat.roles, cat.screenings)


MERGE_DUPLICATE_FILMS_SQL = """
WITH f AS (SELECT film_id, min(film_id) OVER (PARTITION BY regexp_replace(trim(lower(title)), ' +', ' ', 'g'),
                                              release_year) AS kept_film_id
           FROM films WHERE title IS NOT NULL AND release_year IS NOT NULL)
SELECT DISTINCT film_id, kept_film_id,
       (SELECT count(DISTINCT actor_id) FROM roles r WHERE r.film_id = f.film_id) AS actors,
       (SELECT count(DISTINCT screening_id) FROM screenings s WHERE s.film_id = f.film_id) AS screenings
FROM f WHERE film_id <> kept_film_id
"""


def film_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Title and cost of every film in the change feed, from when to when."""
    return changes.film_version_history(Catalogue(spark, base).film_changes)


FILM_VERSION_HISTORY_SQL = """
WITH u AS (SELECT DISTINCT * FROM film_changes),
e AS (SELECT *, max(changed_at) OVER w AS valid_from, row_number() OVER w AS k
      FROM u WINDOW w AS (PARTITION BY film_id ORDER BY seq)),
v AS (SELECT film_id, seq, title_after AS title, cost_after AS cost, valid_from,
             lead(valid_from) OVER (PARTITION BY film_id ORDER BY seq) AS valid_to, op, seq AS place
      FROM e
      UNION ALL
      SELECT film_id, NULL, title_before, cost_before, NULL, valid_from, 'before', seq - 0.5
      FROM e WHERE k = 1 AND op <> 'insert')
SELECT film_id, CAST(row_number() OVER (PARTITION BY film_id ORDER BY place) AS INTEGER) AS version,
       seq, title, cost, valid_from, valid_to
FROM v WHERE op <> 'delete'
"""


def score_popularity(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Score every film's popularity from its distinct screenings."""
    cat = Catalogue(spark, base)
    if out:
        write_snapshot(updates.films_after_scoring(cat.films, cat.screenings),
                       os.path.join(out, "films.parquet"))
    return updates.score_popularity(cat.films, cat.screenings)


_TIER = """CAST(CASE WHEN {n} <= 2 THEN 1 WHEN {n} = 3 THEN 2 WHEN {n} <= 5 THEN 3
                     WHEN {n} = 6 THEN 4 ELSE 5 END AS INTEGER)"""

SCORE_POPULARITY_SQL = f"""
WITH n AS (SELECT film_id, count(DISTINCT screening_id) AS n FROM screenings GROUP BY film_id)
SELECT f.film_id, CAST(COALESCE(n.n, 0) AS BIGINT) AS screenings,
       {_TIER.format(n="COALESCE(n.n, 0)")} AS popularity
FROM films f LEFT JOIN n USING (film_id)
"""


def raise_drink_prices(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Add 1 to the drinks below 1000 on the menu of the reported restaurant."""
    cat = Catalogue(spark, base)
    name = _restaurant_name(cat, REPORTED_RESTAURANT_ID)
    if out:
        write_snapshot(
            updates.menu_entries_after_price_raise(cat.restaurants, cat.menu_entries, name, PRICE_LIMIT),
            os.path.join(out, "menu_entries.parquet"),
        )
        write_snapshot(updates.target_menu(cat.restaurants, name), os.path.join(out, "decision.parquet"))
    return updates.raise_drink_prices(cat.restaurants, cat.menu_entries, name, PRICE_LIMIT)


RAISE_DRINK_PRICES_SQL = """
WITH t AS (SELECT CASE WHEN count(DISTINCT menu_id) = 1 THEN min(menu_id) END AS target
           FROM restaurants
           WHERE restaurant_name = (SELECT restaurant_name FROM restaurants WHERE restaurant_id = 1000000)
             AND menu_id IS NOT NULL)
SELECT m.menu_id, m.entry_id, m.price AS old_price,
       CASE WHEN m.menu_id = t.target AND m.price < 1000 THEN m.price + 1 ELSE m.price END AS new_price
FROM menu_entries m CROSS JOIN t WHERE m.kind = 'drink'
"""


def delete_drinks(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Delete every drink sold in one-litre servings, with all its menu entries."""
    cat = Catalogue(spark, base)
    batch = cat.menu_entries.where(
        (F.col("kind") == "drink") & (F.col("volume") == DELETED_DRINK_VOLUME)
    ).select("entry_id")
    remaining = updates.delete_drinks(cat.menu_entries, batch)
    if out:
        write_together({"menu_entries": remaining, "drinks": updates.drink_list(remaining)}, out)
    return remaining


DELETE_DRINKS_SQL = """
SELECT * FROM menu_entries
WHERE NOT (kind = 'drink' AND entry_id IN
           (SELECT entry_id FROM menu_entries WHERE kind = 'drink' AND volume = 1000))
"""


def refresh_popularity(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rescore only the films touched by screening change requests."""
    cat = Catalogue(spark, base)
    if out:
        write_snapshot(updates.films_after_refresh(cat.requests, cat.screenings, cat.films),
                       os.path.join(out, "films.parquet"))
    return updates.refresh_popularity(cat.requests, cat.screenings, cat.films)


REFRESH_POPULARITY_SQL = f"""
WITH r AS (SELECT DISTINCT seq, screening.op AS op, screening.screening_id AS sid,
                  screening.film_id AS film_id
           FROM requests WHERE kind = 'screening'),
t AS (SELECT film_id FROM r WHERE film_id IS NOT NULL
      UNION SELECT s.film_id FROM r JOIN screenings s ON s.screening_id = r.sid
            WHERE r.op IN ('update', 'delete')),
n AS (SELECT film_id, count(DISTINCT screening_id) AS n FROM screenings GROUP BY film_id)
SELECT f.film_id, CAST(COALESCE(n.n, 0) AS BIGINT) AS screenings,
       {_TIER.format(n="COALESCE(n.n, 0)")} AS popularity
FROM films f LEFT JOIN n USING (film_id) WHERE f.film_id IN (SELECT film_id FROM t)
"""


def audit_cost_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """The film cost audit log built from the change feed.

    Given ``out``, the updates that its log doesn't hold yet are appended there
    with the next ids; a feed that is applied again adds nothing.
    """
    feed = Catalogue(spark, base).film_changes
    if out:
        path = os.path.join(out, "cost_log.parquet")
        entries, start = changes.cost_log_entries(feed), 1
        if path_exists(spark, path):
            logged = spark.read.parquet(path)
            entries = entries.join(logged.select("seq"), "seq", "left_anti")
            start = (logged.agg(F.max("log_id")).first()[0] or 0) + 1
        cut_lineage(changes.number_log(entries, start)).write.mode("append").parquet(path)
    return changes.audit_cost_changes(feed)


_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT * FROM film_changes WHERE op = 'update' {extra})
SELECT CAST(row_number() OVER (ORDER BY seq) AS BIGINT) AS log_id, seq, film_id, title_before AS title,
       changed_at, CASE WHEN cost_before > cost_after THEN 'koltseg csokkentese' ELSE 'koltseg novelese' END
         AS action, cost_before AS old_cost, cost_after AS new_cost
FROM u
"""

AUDIT_COST_CHANGES_SQL = _AUDIT_SQL.format(extra="")
AUDIT_COST_CHANGES_CHANGED_ONLY_SQL = _AUDIT_SQL.format(
    extra="AND cost_before IS DISTINCT FROM cost_after"
)


def audit_cost_changes_changed_only(spark: SparkSession, base: str) -> DataFrame:
    """The cost audit log without updates that leave the cost unchanged."""
    return changes.audit_cost_changes(Catalogue(spark, base).film_changes, changed_only=True)


def delete_films(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply the feed's film deletes: detach their log rows, drop the films."""
    cat = Catalogue(spark, base)
    log = changes.detach_deleted_films(changes.audit_cost_changes(cat.film_changes), cat.film_changes)
    if out:
        write_snapshot(changes.films_without_deleted(cat.films, cat.film_changes),
                       os.path.join(out, "films.parquet"))
    return log


DELETE_FILMS_SQL = f"""
WITH log AS ({AUDIT_COST_CHANGES_SQL}),
d AS (SELECT film_id, max(seq) AS dseq FROM film_changes WHERE op = 'delete' GROUP BY film_id)
SELECT log.log_id, log.seq, CASE WHEN d.dseq > log.seq THEN NULL ELSE log.film_id END AS film_id,
       log.title, log.changed_at, log.action, log.old_cost, log.new_cost
FROM log LEFT JOIN d ON d.film_id = log.film_id
"""


def apply_film_changes(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into films."""
    cat = Catalogue(spark, base)
    merged = changes.apply_film_changes(cat.films, cat.film_changes)
    if out:
        write_snapshot(merged, os.path.join(out, "films.parquet"))
    return merged


APPLY_FILM_CHANGES_SQL = """
WITH l AS (SELECT film_id, arg_max(op, seq) AS op, arg_max(struct_pack(t := title_after), seq).t AS title_after,
                  arg_max(struct_pack(c := cost_after), seq).c AS cost_after
           FROM film_changes GROUP BY film_id)
SELECT COALESCE(f.film_id, l.film_id) AS film_id,
       CASE WHEN l.op IS NOT NULL THEN l.title_after ELSE f.title END AS title,
       CASE WHEN l.op IS NOT NULL THEN l.cost_after ELSE f.cost END AS cost,
       f.release_year, f.studio_id, f.genre_id,
       CAST(CASE WHEN f.film_id IS NOT NULL THEN f.popularity ELSE 0 END AS INTEGER) AS popularity
FROM films f FULL JOIN l ON f.film_id = l.film_id
WHERE l.op IS NULL OR l.op <> 'delete'
"""


def dedupe_film_changes(spark: SparkSession, base: str) -> DataFrame:
    """The change feed without replays, late rows flagged."""
    return changes.dedupe_film_changes(Catalogue(spark, base).film_changes)


_LATE_CTE = """
u AS (SELECT DISTINCT * FROM film_changes),
w AS (SELECT *, max(changed_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM u)
"""

DEDUPE_FILM_CHANGES_SQL = f"""
WITH {_LATE_CTE}
SELECT seq, op, changed_at, film_id, title_before, title_after, cost_before, cost_after,
       COALESCE(changed_at < prev, false) AS late
FROM w
"""


def cost_change_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per film: cost increases, decreases and net change in the feed."""
    return changes.cost_change_summary(Catalogue(spark, base).film_changes)


COST_CHANGE_SUMMARY_SQL = """
WITH u AS (SELECT DISTINCT * FROM film_changes WHERE op = 'update'),
e AS (SELECT film_id, min(seq) AS s0, max(seq) AS s1, count(*) AS updates,
             count(*) FILTER (WHERE cost_before > cost_after) AS decreases
      FROM u GROUP BY film_id)
SELECT e.film_id, CAST(e.updates AS BIGINT) AS updates, CAST(e.updates - e.decreases AS BIGINT) AS increases,
       CAST(e.decreases AS BIGINT) AS decreases, a.cost_before AS first_cost, b.cost_after AS last_cost,
       b.cost_after - a.cost_before AS net_change
FROM e JOIN u a ON a.seq = e.s0 JOIN u b ON b.seq = e.s1
"""


def late_changes_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per day of change time: changes, late arrivals and the largest lag."""
    return changes.late_changes_per_day(Catalogue(spark, base).film_changes)


LATE_CHANGES_PER_DAY_SQL = f"""
WITH {_LATE_CTE}
SELECT CAST(changed_at AS DATE) AS change_date, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE changed_at < prev) AS BIGINT) AS late,
       CAST(max(CASE WHEN changed_at < prev THEN (epoch_us(prev) - epoch_us(changed_at)) // 1000000 END) AS BIGINT)
         AS max_lag_seconds
FROM w GROUP BY CAST(changed_at AS DATE)
"""


def add_popularity_column(films: DataFrame, out: str | None = None) -> DataFrame:
    """Upgrade a films table that has no popularity yet: every film starts at 0.

    Given ``out``, the upgraded table is written there; :func:`add_films` adds to it.
    """
    upgraded = add_column(films, "popularity", 0, "int")
    if out:
        write_snapshot(upgraded, os.path.join(out, "films.parquet"))
    return upgraded


def add_films(rows: DataFrame, out: str) -> None:
    """Add films to the table in ``out``, all of them or none.

    Films without a popularity column get 0; one outside 0 to 5 refuses the write.
    """
    columns = [F.col(f.name).cast(f.dataType) for f in SCHEMAS["films"]]
    checked = in_range(rows, "popularity", 0, 0, 5).select(columns)
    checked.write.mode("append").parquet(os.path.join(out, "films.parquet"))
