"""Streaming jobs as (spark, base) functions, with the SQL their final result equals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinedine.plans import guards, updates, workflows
from cinedine.plans.stats import SCREENINGS_PER_DAY_SQL
from cinedine.streaming import jobs


def audit_cost_changes_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.audit_cost_changes_stream(spark, base)


AUDIT_COST_CHANGES_STREAM_SQL = updates.AUDIT_COST_CHANGES_SQL


def film_changes_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.film_changes_upsert_stream(spark, base)


FILM_CHANGES_UPSERT_STREAM_SQL = updates.APPLY_FILM_CHANGES_SQL


def refresh_popularity_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.refresh_popularity_stream(spark, base)


REFRESH_POPULARITY_STREAM_SQL = updates.REFRESH_POPULARITY_SQL


def screenings_per_day_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.screenings_per_day_stream(spark, base)


SCREENINGS_PER_DAY_STREAM_SQL = SCREENINGS_PER_DAY_SQL


def guard_screening_deletes_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.guard_screening_deletes_stream(spark, base)


GUARD_SCREENING_DELETES_STREAM_SQL = guards.GUARD_SCREENING_DELETES_SQL


def checkout_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.checkout_stream(spark, base)


CHECKOUT_STREAM_SQL = workflows.CHECKOUT_SQL


def register_films_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.register_films_stream(spark, base)


def request_queue_dedupe_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.request_queue_dedupe_stream(spark, base)


REQUEST_QUEUE_DEDUPE_STREAM_SQL = """
WITH u AS (SELECT DISTINCT seq, kind, requested_at FROM requests),
w AS (SELECT *, max(requested_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM u)
SELECT seq, kind, requested_at, COALESCE(requested_at < prev, false) AS late FROM w
"""


def changes_per_hour_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.changes_per_hour_stream(spark, base)


CHANGES_PER_HOUR_STREAM_SQL = """
SELECT date_trunc('hour', changed_at) AS window_start, op, CAST(count(DISTINCT seq) AS BIGINT) AS changes
FROM film_changes GROUP BY 1, 2
"""
