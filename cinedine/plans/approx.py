"""Approximate statistics jobs (no exact SQL; tests check the error bounds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinedine.operators import approx as ops
from cinedine.sources.catalogue import Catalogue


def approx_top_screened_films(spark: SparkSession, base: str) -> DataFrame:
    """Films holding about one percent or more of all screenings rows."""
    return ops.heavy_screened_films(Catalogue(spark, base).screenings)


def approx_films_screened_per_day(spark: SparkSession, base: str) -> DataFrame:
    return ops.approx_films_screened_per_day(Catalogue(spark, base).screenings)


def approx_distinct_actors_per_genre(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.approx_distinct_actors_per_genre(cat.genres, cat.films, cat.roles)


def screening_count_quantiles(spark: SparkSession, base: str) -> DataFrame:
    cat = Catalogue(spark, base)
    return ops.screening_count_quantiles(cat.films, cat.screenings)
