"""Joins of rows with what is known about their keys, whatever share of the rows one key holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy if it holds more than one in so many rows, so there are fewer heavy keys than that.
HEAVY = 1000


def join_spread(rows: DataFrame, known: DataFrame, key: str, count: str) -> DataFrame:
    """Inner join of ``rows`` with a table that has each ``key`` once.

    ``count`` is the column of ``known`` that tells how many rows have the key; it
    is left out of the result.  Heavy keys are broadcast, so that their rows stay
    where they are; all others are joined by a shuffle.
    """
    total = known.agg(F.sum(count)).first()[0] or 0
    heavy = F.broadcast(known.where(F.col(count) * HEAVY > total).drop(count))
    light = known.where(F.col(count) * HEAVY <= total).drop(count)
    return rows.join(heavy, key).unionByName(rows.join(heavy.select(key), key, "left_anti").join(light, key))
