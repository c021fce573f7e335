"""Approximate statistics with bounded error.

Distinct counts use the DataSketches HLL sketch (``hll_sketch_agg``), which
keeps exact coupon lists while a group is small and switches to HLL registers
as it grows; quantiles use the Greenwald-Khanna sketch (``percentile_approx``).
Both merge partial sketches, so memory per group stays fixed however large
the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedine.operators.stats import film_screenings

# log2 of the HLL register count: 2**14 registers give a relative standard
# error of about 0.8 %, so a 5 % error bound is six standard errors away.
HLL_LG_K = 14
# Rank accuracy of the quantile sketch: 1 / 10000 of the population.
QUANTILE_ACCURACY = 10_000


def heavy_screened_films(screenings: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Films whose share of all screenings rows is at least ``min_share``.

    Per-film row counts are combined on the map side, so the shuffle carries
    one partial count per film and task; the share is exact.
    """
    per_film = screenings.groupBy("film_id").agg(F.count(F.lit(1)).alias("rows"))
    total = screenings.agg(F.count(F.lit(1)).alias("total"))
    return (
        per_film.crossJoin(F.broadcast(total))
        .select("film_id", (F.col("rows") / F.col("total")).alias("share_estimate"))
        .where(F.col("share_estimate") >= min_share)
    )


def approx_distinct(column: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-null values of ``column`` (an aggregate)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))


def approx_films_screened_per_day(screenings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct films per non-null screening date."""
    return (
        screenings.where(F.col("screening_date").isNotNull())
        .groupBy("screening_date")
        .agg(approx_distinct("film_id", lg_k).cast("double").alias("films_estimate"))
    )


def approx_distinct_actors_per_genre(
    genres: DataFrame, films: DataFrame, roles: DataFrame, lg_k: int = HLL_LG_K
) -> DataFrame:
    """Estimated distinct actors per genre, over roles of catalogue films."""
    per_genre = (
        roles.join(films.select("film_id", "genre_id"), "film_id", "inner")
        .groupBy("genre_id")
        .agg(approx_distinct("actor_id", lg_k).alias("estimate"))
    )
    return genres.select("genre_id").join(per_genre, "genre_id", "left").select(
        "genre_id", F.coalesce("estimate", F.lit(0)).cast("double").alias("actors_estimate")
    )


def screening_count_quantiles(
    films: DataFrame,
    screenings: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quantiles of the distinct screening count per film (0 included)."""
    qs = [float(q) for q in quantiles]
    sketch = film_screenings(films, screenings).agg(
        F.percentile_approx("screenings", qs, accuracy).alias("values")
    )
    return sketch.select(
        F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value")).alias("z")
    ).select(F.explode("z").alias("z")).select(
        F.col("z.q").alias("q"), F.col("z.value").cast("long").alias("value")
    )
