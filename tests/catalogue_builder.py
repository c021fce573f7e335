"""Build a small catalogue folder from rows written in a test."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from cinedine.sources.catalogue import SCHEMAS, TABLE_NAMES


def make_catalogue(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write every table of the catalogue into ``folder``; tables not given are empty."""
    for name in TABLE_NAMES:
        rows = tables.get(name, [])
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
