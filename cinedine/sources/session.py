"""Session settings sized to the catalogue being processed.

Shuffle partitions are sized from the stored size of the catalogue; adaptive
execution then coalesces small partitions and splits skewed ones at run time.  The catalogue size is read
from file metadata only.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cinedine.sources.catalogue import TABLE_NAMES, table_path

MB = 1 << 20


def catalogue_bytes(spark: SparkSession, base: str) -> int:
    """Total stored size of the catalogue tables (file metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in TABLE_NAMES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(base, name))
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return total


def sized_settings(input_bytes: int, target_bytes: int = 512 * MB, min_partitions: int = 8) -> dict[str, str]:
    """Settings for a catalogue of ``input_bytes`` stored bytes.

    One shuffle partition per ``target_bytes`` of stored input: jobs aggregate
    before they shuffle, so shuffles carry less than the input, and adaptive
    execution coalesces partitions that come out small and splits skewed ones.
    """
    partitions = max(min_partitions, -(-input_bytes // target_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_bytes // 2),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_bytes),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def size_session(spark: SparkSession, base: str, target_bytes: int = 512 * MB) -> dict[str, str]:
    """Apply :func:`sized_settings` for the catalogue at ``base`` to the session."""
    settings = sized_settings(catalogue_bytes(spark, base), target_bytes)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings
