"""Stream sources, idempotent per-batch sinks and a run-to-end helper."""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cinedine.sources.catalogue import SCHEMAS, table_path

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def stream_table(
    spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one catalogue table as a file stream with its declared schema.

    A table stored as a folder is streamed as it is; a table stored as a
    single file is picked out of the catalogue folder by name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def batch_folder(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the folder of that batch id (replaces a replay)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    """All micro-batch folders under ``root`` as one table (with ``batch_id``), or None."""
    if not path_exists(spark, root):
        return None
    return spark.read.parquet(root)


def earlier_batches(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The rows written by micro-batches before ``batch_id`` (a replay ignores its own)."""
    rows = read_batches(spark, root)
    if rows is None:
        return None
    return rows.where(rows["batch_id"] < batch_id).drop("batch_id")


def run_available(
    stream_writer: DataStreamWriter, checkpoint: str, name: str
) -> None:
    """Process everything available now, in micro-batches, and stop.

    The checkpoint holds offsets and state, so a later run resumes where this
    one stopped.
    """
    query = (
        stream_writer.queryName(name)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {name} failed: {error}")

