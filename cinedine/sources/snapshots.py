"""Where jobs write: new snapshots, quarantine tables and lineage cuts.

Inputs are never overwritten.  A job that changes a table writes a complete new
snapshot into a folder the caller names; Spark writes the files through its
commit protocol, so a restarted job rewrites whole tables, never half of one.
Intermediate results that several outputs share are cut from their lineage in
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir``, else chosen by :func:`default_folder`.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        home = sc._jvm.org.apache.hadoop.fs.FileSystem.get(sc._jsc.hadoopConfiguration()).getHomeDirectory()
        configured = default_folder(sc.master, spark.conf.get("spark.sql.warehouse.dir"), home.toString())
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def default_folder(master: str, warehouse: str, home: str) -> str:
    """Where a session without ``spark.checkpoint.dir`` keeps intermediate tables.

    A local session uses its warehouse.  A cluster needs a folder that all its
    machines see: the user's ``home`` on the default file system, unless that is local.
    """
    if master == "local" or master.startswith("local["):
        return os.path.join(warehouse, "_checkpoints")
    if home.startswith("file:"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return os.path.join(home, ".cinedine")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used where one decision table feeds several outputs: it is computed once,
    survives the loss of executors, and every output reads the same rows.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store_round(df: DataFrame) -> DataFrame:
    """Materialise one round of an iteration as a table in the shared checkpoint folder.

    A checkpoint still carries what the optimizer has inferred about its rows,
    which piles up from round to round; a table that is read back doesn't.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, "round")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def settle(rows: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``step`` again and again until it changes no row.

    ``step`` returns the rows anew, with a boolean column ``changed``.  Every round is
    stored in the shared checkpoint folder and deleted when the next one is there.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, "rounds")
    number = 0
    rows.write.parquet(f"{folder}/0")
    while True:
        step(spark.read.parquet(f"{folder}/{number}")).write.parquet(f"{folder}/{number + 1}")
        old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{number}")
        old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
        number += 1
        current = spark.read.parquet(f"{folder}/{number}")
        if not current.where("changed").head(1):
            return current.drop("changed")


def decide_in_rounds(rows: DataFrame, step: Callable[[DataFrame], DataFrame], decision: str) -> DataFrame:
    """Apply ``step`` until no row is left with a null in the column ``decision``.

    ``step`` gets the rows that are still open and those that the round before decided.
    It returns the open ones, some of them decided, so later rounds move ever fewer rows.
    Every round is stored in the shared checkpoint folder; together they hold each decided row once.
    """
    spark = rows.sparkSession
    folder = scratch_dir(spark, "rounds")
    rounds = [f"{folder}/0"]
    rows.write.parquet(rounds[0])
    while (current := spark.read.parquet(rounds[-1])).where(F.col(decision).isNull()).head(1):
        rounds.append(f"{folder}/{len(rounds)}")
        step(current).write.parquet(rounds[-1])
    return spark.read.parquet(*rounds).where(F.col(decision).isNotNull())


def write_together(tables: dict[str, DataFrame], out: str) -> None:
    """Write tables that belong together as the new folder ``out``: all of them or none.

    They are written beside it first, and a single rename makes them visible.  A run
    that stops before leaves no ``out``, and what other folders hold stays as it was.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(out.rstrip("/"))
    if target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(f"{out} exists; name a new folder for the tables of this run")
    staged = f"{out.rstrip('/')}.staged-{uuid.uuid4().hex}"
    for name, table in tables.items():
        write_snapshot(table, os.path.join(staged, f"{name}.parquet"))
    files = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    strict = spark.sparkContext._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    files.rename(hadoop.Path(staged), target, strict)  # fails if another run has made the folder since


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a complete Parquet table at ``path``.

    The write is all-or-nothing per table: Spark stages task output and commits
    the job at the end, and a rerun replaces the folder as a whole.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
