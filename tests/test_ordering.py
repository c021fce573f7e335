"""The range-split numbering helpers equal plain window functions."""

from __future__ import annotations

import random
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinedine.functions.ordering import assign_consecutive_ids, max_before, rank_within, running_total


def _frame(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(-5000, 50000), n)
    rows = []
    for i, s in enumerate(seqs):
        # One hot group holds about a third of the rows; some groups are null.
        g = "hot" if i % 3 == 0 else (None if i % 17 == 0 else f"g{rnd.randint(0, 40)}")
        rows.append((s, g, rnd.randint(-5, 20), rnd.randint(0, 10**6)))
    return spark.createDataFrame(rows, "seq long, grp string, v long, t long").repartition(5)


def test_rank_within_equals_row_number(spark):
    df = _frame(spark)
    got = rank_within(df, ["grp"], ["seq"], "rk", width=97)
    want = df.withColumn("rk", F.row_number().over(Window.partitionBy("grp").orderBy("seq")))
    assert sorted(got.select("seq", "rk").collect()) == sorted(want.select("seq", F.col("rk").cast("long")).collect())


def test_running_total_equals_window_sum(spark):
    df = _frame(spark)
    for inclusive in (True, False):
        got = running_total(df, ["grp"], ["seq"], "v", "acc", inclusive=inclusive, width=50)
        end = Window.currentRow if inclusive else -1
        w = Window.partitionBy("grp").orderBy("seq").rowsBetween(Window.unboundedPreceding, end)
        want = df.withColumn("acc", F.coalesce(F.sum("v").over(w), F.lit(0)))
        assert sorted(got.select("seq", "acc").collect()) == sorted(want.select("seq", "acc").collect())


def test_consecutive_ids_from_a_computed_start(spark):
    df = _frame(spark)
    start = spark.range(1).select(F.lit(1000).alias("s"))
    got = assign_consecutive_ids(df, ["seq"], "id", start, width=64)
    want = df.withColumn("id", F.row_number().over(Window.orderBy("seq")) + 999)
    assert sorted(got.select("seq", "id").collect()) == sorted(want.select("seq", F.col("id").cast("long")).collect())


def test_max_before_equals_window_max(spark):
    df = _frame(spark)
    got = max_before(df, "seq", "t", "m", width=128)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("m", F.max("t").over(w))
    assert sorted(got.select("seq", "m").collect()) == sorted(want.select("seq", "m").collect())


def test_whole_rows_are_shuffled_once(spark, capsys):
    rows = spark.createDataFrame([(i, None if i % 3 else "a", "text") for i in range(9)], "seq long, grp string, note string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for got in (
            running_total(rows, ["grp"], ["seq"], "seq", "total", width=4),
            max_before(rows, "seq", "seq", "total", width=4, partition_by=["grp"]),
        ):
            got.explain("formatted")
            shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
            assert sum("note" in columns for columns in shuffled) == 1
            totals = {r.seq: r.total for r in got.collect()}
            assert [totals[i] for i in (0, 3, 6, 8)] in ([0, 3, 9, 27], [None, 0, 3, 7])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
