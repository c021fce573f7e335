"""Order-dependent numbering without a single-partition window.

A plain ``row_number()`` over the whole table, or over one very large group,
runs in one task.  These helpers split the order into fixed-width ranges of
the leading order column (a call or delivery sequence number), number rows
inside each range in parallel, and add the counts of the earlier ranges.  The
range table has one row per (group, range), so it is small, and every step is
deterministic, so a recomputed partition gets the same numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Width of one range of the leading order column.  A range holds at most
# 2**20 consecutive sequence numbers, so one window task sorts at most about a
# million rows, and the table of per-range counts has one row per 2**20 of the
# sequence span (about a million rows for 10**12 dense sequence numbers).
DEFAULT_RANGE_WIDTH = 1 << 20

_KEY = "__key"
_BEFORE = "__before"


def _with_key(df: DataFrame, partition_by: Sequence[str], lead: str, width: int) -> DataFrame:
    """Add the group and range of every row as one struct.

    A struct equals another one with nulls in the same places, so a plain join
    finds null groups too and leaves the rows in the tasks where they already are.
    """
    return df.withColumn(_KEY, F.struct(*partition_by, F.call_function("div", F.col(lead), F.lit(width)).alias("__range")))


def _earlier_ranges(partition_by: Sequence[str]) -> WindowSpec:
    """For a table with one row per group and range: the earlier ranges of the same group."""
    groups = Window.partitionBy(*[F.col(_KEY)[name] for name in partition_by])
    return groups.orderBy(F.col(_KEY)["__range"]).rowsBetween(Window.unboundedPreceding, -1)


def running_totals(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    totals: dict[str, str],
    inclusive: bool = True,
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add a running sum in ``order_by`` order inside each group for every value column.

    ``totals`` maps new columns to the columns they add up.  ``inclusive``
    counts the row itself; otherwise only the rows before it.  Nulls add
    nothing.  The leading order column must be integral.

    The rows are shuffled once, by (group, range).  Only ranges that follow another
    one of their group get a row in the table of earlier totals.
    """
    window = Window.partitionBy(_KEY)
    until = window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    summed = lambda value, over: F.coalesce(F.sum(value).over(over), F.lit(0))
    outs = list(totals)
    keyed = _with_key(df, partition_by, order_by[0], width)
    numbered = keyed.withColumns({f"__in_range_{i}": summed(totals[out], until) for i, out in enumerate(outs)})
    sums = keyed.groupBy(_KEY).agg(*[F.sum(totals[out]).alias(f"__n{i}") for i, out in enumerate(outs)])
    earlier = _earlier_ranges(partition_by)
    offsets = sums.select(
        _KEY,
        F.count(F.lit(1)).over(earlier).alias("__ranges"),
        *[summed(f"__n{i}", earlier).alias(f"{_BEFORE}_{i}") for i in range(len(outs))],
    ).where("__ranges > 0")
    return numbered.join(offsets, _KEY, "left").select(
        *df.columns,
        *[(F.coalesce(f"{_BEFORE}_{i}", F.lit(0)) + F.col(f"__in_range_{i}")).alias(out) for i, out in enumerate(outs)],
    )


def running_total(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    value: str,
    out: str,
    inclusive: bool = True,
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """:func:`running_totals` of one column: ``out`` adds up ``value``."""
    return running_totals(df, partition_by, order_by, {out: value}, inclusive, width)


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    out: str,
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``out`` = 1, 2, 3 ... in ``order_by`` order inside each ``partition_by`` group.

    Equivalent to ``row_number().over(partitionBy(*partition_by).orderBy(*order_by))``
    when ``order_by`` is unique inside a group, but a group that holds a large
    share of the rows is still numbered by many tasks.  The leading order
    column must be integral.
    """
    ones = df.withColumn("__one", F.lit(1).cast("long"))
    ranked = running_total(ones, partition_by, order_by, "__one", out, True, width)
    return ranked.withColumn(out, F.col(out).cast("long")).drop("__one")


def assign_consecutive_ids(
    df: DataFrame,
    order_by: Sequence[str],
    out: str,
    start: int | DataFrame = 1,
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add consecutive ids ``start, start + 1, ...`` in ``order_by`` order.

    ``start`` is a number or a one-row, one-column DataFrame (for example
    ``max(id) + 1`` of an existing table); the one-row frame is broadcast.
    """
    ranked = rank_within(df, [], order_by, out, width)
    if isinstance(start, DataFrame):
        base = start.select(F.col(start.columns[0]).cast("long").alias("__start"))
        ranked = ranked.crossJoin(F.broadcast(base))
        return ranked.withColumn(out, F.col("__start") + F.col(out) - 1).drop("__start")
    return ranked.withColumn(out, F.col(out) + F.lit(int(start) - 1))


def max_before(
    df: DataFrame,
    order_by: str,
    value: str,
    out: str,
    width: int = DEFAULT_RANGE_WIDTH,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``out`` = the largest ``value`` among rows with a smaller ``order_by`` in the same group.

    Null for the first row.  The running maximum inside a range is a window on
    that range; the maximum of all earlier ranges comes from the small table
    of per-range maxima.  A struct that
    begins with the order column gives the latest value instead of the largest.
    """
    keyed = _with_key(df, partition_by, order_by, width)
    until = Window.partitionBy(_KEY).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("__local", F.max(value).over(until))
    per_range = keyed.groupBy(_KEY).agg(F.max(value).alias("__range_max"))
    prefix = per_range.select(_KEY, F.max("__range_max").over(_earlier_ranges(partition_by)).alias("__prefix"))
    return local.join(prefix.where("__prefix is not null"), _KEY, "left").withColumn(
        out, F.greatest("__local", "__prefix")
    ).drop(_KEY, "__local", "__prefix")
