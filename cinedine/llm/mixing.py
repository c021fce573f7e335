"""Mixing sources to target weights.

Every document gets a random key from a hash.  Within its source, documents are
sorted into ranges of that key, the words before each document are added up
over ranges and documents, and the source is cut exactly where its budget ends.
A source whose budget exceeds its size is repeated in whole epochs first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinedine.functions.ordering import running_total
from cinedine.llm.text import count_words
from cinedine.sources.snapshots import cut_lineage

# Keys are 32-bit numbers; each source is summed up in so many ranges of them.
KEYS = 1 << 32
RANGES = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: float) -> DataFrame:
    """Words that each source gives to the mix.

    ``sizes`` has a row per source: ``source, source_size``.  The weights repeat
    over the sources in the order of their names, null last.  All sources
    together give ``share`` of their words; a source gives at most
    ``max_epochs`` times its size, and what it can't give is shared among the
    others by weight.  Returns ``source, source_size, target``.

    A source reaches its limit before another if its limit is lower for its
    weight.  In that order, running sums tell for each source whether the
    budget fills it.  The table has a row per source and nothing else.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    limited = sizes.select("source", "source_size", weight.alias("weight")).withColumns(
        {"limit": F.col("source_size") * float(max_epochs), "level": F.col("source_size") * float(max_epochs) / F.col("weight")}
    )
    everything = Window.partitionBy()
    up_to = Window.orderBy("level")  # equal levels count together
    budget = F.sum("source_size").over(everything) * float(share)
    full = F.sum("limit").over(up_to)
    open_weight = F.sum("weight").over(everything) - F.sum("weight").over(up_to)
    filled = limited.withColumns(
        {"budget": budget, "filled": full + F.col("level") * open_weight <= budget * (1 + 1e-12)}
    )
    rest = F.first("budget").over(everything) - F.sum(F.when(F.col("filled"), F.col("limit")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("filled"), 0.0).otherwise(F.col("weight"))).over(everything)
    return filled.select(
        "source", "source_size",
        F.when(F.col("filled"), F.col("limit")).otherwise(rest * F.col("weight") / sharing).alias("target"),
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (1,), share: float = 1.0, max_epochs: float = 2, seed: int = 7
) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id, text_hash, size, source, source_size, target, taken``, a
    row per input row.  ``taken`` is a multiple of ``size`` for all but one
    document of a source: the one that the exact end of the budget cuts.  The
    order depends on ``doc_id``, text and ``seed`` only, so reruns agree.  A
    null text has size 0; a null source is a source of its own, the last.
    """
    key = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(KEYS))
    rows = cut_lineage(
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", count_words(F.col("text")).alias("size"), key.alias("key"))
    )
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_epochs)
    summed = running_total(
        rows, ["source"], ["key", "doc_id", "text_hash"], "size", "before", inclusive=False, width=KEYS // RANGES
    )
    targets = targets.withColumnRenamed("source", "name")
    size, source_size = F.col("size"), F.col("source_size")
    budget = F.round("target").cast("long")
    epochs = F.when(source_size > 0, F.floor(budget / source_size)).otherwise(0)
    last = F.greatest(F.lit(0), F.least(size, budget - epochs * source_size - F.col("before")))
    return summed.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "text_hash", "size", "source", "source_size", "target", (epochs * size + last).cast("long").alias("taken")
    )
