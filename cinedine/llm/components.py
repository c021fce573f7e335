"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedine.sources.snapshots import store_round


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns ``a`` and ``b``; order, repeats and links of
    a node to itself don't matter, rows with a null are ignored.  Returns
    ``node, root`` for every node that has a smaller one in its component.

    Every round ties the larger neighbours of a node to its smallest one, then
    does the same with the smaller neighbours, until nothing changes.  The
    number of links never grows, and rounds grow with the logarithm of the
    longest chain.  Each round is kept in the shared checkpoint folder.
    """
    edges = store_round(
        links.where("a != b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    state = _state(edges)
    while state[0]:
        both = edges.union(edges.select("root", "node"))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (
            both.where("root > node").join(lowest, "node")
            .select(F.col("root").alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        ends = F.explode(F.array("node", "root")).alias("node")
        edges = store_round(
            larger.join(lowest, "node").select(ends, F.col("low").alias("root")).where("node != root").distinct()
        )
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
