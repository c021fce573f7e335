"""Near copies by SimHash, found through an inverted index on fingerprint bytes.

Two 64-bit fingerprints that differ in at most four bits differ in at most four
of their eight bytes, so at least four bytes agree in place.  The index lists
fingerprints under three agreeing bytes and their places; the triples of places
are chosen so that any four places contain one of them.  Within a list the
shared positional bytes of each pair are tallied, pairs below the guaranteed
count are dropped, and the rest are verified bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedine.llm.components import connected_components
from cinedine.llm.joins import join_spread
from cinedine.sources.snapshots import cut_lineage

SEED = 42
BYTES = 8

# Fingerprints of one index list that are compared in one block; longer lists
# are split into blocks and every two blocks meet in some task.
BLOCK = 4096

# Shingles whose bits are added up at a time.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the lower-cased word shingles of a text, as a signed long."""
    tokens = text.encode().lower().split() if text else []  # bytes: ASCII case and white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(shingle, len(tokens)) - 1 :]
    set_bits = np.zeros(64, np.int64)
    for at in range(0, len(ends), SLICE):
        spans = zip(starts[at : at + SLICE], ends[at : at + SLICE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], ">u8")
        set_bits += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends)).view(">i8")[0])


def place_triples() -> list[tuple[int, ...]]:
    """Twenty triples of the eight byte places; any four places contain one.

    Deal the places into three hands.  Of any four places either three share a
    hand, or two share one and another lies in the next hand.
    """
    hand = [p % 3 for p in range(BYTES)]
    return [
        t for t in combinations(range(BYTES), 3)
        if len({hand[p] for p in t}) == 1
        or any(sorted(hand[p] for p in t) == sorted((h, h, (h + 1) % 3)) for h in range(3))
    ]


def linked(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the prints of one block which can reach each other.

    A spanning tree per component, not every pair, so the output is never
    longer than the input.
    """
    left = np.unique(prints).astype(np.int64)
    links = []
    while len(left) > 1:
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            differ = (left ^ reached.pop()).view(np.uint64)
            shared = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            near = shared >= BYTES - max_bits
            near[near] = np.bitwise_count(differ[near]) <= max_bits
            links += [(int(root), int(x)) for x in left[near]]
            reached += left[near].tolist()
            left = left[~near]
    return links


def link_fingerprints(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column ``print`` without repeats.  ``max_bits`` is
    at most 4, what the index guarantees.
    """
    if not 0 <= max_bits <= BYTES // 2:
        raise ValueError("max_bits must lie between 0 and 4")
    masks = [sum(0xFF << 8 * p for p in t) for t in place_triples()]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    index = prints.select("print", F.posexplode(F.array(*map(F.lit, masks))).alias("places", "mask")).select(
        "print", "places", F.col("mask").bitwiseAND(F.col("print")).alias("bytes")
    )
    lists = index.groupBy("places", "bytes").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("print"), blocks)
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    met = (
        index.join(lists, ["places", "bytes"])
        .select("places", "bytes", "print", F.explode(meetings).alias("blocks"))
        .groupBy("places", "bytes", "blocks")
        .agg(F.collect_list("print").alias("prints"))
    )

    @F.pandas_udf("array<struct<a: long, b: long>>")
    def compare(lists: pd.Series) -> pd.Series:
        return pd.Series([[{"a": a, "b": b} for a, b in linked(x, max_bits)] for x in lists])

    return met.select(F.explode(compare("prints")).alias("link")).select("link.*").distinct()


def near_copy_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The group of near copies that each document belongs to.

    Returns ``doc_id, text_hash, print, group_print, component_id``, a row per
    input row: the hash of the text, its fingerprint, the smallest fingerprint
    and the smallest ``doc_id`` that can be reached over links of at most
    ``max_bits`` bits.  A null text counts as
    empty; empty texts have fingerprint 0 and link like any other.  A null
    ``doc_id`` is never the smallest unless its group has no other.  Repeated
    rows get equal results; an empty table gives an empty result.

    Exact copies share one fingerprint and are linked once, however many.
    """

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    rows = cut_lineage(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("print")))
    prints = cut_lineage(rows.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    roots = connected_components(link_fingerprints(prints.select("print"), max_bits))
    members = roots.union(roots.select("root", "root").distinct()).toDF("print", "root")
    members = cut_lineage(members.join(prints.drop("copies"), "print"))
    firsts = members.groupBy("root").agg(F.min("first_id").alias("group_id"))
    groups = members.join(firsts, "root").select("print", "root", "group_id", F.lit(True).alias("grouped"))
    named = prints.join(groups, "print", "left").select(
        "print",
        "copies",
        F.coalesce("root", "print").alias("group_print"),
        F.when(F.col("grouped"), F.col("group_id")).otherwise(F.col("first_id")).alias("component_id"),
    )
    return join_spread(rows, cut_lineage(named), "print", "copies").select("doc_id", "text_hash", "print", "group_print", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep one document of every group of near copies, the one of smallest ``doc_id``.

    All columns are kept as they are.  Of rows that repeat a ``doc_id`` within
    a group one stays; a group without any ``doc_id`` keeps one document too.
    """
    groups = near_copy_groups(docs, shingle, max_bits)
    keep = (
        groups.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("group_print")
        .agg(F.min(F.struct(F.coalesce("doc_id", "text_hash").alias("id"), F.col("text_hash").alias("hash"))).alias("first"))
        .select("first.*")
    )
    text_hash = F.xxhash64("text")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", text_hash).alias("id"), text_hash.alias("hash"))
    kept = rows.join(keep, ["id", "hash"], "left_semi")
    return kept.groupBy("id", "hash").agg(F.first("row").alias("row")).select("row.*")
