"""Texts that share most of their word shingles, found by an exact similarity join.

Every text becomes the set of its five-word shingles.  Two sets are linked if
their Jaccard similarity reaches a threshold.  All sets are sorted alike, rare
shingles first; linked sets then share one of their first few, and an index
lists the sets under those.  Two relations between sets save most of the work:

* Sets that have the shingle of a list in the same place and are of the same
  size can share equally much with others, so they are let through or skipped
  as one block.
* Sets of one list are often much alike.  What a set shares with all others is
  then derived from what the set before it shares, by the few shingles in which
  the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedine.llm.components import connected_components
from cinedine.llm.joins import join_spread
from cinedine.llm.leaks import VALUES, chunks, gram_hashes, word_hashes
from cinedine.sources.snapshots import store_round

# Words are parted by ASCII white space only; A-Z count as a-z.
SPACED = np.where(VALUES == 0, np.random.default_rng(12).integers(1, 1 << 63, 256, dtype=np.uint64), VALUES)
SPACED[[9, 10, 11, 12, 13, 32]] = 0

# Bits of the filters that tell repeated and common shingles: 8 MB each, however
# many there are.  A fuller filter only lets more through.
FILTER_BITS = 26
BITMAP_BITS = 4096 * 8

# Shingles that are counted in one group, and that a task holds at a time.
COUNTED = 1 << 22
HELD = 1 << 20

# Texts that are taken from a batch at a time.
ROWS = 256

# Sets of one list that are compared in one block; longer lists are split into
# blocks and every two blocks meet in some task.
BLOCK = 1024


class Threshold(NamedTuple):
    """The least similarity, in percent."""

    percent: int

    def least(self, size):
        """What a set of this size must share with any set linked to it."""
        return (self.percent * size + 99) // 100

    def linked(self, shared, sizes):
        """Whether two sets of ``sizes`` together that share so many shingles are linked."""
        return shared * (100 + self.percent) >= self.percent * sizes


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted hashes of the shingles of every text; a shorter text is one shingle."""
    hashes, begins = word_hashes(texts, SPACED)
    spans = [hashes[low:high] for low, high in zip(begins[:-1], begins[1:])]
    return [np.unique(gram_hashes(x, min(words, len(x))) if len(x) else x) for x in spans]


def _read(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray], np.ndarray, np.ndarray]]:
    """A few rows at a time: their sets, a hash of each set, and whether the task sees it for the first time."""
    seen = set()
    for rows in (batch.slice(at, ROWS) for batch in batches for at in range(0, len(batch), ROWS)):
        for start, part in chunks([(t or "").encode() for t in rows["text"].to_pylist()]):
            sets = shingle_sets(part, words)
            nodes = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            new = [len(s) > 0 and not (n in seen or seen.add(n)) for n, s in zip(nodes, sets, strict=True)]
            yield rows.slice(start, len(part)), sets, np.array(nodes, np.uint64).view(np.int64), np.array(new)


def _together(sets: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *sets])


def _lists(values: np.ndarray, owner: np.ndarray, rows: int) -> pa.Array:
    """An array per row from values in the order of the rows that own them."""
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=rows))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _bitmap(bits: DataFrame) -> np.ndarray:
    maps = bits.groupBy(F.shiftright("bit", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("bit").bitwiseAND(F.lit(BITMAP_BITS - 1))).alias("bits")
    )
    filled = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, found in maps.collect():  # at most 2048 parts of 4 KB
        filled[part * 4096 : (part + 1) * 4096] = np.frombuffer(bytes(found), np.uint8)
    return filled


def _marked(bitmap: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    at = shingles >> np.uint64(64 - FILTER_BITS)
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _frequent_shingles(texts: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps, by their first bits, of shingles that several sets have and of common ones.

    All shingles are counted.  If the second filter can't hold all that three
    sets have, it holds the most frequent ones.  It only orders shingles, so what
    else it takes for common does no harm.
    """
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0  # no fewer than there are words
    bits = max(1, int(size // (4 * COUNTED)).bit_length())

    def count(sets: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(_together(sets), return_counts=True)
        parts, starts = np.unique(values >> np.uint64(64 - bits), return_index=True)
        keys, counts = (values >> np.uint64(32 - bits)).astype(np.uint32), counts.astype(np.uint32)
        spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(values)]))
        packed = [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, counts)]
        return pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int32)), *packed], names=["part", "keys", "counts"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, sets, _, new in _read(batches, words):
            fresh = [s for s, n in zip(sets, new, strict=True) if n]
            held, size = held + fresh, size + sum(map(len, fresh))
            if size > HELD:
                yield count(held)
                held, size = [], 0
        if held:
            yield count(held)

    def add_up(part: pd.DataFrame) -> pd.DataFrame:
        keys, counts = (np.frombuffer(b"".join(part[c]), np.uint32) for c in ("keys", "counts"))
        found, place = np.unique(keys, return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)
        number = (np.uint64(part["part"].iloc[0]) << np.uint64(32)) | found[sums > 1].astype(np.uint64)
        return pd.DataFrame({"bit": (number >> np.uint64(32 + bits - FILTER_BITS)).astype(np.int64), "sets": sums[sums > 1]})

    dealt = texts.select("text").mapInArrow(deal, "part int, keys binary, counts binary")
    repeated = store_round(dealt.groupBy("part").applyInPandas(add_up, "bit long, sets long"))
    level = F.floor(F.log2(F.col("sets") - 1)).cast("int")
    held, least = 0, 1
    for row in repeated.where(level >= 1).groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # 64 levels at most
        held += row["count"]
        if held > 1 << FILTER_BITS - 3:
            least = row.level + 1
            break
    return _bitmap(repeated), _bitmap(repeated.where(level >= least))


def _first_shingles(docs: DataFrame, words: int, threshold: Threshold, filters: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id, size, node`` of every text, and which of its first shingles other sets have, and where.

    Copies within a task have no shingles.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, common = shared.value
        for batch, sets, nodes, new in _read(batches, words):
            sizes = np.array([len(s) for s in sets], np.int64)
            owner = np.repeat(np.arange(len(sets)), sizes)
            values = _together(sets)
            values = values[np.argsort(2 * owner + _marked(common, values), kind="stable")]
            place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = new[owner] & (place <= (sizes - threshold.least(sizes))[owner]) & _marked(repeated, values)
            lists = [_lists(x[chosen], owner[chosen], len(sets)) for x in (values.view(np.int64), place)]
            columns = [batch["doc_id"], pa.array(sizes), pa.array(nodes), *lists]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "size", "node", "shingles", "places"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, size long, node long, shingles array<long>, places array<long>"
    return docs.select("doc_id", "text").mapInArrow(first, schema)


def _index(rows: DataFrame) -> DataFrame:
    """``shingle, node, size, place`` for the first shingles that sets have in common."""
    entries = rows.select("node", "size", F.inline(F.arrays_zip("shingles", "places"))).toDF("node", "size", "shingle", "place")
    lists = entries.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    return entries.join(lists.select("shingle"), "shingle", "left_semi").distinct()


def _listed_sets(docs: DataFrame, words: int, index: DataFrame, repeated: np.ndarray) -> DataFrame:
    """``node, size, shingles`` of the sets in the index, and of few others.

    Shingles that no other set has are counted in ``size`` only, as sets can't share them.
    """
    bit = F.shiftrightunsigned("node", 64 - FILTER_BITS)
    shared = docs.sparkSession.sparkContext.broadcast((_bitmap(index.select(bit.alias("bit"))), repeated))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, repeated = shared.value
        for _, sets, nodes, new in _read(batches, words):
            wanted = np.flatnonzero(new & _marked(listed, nodes.view(np.uint64)))
            sizes = np.array([len(sets[i]) for i in wanted], np.int64)
            owner, values = np.repeat(np.arange(len(wanted)), sizes), _together([sets[i] for i in wanted])
            kept = _marked(repeated, values)
            lists = _lists(values[kept].view(np.int64), owner[kept], len(wanted))
            columns = [pa.array(nodes[wanted]), pa.array(sizes), lists]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "size", "shingles"])

    return docs.select("text").mapInArrow(make, "node long, size long, shingles array<long>")


def _full_sets(nodes: DataFrame, sets: DataFrame) -> DataFrame:
    """``node, size, shingles`` of some sets, each once."""
    firsts = [F.first(c).alias(c) for c in ("size", "shingles")]
    return sets.join(store_round(nodes), "node", "left_semi").groupBy("node").agg(*firsts)


def _overlap(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add to each pair ``a, b`` how many shingles they share, and both sizes."""
    pairs = store_round(pairs)
    full = store_round(_full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), sets))
    side = lambda name: full.toDF(name, f"{name}_size", f"{name}_shingles")
    shared = F.size(F.array_intersect("a_shingles", "b_shingles")).cast("long")
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", shared.alias("shared"), "a_size", "b_size")


def comparable(size: np.ndarray, place: np.ndarray, root: np.ndarray, threshold: Threshold) -> np.ndarray:
    """Which sets of one list can be linked to another that they aren't connected to yet.

    Sets of the same size and place are one block.  Two blocks are skipped if
    what is left of both after the shared shingle is too little.
    """
    blocks, block = np.unique(np.stack([size, place, root]), axis=1, return_inverse=True)
    sizes, places, roots = blocks
    left, found = sizes - places, np.zeros(len(sizes), bool)
    for i in range(len(sizes)):
        fits = threshold.linked(np.minimum(left, left[i]), sizes + sizes[i])
        found[i] = (fits & (roots != roots[i])).any()
    return found[block]


def linked_sets(sets: list[np.ndarray], sizes: np.ndarray, roots: np.ndarray, threshold: Threshold) -> list[tuple[int, int]]:
    """Links between some sets, by number, that connect all that can be connected.

    ``sizes`` also count the shingles that only one set has, which may be left out of ``sets``.

    What a set shares with all others follows from what the set before it
    shares: only shingles that one of the two lacks are looked up.  A set that
    has little in common with the one before is looked up as a whole.
    """
    lengths = np.array([len(s) for s in sets])
    values, token = np.unique(_together(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(token, kind="stable")
    owners, ends = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token, minlength=len(values)))])
    tokens = np.split(token, np.cumsum(lengths)[:-1])

    def having(some: np.ndarray) -> np.ndarray:
        places = [owners[ends[t] : ends[t + 1]] for t in some.tolist()]
        return np.bincount(np.concatenate([owners[:0], *places]), minlength=len(sets))

    _, group = np.unique(roots, return_inverse=True)
    links, before, shared = [], tokens[0][:0], np.zeros(len(sets), np.int64)
    for i, own in enumerate(tokens):
        lost, new = np.setdiff1d(before, own, assume_unique=True), np.setdiff1d(own, before, assume_unique=True)
        shared = shared - having(lost) + having(new) if len(lost) + len(new) < len(own) else having(own)
        before = own
        near = threshold.linked(shared, sizes + sizes[i]) & (group != group[i])
        for other in np.unique(group[near]).tolist():
            links.append((i, int(np.flatnonzero(near & (group == other))[0])))
            group[group == other] = group[i]
    return links


def _meetings(index: DataFrame) -> DataFrame:
    """Lists of three sets or more that aren't all connected, cut into blocks of which every two meet."""
    lists = index.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"))
    lists = lists.where("n > 2 and low < high").select("shingle", F.ceil(F.col("n") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")),
    )
    return index.join(lists, "shingle").withColumn("meeting", F.explode(meetings)).drop("blocks")


def _uncovered(lists: DataFrame) -> DataFrame:
    """Leave out lists of sets that are all in a larger list too, and all but one of equal lists.

    ``lists`` has ``nodes``, an array.  Returns ``list, node``, with a key for each list.
    Every list is looked for in the one that holds most, for that of its sets for which this is the least.
    """
    lists = lists.groupBy(F.sort_array("nodes").alias("nodes")).agg(F.min(F.struct("shingle", "meeting")).alias("key"))
    lists = store_round(lists.select(F.struct(F.size("nodes").alias("n"), "key").alias("list"), "nodes"))
    members = lists.where("list.n > 1").select("list", F.explode("nodes").alias("node"))
    largest = members.groupBy("node").agg(F.max("list").alias("largest"))
    covers = members.join(largest, "node").groupBy("list").agg(F.min("largest").alias("cover")).where("list != cover")
    covered = covers.join(lists, "list").join(lists.toDF("cover", "others"), "cover").where(F.size(F.array_except("nodes", "others")) == 0)
    return members.join(covered.select("list"), "list", "left_anti")


def _links(index: DataFrame, sets: DataFrame, threshold: Threshold) -> DataFrame:
    """Links ``a, b`` that connect all sets which links of the threshold connect."""
    # each set with the first set of its lists, which connects most that are linked at all
    first = index.groupBy("shingle").agg(F.min(F.struct("node", "size", "place")).alias("first"))
    left = F.least(F.col("size") - F.col("place"), F.col("first.size") - F.col("first.place"))
    stars = index.join(first, "shingle").where("node != first.node").where(threshold.linked(left, F.col("size") + F.col("first.size")))
    stars = _overlap(stars.select(F.col("node").alias("a"), F.col("first.node").alias("b")).distinct(), sets)
    stars = stars.where(threshold.linked(F.col("shared"), F.col("a_size") + F.col("b_size")))
    groups = connected_components(stars.select("a", "b"))

    # the others of each list with each other
    rooted = index.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    columns = ("node", "size", "place", "root")
    met = _meetings(rooted).groupBy("shingle", "meeting").agg(*[F.collect_list(c).alias(c) for c in columns])

    def choose(nodes: pd.Series, sizes: pd.Series, places: pd.Series, roots: pd.Series) -> pd.Series:
        rows = zip(nodes, sizes, places, roots, strict=True)
        return pd.Series([node[comparable(size, place, root, threshold)] for node, size, place, root in rows])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["root", "node"])
        sets = [s.view(np.uint64) for s in rows["shingles"]]
        found = linked_sets(sets, rows["size"].to_numpy(), rows["root"].to_numpy(), threshold)
        nodes = rows["node"].to_numpy()
        return pd.DataFrame([(nodes[a], nodes[b]) for a, b in found], columns=["a", "b"]).astype("int64")

    chosen = F.pandas_udf(choose, "array<long>")(*columns)
    doubtful = store_round(_uncovered(met.select("shingle", "meeting", chosen.alias("nodes"))))
    full = store_round(_full_sets(doubtful.select("node").distinct(), sets))
    doubtful = doubtful.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node")).join(full, "node")
    links = doubtful.groupBy("list").applyInPandas(compare, "a long, b long")
    return groups.toDF("a", "b").union(links)


def similar_text_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar texts that each document belongs to.

    Two texts are linked if the sets of their shingles of ``words`` words have a
    Jaccard similarity of ``percent`` or more.  A text of fewer words is one
    shingle; a text without words, or null, is linked with nothing.

    Returns ``doc_id, n_shingles, component_id``, a row per input row, with the
    smallest ``doc_id`` that can be reached over links; a null ``doc_id`` is never
    the smallest unless its group has no other.  Repeated rows get equal results, an
    empty table gives an empty result, and other columns are ignored.

    Shingles and sets stand for their 64-bit hashes.  Texts with equal sets are
    compared once, however many there are.
    """
    threshold = Threshold(percent)
    filters = _frequent_shingles(docs, words)
    rows = store_round(_first_shingles(docs, words, threshold, filters))
    index = store_round(_index(rows))
    sets = store_round(_listed_sets(docs, words, index, filters[0]))
    roots = connected_components(_links(index, sets, threshold))
    nodes = rows.where("size > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    named = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    firsts = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = store_round(named.join(firsts, "root").select("node", "component_id", "copies"))
    found = join_spread(rows.where("size > 0").select("doc_id", "size", "node"), named, "node", "copies")
    alone = rows.where("size = 0").select("doc_id", "size", F.col("doc_id").alias("component_id"))
    return found.select("doc_id", "size", "component_id").union(alone).withColumnRenamed("size", "n_shingles")
