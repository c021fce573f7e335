"""Benchmark passages in training documents, found by winnowing.

Of every window of consecutive k-grams only the one of smallest hash is kept as
a fingerprint.  Two texts that share as many words as one window spans keep the
same fingerprint there, so every sufficiently long shared span is found from a
fraction of the k-grams.  Matching fingerprints are then extended word by word
to the whole shared span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words that make a window, words in a k-gram, and k-grams that start in a window.
WINDOW = 10
GRAM = 5
GRAMS = WINDOW - GRAM + 1
REACH = WINDOW - GRAM

# Bits of the filter that stands for the fingerprints of the benchmark: 2 MB
# whatever the size of the benchmark.  A fuller filter only passes more rows on.
FILTER_BITS = 24
BITMAP_BITS = 4096 * 8

# Text that is hashed at a time, in bytes; a longer text is hashed as a whole.
CHUNK = 1 << 20

PRIME = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """A value per byte, 0 for those that part words; A-Z count as a-z."""
    values = np.random.default_rng(10).integers(1, 1 << 63, 256, dtype=np.uint64)
    values[65:91] = values[97:123]
    for parts in (slice(0, 48), slice(58, 65), slice(91, 97), slice(123, 128)):
        values[parts] = 0
    return values


VALUES = _byte_values()


def _power(n: int, base: np.uint64) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


INVERSE = np.uint64(pow(int(PRIME), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[bytes], values: np.ndarray = VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of the texts, and where each text's words begin.

    ``values`` has a number per byte, 0 for those that part words.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    values = values[data]
    edges = np.flatnonzero(np.diff((values != 0).astype(np.int8), prepend=np.int8(0)))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * _power(len(data), PRIME))])
    hashes = _mix((sums[ends] - sums[starts]) * _power(len(data), INVERSE)[starts])
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return hashes, np.searchsorted(starts, begins)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for the ``size`` words from each word on, as far as there are so many."""
    n = len(hashes) - size + 1
    out = np.full(max(n, 0), size, np.uint64)
    for j in range(size if n > 0 else 0):
        out = out * PRIME + hashes[j : j + n]
    return _mix(out)


def winnow(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the k-grams that are smallest in some window.

    ``owner`` numbers the text of each word; no window spans two texts.
    """
    grams = gram_hashes(hashes, GRAM)
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64), grams[:0]
    lowest, place = grams[:n].copy(), np.arange(n)
    for j in range(1, GRAMS):
        other = grams[j : j + n]
        lower = other <= lowest
        lowest[lower] = other[lower]
        place[lower] = np.flatnonzero(lower) + j
    chosen = np.zeros(len(grams), bool)
    chosen[place[owner[:n] == owner[WINDOW - 1 :]]] = True
    places = np.flatnonzero(chosen)
    return places, grams[places]


HITS = "size int, gram long, place int, before array<long>, after array<long>"


def _prints(hashes: np.ndarray, begins: np.ndarray, sizes: set[int], passes=None) -> Iterator[tuple]:
    """(text number, size, gram, place, words before, words after), nearest words first."""
    owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    signed = hashes.view(np.int64)
    for size in sorted(sizes):
        if size == WINDOW:
            places, grams = winnow(hashes, owner)
        else:
            grams = gram_hashes(hashes, size)
            places = np.flatnonzero(owner[: len(grams)] == owner[size - 1 :]) if len(grams) else np.zeros(0, np.int64)
            grams = grams[places]
        if passes is not None:
            found = passes(grams)
            places, grams = places[found], grams[found]
        for place, gram in zip(places.tolist(), grams.view(np.int64).tolist(), strict=True):
            text = int(owner[place])
            low, high = int(begins[text]), int(begins[text + 1])
            before, after = [], []
            if size == WINDOW:
                before = signed[max(low, place - REACH) : place][::-1].tolist()
                after = signed[place + GRAM : min(high, place + WINDOW)].tolist()
            yield text, size, gram, place - low, before, after


def chunks(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size + len(text) > CHUNK and i > first:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text)
    if first < len(texts):
        yield first, texts[first:]


def item_prints(items: DataFrame) -> DataFrame:
    """Fingerprints of the benchmark items; an item shorter than a window is one window."""

    def prints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item_id"], batch["text"], strict=True):
                hashes, begins = word_hashes([(text or "").encode()])
                if len(hashes):
                    found = _prints(hashes, begins, {min(WINDOW, len(hashes))})
                    rows += [(item, *x[1:3], *x[4:]) for x in found]
            yield pd.DataFrame(rows, columns=["item_id", "size", "gram", "item_before", "item_after"])

    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, size int, gram long, item_before array<long>, item_after array<long>"
    return items.select("item_id", "text").mapInPandas(prints, schema).distinct()


def _same(a: str, b: str) -> Column:
    """How many leading words of two arrays agree."""
    n = F.lit(REACH)
    for j in reversed(range(REACH)):
        here = F.get(a, F.lit(j)) == F.get(b, F.lit(j))
        n = F.when(F.coalesce(here, F.lit(False)), n).otherwise(j)
    return n


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Which words of every document lie in a window of some benchmark item.

    A window is ten consecutive words of an item, or the whole of a shorter
    one.  Words are runs of letters, digits and non-ASCII characters in which
    A-Z equal a-z.  Returns ``doc_id, text_hash, n_words, hits, items``, a row
    per input row: ``hits`` lists the places of the words hit, in order, and
    ``items`` the ``item_id`` whose windows occur, as sorted strings.  A null
    text has no words; an item without words has no window; an item without an
    ``item_id`` counts in ``hits`` only.  Repeated rows get equal results.

    Documents are read once.  Of their fingerprints only those that pass a
    filter of fixed size, made from all fingerprints of the benchmark, are
    shuffled to be joined.
    """
    wanted = item_prints(items)
    sizes = {r[0] for r in wanted.select("size").distinct().collect()}
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    maps = (
        wanted.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(BITMAP_BITS - 1)).alias("bit"))
        .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    filled = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for part, bits in maps.collect():  # at most 512 parts of 4 KB
        filled[part * 4096 : (part + 1) * 4096] = np.frombuffer(bytes(bits), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(filled)

    def passes(grams: np.ndarray) -> np.ndarray:
        at = grams >> np.uint64(64 - FILTER_BITS)
        return (shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, marks = batch["doc_id"].tolist(), batch["text_hash"].tolist()
            texts = [(t or "").encode() for t in batch["text"]]
            for first, chunk in chunks(texts):
                hashes, begins = word_hashes(chunk)
                counts = np.diff(begins).tolist()
                # one row of size 0 stands for the document itself
                rows = [(ids[first + i], marks[first + i], n, 0, marks[first + i], 0, [], []) for i, n in enumerate(counts)]
                rows += [(ids[first + i], marks[first + i], counts[i], *x) for i, *x in _prints(hashes, begins, sizes, passes)]
                out = pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_words", "size", "gram", "place", "before", "after"])
                yield out.astype({"doc_id": batch["doc_id"].dtype if batch["doc_id"].dtype.kind == "i" else object})

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        search, f"doc_id {kind}, text_hash long, n_words long, {HITS}"
    )
    before, after = _same("before", "item_before"), _same("after", "item_after")
    long_hit = (F.col("size") == WINDOW) & (before + after >= REACH)
    span = F.when(long_hit, F.struct((F.col("place") - before).alias("low"), (F.col("place") + GRAM + after).alias("high")))
    short_hit = F.col("item_before").isNotNull() & (F.col("size") < WINDOW)
    span = span.when(short_hit, F.struct(F.col("place").alias("low"), (F.col("place") + F.col("size")).alias("high")))
    spans = found.join(wanted, ["size", "gram"], "left").select(
        "doc_id", "text_hash", "n_words", (F.col("size") == 0).cast("long").alias("copies"), span.alias("span"),
        F.when(span.isNotNull(), F.col("item_id").cast("string")).alias("item"),
    )
    per_doc = spans.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"),
        F.sum("copies").alias("copies"),
        F.collect_set("span").alias("spans"),
        F.sort_array(F.collect_set("item")).alias("items"),
    )
    places = F.flatten(F.transform("spans", lambda s: F.sequence(s["low"], s["high"] - 1)))
    return per_doc.select(
        "doc_id", "text_hash", "n_words", F.array_sort(F.array_distinct(places)).alias("hits"), "items",
        F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"),
    ).drop("copy")


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Drop every document that holds a window of a benchmark item.

    All columns of the others are kept as they are, repeated rows too.
    """
    leaked = find_leaks(docs, items).where(F.size("hits") > 0).select(
        F.coalesce("doc_id", "text_hash").alias("id"), F.col("text_hash").alias("hash")
    ).distinct()
    text_hash = F.xxhash64("text")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", text_hash).alias("id"), text_hash.alias("hash"))
    return rows.join(leaked, ["id", "hash"], "left_anti").select("row.*")
