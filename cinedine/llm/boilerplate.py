"""Lines that many sites share.

A line is boilerplate if it stands on many different sites; how often one site
repeats it doesn't matter.  Short lines can meet by chance or custom, so they
need more sites than long ones, which are copied.  HyperLogLog sketches of the sites of every line are
merged by aggregation.  Only lines whose estimate is near the threshold get an
exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedine.llm.joins import join_spread
from cinedine.llm.text import WORD, count_words
from cinedine.sources.snapshots import cut_lineage

# Size of the sketches (2**LOG_SIZE registers) and their relative error.
LOG_SIZE = 8
ERROR = 1.04 / 2 ** (LOG_SIZE / 2)

# What may stand around a line without making it another one.
AROUND = " \t\x0b\f\r"

# Words from which a line is long.
LONG = 50


def shared_lines(lines: DataFrame) -> DataFrame:
    """Hashes of the lines that stand on at least as many sites as they need.

    ``lines`` has ``line`` (a hash), ``needed`` (the same number of sites wherever
    the line stands), ``site`` and ``owner``; a null site is no site.  Returns ``line, sites, owner, copies`` with the smallest owner and
    the number of rows; ``sites`` is exact near the threshold and an estimate far above it.
    """
    estimated = cut_lineage(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", LOG_SIZE)).alias("sites"),
            F.min("owner").alias("owner"),
            F.min("needed").alias("needed"),
            F.count("*").alias("copies"),
        )
        .where(F.col("sites") >= F.col("needed") * (1 - 4 * ERROR))
    )
    sure = F.col("sites") > F.col("needed") * (1 + 4 * ERROR)
    near = estimated.where(~sure).select("line", "owner", "needed", "copies")
    exact = (
        join_spread(lines.select("line", "site"), near.select("line", "copies"), "line", "copies")
        .groupBy("line").agg(F.count_distinct("site").alias("sites"))
    )
    counted = exact.join(near, "line").where(F.col("sites") >= F.col("needed"))
    return estimated.where(sure).unionByName(counted).select("line", "sites", "owner", "copies")


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 10, min_sites_long: int = 2
) -> DataFrame:
    """Documents without the lines that at least ``min_sites`` sites share.

    For lines of ``LONG`` words or more, ``min_sites_long`` sites are enough.

    The document of smallest ``doc_id`` that has such a line keeps it, so that
    no text is lost altogether, for example where many sites copy one document.
    Lines are compared without the white space around them; blank lines stay.

    Returns the columns of ``docs`` in their order, a row per input row, with
    the new ``text`` and, if there is such a column, ``n_chars``.  A null text
    stays null, a null site counts for no line, and repeated rows get equal
    results.
    """
    text_hash = F.xxhash64("text")
    owner = F.struct(F.coalesce("doc_id", text_hash).alias("id"), text_hash.alias("hash"))
    line_hash = lambda line: F.xxhash64(F.btrim(line, F.lit(AROUND)))
    full = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(WORD))
    needed = lambda line: F.when(count_words(line) >= LONG, min(min_sites, min_sites_long)).otherwise(min_sites)
    keyed = F.transform(full, lambda line: F.struct(line_hash(line).alias("line"), needed(line).alias("needed")))
    lines = cut_lineage(
        docs.select(
            F.inline(F.array_distinct(keyed)),
            F.col(site).cast("string").alias("site"),
            owner.alias("owner"),
        )
    )
    found = cut_lineage(shared_lines(lines).select("line", F.col("owner").alias("keeper"), "copies"))
    removed = (
        join_spread(lines.select("line", "owner"), found, "line", "copies").where("owner != keeper")
        .groupBy("owner").agg(F.collect_set("line").alias("removed"))
        .select("owner.id", "owner.hash", "removed")
    )
    rows = docs.select(F.struct("*").alias("row"), owner.alias("owner")).select("row", "owner.id", "owner.hash")
    left = F.filter(F.split("row.text", "\n", -1), lambda line: ~F.array_contains("removed", line_hash(line)))
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    cleaned = rows.join(removed, ["id", "hash"], "left").select(
        "row", text.alias("text"), F.col("removed").isNotNull().alias("shorter")
    )
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("shorter"), F.length("text").cast("long")).otherwise(F.col("row.n_chars"))
    return cleaned.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
