"""Line-first cleaning of documents.

Every line is judged by itself: is it prose, a navigation bar, boilerplate, or
text broken up by symbols and shouting?  Lines that fail are removed, and a
document that loses too much of its text that way is rejected as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedine.llm.text import SPACE, WORD, bind, total, words

SYMBOLS = "#*$%&|<>"

# Words in the windows whose repeats count, and the limits of the base rules.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Ends of words that end in symbols or exclamation marks, and the largest share
# of a line's words that may do so.  Looking back from the end reads a long run once.
BROKEN_WORD = r"(?<=[#*$%&<>]{2}|!!)(?=[\x20\x09-\x0D]|$)"
MAX_BROKEN = 0.3

# Separators of menu entries, and how many words a line needs for each one.
MENU_MARK = r"(?<=[\x20\x09])(?:\||»|›|·|•|>)(?=[\x20\x09])"
WORDS_PER_MARK = 4

# Openings of legal and technical notices, tested on lines of up to this many words.
BOILERPLATE = (
    r"(?i)\b(?:all rights reserved|(?:licensed|released) under|is licensed under|terms of (?:use|service)"
    r"|privacy policy|accept (?:all )?cookies|uses cookies|enable javascript|copyright (?:©|\(c\)|[0-9]{4})"
    r"|click here to|subscribe to our|log in to (?:comment|continue))"
)
NOTICE_WORDS = 25


def good_line(line: Column) -> Column:
    """Whether a line passes the punctuation, navigation and boilerplate rules."""
    n = F.regexp_count(line, F.lit(WORD))
    broken = F.regexp_count(line, F.lit(BROKEN_WORD)) > n * MAX_BROKEN
    marks = F.regexp_count(line, F.lit(MENU_MARK))
    menu = (marks >= 2) & (marks * WORDS_PER_MARK >= n)
    notice = (n <= NOTICE_WORDS) & line.rlike(BOILERPLATE)
    return ~(broken | menu | notice)


def repeated_words(tokens: Column) -> Column:
    """How many words lie in windows of eight words that occur again in the same text."""

    def windows(hashes: Column) -> Column:
        last = F.size(hashes) - WINDOW
        at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(*[F.get(hashes, i + j) for j in range(WINDOW)]))

    def covered(places: Column) -> Column:
        step = lambda place, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - place, F.lit(WINDOW)))
        return total(F.transform(places, step))

    def repeats(ordered: Column) -> Column:
        again = lambda x, k: F.when(
            F.coalesce(F.get(ordered, k - 1)["hash"] == x["hash"], F.lit(False))
            | F.coalesce(F.get(ordered, k + 1)["hash"] == x["hash"], F.lit(False)),
            x["place"],
        )
        return bind(F.sort_array(F.filter(F.transform(ordered, again), lambda p: p.isNotNull())), covered)

    def count(found: Column) -> Column:
        pairs = F.transform(found, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
        none = F.size(F.array_distinct(found)) == F.size(found)
        return F.when(none, F.lit(0).cast("long")).otherwise(bind(F.sort_array(pairs), repeats))

    return bind(F.transform(tokens, lambda w: F.xxhash64(w)), lambda hashes: bind(windows(hashes), count))


def judge(text: Column, max_lost: float = 0.5) -> Column:
    """A struct of the counts, verdicts and cleaned text of one document.

    ``max_lost`` is the largest share of the non-blank characters that a
    document may lose with its failing lines.
    """
    solid = lambda s: F.length(F.translate(s, " \t\n\x0b\f\r", ""))

    def lines(parts: Column) -> Column:
        full = F.filter(parts, lambda line: line.rlike(WORD))
        return F.struct(
            bind(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            F.array_join(F.filter(parts, good_line), "\n").alias("clean_text"),
        )

    def verdicts(counts: Column, by_line: Column) -> Column:
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"]
        )
        lost = solid(text) - solid(by_line["clean_text"])
        return F.struct(
            counts["n_words"].alias("n_words"),
            solid(text).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            by_line["n_dup_lines"].alias("n_dup_lines"),
            counts["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (lost <= max_lost * solid(text))).alias("kept"),
            by_line["clean_text"].alias("clean_text"),
        )

    counts = bind(
        words(text),
        lambda w: F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words")),
    )
    return bind(counts, lambda c: bind(bind(F.split(text, "\n", -1), lines), lambda by_line: verdicts(c, by_line)))


def quality_report(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Counts and verdict for every document, with the text that its good lines make.

    Returns ``doc_id`` and the fields of :func:`judge`, a row per input row.  A
    null text counts as empty: it has no words, so it fails.  Other columns are
    ignored.
    """
    found = docs.select("doc_id", bind(F.coalesce("text", F.lit("")), lambda t: judge(t, max_lost)).alias("found"))
    return found.select("doc_id", "found.*")


def clean(docs: DataFrame, max_lost: float = 0.5) -> DataFrame:
    """Documents that pass, without their failing lines; ``n_chars`` follows the text.

    Columns keep their order and other columns their values.
    """
    judged = bind(F.coalesce("text", F.lit("")), lambda t: judge(t, max_lost))
    # exploding the verdict if it is good computes it once; a filter would compute it again
    good = F.explode(F.filter(F.array(judged), lambda found: found["kept"]))
    found = docs.select(F.struct("*").alias("row"), good.alias("found"))
    changed = {"text": F.col("found.clean_text"), "n_chars": F.length("found.clean_text").cast("long")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
