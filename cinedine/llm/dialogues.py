"""Repair of conversations whose turns break the order of roles.

A conversation may open with a system turn; then user and assistant take turns,
and the assistant has the last word::

    talk -> (nothing) | pairs | system pairs
    pairs -> pair | pairs pair
    pair -> user assistant

A generalised LR parser reads the turns as they are.  At every turn it keeps,
gives another role to, deletes or inserts turns, all at once, and holds the
stacks that result in one graph.  Stacks with the same top continue alike, so
of those only the cheapest is kept, by cost and then by its audit.  As a pair is
reduced as soon as it is complete, the graph never holds more than four tops.

A long conversation is parsed in pieces, each for every top that it may begin
with, and the pieces are then joined.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinedine.llm.text import SPACE, WORD
from cinedine.sources.snapshots import cut_lineage

# What a role's first letter does to the top of a stack, reductions included.
START, SYSTEM, USER, PAIRS = "start", "system", "user", "pairs"
SHIFT = {
    (START, "s"): SYSTEM,
    (START, "u"): USER,
    (SYSTEM, "u"): USER,
    (USER, "a"): PAIRS,
    (PAIRS, "u"): USER,
}
ACCEPTED = (START, PAIRS)
LEGAL = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}

# What edits cost; a truncated turn that stays costs TRUNCATED more.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1

# Turn numbers that are parsed in one piece.
PIECE = 1024

# Letters for the fault of a turn: none, truncated, or one for which it must go.
FINE, CUT, GONE = ".", "t", "d"

Tops = dict[str, tuple[int, str]]  # cost and audit of the cheapest stack with each top


def _add(tops: Tops, top: str | None, cost: int, audit: str) -> bool:
    if top is None or top in tops and tops[top] <= (cost, audit):
        return False
    tops[top] = cost, audit
    return True


def _insert(tops: Tops) -> Tops:
    """Add the stacks that inserted turns lead to."""
    waiting = list(tops)
    while waiting:
        top = waiting.pop()
        cost, audit = tops[top]
        for role in ROLES:
            after = SHIFT.get((top, role))
            if _add(tops, after, cost + INSERT, audit + "I"):
                waiting.append(after)
    return tops


def _read(tops: Tops, role: str, fault: str) -> Tops:
    """The stacks after one more turn."""
    found: Tops = {}
    for top, (cost, audit) in tops.items():
        _add(found, top, cost + DELETE, audit + "D")
        if fault == GONE:
            continue
        stays = cost + TRUNCATED * (fault == CUT)
        _add(found, SHIFT.get((top, role)), stays, audit + "K")
        for other in ROLES:
            _add(found, SHIFT.get((top, other)), stays + REROLE, audit + "R")
    return _insert(found)


def parse(turns: str, copies: tuple[int, ...] = ()) -> tuple[tuple[str, str, int, str], ...]:
    """Cheapest ways through some turns: the tops before and after, cost and audit.

    ``turns`` has two letters for each turn, the first of its role and its
    fault.  ``copies`` tells how often each one stands there; all but the first are deleted.
    """
    ways = []
    for first in (START, SYSTEM, USER, PAIRS):
        tops = _insert({first: (0, "")})
        for i in range(0, len(turns), 2):
            tops = _read(tops, turns[i], turns[i + 1])
            again = copies[i // 2] - 1 if copies else 0
            if again:
                tops = _insert({t: (c + DELETE * again, a + "D" * again) for t, (c, a) in tops.items()})
        ways += [(first, top, cost, audit) for top, (cost, audit) in tops.items()]
    return tuple(ways)


def join_pieces(pieces: list[list[tuple[str, str, int, str]]]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way through all pieces: its cost, and for each piece the top before it and its audit."""
    tops: dict[str, tuple[int, str, tuple]] = {START: (0, "", ())}
    for ways in pieces:
        found: dict[str, tuple[int, str, tuple]] = {}
        for first, last, cost, audit in ways:
            if first in tops:
                before, so_far, path = tops[first]
                way = before + cost, so_far + audit, (path, first, len(audit))
                if last not in found or way[:2] < found[last][:2]:
                    found[last] = way
        tops = found
    cost, audit, path = min((tops[top] for top in ACCEPTED if top in tops), key=lambda way: way[:2])
    parts, end = [], len(audit)
    while path:
        path, first, size = path
        parts.append((first, audit[end - size : end]))
        end -= size
    return cost, parts[::-1]


parse_short = lru_cache(maxsize=100_000)(parse)


def apply_audit(turns: str, copies: list[int], first: str, audit: str) -> list[tuple[int, str | None]]:
    """The turns that an audit leaves: the number of the turn, or -1, and its new role if it gets one."""
    out, top, at, copy = [], first, 0, 0
    for edit in audit:
        role = turns[2 * at] if edit == "K" else "a" if top == USER else "u"
        if edit != "D":
            top = SHIFT[top, role]
            out.append((-1 if edit == "I" else at, None if edit == "K" else ROLES[role]))
        if edit != "I":
            copy += 1
            if copy == copies[at]:
                at, copy = at + 1, 0
    return out


def _parse_pieces(turns: pd.Series, copies: pd.Series) -> pd.DataFrame:
    rows = []
    for codes, counts in zip(turns, copies, strict=True):
        roles = codes[::2]
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:])) + int(counts.sum()) - len(counts)
        ways = (parse_short if len(codes) <= 64 else parse)(codes, tuple(counts.tolist()))
        rows.append((illegal, [dict(zip(("first", "last", "cost", "audit"), way)) for way in ways]))
    return pd.DataFrame(rows, columns=["illegal", "ways"])


def _join_pieces(conversations: pd.Series) -> pd.DataFrame:
    rows = []
    for pieces in conversations:
        cost, parts = join_pieces([[(w["first"], w["last"], w["cost"], w["audit"]) for w in p["ways"]] for p in pieces])
        between = sum(a["ends"][1] + b["ends"][0] not in LEGAL for a, b in zip(pieces, pieces[1:]))
        rows.append((cost, between, [{"first": first, "audit": audit} for first, audit in parts]))
    return pd.DataFrame(rows, columns=["cost", "between", "parts"])


def _apply_audits(turns: pd.Series, copies: pd.Series, first: pd.Series, audit: pd.Series) -> pd.Series:
    found = [apply_audit(*x) for x in zip(turns, copies, first, audit, strict=True)]
    return pd.Series([[{"turn": turn, "role": role} for turn, role in x] for x in found])


PARSED = "struct<illegal: long, ways: array<struct<first: string, last: string, cost: long, audit: string>>>"
JOINED = "struct<cost: long, between: long, parts: array<struct<first: string, audit: string>>>"
EDITED = "array<struct<turn: int, role: string>>"


def _pieces(turns: DataFrame) -> DataFrame:
    """Turns in order, in pieces of ``PIECE`` turn numbers, with two letters for each turn."""
    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = (
        turns.select(F.struct("conv_id").alias("conv"), F.col("turn").cast("long"), text("role"), text("text"))
        .groupBy("conv", "turn", "role", "text").agg(F.count("*").cast("int").alias("copies"))
        .withColumn("hash", F.xxhash64("role", "text"))
    )
    repeated = (
        rows.groupBy("conv", "hash").agg(F.min(F.struct("turn")).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    blank = ~F.col("text").rlike(WORD)
    again = F.coalesce(F.struct("turn") > F.col("earliest"), F.lit(False))
    cut = ~(blank | again | F.col("text").rlike(rf"[.!?]{SPACE}*+\z"))
    first = F.substring("role", 1, 1)
    code = F.concat(
        F.when(first.isin("s", "u", "a"), first).otherwise("x"), F.when(blank | again, GONE).when(cut, CUT).otherwise(FINE)
    )
    copies = F.col("copies").cast("long")
    return (
        rows.join(repeated, ["conv", "hash"], "left")
        .groupBy("conv", F.struct(F.shiftright("turn", PIECE.bit_length() - 1).alias("number")).alias("piece"))
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text", code.alias("code"), "copies"))).alias("turns"),
            F.count_distinct("turn").alias("numbers"),
            F.sum(F.when(blank, copies).otherwise(0)).alias("blank"),
            F.sum(F.when(blank, 0).when(again, copies).otherwise(copies - 1)).alias("duplicate"),
            F.count_if(cut).alias("truncated"),
        )
        .withColumns({"codes": F.array_join("turns.code", ""), "copies": F.col("turns.copies")})
    )


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation at the least cost.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.
    Turns are ordered by ``turn`` (null first), then ``role`` and ``text``.  A
    turn is faulty by the first that holds: *blank*, without a word, as a null
    text is; *duplicate*, if its role and text stood earlier in the conversation;
    *truncated*, if it doesn't end in ``.``, ``!`` or ``?``.  Blank and duplicate
    turns are deleted.  Only the first letter of a role matters; a null role has none.

    Returns two tables.  The first has a row per conversation: ``conv_id``,
    ``gaps`` (turn numbers missing between the first and the last), the numbers of
    ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` neighbours,
    the ``cost`` of the repair and its ``audit``, the first letters of keep,
    rerole, delete and insert in order.  The second has the turns after the
    repair: ``conv_id, piece, place, role, text``, in order of piece and place.  A
    null ``conv_id`` is a conversation of its own; an empty table gives two empty ones.

    Only the audits of a conversation meet in one row, never its texts.
    """
    parsed = F.pandas_udf(_parse_pieces, PARSED)("codes", "copies")
    pieces = cut_lineage(_pieces(turns).withColumn("parsed", parsed))
    ends = F.concat(F.substring("codes", 1, 1), F.substring("codes", -2, 1))
    added = ("numbers", "blank", "duplicate", "truncated")
    parsed = pieces.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("piece", F.col("parsed.ways").alias("ways"), ends.alias("ends")))).alias("pieces"),
        F.max(F.array_max("turns.turn")).alias("last"),
        F.min(F.array_min("turns.turn")).alias("first"),
        F.sum("parsed.illegal").alias("illegal"),
        *[F.sum(name).alias(name) for name in added],
    ).withColumn("joined", F.pandas_udf(_join_pieces, JOINED)("pieces"))
    report = parsed.select(
        "conv.conv_id",
        F.coalesce(F.col("last") - F.col("first") + 1 - F.col("numbers"), F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        (F.col("illegal") + F.col("joined.between")).alias("illegal"),
        "joined.cost",
        F.array_join("joined.parts.audit", "").alias("audit"),
    )
    parts = parsed.select("conv", F.inline(F.arrays_zip("pieces.piece", "joined.parts")))
    edited = pieces.join(parts, ["conv", "piece"]).withColumn(
        "left", F.pandas_udf(_apply_audits, EDITED)("codes", "copies", "parts.first", "parts.audit")
    )
    old = F.get("turns", F.col("new.turn"))
    repaired = edited.select("conv", "piece", "turns", F.posexplode("left").alias("place", "new")).select(
        "conv.conv_id",
        F.col("piece.number").alias("piece"),
        "place",
        F.coalesce("new.role", old["role"]).alias("role"),
        F.when(F.col("new.turn") >= 0, old["text"]).otherwise("").alias("text"),
    )
    return report, repaired
