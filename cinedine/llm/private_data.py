"""Personal data in texts: patterns propose, checksums confirm, context decides.

Regular expressions propose spans.  Card numbers must pass the Luhn check and
account numbers the mod-97 check.  What has neither gets a score from its form
and from the words just before it, and counts from a threshold on.

The patterns use possessive repeats and look-behinds, so that long runs of
digits or letters are read once instead of once from every start.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinedine.llm.text import bind, total

# Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Two letters of a country, two digits, and what remains, in groups of four or in one."""
    groups, rest = divmod(length - 4, 4)
    end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{groups}}}{end}"


LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?=(?:[0-9][\x20-]?){12}[0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(_account(*x) for x in IBAN_COUNTRIES.items())})(?![A-Za-z0-9])",
}
# A local number is no part of a longer one, so longer ones are read whole and
# then not confirmed; four groups of four digits are a card.
PATTERNS["local_phone"] = "|".join((
    r"(?<![0-9+.()-])(?!(?:[0-9]{4}[\x20-]){3}[0-9]{4})\(?0[0-9]{1,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9])",
    PATTERNS["phone"],
    PATTERNS["card"],
    PATTERNS["iban"],
))
# A long word of letters and digits; the words before it tell whether it opens anything.
PATTERNS["secret"] = r"(?<![A-Za-z0-9_-])(?=[A-Za-z0-9_-]{20})(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{20,}+"

# A text without this can hold no match, and is not searched.
HINTS = {"email": "@", "ip": ".", "phone": "+"}

# Words of the context that speak for a kind, how many characters before a span
# they may lie, what a span scores by its form or checksum, what such a word
# adds, and the score from which a span counts.
CONTEXT = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|kontakt|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|adresse|client)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|credit|karte|carte|tarjeta|cvv)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
    "iban": r"(?i)\b(?:iban|account|bank|konto|compte|cuenta)\b",
    "local_phone": r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono)\b",
    "secret": r"(?i)(?:token|secret|passw|api.?key|\bkey|bearer|credential)",
}
NEAR = 40
FORM_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "secret": 0.3}
CONTEXT_SCORE = 0.3
THRESHOLD = 0.5

SPAN = "array<struct<kind: string, start: int, end: int, score: double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def value(i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = digit * (1 + i % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    return total(F.transform(F.sequence(F.lit(0), F.length(digits) - 1), value)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an account number in capital letters and digits leaves 1 when divided by 97."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account)), F.substring(account, 1, 4))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) - 55
        is_letter = char.rlike("[A-Z]")
        return F.when(is_letter, rest * 100 + letter).otherwise(rest * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.filter(F.split(moved, ""), lambda c: c != ""), F.lit(0), add) == 1


def _small_parts(match: Column) -> Column:
    """Whether every dotted number is at most 255."""
    plain = lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "")
    small = lambda part: F.when(F.length(plain(part)) > 3, False).otherwise(F.substring(plain(part), 1, 3).cast("int") <= 255)
    return F.forall(F.split(match, r"\."), small)


CONFIRMED: dict[str, Callable[[Column], Column]] = {
    "email": lambda m: F.lit(True),
    "ip": _small_parts,
    "card": lambda m: bind(_digits(m), lambda d: F.when(F.length(d).between(13, 19), luhn(d)).otherwise(False)),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
    "iban": lambda m: mod_97(F.replace(m, F.lit(" "))),
    "secret": lambda m: F.lit(True),
    "local_phone": lambda m: m.rlike("^[(0]") & F.length(_digits(m)).between(9, 12),
}


def find_kind(text: Column, kind: str) -> Column:
    """Confirmed spans of one kind that reach the threshold, in order.

    The text between the matches gives their places.
    """
    pattern = PATTERNS[kind]

    def starts(matches: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
        sizes = F.transform(matches, lambda m: F.length(m))

        def add(done: Column, step: Column) -> Column:
            start = done["at"] + step["gap"]
            return F.struct(
                (start + step["size"]).alias("at"), F.concat(done["starts"], F.array(start)).alias("starts")
            )

        steps = F.zip_with(F.slice(gaps, 1, F.size(matches)), sizes, lambda g, n: F.struct(g.alias("gap"), n.alias("size")))
        none = F.array().cast("array<int>")
        return F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("starts")), add)["starts"]

    def scored(matches: Column) -> Column:
        def one(match: Column, start: Column) -> Column:
            before = F.substring(text, F.greatest(start - NEAR, F.lit(0)) + 1, F.least(start, F.lit(NEAR)))
            score = FORM_SCORE[kind] + F.when(before.rlike(CONTEXT[kind]), CONTEXT_SCORE).otherwise(0.0)
            return F.when(
                CONFIRMED[kind](match),
                F.struct(
                    F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(match)).alias("end"),
                    F.least(score, F.lit(1.0)).alias("score"),
                ),
            )

        found = F.zip_with(matches, starts(matches), one)
        return F.filter(found, lambda s: s.isNotNull() & (s["score"] >= THRESHOLD))

    none = F.array().cast(SPAN)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    searched = bind(matches, lambda m: F.when(F.size(m) > 0, scored(m)).otherwise(none))
    return F.when(F.contains(text, F.lit(HINTS[kind])), searched).otherwise(none) if kind in HINTS else searched


def private_spans(docs: DataFrame) -> DataFrame:
    """Every span of personal data in every whole text.

    Returns ``doc_id, spans``, a row per input row.  A span has a ``kind``, its
    ``start`` and ``end`` in code points (end exclusive) and a ``score``; spans
    are ordered by kind as in ``PATTERNS``, then by place.  Spans of one kind
    never overlap.  A null text counts as empty and has none; other columns
    are ignored.
    """
    found = bind(F.coalesce("text", F.lit("")), lambda text: F.concat(*[find_kind(text, kind) for kind in PATTERNS]))
    return docs.select("doc_id", found.alias("spans"))

