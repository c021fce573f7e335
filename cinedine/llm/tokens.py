"""Token counts with a whole-token shortcut.

A byte-level BPE tokenizer first cuts a text into pre-tokens and then merges
each one by itself.  Most pre-tokens are a vocabulary entry as a whole.  Which
entries really come out as one token is proved once, by encoding every
vocabulary string alone; those pre-tokens count 1 without any merging, and only
the others go to the tokenizer.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE cuts texts into pre-tokens.
PRETOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Merged pre-tokens that a Python worker remembers before it starts afresh.
REMEMBERED = 200_000


def whole_tokens(definition: str) -> list[str]:
    """The vocabulary strings that the tokenizer encodes, alone, as one token."""
    tokenizer = Tokenizer.from_str(definition)
    added = {t["content"] for t in json.loads(definition)["added_tokens"]}
    strings = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    strings = [s for s in strings if s and "�" not in s and s not in added]
    encoded = tokenizer.encode_batch(strings, add_special_tokens=False)
    return sorted({s for s, e in zip(strings, encoded, strict=True) if len(e.ids) == 1})


class Counter(dict):
    """Tokens per pre-token: whole tokens from the start, merged ones as they turn up."""

    def __init__(self, definition: str, whole: list[str]):
        super().__init__(dict.fromkeys(whole, 1))
        self.tokenizer = Tokenizer.from_str(definition)
        self.whole = whole
        self.added = [t["content"] for t in json.loads(definition)["added_tokens"]]
        self.cut = regex.compile(PRETOKEN).findall

    def __missing__(self, piece: str) -> int:
        n = len(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= 64:
            if len(self) > REMEMBERED + len(self.whole):
                self.clear()
                self.update(dict.fromkeys(self.whole, 1))
            self[piece] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if any(a in text for a in self.added):  # added tokens are cut out before anything else
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return sum(map(self.__getitem__, self.cut(text)))


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole ``text`` as the tokenizer library counts them.

    ``definition`` is the JSON text of a byte-level BPE tokenizer; it and its
    proved whole tokens are bounded by the vocabulary and are broadcast.
    Returns ``doc_id, n_bytes, n_tokens, over_limit``, a row per input row.  A
    null text counts as empty: 0 bytes and 0 tokens.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(definition)))

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = Counter(*shared.value)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)

