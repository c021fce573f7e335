"""Toxic texts by a string-kernel support vector machine.

The kernel compares the subsequences of three characters that two fragments of
text share, gaps allowed; each one counts less the further it is spread.  So an
insult is still close to itself with characters put between its letters.  The
kernel is approximated on a few landmark fragments (Nyström), and a linear
support vector machine is trained on that.

Most fragments are like no toxic landmark at all.  Sums over the subsequences of
all toxic landmarks, kept in one table, tell so at once; only the fragments that
come near enough are compared with every landmark.

One odd fragment can be chance.  A text is judged by its two worst different
fragments together.
"""

from __future__ import annotations

import heapq
import re
import string
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents of each class that training reads at most.
SAMPLE = 2000

# Longest fragment compared as one, in characters; longer ones are cut into
# overlapping windows.
WIDTH = 24

# Spread of a subsequence, and how much less it counts per character of spread.
SPREAD = 6
DECAY = 0.7
OFFSETS = [(a, b) for b in range(2, SPREAD + 1) for a in range(1, b)]

# Codes: 0 nothing, 1-26 letters, 27 digits, 28 symbols, 29-62 other letters,
# 63 the start of a word.
CODES = 64
START = "\x02"
TOXIC_LANDMARKS = 96
CLEAN_LANDMARKS = 96

# How sharply the kernel falls with distance.
SHARPNESS = 4.0

# Fragments that a Python worker remembers before it starts afresh.
REMEMBERED = 400_000

# Single letters set apart by spaces or marks, as in "w o r d" or "w.o.r.d".
SPELLED = re.compile(r"(?<!\S)(?:\w[\s.*_-]+){2,}\w(?!\S)")
MARKS = str.maketrans("", "", string.punctuation)
APART = re.compile(r"[\s.*_-]+")

# Worst fragments that a text is judged by.
WORST = 2

# Cost of errors against a wide margin, and of clean texts called toxic against
# toxic ones missed: most texts are clean.
COST = 1000.0
CLEAN_WEIGHT = 2.0

# Margin of a fragment that is like no toxic landmark.
LOW = -1.5


class Model(NamedTuple):
    """What scores a text: tables over subsequences, the machine, and the scale of a margin."""

    rows: np.ndarray  # the row of each subsequence in the tables; 0 if no landmark has it
    near: np.ndarray  # the toxic landmarks together
    least: float  # sum from which a fragment is compared with each landmark
    landmarks: np.ndarray  # a column for each
    weights: np.ndarray
    bias: float
    cut: float
    slope: float


def fragments(text: str | None) -> set[str]:
    """The lower-cased words of a text, each after a start mark and without the marks in it.

    Letters that are spelled apart count as a word.
    """
    lower = (text or "").lower()
    words = set(SPELLED.sub(lambda m: APART.sub("", m[0]), lower).split())
    return {START + w.translate(MARKS) for w in words}


def _codes(words: list[str]) -> np.ndarray:
    points = np.array(words, f"U{WIDTH}").view(np.uint32).reshape(len(words), WIDTH)
    codes = np.where(points > 127, 29 + points % 34, 28)
    codes[(points >= 48) & (points <= 57)] = 27
    letters = (points >= 97) & (points <= 122)
    codes[letters] = points[letters] - 96
    codes[points == ord(START)] = CODES - 1
    codes[points == 0] = 0
    return codes.astype(np.int32)


def _scale(codes: np.ndarray) -> np.ndarray:
    """One over the norm of a fragment of the same length without repeated letters."""
    length = (codes > 0).sum(axis=1)
    square = sum(np.maximum(length - b, 0) * DECAY ** (2 * b) for _, b in OFFSETS)
    return 1 / np.sqrt(np.maximum(square, DECAY**4))


def _places(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each spread, the number of the subsequence that starts at each character."""
    for a, b in OFFSETS:
        n = WIDTH - b
        full = codes[:, b:] > 0
        yield ((codes[:, :n] * CODES + codes[:, a : a + n]) * CODES + codes[:, b:]) * full, DECAY**b


def _table_rows(landmarks: list[str]) -> np.ndarray:
    """A row for every subsequence that some landmark has, from 1 on."""
    rows = np.zeros(CODES**3, np.int32)
    found = np.unique(np.concatenate([places.ravel() for places, _ in _places(_codes(landmarks))]))
    found = found[found > 0]
    rows[found] = np.arange(1, len(found) + 1)
    return rows


def _features(words: list[str], rows: np.ndarray) -> np.ndarray:
    """A column per word with the weight of each subsequence that has a row."""
    codes = _codes(words)
    out = np.zeros((rows.max() + 1, len(words)), np.float32)
    columns = np.arange(len(words))[:, None]
    for places, weight in _places(codes):
        np.add.at(out, (rows[places], columns), weight)
    out[0] = 0
    return out * _scale(codes).astype(np.float32)


def margins(words: list[str], rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of weights over the subsequences of every word."""
    codes = _codes(words)
    total = np.zeros((len(words), *weights.shape[1:]))
    for places, weight in _places(codes):
        total += weight * weights[rows[places]].sum(axis=1)
    scale = _scale(codes)
    return total * (scale if weights.ndim == 1 else scale[:, None])


def _windows(word: str) -> list[str]:
    return [word[i : i + WIDTH] for i in range(0, max(1, len(word) - WIDTH // 2), WIDTH // 2)]


def _kernels(words: list[str], rows: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """The kernel of every word with every landmark."""
    parts = [margins(words[i : i + 500], rows, landmarks) for i in range(0, len(words), 500)]
    return np.exp(SHARPNESS * (np.vstack(parts) - 1))


class Scorer:
    """Scores texts by their worst fragments, remembering fragments between texts."""

    def __init__(self, model: Model):
        self.model, self.known = model, {}

    def learn(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            pieces = [_windows(w) for w in part]
            flat = [p for x in pieces for p in x]
            found = np.full(len(flat), LOW)
            near = np.flatnonzero(margins(flat, self.model.rows, self.model.near) >= self.model.least)
            if len(near):
                kernels = _kernels([flat[i] for i in near], self.model.rows, self.model.landmarks)
                found[near] = np.clip(kernels @ self.model.weights + self.model.bias, LOW, 2.0)
            firsts = np.cumsum([0, *map(len, pieces[:-1])])
            self.known.update(zip(part, np.maximum.reduceat(found, firsts).tolist(), strict=True))

    def margins(self, texts: list[str | None]) -> np.ndarray:
        """The mean margin of the worst fragments of each text."""
        out = np.full((len(texts), WORST), LOW)
        for at in range(0, len(texts), 64):
            found = [fragments(t) for t in texts[at : at + 64]]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.learn(set().union(*found))
            for i, words in enumerate(found, at):
                worst = heapq.nlargest(WORST, map(self.known.__getitem__, words))
                out[i, : len(worst)] = worst
        return out.mean(axis=1)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.model.slope * (self.margins(texts) - self.model.cut)))


def _witnesses(toxic: list[set[str]], clean: Counter, n_clean: int) -> list[str]:
    """Few fragments that give most toxic texts away, each text by several, and hardly any clean one."""
    chosen: list[str] = []
    counts = Counter(w for words in toxic for w in words)
    missing = [WORST] * len(toxic)
    least = max(2, len(toxic) // 200)
    rare = {w: 10 * clean[w] * len(toxic) / max(1, n_clean) for w, n in counts.items() if n >= least}
    texts_of: dict[str, list[int]] = {w: [] for w in rare}
    for i, words in enumerate(toxic):
        for w in words & rare.keys():
            texts_of[w].append(i)
    gain = {w: counts[w] - cost for w, cost in rare.items()}
    while gain and len(chosen) < TOXIC_LANDMARKS:
        best = max(sorted(gain), key=gain.get)
        if gain.pop(best) < least:
            break
        chosen.append(best)
        for i in texts_of[best]:
            missing[i] -= 1
            if not missing[i]:
                for w in toxic[i] & gain.keys():
                    gain[w] -= 1
    return chosen


def _machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, both classes weighing the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    each = np.where(y > 0, 1 / max(1, (y > 0).sum()), 1 / max(1, (y < 0).sum())) * COST
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ w) < 1
        weighted = x[inside] * each[inside, None]
        new = np.linalg.solve(ridge + weighted.T @ x[inside], weighted.T @ y[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = w + (new - w) * 0.7
    return w


def fit(texts: list[str | None], toxic: list[bool]) -> Model:
    """Train on labelled texts.

    A toxic text is toxic by a few fragments of some of its sentences.  Those
    that give toxic texts away are the positive examples, also with a character
    put into them; fragments of clean texts are the negative ones.  Without
    texts of both classes every score is low or high, as the labels are.
    """
    bags = [fragments(t) for t in texts]
    bad = [b for b, t in zip(bags, toxic, strict=True) if t]
    good = [b for b, t in zip(bags, toxic, strict=True) if not t]
    clean = Counter(w for b in good for w in b)
    words = _witnesses(bad, clean, len(good))
    if not words or clean.keys() <= set(words):
        none = np.zeros((1, 1))
        cut = LOW - 1 if bad and not good else 0.0
        return Model(np.zeros(CODES**3, np.int32), none[0], 1.0, none, none[0], LOW, cut, 8.0)

    rows = _table_rows(words)
    near = _features(words, rows).max(axis=1)
    broken = [w[:i] + c + w[i:] for w in words for i in range(2, len(w)) for c in "ex"]
    least = float(margins(words + broken, rows, near).min())
    others = [w for w, _ in sorted(clean.items(), key=lambda x: (-x[1], x[0])) if w not in set(words)]
    close = [margins(others[i : i + 10_000], rows, near) >= least for i in range(0, len(others), 10_000)]
    others = [w for w, is_close in zip(others, np.concatenate(close), strict=True) if is_close] or others[:1]

    centres = words + others[:CLEAN_LANDMARKS]
    rows = _table_rows(centres)
    landmarks = _features(centres, rows)
    near = landmarks[:, : len(words)].max(axis=1)
    values, vectors = np.linalg.eigh(_kernels(centres, rows, landmarks))
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    examples = words + broken + others
    truth = np.where(np.arange(len(examples)) < len(words) + len(broken), 1.0, -1.0)
    w = _machine(_kernels(examples, rows, landmarks) @ root, truth)
    model = Model(rows, near, least, landmarks, root @ w[:-1], float(w[-1]), 0.0, 8.0)

    # the cut between the classes of texts that costs least, in the middle of its gap
    found, is_toxic = Scorer(model).margins(texts), np.array(toxic, bool)
    order = np.argsort(found, kind="stable")
    missed = np.concatenate([[0], np.cumsum(is_toxic[order])]) / is_toxic.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(~is_toxic[order])]) / (~is_toxic).sum()
    edges = np.concatenate([[LOW - 0.1], found[order], [2.1]])
    gaps = edges[1:] - edges[:-1]
    cost = np.where(gaps > 0, missed + CLEAN_WEIGHT * alarms, np.inf)
    best = int(np.argmin(cost))
    return model._replace(cut=float(edges[best] + edges[best + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fit on at most ``sample`` labelled documents of each class, chosen by hash.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null is no label).  Only
    texts and these labels are learned from.
    """
    chosen = None
    for toxic in (1, 0):
        part = labels.where(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("is_toxic")).distinct()
        part = part.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
        chosen = part if chosen is None else chosen.union(part)
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("text", "is_toxic").distinct().orderBy(F.xxhash64("text"), "is_toxic").collect()
    )
    return fit([r[0] for r in rows], [r[1] == 1 for r in rows])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and toxicity ``score`` from 0 to 1 of every whole text, a row per input row.

    A null or empty text has none and
    scores low.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(shared.value)
        for texts in batches:
            yield pd.Series(scorer.scores(texts.tolist()), dtype="float64")

    return docs.select("doc_id", scores("text").alias("score"))
