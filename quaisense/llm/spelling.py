"""Grouping spelling variants: words one typing slip apart from a far more frequent one.

A word is seen as the set of its letters, each with its number: ``pepper`` has
e1 e2 p1 p2 p3 r1.  One inserted or deleted letter changes one element of that
set, one replaced letter changes two.  The elements are dealt into PARTS parts,
so two near words agree in all but two parts at most.  Every word gets a
signature for each way to leave two parts out, and near words share at least
one.  Words that share a signature meet in a task, which verifies them letter
by letter and reports each near pair under one signature only.

Nothing is ever paired by Spark: a task returns, for each word, how many near
words it saw and the most frequent of them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaisense.llm.groups import grouped, whole_groups
from quaisense.llm.text import written

RUN = re.compile("[a-zÀ-ÿ]+")
COUNTED_TOGETHER = 200_000  # distinct words that a task holds before it passes their counts on
PARTS = 5
CELL_WORDS = 50_000

LEFT_OUT = tuple(combinations(range(PARTS), 2))
# The first signature under which two words meet that differ in parts i and j.
MEETING = np.array([[next(k for k, gone in enumerate(LEFT_OUT) if {i, j} <= {*gone}) for j in range(PARTS)] for i in range(PARTS)])

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def word_counts(docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``word`` and its occurrences ``n`` in all texts.

    Words are runs of the letters A to Z and U+00C0 to U+00FF; only A to Z are
    lower-cased.  Shorter and rarer words are left out.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch["text"]:
                if t:
                    seen.update(RUN.findall(t.encode().lower().decode()))
                if len(seen) > COUNTED_TOGETHER:
                    yield pd.DataFrame(seen.items(), columns=["word", "n"])
                    seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"])

    counted = docs.select(F.col(f"`{text}`").alias("text")).mapInPandas(count, "word string, n long")
    return (
        counted.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    )


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class Letters:
    """All letters of some words, one after another: word, place in it, code and
    number (the how-manieth of its kind), and how many of its kind there are."""

    def __init__(self, words: list[str]):
        self.codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(lengths) - lengths
        self.word = np.repeat(np.arange(len(words)), lengths)
        self.place = np.arange(len(self.codes)) - self.starts[self.word]
        kind = self.word * 256 + self.codes
        order = np.argsort(kind, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(kind[order]) != 0])
        sizes = np.diff(np.r_[first, len(kind)])
        self.number, self.count = np.empty_like(kind), np.empty_like(kind)
        self.number[order] = np.arange(len(kind)) - np.repeat(first, sizes) + 1
        self.count[order] = np.repeat(sizes, sizes)


def _part(codes: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The part that an element, a letter with its number, belongs to."""
    return (_mixed((codes * 64 + numbers).astype(np.uint64) * BASE) % np.uint64(PARTS)).astype(np.int64)


def signatures(words: list[str]) -> np.ndarray:
    """A row for each word with a 64-bit signature for each pair of parts left out."""
    letters = Letters(words)
    parts = np.zeros((len(words), PARTS), np.uint64)
    elements = _mixed((letters.codes * (1 << 32) + letters.number).astype(np.uint64) * BASE)
    np.add.at(parts, (letters.word, _part(letters.codes, letters.number)), elements)
    parts = _mixed(parts + np.arange(PARTS, dtype=np.uint64) * BASE)
    kept = [[p for p in range(PARTS) if p not in gone] for gone in LEFT_OUT]
    return np.stack([_mixed(parts[:, k].sum(axis=1, dtype=np.uint64) + np.uint64(i)) for i, k in enumerate(kept)], axis=1).view(np.int64)


def _equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places with equal keys."""
    order = np.argsort(keys, kind="stable")
    ranked, found, step = keys[order], [np.empty((2, 0), np.int64)], 1
    at = np.arange(len(keys))
    while len(at := at[at + step < len(keys)]):
        at = at[ranked[at] == ranked[at + step]]
        found.append(np.stack([order[at], order[at + step]]))
        step += 1
    a, b = np.concatenate(found, axis=1)
    return a, b


def near_pairs(words: list[str], group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of words of a group that differ by one letter inserted, deleted or
    replaced, and the number of the signature that reports them.

    Words are compared by hashes of what is left without one letter; matches are then checked.
    """
    letters = Letters(words)
    power = np.cumprod(np.r_[np.uint64(1), np.full(max(map(len, words), default=1), BASE)])[letters.place]
    value = _mixed((letters.codes + 1).astype(np.uint64) * BASE) * power
    total = np.add.reduceat(value, letters.starts)
    upto = np.cumsum(value)
    upto = upto - (upto - value)[letters.starts][letters.word]  # up to the letter, the letter included
    whole, own = total[letters.word], _mixed(group.astype(np.uint64) + np.uint64(1))

    x, y = _equal_keys(_mixed(whole - value + letters.place.astype(np.uint64) * BASE) ^ own[letters.word])
    a, b, part = letters.word[x], letters.word[y], _part(letters.codes, letters.count)
    replaced = np.stack([a, b, MEETING[part[x], part[y]], letters.place[x], letters.place[y]])

    # Of equal neighbours only the last one is taken out: the others leave the same word.
    last = np.r_[(letters.codes[1:] != letters.codes[:-1]) | (letters.word[1:] != letters.word[:-1]), True][: len(letters.codes)]
    shorter = (_mixed(upto - value + (whole - upto) * BASE_INVERSE) ^ own[letters.word])[last]
    full = _mixed(total) ^ own
    order = np.argsort(full, kind="stable")
    place = np.minimum(np.searchsorted(full[order], shorter), len(order) - 1)
    hit = full[order][place] == shorter
    x, b = np.flatnonzero(last)[hit], order[place[hit]]
    deleted = np.stack([letters.word[x], b, MEETING[part[x], part[x]], letters.place[x], np.full(len(x), -1)])

    found = np.concatenate([replaced, deleted], axis=1)

    def without(word: str, place: int) -> str:
        return word[:place] + word[place + 1 :] if place >= 0 else word

    true = [without(words[a], i) == without(words[b], j) for a, b, _, i, j in found.T.tolist()]
    a, b, meeting, _, _ = found[:, np.array(true, bool)]
    return a, b, meeting


def near_words(words: DataFrame) -> DataFrame:
    """For every ``word`` with near words: their number ``n_near`` and the most frequent
    of them, ``best`` with its count ``best_n`` (ties: the first in code-point order).

    ``words`` has distinct ``word`` and ``n``, and is read more than once.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                signed = signatures(batch["word"].tolist())
                rows = batch.loc[batch.index.repeat(len(LEFT_OUT))]
                yield rows.assign(which=np.tile(np.arange(len(LEFT_OUT)), len(batch)), signature=signed.ravel())

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "signature", "low", "high"):
            rows = rows.reset_index(drop=True)
            group = rows.groupby(["signature", "low", "high"], sort=False).ngroup().to_numpy()
            a, b, meeting = near_pairs(rows["word"].tolist(), group)
            which, part, split = (rows[c].to_numpy() for c in ("which", "part", "low"))
            apart = split != rows["high"].to_numpy()
            once = (which[a] == meeting) & ((part[a] != part[b]) == apart[a])
            a, b = np.r_[a[once], b[once]], np.r_[b[once], a[once]]
            met = pd.DataFrame({"at": a, "best_n": rows["n"].to_numpy()[b], "best": rows["word"].to_numpy()[b]})
            met = met.sort_values(["at", "best_n", "best"], ascending=[True, False, True])
            best = met.groupby("at", sort=False).agg(n_near=("best_n", "size"), best_n=("best_n", "first"), best=("best", "first"))
            yield best.assign(word=rows["word"].to_numpy()[best.index])[["word", "n_near", "best_n", "best"]]

    signed = written(words.select("word", "n").mapInPandas(sign, "word string, n long, which int, signature long"), "word_signatures")
    # A signature that very many words share is split into parts, and each two parts meet in a cell.
    crowded = signed.groupBy("signature").agg(F.ceil(F.count(F.lit(1)) / CELL_WORDS).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1).cast("long"))
    dealt = signed.join(written(crowded, "crowded_signatures"), "signature", "left").withColumn("part", F.pmod(F.xxhash64("word"), parts))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), parts - 1),
        lambda q: F.struct(F.least("part", q).alias("low"), F.greatest("part", q).alias("high")),
    )
    met = grouped(dealt.select("word", "n", "which", "signature", "part", F.inline(cells)), "signature", "low", "high")
    found = met.mapInPandas(verify, "word string, n_near long, best_n long, best string")
    best = F.min(F.struct((-F.col("best_n")).alias("less"), "best"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b")).select(
        "word", "n_near", F.col("b.best").alias("best"), (-F.col("b.less")).alias("best_n")
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word on the way from form to form.

    ``forms`` has ``word`` and ``form``, without circles.  Each round doubles the steps taken.
    """
    table = written(forms.select("word", F.col("form").alias("root")), "word_roots")
    while True:
        onward = table.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(table.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word_roots")
        if moved.where("next is not null").isEmpty():
            return moved.select("word", "root")
        table = moved.select("word", "root")


def variants(
    docs: DataFrame, text: str = "text", min_letters: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """Every frequent word with the word it is a spelling variant of.

    Returns ``word``, ``form`` (its most frequent near word, if that occurs at
    least ``times`` as often), ``root`` (the last word on the way from form to
    form, or the word itself), ``n``, ``n_near`` (number of near words) and
    ``form_n``.  Near words differ by one inserted, deleted or replaced letter.

    Null and empty texts have no words, repeated rows count each time, and an
    empty table gives an empty result.
    """
    if min_letters < 2 or times < 2:
        raise ValueError("min_letters and times must be at least 2")
    words = written(word_counts(docs, text, min_letters, min_count), "word_counts")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= F.col("n") * times
    formed = written(
        near.select(
            "word",
            F.when(is_form, F.col("best")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best_n")).alias("form_n"),
        ),
        "word_forms",
    )
    ends = roots(formed.where("form is not null"))
    return formed.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
