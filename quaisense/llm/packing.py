"""Packing tokenised documents into sequences of a fixed length.

A document longer than a sequence is cut into full pieces and a shorter first
one.  What remains to be packed is described by how many pieces there are of
each length: at most as many numbers as a sequence has tokens, whatever the
size of the corpus.  From these counts the Spark driver plans which lengths
share a sequence, and how often.  The plan goes back as a small table, and each
piece finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaisense.llm.text import written

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
RANKED_TOGETHER = 50_000

# Split pattern and special token of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def _encoding(ranks_path: str) -> tiktoken.Encoding:
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def tokenize(
    docs: DataFrame,
    ranks_path: str,
    id: str = "doc_id",
    text: str = "text",
    length: int = SEQUENCE_TOKENS,
    keep_ids: bool = True,
) -> DataFrame:
    """Pieces of up to ``length`` tokens of every document.

    Returns ``id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length``, ``ids_crc32`` and, with ``keep_ids``, ``ids`` (little-endian
    32-bit ids as binary).  Each document ends with END_OF_DOCUMENT, so null
    and empty texts have one token.  Only a document's first piece may be
    shorter.  ``ranks_path`` must be readable by every executor.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(ranks_path)
        for batch in batches:
            rows = []
            for doc, t in zip(batch["id"], batch["text"]):
                ids = np.array([*encoding.encode(t or "", allowed_special="all"), END_OF_DOCUMENT], "<u4")
                n = len(ids)
                first = (n - 1) % length + 1
                starts = [0, *range(first, n, length)]
                for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                    rows.append((doc, piece, a, b - a, ids[a:b].tobytes()))
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = ["id", "piece", "start", "length", "ids"]
    # As text, because pandas turns a column of numbers and nulls into floats.
    source = docs.select(F.col(f"`{id}`").cast("string").alias("id"), F.col(f"`{text}`").alias("text"))
    pieces = source.mapInPandas(cut, "id string, piece int, start long, length long, ids binary")
    kept = ["ids"] if keep_ids else []
    return pieces.select(F.col("id").cast("long").alias(id), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), *kept)


def _complement(gap: int, free: np.ndarray, most: int) -> tuple[int, ...] | None:
    """At most ``most`` (1 to 3) available lengths that fill ``gap`` exactly.

    ``free`` is indexed by length, so a sum is looked up by its missing part.
    """
    if free[gap] > 0:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        longer = np.arange((total + 1) // 2, total)
        fits = longer[(free[longer] > 0) & (free[total - longer] > (longer == total - longer))]
        return (int(fits[-1]), total - int(fits[-1])) if len(fits) else None

    if most > 1 and (found := pair(gap)):
        return found
    for longest in np.flatnonzero(free[:gap] > 0)[::-1].tolist() if most > 2 else ():
        if 3 * longest < gap:
            break
        free[longest] -= 1
        found = pair(gap - longest)
        free[longest] += 1
        if found:
            return (longest, *found)
    return None


def _filled(left: np.ndarray, longest: int, capacity: int, most: int) -> tuple[int, ...]:
    """Lengths of a sequence that opens with ``longest``: exact complements of
    up to ``most`` pieces, and the best fitting piece where there is none."""
    lengths, gap, free = [longest], capacity - longest, left.copy()
    free[longest] -= 1
    while gap and len(fits := np.flatnonzero(free[: gap + 1])):
        if most and (others := _complement(gap, free, most)):
            return (*lengths, *others)
        lengths.append(int(fits[-1]))
        free[fits[-1]] -= 1
        gap -= int(fits[-1])
    return tuple(lengths)


def plan(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many sequences are filled so.

    ``counts[n]`` pieces have length ``n``.  From the longest down, exact
    complements are used up, and what has none is packed by best fit, at once
    or after all exact ones.  Complements of several pieces can use up short
    pieces that long ones need later, so plans with complements of up to
    three, two, one and no pieces are made, and the one with the fewest
    sequences is taken.  It never needs more than best fit alone.
    """

    def made(most: int, exact_first: bool) -> list[tuple[tuple[int, ...], int]]:
        left, patterns = np.array(counts, np.int64), []
        for exact in (True, False) if exact_first else (False,):
            for longest in range(capacity, 0, -1):
                while left[longest]:
                    lengths = _filled(left, longest, capacity, most)
                    if exact and sum(lengths) < capacity:
                        break
                    each, times = np.unique(lengths, return_counts=True)
                    n = int((left[each] // times).min())
                    left[each] -= n * times
                    patterns.append((lengths, n))
        return patterns

    plans = [made(most, exact_first) for most in (3, 2, 1, 0) for exact_first in (True, False)]
    return min(plans, key=lambda patterns: sum(n for _, n in patterns))


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, list[int]]]:
    """Rows ``(length, first_rank, next_rank, first_sequence, offsets)``: pieces
    of a length go by rank into the sequences of each pattern that uses it."""
    rows, ranks, sequence = [], {}, 0
    for lengths, times in patterns:
        offsets: dict[int, list[int]] = {}
        at = 0
        for n in lengths:
            offsets.setdefault(n, []).append(at)
            at += n
        for n, own in offsets.items():
            first = ranks.get(n, 0)
            ranks[n] = first + times * len(own)
            rows.append((n, first, ranks[n], sequence, own))
        sequence += times
    return rows


def pack(pieces: DataFrame, id: str = "doc_id", capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in the sequence.

    ``pieces`` has ``id``, ``piece`` and ``length`` (1 to ``capacity``) and is
    read three times, so pass a written table.  Sequences are gapless from 0.
    Sequences of one full piece have negative ids.  Repeated rows are packed
    one by one, and an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    own = [F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]
    full = pieces.where(F.col("length") == capacity).select(
        *own, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    short = pieces.where(F.col("length") < capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for n, count in short.groupBy("length").count().collect():
        counts[n] = count
    rows = _places(plan(counts, capacity))
    # At most a few rows for each of the ``capacity`` lengths.
    places = spark.createDataFrame(rows, "n int, first_rank long, next_rank long, first_sequence long, offsets array<int>")

    # Ranks among pieces of a length: by group of bounded size, then the groups before it.
    groups = int(counts.sum()) // RANKED_TOGETHER + 1
    dealt = short.select(*own, F.pmod(F.xxhash64(id, "piece", F.lit(7)), F.lit(groups)).alias("_group"))
    sizes = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        F.col("length").alias("_length"), F.col("_group").alias("_of"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before")
    )
    inside = F.row_number().over(Window.partitionBy("length", "_group").orderBy(id, "piece"))
    ranked = (
        dealt.withColumn("_inside", inside - 1)
        .join(starts, (F.col("length") == F.col("_length")) & (F.col("_group") == F.col("_of")))
        .withColumn("_rank", F.col("_before") + F.col("_inside"))
    )
    nth, several = F.col("_rank") - F.col("first_rank"), F.size("offsets")
    packed = ranked.join(
        F.broadcast(places),
        (F.col("length") == F.col("n")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("next_rank")),
    ).select(
        *own,
        (F.col("first_sequence") + F.floor(nth / several)).alias("sequence_id"),
        F.get("offsets", (nth % several).cast("int")).cast("long").alias("offset"),
    )
    return full.unionByName(packed)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence: ``sequence_id`` and ``ids``, an array."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(parts["ids"], "")).alias("ids"))
