"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found by anchor points.  The
anchors are the words of the Hamming code of 31 bits, a covering code: every
31-bit string lies within one bit of an anchor.  Of two fingerprints that
differ in up to ``max_bits`` bits, the lower or the upper 31 bits differ in at
most half as many, so in that part one of them is within one bit of an anchor
and the other within ``1 + max_bits // 2``.  Each fingerprint therefore goes,
for both parts, to every anchor within that distance, and fingerprints are
compared anchor by anchor on all 64 bits.

Equal fingerprints are merged first, so thousands of copies count as one.  An
anchor with many fingerprints is split into cells of bounded size in which all
of its pairs still meet.  A cell returns a link per member, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaisense.llm.components import components
from quaisense.llm.groups import grouped, split_large, whole_groups
from quaisense.llm.text import written

PART_BITS = 31
CELL_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of the XXH64 hashes of all word shingles.

    A to Z are lower-cased.  A text with fewer words than a shingle is one
    shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(n))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, seed) for s in shingles), "<u8", len(words) - n + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 15):
        part = hashes[at : at + (1 << 15)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``docs`` without its text but with ``fingerprint``, a long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in (text, "fingerprint")], of(text).alias("fingerprint"))


def _flips(distance: int) -> list[list[int]]:
    """For each syndrome the bit masks of up to ``distance`` bits that lead to an anchor, shortest first."""
    found: list[list[int]] = [[] for _ in range(PART_BITS + 1)]
    for n in range(distance + 1):
        for places in combinations(range(1, PART_BITS + 1), n):
            syndrome = 0
            for p in places:
                syndrome ^= p
            found[syndrome].append(sum(1 << (p - 1) for p in places))
    return found


def _anchors(part: Column, distance: int) -> Column:
    """Anchors within ``distance`` bits of ``part``, the nearest first."""
    syndrome = F.lit(0)
    for k in range(5):
        mask = sum(1 << (p - 1) for p in range(1, PART_BITS + 1) if p >> k & 1)
        syndrome = syndrome + F.bit_count(part.bitwiseAND(F.lit(mask))) % 2 * (1 << k)
    flips = F.array(*[F.array(*[F.lit(m).cast("long") for m in masks]) for masks in _flips(distance)])
    return F.transform(F.get(flips, syndrome), lambda m: part.bitwiseXOR(m))


def _place(part: int):
    """Tells the anchors of the two parts apart and marks the nearest."""
    return lambda a, i: F.struct((a * 2 + part).alias("anchor"), (i == 0).alias("near"))


def linked(prints: np.ndarray, near: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the place of the first one it is connected with.

    Only pairs with at least one member ``near`` the anchor are compared: the
    others meet at an anchor of their own.  Members found are not looked for
    again, so a dense group costs one pass over it.
    """
    prints = prints.astype(np.uint64)  # of a negative number only the bits of its absolute value would count
    root = np.full(len(prints), -1)
    left = [np.flatnonzero(near), np.flatnonzero(~near)]
    for start in range(len(prints)):
        if root[start] >= 0:
            continue
        root[start] = start
        queue = [start]
        while queue:
            at = queue.pop()
            for k in (0, 1) if near[at] else (0,):
                others = left[k] = left[k][root[left[k]] < 0]
                found = others[np.bitwise_count(prints[others] ^ prints[at]) <= max_bits]
                root[found] = start
                queue.extend(found.tolist())
    return root


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ids that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct ``fingerprint`` and an ``id`` each.
    """
    distance = 1 + max_bits // 2
    parts = (
        F.col("fingerprint").bitwiseAND(F.lit((1 << PART_BITS) - 1)),
        F.shiftrightunsigned("fingerprint", 64 - PART_BITS),
    )
    places = F.concat(*[F.transform(_anchors(part, distance), _place(k)) for k, part in enumerate(parts)])
    sent = prints.select("id", "fingerprint", F.inline_outer(places))
    sizes = sent.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("near").alias("any")).where("n > 1 and any")
    # Size estimates leave out that each fingerprint becomes many rows, so without the hint one side may be broadcast.
    met = split_large(sent.join(sizes.drop("any").hint("merge"), "anchor"), "anchor", "n", CELL_ROWS)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, "anchor", "cell"):
            ids, bits, near = (rows[c].to_numpy() for c in ("id", "fingerprint", "near"))
            key = rows[["anchor", "cell"]].to_numpy()
            edges = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1), True])
            pairs = []
            for a, b in zip(edges[:-1], edges[1:]):
                if b - a > 1:
                    root = linked(bits[a:b], near[a:b], max_bits)
                    found = np.flatnonzero(root != np.arange(b - a))
                    pairs.append(np.stack([ids[a + found], ids[a + root[found]]], axis=1))
            if pairs:
                yield pd.DataFrame(np.concatenate(pairs), columns=["a", "b"])

    rows = grouped(met.select("anchor", "cell", "near", "fingerprint", "id"), "anchor", "cell")
    return rows.mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links of up to
    ``max_bits`` differing bits, the row's own included.  Null and empty texts
    have fingerprint 0 and are linked like any other.  A row without an id
    takes the component of its fingerprint.  Repeated rows stay repeated.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("max_bits must be between 0 and 5")
    prints = written(
        fingerprints(docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")), "text", shingle_words),
        "fingerprints",
    )
    distinct = written(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct_fingerprints")
    groups = components(links(distinct.where("id is not null"), max_bits).select("a", "b"))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def first_of_groups(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: the one with the smallest id.

    Groups are those of the texts alone, so rows without an id and different
    texts under one id are judged like all others.  Rows without an id come
    last, and a hash of all columns breaks ties.
    """
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    place = F.struct(F.col(f"`{id}`").isNull().alias("unnamed"), F.col(f"`{id}`").alias("id"), row.alias("row"))
    prints = fingerprints(docs.select(place.alias("place"), F.col(f"`{text}`").alias("text")), "text", shingle_words)
    distinct = written(prints.groupBy("fingerprint").agg(F.min("place").alias("place")), "first_fingerprints")
    groups = components(links(distinct.select("fingerprint", F.col("fingerprint").alias("id")), max_bits).select("a", "b"))
    named = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    firsts = named.groupBy(F.coalesce("component", "fingerprint")).agg(F.min("place").alias("place"))
    firsts = written(firsts.select(F.col("place.id").alias("_id"), F.col("place.row").alias("_row")), "first_documents")
    kept = docs.withColumn("_own", row).join(firsts, F.col(f"`{id}`").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_row")), "left_semi")
    return kept.dropDuplicates([id, "_own"]).drop("_own")
