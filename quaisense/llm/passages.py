"""Passages that repeat across documents, wherever they stand in a text.

Repeated passages are pasted into the middle of lines, so texts are compared
word by word.  A seed is SEED words that start where their hash is the smallest
among START_WINDOW places; two texts that share SEED + START_WINDOW - 1 words
in a row always share a seed.  Two passages whose shingles have a Jaccard
similarity of 0.8 and that differ inside share at least as many.

Every place of a seed is paired with its first place only, so a passage that
very many documents share costs one row for each of them.  From a seed the two
texts are aligned to both sides, over changed words too.  The similarity counts
on the whole aligned passage, and the passage is reported to its last word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaisense.llm.components import components
from quaisense.llm.text import written

SHINGLE = 5
SEED = 8
START_WINDOW = 15
PASSAGE = 15  # fewest words that count as a passage: 16 with another first or last word still do
SIMILARITY = 0.8
CHUNK, MARGIN = 128, 64  # words of a first place that are sent to its repeats, and more on both sides
SKIP, RESUME = 10, 4  # most words changed at one place, and equal words needed after them
STEP_DOCS = 500


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of a text; A to Z are lower-cased."""
    words = (text or "").encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def seeds(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where seeds start, and the hashes of the SEED words there.

    Texts with few places have a seed at each.
    """
    places = len(words) - SEED + 1
    if places <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = np.zeros(places, np.uint64)
    for k in range(SEED):
        mixed = (mixed ^ words[k : k + places]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    at = np.arange(places)
    if places >= 2 * START_WINDOW:
        views = np.lib.stride_tricks.sliding_window_view(mixed, START_WINDOW)
        at = np.unique(views.argmin(axis=1) + at[: len(views)])
    return at, mixed[at].view(np.int64)


def _forward(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int, int]]:
    """Equal runs ``(place in a, place in b, words)`` from the start of both on, over changed words."""
    runs, i, j = [], 0, 0
    while True:
        n = min(len(a) - i, len(b) - j)
        differ = a[i : i + n] != b[j : j + n]
        same = int(differ.argmax()) if differ.any() else n
        if same:
            runs.append((i, j, same))
        i, j = i + same, j + same
        near = a[i : i + SKIP + RESUME, None] == b[None, j : j + SKIP + RESUME]
        if min(near.shape) < RESUME:
            return runs
        rows, columns = (n - RESUME + 1 for n in near.shape)
        again = np.logical_and.reduce([near[k : k + rows, k : k + columns] for k in range(RESUME)])
        x, y = np.nonzero(again)
        if not len(x):
            return runs
        nearest = (x + y).argmin()
        i, j = i + int(x[nearest]), j + int(y[nearest])


def aligned(a: np.ndarray, b: np.ndarray, i: int, j: int) -> list[tuple[int, int, int]]:
    """Equal runs around the words ``i`` of ``a`` and ``j`` of ``b``, to both sides."""
    back = [(i - x - n, j - y - n, n) for x, y, n in _forward(a[:i][::-1], b[:j][::-1])]
    return back[::-1] + [(i + x, j + y, n) for x, y, n in _forward(a[i:], b[j:])]


def similar(runs: list[tuple[int, int, int]], similarity: float) -> list[tuple[int, int, int, int]]:
    """The widest passages that ``runs`` of two texts form: first and last word in each.

    Runs with up to SKIP other words between them belong together.  A
    passage's shingles, compared place by place, have the Jaccard similarity
    asked for.
    """
    joined: dict[int, list[list[int]]] = {}
    for i, j, n in sorted(set(runs)):
        own = joined.setdefault(i - j, [])
        if own and i <= own[-1][1]:
            own[-1][1] = max(own[-1][1], i + n)
        else:
            own.append([i, i + n])
    chains: list[list[tuple[int, int, int, int]]] = []
    near: list[list[tuple[int, int, int, int]]] = []  # chains that a run can still join
    for i, end, shift in sorted((i, end, shift) for shift, own in joined.items() for i, end in own):
        near = [chain for chain in near if i - chain[-1][1] <= SKIP]
        for chain in reversed(near):
            if not -SHINGLE < i - shift - chain[-1][3] <= SKIP:
                continue
            over = max(0, chain[-1][1] - i, chain[-1][3] - (i - shift))
            if over < min(SHINGLE, end - i) and max(i + over - chain[-1][1], i + over - shift - chain[-1][3]) <= SKIP:
                chain.append((i + over, end, i + over - shift, end - shift))
                break
        else:
            chains.append([(i, end, i - shift, end - shift)])
            near.append(chains[-1])
    # A single run is equal throughout.
    found = [(a, b - 1, c, d - 1) for ((a, b, c, d), *more) in chains if not more and b - a >= PASSAGE]
    parts = [np.array(chain) for chain in chains if len(chain) > 1]
    while parts:
        runs_ = parts.pop()
        if not len(runs_):
            continue
        common = np.r_[0, np.cumsum(np.maximum(runs_[:, 1] - runs_[:, 0] - SHINGLE + 1, 0))]
        both = common[None, 1:] - common[:-1, None]
        length = runs_[None, :, 1] - runs_[:, None, 0]
        every = length + runs_[None, :, 3] - runs_[:, None, 2] - 2 * (SHINGLE - 1) - both
        fits = (length >= PASSAGE) & (both > 0) & (both >= similarity * every) & np.tri(len(runs_), dtype=bool).T
        if fits.any():
            x, y = np.unravel_index(np.where(fits, length, 0).argmax(), fits.shape)
            found.append((int(runs_[x, 0]), int(runs_[y, 1]) - 1, int(runs_[x, 2]), int(runs_[y, 3]) - 1))
            parts += [runs_[:x], runs_[y + 1 :]]
    return found


def _places(docs: DataFrame) -> DataFrame:
    """``id``, ``word`` and ``seed`` of every seed."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b.iloc[at : at + STEP_DOCS] for b in batches for at in range(0, len(b), STEP_DOCS)):
            found = [seeds(word_hashes(t)) for t in batch["text"]]
            ids = np.repeat(batch["id"].to_numpy(), [len(at) for at, _ in found])
            yield pd.DataFrame({"id": ids, "word": np.concatenate([f[0] for f in found]), "seed": np.concatenate([f[1] for f in found])})

    return docs.mapInPandas(cut, "id long, word int, seed long")


def _chunks(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The words of the chunks that ``pairs`` names, as 32-bit hashes, with MARGIN words on both sides."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, t, chunks in zip(batch["id"], batch["text"], batch["chunks"]):
                words = word_hashes(t).astype(np.uint32)
                found += [(doc, c, words[max(0, c * CHUNK - MARGIN) : (c + 1) * CHUNK + MARGIN].tobytes()) for c in chunks.tolist()]
            yield pd.DataFrame(found, columns=["of", "chunk", "words"])

    wanted = pairs.groupBy(F.col("of").alias("id")).agg(F.collect_set("chunk").alias("chunks"))
    return docs.join(wanted, "id").select("id", "text", "chunks").mapInPandas(cut, "of long, chunk int, words binary")


def matches(docs: DataFrame, similarity: float) -> DataFrame:
    """Passages that stand in an earlier document: ``id``, ``first``, ``last``, the
    same of the earlier place (``of``, ``of_first``, ``of_last``) and ``seeds``."""
    places = written(_places(docs), "seeds")
    firsts = places.groupBy("seed").agg(F.min(F.struct("id", "word")).alias("kept"), F.max("id").alias("last_id"))
    firsts = firsts.where("last_id != kept.id").select("seed", F.col("kept.id").alias("of"), F.col("kept.word").alias("of_word"))
    met = places.join(written(firsts, "first_seeds"), "seed").where("id != of")
    both = F.shiftleft(F.col("word").cast("long"), 32) + F.col("of_word")
    chunk = F.floor(F.col("of_word") / CHUNK).cast("int")
    pairs = written(met.groupBy("id", "of", chunk.alias("chunk")).agg(F.collect_list(both).alias("places")), "seed_pairs")
    near = pairs.join(written(_chunks(docs, pairs), "first_chunks"), ["of", "chunk"])
    near = near.groupBy("id").agg(F.collect_list(F.struct("of", "chunk", "places", "words")).alias("near"))
    rows = docs.join(near, "id").select("id", "text", *[F.col(f"near.{c}").alias(c) for c in ("of", "chunk", "places", "words")])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc, t, *near in batch.itertuples(index=False):
                full = word_hashes(t)
                words, runs = full.astype(np.uint32), {}
                for of, chunk, places, other in zip(*near):
                    other, begin, own = np.frombuffer(other, np.uint32), max(0, chunk * CHUNK - MARGIN), []
                    known: dict[int, list[tuple[int, int]]] = {}  # by how far the places are apart
                    for place in np.sort(places).tolist():
                        i, j = place >> 32, (place & 0xFFFFFFFF) - begin
                        if any(a <= i < end for a, end in known.get(i - j, ())):
                            continue
                        if np.array_equal(words[i : i + SEED], other[j : j + SEED]):
                            for a, b, n in aligned(words, other, i, j):
                                own.append((a, b, n))
                                known.setdefault(a - b, []).append((a, a + n))
                    runs.setdefault(of, []).extend((a, b + begin, n) for a, b, n in own)
                at, hashes = seeds(full)
                for of, own in runs.items():
                    for first, last, of_first, of_last in similar(own, similarity):
                        inside = hashes[(at >= first) & (at <= last - SEED + 1)]
                        inside = inside if len(inside) else seeds(full[first : last + 1])[1][:1]
                        found.append((doc, first, last, of, of_first, of_last, inside))
            yield pd.DataFrame(found, columns=["id", "first", "last", "of", "of_first", "of_last", "seeds"])

    return rows.mapInPandas(compare, "id long, first int, last int, of long, of_first int, of_last int, seeds array<long>")


def repeated(docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Every stretch of words that repeats in another document: ``id``, ``first_word``,
    ``last_word``, ``component_id`` and ``removed``.

    ``removed`` is true for words that stand in a document with a smaller id
    too.  A stretch ends where ``removed`` or the component changes.  Shared
    runs of PASSAGE words or more count; from SEED + START_WINDOW - 1 words on
    none is missed.  Null, empty and shorter texts have none.  Rows that repeat
    an id are one document; rows without an id are left out.
    """
    if similarity < SIMILARITY:
        raise ValueError(f"similarity must be at least {SIMILARITY}")
    rows = docs.select(F.col(f"`{id}`").cast("long").alias("id"), F.col(f"`{text}`").alias("text")).where("id is not null")
    found = written(matches(rows, similarity), "passage_matches")
    # Passages that share a seed belong together.
    seed = F.get("seeds", 0)
    groups = written(components(found.select(seed.alias("a"), F.explode("seeds").alias("b")).distinct()), "passage_groups")
    later = found.select("id", "first", "last", seed.alias("seed"), F.lit(True).alias("removed"))
    kept = found.select(F.col("of").alias("id"), F.col("of_first").alias("first"), F.col("of_last").alias("last"), seed.alias("seed"), F.lit(False).alias("removed"))
    parts = written(later.union(kept).distinct(), "passage_places").join(groups, F.col("seed") == F.col("node"), "left")
    parts = parts.select("id", "first", "last", "removed", F.coalesce("component", "seed").alias("component")).distinct()
    columns = ("first", "last", "removed", "component")
    listed = parts.groupBy("id").agg(F.collect_list(F.struct(*columns)).alias("parts"))

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, *parts in batch.itertuples(index=False):
                size = int(max(parts[1])) + 1
                state, component = np.zeros(size + 2, np.int8), np.zeros(size + 2, np.int64)
                # What is removed overrides what is kept, and the smallest component the others.
                for first, last, removed, c in sorted(zip(*parts), key=lambda p: (p[2], -int(p[3]))):
                    state[first + 1 : last + 2], component[first + 1 : last + 2] = 1 + removed, c
                edges = np.flatnonzero((state[1:] != state[:-1]) | (component[1:] != component[:-1]))
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                    if state[a + 1]:
                        out.append((doc, a, b - 1, component[a + 1], state[a + 1] == 2))
            yield pd.DataFrame(out, columns=["id", "first_word", "last_word", "component_id", "removed"])

    flat = listed.select("id", *[F.col(f"parts.{c}").alias(c) for c in columns])
    result = flat.mapInPandas(stretches, "id long, first_word int, last_word int, component_id long, removed boolean")
    return result.select(F.col("id").alias(id), "first_word", "last_word", "component_id", "removed")
