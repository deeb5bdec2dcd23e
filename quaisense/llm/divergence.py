"""Which sources speak differently, and by which words.

The terms of a language's sources are counted and compared by their shares.
Counting shuffles a fixed-width digest for each term, never its text.  The
smallest and the largest text of each kept digest tell whether two terms fell
on one digest; those are counted again with their texts.  Texts are joined back
only to terms that reach the report.

All arithmetic is on whole numbers, so the result does not depend on how the
rows were dealt.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaisense.llm.text import written

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COUNTED_TOGETHER = 200_000  # distinct terms of sources that a task holds before it passes their counts on
MIN_DOCS = 3
REPORTED = 200

GROUP = ["lang", "source"]
KEY = ["lang", "digest", "split"]


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, occurrences ``n`` and documents ``docs``, in several rows for each."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

        def rows() -> pd.DataFrame:
            sizes = [len(all_) for all_, _ in seen.values()]
            columns = {name: np.repeat(np.array([g[i] for g in seen], object), sizes) for i, name in enumerate(GROUP)}
            columns["term"] = np.array([t for all_, _ in seen.values() for t in all_], object)
            columns["n"] = np.fromiter((n for all_, _ in seen.values() for n in all_.values()), np.int64)
            columns["docs"] = np.fromiter((n for all_, each in seen.values() for n in map(each.__getitem__, all_)), np.int64)
            return pd.DataFrame(columns)

        for batch in batches:
            for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
                terms = TERM.findall(text.encode().lower().decode())
                all_, each = seen[lang, source]
                all_.update(terms)
                each.update(set(terms))
            if sum(len(all_) for all_, _ in seen.values()) > COUNTED_TOGETHER:
                yield rows()
                seen.clear()
        yield rows()

    return docs.select("lang", "source", "text").mapInPandas(count, "lang string, source string, term string, n long, docs long")


def _kept(counts: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of their language: KEY, their
    occurrences ``lang_n``, and ``here``, an array of ``source`` and ``n``."""
    each = counts.repartition("lang", "digest").groupBy(*KEY, "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    here = F.collect_list(F.struct("source", "n")).alias("here")
    whole = each.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"), here)
    return whole.where(F.col("docs") >= min_docs).drop("docs")


def kept_terms(docs: DataFrame, min_docs: int = MIN_DOCS, digest_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The kept terms of every language as :func:`_kept` returns them, and the text of every digest.

    ``split`` is the term itself where several share a digest, and empty elsewhere.
    """
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits).alias("digest")
    counts = written(term_counts(docs), "term_counts").select(*GROUP, digest, "term", "n", "docs")
    kept = written(_kept(counts.select(*GROUP, "digest", F.lit("").alias("split"), "n", "docs"), min_docs), "kept_digests")
    texts = (
        counts.select("digest", "term").distinct()
        .join(kept.select("digest").distinct(), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("term").alias("term"), F.max("term").alias("last"))
    )
    texts = written(texts, "digest_texts")
    # Hardly ever a row: written, so that its size is known and nothing is shuffled to meet it.
    shared = written(texts.where("term != last").select("digest"), "shared_digests")
    apart = _kept(counts.join(shared, "digest", "left_semi").withColumnRenamed("term", "split"), min_docs)
    return kept.join(shared, "digest", "left_anti").unionByName(apart), texts.select("digest", "term")


def _share(n: str, total: str, terms: str) -> Column:
    """``1 + floor(1e9 * (n + 1) / (total + terms))`` by long division, three digits at a time, so 64 bits are enough."""
    whole, share, rest = f"greatest({total} + {terms}, 1)", "1", f"({n} + 1)"
    for digits in (1_000_000, 1_000, 1):
        share = f"{share} + {digits} * (1000 * {rest} div {whole})"
        rest = f"(1000 * {rest} % {whole})"
    return F.expr(share)


def _gain(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _ranked(rows: DataFrame, *order: Column) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*GROUP).orderBy(*order)))


def _pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``value`` of every two sources of a language, over all its terms.

    Most terms stand in few sources.  What a term adds is therefore split into
    what it would add if only the one source had it, if only the other had it,
    and, only for terms that both have, the rest.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("total").alias("item_total"), F.col("p0").alias("q0"))
    both = groups.select("lang", "source", "terms", "p0").join(other, "lang").where("source != item")

    # Terms with equal counts have equal shares.
    counts = terms.select("lang", F.inline("here")).groupBy(*GROUP, "n").agg(F.count(F.lit(1)).alias("alike"))
    shares = written(counts.join(groups, GROUP).select(*GROUP, "alike", _share("n", "total", "terms").alias("p")), "share_counts")
    only_own = shares.join(both, GROUP).groupBy(*GROUP, "item").agg(F.sum(F.col("alike") * (_gain("p", "q0") - _gain("p0", "q0"))).alias("more"))
    theirs = shares.select("lang", F.col("source").alias("item"), F.col("p").alias("q"), "alike")
    only_theirs = theirs.join(both, ["lang", "item"]).groupBy(*GROUP, "item").agg(F.sum(F.col("alike") * (_gain("p0", "q") - _gain("p0", "q0"))).alias("more"))

    left = terms.select("lang", "here", F.inline("here")).join(groups, GROUP)
    left = left.select(*GROUP, "terms", "p0", _share("n", "total", "terms").alias("p"), F.inline("here").alias("item", "item_n"))
    rest = _gain("p", "q") - _gain("p", "q0") - _gain("p0", "q") + _gain("p0", "q0")
    shared = left.join(other, ["lang", "item"]).where("source != item").withColumn("q", _share("item_n", "item_total", "terms"))
    shared = shared.groupBy(*GROUP, "item").agg(F.sum(rest).alias("more"))

    neither = both.select(*GROUP, "item", (F.col("terms") * _gain("p0", "q0")).alias("more"))
    return neither.union(only_own).union(only_theirs).union(shared).groupBy(*GROUP, "item").agg(F.sum("more").alias("value"))


def audit(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_docs: int = MIN_DOCS,
    reported: int = REPORTED,
    digest_bits: int = 64,
) -> DataFrame:
    """How far the sources of a language are apart, and each one's telling terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has every other source of the language, part ``term`` the
    ``reported`` terms that the source has most above its language.  Terms are
    runs of letters and other non-ASCII characters; only A to Z are
    lower-cased.  Those in fewer than ``min_docs`` documents of the language
    don't count.

    Null texts, languages and sources are read as empty.  Repeated rows are
    documents of their own.  An empty table gives an empty result.
    """
    named = [F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))]
    rows = docs.select(*named)
    terms, texts = kept_terms(rows, min_docs, digest_bits)
    terms = written(terms, "source_terms")

    sums = terms.select("lang", F.inline("here")).groupBy(*GROUP).agg(F.sum("n").alias("total"))
    vocabulary = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    zero = F.lit(0).cast("long")
    groups = (
        rows.select(*GROUP).distinct().join(sums, GROUP, "left").join(vocabulary, "lang", "left")
        .select(*GROUP, *[F.coalesce(c, zero).alias(c) for c in ("total", "terms", "lang_total")])
    )
    groups = written(groups.withColumn("p0", _share("0L", "total", "terms")), "source_totals")
    shares = terms.select(*KEY, "lang_n", F.inline("here")).join(groups, GROUP).select(
        *KEY, "source", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q")
    )

    pairs = _ranked(_pairs(terms, groups), F.desc("value"), F.asc("item")).select(*GROUP, F.lit("pair").alias("part"), "item", "value", "rank")
    # Ties at the last rank stay in until the texts decide.
    above = shares.where("p > q").withColumn("value", _gain("p", "q"))
    place = F.rank().over(Window.partitionBy(*GROUP).orderBy(F.desc("value")))
    highest = above.withColumn("place", place).where(F.col("place") <= reported).join(texts, "digest")
    told = highest.select(*GROUP, F.when(F.col("split") == "", F.col("term")).otherwise(F.col("split")).alias("item"), "value")
    told = _ranked(told, F.desc("value"), F.asc("item")).where(F.col("rank") <= reported)
    return pairs.unionByName(told.select(*GROUP, F.lit("term").alias("part"), "item", "value", "rank"))
