"""Quality rules for documents: measures and thresholds in one projection.

:data:`RULES` is a table of thresholds on ratios of a document's measures.
:func:`judge` compiles it, with the measures, into column expressions, so a
run is a scan without a shuffle and without user functions.

Null and empty texts have no words, measures of 0, and fail the length rule.
Repeated rows are judged one by one, and columns of the input other than the
text pass through untouched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaisense.llm.text import WORD

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that was for with are this by on as it at from be or not he have which an but his "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch es werden aus er hat "
    "de la le et les du un une que est pour qui dans a par plus pas au sur ne se ce il sont avec "
    "el en y los del las con no su para al lo como más o pero sus"
).split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= numerator / denominator <= high``."""

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, 1.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.0, 0.7),
    Rule("stuttered_words", "n_stutters", "n_words", 0.0, 0.3),
)


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(hashes: Column) -> Column:
    """Words lying in a window of REPEAT_WINDOW words that occurs twice or more."""
    n = REPEAT_WINDOW

    def joined(hashes: Column, step: int) -> Column:
        return _let(
            hashes, lambda h: F.zip_with(h, F.slice(h, step + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))
        )

    # Hashes of 2, 4 and at last 8 words from each word on; the last seven reach past the end.
    windows = joined(joined(joined(hashes, 1), 2), 4)
    windows = F.slice(windows, 1, F.size(hashes) - (n - 1))

    def covered(starts: Column) -> Column:
        # Each repeated window adds the words up to the next one's start, at most its own length.
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-n).alias("last")),
            lambda acc, s: F.struct(
                (acc["words"] + F.least(F.lit(n), s - acc["last"])).alias("words"), s.alias("last")
            ),
            lambda acc: acc["words"],
        )

    def repeated(at: Column) -> Column:
        # ``at`` is sorted by window, so equal windows are neighbours.
        same = F.filter(
            at,
            lambda x, i: ((i > 0) & (F.get(at, i - 1)["w"] == x["w"]))
            | F.coalesce(F.get(at, i + 1)["w"] == x["w"], F.lit(False)),
        )
        return covered(F.sort_array(F.transform(same, lambda x: x["i"])))

    def of(w: Column) -> Column:
        placed = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("w"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_let(placed, repeated))

    return F.when(F.size(hashes) <= n, F.lit(0)).otherwise(_let(windows, of))


def measures(text: Column) -> Column:
    """Array of one struct with all measures of ``text``.

    Meant for ``inline_outer``: for ``inline`` Spark computes it once more, to
    look for empty arrays first.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))

    def of(d: Column) -> Column:
        long = {
            "n_words": F.size(d["words"]),
            "word_chars": d["word_chars"],
            "n_symbols": d["n_symbols"],
            "n_dup_lines": F.size(d["lines"]) - F.size(F.array_distinct(d["lines"])),
            "n_repeat_words": _repeated_words(d["hashes"]),
            "n_lines": F.size(d["lines"]),
            "n_stop_words": F.size(F.filter(d["words"], lambda w: F.lower(w).isin(STOP_WORDS))),
            "n_stutters": _let(
                d["hashes"], lambda h: F.size(F.filter(h, lambda x, i: (i > 0) & (F.get(h, i - 1) == x)))
            ),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in long.items()])

    base = _let(
        words,
        lambda w: F.struct(
            w.alias("words"),
            F.transform(w, lambda x: F.xxhash64(x)).alias("hashes"),
            lines.alias("lines"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).alias("n_symbols"),
        ),
    )
    return F.transform(F.array(base), of)


def verdict(rules: Sequence[Rule] = RULES) -> Column:
    """True when every rule holds; a ratio over nothing counts as 0."""
    passed = F.lit(True)
    for r in rules:
        over = F.greatest(F.col(r.denominator), F.lit(1))
        passed = passed & (F.col(r.numerator) / over).between(r.low, r.high)
    return passed


def judge(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than MIN_WORDS words, or more than
    MAX_REPEAT_PERCENT % of them in repeated windows.  ``kept``: not
    ``base_failed``, and all of ``rules`` hold.  Input columns named like one
    of the new columns are replaced.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stop_words",
           "n_stutters", "base_failed", "kept"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in new]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        docs.select(*own, F.inline_outer(measures(F.col(text))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & verdict(rules))
    )
