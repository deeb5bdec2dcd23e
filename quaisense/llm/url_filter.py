"""Judging URLs by wildcard rules, all rules in one pass over each URL.

All patterns are packed into the bits of a few 64-bit words (Shift-And).  One
step per character moves every pattern on, for all URLs of a batch at once.

In a pattern ``?`` stands for one character, ``*`` for any number of characters
except ``/`` and ``**`` for any number of characters.  A pattern must cover the
whole key of a URL: a dot, the host in lower case, then the path.  So
``*.example.com/**`` fits example.com and all of its subdomains.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEP_URLS = 20_000


@dataclass(frozen=True)
class Rule:
    """``pattern`` leads to ``verdict``; of the rules that fit, the highest
    ``rank`` decides, then the longest ``name``, then the first."""

    pattern: str
    verdict: str
    name: str
    rank: int = 0


def site_rule(verdict: str, site: str) -> Rule:
    """Rule for a host, its subdomains and all paths below, such as ``example.net/en/``."""
    return Rule(f"*.{site}**", verdict, site, rank=1)


# Hosts that advertise gambling, pills or link farms.
SPAM = tuple(
    Rule(f"*{word}**", "block", word) for word in ("casino", "free-bets", "cheap-pills", "spam-farm", "ads-track")
)


class Automaton:
    """Bit masks of all patterns.

    Each pattern has a bit for its start and one for each character.  A
    wildcard run is a loop on the bit before it.
    """

    def __init__(self, patterns: Sequence[str]):
        steps: list[tuple[str | None, str]] = []  # character (None: the start) and loop of each bit
        self.ends, starts = [], []
        for pattern in patterns:
            starts.append(len(steps))
            steps.append((None, ""))
            rest = pattern
            while rest:
                stars = len(rest) - len(rest.lstrip("*"))
                if stars:
                    steps[-1] = (steps[-1][0], max(steps[-1][1], "**" if stars > 1 else "*", key=len))
                    rest = rest[stars:]
                else:
                    steps.append((rest[0], ""))
                    rest = rest[1:]
            self.ends.append(len(steps) - 1)
        self.words = len(steps) // 64 + 1
        self.alphabet = np.array(sorted({ord(c) for c, _ in steps if c and c != "?"} | {ord("/")}), np.uint32)
        self.start = self._mask(starts)
        # One row for each character of the alphabet, the last for all others.
        letters = [chr(c) for c in self.alphabet] + [""]
        self.move = np.stack([self._mask(i for i, (c, _) in enumerate(steps) if c and c in ("?", x)) for x in letters])
        self.stay = np.stack(
            [self._mask(i for i, (_, loop) in enumerate(steps) if loop == "**" or loop and x != "/") for x in letters]
        )

    def _mask(self, bits) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        for b in bits:
            mask[b // 64] |= np.uint64(1 << b % 64)
        return mask

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """Whether each text (row) is covered by each pattern (column)."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
        place = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        kinds = np.where(self.alphabet[place] == codes, place, len(self.alphabet))
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")  # texts that have ended are at the back
        state = np.tile(self.start, (len(texts), 1))
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        for at, n in enumerate(running.tolist()):
            kind = kinds[begins[order[:n]] + at]
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = moved & self.move[kind] | now & self.stay[kind]
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            found[order, k] = state[:, end // 64] >> np.uint64(end % 64) & np.uint64(1)
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A to Z in lower case) and path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, upper.lower()), path


def judge(urls: DataFrame, rules: Sequence[Rule], url: str = "url", default: str = "allow") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` (name of the rule that decided) and ``verdict``.

    A URL that no rule fits has a null ``rule`` and the ``default`` verdict.
    Null URLs and such without ``://`` have empty host and path.  Repeated
    rows are judged one by one; input columns with the new names are replaced.
    An empty table gives an empty result.
    """
    automaton = Automaton([r.pattern for r in rules])
    best_first = sorted(range(len(rules)), key=lambda i: (-rules[i].rank, -len(rules[i].name), i))

    @F.pandas_udf("int")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for keys in batches:
            out = np.full(len(keys), -1)
            for at in range(0, len(keys), STEP_URLS):
                found = automaton.match(keys.iloc[at : at + STEP_URLS].tolist())[:, best_first]
                first = np.array(best_first)[found.argmax(axis=1)] if rules else out[at : at + STEP_URLS]
                out[at : at + STEP_URLS] = np.where(found.any(axis=1), first, -1)
            yield pd.Series(out)

    own = [F.col(f"`{c}`") for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    host, path = host_and_path(F.col(f"`{url}`"))
    # Input columns travel in one struct, where their names cannot meet those used here.
    split = urls.select(F.struct(*own).alias("own"), host.alias("host"), path.alias("path"))
    decided = split.withColumn("place", decide(F.concat(F.lit("."), "host", "path")))
    names, verdicts = (F.array(*[F.lit(getattr(r, k)) for r in rules]) for k in ("name", "verdict"))
    known = F.when(F.col("place") >= 0, F.col("place"))
    return decided.select(
        "own.*", "host", "path", F.get(names, known).alias("rule"), F.coalesce(F.get(verdicts, known), F.lit(default)).alias("verdict")
    )
