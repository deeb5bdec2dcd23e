"""The audit of sources against a plain count of every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from quaisense.llm import divergence


def expected(rows: list[tuple], reported: int) -> list[tuple]:
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(found)
        docs[lang].update(set(found))
        langs[lang].add(source)
    out = []
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p = {s: shares(counts[lang, s]) for s in sources}
        whole = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources - {s}]
            terms = [(-((p[s][t] - whole[t]) ** 2 // whole[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:reported])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [64, 4])
def test_audit_equals_a_plain_count(spark, digest_bits, monkeypatch):
    """With 4 bits nearly every term shares its digest with others."""
    monkeypatch.setattr(divergence, "COUNTED_TOGETHER", 50)
    rng = random.Random(4)
    words = ["River", "é", "STONE", "ÀB", "日本", "it's", "x1y", *[f"w{c}" for c in "abcdefghijklmnop"]]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "d", None, ""]), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("de", "one", None), ("de", "two", "rare words"), ("xx", "alone", "same same"), *[("xx", "alone", "same")] * 3]
    docs = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, n int")
    got = divergence.audit(docs, reported=5, digest_bits=digest_bits)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == expected(rows, 5)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
