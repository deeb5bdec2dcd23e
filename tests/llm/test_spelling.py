"""Spelling variants against a plain comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter

from quaisense.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None]) -> list[tuple]:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), r) for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    counts = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    form, rows = {}, []
    for w, n in counts.items():
        others = sorted((-m, v) for v, m in counts.items() if near(v, w))
        form[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        rows.append((w, n, len(others)))
    out = []
    for w, n, k in rows:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, n, k, counts.get(form[w])))
    return sorted(out)


def made_up_texts(seed: int) -> list[str | None]:
    """Invented words with typing slips, anagrams and ties."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abeÉé", k=rng.randint(5, 8))) for _ in range(60)]
    words += [w[:3] + rng.choice("abxÉ") + w[3 + rng.randint(0, 1) :] for w in words for _ in range(4)]
    texts = [" ".join([w] * rng.choice([1, 4, 5, 6, 25, 30, 150])) for w in words]
    return [*texts, *texts[:9], None, "", "×÷×÷×÷ " * 5, "Straßen-STRASSEN,straßen " * 7, "z" * 3000 + " ", *["y" * 5000 + "a"] * 5, *["y" * 5000] * 30]


def check(spark, texts):
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = spelling.variants(docs)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected(texts)


def test_variants_equal_a_comparison_of_all_words(spark):
    check(spark, made_up_texts(1))


def test_crowded_signatures_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 7)
    monkeypatch.setattr(spelling, "COUNTED_TOGETHER", 10)
    check(spark, made_up_texts(2))


def test_no_words(spark):
    for texts in ([], [None], ["", "a b"]):
        assert spelling.variants(spark.createDataFrame([(t,) for t in texts], "text string")).count() == 0
