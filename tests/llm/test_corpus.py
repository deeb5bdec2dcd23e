"""Mixing, packing, URL rules and vector search against plain versions."""

from __future__ import annotations

import fnmatch
import os
import random

import numpy as np
from pyspark.sql import functions as F

from quaisense.llm import mixing, packing, topk, url_filter


def test_apportion_gives_highest_quotients():
    rng = random.Random(1)
    for _ in range(200):
        n, seats = rng.randint(1, 8), rng.randint(0, 60)
        targets = [rng.choice([0, 1, 2.5, 7, rng.random() * 50]) for _ in range(n)]
        most = [rng.randint(0, 30) for _ in range(n)]
        got = [0] * n
        for _ in range(seats):
            open_ = [(-t / (2 * g + 1), i) for i, (t, g) in enumerate(zip(targets, got)) if t > 0 and g < most[i]]
            if open_:
                got[min(open_)[1]] += 1
        assert mixing.apportion(np.array(targets), seats, np.array(most)).tolist() == got


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randint(0, 400)) for i in range(400)] + [(1000, "tiny", 24)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.mix(docs, mixing.quotas(docs, shard_docs=100)).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["target"] - by["taken"]) <= 0.01 * by["target"] + 8).all()
    assert abs(by["target"].sum() - got["size"].sum()) < 1e-6
    again = mixing.mix(docs.repartition(7), mixing.quotas(docs, shard_docs=100)).toPandas()
    assert dict(zip(got["doc_id"], got["taken"])) == dict(zip(again["doc_id"], again["taken"]))
    empty = docs.limit(0)
    assert mixing.mix(empty, mixing.quotas(empty)).count() == 0


def test_rare_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "large", rng.randint(50, 400), 1, "x") for i in range(3000)]
    rows += [(10_000 + i, "rare", 1, 1, "x") for i in range(10)]
    rows += [(20_000 + i, f"small {i % 500}", rng.randint(1, 9), 1, "x") for i in range(1000)]
    rows += [(None, "large", rng.randint(50, 400), 1, "x") for _ in range(500)]
    # The last columns bear names that a mix might use itself.
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quota int, first string")
    got = mixing.mix(docs, mixing.quotas(docs, shard_docs=200)).toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    assert set(got["quota"]) == {1} and set(got["first"]) == {"x"}
    by = got.groupby("source").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by["target"] - by["taken"]) <= 0.01 * by["target"] + 1).all()
    assert by.loc["rare", "taken"] == 30


def _best_fit(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [(gap, i) for i, gap in enumerate(gaps) if gap >= n]
        if fits:
            gaps[min(fits)[1]] -= n
        else:
            gaps.append(capacity - n)
    return len(gaps)


def test_plans_need_no_more_than_best_fit():
    rng = random.Random(7)
    for _ in range(60):
        capacity = rng.choice([10, 64, 200])
        lengths = [min(capacity, int(rng.paretovariate(0.7) * rng.choice([1, 8]))) for _ in range(rng.randint(0, 150))]
        counts = np.bincount(lengths, minlength=capacity + 1) if lengths else np.zeros(capacity + 1, int)
        patterns = packing.plan(counts, capacity)
        used = np.zeros(capacity + 1, int)
        for pattern, times in patterns:
            assert sum(pattern) <= capacity
            np.add.at(used, list(pattern), times)
        assert used.tolist() == counts.tolist()
        assert sum(times for _, times in patterns) <= _best_fit(lengths, capacity)


def test_large_ids_survive_beside_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (2**60 + 1, "c d")], "doc_id long, text string").coalesce(1)
    pieces = packing.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    assert {r["doc_id"] for r in packing.pack(pieces).collect()} == {None, 2**60 + 1}


def test_packing_is_exact_and_tight(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \n x"), (2, " \n x"), (3, "é <|endoftext|> end")]
    rows += [(i, " ".join(rng.choices(["river", "stone", "a", "it's", "12"], k=rng.randint(1, 3000)))) for i in range(4, 90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pieces = packing.tokenize(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    got = packing.pack(pieces).toPandas()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for i, text in rows[:2] + rows[4:]:
        ids = b"".join(got[got["doc_id"] == i].sort_values("piece")["ids"])
        assert np.frombuffer(ids, "<u4").tolist() == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        ends = (sequence["offset"] + sequence["length"]).tolist()
        assert sequence["offset"].tolist() == [0, *ends[:-1]] and ends[-1] <= 1024
    assert got["sequence_id"].nunique() <= 1.03 * got["length"].sum() / 1024 + 1


def test_wildcards():
    rng = random.Random(4)
    patterns = ["".join(rng.choices(["a", "b", "?", "**"], k=rng.randint(1, 40))) for _ in range(60)]
    words = ["".join(rng.choices("abc/", k=rng.randint(0, 50))) for _ in range(300)] + [p.replace("*", "").replace("?", "a") for p in patterns]
    got = url_filter.Automaton(patterns).match(words)
    assert got.tolist() == [[fnmatch.fnmatchcase(w, p) for p in patterns] for w in words]
    assert url_filter.Automaton(["*.net/**"]).match([".a.net/x/y", ".a/b.net/", ".net/"]).ravel().tolist() == [True, False, True]


def test_url_verdicts(spark):
    rules = (url_filter.site_rule("block", "net/"), url_filter.site_rule("allow", "a.net/en/"), *url_filter.SPAM)
    urls = [None, "x", "http://A.NET/en/1?q", "http://a.net", "ftp://b.net/", "https://casino.org", "https://a.org/casino"]
    docs = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string").withColumns({c: F.lit("old") for c in ("host", "_url", "place")})
    got = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge(docs, rules).orderBy("page_id").collect()]
    assert got[:2] == [("", "", None, "allow")] * 2
    assert got[2:5] == [("a.net", "/en/1", "a.net/en/", "allow"), ("a.net", "", None, "allow"), ("b.net", "/", "net/", "block")]
    assert [g[3] for g in got[5:]] == ["block", "allow"]
    judged = url_filter.judge(docs, rules)
    assert judged.columns == ["page_id", "url", "_url", "place", "host", "path", "rule", "verdict"]
    assert {(r["_url"], r["place"]) for r in judged.collect()} == {("old", "old")}
    assert url_filter.judge(docs.limit(0), rules).count() == 0


def test_search_is_exact(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).round(1).tolist()) for i in range(150)] + [(i, [1.0] * 4) for i in range(200, 260)]
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [float("inf")] * 4)]
    vectors = topk.quantized(spark.createDataFrame(rows + odd, "v long, e array<double>"), "v", "e")
    got = sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in topk.search(vectors, vectors.where("id % 50 = 0"), 10).collect())
    whole = {i: np.floor(np.array(e) * 1024).astype(int) for i, e in rows}
    want = []
    for q in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == sorted(want)
    assert topk.search(vectors.limit(0), vectors.limit(0)).count() == 0
