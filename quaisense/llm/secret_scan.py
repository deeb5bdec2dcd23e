"""Finding secrets in texts: fixed patterns and a small convolutional network.

Three patterns always count.  Everything else that could be a key, a run of 16
or more key characters with letters and digits, is a candidate.  A network over
the characters of the candidate and of the text around it decides: filters over
five characters, the strongest answer of each filter in the context and in the
candidate, and a logistic layer on top.  Over a long candidate it slides, and
the highest score counts.  It is trained in a second or two on
labelled findings, and its threshold is the highest one that keeps the required
recall on findings held out.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
KEYWORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

BEFORE, AFTER, WIDTH, FILTERS = 20, 60, 5, 12
SHORTEST, BEHIND, STEP = 16, 10, 4  # characters of a key, context after it, and how far the network moves on
FINDINGS = 3000
MIN_RECALL = 0.98


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns, leftmost and without overlap in a kind."""
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    lower = text.lower()
    if any(k in lower for k in KEYWORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return found + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Runs of key characters with a letter and a digit that touch no known span."""
    found = []
    starts = sorted(a for a, _, _ in known)
    ends = list(accumulate((b for _, _, b in sorted(known)), max))
    for m in CANDIDATE.finditer(text):
        run = m[0]
        before = bisect_left(starts, m.end())
        free = not before or ends[before - 1] <= m.start()
        if free and re.search("[0-9]", run) and re.search("[A-Za-z]", run):
            found.append(m.span())
    return found


def views(start: int, end: int) -> range:
    """Where the network looks from: the start, and all along a candidate that does not fit with BEHIND characters after it."""
    return range(start, end - SHORTEST + 1 if end - start > AFTER - BEHIND else start + 1, STEP)


def windows(found: list[tuple[str, int]]) -> np.ndarray:
    """Character codes around each ``(text, start)``: BEFORE before the start and AFTER from it on."""
    cut = [(t[max(0, s - BEFORE) : s].rjust(BEFORE, "\0") + t[s : s + AFTER]).ljust(BEFORE + AFTER, "\0") for t, s in found]
    codes = np.frombuffer("".join(cut).encode("utf-32-le", "surrogatepass"), "<u4").reshape(-1, BEFORE + AFTER)
    return np.minimum(codes, 127).astype(np.int64)


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, 128, FILTERS)
    weights: np.ndarray  # (2 * FILTERS,)
    bias: float
    threshold: float = 0.5

    def pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest answer of each filter in context and candidate, and where it is."""
        places = codes.shape[1] - WIDTH + 1
        answers = sum(self.filters[j][codes[:, j : j + places]] for j in range(WIDTH))
        parts = (answers[:, : BEFORE - WIDTH + 1], answers[:, BEFORE - WIDTH + 1 :])
        at = np.concatenate([parts[0].argmax(1), parts[1].argmax(1) + BEFORE - WIDTH + 1], axis=1)
        best = np.concatenate([p.max(1) for p in parts], axis=1)
        return np.maximum(best, 0), at

    def scores(self, codes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.pooled(codes)[0] @ self.weights + self.bias)))


def labelled_findings(n: int = FINDINGS, seed: int = 7) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Made-up findings: keys in the form that services issue them, and harmless look-alikes."""
    rng = np.random.default_rng(seed)
    lower, upper, digits = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def run(alphabet: str, n: int) -> str:
        return "".join(rng.choice(list(alphabet), n))

    def word() -> str:
        return run(lower, int(rng.integers(2, 9)))

    every = lower + upper + digits
    secrets = (
        lambda: "ghp_" + run(every, 36),
        lambda: "xoxb-" + run(digits, 11) + "-" + run(every, 24),
        lambda: "sk_live_" + run(every, 24),
        lambda: "AIza" + run(every + "_-", 35),
        lambda: "eyJ" + run(every, 60),
        lambda: run(every + "+/", int(rng.integers(32, 64))) + "==",
        lambda: run(every, int(rng.integers(20, 48))),
    )
    harmless = (
        lambda: "-".join(run("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)),
        lambda: f"20{run(digits, 2)}-{run(digits, 2)}-{run(digits, 2)}-{word()}-{word()}",
        lambda: "/".join([word(), word(), word(), run(digits, 3), word()]),
        lambda: word() + "_" + word() + "_" + word() + run(digits, 2) + "_" + word(),
        lambda: word() + word() + word() + run(digits, 2),
        lambda: "-".join([word(), word(), word(), "v" + run(digits, 1), word()]),
        lambda: run(digits, 16) + word(),
    )
    leads = ("key", "auth", "bearer", "credential", "export", "login")
    found, labels = [], rng.integers(0, 2, n)
    for label in labels:
        made = (secrets if label else harmless)[rng.integers(7)]()
        lead = leads[rng.integers(len(leads))] if rng.random() < (0.4 if label else 0.1) else word()
        before = f"{word()} {word()} {lead}" + rng.choice([" ", ": ", ' = "', " ("])
        text = before + made + rng.choice([" ", '" ', ") ", "\n", ". "]) + f"{word()} {word()}"
        found.append((text, len(before)))
    return found, labels


@functools.cache
def trained(seed: int = 7, min_recall: float = MIN_RECALL) -> Network:
    """Network fitted to four fifths of the labelled findings, threshold set on the rest."""
    found, labels = labelled_findings(seed=seed)
    codes, rng = windows(found), np.random.default_rng(seed)
    cut = len(codes) * 4 // 5
    net = Network(rng.normal(0, 0.1, (WIDTH, 128, FILTERS)), rng.normal(0, 0.1, 2 * FILTERS), 0.0)
    moments = [np.zeros((2, *np.shape(p))) for p in (net.filters, net.weights, net.bias)]
    step = 0
    for _ in range(12):
        for rows in np.array_split(rng.permutation(cut), cut // 128):
            best, at = net.pooled(codes[rows])
            error = (1 / (1 + np.exp(-(best @ net.weights + net.bias))) - labels[rows]) / len(rows)
            back = error[:, None] * net.weights * (best > 0)
            filters = np.zeros_like(net.filters)
            for j in range(WIDTH):
                letters = np.take_along_axis(codes[rows], at + j, axis=1)
                np.add.at(filters[j], (letters, np.tile(np.arange(FILTERS), 2)[None]), back)
            step += 1
            changes = []
            for m, g in zip(moments, (filters, best.T @ error, error.sum())):
                m[0] = 0.9 * m[0] + 0.1 * g
                m[1] = 0.99 * m[1] + 0.01 * g**2
                changes.append(0.01 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-8))
            net.filters, net.weights, net.bias = net.filters - changes[0], net.weights - changes[1], net.bias - float(changes[2])
    held = net.scores(codes[cut:])[labels[cut:] == 1]
    net.threshold = float(np.quantile(held, 1 - min_recall, method="lower"))
    return net


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every document: kind, start and end (in code
    points, end exclusive), by start and then in the order of KINDS.

    Null and empty texts have no spans.  Texts are searched whole, and
    repeated rows one by one.
    """
    network = trained()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans, open_ = [], []
            for row, t in enumerate(batch["text"]):
                spans.append(base_spans(t) if t else [])
                open_ += [(row, a, b) for a, b in candidates(t, spans[row])] if t else []
            if open_:
                texts = batch["text"].tolist()
                seen = [(k, row, at) for k, (row, a, b) in enumerate(open_) for at in views(a, b)]
                best = np.zeros(len(open_))
                for at in range(0, len(seen), 4096):
                    part = seen[at : at + 4096]
                    np.maximum.at(best, [k for k, _, _ in part], network.scores(windows([(texts[row], a) for _, row, a in part])))
                for (row, a, b), s in zip(open_, best):
                    if s >= network.threshold:
                        spans[row].append((a, 3, b))
            named = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(s)] for s in spans]
            yield pd.DataFrame({"id": batch["id"], "spans": named})

    # Ids as text, because pandas turns a column of numbers and nulls into floats.
    rows = docs.select(F.col(f"`{id}`").cast("string").alias("id"), F.col(f"`{text}`").alias("text"))
    found = rows.mapInPandas(find, "id string, spans array<struct<kind:string,start:long,end:long>>")
    return found.select(F.col("id").cast("long").alias(id), "spans")
