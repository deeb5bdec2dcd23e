"""Regression trees on rows whose best splits are known."""

from __future__ import annotations

import numpy as np
import pytest

from quaisense.operators.trees import grow, grow_all


@pytest.fixture(scope="module")
def rows(spark):
    data = [(i, float(i % 5), float(i % 7), 100.0 * (i % 5 == 2) + 10.0 * (i % 7 > 3)) for i in range(700)]
    return spark.createDataFrame(data, "id int, kind_idx double, level double, label double").repartition(3).persist()


def test_tree_finds_the_splits(rows):
    tree = grow(rows, {"kind_idx": 5}, ["level"], "label", depth=2)
    assert all(r["prediction"] == pytest.approx(r["label"]) for r in tree.transform(rows).collect())
    unknown = rows.selectExpr("id", "5.0 AS kind_idx", "level", "label").where("level > 3").limit(1)
    assert tree.transform(unknown).first()["prediction"] == pytest.approx(10.0)


def test_forest_is_repeatable_and_its_trees_differ(rows):
    first, second = (grow(rows, {"kind_idx": 5}, ["level"], "label", trees=8, depth=3) for _ in range(2))
    assert (first.column == second.column).all() and np.allclose(first.value, second.value, equal_nan=True)
    assert len({tuple(v) for v in first.column.tolist()}) > 1
    found = np.array([r["prediction"] for r in first.transform(rows).collect()])
    assert 0 <= found.min() and found.max() <= 110


def test_tree_and_forest_grow_in_the_same_passes(rows):
    """What grows together is what grows alone, with one job per level for all."""
    tracker = rows.sparkSession.sparkContext
    tracker.setJobGroup("grown-together", "tree and forest")
    together = grow_all(rows, {"kind_idx": 5}, ["level"], "label", sizes=[1, 8], depth=3)
    jobs = len(tracker.statusTracker().getJobIdsForGroup("grown-together"))
    tracker.setJobGroup("grown-alone", "forest")
    alone = [grow(rows, {"kind_idx": 5}, ["level"], "label", trees=n, depth=3) for n in (8, 1)][::-1]
    assert jobs < len(tracker.statusTracker().getJobIdsForGroup("grown-alone"))
    for one, other in zip(together, alone):
        assert (one.column == other.column).all() and np.allclose(one.value, other.value, equal_nan=True)
