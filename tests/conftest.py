"""Shared fixtures: one local Spark session, the test data folders, and a
comparison of a Spark result with the same question asked in DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import pytest


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="quaisense-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("quaisense-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    from quaisense.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(session, os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="quaisense-run-")


def duck(data_dir: str, sql: str):
    """Run ``sql`` in DuckDB with every Parquet table of ``data_dir`` as a view."""
    import duckdb

    con = duckdb.connect()
    for name in ("air_readings", "stations", "stop_links", "feed_lines"):
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), repr(x)) for x in row)


def assert_same_rows(spark_df, expected_cols, expected_rows, digits: int = 6, ordered: bool = False):
    """Same columns and the same multiset of rows; floats agree within 1e-9
    relative (rows are matched after sorting on values rounded to ``digits``)."""
    assert spark_df.columns == list(expected_cols), (spark_df.columns, expected_cols)
    got = [tuple(r) for r in spark_df.collect()]
    exp = [tuple(r) for r in expected_rows]
    if not ordered:
        got = sorted(got, key=lambda r: _key(_norm(r, digits)))
        exp = sorted(exp, key=lambda r: _key(_norm(r, digits)))
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e), (g, e)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
