"""Shared fixtures: one local Spark session, the sample table folders, DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from sitewright.session import build_session
from sitewright.sources.tables import SCHEMAS


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "0.01") -> str:
    return os.path.join(data_root(), f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="sitewright-tests-")
    session = build_session("sitewright-tests", "local[4]", {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",  # one session serves all tests; the default of 1 GB runs full
        "spark.sql.warehouse.dir": os.path.join(work, "warehouse"),
        "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``root`` registered as views."""
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, repr(type(v)) if v is not None else "", v if v is not None else 0)
                 for v in row)


def assert_same_rows(df, expected_cols: list[str], expected: list[tuple]) -> None:
    """The Spark frame holds exactly the expected rows (as a multiset), same columns."""
    assert df.columns == expected_cols, (df.columns, expected_cols)
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected;\n"
                             f"missing {missing}\nextra {extra}")
