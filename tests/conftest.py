"""Shared fixtures: one local Spark session and the folder of generated test tables."""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from panelspark.session import build_session

INPUT_TABLES = [
    "rushing_summary", "passing_summary", "run_blocking", "run_defense_summary", "schedules", "player_contracts",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "panelspark-tests",
        master="local[8]",
        shuffle_partitions=8,
        extra={"spark.driver.memory": "8g", "spark.sql.codegen.wholeStage": "true"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="panelspark-test-ckpt-"))
    out = tempfile.mkdtemp(prefix="panelspark-test-out-")
    session.conf.set("spark.panelspark.output.dir", out)
    yield session


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None).isoformat() if getattr(v, "tzinfo", None) else v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "toArray"):
        return tuple(float(x) for x in v.toArray())
    return str(v)


def _key(v):
    """Coarse sort key: floats rounded so tiny summation-order differences sort alike."""
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return (1, str(v))
        return (2, float(f"{v:.5g}"))
    if isinstance(v, int):
        return (2, v)
    if isinstance(v, tuple):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(v.asDict(recursive=True) if hasattr(v, "asDict") else v) for v in r))
    return sorted(out, key=lambda row: tuple(_key(x) for x in row))


def rows_of_sql(con, sql, cols):
    res = con.execute(f"SELECT {', '.join(chr(34) + c + chr(34) for c in cols)} FROM ({sql})").fetchall()
    rows = [tuple(_norm(v) for v in r) for r in res]
    return sorted(rows, key=lambda row: tuple(_key(x) for x in row))


def same_rows(got, want) -> bool:
    return len(got) == len(want) and all(_close(g, w) for g, w in zip(got, want))


def assert_matches_sql(df, con, sql):
    cols = df.columns
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql, cols)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} sql {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert _close(g, w), f"row {i} differs:\n spark {g}\n sql   {w}"
