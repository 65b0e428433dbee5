"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile

# One BLAS thread per process: Spark already runs one task per core, and
# multi-threaded BLAS beside it oversubscribes the cores and can stall.
for _var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
    os.environ.setdefault(_var, "1")

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tidecast-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tidecast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(work, "warehouse"))
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(work, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


def _norm(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes, list, tuple)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for x in row:
        if isinstance(x, float):
            x = round(x, 4) + 0.0
        out.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(out)


def normalise_rows(rows) -> list[tuple]:
    """Rows as tuples, NaN made comparable, sorted with doubles rounded to four places."""
    out = [tuple(_norm(x) for x in r) for r in rows]
    return sorted(out, key=_sort_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)) or isinstance(b, float) and isinstance(a, (int, float)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_equal(a: list[tuple], b: list[tuple]) -> bool:
    return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("observations", "late_observations", "model_forecasts", "submission_files"):
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same_rows(df, sql: str, folder: str) -> None:
    """The DataFrame equals the DuckDB statement as a multiset of rows (by column name)."""
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]
    a, b = normalise_rows(got), normalise_rows(expected)
    if not rows_equal(a, b):
        bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)][:3]
        sa, sb = set(a), set(b)
        only_spark = sorted(sa - sb, key=str)[:5]
        only_sql = sorted(sb - sa, key=str)[:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; first differences {bad}; only in Spark: {only_spark}; only in SQL: {only_sql}"
        )
