"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

import fleetcost.plans

SQL_DIR = Path(fleetcost.plans.__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duck_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, _sort_key(x)) for x in r))


def _sort_key(x):
    if isinstance(x, float):
        return ("n", round(x, 4))
    if isinstance(x, int | bool):
        return ("n", float(x))
    return (type(x).__name__, str(x))


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float | int) and isinstance(b, float | int) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Same columns and the same multiset of rows, floats compared with a tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    a, b = _rows(got, cols), _rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: spark={bad[0][0]} sql={bad[0][1]}"


def check_query(spark, fn, name: str, data_dir: str, **tol) -> None:
    assert_same_rows(fn(spark, data_dir), duck_frame(reference_sql(name), data_dir), **tol)
