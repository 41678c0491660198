"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("loan_extract", "loan_drops", "extract_files")


def data_dir(scale: str) -> str:
    """Folder of one scale of the test tables; the root comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return ("0", "")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("n", "nan")
        return ("f", f"{v:.9g}")
    if isinstance(v, int):
        return ("f", f"{float(v):.9g}")
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", dt.datetime(v.year, v.month, v.day).isoformat())
    if isinstance(v, (list, tuple)):
        return ("l", repr([_norm(x) for x in v]))
    return ("s", str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def close(a, b, rel=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = float(a[1]), float(b[1])
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, sql: str, folder: str, rel: float = 1e-7) -> None:
    """Fail unless the DataFrame and the statement give the same multiset of rows."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duck_rows(sql, folder)
    assert s_names == d_names, f"columns differ:\n spark {s_names}\n duck  {d_names}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} duck {len(d_rows)}"
    a, b = normalise(s_rows), normalise(d_rows)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(close(p, q, rel) for p, q in zip(x, y)):
            raise AssertionError(f"row {i} differs:\n spark {x}\n duck  {y}")
