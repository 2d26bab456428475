"""Comparing a Spark result with a DuckDB result as bags of rows."""

import math
import os

import duckdb

TABLES = ["crawl_records", "document_store", "relationships", "edge_list", "rank_runs"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _key(row):
    return tuple("~float" if isinstance(v, float) else repr(v) for v in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_bag(spark_rows, duck_rows):
    """Assert two lists of rows hold the same bag, floats compared with a relative tolerance."""
    left = sorted((_norm(tuple(r)) for r in spark_rows), key=lambda r: (_key(r), repr(r)))
    right = sorted((_norm(tuple(r)) for r in duck_rows), key=lambda r: (_key(r), repr(r)))
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        assert _close(a, b), f"{a} != {b}"
