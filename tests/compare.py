"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["protocol_headers", "holdings", "tvl_documents", "token_transfers", "contract_code", "stake_snapshots",
          "dex_swaps", "category_types", "issuer_overrides", "asset_quotes", "price_feeds", "chain_tvl_series",
          "launch_log", "launch_vehicles"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", int(v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None))
    if v is None:
        return ("null",)
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        n = _norm(v)
        out.append((n[0], round(n[1], 6) if n[0] == "f" else n[1:]))
    return tuple(str(x) for x in out)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "f" or nb[0] == "f":
        if na[0] == "null" or nb[0] == "null":
            return na == nb
        x = float(a)
        y = float(b)
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_)
    return na == nb


def assert_same_rows(spark_rows, duck_rows, rel=1e-9):
    assert len(spark_rows) == len(duck_rows), f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            assert close(x, y, rel=rel), f"{ra} != {rb}"
