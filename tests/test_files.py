"""Landed-file readers: exact round trips from the Parquet tables through downloader-shaped JSON files."""

import json
import math
import os

from pyspark.sql import functions as F
from chainscope.operators.dimension import load_protocol_headers
from chainscope.plans import graph
from chainscope.sources import files, tables


def _py_dict(text):
    """Per-chain TVL text as stored in the table (a Python dict literal) -> dict, None for null."""
    if text is None:
        return None
    return json.loads(text.replace("'", '"').replace("None", "null").replace("nan", "NaN"))


def test_protocol_headers_json_round_trip(spark, sf0001, tmp_path):
    rows = tables.protocol_headers(spark, sf0001).collect()
    payload = [{"id": r.id, "name": r.name, "slug": r.slug, "category": r.category, "symbol": r.symbol,
                "assetToken": r.asset_token, "address": r.address, "mcap": r.mcap,
                "chainTvls": _py_dict(r.chain_tvls), "currentChainTvls": _py_dict(r.current_chain_tvls),
                "description": r.description} for r in rows]
    # An odd row made up for the test: no per-chain objects, NaN market cap, unicode name.
    payload.append({"id": "odd-1", "name": "Ünïcode", "slug": "odd-1", "category": None, "symbol": "-",
                    "assetToken": None, "address": None, "mcap": math.nan, "chainTvls": None,
                    "currentChainTvls": {}, "description": None})
    path = tmp_path / "protocols.json"
    path.write_text(json.dumps(payload), encoding="utf-8")
    read = files.read_protocol_headers(spark, str(path))
    assert read.columns == tables.PROTOCOL_COLUMNS
    assert read.count() == len(payload)
    taxonomy = tables.category_types(spark, sf0001)
    got = {r.id: r for r in load_protocol_headers(read, taxonomy).collect()}
    want = {r.id: r for r in load_protocol_headers(tables.protocol_headers(spark, sf0001), taxonomy).collect()}
    for pid, w in want.items():
        g = got[pid]
        assert (g.name, g.slug, g.type, g.symbol) == (w.name, w.slug, w.type, w.symbol)
        assert math.isclose(g.total_tvl, w.total_tvl, rel_tol=1e-12, abs_tol=1e-9)
    assert got["odd-1"].total_tvl == 0.0


def _document(row):
    chains = {}
    for chain, value in (row.chain_tvls or {}).items():
        def points(arr):
            return None if arr is None else [{"date": p.date, "tokens": p.tokens} for p in arr]
        chains[chain] = {"tokensInUsd": points(value.tokens_in_usd), "tokens": points(value.tokens)}
    return {"id": row.id, "chainTvls": chains}


def test_read_files_formats(spark, tmp_path):
    # Small rows made up for the test, with a null and a tab-free unicode value.
    df = spark.createDataFrame([("a", 1, 1.5), ("ß", None, -2.0), ("c", 3, None)], "k string, n int, x double")
    for fmt in ("parquet", "csv", "tsv", "json"):
        out = str(tmp_path / fmt)
        writer = df.write.mode("overwrite")
        if fmt == "parquet":
            writer.parquet(out)
        elif fmt == "json":
            writer.json(out)
        else:
            writer.option("header", "true").option("sep", "\t" if fmt == "tsv" else ",").csv(out)
        back = files.read_files(spark, out, fmt, schema=df.schema)
        assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_scan_table_limit(spark, sf0001):
    path = tables.table_path(sf0001, "holdings")
    total = files.scan_table(spark, path).count()
    assert total == spark.read.parquet(path).count()
    assert files.scan_table(spark, path, 5).count() == min(5, total)


def test_network_snapshots_inclusive_range(spark, sf001, tmp_path):
    store = str(tmp_path / "networks")
    stored = graph.backfill_networks(spark, sf001, "2024-06-01", "2024-06-08", store=store)
    nodes, links = files.read_network_snapshots(spark, store, "2024-06-02", "2024-06-04")
    want = stored.filter(F.col("day").between("2024-06-02", "2024-06-04")).collect()
    assert sorted(map(tuple, links.select("day", "source", "target", "size").collect())) == sorted(map(tuple, want))
    days = {r.day.isoformat() for r in nodes.select("day").distinct().collect()}
    assert days <= {"2024-06-02", "2024-06-03", "2024-06-04"}
    assert os.path.isdir(os.path.join(store, "links"))


def test_truncate_keeps_schema(spark, sf0001, tmp_path):
    from chainscope.sources import sinks
    path = str(tmp_path / "holdings")
    sinks.overwrite(tables.holdings(spark, sf0001), path)
    sinks.truncate(spark, path)
    back = spark.read.parquet(path)
    assert back.count() == 0 and back.schema == tables.holdings(spark, sf0001).schema
