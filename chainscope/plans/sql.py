"""DuckDB reference SQL of the plans that have one, keyed by job name.

Each statement runs over views named after the tables of a data folder and
states what the job returns with its default parameters.
"""

from __future__ import annotations

from chainscope.plans import dashboards, events, graph, holdings, ingest, ledger, resolution


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for module in (holdings, ledger, dashboards, ingest, resolution, graph, events):
        out.update(module.REFERENCE_SQL)
    return out
