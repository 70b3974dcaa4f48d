"""Files as a downloader leaves them, and daily graph documents, with broken and missing ones. All contents are made up."""

import datetime as dt
import json
import os

from chainscope.operators import graph as g
from chainscope.plans import graph

DAY = 86400 * 20000


def test_daily_documents_combine_into_one_graph(spark):
    d1, d2, d3 = (dt.date(2024, 2, d) for d in (1, 2, 3))
    nodes = spark.createDataFrame([(d1, "a", 1.0), (d1, "b", 2.0), (d2, "a", 3.0), (d2, "c", 0.0), (d3, "a", 1.0)], "day date, node string, size double")
    links = spark.createDataFrame([(d1, "a", "b", 1.0), (d2, "a", "c", 5.0), (d2, "a", "a", 2.0), (d1, "b", "b", 4.0)], "day date, source string, target string, size double")
    documents = g.network_documents(nodes, links)
    assert documents.count() == 3
    found = {tuple(r) for r in g.combine_networks(documents, 3).selectExpr("kind", "source", "target", "size", "degree", "cast(days as string)").collect()}
    assert found == {("node", "a", "a", None, 4, "[2024-02-01, 2024-02-02, 2024-02-03]"), ("node", "b", "b", None, 3, "[2024-02-01]"),
                     ("link", "a", "b", 1.0, None, "[2024-02-01]"), ("link", "a", "a", 2.0, None, "[2024-02-02]"), ("link", "b", "b", 4.0, None, "[2024-02-01]")}


def test_the_stored_range_equals_pruned_daily_links(spark, sf001, tmp_path):
    range_ = ("2024-02-04", "2024-02-08")
    found = graph.combine_stored_networks(spark, sf001, *range_, min_degree=10, store=str(tmp_path)).collect()
    pruned = graph.prune_by_degree(spark, sf001, 10, "2024-02-04", "2024-02-09").collect()
    assert {(r["source"], r["target"], round(r["size"], 3)) for r in found if r["kind"] == "link"} == {(r["source"], r["target"], round(r["size"], 3)) for r in pruned}
    files = [f for f in os.listdir(tmp_path / "combined") if f.endswith(".json")]
    combined = json.loads((tmp_path / "combined" / files[0]).read_text())
    assert len(files) == 1 and len(combined["nodes"]) + len(combined["links"]) == len(found) > 0
