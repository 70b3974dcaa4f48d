"""Flow-graph jobs: single-date graphs, daily graph ranges and the shared-exposure matrix."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.operators import graph as g
from chainscope.operators.communities import communities
from chainscope.operators.exposure import look_through
from chainscope.operators import holdings as hops
from chainscope.plans.common import Folder, materialize
from chainscope.plans.holdings import PERIOD_CHANGE_DAILY_SQL, PROTOCOL_DIRECTORY_SQL
from chainscope.plans.resolution import APPLY_ISSUER_OVERRIDES_SQL, MATCH_TOKENS_SQL
from chainscope.session import input_store, shared_dir
from chainscope.sources import sinks
from chainscope.sources.files import read_network_documents, read_network_snapshots

START = "2024-06-03"
RANGE = ("2024-06-01", "2024-07-01")
EDGE_COLUMNS = ["source", "target", "chain_name", "token_name", "holder_id", "issuer_id", "usd", "qty",
                "holder_usd", "holder_qty"]


def _edges(folder: Folder, start, granularity: str) -> DataFrame:
    changes = hops.period_change(folder.holdings, folder.protocols, start, granularity)
    return g.flow_edges(changes, folder.token_map, folder.directory)


def _grouped(spark: SparkSession, data_dir: str, start, granularity: str, level: str = "type",
             reused: bool = False) -> DataFrame:
    """Grouped edges of one period change; ``reused`` checkpoints them when a job reads them twice
    (links and node sizes), so the holdings are scanned once per job."""
    folder = Folder(spark, data_dir)
    grouped = g.grouped_edges(_edges(folder, start, granularity), folder.directory, level)
    return materialize(grouped) if reused else grouped


def flow_edges(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily") -> DataFrame:
    """Directed value-flow edges between holders and issuers for one period change."""
    return _edges(Folder(spark, data_dir), start, granularity).select(*EDGE_COLUMNS)


def trace_exposure(spark: SparkSession, data_dir: str, day=START) -> DataFrame:
    """What each protocol's holdings of one day ultimately rest on, looking through tokens issued by other holders."""
    folder = Folder(spark, data_dir)
    start = dates.midnight_epoch(day)
    that_day = folder.holdings.filter((F.col("date") >= start) & (F.col("date") < start + dates.SECONDS_PER_DAY))
    levels = hops.rollup_holdings(that_day, folder.protocols, "daily")
    return look_through(levels.groupBy("id", "token_name").agg(F.sum("usd").alias("direct_usd")), folder.token_map)


def category_links(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily",
                   mode: str = "usd") -> DataFrame:
    return g.category_links(_grouped(spark, data_dir, start, granularity), mode)


def node_sizes(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily",
               mode: str = "usd") -> DataFrame:
    grouped = _grouped(spark, data_dir, start, granularity, reused=True)
    return g.node_sizes(grouped, g.category_links(grouped, mode), mode)


def net_edges(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily",
              mode: str = "usd") -> DataFrame:
    return g.net_edges(category_links(spark, data_dir, start, granularity, mode))


def edge_chain_breakdown(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily") -> DataFrame:
    return g.edge_chain_breakdown(_grouped(spark, data_dir, start, granularity))


def edge_endpoints(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily") -> DataFrame:
    grouped = _grouped(spark, data_dir, start, granularity, reused=True)
    links = g.category_links(grouped, "usd")
    return g.edge_endpoints(g.net_edges(links), g.node_sizes(grouped, links, "usd"))


def flow_network(spark: SparkSession, data_dir: str, start=START, granularity: str = "daily", level: str = "type",
                 mode: str = "usd", top: int | None = None) -> DataFrame:
    """Nodes and netted links of one date's flow graph, at type or protocol level.

    One table: ``element`` is "node" (``node``, ``size``, ``category``) or
    "link" (``source``, ``target``, ``size``). ``top`` keeps the heaviest links
    after netting, and only the nodes they touch.
    """
    folder = Folder(spark, data_dir)
    directory = folder.directory
    grouped = materialize(g.grouped_edges(_edges(folder, start, granularity), directory, level))
    flows = g.category_links(grouped, mode)
    links = g.top_links(g.net_edges(flows), top)
    nodes = g.node_sizes(grouped, flows if top is None else links, mode)  # a group whose links cancel out is still a node
    if level == "type":
        nodes = nodes.withColumn("category", F.col("node"))
    else:
        cats = directory.groupBy(F.col("name").alias("node")).agg(F.min("type").alias("category"))
        nodes = nodes.join(cats, "node", "left")
    node_rows = nodes.select(F.lit("node").alias("element"), "node", F.lit(None).cast("string").alias("source"),
                             F.lit(None).cast("string").alias("target"), "size", "category")
    link_rows = links.select(F.lit("link").alias("element"), F.lit(None).cast("string").alias("node"), "source",
                             "target", "size", F.lit(None).cast("string").alias("category"))
    return node_rows.unionByName(link_rows)


def _daily(spark: SparkSession, data_dir: str, start, end, reused: bool = False):
    """Grouped edges and links for every day of [start, end), keyed by ``day``.

    ``reused``: the grouped edges feed both links and nodes, so they are
    checkpointed once instead of re-deriving the daily changes twice.
    """
    folder = Folder(spark, data_dir)
    directory = folder.directory
    changes = g.daily_changes(folder.holdings, folder.protocols, start, end)
    grouped = g.grouped_edges(g.flow_edges(changes, folder.token_map, directory, by=["day"]), directory)
    if reused:
        grouped = materialize(grouped)
    links = g.category_links(grouped, "usd", by=["day"])
    return grouped, links


def daily_links(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1]) -> DataFrame:
    """Netted type-level links of every day in [start, end)."""
    _, links = _daily(spark, data_dir, start, end)
    return g.net_edges(links, by=["day"])


def daily_nodes(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1]) -> DataFrame:
    grouped, links = _daily(spark, data_dir, start, end, reused=True)
    return g.node_sizes(grouped, links, "usd", by=["day"])


def merge_snapshots(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1]) -> DataFrame:
    return g.merge_snapshots(daily_links(spark, data_dir, start, end))


def network_communities(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1]) -> DataFrame:
    """The classes that colour the network chart: groups of closely linked nodes in the merged graph of [start, end)."""
    return communities(merge_snapshots(spark, data_dir, start, end))


def node_degrees(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1]) -> DataFrame:
    grouped, links = _daily(spark, data_dir, start, end, reused=True)
    return g.node_degrees(g.node_sizes(grouped, links, "usd", by=["day"]), g.net_edges(links, by=["day"]))


def prune_by_degree(spark: SparkSession, data_dir: str, min_degree: int = 80, start=RANGE[0],
                    end=RANGE[1]) -> DataFrame:
    grouped, links = _daily(spark, data_dir, start, end, reused=True)
    net = g.net_edges(links, by=["day"])
    degrees = g.node_degrees(g.node_sizes(grouped, links, "usd", by=["day"]), net)
    return g.prune_by_degree(g.merge_snapshots(net), degrees, min_degree)


def links_in_window(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1], span: int = 2) -> DataFrame:
    return g.links_in_window(daily_links(spark, data_dir, start, end), start, end, span)


def neighborhood(spark: SparkSession, data_dir: str, seeds=("Credit",), hops: int = 1, start=RANGE[0],
                 end=RANGE[1]) -> DataFrame:
    """Nodes within ``hops`` undirected hops of the seeds in the merged graph of [start, end)."""
    shared_dir(spark)
    return g.neighborhood(merge_snapshots(spark, data_dir, start, end), list(seeds), hops)


def shared_exposure(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1]) -> DataFrame:
    folder = Folder(spark, data_dir)
    return g.type_overlap(materialize(g.exposure_levels(folder.holdings, folder.protocols, start, end)))


def _days(spark: SparkSession, start, end) -> DataFrame:
    """One row for each ``day`` of [start, end)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("day"))


def backfill_networks(spark: SparkSession, data_dir: str, start=RANGE[0], end=RANGE[1],
                      store: str | None = None) -> DataFrame:
    """Store one type-level graph per day of [start, end), replacing days already stored.

    Nodes and links go to ``store/nodes`` and ``store/links`` partitioned by
    day with dynamic partition overwrite; returns the stored links of the range.
    Each day also gets one row of nulls, which readers skip, so that a day
    left without links replaces what was stored for it. ``store`` defaults to a folder that belongs to this data folder.
    """
    root = (store or input_store(spark, "networks", data_dir)).rstrip("/")
    days = _days(spark, start, end)
    grouped, links = _daily(spark, data_dir, start, end, reused=True)
    sinks.overwrite_partitions(
        g.net_edges(links, by=["day"]).unionByName(days, allowMissingColumns=True), f"{root}/links", ["day"])
    sinks.overwrite_partitions(
        g.node_sizes(grouped, links, "usd", by=["day"]).unionByName(days, allowMissingColumns=True), f"{root}/nodes", ["day"])
    stored = spark.read.parquet(f"{root}/links").filter(F.col("source").isNotNull())
    lo, hi = F.lit(start).cast("date"), F.lit(end).cast("date")
    return stored.filter((F.col("day") >= lo) & (F.col("day") < hi)).select("day", "source", "target", "size")


def combine_stored_networks(spark: SparkSession, data_dir: str, start="2024-02-04", end="2024-03-04", min_degree: int = 80,
                            store: str | None = None) -> DataFrame:
    """Combine the stored daily graphs of [start, end] into the one graph that the network page shows.

    Stores each day's graph as a JSON document under ``store/documents``, reads
    the documents of the range back, and writes the combined graph as one JSON
    document with ``nodes`` and ``links`` to ``store/combined``. Days without a graph are skipped.
    """
    root = (store or input_store(spark, "networks", data_dir)).rstrip("/")
    backfill_networks(spark, data_dir, start, dates.to_date(end) + dt.timedelta(days=1), root)
    nodes, links = read_network_snapshots(spark, root, start, end)
    # A day that has no graph any more gets an empty document in place of an old one.
    sinks.overwrite_partitions(_days(spark, start, dates.to_date(end) + dt.timedelta(days=1)).join(g.network_documents(nodes, links), "day", "left"),
                               f"{root}/documents", ["day"], "json")
    combined = materialize(g.combine_networks(read_network_documents(spark, f"{root}/documents", start, end), min_degree))
    listed = lambda kind, *columns: F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.struct(*columns)))).alias(f"{kind}s")
    sinks.export(combined.agg(listed("node", F.col("source").alias("node"), "degree", "days"),
                              listed("link", "source", "target", "size", "days")), f"{root}/combined", "json")
    return combined


# Reference SQL (DuckDB) for the default parameters, over views named after the tables.
# Edges of the daily change from 2024-06-03: the issuer is the resolved issuer's name (symbol index, override,
# then fuzzy match), else the token's node, else UNKNOWN; a USD decrease runs holder -> issuer.
FLOW_EDGES_SQL = "WITH pc AS (" + PERIOD_CHANGE_DAILY_SQL + """),
ao AS (""" + APPLY_ISSUER_OVERRIDES_SQL + """),
mt AS (""" + MATCH_TOKENS_SQL + """),
dir AS (""" + PROTOCOL_DIRECTORY_SQL + """),
tm AS (SELECT ao.token_name, COALESCE(ao.id, mt.id) AS issuer_id, ao.node
       FROM ao LEFT JOIN mt ON mt.token_name = ao.token_name),
e AS (SELECT pc.*, tm.issuer_id,
             COALESCE(CASE WHEN tm.issuer_id IS NOT NULL THEN dir.name END, tm.node, 'UNKNOWN') AS issuer
      FROM pc LEFT JOIN tm ON tm.token_name = pc.token_name LEFT JOIN dir ON dir.id = tm.issuer_id)
SELECT CASE WHEN usd_change < 0 THEN protocol_name ELSE issuer END AS source,
       CASE WHEN usd_change < 0 THEN issuer ELSE protocol_name END AS target,
       chain_name, token_name, id AS holder_id, issuer_id, abs(usd_change) AS usd, abs(qty_change) AS qty,
       usd AS holder_usd, qty AS holder_qty
FROM e
"""

REFERENCE_SQL = {"flow_edges": FLOW_EDGES_SQL}
