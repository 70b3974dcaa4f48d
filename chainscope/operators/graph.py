"""Value-flow graphs: period changes become edges between holders and token issuers.

Every operator takes an optional ``by`` list of extra key columns (``["day"]``
for a whole range of daily graphs at once), so a backfill is one job rather
than one job per day. Lookups (token map, protocol directory) are joined; the
only fact-sized input is the period change itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions import dates
from chainscope.functions.ranking import top_n_per_group
from chainscope.operators.holdings import enrich, positive

AGGREGATED = "AGGREGATED"


def daily_changes(fact: DataFrame, dimension: DataFrame, start, end) -> DataFrame:
    """Period changes for every day d in [start, end): series levels at d and at d + 1 day.

    Only rows exactly at UTC midnights count. Levels are averaged per series and
    day; ``lead`` over each series' days (bounded by the range) finds the next
    level, kept only when it is exactly one day later.
    """
    lo, hi = dates.to_date(start), dates.to_date(end)
    t_lo, t_hi = dates.midnight_epoch(lo), dates.midnight_epoch(hi)
    d = F.col("date")
    rows = positive(fact.filter((d >= t_lo) & (d <= t_hi) & (d % dates.SECONDS_PER_DAY == 0)))
    levels = (enrich(rows, dimension).withColumn("day", dates.epoch_day("date"))
              .groupBy("id", "protocol_name", "category", "type", "chain_name", "token_name", "day")
              .agg(F.avg("quantity").alias("qty"), F.avg("value_usd").alias("usd")))
    w = Window.partitionBy("id", "chain_name", "token_name").orderBy("day")
    nxt = (levels.withColumn("_nday", F.lead("day").over(w)).withColumn("_nq", F.lead("qty").over(w))
           .withColumn("_nv", F.lead("usd").over(w)))
    return (nxt.filter((F.col("_nday") == F.date_add(F.col("day"), 1)) & (F.col("day") < F.lit(hi)))
            .select("day", F.col("day").alias("aggregated_date"), "id", "protocol_name", "category", "type",
                    "chain_name", "token_name", "qty", "usd",
                    (F.col("_nq") - F.col("qty")).alias("qty_change"), (F.col("_nv") - F.col("usd")).alias("usd_change")))


def flow_edges(changes: DataFrame, token_map: DataFrame, directory: DataFrame, by: list[str] = ()) -> DataFrame:
    """One directed edge per period-change row.

    Issuer: the resolved issuer's protocol name, else the token's node name,
    else "UNKNOWN". Holder: the row's protocol name. A USD decrease flows holder
    -> issuer, otherwise issuer -> holder (in quantity mode too). Sizes are
    absolute changes; the holder's start levels ride along.
    """
    tm = token_map.select("token_name", "issuer_id", "node")
    names = directory.select(F.col("id").alias("issuer_id"), F.col("name").alias("_issuer_name"))
    df = changes.join(tm, "token_name", "left").join(names, "issuer_id", "left")
    issuer = F.coalesce(F.when(F.col("issuer_id").isNotNull(), F.col("_issuer_name")), F.col("node"), F.lit("UNKNOWN"))
    holder = F.col("protocol_name")
    out_flow = F.col("usd_change") < 0
    return df.select(*by,
                     F.when(out_flow, holder).otherwise(issuer).alias("source"),
                     F.when(out_flow, issuer).otherwise(holder).alias("target"),
                     "chain_name", "token_name", F.col("id").alias("holder_id"), "issuer_id",
                     F.abs("usd_change").alias("usd"), F.abs("qty_change").alias("qty"),
                     F.col("usd").alias("holder_usd"), F.col("qty").alias("holder_qty"),
                     out_flow.alias("_out"))


def _groups(edges: DataFrame, directory: DataFrame) -> DataFrame:
    """Map both endpoints to groups: protocol type, "AGGREGATED" for all-digit names, else the name."""
    types = directory.select(F.col("id").alias("_tid"), F.col("type").alias("_ttype"))
    h = types.select(F.col("_tid").alias("holder_id"), F.col("_ttype").alias("_holder_type"))
    i = types.select(F.col("_tid").alias("issuer_id"), F.col("_ttype").alias("_issuer_type"))
    df = edges.join(h, "holder_id", "left").join(i, "issuer_id", "left")
    issuer_name = F.when(F.col("_out"), F.col("target")).otherwise(F.col("source"))
    holder_name = F.when(F.col("_out"), F.col("source")).otherwise(F.col("target"))
    issuer_group = F.coalesce(F.col("_issuer_type"),
                              F.when(issuer_name.rlike(r"^[0-9]+$"), F.lit(AGGREGATED)), issuer_name)
    holder_group = F.coalesce(F.col("_holder_type"),
                              F.when(holder_name.rlike(r"^[0-9]+$"), F.lit(AGGREGATED)), holder_name)
    return (df.withColumn("holder_group", holder_group).withColumn("issuer_group", issuer_group)
            .withColumn("source_group", F.when(F.col("_out"), F.col("holder_group")).otherwise(F.col("issuer_group")))
            .withColumn("target_group", F.when(F.col("_out"), F.col("issuer_group")).otherwise(F.col("holder_group"))))


def _protocol_groups(edges: DataFrame) -> DataFrame:
    """Protocol-level graph: endpoints stay named; holders group by their own name."""
    holder_name = F.when(F.col("_out"), F.col("source")).otherwise(F.col("target"))
    return (edges.withColumn("holder_group", holder_name)
            .withColumn("source_group", F.col("source")).withColumn("target_group", F.col("target")))


def grouped_edges(edges: DataFrame, directory: DataFrame, level: str = "type") -> DataFrame:
    if level == "type":
        return _groups(edges, directory)
    if level == "protocol":
        return _protocol_groups(edges)
    raise ValueError("level must be 'type' or 'protocol'")


def _measure(mode: str) -> tuple[str, str]:
    if mode == "usd":
        return "usd", "holder_usd"
    if mode == "qty":
        return "qty", "holder_qty"
    raise ValueError("mode must be 'usd' or 'qty'")


def category_links(grouped: DataFrame, mode: str = "usd", by: list[str] = (), self_weight: int = 2) -> DataFrame:
    """Summed edge size per ordered group pair; a link inside one group counts ``self_weight`` times."""
    size, _ = _measure(mode)
    weight = F.when(F.col("source_group") == F.col("target_group"), F.lit(float(self_weight))).otherwise(F.lit(1.0))
    return (grouped.groupBy(*by, F.col("source_group").alias("source"), F.col("target_group").alias("target"))
            .agg(F.sum(F.col(size) * weight).alias("size")))


def node_sizes(grouped: DataFrame, links: DataFrame, mode: str = "usd", by: list[str] = ()) -> DataFrame:
    """Summed holder start values per group; every link endpoint is a node, 0 if it holds nothing."""
    _, held = _measure(mode)
    sizes = grouped.groupBy(*by, F.col("holder_group").alias("node")).agg(F.sum(held).alias("_s"))
    ends = (links.select(*by, F.explode(F.array("source", "target")).alias("node")).distinct())
    return (ends.join(sizes, [*by, "node"], "left")
            .select(*by, "node", F.coalesce(F.col("_s"), F.lit(0.0)).alias("size")))


def net_edges(links: DataFrame, by: list[str] = ()) -> DataFrame:
    """Net opposite directions per unordered pair; the edge points along the surplus, zero nets drop.

    Self-links stay as they are. One aggregation over the links: a self-link is
    the only member of its (a, a) pair, so its signed sum is its own size.
    """
    a, b = F.least("source", "target"), F.greatest("source", "target")
    signed = F.when(F.col("source") == a, F.col("size")).otherwise(-F.col("size"))
    pairs = links.groupBy(*by, a.alias("_a"), b.alias("_b")).agg(F.sum(signed).alias("_net"))
    is_self = F.col("_a") == F.col("_b")
    return pairs.filter(is_self | (F.col("_net") != 0)).select(
        *by, F.when(is_self | (F.col("_net") > 0), F.col("_a")).otherwise(F.col("_b")).alias("source"),
        F.when(is_self | (F.col("_net") > 0), F.col("_b")).otherwise(F.col("_a")).alias("target"),
        F.when(is_self, F.col("_net")).otherwise(F.abs("_net")).alias("size"))


def edge_chain_breakdown(grouped: DataFrame, by: list[str] = ()) -> DataFrame:
    """USD total per ordered group pair with per-chain subtotals (no self-link doubling)."""
    chain = F.coalesce(F.col("chain_name"), F.lit("Unknown"))
    per_chain = grouped.groupBy(*by, "source_group", "target_group", chain.alias("chain")).agg(
        F.sum("usd").alias("_v"))
    return (per_chain.groupBy(*by, F.col("source_group").alias("source"), F.col("target_group").alias("target"))
            .agg(F.sum("_v").alias("total"),
                 F.map_from_entries(F.collect_list(F.struct("chain", "_v"))).alias("by_chain")))


def edge_endpoints(net: DataFrame, nodes: DataFrame, by: list[str] = ()) -> DataFrame:
    """Two rows per netted link, one per end, with that end's node size (0 if absent)."""
    ends = net.select(*by, "source", "target", F.col("size").alias("link_size"),
                      F.explode(F.array(F.struct(F.lit("source").alias("end"), F.col("source").alias("node")),
                                        F.struct(F.lit("target").alias("end"), F.col("target").alias("node"))))
                      .alias("_e")).select(*by, "source", "target", "link_size", "_e.end", "_e.node")
    sizes = nodes.select(*by, "node", F.col("size").alias("node_size"))
    return (ends.join(sizes, [*by, "node"], "left")
            .select(*by, "source", "target", "end", "node", F.coalesce("node_size", F.lit(0.0)).alias("node_size"),
                    "link_size"))


def top_links(links: DataFrame, n: int | None, by: list[str] = ()) -> DataFrame:
    """The ``n`` heaviest links (per ``by`` key), ties by endpoints; all links when n is None."""
    if n is None:
        return links
    order = [F.col("size").desc(), F.col("source").asc(), F.col("target").asc()]
    if not by:
        return links.orderBy(*order).limit(n)
    return top_n_per_group(links, list(by), order, n, rank="_r", salt_columns=["source", "target"]).drop("_r")


def merge_snapshots(daily_links: DataFrame) -> DataFrame:
    """Per directed link over all days: summed size and the last day seen."""
    return daily_links.groupBy("source", "target").agg(F.sum("size").alias("size"), F.max("day").alias("last_day"))


def node_degrees(daily_nodes: DataFrame, daily_links: DataFrame) -> DataFrame:
    """Daily link rows touching each node (a self-link counts 2) and the days the node appears."""
    touches = daily_links.select(F.explode(F.array("source", "target")).alias("node")).groupBy("node").agg(
        F.count(F.lit(1)).alias("_deg"))
    present = daily_nodes.groupBy("node").agg(F.countDistinct("day").alias("days_present"))
    return (present.join(touches, "node", "left")
            .select("node", F.coalesce("_deg", F.lit(0)).cast("long").alias("degree"),
                    F.col("days_present").cast("long")))


def prune_by_degree(merged: DataFrame, degrees: DataFrame, min_degree: int = 80) -> DataFrame:
    """Merged links whose two endpoints both have degree >= min_degree (one pass)."""
    keep = degrees.filter(F.col("degree") >= min_degree).select("node")
    return (merged.join(keep.withColumnRenamed("node", "source"), "source", "left_semi")
            .join(keep.withColumnRenamed("node", "target"), "target", "left_semi")
            .select("source", "target", "size", "last_day"))


def network_documents(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """One row a day with all its nodes and links, as stored for the network page. A day without nodes has no row."""
    listed = nodes.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("node", "size"))).alias("nodes"))
    linked = links.groupBy("day").agg(F.sort_array(F.collect_list(F.struct("source", "target", "size"))).alias("links"))
    return listed.join(linked, "day", "left")


def combine_networks(documents: DataFrame, min_degree: int = 80) -> DataFrame:
    """One graph from daily graph documents: nodes with their degree, links with their summed size, and the days of both.

    A node's degree counts the daily links that touch it, a self-link twice.
    Nodes below ``min_degree`` drop out together with their links, in one pass.
    Node rows have their name as ``source`` and ``target``.
    """
    links = documents.select("day", F.inline("links"))
    degrees = links.select(F.explode(F.array("source", "target")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("degree"))
    days = F.array_sort(F.collect_set("day")).alias("days")
    nodes = documents.select("day", F.inline("nodes")).groupBy("node").agg(days).join(degrees, "node", "left").withColumn("degree", F.coalesce("degree", F.lit(0)))
    kept = nodes.filter(F.col("degree") >= min_degree)
    merged = links.groupBy("source", "target").agg(F.sum("size").alias("size"), days)
    for end in ("source", "target"):
        merged = merged.join(kept.select(F.col("node").alias(end)), end, "left_semi")
    return (kept.select(F.lit("node").alias("kind"), F.col("node").alias("source"), F.col("node").alias("target"),
                        F.lit(None).cast("double").alias("size"), "degree", "days")
            .unionByName(merged.select(F.lit("link").alias("kind"), "source", "target", "size", F.lit(None).cast("long").alias("degree"), "days")))


def links_in_window(daily_links: DataFrame, start, end, span: int = 2) -> DataFrame:
    """Each daily link repeated for every as-of day of [start, end) whose trailing window holds it."""
    hi = dates.to_date(end)
    last = F.date_sub(F.lit(hi), 1)
    return (daily_links.select("day", "source", "target", "size",
                               F.explode(F.sequence("day", F.least(F.date_add("day", span), last))).alias("as_of"))
            .select("as_of", "day", "source", "target", "size"))


def neighborhood(merged: DataFrame, seeds: list[str], hops: int = 1) -> DataFrame:
    """Nodes within ``hops`` undirected hops of the seeds, with their shortest distance.

    Breadth-first frontier joins over the undirected edge list, which is
    checkpointed once (one pass over ``merged``); each round keeps only nodes
    not seen before and checkpoints the visited set, so no round re-derives the
    rounds before it.
    """
    spark = merged.sparkSession
    both = F.array(F.struct(F.col("source").alias("a"), F.col("target").alias("b")),
                   F.struct(F.col("target").alias("a"), F.col("source").alias("b")))
    edges = merged.select(F.explode(both).alias("_e")).select("_e.a", "_e.b").distinct().checkpoint()
    seed_df = spark.createDataFrame([(s,) for s in seeds], "node string").distinct()
    visited = (seed_df.join(edges.select(F.col("a").alias("node")).distinct(), "node", "left_semi")
               .withColumn("distance", F.lit(0))).checkpoint()
    for hop in range(1, hops + 1):
        frontier = visited.filter(F.col("distance") == hop - 1).select("node")
        step = (frontier.join(edges, frontier["node"] == edges["a"]).select(F.col("b").alias("node")).distinct()
                .join(visited.select("node"), "node", "left_anti").withColumn("distance", F.lit(hop)))
        visited = visited.unionByName(step).checkpoint()
    return visited.select("node", F.col("distance").cast("int"))


def exposure_levels(fact: DataFrame, dimension: DataFrame, start, end) -> DataFrame:
    """USD held per UTC day, broad protocol type and token over [start, end): the input of ``type_overlap``."""
    lo, hi = dates.midnight_epoch(start), dates.midnight_epoch(end)
    rows = positive(fact.filter((F.col("date") >= lo) & (F.col("date") < hi)))
    return (enrich(rows, dimension).groupBy(dates.epoch_day("date").alias("day"), "type", "token_name")
            .agg(F.sum("value_usd").alias("v")))


def type_overlap(per: DataFrame) -> DataFrame:
    """Per day and ordered type pair: USD held in shared tokens (the smaller side), as a share of the day.

    ``per`` has one row per (day, type, token), so the pairing of a token's
    holders only sees the few broad types of the fixed taxonomy. A pair inside
    one type counts twice. ``per`` is read several times; materialise it first.
    """
    a = per.select("day", "token_name", F.col("type").alias("type_a"), F.col("v").alias("va"))
    b = per.select("day", "token_name", F.col("type").alias("type_b"), F.col("v").alias("vb"))
    weight = F.when(F.col("type_a") == F.col("type_b"), F.lit(2.0)).otherwise(F.lit(1.0))
    pairs = (a.join(b, ["day", "token_name"]).groupBy("day", "type_a", "type_b")
             .agg(F.sum(F.least("va", "vb") * weight).alias("value")))
    types = per.select("day", "type").distinct()
    grid = (types.select("day", F.col("type").alias("type_a"))
            .join(types.select("day", F.col("type").alias("type_b")), "day"))
    dense = grid.join(pairs, ["day", "type_a", "type_b"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0.0)))
    total = Window.partitionBy("day")
    return dense.withColumn("share", F.try_divide(F.col("value"), F.sum("value").over(total)))


def shared_exposure(fact: DataFrame, dimension: DataFrame, start, end) -> DataFrame:
    """``type_overlap`` of the holdings' ``exposure_levels``."""
    return type_overlap(exposure_levels(fact, dimension, start, end))
