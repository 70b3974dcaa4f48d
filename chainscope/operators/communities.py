"""Communities of a weighted graph by modularity.

Large graphs are optimised on the cluster: nodes move to the neighbouring
community that gains most, then every community becomes one node, and so on.
Each step shrinks the graph. Once ``DENSE`` nodes or fewer are left, one task
finishes them by repeated local search from several starting orders.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.functions.ranking import global_dense_rank
from chainscope.session import shared_dir

#: Nodes of a graph that one task finishes.
DENSE = 1000
#: Starting orders tried there, fewer for larger graphs.
STARTS = 40
#: Rounds of moves before communities are merged into nodes.
ROUNDS = 12


def stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def undirected(links: DataFrame) -> DataFrame:
    """Weights by (a, b) in both orders; a self-link has one row of twice its size, so a node's rows sum to its strength."""
    ends = F.array(F.struct(node_key("source").alias("a"), node_key("target").alias("b")),
                   F.struct(node_key("target").alias("a"), node_key("source").alias("b")))
    return links.select(F.explode(ends).alias("e"), "size").groupBy("e.a", "e.b").agg(F.sum("size").alias("w"))


def node_key(name: str) -> Column:
    """Node names as keys that also hold a null."""
    return F.coalesce(F.concat(F.lit("="), name), F.lit("~"))


def moved(edges: DataFrame, total: float) -> DataFrame:
    """(node, community) after rounds of moves, each to the community with the highest gain in modularity.

    In every round a changing half of the nodes may move, or neighbours would swap places for ever.
    """
    strength = edges.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("k"))
    state = stored(strength.withColumn("community", F.col("node")))
    others = edges.filter("a != b")
    for turn in range(ROUNDS):
        sums = state.groupBy("community").agg(F.sum("k").alias("sum_k"))
        near = (others.join(state.select(F.col("node").alias("b"), "community"), "b")
                .groupBy(F.col("a").alias("node"), "community").agg(F.sum("w").alias("linked")))
        own = state.select("node", "community", F.lit(0.0).alias("linked"))  # staying is a choice without links, too
        choices = near.unionByName(own).groupBy("node", "community").agg(F.sum("linked").alias("linked"))
        current = state.select("node", "k", F.col("community").alias("now"))
        stays = F.col("community") == F.col("now")
        gain = F.col("linked") - F.col("k") * (F.col("sum_k") - F.when(stays, F.col("k")).otherwise(0.0)) / F.lit(total)
        best = (choices.join(current, "node").join(sums, "community")
                .groupBy("node").agg(F.first("k").alias("k"), F.first("now").alias("now"), F.max(F.when(stays, gain)).alias("staying"),
                                     F.max(F.struct(gain.alias("gain"), "community")).alias("best")))
        turns = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
        goes = turns & (F.col("best.gain") > F.col("staying") + 1e-12 * total)
        state = stored(best.select("node", "k", F.when(goes, F.col("best.community")).otherwise(F.col("now")).alias("community"), goes.alias("goes")))
        if turn % 2 and state.filter("goes").isEmpty():
            break
    return state.select("node", "community")


def merge_nodes(edges: DataFrame, groups: DataFrame) -> DataFrame:
    """The graph whose nodes are the communities of another graph."""
    of = lambda end: groups.select(F.col("node").alias(end), F.col("community").alias(f"{end}_group"))
    return (edges.join(of("a"), "a").join(of("b"), "b").groupBy(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
            .agg(F.sum("w").alias("w")))


def settle(weights: np.ndarray, labels: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Move single nodes to where modularity gains most, or into a community of their own, until none gains."""
    strength, total = weights.sum(axis=1), weights.sum()
    sums = np.bincount(labels, strength, len(labels))
    going = True
    while going:
        going = False
        for i in order:
            own = labels[i]
            sums[own] -= strength[i]
            linked = np.bincount(labels, weights[i], len(labels))
            linked[own] -= weights[i, i]
            gain = linked - strength[i] * sums / total
            best = int(gain.argmax())
            if gain[best] <= 0:
                free = np.flatnonzero(np.bincount(np.delete(labels, i), minlength=len(labels)) == 0)
                best = int(free[0]) if gain[own] < -1e-12 * total else own
            if best != own and (gain[best] > gain[own] + 1e-12 * total or gain[own] < -1e-12 * total):
                labels[i], going = best, True
            sums[labels[i]] += strength[i]
    return labels


def quality(weights: np.ndarray, labels: np.ndarray) -> float:
    total = weights.sum()
    inside = weights[labels[:, None] == labels[None, :]].sum()
    return inside / total - ((np.bincount(labels, weights.sum(axis=1)) / total) ** 2).sum()


def best_split(weights: np.ndarray) -> np.ndarray:
    """The best labels that local search finds: nodes move, then whole communities, then nodes again."""
    n, random = len(weights), np.random.default_rng(0)
    best, most = np.arange(n), -np.inf
    if weights.sum() <= 0:
        return best
    for start in range(max(3, STARTS * 50 // max(50, n))):
        labels, before = np.arange(n), -np.inf
        if start % 3 == 2 and start > 3:  # from the best split so far, with some nodes taken out of it
            labels = np.unique(best, return_inverse=True)[1]
            out = np.flatnonzero(random.random(n) < 0.4)
            labels[out] = -1
            free = np.setdiff1d(np.arange(n), labels)
            labels[out] = free[:len(out)]
        while (now := quality(weights, labels := settle(weights, labels, random.permutation(n)))) > before + 1e-12:
            before = now
            names, labels = np.unique(labels, return_inverse=True)
            member = np.eye(len(names))[labels]
            merged = settle(member.T @ weights @ member, np.arange(len(names)), random.permutation(len(names)))
            labels = merged[labels]
        if now > most:
            best, most = labels.copy(), now
    return best


def finish(edges: pd.DataFrame) -> pd.DataFrame:
    names, place = np.unique(np.concatenate([edges["a"], edges["b"]]).astype(str), return_inverse=True)
    weights = np.zeros((len(names), len(names)))
    weights[place[:len(edges)], place[len(edges):]] = edges["w"]
    return pd.DataFrame({"node": names, "community": names[best_split(weights)]})


def communities(links: DataFrame, dense: int = DENSE) -> DataFrame:
    """(node, community) for every end of ``links`` (source, target, size), communities numbered from 1.

    The direction of links doesn't count. Nodes that no path connects are never
    together, since a node only joins a community that it is linked to.
    """
    edges = stored(undirected(links))
    total = edges.agg(F.sum("w")).first()[0] or 0.0
    groups = edges.select(F.col("a").alias("node")).distinct().withColumn("community", F.col("node"))
    nodes = groups.count()
    while total > 0 and nodes > dense:
        merged = moved(edges, total)
        groups = stored(groups.withColumnRenamed("community", "old")
                        .join(merged.withColumnRenamed("node", "old"), "old").select("node", "community"))
        edges = stored(merge_nodes(edges, merged))
        before, nodes = nodes, edges.select("a").distinct().count()
        if nodes == before:
            break
    if 0 < nodes <= dense:
        last = edges.groupBy(F.lit("all")).applyInPandas(finish, "node string, community string")
        groups = groups.withColumnRenamed("community", "old").join(last.withColumnRenamed("node", "old"), "old").select("node", "community")
    groups = stored(groups)
    numbers = global_dense_rank(groups, "community", "number")
    name = F.when(F.col("node") != "~", F.substring("node", F.lit(2), F.length("node")))
    return groups.join(numbers, "community").select(name.alias("node"), (F.col("number") + 1).alias("community"))
