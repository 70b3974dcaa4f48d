"""Communities against every split of small graphs, and on a larger graph with known groups."""

import random

import numpy as np
import pytest

from chainscope.operators import communities as c


def splits(n):
    """Every way to split n nodes, as labels."""
    rows = [[0]]
    for _ in range(n - 1):
        rows = [row + [k] for row in rows for k in range(max(row) + 2)]
    return rows


def test_no_split_of_a_small_graph_is_better():
    r = random.Random(5)
    for n in (1, 2, 5, 7, 8):
        every = [np.array(row) for row in splits(n)]
        for _ in range(12):
            weights = np.array([[r.choice([0, 0, 0, 1, 2, 9]) * r.random() for _ in range(n)] for _ in range(n)])
            weights += weights.T
            if weights.sum():
                best = max(c.quality(weights, labels) for labels in every)
                assert c.quality(weights, c.best_split(weights)) > best - 1e-3


def quality(links, found):
    m, inside, strength = sum(s for *_, s in links), {}, {}
    for a, b, s in links:
        strength[found[a]] = strength.get(found[a], 0) + s
        strength[found[b]] = strength.get(found[b], 0) + s
        inside[found[a]] = inside.get(found[a], 0) + s * (found[a] == found[b])
    return sum(inside.get(k, 0) / m - (v / (2 * m)) ** 2 for k, v in strength.items())


@pytest.mark.parametrize("dense", [1000, 12])
def test_known_groups_are_found(spark, dense):
    r = random.Random(6)
    groups = {f"n{i}": i // 15 for i in range(90)}
    links = [(a, b, 1.0 if groups[a] == groups[b] else 0.05) for a in groups for b in groups
             if a != b and r.random() < (0.4 if groups[a] == groups[b] else 0.03)]
    links += [("n1", "n1", 0.5), (None, "far", 2.0), ("far", "farther", 1.0)]
    rows = c.communities(spark.createDataFrame(links, "source string, target string, size double"), dense).collect()
    found = {row["node"]: row["community"] for row in rows}
    assert len(rows) == 93 and sorted(set(found.values())) == list(range(1, len(set(found.values())) + 1))
    apart = {None: 7, "far": 7, "farther": 7}
    assert quality(links, found) > quality(links, groups | apart) - 0.02
    assert not {found[n] for n in apart} & {found[n] for n in groups}


def test_no_links_have_no_communities(spark):
    assert c.communities(spark.createDataFrame([], "source string, target string, size double")).count() == 0
    lone = spark.createDataFrame([("a", "a", 0.0), ("b", "c", 0.0)], "source string, target string, size double")
    assert c.communities(lone).count() == 3
