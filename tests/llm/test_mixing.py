"""Budget fitting against a search through all choices, and a mix of made-up documents with odd ones among them."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainscope.llm import mixing


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), min_size=1, max_size=5), st.floats(0, 1))
def test_what_equal_shares_leave_is_filled_as_well_as_possible(lengths, part):
    sizes, counts = np.array(sorted(lengths)), np.array([lengths[s] for s in sorted(lengths)])
    budget = round(part * int(sizes @ counts))
    taken = mixing.fit_budget(sizes, counts, budget)
    assert (0 <= taken).all() and (taken <= counts).all()
    shares = np.minimum(np.floor(counts * (budget / int(sizes @ counts))), counts).astype(int)
    best = min(abs(budget - int(np.array(choice) @ sizes)) for choice in product(*(range(s, c + 1) for s, c in zip(shares, counts))))
    assert abs(budget - int(taken @ sizes)) == best


def test_large_budgets_are_met_to_the_word():
    sizes = np.arange(1, 3000)
    counts = np.full(len(sizes), 1000)
    for budget in (0, 17, 123_456_789, int(sizes @ counts)):
        assert int(mixing.fit_budget(sizes, counts, budget) @ sizes) == budget
    assert int(mixing.fit_budget(sizes * 10, counts, 55_555_555) @ sizes) * 10 in (55_555_550, 55_555_560)


def test_mixed_sources_come_near_their_targets(spark):
    rows = [(i, s, 1 + i * 7 % 50, 0) for i, s in enumerate(["a"] * 300 + ["b"] * 500 + ["c"] * 4 + [None] * 200)]
    rows += [(0, "a", 1, 0), (2000, "b", None, 0), (2001, "z", 0, 0)]  # a repeated row, an unknown size, an empty source
    docs = spark.createDataFrame(rows, "id int, source string, size int, taken int")
    weights = mixing.weights_in_order(docs, (1, 2, 3))
    assert {r["source"]: r["weight"] for r in weights.collect()} == {"a": 1, "b": 2, "c": 3, "z": 1, None: 2}
    found = mixing.mix_sources(docs, weights, doc_id="id")
    first = sorted(map(tuple, found.collect()), key=str)
    assert len(first) == len(rows) and first == sorted(map(tuple, mixing.mix_sources(docs.repartition(7), weights, doc_id="id").collect()), key=str)
    total, by_source = sum(r[2] or 0 for r in rows), {}
    for _, source, size, source_size, target, taken in first:
        assert taken in {(size or 0) * times for times in range(4)}
        entry = by_source.setdefault(source, [source_size, target, 0])
        entry[2] += taken
    assert sum(e[1] for e in by_source.values()) == pytest.approx(total)
    assert by_source["c"][1] == 3 * by_source["c"][0] and by_source["b"][1] == pytest.approx(2 * by_source["a"][1])
    assert all(abs(target - taken) <= 1 for _, target, taken in by_source.values())


def test_an_empty_table_has_no_mix(spark):
    docs = spark.createDataFrame([], "doc_id int, source string, size int")
    assert mixing.mix_sources(docs, mixing.weights_in_order(docs, (1, 2))).count() == 0
