"""Similar texts against a comparison of every two sets."""

import random
from math import comb

import pytest

from chainscope.llm import similar
from chainscope.llm.similar import join_similar, keep_one_of_each


def expected(texts):
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(frozenset(tuple(w[i:i + 5]) for i in range(len(w) - 4)) if len(w) > 4 else frozenset([tuple(w)] if w else []))
    links = {s: {o for o in sets if o != s and len(s & o) >= 0.8 * len(s | o)} for s in sets}
    out = []
    for s in sets:
        reach, todo = {s}, [s]
        while todo:
            new = links[todo.pop()] - reach
            reach |= new
            todo += new
        out.append((min(i for i, o in enumerate(sets) if o in reach), len(links[s])))
    return out


def made_up(r):
    """Texts with chains of edits, copies and odd rows."""
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one two", "One  two", "two one", "a b c d e", "a b c d e"]
    for n in (8, 40, 150, 400):
        base = r.choices(words, k=n)
        for _ in range(30):
            t = list(base)
            for _ in range(r.randint(0, max(1, n // 40))):
                t[r.randrange(n)] = r.choice(words)
            texts.append(" ".join(t))
            base = t if r.random() < 0.3 else base
    return texts + [" ".join(r.choices(words, k=60)) for _ in range(60)]


@pytest.mark.parametrize("largest, cell", [(8192, 2048), (12, 8)])
def test_classes_and_links_equal_a_full_comparison(spark, monkeypatch, largest, cell):
    texts = made_up(random.Random(1))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, node int").repartition(3)
    real = similar.similar_sets
    monkeypatch.setattr(similar, "similar_sets", lambda sets, work: real(sets, work, largest, cell))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in join_similar(docs).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_one_of_each_class_stays(spark):
    rows = [(3, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (None, "x"), (None, "x"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c d e f"), (4, None), (None, "x")]
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_a_pair_at_the_threshold_is_missed_less_often_than_promised():
    met = 1.0
    for _ in range(similar.DEPTH):  # 80 of 100 shingles are common, and the larger set picks each with a chance of 1 in 80
        met = 1 - (1 - met / 80) ** 80
    unlike = sum(comb(similar.BITS, k) * 0.1 ** k * 0.9 ** (similar.BITS - k) for k in range(similar.MOST_BITS + 1, similar.BITS + 1))
    assert (1 - met) ** similar.run_count(similar.RECALL) + unlike <= 1 - similar.RECALL
