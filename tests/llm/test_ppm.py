"""Scores against a direct implementation that keeps the whole trie in dictionaries."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chainscope.llm.ppm import ORDER, score_texts


class Trie:
    def __init__(self, texts):
        self.follow = defaultdict(Counter)
        for t in texts:
            data = b"\xff" * ORDER + t + b"\xff"
            for i in range(ORDER, len(data)):
                for k in range(ORDER + 1):
                    self.follow[data[i - k:i]][data[i]] += 1

    def chance(self, context, byte):
        chance, out = 1.0, set()
        for k in range(ORDER, -1, -1):
            after = {b: n for b, n in self.follow.get(context[ORDER - k:], {}).items() if b not in out}
            if after:
                total = sum(after.values()) + len(after)
                if byte in after:
                    return chance * after[byte] / total
                chance *= len(after) / total
                out |= set(after)
        return chance / (256 - len(out))

    def score(self, t):
        data = b"\xff" * ORDER + t + b"\xff"
        return sum(math.log10(self.chance(data[i - ORDER:i], data[i])) for i in range(ORDER, len(data)))


def words(t):
    return [*re.findall(rb"[^\x20\x09-\x0D]+", t), None]


def test_scores_equal_a_plain_trie(spark):
    r = random.Random(3)
    texts = [None, "", "The cat the CAT", "é ñ", "\n\t ", "zzzz", "the cat the cat", "the cat the cat"]
    texts += ["".join(r.choice("the cat ABé\n") for _ in range(r.randint(0, 120))) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, score string").repartition(3)
    got = {r["id"]: r for r in score_texts(docs, F.col("id") % 4 != 1).collect()}
    data = [(t or "").encode().lower() for t in texts]
    learned = [t for i, t in enumerate(data) if i % 4 != 1]
    trie, counts = Trie(learned), Counter(w for t in learned for w in words(t))
    n = sum(counts.values())
    assert sum(trie.chance(b"the ", b) for b in range(256)) == pytest.approx(1)
    for i, t in enumerate(data):
        assert got[i]["score"] == pytest.approx(trie.score(t)), i
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(words(t)), n)
        assert got[i]["n_known"] == sum(w in counts for w in words(t))
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words(t)))


def test_nothing_to_learn_from_leaves_equal_chances(spark):
    docs = spark.createDataFrame([(1, "ab")], "id int, text string")
    row = score_texts(docs, F.lit(False)).first()
    assert row["score"] == pytest.approx(-3 * math.log10(256)) and row["base_score"] == 0 and row["n_known"] == 0
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
