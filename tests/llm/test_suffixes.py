"""Repeated passages against a search that looks at every pair of strings."""

import random
from collections import Counter

from chainscope.llm import blocks, suffixes
from chainscope.llm.suffixes import LENGTH, remove_repeats


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone.update(range(i, i + LENGTH))
        out.append((len(d), len(gone), bytes(b for i, b in enumerate(d) if i not in gone)))
    return out


def test_repeats_equal_a_search_of_all_strings(spark):
    r = random.Random(5)
    make = lambda n: "".join(r.choice("abcdeé ñ\n") for _ in range(n))
    a, b, c = make(900), make(199), make(240)
    texts = [None, "", "x", "é" * 300, "ab" * 350, a, a, a[:400] + make(50) + a[400:], make(37) + a[100:330] + make(500),
             b, b + make(10), make(3) + b + c, c, c[1:] + make(90), make(3000), make(150) + a[500:720] + c + make(20), a[:200], a[700:]]
    texts += [make(r.randint(0, 300)) + a[i:i + r.randint(180, 420)] + make(r.randint(0, 300)) for i in range(0, 600, 40)]
    rows = [(i, t, i, "k") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "id int, text string, removed int, block string").repartition(3)
    got = {r["id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"]), r["block"])
           for r in remove_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [(*e, "k") for e in expected(texts)]


def test_an_empty_table_gives_no_rows(spark):
    assert remove_repeats(spark.createDataFrame([], "id int, text string")).count() == 0


def test_groups_stay_small_however_few_partitions_there_are(spark, monkeypatch, tmp_path):
    r = random.Random(7)
    texts = ["".join(r.choices("abcde ", k=2000)) for _ in range(60)]
    monkeypatch.setattr(suffixes, "BLOCK_BYTES", 4000)
    monkeypatch.setattr(blocks, "BUCKET_BYTES", 1500)
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0]])), "id int, text string").coalesce(1)
    removed = remove_repeats(docs, work=str(tmp_path)).filter("size(removed) > 0")
    assert {r["id"] for r in removed.collect()} == {0, 60}
    names = spark.read.parquet(f"{tmp_path}/samples").groupBy("bucket").agg({"answer": "count"}).count()
    assert names > 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    stored = spark.read.parquet(f"{tmp_path}/blocks").groupBy("_metadata.file_path").count()
    assert max(r["count"] for r in stored.collect()) <= 16
