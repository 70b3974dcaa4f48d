"""Copies of benchmark items, exact and edited, against texts that only look similar."""

import random

import numpy as np

from chainscope.llm import decontamination
from chainscope.llm.decontamination import find_leaks

r = random.Random(8)


def prose(n):
    return " ".join("".join(r.choice(["th", "er", "on", "an", "re", "ti", "es"]) for _ in range(r.randint(1, 4))) for _ in range(n))


def edited(text, edits):
    """Made-up typos, evenly spread: a character replaced, dropped or doubled."""
    step = len(text) // edits
    parts = [text[i:i + step] for i in range(0, len(text), step)]
    return "".join(p[:-1] + ["#", "", p[-1:] * 2][i % 3] for i, p in enumerate(parts))


def test_copies_are_found_and_clean_texts_stay(spark):
    items = [prose(40) for _ in range(12)] + [None, "", "short one"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    texts = {
        "exact": prose(200) + " " + items[3] + " " + prose(50), "whole": items[4], "upper": "é " + items[5].upper().replace(" ", "\n"),
        "edited": prose(90) + edited(items[6], len(items[6]) // 25), "half": prose(30) + items[7][:160] + prose(9),
        "two": items[8] + prose(3) + items[9], "clean": prose(3000), "null": None, "empty": "", "short": "short one",
        "few words": items[1][:60] + prose(40)}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "name string, text string, leaks string")
    found = {row["name"]: row["leaks"] for row in find_leaks(docs, benchmark).collect()}
    assert {k: [m["item_id"] for m in v] for k, v in found.items()} == {
        "exact": [3], "whole": [4], "upper": [5], "edited": [6], "half": [7], "two": [8, 9], "clean": [], "null": [],
        "empty": [], "short": [], "few words": []}
    leak = found["exact"][0]
    assert texts["exact"][leak["start"]:leak["end"]] == items[3] and leak["edits"] == 0


def test_accents_and_indents_count_like_other_characters(spark):
    item = prose(40).replace("e", "é")
    changed = "".join("#" if i % 18 == 9 else c for i, c in enumerate(item))  # made-up: one character in 18 replaced
    code = "".join(f"def total_{k}(rows):\n    for row in rows:\n        if row is None:\n            return {k}\n" for k in range(9))
    benchmark = spark.createDataFrame([(1, item), (2, code), (3, "Só isto aqui?")], "item_id int, text string")
    texts = [prose(30) + changed, code.replace("    ", " " * 16), "x " * 900 + "só isto aqui? " + "y " * 900]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r["id"]: [m["item_id"] for m in r["leaks"]] for r in find_leaks(docs, benchmark, shortest=12).collect()}
    assert found == {0: [1], 1: [2], 2: [3]}
    leak = find_leaks(docs, benchmark, shortest=12).filter("id = 2").first()["leaks"][0]
    assert texts[2].encode()[leak["start"]:leak["end"]].decode() == "só isto aqui?"


def test_stretches_of_a_long_text_lose_no_copy(monkeypatch):
    items = decontamination.Items([(n, prose(40)) for n in range(30)])
    items.index()
    codes = lambda k: "".join(map(chr, items.data[items.starts[k]:items.starts[k + 1]]))
    text = decontamination.fold(" ".join(codes(r.randrange(30))[:150] + prose(20) for _ in range(80)))[0]
    whole = set(items.search(text))
    monkeypatch.setattr(decontamination, "COUNTED", 50)
    assert {m[:1] for m in items.search(text)} == {m[:1] for m in whole}
    covered = lambda found: {(item, place) for item, start, end, _ in found for place in range(start, end)}
    assert covered(whole) == covered(items.search(text))


def test_only_texts_that_may_hold_a_copy_are_searched(monkeypatch):
    items = decontamination.Items([(n, prose(60)[:length]) for n, length in enumerate([60, 84, 100, 240, 300])])
    items.index()
    codes = lambda k: "".join(map(chr, items.data[items.starts[k]:items.starts[k + 1]]))
    part = lambda k, at: codes(k)[at:at + 100]
    worst = lambda text, edits: "".join("#" if i % (len(text) // (edits + 1) + 1) == len(text) // (edits + 1) else c for i, c in enumerate(text))  # made-up typos
    copies = [" " * pad + worst(part(k, at), int(items.edits[k])) + end for k in range(5) for at in ([0, 1, 77] if k > 2 else [0])
              for pad in (0, 1, 4) for end in ("", " ", prose(9))]
    copies += [prose(30) + "x" * pad + worst(part(3, 5), 6) for pad in range(4)]
    clean = ["", " ", "\0", "short", *("".join(r.choice("klmpquvw ") for _ in range(n)) for n in (10, 11, 12, 500, 90_000))]
    texts = [text for pair in zip(copies, clean * len(copies)) for text in pair]
    for size in (1, 300, 1 << 16):
        monkeypatch.setattr(decontamination, "CHECKED", size)
        assert items.suspects(texts).tolist() == [True, False] * len(copies)
    assert all(items.search(decontamination.fold(text)[0]) for text in copies)
    assert len(items.suspects([])) == 0


def test_names_of_every_second_place():
    for n in range(40):
        data = np.array([r.randrange(1 << 20) for _ in range(n)], np.uint32)
        assert decontamination.gram_names(data, 2).tolist() == decontamination.gram_names(data)[::2].tolist()
        assert len(decontamination.gram_names(data)) == max(0, n - decontamination.GRAM + 1)


def test_no_benchmark_or_no_documents(spark):
    docs = spark.createDataFrame([(1, "abc")], "id int, text string")
    none = docs.limit(0).selectExpr("id item_id", "text")
    assert find_leaks(docs, none).first()["leaks"] == []
    assert find_leaks(docs.limit(0), docs.selectExpr("id item_id", "text")).count() == 0


def test_short_items_match_beside_long_ones(spark):
    items = {n: prose(60)[:n] for n in [*range(20, 41), 300]}
    texts = {n: prose(30) + t + prose(30) for n, t in items.items()}
    texts[-34] = prose(30) + items[34][:11] + "#" + items[34][12:22] + "#" + items[34][23:] + prose(30)  # made-up typos
    docs = spark.createDataFrame(list(texts.items()), "name int, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id int, text string")
    found = {row["name"]: [m["item_id"] for m in row["leaks"]] for row in find_leaks(docs, benchmark).collect()}
    assert found == {n: [abs(n)] if abs(n) >= 24 else [] for n in texts}
    assert all(row["leaks"] == [] for row in find_leaks(docs, benchmark.filter("item_id < 24")).collect())


def test_excerpts_match_wherever_they_start(spark):
    item = prose(90)[:300]
    texts = {}
    for a in range(201):
        excerpt = item[a:a + 100]
        typos = "".join("#" if i % 16 == 9 else c for i, c in enumerate(excerpt))  # made-up: six characters replaced
        texts[a] = prose(20) + excerpt + prose(20)
        texts[a + 1000] = prose(20) + typos + prose(20)
    docs = spark.createDataFrame(list(texts.items()), "name int, text string")
    found = find_leaks(docs, spark.createDataFrame([(7, item)], "item_id int, text string")).collect()
    assert [row["name"] for row in found if [m["item_id"] for m in row["leaks"]] != [7]] == []
    assert all(row["leaks"][0]["edits"] == (0 if row["name"] < 1000 else 6) for row in found if row["name"] % 1000 in (0, 77, 200))
