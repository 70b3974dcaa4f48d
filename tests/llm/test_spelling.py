"""Spelling variants against a search through all pairs of words, on made-up words with repeated letters."""

import random

from chainscope.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def searched(words):
    rows = {}
    for word, n in words.items():
        near = sorted((w for w in words if one_edit(w, word)), key=lambda w: (-words[w], w))
        form = near[0] if near and words[near[0]] >= spelling.RATIO * n else None
        rows[word] = [form, None, n, len(near), words.get(form)]
    for word, row in rows.items():
        row[1] = word
        while rows[row[1]][0]:
            row[1] = rows[row[1]][0]
    return {(word, *row) for word, row in rows.items()}


def test_variants_equal_a_search_through_all_pairs(spark):
    r = random.Random(3)
    words = {"".join(r.choice("aabé") for _ in range(r.randint(0, 7))): r.choice([1, 5, 5, 25, 26, 130, 700, 4000]) for _ in range(400)}
    found = spelling.group_variants(spark.createDataFrame(list(words.items()), "word string, n int"))
    assert {tuple(row) for row in found.collect()} == searched(words)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n int")).count() == 0


def test_words_of_texts_are_counted(spark):
    texts = ["Garden, GARDEN garden×", None, "", "Élan élan 12", "garden garden gardens", "Garden"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, word string")
    words = spelling.text_words(docs)
    assert words.columns == ["id", "word"]
    assert sorted(r["word"] for r in words.filter("id = 3").collect()) == ["Élan", "élan"]
    assert {tuple(r) for r in spelling.count_words(words, least_length=6, least_count=5).collect()} == {("garden", 5)}
