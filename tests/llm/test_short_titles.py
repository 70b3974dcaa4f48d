"""Short titles, which have one shingle at most, keep sets of their own."""

import numpy as np

from chainscope.llm.similar import set_name, shingles


def test_a_million_short_titles_have_as_many_sets():
    names = set()
    for part in range(10):
        titles = [f"title {i} {i * 7 % 1_000_003}".encode() for i in range(part * 100_000, (part + 1) * 100_000)]
        starts = np.cumsum([0, *map(len, titles)])
        names.update(map(set_name, shingles(np.frombuffer(b"".join(titles), np.uint8), starts)))
    assert len(names) == 1_000_000


def test_equal_words_have_equal_sets():
    texts = [b"One  two", b"one two", b"two one", b"a a a a a a", b"a a a a a", b""]
    found = shingles(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
    same = [s.tolist() for s in found]
    assert same[0] == same[1] != same[2] and same[3] == same[4] and same[5] == []
