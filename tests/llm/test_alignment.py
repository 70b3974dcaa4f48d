"""Alignment of two tokenizers against one that walks both token lists, on made-up texts with odd ones among them."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
import sentencepiece
from tokenizers import Tokenizer

from chainscope.llm import alignment

ODD = [None, "", " ", "é", "\n\n  x", "a" * 700, "日本語 🙂 <|endoftext|> </s>", "it's 123's  end ", "the the", "the the", "a ▁ b", "x  y    z", "\x1c a\x00b", "x" * 30 + " ▁"]


def walked(texts):
    """Per text the counts and group digest, and the corpus-wide count of each linked pair of ids."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/{alignment.A_FILE}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.B_FILE}")
    letters = alignment.byte_letters()
    counts, rows = Counter(), []
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_side.id_to_piece(i)[3:-1], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {f" {text}".encode()}:
            rows.append((0, 0, 0, [], ""))
            continue
        a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
        i = j = from_i = from_j = 0
        links, groups = [], []
        while i < len(a):
            links.append((b[j], a[i]))
            done_a, done_b = a_ends[i] <= b_ends[j], b_ends[j] <= a_ends[i]
            i, j = i + done_a, j + done_b
            if done_a and done_b:
                groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
                from_i, from_j = i, j
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return rows, counts


@pytest.mark.parametrize("partitions", [1, 8])
def test_alignment_equals_a_walk_over_both_token_lists(spark, monkeypatch, partitions):
    monkeypatch.setattr(alignment, "FAN_IN", 3)  # eight blocks then take two levels of merges
    r = random.Random(2)
    texts = ODD + ["".join(r.choice("the inañ é12\n'") for _ in range(r.randint(0, 400))) for _ in range(80)]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "id int, text string, n_a int, block string").repartition(partitions)
    found, links = alignment.align_tokens(docs, alignment.read_sides(os.environ["TOKENIZER_DIR"]))
    rows, counts = walked(texts)
    assert {(row["b"], row["a"]): row["links"] for row in links.collect()} == counts
    most = Counter()
    for (b, _), n in counts.items():
        most[b] = max(most[b], n)
    assert found.columns == ["id", "block", *"n_a n_b n_groups n_links n_best count_sum groups_sha256".split()]
    for row in found.collect():
        n_a, n_b, n_groups, own, digest = rows[row["id"]]
        best = sum(counts[pair] == most[pair[0]] for pair in own)
        assert tuple(row)[2:] == (n_a, n_b, n_groups, len(own), best, sum(counts[pair] for pair in own), digest), texts[row["id"]]


def test_pieces_and_forgotten_words_change_nothing(monkeypatch):
    sides = alignment.read_sides(os.environ["TOKENIZER_DIR"])
    sides.open()
    texts = [*ODD, " ".join(f"word{i % 40}, é{i}" for i in range(300))]
    whole = alignment.align_block(texts, alignment.AlignedWords(sides))
    monkeypatch.setattr(alignment, "PIECE_CHARS", 90)
    monkeypatch.setattr(alignment, "REMEMBERED", 20)
    pieces = alignment.align_block(texts, alignment.AlignedWords(sides))
    assert whole[1] == pieces[1] and all((x == y).all() for x, y in zip(whole, pieces) if not isinstance(x, list))


def test_a_table_without_tokens(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "id int, text string")
    sides = alignment.read_sides(os.environ["TOKENIZER_DIR"])
    for rows in (docs, docs.limit(0)):
        found, links = alignment.align_tokens(rows, sides)
        assert links.count() == 0 and all(tuple(r)[1:] == (0,) * 6 + ("",) for r in found.collect())
