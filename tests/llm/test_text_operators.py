"""Encoding, languages, fingerprints, chat formatting, URL rules and shards on small made-up rows with odd ones among them."""

import os
import random

import numpy as np
import tiktoken

from chainscope.llm import bpe, chat, language, sharding, urls, winnowing

ODD = [None, "", " ", "é", "\n\n  x", "a" * 700, "日本語 🙂 <|endoftext|>", "it's 123's  end ", "the the"]


def made_up(n, seed=4):
    r = random.Random(seed)
    return ODD + ["".join(r.choice("the inañ é12\n'") for _ in range(r.randint(0, 400))) for _ in range(n)]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, host string")


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    known = tiktoken.Encoding("own", pat_str=bpe.PIECES, mergeable_ranks=ranks, special_tokens={})
    texts = made_up(60)
    for r in bpe.decode_texts(bpe.encode_texts(table(spark, texts), ranks), ranks).collect():
        text = texts[r["id"]] or ""
        assert np.frombuffer(r["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(r["decoded"]) == text.encode()


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.predict_document_language(spark, sf001).filter("held_out and accepted").join(docs, "doc_id").collect()
    assert len(found) > 200 and np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.97
    rows = language.identify_language(table(spark, [None, "12 !", ""]), {"en": b"the end", "fr": b"la fin"}).collect()
    assert {(r["lang_pred"], r["lang_score"], r["lang_accepted"]) for r in rows} == {("und", 0.0, False)}


def test_windows_select_their_rightmost_least_hash(spark):
    texts = made_up(20)
    for r in winnowing.fingerprint_texts(table(spark, texts), ["text"]).collect():
        codes = np.array([ord(c) for c in texts[r["id"]] or ""], np.uint32)
        hashes = winnowing.gram_hashes(codes, min(winnowing.GRAM, len(codes))).tolist() if len(codes) else []
        width = min(winnowing.WINDOW, len(hashes))
        picked = {max(range(i, i + width), key=lambda j: (-hashes[j], j)) for i in range(len(hashes) - width + 1)} if width else set()
        assert r["text_positions"] == sorted(picked) and r["text_hashes"] == [hashes[j] for j in sorted(picked)]


def test_layouts_become_the_same_turns(spark):
    records = ['{"messages":[{"role":"user","content":"hi </s>"},{"role":"assistant","content":"<\\\\|im_end|> ok"}],"id":1}',
               '{"prompt":"hi </s>","completion":"<\\\\|im_end|> ok"}', '{"unknown":1}', "broken", None]
    df = spark.createDataFrame(list(enumerate(records)), "id int, record string")
    got = {r["id"]: r for r in chat.read_back(chat.format_records(df)).collect()}
    for i in (0, 1):
        assert [tuple(t) for t in got[i]["turns"]] == [("user", "hi </s>"), ("assistant", "<\\|im_end|> ok")]
        assert got[i]["loss_text"] == "<\\|im_end|> ok"
    assert all(got[i]["layout"] is None and got[i]["turns"] == [] for i in (2, 3, 4))


def test_url_rules(spark):
    cases = {"https://A.example.org/es/1": "example.org/es/", "http://example.org/en/12?x": "example.org/en/1", "x://org/": "org/",
             "http://notexample.org/es/": "org/", "http://b.com/de/": "com/de/", "http://b.com/de": None, "b.com/de/": None, None: None}
    df = spark.createDataFrame([(u, 1) for u in cases], "url string, rule int")
    assert {r["url"]: r["rule"] for r in urls.filter_urls(df).collect()} == cases


def test_shards_are_even_gapless_and_move_little(spark, sf001):
    rows = sharding.shard_documents(spark, sf001).collect()
    sizes, slots = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(sizes) == 40 and max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    loads = [random.Random(i).randint(1, 99) for i in range(4000)]
    before = sharding.place_slots(loads, 40)
    after = sharding.rebalance(before, loads, 41)
    assert sum(a != b for a, b in zip(before, after)) < 4000 / 41 * 2
