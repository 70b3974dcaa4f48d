"""Chat records with broken or unusual turns, and shard maps that start in a new store. All records are made up."""

import json
from collections import Counter

from chainscope.llm import chat, sharding

ASK, ANSWER = {"role": "user", "content": "hi"}, {"role": "assistant", "content": "yes"}


def test_broken_turns_give_null_and_parts_are_read(spark):
    parts = {"role": "user", "content": [{"type": "text", "text": "h"}, {"type": "text", "text": "i"}]}
    good = [{"messages": [ASK, ANSWER]}, {"prompt": "hi", "messages": [ASK, ANSWER]}, {"messages": [parts, ANSWER]}]
    bad = [{"messages": [ASK, None]}, {"messages": [ASK, "yes"]}, {"messages": ["hi", "yes"]}, {"messages": [ASK, {"role": "assistant", "content": "\ud83d"}]},
           {"messages": [{"role": "user", "content": [{"type": "image", "url": "x"}, {"type": "text", "text": "h"}]}, ANSWER]}]
    records = [json.dumps(r) for r in good + bad] + ["[" * 100_000]
    found = chat.read_back(chat.format_records(spark.createDataFrame(list(enumerate(records)), "id int, record string")))
    rows = {r["id"]: r for r in found.collect()}
    for i in range(len(records)):
        assert [tuple(t) for t in rows[i]["turns"]] == ([("user", "hi"), ("assistant", "yes")] if i < len(good) else []), records[i][:99]
        assert (rows[i]["formatted"] is None) == (i >= len(good))
    assert chat.format_records(found.select("id", "record").limit(0)).count() == 0


def test_a_new_store_starts_with_version_one_and_grows(spark, tmp_path):
    texts = [None, "", "a", "a", *("word " * (i % 90) for i in range(600))]
    docs = spark.createDataFrame([(i // 2 * 2, t) for i, t in enumerate(texts)], "doc_id int, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    store, sizes = f"{tmp_path}/store", []
    for shards, version in ((4, 1), (5, 2)):
        rows = sharding.shard_documents(spark, str(tmp_path), shards, store).collect()
        assert len(rows) == len(texts) and {r["map_version"] for r in rows} == {version}
        places = Counter((r["shard"], r["slot"]) for r in rows)
        in_shard = Counter(r["shard"] for r in rows)
        assert set(places) == {(s, n) for s in range(shards) for n in range(in_shard[s])}
        totals = Counter()
        for r in rows:
            totals[r["shard"]] += r["size"]
        assert max(totals.values()) < 1.1 * min(totals.values())
        sizes.append({(r["doc_id"], r["text_crc32"]): r["shard"] for r in rows})
    stayed = sum(sizes[0][key] == shard for key, shard in sizes[1].items())
    assert stayed > 0.7 * len(sizes[0]) and sharding.load_slot_map(spark, store)[0] == 2


def test_no_documents_have_no_shards(spark, tmp_path):
    spark.createDataFrame([], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert sharding.shard_documents(spark, str(tmp_path), 3).count() == 0
