"""What jobs keep between runs: nothing is lost, mixed between inputs or left behind."""

import os

import pytest
from pyspark.sql import functions as F

from chainscope.functions.ranking import global_dense_rank
from chainscope.functions.text import dict_value_sum
from chainscope.plans import graph, resolution
from chainscope.session import discard, run_dir
from chainscope.sources import sinks, tables, transfers


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_each_data_folder_has_its_own_token_map(spark, sf001, sf0001):
    small, large = (resolution.build_token_map(spark, d) for d in (sf0001, sf001))
    assert rows(small) == rows(resolution.token_map(spark, sf0001))
    assert rows(large) == rows(resolution.token_map(spark, sf001))


def test_a_day_left_without_holdings_replaces_what_was_stored(spark, sf001, tmp_path):
    folder, store = tmp_path / "tables", str(tmp_path / "store")
    folder.mkdir()
    for name in os.listdir(sf001):
        if name != "holdings.parquet":
            os.symlink(os.path.join(sf001, name), folder / name)
    whole = tables.holdings(spark, sf001)
    before = graph.backfill_networks(spark, sf001, "2024-06-01", "2024-06-05", store)
    assert {str(r["day"]) for r in before.select("day").distinct().collect()} >= {"2024-06-01", "2024-06-02", "2024-06-03"}
    whole.filter(F.to_date(F.timestamp_seconds("date")) != "2024-06-02").write.parquet(str(folder / "holdings.parquet"))
    after = graph.backfill_networks(spark, str(folder), "2024-06-01", "2024-06-05", store)
    assert {str(r["day"]) for r in after.select("day").distinct().collect()}.isdisjoint({"2024-06-01", "2024-06-02"})


def test_csv_keeps_outer_spaces(spark, tmp_path):
    df = spark.createDataFrame([(" a ", "b "), ("c,\"d\"", " ")], "x string, y string")
    for write in (sinks.export, sinks.export_chunked):
        path = str(tmp_path / write.__name__)
        write(df, path)
        assert rows(spark.read.schema(df.schema).option("header", "true").csv(path)) == rows(df)


def test_ranks_do_not_depend_on_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ranked = global_dense_rank(spark.range(300_000).select((F.col("id") * 7).alias("v")), "v", partitions=16)
        assert ranked.filter(F.col("rank0") * 7 != F.col("v")).count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", "true")


def test_text_after_a_dictionary_makes_it_unparsable(spark):
    texts = ["{'X': 1, 'Y': None}", "{'X': 1} junk", " {'X': 2.5} ", "{}", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in df.orderBy("i").select(dict_value_sum(F.col("t"))).collect()] == [1.0, 0.0, 2.5, 0.0, 0.0]


def test_only_folders_of_this_run_can_be_discarded(spark, tmp_path):
    own = run_dir(spark, "steps")
    spark.range(3).write.parquet(f"{own}/part")
    discard(spark, own)
    assert not os.path.exists(own.replace("file:", "", 1))
    with pytest.raises(ValueError):
        discard(spark, str(tmp_path))
    assert tmp_path.exists()


@pytest.mark.parametrize("broadcast_blocks", [0, 100])
def test_a_repeated_block_counts_on_its_last_page_only(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr(transfers, "BROADCAST_BLOCKS", broadcast_blocks)
    names = ["time_stamp", "transaction_index", "from_addr", "to_addr", "value", "gas", "gas_price", "gas_used", "cumulative_gas_used"]
    entries = [("A", 1, "10", "a"), ("A", 1, "11", "b"), ("A", 2, "11", "b"), ("A", 2, "11", "b"), ("B", 1, "11", "c"),
               ("A", 1, None, "d"), ("A", 2, None, "e"), (None, 1, "10", "f")]
    raw = spark.createDataFrame(entries, "asset string, page int, block_number string, tx_hash string")
    kept = transfers.read_transfer_pages(raw.select("*", *(F.lit("1").alias(n) for n in names)))
    assert sorted(r["tx_hash"] for r in kept.collect()) == ["a", "b", "b", "c", "e", "f"]
