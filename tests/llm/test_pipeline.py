"""The corpus pipeline on the documents of the small test folder."""

import corpus_pipeline


def test_each_stage_keeps_the_columns_and_the_last_adds_tokens(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf0001)
    assert out.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    rows = out.collect()
    assert docs.count() / 2 < len(rows) < docs.count() and len({r["doc_id"] for r in rows}) == len(rows)
    assert all(r["round_trip"] for r in rows)


def test_stages_take_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() == 0


def test_a_task_that_makes_token_ids_needs_one_python_worker(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id bigint, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded._jdf.queryExecution().sparkPlan().toString().count("MapInArrow") == 1
    assert all(r["round_trip"] for r in encoded.collect())
