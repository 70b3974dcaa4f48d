"""From raw documents to token ids: the steps that prepare a corpus for language-model training.

Each stage takes (spark, docs, data_dir) and returns what it keeps. Stages are
written to the shared folder one by one, so a lost executor repeats part of a stage and not the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm import bpe, decontamination, language, similar, suffixes
from chainscope.session import run_dir
from chainscope.sources import tables


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, which includes those without letters."""
    found = language.identify_language(docs, language.learn_dictionaries(docs))
    return found.filter("lang_accepted").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near-equal ones."""
    return similar.keep_one_of_each(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that occur more than once; a character that a cut splits goes too."""
    whole = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    cut = suffixes.remove_repeats(docs).withColumn("text", F.when(F.size("removed") > 0, whole).otherwise(F.col("text")))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that copy from a benchmark item."""
    benchmark = tables.read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    return decontamination.find_leaks(docs, benchmark).filter(F.size("leaks") == 0).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add packed token ids, their number, and whether they decode to the very same text.

    The ids are stored before they are decoded: in one stage, each task would hold two Python workers.
    """
    ranks, encoded = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)), run_dir(spark, "encoded")
    bpe.encode_texts(docs, ranks).write.parquet(f"{encoded}/texts")
    decoded = bpe.decode_texts(spark.read.parquet(f"{encoded}/texts"), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select(*docs.columns, "token_ids", bpe.token_count(F.col("token_ids")).alias("n_tokens"), same.alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", remove_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result is stored in the shared folder."""
    docs, work = tables.read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
