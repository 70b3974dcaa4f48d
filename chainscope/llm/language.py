"""Language identification by compression.

A text is encoded once per language with a zstandard raw-content dictionary made
of known text in that language. The language whose dictionary gives the shortest code wins; when the
runner-up is nearly as short, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.llm.arrays import add_columns
from chainscope.sources import tables

#: Bound of the labelled sample behind each dictionary: texts a language, and characters from each text.
SAMPLE_TEXTS, SAMPLE_CHARS = 192, 600
#: A text is coded in pieces of this many bytes, so that the dictionary and not the text's own past predicts it.
PIECE = 4096
#: Texts whose best code is shorter than the second by a smaller share than this are rejected.
MIN_MARGIN = 0.01
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Lower-case letters with single spaces between words; empty if the text has none or is null."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+", " "))


def learn_dictionaries(labelled: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """A dictionary per language from a bounded, evenly drawn sample of labelled texts.

    Each language's texts are dealt by hash into ``SAMPLE_TEXTS`` groups, of
    which each gives the text with the least hash. Rows without a language or letters don't count.
    """
    known = labelled.filter(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}"))
    mark = F.xxhash64(text)
    group = F.pmod(F.shiftright(mark, 20), F.lit(SAMPLE_TEXTS))
    picked = known.groupBy(F.col(lang).alias("_lang"), group.alias("_group")).agg(F.min(mark).alias("_mark"))
    sample = (known.join(F.broadcast(picked), (F.col(lang) == F.col("_lang")) & (mark == F.col("_mark")))
              .groupBy("_lang", "_mark").agg(F.min(F.substring(letters(F.col(text)), 1, SAMPLE_CHARS)).alias("_text")))
    texts: dict[str, list[str]] = {}
    for r in sample.orderBy("_lang", "_mark").collect():
        texts.setdefault(r["_lang"], []).append(r["_text"])
    return {name: " ".join(parts).encode() for name, parts in sorted(texts.items())}


def identify_language(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text",
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_accepted`` to every row.

    The score is the share by which the best code is shorter than the second.
    A null text or one without letters gets ``und``, score 0 and is rejected;
    so are all texts if no language was learned.
    """
    names = list(dictionaries)

    def prepare() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        coders = []
        for content in dictionaries.values():
            shared = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            shared.precompute_compress(level=3)
            coders.append(zstandard.ZstdCompressor(dict_data=shared, write_content_size=False, write_dict_id=False))

        def code(text: str) -> tuple[str, float]:
            value = text.encode()
            pieces = [value[i:i + PIECE] for i in range(0, len(value), PIECE)]
            sizes = sorted((sum(len(c.compress(p)) for p in pieces), name) for c, name in zip(coders, names))
            if not pieces or not sizes:
                return UNKNOWN, 0.0
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        def compute(batch: pa.RecordBatch) -> list[pa.Array]:
            found = [code(text) for text in batch.column("_letters").to_pylist()]
            return [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]

        return compute

    coded = add_columns(docs.withColumn("_letters", letters(F.col(text))), "lang_pred string, lang_score double",
                        prepare, "_letters").drop("_letters")
    return coded.withColumn("lang_accepted", (F.col("lang_pred") != UNKNOWN) & (F.col("lang_score") >= min_margin))


def predict_document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    Documents whose id has the checksum remainder 1 (of 3) are held out from learning.
    """
    docs = tables.read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
    dictionaries = learn_dictionaries(docs.filter(~held_out))
    predicted = identify_language(docs.select("doc_id", "text", held_out.alias("held_out")), dictionaries)
    return predicted.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"),
                            F.col("lang_accepted").alias("accepted"))
