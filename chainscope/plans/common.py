"""Inputs shared by the plans: the tables of one data folder and their derived lookups.

A ``Folder`` builds each derived DataFrame once per job. Lookups that several
steps reuse (the cleaned protocol dimension, TF-IDF vectors, the token map) are cut
from their lineage with a reliable ``checkpoint`` into the session's shared
checkpoint folder: later steps then plan against a plain scan instead of
re-deriving (and re-optimising) the same sub-plan at every use.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.operators import dimension as dim
from chainscope.operators import resolution as res
from chainscope.session import shared_dir
from chainscope.sources import tables


def materialize(df: DataFrame) -> DataFrame:
    """Write a reused intermediate to the shared checkpoint folder and read it back."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Folder:
    """The tables of one data folder and the lookups derived from them.

    ``holdings`` replaces the folder's own holdings, e.g. by a store's that have grown since.
    """

    def __init__(self, spark: SparkSession, data_dir: str, threshold: float = 0.2, holdings: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.threshold = threshold
        if holdings is not None:
            self.holdings = holdings

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return tables.read_table(self.spark, self.data_dir, name, columns)

    @cached_property
    def holdings(self) -> DataFrame:
        return tables.holdings(self.spark, self.data_dir)

    @cached_property
    def headers(self) -> DataFrame:
        return tables.protocol_headers(self.spark, self.data_dir)

    @cached_property
    def taxonomy(self) -> DataFrame:
        return tables.category_types(self.spark, self.data_dir)

    @cached_property
    def overrides(self) -> DataFrame:
        return tables.issuer_overrides(self.spark, self.data_dir)

    @cached_property
    def protocols(self) -> DataFrame:
        """Cleaned protocol dimension, materialised."""
        return materialize(dim.load_protocol_headers(self.headers, self.taxonomy))

    @cached_property
    def directory(self) -> DataFrame:
        """Protocol id -> name and broad type, read from the materialised dimension rather than re-parsed."""
        return dim.protocol_directory(self.protocols, self.taxonomy)

    @cached_property
    def symbols(self) -> DataFrame:
        return res.symbol_index(self.protocols)

    @cached_property
    def classes(self) -> DataFrame:
        return res.classify_tokens(self.holdings, self.symbols)

    @cached_property
    def resolved(self) -> DataFrame:
        return res.apply_issuer_overrides(self.classes, self.overrides, self.protocols)

    @cached_property
    def vectors(self) -> DataFrame:
        unresolved = self.resolved.filter(~F.col("resolved"))
        token_docs = unresolved.select(F.col("token_name").alias("doc"), F.col("token_name").alias("text"))
        with_text = self.protocols.join(self.headers.select("id", "description"), "id")
        return materialize(res.tfidf_vectors(token_docs, res.protocol_text(with_text)))

    @cached_property
    def matches(self) -> DataFrame:
        return res.match_tokens(self.vectors, self.protocols, self.threshold)

    @cached_property
    def token_map(self) -> DataFrame:
        return materialize(res.token_issuers(self.classes, self.resolved, self.matches))


def protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned protocol dimension (broad type, total TVL) of a data folder."""
    return dim.load_protocol_headers(tables.protocol_headers(spark, data_dir), tables.category_types(spark, data_dir))


def holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.holdings(spark, data_dir)
