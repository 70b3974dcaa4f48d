"""Token-to-issuer resolution jobs over a data folder, and the stored token map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainscope.plans.common import Folder
from chainscope.plans.holdings import DIMENSION_CTE_SQL
from chainscope.session import input_store
from chainscope.sources import sinks


def symbol_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol or asset token -> issuing protocol id."""
    return Folder(spark, data_dir).symbols


def classify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class (MAP, LP, UNKNOWN, OTHER, PRIMARY) and row frequency of every held token name."""
    return Folder(spark, data_dir).classes


def apply_issuer_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override-resolved issuers of PRIMARY tokens and graph node names for all tokens."""
    return Folder(spark, data_dir).resolved


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of unresolved token names and protocol texts."""
    return Folder(spark, data_dir).vectors


def match_tokens(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Best fuzzy-matched protocol per unresolved token, above the threshold."""
    return Folder(spark, data_dir, threshold).matches


def token_map(spark: SparkSession, data_dir: str, threshold: float = 0.2) -> DataFrame:
    """Issuer id and node name of every held token (symbol index, overrides, fuzzy match)."""
    return Folder(spark, data_dir, threshold).token_map


def protocol_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocol id -> name and broad type ("Unknown" when unmapped)."""
    return Folder(spark, data_dir).directory


def build_token_map(spark: SparkSession, data_dir: str, store: str | None = None, refresh: bool = False,
                    threshold: float = 0.2) -> DataFrame:
    """Run resolution and persist its three lookups (symbols, token map, directory) under ``store``.

    Existing tables are reused unless ``refresh``; returns the stored token map.
    ``store`` defaults to a folder in the cluster's shared checkpoint location
    that belongs to this data folder and threshold.
    """
    root = (store or input_store(spark, "token_map", data_dir, threshold)).rstrip("/")
    return store_token_map(Folder(spark, data_dir, threshold), root, refresh)


def store_token_map(folder: Folder, root: str, refresh: bool) -> DataFrame:
    """Store a folder's three lookups under ``root``, keeping those already there unless ``refresh``."""
    spark = folder.spark
    outputs = {"symbols": lambda: folder.symbols, "tokens": lambda: folder.token_map,
               "directory": lambda: folder.directory}
    for name, build in outputs.items():
        path = f"{root}/{name}"
        if refresh:
            sinks.overwrite(build(), path)
        elif not sinks.exists(spark, path):
            sinks.create_if_absent(build(), path)
    return spark.read.parquet(f"{root}/tokens")


# Reference SQL (DuckDB) over views named after the tables.
# Each asset token or symbol -> the protocol with the smallest total_tvl carrying it (ties: greatest id).
SYMBOL_INDEX_SQL = DIMENSION_CTE_SQL + """,
v AS (SELECT asset_token AS symbol, id, total_tvl FROM dim WHERE asset_token IS NOT NULL
      UNION ALL SELECT symbol, id, total_tvl FROM dim WHERE symbol IS NOT NULL)
SELECT symbol, id FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY total_tvl, id DESC) AS rn FROM v)
WHERE rn = 1
"""

# Class and row frequency of every held token name, first matching rule.
CLASSIFY_TOKENS_SQL = "WITH si AS (" + SYMBOL_INDEX_SQL + """),
f AS (SELECT token_name, COUNT(*) AS frequency FROM holdings WHERE token_name IS NOT NULL GROUP BY 1)
SELECT f.token_name,
       CASE WHEN si.id IS NOT NULL THEN 'MAP' WHEN contains(f.token_name, 'LP') THEN 'LP'
            WHEN contains(f.token_name, 'UNKNOWN') THEN 'UNKNOWN' WHEN contains(f.token_name, '-') THEN 'OTHER'
            ELSE 'PRIMARY' END AS class,
       si.id, f.frequency
FROM f LEFT JOIN si ON si.symbol = f.token_name
"""

# PRIMARY tokens resolved through the override list to the largest namesake protocol; node names for all tokens.
APPLY_ISSUER_OVERRIDES_SQL = "WITH ct AS (" + CLASSIFY_TOKENS_SQL + """),
ns AS (""" + DIMENSION_CTE_SQL + """
       SELECT name AS protocol_name, id
       FROM (SELECT name, id, row_number() OVER (PARTITION BY name ORDER BY total_tvl DESC, id) AS rn FROM dim)
       WHERE rn = 1),
ov AS (SELECT o.token_name, ns.id AS ov_id FROM issuer_overrides o LEFT JOIN ns ON ns.protocol_name = o.protocol_name),
r AS (SELECT ct.token_name, ct.class,
             CASE WHEN ct.class = 'MAP' THEN ct.id WHEN ct.class = 'PRIMARY' THEN ov.ov_id END AS id
      FROM ct LEFT JOIN ov ON ov.token_name = ct.token_name)
SELECT token_name, class, id,
       CASE WHEN id IS NOT NULL THEN id WHEN class = 'PRIMARY' THEN token_name ELSE class END AS node,
       id IS NOT NULL AS resolved
FROM r
"""

# Term weights of unresolved token names and protocol texts. A term is a maximal run of two or more Unicode
# word characters (letters, marks, decimal digits, letter numbers, connector punctuation, zero-width joiners).
TFIDF_VECTORS_SQL = "WITH ao AS (" + APPLY_ISSUER_OVERRIDES_SQL + """),
pd AS (""" + DIMENSION_CTE_SQL + """
       SELECT dim.id, concat_ws(' ', dim.name, dim.slug, dim.category, dim.symbol, ph.description) AS text
       FROM dim JOIN protocol_headers ph ON ph.id = dim.id),
docs AS (SELECT 'token' AS kind, token_name AS doc, token_name AS text FROM ao WHERE NOT resolved
         UNION ALL SELECT 'protocol', id, text FROM pd),
n AS (SELECT COUNT(*) AS n_docs FROM docs),
tf AS (SELECT kind, doc, term, COUNT(*) AS tf FROM (
         SELECT kind, doc,
                unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{Nd}\\p{Nl}\\p{Pc}\\x{200C}\\x{200D}]{2,}')) AS term
         FROM docs) GROUP BY 1, 2, 3),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY 1),
raw AS (SELECT tf.kind, tf.doc, tf.term, tf.tf * (ln((1 + n.n_docs) / (1.0 + df.df)) + 1) AS w
        FROM tf JOIN df ON df.term = tf.term CROSS JOIN n)
SELECT kind, doc, term, w / sqrt(SUM(w * w) OVER (PARTITION BY kind, doc)) AS weight FROM raw
"""

# Best protocol per unresolved token by cosine similarity (6 places), accepted at 0.2 or more; ties go to the
# larger total TVL, then the smaller id.
MATCH_TOKENS_SQL = "WITH v AS (" + TFIDF_VECTORS_SQL + """),
d AS (""" + DIMENSION_CTE_SQL + """ SELECT id, total_tvl FROM dim),
s AS (SELECT t.doc AS token_name, p.doc AS id, round(SUM(t.weight * p.weight), 6) AS score
      FROM v t JOIN v p ON t.term = p.term AND t.kind = 'token' AND p.kind = 'protocol'
      GROUP BY 1, 2)
SELECT token_name, id, score FROM (
  SELECT s.*, row_number() OVER (PARTITION BY token_name ORDER BY score DESC, total_tvl DESC NULLS LAST, s.id) AS r
  FROM s LEFT JOIN d ON d.id = s.id WHERE score >= 0.2)
WHERE r = 1
"""

REFERENCE_SQL = {"symbol_index": SYMBOL_INDEX_SQL, "classify_tokens": CLASSIFY_TOKENS_SQL,
                 "apply_issuer_overrides": APPLY_ISSUER_OVERRIDES_SQL, "tfidf_vectors": TFIDF_VECTORS_SQL,
                 "match_tokens": MATCH_TOKENS_SQL}
