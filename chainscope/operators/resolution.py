"""Token-to-issuer resolution: symbol index, token classes, overrides and fuzzy text matching.

All steps are relational. Fuzzy matching computes TF-IDF vectors with joins and
aggregations and scores only (token, protocol) pairs that can reach the
threshold: a token's most common terms whose best possible contribution stays
below the threshold cannot make a match on their own, so candidates are found
through the remaining (rarer) terms and then scored exactly on all shared terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainscope.functions.text import terms

# Class labels of held token names.
CLASSES = ("MAP", "LP", "UNKNOWN", "OTHER", "PRIMARY")


def symbol_index(protocols: DataFrame) -> DataFrame:
    """Symbol or asset token -> issuing protocol id.

    Every non-null ``asset_token`` and ``symbol`` of the cleaned dimension is a
    candidate; of several protocols with one value, the smallest ``total_tvl``
    wins, ties to the greatest id.
    """
    both = protocols.select("id", "total_tvl", F.explode(F.array("asset_token", "symbol")).alias("symbol"))
    return (both.filter(F.col("symbol").isNotNull())
            .groupBy("symbol")
            .agg(F.max_by("id", F.struct((-F.col("total_tvl")).alias("t"), F.col("id").alias("i"))).alias("id")))


def classify_tokens(fact: DataFrame, index: DataFrame) -> DataFrame:
    """Class of each distinct non-null token name, first rule that holds, case-sensitive.

    In the symbol index -> MAP (with its id); contains LP -> LP; contains UNKNOWN
    -> UNKNOWN; contains "-" -> OTHER; else PRIMARY. ``frequency`` counts rows.
    """
    freq = fact.filter(F.col("token_name").isNotNull()).groupBy("token_name").agg(
        F.count(F.lit(1)).alias("frequency"))
    idx = index.select(F.col("symbol").alias("token_name"), F.col("id").alias("_map_id"))
    t = F.col("token_name")
    cls = (F.when(F.col("_map_id").isNotNull(), "MAP").when(t.contains("LP"), "LP")
           .when(t.contains("UNKNOWN"), "UNKNOWN").when(t.contains("-"), "OTHER").otherwise("PRIMARY"))
    return (freq.join(idx, "token_name", "left")
            .select("token_name", cls.alias("class"), F.col("_map_id").alias("id"), "frequency"))


def apply_issuer_overrides(tokens: DataFrame, overrides: DataFrame, protocols: DataFrame) -> DataFrame:
    """Resolve PRIMARY tokens through the override list and name graph nodes for the rest.

    Override protocol names map to the namesake with the largest ``total_tvl``
    (ties: smallest id). ``node`` is the resolved id, else the token name for
    PRIMARY, else the class name.
    """
    by_name = _best_namesake(protocols)
    ov = overrides.select("token_name", "protocol_name").join(by_name, "protocol_name", "left") \
        .select("token_name", "_ov_id")
    # No hint: adaptive execution broadcasts the override list when its measured size allows.
    joined = tokens.join(ov, "token_name", "left")
    resolved_id = F.when(F.col("class") == "MAP", F.col("id")).when(F.col("class") == "PRIMARY", F.col("_ov_id"))
    node = (F.when(resolved_id.isNotNull(), resolved_id)
            .when(F.col("class") == "PRIMARY", F.col("token_name")).otherwise(F.col("class")))
    return joined.select("token_name", "class", resolved_id.alias("id"), node.alias("node"),
                         resolved_id.isNotNull().alias("resolved"))


def _best_namesake(protocols: DataFrame) -> DataFrame:
    """Per exact protocol name, the id with the largest total_tvl (ties: smallest id)."""
    w = Window.partitionBy("name").orderBy(F.col("total_tvl").desc(), F.col("id").asc())
    return (protocols.select("name", "id", "total_tvl").withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") == 1).select(F.col("name").alias("protocol_name"), F.col("id").alias("_ov_id")))


def protocol_text(protocols: DataFrame) -> DataFrame:
    """One text per protocol: name, slug, category, symbol and description joined by spaces."""
    return protocols.select(F.col("id").alias("doc"),
                            F.concat_ws(" ", "name", "slug", "category", "symbol", "description").alias("text"))


def tfidf_vectors(token_docs: DataFrame, protocol_docs: DataFrame) -> DataFrame:
    """L2-normalised TF-IDF vectors (kind, doc, term, weight) over token and protocol texts.

    tf is the raw count, idf = ln((1 + N) / (1 + df)) + 1 with N the number of
    documents. ``token_docs`` and ``protocol_docs`` have columns ``doc, text``.
    """
    docs = (token_docs.select(F.lit("token").alias("kind"), "doc", "text")
            .unionByName(protocol_docs.select(F.lit("protocol").alias("kind"), "doc", "text")))
    n_docs = docs.agg(F.count(F.lit(1)).cast("double").alias("_N")).withColumn("_one", F.lit(1))
    tf = (docs.select("kind", "doc", F.explode(terms(F.col("text"))).alias("term"))
          .groupBy("kind", "doc", "term").agg(F.count(F.lit(1)).cast("double").alias("tf")))
    df_ = tf.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("df"))
    idf = df_.withColumn("_one", F.lit(1)).join(F.broadcast(n_docs), "_one").select(
        "term", (F.log((F.lit(1.0) + F.col("_N")) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"))
    raw = tf.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
    norms = raw.groupBy("kind", "doc").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return (raw.join(norms, ["kind", "doc"])
            .select("kind", "doc", "term", (F.col("w") / F.col("_norm")).alias("weight")))


def match_tokens(vectors: DataFrame, protocols: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Best protocol per token by cosine similarity (rounded to 6 places), accepted if >= threshold.

    Ties go to the larger total_tvl, then the smaller id. Exact: only pairs
    sharing a term that can carry the score past the threshold are scored.
    """
    tok = vectors.filter(F.col("kind") == "token").select(F.col("doc").alias("token_name"), "term",
                                                          F.col("weight").alias("wt"))
    pro = vectors.filter(F.col("kind") == "protocol").select(F.col("doc").alias("id"), "term",
                                                             F.col("weight").alias("wp"))
    stats = pro.groupBy("term").agg(F.max("wp").alias("_maxp"), F.count(F.lit(1)).alias("_df"))
    bounded = tok.join(stats, "term")
    # Walk each token's terms from the most common; the running bound of the walked terms
    # only reaches the threshold once a term may matter, and every later term is a candidate key.
    walk = Window.partitionBy("token_name").orderBy(F.col("_df").desc(), F.col("term").asc()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    margin = float(threshold) - 1e-6
    keyed = bounded.withColumn("_cum", F.sum(F.col("wt") * F.col("_maxp")).over(walk)) \
        .filter(F.col("_cum") >= F.lit(margin))
    candidates = keyed.select("token_name", "term").join(pro.select("term", "id"), "term") \
        .select("token_name", "id").distinct()
    scored = (candidates.join(tok, "token_name").join(pro, ["id", "term"])
              .groupBy("token_name", "id").agg(F.round(F.sum(F.col("wt") * F.col("wp")), 6).alias("score"))
              .filter(F.col("score") >= F.lit(float(threshold))))
    tvl = protocols.select("id", "total_tvl")
    best = Window.partitionBy("token_name").orderBy(F.col("score").desc(), F.col("total_tvl").desc_nulls_last(),
                                                    F.col("id").asc())
    return (scored.join(tvl, "id", "left").withColumn("_r", F.row_number().over(best))
            .filter(F.col("_r") == 1).select("token_name", "id", "score"))


def token_issuers(classes: DataFrame, resolved: DataFrame, matches: DataFrame) -> DataFrame:
    """Token map: issuer id per token (symbol index, then override, then fuzzy match) and its node name."""
    r = resolved.select("token_name", F.col("id").alias("_rid"), "node")
    m = matches.select("token_name", F.col("id").alias("_mid"))
    out = classes.select("token_name", "class", "frequency").join(r, "token_name", "left").join(m, "token_name", "left")
    issuer = F.coalesce("_rid", "_mid")
    return out.select("token_name", "class", "frequency", issuer.alias("issuer_id"), "node",
                      issuer.isNotNull().alias("resolved"))
