"""What holdings ultimately rest on, looking through tokens whose issuers hold further tokens.

Every issuer divides the value of its tokens over what it holds. Following value through n issuers is the n-th power of
that division, so each round squares it and covers twice as many steps: long chains and slow circles take few rounds.
Only issuers take part in the rounds, so the matrices grow with the number of issuers and not with the holdings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainscope.session import shared_dir

# Part of an issuer's value that may still be on its way when the rounds end.
TOLERANCE = 1e-7

# Rounds after which 2^40 steps are followed; doubles can't tell slower leaks from value that circles for ever.
MOST_ROUNDS = 40


def _stored(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _summed(shares: DataFrame, to: str) -> DataFrame:
    return shares.groupBy("id", to).agg(F.sum("share").alias("share"))


def _through(steps: DataFrame, parts: DataFrame, to: str) -> DataFrame:
    """Where value gets that follows ``steps`` (id, via, share) and is then divided as ``parts`` (id, ``to``, share) says."""
    onward = parts.select(F.col("id").alias("via"), F.col(to).alias("_to"), F.col("share").alias("_part"))
    return steps.join(onward, "via").select("id", F.col("_to").alias(to), (F.col("share") * F.col("_part")).alias("share"))


def issuer_ends(steps: DataFrame, ends: DataFrame) -> DataFrame:
    """The share of each issuer's value that ends in each token, however many issuers it passes on the way.

    ``steps`` (id, via, share) is what issuers hold of other issuers' tokens, ``ends`` (id, token_name, share) what they
    hold of tokens that pass nothing on. Value that circles for ever ends nowhere.
    """
    steps, ends = _stored(steps), _stored(ends)
    reached = ends.select("id").distinct().count()
    for _ in range(MOST_ROUNDS):
        ends = _stored(_summed(ends.unionByName(_through(steps, ends, "token_name")), "token_name"))
        steps = _summed(_through(steps, steps, "via"), "via")
        before, reached = reached, ends.select("id").distinct().count()
        if reached == before:  # the other issuers only lead to one another, so their value ends nowhere
            steps = steps.join(ends.select(F.col("id").alias("via")).distinct(), "via", "left_semi")
        steps = _stored(steps)
        under_way = steps.groupBy("id").agg(F.sum("share").alias("share")).agg(F.max("share")).first()[0]
        if reached == before and (under_way or 0.0) < TOLERANCE:
            break
    return ends


def look_through(direct: DataFrame, issuers: DataFrame) -> DataFrame:
    """What each holder's value ultimately lies in: (id, token_name, direct_usd, ultimate_usd).

    ``direct`` (id, token_name, direct_usd) is what each id holds, with one row for a token and values above 0;
    ``issuers`` (token_name, issuer_id) names the issuers of tokens. Value in a token whose issuer holds anything passes on to
    the issuer's tokens in proportion to their value, and so on. It ends in tokens without an issuer or whose issuer
    holds nothing. What an issuer holds of its own tokens is divided like the rest of its value.
    """
    direct = _stored(direct)
    holders = direct.select(F.col("id").alias("via")).distinct()
    passing = issuers.filter(F.col("issuer_id").isNotNull()).select("token_name", F.col("issuer_id").alias("via")).join(holders, "via")
    held = direct.join(passing, "token_name", "left")
    own = F.col("via").eqNullSafe(F.col("id"))
    worth = held.groupBy("id").agg(F.sum("direct_usd").alias("_worth"), F.sum(F.when(~own, F.col("direct_usd"))).alias("_others"))
    shares = _stored(held.filter(~own).join(worth, "id").select("id", "via", "token_name", (F.col("direct_usd") / F.col("_others")).alias("share")))

    steps = _summed(shares.filter("via is not null"), "via")
    ends = shares.filter("via is null").select("id", "token_name", "share")
    asked = steps.select(F.col("via").alias("id")).distinct()
    onward = issuer_ends(steps.join(asked, "id", "left_semi"), ends.join(asked, "id", "left_semi"))
    ultimate = (_summed(ends.unionByName(_through(steps, onward, "token_name")), "token_name").join(worth, "id")
                .select("id", "token_name", F.lit(0.0).alias("direct_usd"), (F.col("share") * F.col("_worth")).alias("ultimate_usd")))
    return (direct.select("id", "token_name", "direct_usd", F.lit(0.0).alias("ultimate_usd")).unionByName(ultimate)
            .groupBy("id", "token_name").agg(F.sum("direct_usd").alias("direct_usd"), F.sum("ultimate_usd").alias("ultimate_usd"))
            .filter((F.col("direct_usd") > 0) | (F.col("ultimate_usd") > 0)))
