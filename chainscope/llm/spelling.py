"""Spelling variants of a corpus's words, found through sorted rotations.

A word is closed with a terminator and rotated so that an edited character
comes last: what stands before it is then a common prefix of every word that
differs in just this character, whether replaced, inserted or left out. Each
such range of rotations holds one word for each character at most (and the
word that lacks it), and one scan of a range tells every member how many
neighbours it has there and which is the most frequent one. No pairs are made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainscope.plans.common import materialize

#: Closes a word in its rotations; words must not hold it.
END = "\0"
LATIN_WORDS = r"[A-Za-zÀ-ÿ]+"
#: Words that are counted have so many characters and occurrences at least.
LEAST_LENGTH, LEAST_COUNT = 6, 5
#: A word's most frequent neighbour is its usual form if it occurs so many times as often.
RATIO = 5


def text_words(docs: DataFrame, text: str = "text", out: str = "word", pattern: str = LATIN_WORDS) -> DataFrame:
    """One row for each match of ``pattern`` in a text, with A-Z in lower case and the other columns kept.

    Null and empty texts have no rows. A column named like the new one is replaced.
    """
    kept = [c for c in docs.columns if c not in (text, out)]
    found = F.explode(F.regexp_extract_all(F.col(f"`{text}`"), F.lit(pattern), F.lit(0)))
    return docs.select(*[f"`{c}`" for c in kept], found.alias(out)).withColumn(out, lower_ascii(F.col(out)))


def lower_ascii(text: Column) -> Column:
    capitals = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.when(F.lower(text) == text, text).otherwise(F.translate(text, capitals, capitals.lower()))


def count_words(occurrences: DataFrame, word: str = "word", least_length: int = LEAST_LENGTH,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n) for words of enough characters that occur often enough."""
    return (occurrences.filter(F.length(word) >= least_length).groupBy(F.col(word).alias("word"))
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least_count))


def rotations(words: DataFrame) -> DataFrame:
    """Prefixes of all rotations: whole ones, and those that skip a word's edited last character.

    ``skips`` tells the two apart. ``first_way`` is false where leaving out the
    edited character gives the same word as leaving out the equal one before it.
    """
    w, i = F.col("word"), F.col("at")
    before, after = F.substring(w, F.lit(1), i), F.substring(w, i + 1, F.length(w))
    whole = (words.withColumn("at", F.explode(F.sequence(F.lit(0), F.length(w))))
             .select("word", "n", F.concat(after, F.lit(END), before).alias("prefix"), F.lit(False).alias("skips"), F.lit(True).alias("first_way")))
    beyond, edited = F.substring(w, i + 2, F.length(w)), F.substring(w, i + 1, F.lit(1))
    skipping = (words.filter(F.length(w) > 0).withColumn("at", F.explode(F.sequence(F.lit(0), F.length(w) - 1)))
                .select("word", "n", F.concat(beyond, F.lit(END), before).alias("prefix"), F.lit(True).alias("skips"),
                        ((i == 0) | (edited != F.substring(w, i, F.lit(1)))).alias("first_way")))
    return whole.union(skipping)


def neighbours(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one edit away, and the most frequent of them.

    ``words`` has one row (word, n) for each word. Ties go to the least word in
    code-point order. Words without neighbours have no row.
    """
    # Members of a range in order of frequency: the first one is every other member's most frequent neighbour there.
    member = F.struct((-F.col("n")).alias("less"), "word", "skips", "first_way")
    ranges = (rotations(words).groupBy("prefix").agg(F.sort_array(F.collect_list(member)).alias("members"))
              .filter(F.size("members") > 1)
              .select("members", F.size(F.filter("members", lambda m: m["skips"])).alias("skipping"),
                      F.size(F.filter("members", lambda m: m["skips"] & m["first_way"])).alias("longer"),
                      F.posexplode("members").alias("place", "own")))
    # A neighbour may share several ranges with a word, if letters repeat, but is counted in the first one only.
    shorter = F.when(F.col("own.first_way"), F.size("members") - F.col("skipping")).otherwise(0)
    here = F.when(F.col("own.skips"), F.col("skipping") - 1 + shorter).otherwise(F.col("longer"))
    top = F.get("members", F.when(F.col("place") == 0, 1).otherwise(0))
    found = (ranges.select(F.col("own.word").alias("word"), here.alias("here"), F.struct(top["less"].alias("less"), top["word"].alias("word")).alias("top"))
             .groupBy("word").agg(F.sum("here").alias("n_near"), F.min("top").alias("top")))
    return found.select("word", "n_near", F.col("top.word").alias("near"), (-F.col("top.less")).alias("near_n"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each word's chain of forms ends, from rows (word, form).

    Every step doubles the distance that a word has come, so the steps grow with the logarithm of the longest chain.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        now = materialize(now.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if now.filter("moved").isEmpty():
            return now.select("word", "root")
        now = now.drop("moved")


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Each word with its usual form and the root of its group of variants.

    ``words`` has one row (word, n) for each word. A word's form is its most
    frequent neighbour, if that occurs ``ratio`` times as often, and else null.
    The root is the last form that following forms leads to, or the word itself.
    An empty table gives no rows.
    """
    words = materialize(words.select("word", F.col("n").cast("long")))
    found = words.join(neighbours(words), "word", "left")
    usual = F.col("near_n") >= ratio * F.col("n")
    found = materialize(found.select("word", F.when(usual, F.col("near")).alias("form"), "n",
                                     F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("near_n")).alias("form_n")))
    ends = roots(found.filter("form is not null").select("word", "form"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
