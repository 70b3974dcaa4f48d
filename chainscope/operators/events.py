"""Event logs: recode codes through a lookup, fold rare values into "Other" and parse text dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OTHER = "Other"


def recode_event_log(log: DataFrame, lookup: DataFrame, keep: DataFrame | list[str], code: str = "code",
                     date_text: str = "date_text", date_format: str = "yyyy MMM d") -> DataFrame:
    """Map ``code`` through ``lookup`` (columns ``code``, ``name``; unmapped codes keep their code),
    fold names outside ``keep`` into "Other", and parse ``date_text`` after squeezing repeated spaces.

    Text after the date, such as a time of day, is ignored. Rows whose date does not parse are dropped. ``keep`` is a list of names or a
    one-column DataFrame of them; a DataFrame keeps the allow-list on the executors.
    """
    names = lookup.select(F.col("code").alias("_code"), F.col("name").alias("_name")).dropDuplicates(["_code"])
    mapped = log.join(names, log[code] == names["_code"], "left").withColumn(
        "_mapped", F.coalesce(F.col("_name"), F.col(code)))
    if isinstance(keep, DataFrame):
        allow = keep.select(F.col(keep.columns[0]).alias("_keep")).distinct()
        mapped = mapped.join(F.broadcast(allow), mapped["_mapped"] == allow["_keep"], "left")
        kept = F.col("_keep").isNotNull()
    else:
        kept = F.col("_mapped").isin(*list(keep))
    squeezed = F.regexp_replace(F.trim(F.col(date_text)), r"\s+", " ")
    day = F.regexp_replace(F.substring_index(squeezed, " ", len(date_format.split())), r"\?$", "")
    parsed = F.try_to_timestamp(day, F.lit(date_format))
    out = mapped.select(*[c for c in log.columns if c != date_text],
                        F.when(kept, F.col("_mapped")).otherwise(F.lit(OTHER)).alias("name"),
                        F.to_date(parsed).alias("date"))
    return out.filter(F.col("date").isNotNull())
