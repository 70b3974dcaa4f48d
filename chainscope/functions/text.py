"""Text helpers: lenient dictionary parsing, sentinel cleanup and term extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that the protocol list uses instead of a missing symbol.
MISSING_SYMBOLS = ["-", "None"]

# Terms for text matching: runs of two or more Unicode word characters.
TERM_PATTERN = r"(?U)\b\w\w+\b"


def null_if_in(col: Column, sentinels: list[str]) -> Column:
    """Null for null or any sentinel value, otherwise the value unchanged."""
    return F.when(col.isNull() | col.isin(*sentinels), F.lit(None)).otherwise(col)


def nan_to_null(col: Column) -> Column:
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def dict_value_sum(text: Column) -> Column:
    """Sum of the values of a chain -> number dictionary written as text.

    Accepts single or double quotes and Python's ``None`` / ``nan`` values
    (counted as 0). Null, empty or unparsable text gives 0, also if only
    something after the dictionary is wrong.
    """
    cleaned = F.regexp_replace(text, r"(:\s*)(None|nan|NaN|-?inf|-?Infinity)\b", "$1null")
    whole = F.when(cleaned.rlike(r"^\s*\{[^{}]*\}\s*$"), cleaned)
    parsed = F.from_json(whole, "map<string,double>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})
    total = F.aggregate(F.map_values(parsed), F.lit(0.0).cast("double"),
                        lambda acc, x: acc + F.coalesce(nan_to_null(x), F.lit(0.0)))
    return F.coalesce(total, F.lit(0.0))


def terms(text: Column) -> Column:
    """Array of lower-cased terms of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)
