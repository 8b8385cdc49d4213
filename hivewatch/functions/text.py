"""Word tokens for inventory text search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def word_tokens(text: Column | str) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept; null text gives an empty list."""
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(c, F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(F.transform(runs, lambda t: F.lower(t)), F.array().cast("array<string>"))


def term_tokens(term: str) -> Column:
    """Tokens of a search term, cut by the same rule as the indexed text."""
    return word_tokens(F.lit(term))
