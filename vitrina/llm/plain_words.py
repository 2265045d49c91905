"""Words of a text column without punctuation or case, as a Spark expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-/:-@\[-`{-\x7F]+"


def plain_words(text: str) -> Column:
    """Runs of letters, digits and characters beyond ASCII, A-Z in lower case; none for NULL."""
    body = F.coalesce(F.col(text), F.lit(""))
    # lower() is the faster of the two and does the same where all characters are ASCII.
    lower = F.when(F.octet_length(body) == F.char_length(body), F.lower(body)).otherwise(F.translate(body, _UPPER, _LOWER))
    return F.array_remove(F.split(lower, _GAPS), "")
