"""List columns stored as JSON array text (tags, image galleries, attribute options)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_json_array(c: Column | str) -> Column:
    """A list column as JSON array text; NULL stays NULL, an empty list is ``[]``."""
    return F.to_json(F.col(c) if isinstance(c, str) else c)


def decode_json_array(c: Column | str) -> Column:
    """JSON array text back to ``array<string>``; NULL or text that is not an array gives NULL."""
    return F.from_json(F.col(c) if isinstance(c, str) else c, "array<string>")
