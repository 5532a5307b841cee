"""Turning rows into keyed JSON wire records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_record(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """One JSON object with exactly these fields, in order; NULL values are written as JSON null."""
    cols = [(F.col(c) if isinstance(c, str) else c).alias(name) for name, c in fields]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def key_bytes(col: Column | str) -> Column:
    """A message key as UTF-8 bytes, NULL when the id is NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.encode(c, "UTF-8")
