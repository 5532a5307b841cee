"""Tagging each side with its kind and combining both sides into one feed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairline.spec import TAGGED_COLUMNS


def tag(df: DataFrame, kind: str) -> DataFrame:
    """Add the constant ``kind`` column."""
    return df.withColumn("kind", F.lit(kind))


def combine(*tagged: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates and filling columns missing on one side with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)


def tagged_feed(orders: DataFrame, payments: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decoded orders and payments as one feed in the wide tagged schema.

    Both inputs carry ``topic`` (kept from the records). ``extra`` names more
    columns to carry along, such as ``readable`` or ``key_text``.
    """
    feed = combine(tag(orders, "order"), tag(payments, "payment"))
    return feed.select(*TAGGED_COLUMNS, *extra)


def split(feed: DataFrame, kind: str) -> DataFrame:
    """The rows of one kind from a tagged feed."""
    return feed.where(F.col("kind") == kind)
