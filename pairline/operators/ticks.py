"""Per-instant views of one key: the event that counts, and the surplus that is ignored.

A tick is one key and one arrival instant. Within a tick the matcher takes
the record with the lowest (partition, offset) and ignores the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def first_per_tick(decoded: DataFrame, payload: Sequence[str], key: str = "order_id") -> DataFrame:
    """The first record of each (key, arrival instant) by (partition, offset), with its payload.

    A grouped minimum over a struct: partial minimums are taken map-side, so
    a hot key costs one row per task, not one per record. Copies of a record
    are identical and need no removal.
    """
    first = F.min(F.struct("partition", "offset", *payload)).alias("first")
    g = decoded.where(F.col(key).isNotNull()).groupBy(key, F.col("arrived_at").alias("at")).agg(first)
    return g.select(key, "at", *[F.col(f"first.{c}").alias(c) for c in ("partition", "offset", *payload)])


def surplus(tagged: DataFrame, key: str = "order_id") -> DataFrame:
    """Per (key, instant, kind) with more than one record: the number of records beyond the first.

    ``tagged`` holds distinct records (see :func:`pairline.sources.distinct_records`).
    """
    g = tagged.where(F.col(key).isNotNull()).groupBy(
        key, F.col("arrived_at").alias("at"), "kind").agg(F.count(F.lit(1)).alias("n"))
    return g.where(F.col("n") > 1).select(key, "at", "kind", (F.col("n") - 1).cast("bigint").alias("surplus"))
