"""The nearest row in time, looking both ways, without pairing all rows of an id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN_SECONDS = 3600


def nearest(rows: DataFrame, others: DataFrame, key: str, t: str, tie: list[str], span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Give each of ``rows`` the one of ``others`` with the same ``key`` whose time ``t`` is nearest, as the struct ``other``.

    It is NULL where the key has none. Of two equally near, the earlier one counts; of several at one time, that with the
    lowest ``tie`` columns. Keys and times are not NULL.

    A key's rows are dealt into spans of time, so that no task sorts a whole key. Within a span, running windows carry
    the last row of ``others`` forward and the next one back. A small table with one row per key and span fills the gaps.
    """
    span = F.floor(F.unix_seconds(t) / span_seconds).alias("_span")
    one = others.groupBy(key, t).agg(F.min(F.struct(*tie, *(c for c in others.columns if c not in (key, t, *tie)))).alias("_rest"))
    one = one.select(key, F.col(t).alias("_at"), span, F.struct(F.col(t), "_rest").alias("_other"))
    both = one.unionByName(rows.select(key, F.col(t).alias("_at"), span, F.struct(*rows.columns).alias("_row")), allowMissingColumns=True)

    spans = both.groupBy(key, "_span").agg(F.min("_other").alias("first"), F.max("_other").alias("last"))
    known = spans.select(
        key, "_span",
        _latest("last").over(Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        _latest("first").over(Window.partitionBy(key).orderBy(F.desc("_span")).rowsBetween(Window.unboundedPreceding, -1)).alias("_later"))

    # Rows of ``others`` come first at a shared time, so that a row finds them behind it.
    own = F.col("_row").isNotNull()
    forward = Window.partitionBy(key, "_span").orderBy("_at", own).rowsBetween(Window.unboundedPreceding, 0)
    back = Window.partitionBy(key, "_span").orderBy(F.desc("_at"), own.desc()).rowsBetween(Window.unboundedPreceding, 0)
    met = both.select("*", _latest("_other").over(forward).alias("_before"), _latest("_other").over(back).alias("_after")).where(own)
    met = met.join(known, [key, "_span"])
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")

    def distance(other: Column) -> Column:
        return F.abs(F.unix_micros("_at") - F.unix_micros(other[t]))

    found = F.when(before.isNull() | (distance(after) < distance(before)), after).otherwise(before)
    return met.select("_row.*", found.alias("_found")).select(
        *rows.columns, F.when(F.col("_found").isNotNull(), F.struct(F.col(f"_found.{t}").alias(t), "_found._rest.*")).alias("other"))


def _latest(column: str) -> Column:
    return F.last(column, ignorenulls=True)
