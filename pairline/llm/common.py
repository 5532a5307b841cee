"""Small helpers that the text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_AT_ONCE = 500


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds a Parquet file or folder for each."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def in_batches(answer: Callable[[pa.Array], pa.Array], kind: str, values: Column) -> Column:
    """A column that `answer` computes from up to ROWS_AT_ONCE values at a time; only these values go to Python."""

    def batches(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            for at in range(0, len(column), ROWS_AT_ONCE):
                yield answer(column.slice(at, ROWS_AT_ONCE))

    batches.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(batches, kind)(values)


def crc_fold(column: str, folds: int) -> Column:
    """A fold of 0 to folds - 1 by the CRC-32 of the column's text; equal ids always share one."""
    return (F.crc32(F.col(column).cast("string")) % folds).cast("int")


def text_of(column: str) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def bounded_sample(rows: DataFrame, key: str, by: str, most: int) -> DataFrame:
    """About `most` rows for each value of `by` (all, where there are fewer), chosen by their keys' hashes.

    The choice depends on the rows alone, so it is the same in each run. Null values of `by` are left out.
    """
    counts = rows.where(F.col(by).isNotNull()).groupBy(by).count().collect()
    if not counts:
        return rows.limit(0)
    share = F.coalesce(*(F.when(F.col(by) == value, F.lit(most / n)) for value, n in counts))
    return rows.where(F.xxhash64(key) / F.lit(2.0**64) + 0.5 <= share)


def labelled_texts(docs: DataFrame, labels: DataFrame, text: str, key: str, label: str, most: int) -> DataFrame:
    """The texts of about `most` labelled rows of each class: columns key, label, text. Null texts count as empty.

    Only the chosen labels, whose number is bounded, are sent to the documents; no text is shuffled.
    """
    chosen = bounded_sample(labels.select(F.col(key).alias("key"), F.col(label).alias("label")), "key", "label", most)
    return docs.select(F.col(key).alias("key"), text_of(text).alias("text")).join(F.broadcast(chosen), "key")
