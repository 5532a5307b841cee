"""Turn raw documents into a training corpus: clean, without near-duplicates or test passages, and encoded."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from pairline.llm.bpe import encode
from pairline.llm.common import table, tokenizer_file
from pairline.llm.decontamination import remove_leaks
from pairline.llm.language import keep_identified, learn_languages
from pairline.llm.simhash import keep_one
from pairline.llm.toxicity import drop_toxic, learn_toxicity
from pairline.session import checkpoint_root


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the classifier finds toxic."""
    return drop_toxic(docs, learn_toxicity(docs, table(spark, folder, "labels")))


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are in no language: those without letters."""
    return keep_identified(docs, learn_languages(docs))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the benchmark's passages out of the texts."""
    return remove_leaks(docs, table(spark, folder, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids and the text that they decode to, as a model will see it."""
    return encode(docs, tokenizer_file("word_bpe_49k.json"), decoded="decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near_duplicates", without_copies),
    ("decontamination", without_leaks),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents. Each stage's result is written to the checkpoint folder and read
    again, so that a lost executor costs no more than the stage at hand."""
    docs = table(spark, folder, "documents")
    place = f"{checkpoint_root(spark)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{place}/{name}")
        docs = spark.read.parquet(f"{place}/{name}")
    return docs
