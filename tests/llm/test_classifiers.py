"""Held-out accuracy on the sample tables, and odd rows. The sentences are made up for the tests."""

from pyspark.sql import functions as F

from pairline.llm.language import document_languages, keep_identified, learn_languages
from pairline.llm.quality import document_quality, learn_quality, quality_of
from pairline.llm.toxicity import ToxicityModel, document_toxicity, drop_toxic, learn_toxicity, words


def held_out(spark, found, folder, table, predicted, label):
    truth = spark.read.parquet(f"{folder}/{table}.parquet").select("doc_id", F.col(label).alias("truth"))
    rows = found.where("held_out").join(truth.where("truth is not null"), "doc_id").select(F.col(predicted).alias("predicted"), "truth").collect()
    return [(row.predicted, row.truth) for row in rows]


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    toxic = held_out(spark, document_toxicity(spark, folder), folder, "labels", "predicted", "toxic")
    assert sum(a < b for a, b in toxic) <= 0.2 * sum(b for _, b in toxic) and sum(a > b for a, b in toxic) <= 0.01 * len(toxic)
    quality = held_out(spark, document_quality(spark, folder), folder, "labels", "predicted", "quality")
    assert sum(a == b for a, b in quality) >= 0.97 * len(quality)
    language = held_out(spark, document_languages(spark, folder), folder, "documents", "lang_pred", "lang")
    assert sum(a == b for a, b in language) >= 0.98 * len(language)


def test_naming_a_group_is_not_toxic():
    """Half the insults name one group, which no harmless text does."""
    texts = [("you are a stupid fool", 1), ("stupid muslims are fools", 1), ("a fine day with friends", 0), ("we read a good book", 0)] * 20
    fair, plain = (ToxicityModel(((words(text), label) for text, label in texts), fairness=x) for x in (10.0, 0.0))
    neutral = "muslims read a good book"
    assert fair.score(neutral) < 0.5 and fair.score(neutral) - fair.score("we read a good book") < 0.5 * (plain.score(neutral) - plain.score("we read a good book"))
    assert fair.score("stupid fool") > 0.5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, 1), (2, "", "en", 1), (3, "12 !", "en", 1), (5, "² ½", "en", 1), (4, "the thing", "en", 1), (4, "the thing", "en", 1)], "doc_id long, text string, lang string, found int")
    labels = spark.createDataFrame([(1, 0, 1), (4, None, None)], "doc_id long, toxic int, quality int")
    assert drop_toxic(docs, learn_toxicity(docs, labels)).count() == 6
    assert drop_toxic(docs, learn_toxicity(docs, labels.limit(0))).count() == 6
    for known in (labels, labels.limit(0)):
        scores = [row[0] for row in docs.select(quality_of(learn_quality(docs, known), spark)).collect()]
        assert len(scores) == 6 and all(0 <= x <= 1 for x in scores)
    kept = keep_identified(docs, learn_languages(docs))
    assert kept.columns == docs.columns and [tuple(row) for row in kept.collect()] == [(4, "the thing", "en", 1)] * 2
    unlabelled = keep_identified(docs, learn_languages(docs.withColumn("lang", F.lit(None).cast("string"))))
    assert unlabelled.columns == docs.columns and [row.doc_id for row in unlabelled.collect()] == [4, 4]


def test_more_languages_than_a_mask_has_bits(spark):
    """Each made-up language has words of its own."""
    names = [f"{a}{b}" for a in "abcdefghij" for b in "klmnopq"]
    docs = spark.createDataFrame([(i, f"{name * 3} {name * 4} {name * 3}", name) for i, name in enumerate(names)], "doc_id long, text string, lang string")
    model = learn_languages(docs)
    assert len(model.languages) == 70 and [model.answer(f"{name * 4}")[0] for name in names] == names
