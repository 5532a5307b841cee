"""Searches in the FM-index against a plain scan. All texts are made up for the tests."""

import random
import re

from pairline.llm import decontamination
from pairline.llm.decontamination import Phrases, find_leaks, remove_leaks

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scanned(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        test = words(item_text)
        for phrase in [test[at : at + 10] for at in range(max(1, len(test) - 9))] if test else []:
            for at in range(len(own) - len(phrase) + 1):
                if own[at : at + len(phrase)] == phrase:
                    hit.update(range(at, at + len(phrase)))
                    found.add(str(item))
    return len(own), hit, found


def test_search_equals_a_scan():
    draw = random.Random(1)
    for _ in range(60):
        letters = draw.choice([["a", "b"], ["a", "B", "c,", "é", "-", "X1"], list("abcdefghij")])
        made = [" ".join(draw.choice(letters) for _ in range(draw.randint(0, most))) for most in [14] * 6 + [60] * 8]
        items = [*enumerate(made[:6]), (9, None)]
        texts = ["", *made[6:], f"x {made[0]} y"]
        for text, (n, spans, found) in zip(texts, Phrases(items).search(texts)):
            assert (n, {at for low, high in spans for at in range(low, high)}, found) == scanned(text, items)


def test_passages_are_cut_and_the_rest_stays(spark):
    passage = " ".join(f"word{i}" for i in range(12))
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"Before, {passage.upper()}! After.", 5), (2, None, 5), (3, "", 5), (4, "word0 word1", 5), (4, "word0 word1", 5)], "doc_id long, text string, leaks int")
    clean = remove_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in clean.collect() if row.text is not None) == [(1, "Before, ! After."), (3, ""), (4, "word0 word1"), (4, "word0 word1")]
    assert clean.where("text is null").count() == 1
    assert find_leaks(docs, benchmark.limit(0)).where("size(leaks.spans) > 0").count() == 0


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    """Neighbouring items overlap, so that a text's spans come from several parts."""
    word = [f"word{i}" for i in range(60)]
    benchmark = spark.createDataFrame([(i, " ".join(word[i * 5 : i * 5 + 14])) for i in range(8)], "item_id long, text string")
    texts = [f"Before, {' '.join(word)}! After.", " ".join(word[3:16]), "word0 word1", None, "", f"x {' '.join(word[20:34])} y", f"x {' '.join(word[20:34])} y"]
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(texts)], "doc_id long, text string, leaks int")

    def answers():
        found, clean = find_leaks(docs, benchmark), remove_leaks(docs, benchmark)
        assert found.columns == clean.columns == docs.columns
        return sorted(found.collect(), key=lambda row: row.doc_id), sorted(clean.collect(), key=lambda row: row.doc_id)

    whole = answers()
    monkeypatch.setattr(decontamination, "MOST_BENCHMARK_BYTES", 300)
    assert len(decontamination.parts_of(benchmark, "item_id", "text")) > 2
    assert answers() == whole
    assert whole[1][0].text.startswith("Before, ") and "word20" not in whole[1][0].text
