"""Page extraction, quotation linking and term fingerprints. All pages and messages are made up for the tests."""

import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from pairline.llm import term_match
from pairline.llm.html import extract_text, main_text
from pairline.llm.quotes import conversations
from pairline.llm.term_match import edited_documents, fingerprint, lexicon, likeness, with_next

PAGE = """<body><header><h1>Site</h1><p>Some, words, here</p></header><nav><a href=/>Home</a></nav><div class="wrap">
<div id="content"><h2>Title &amp; more</h2><div class="post-body"><p>First, a long paragraph, with commas, and text.<p>Second &nbsp; one<br>
here <a href=x>link</a>.<script>var x = "</p>";</script></div></div><div class="sidebar"><p>Side, text, is, here, with, many, commas.</div>
<div id=comments><article class=comment><p>Nice, really, nice</article></div></div><form><p>Your, name</p></form><footer>End</footer>"""


def test_only_the_article_is_kept():
    assert main_text(PAGE) == "Title & more\nFirst, a long paragraph, with commas, and text.\nSecond one here link."
    assert main_text("just text") == "just text"


LONG = "A long sentence, with commas, that goes on, and on. " * 8
WHOLE_PAGES = [
    f"<main><h1>Title</h1><article><p>{LONG}</p></article></main>",
    f"<main><article><h1>Title</h1><p>{LONG}</p></article><article><p>Short end.</p></article></main>",
    f"<div><section><h2>One</h2><p>{LONG}</p></section><section><h2>Two</h2><p>Short.</p></section></div>",
    f"<article><p data-x=it's>First.</p><p>{LONG}</p><p title='a>b' data-y=\"'\">Isn't it?</p></article>",
    f'<article><p>{LONG}</p><div class="note-related-work"><p>A note.</p></div></article>',
]


@pytest.mark.parametrize("page", WHOLE_PAGES)
def test_all_parts_of_an_article_are_kept(page):
    menu = "<nav><a href=/>Home</a></nav>"
    words = " ".join(re.sub("<[^>]*>", " ", page.replace("'a>b'", "")).split())
    assert " ".join(main_text(f"<body>{menu}{page}<footer>End</footer></body>").split()) == words


def test_time_does_not_grow_with_depth():
    begin = time.process_time()
    assert len(main_text("<div>x" * 16_000)) > 16_000
    assert time.process_time() - begin < 5


def test_titles_and_asides():
    assert main_text("<article><h1>A</h1><p>b</article><aside><p>no</aside>") == "A\nb"


def test_wrappers_with_names_of_surroundings_keep_their_article():
    body = "<p>First, a long paragraph, with commas, and text.</p><p>Second one, also long, and with commas.</p>"
    text = "First, a long paragraph, with commas, and text.\nSecond one, also long, and with commas."
    side = '<div class="sidebar"><p>Side, text, is, here.</p></div>'
    assert main_text(f'<div class="content has-sidebar"><article>{body}</article>{side}</div>') == text
    assert main_text(f'<div class="has-sidebar"><div>{body}</div>{side}</div>') == text
    assert main_text(f'<main><article class="post category-social">{body}</article></main>') == text
    assert main_text(f"<body><form action=page.aspx><div>{body}</div></form></body>") == text
    widgets = body.replace("<p>", '<div class="elementor-widget"><p>').replace("</p>", "</p></div>")
    assert main_text(f"<div>{widgets}</div>") == main_text(f"<div>{widgets}</div>".replace("elementor-widget", "part")) != ""
    comments = '<li class="comment"><article class="comment-body"><p>Nice, really, nice, and, so, on.</p></article></li>' * 30
    assert main_text(f'<div><article>{body}</article><ol class="comments">{comments}</ol></div>') == text


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "<p", "x"), (4, "<b>" * 300 + "deep", "x"), (4, "<!-- open", "x")], "page_id long, html string, text string")
    assert sorted((row.page_id, row.text) for row in extract_text(pages).collect()) == [(1, ""), (2, ""), (3, ""), (4, ""), (4, "deep")]


def test_replies_are_linked_through_their_quotes(spark):
    messages = [
        (1, 0, "user", "How far is it?\nBy train."),
        (1, 1, "assistant", "> how far  is it?\nTwo hours."),
        (1, 2, "user", "> > How far is it?\n> Two hours.\nThanks."),
        (1, 3, "user", ">By train.\nOr by bus?"),
        (2, 0, None, "> Two hours.\nNot in this thread."),
        (2, 0, None, "> Two hours.\nNot in this thread."),
        (None, None, "user", None),
    ]
    found = conversations(spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"))
    rows = sorted(((r.conv_id or 0, r.turn or 0, r.root, r.depth, r.reply_to, r.text) for r in found.collect()), key=str)
    assert rows == [
        (0, 0, None, 0, None, ""),
        (1, 0, 0, 0, None, "How far is it?\nBy train."),
        (1, 1, 0, 1, 0, "Two hours."),
        (1, 2, 0, 2, 1, "Thanks."),
        (1, 3, 0, 1, 0, "Or by bus?"),
        (2, 0, 0, 0, None, "Not in this thread."),
        (2, 0, 0, 0, None, "Not in this thread."),
    ]


def test_a_quote_is_of_its_latest_writer(spark):
    texts = ["Is it far?\nYes.", "> Is it far?\nNo.", "Is it late?", "> Is it late?\nYes.\nVery late.", "Yes.", "> Yes.\n> Very late.\nThen I go.", "> Yes.\nYes.\nSo I heard."]
    found = conversations(spark.createDataFrame([(1, at, "user", text) for at, text in enumerate(texts)], "conv_id long, turn long, role string, text string"))
    assert sorted((r.turn, r.root, r.depth) for r in found.collect()) == [(0, 0, 0), (1, 0, 1), (2, 2, 0), (3, 2, 1), (4, 4, 0), (5, 2, 2), (6, 4, 1)]


def test_a_whole_passage_outweighs_its_parts(spark):
    texts = ["We leave at nine.\nBring a coat.", "We leave at nine.\nBring a coat.\nAnd a hat.", "> We leave at NINE.\n>\n> Bring  a coat.\nI will.", "> Bring a coat.\n> And a hat.\nWhy?"]
    messages = spark.createDataFrame([(1, at, "user", text) for at, text in enumerate(texts)], "conv_id long, turn long, role string, text string")
    assert sorted((r.turn, r.reply_to) for r in conversations(messages).collect()) == [(0, None), (1, None), (2, 0), (3, 1)]
    assert conversations(messages.limit(0)).count() == 0


def test_edited_texts_stay_alike(spark, odd):
    found = {row.doc_id: row for row in edited_documents(spark, odd).collect()}
    docs = sorted((row.doc_id, row.text or "") for row in spark.read.parquet(f"{odd}/documents.parquet").collect())
    for (key, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        moved = len(text) // 4
        assert found[key].edited_sha256 == hashlib.sha256((text[: len(text) - moved] + after[:moved]).encode()).hexdigest()
    same = {}
    assert all(same.setdefault(text, found[key].fingerprint) == found[key].fingerprint for key, text in docs)
    assert sum(x.near_edited for x in found.values()) > 0.4 * len(found) and sum(x.near_next for x in found.values()) < 0.05 * len(found)


@pytest.mark.parametrize("rows", [1, 40])
def test_next_key_among_uneven_ones(spark, monkeypatch, rows):
    monkeypatch.setattr(term_match, "ROWS_PER_BLOCK", rows)
    keys = sorted({-5, 10**12, 10**15, *range(0, 900, 3), *range(5000, 5100)})
    found = with_next(spark.createDataFrame([(key, str(key)) for key in [*keys, None]], "id long, name string"), "id", ["name"])
    assert sorted(map(tuple, found.collect())) == [(key, str(key), str(after)) for key, after in zip(keys, keys[1:] + keys[:1])]
    assert with_next(found.limit(0).select("id", "name"), "id", ["name"]).count() == 0


def test_only_terms_within_the_band_count(spark):
    """Of these made-up texts, only `apple` to `plum` are neither in most texts nor in one."""
    texts = ["the apple pear", "the pear apple once", "the plum", "a plum the", "the", "", None, "never seen"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "id int, text string")
    known = lexicon(docs, commonest=0.3)
    prints = {row.id: row.fingerprint for row in docs.select("id", fingerprint(F.coalesce("text", F.lit("")), known).alias("fingerprint")).collect()}
    assert prints[0] == prints[1] != prints[2] == prints[3] and prints[5] == prints[6] == [0] * 64
    assert any(prints[4]) and any(prints[7]) and prints[4] != prints[7]
    alike = spark.createDataFrame([(prints[0], prints[1], prints[2], prints[5])], "a array<int>, b array<int>, c array<int>, d array<int>")
    assert alike.select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c")), likeness(F.col("d"), F.col("d"))).first() == (1, 0, 1)
