"""Packing, language identification and page text."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute import documents, sentence
from tidemark.llm.language_id import UNKNOWN, identify, keep_identified, learn
from tidemark.llm.main_text import cheapest_labels, main_text
from tidemark.llm.packing import power_of_two_pieces, split_documents, write_buckets


def test_packed_tokens_are_those_of_the_whole_text(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [(1, None), (2, ""), (3, "It's THE end... isn't it? 1,234.5 a.b. x, y"), (4, sentence(1, 9000)), (5, "É Σας ΣΑΣ ǰ J̌ İ ²x"),
             (6, "<|endoftext|> \x85 tab\tnew\nline nbsp\x1c"), (7, "x" * 5000), (5, "again"), (None, "no id"), (8, ". , ,. a., b.. ª.")]
    rows = split_documents(documents(spark, texts), file, max_length=64)
    found = {}
    for r in rows.orderBy("doc_id", "doc_tokens", "start").collect():
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length == 2 ** r.bucket <= 64 and r.offset == 0
        found.setdefault((r.doc_id, r.doc_tokens), []).extend(ids)
    tokenizer = Tokenizer.from_file(file)
    whole = [(doc, tokenizer.encode(text or "", add_special_tokens=False).ids + [1]) for doc, text in texts]
    assert found == {(doc, len(ids)): ids for doc, ids in whole}
    assert rows.select("sequence_id").distinct().count() == rows.count()
    write_buckets(rows, str(tmp_path / "buckets"))
    assert spark.read.parquet(str(tmp_path / "buckets")).count() == rows.count()


@pytest.mark.parametrize("n", [1, 2, 63, 64, 65, 1000])
def test_pieces_cover_every_token_once(n):
    pieces = power_of_two_pieces(n, 64)
    assert [i for start, length in pieces for i in range(start, start + length)] == list(range(n))


def test_language_of_held_out_texts(spark):
    syllables = {"aa": ["ba", "lo", "ti", "ru"], "bb": ["sch", "ung", "ei", "ver"], "cc": ["é", "eau", "oi", "que"]}  # made-up languages
    rng = random.Random(1)
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(rng.randint(3, 80))), lang)
            for i in range(600) for lang in [("aa", "bb", "cc")[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !? ½ ² ①", "aa"), (902, "", None), (903, rows[0][1], None)],
                                 "doc_id long, text string, lang string")
    network = learn(docs.where("doc_id % 4 != 2 and doc_id < 900"))
    judged = docs.select("*", identify(F.col("text"), network).alias("found")).collect()
    held_out = [r for r in judged if r.doc_id % 4 == 2 and r.doc_id < 900]
    assert sum(r.found.lang == r.lang for r in held_out) >= 0.95 * len(held_out)
    assert all(0 <= r.found.score <= 1 for r in judged)
    assert [r.found.lang for r in judged if r.doc_id in (900, 901, 902)] == [UNKNOWN] * 3
    kept = keep_identified(docs)
    assert kept.count() == 601 and kept.where("doc_id = 903").first().lang == "aa"


def test_texts_without_any_label_stay_without_one(spark):
    docs = documents(spark, [(1, "some words"), (2, "12 ½"), (3, None)]).withColumnRenamed("words", "found")
    kept = keep_identified(docs)
    assert kept.columns == docs.columns and [(r.doc_id, r.lang) for r in kept.collect()] == [(1, None)]


PAGE = """<html><head><title>T</title><script>var a = "</p>";</script></head><body><header>Site</header>
<nav><a href=/a>Home</a></nav><div class="cookie-notice">We use cookies on this site, as all do, to serve you better.</div>
<div id="sidebar"><p>Read this other long story too, it is really very good.</div><article><h1>Head  line</h1><p>First <b>bold</b>er part<br>of it &amp; more &lt;3.
<p>Short.<aside>Advert</aside><p>Last one, which is longer than the others, by far.</p></article>
<section class="comments"><p>I disagree with all that was said in this article, says a reader.</p></section><form>Mail <input></form><footer>&copy;</footer>"""


def test_main_text_of_a_page():
    assert main_text(PAGE) == "Head line First bolder part of it & more <3. Short. Last one, which is longer than the others, by far."
    assert main_text(None) == main_text("") == main_text("<nav>Menu</nav>") == ""
    assert main_text("<p>A plain page without any marks for what its parts are, but with text.") != ""
    assert len(main_text("<article>" + "<p>One more paragraph of this page.</p>" * 20_000)) == 33 * 20_000 - 1


STORY = "<p>This is the story that the page was made for, with words enough to be told from a menu.</p>"


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article>{}</article>", "<body class='sidebar'>{}", "<div class='no-sidebar'>{}</div>",
    "<article class='post tag-social'>{}</article>", "<div class='social'><article>{}</article></div>",
    "<div id='comments'><main>{}</main></div>", "<form><nav>Home</nav><article>{}</article></form>",
    "<form id='page'><nav>Home</nav><div>{}</div><footer>End</footer></form>",
    "<article>{}</article><div class='comments'><article class='comment'><p>I do not agree with a single word of all this, says a reader.</p></article></div>",
    "<article>{}</article><form><p>Leave your address here and we will write to you each and every week.</p></form>",
])
def test_wrappers_do_not_hide_the_content_within(page):
    assert main_text(page.format(STORY)) == STORY[3:-4]


@pytest.mark.parametrize("html, text", [
    ("<p>Hello world</p>", "Hello world"), ("<div>这是一个没有空格的段落。</div><div>第二段也没有空格，但是比较长。</div>", "这是一个没有空格的段落。 第二段也没有空格，但是比较长。"),
    *[(f"<article>{STORY}<div class='{name}'><p>Other words, which are not part of it at all.</p></div></article>", STORY[3:-4])
      for name in ("adsbygoogle", "advertising", "commentList", "sponsored-links")]])
def test_short_pages_stay_and_adverts_go(html, text):
    assert main_text(html) == text


def test_labels_are_the_cheapest_ones():
    rng = random.Random(3)
    for _ in range(60):
        n = rng.randint(1, 8)
        lean = [rng.randint(-5, 5) for _ in range(n)]
        edges = [(a, b, rng.randint(0, 4)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.4]

        def cost(labels):
            return sum(max(w, 0) if not on else max(-w, 0) for w, on in zip(lean, labels)) + \
                sum(w for a, b, w in edges if labels[a] != labels[b])
        assert cost(cheapest_labels(lean, edges)) == min(cost([k >> i & 1 for i in range(n)]) for k in range(2 ** n))
