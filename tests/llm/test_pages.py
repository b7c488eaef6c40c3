"""Main text of pages made up for these tests, and of the stored pages against their marked articles."""

from __future__ import annotations

import html
import os
import re

import numpy as np
from pyspark.sql import functions as F

from blotter.llm.main_text import best_stretch, extracted_text, learn_weights, main_text

WEIGHTS = {"": 0.9, "a": -2.0, "li": -3.0, "p": -0.5, "div": -2.0, "h1": -0.2}
BODY = "<p>First words of the story,\n with <b>bold</b>&nbsp;ones &amp; more.<p>Second<br>paragraph of it &lt;here&gt;.</p>"
TEXT = "First words of the story, with bold ones & more.\nSecond paragraph of it <here>."


def test_best_stretch_equals_all_stretches():
    rng = np.random.default_rng(2)
    for _ in range(200):
        scores = rng.integers(-5, 6, rng.integers(1, 12)).astype(float)
        start, end = best_stretch(scores)
        assert scores[start:end].sum() == max(scores[i:j].sum() for i in range(len(scores)) for j in range(i + 1, len(scores) + 1))


def test_surroundings_are_left_out():
    menu = "<nav><ul>" + "<li><a href='/x'>Menu words</a></li>" * 20 + "</ul></nav>"
    around = (f"<!DOCTYPE html><html><head><title>T</title><style>p</style></head><body>{menu}<div class='ad'>Buy this now</div>"
              "{}<aside>Other stories</aside><div id=\"comments\"><p>I agree with this.</p></div><footer>&copy; us</footer>")
    inside = f"<h1>Head</h1>{BODY}<form><label>Mail</label></form><script>var a = '<p>no</p>';</script><!-- <p>gone</p> -->"
    assert main_text(around.format(f"<article>{inside}</article>"), WEIGHTS) == f"Head\n{TEXT}"
    assert main_text(around.format(f"<div class=content>{inside}</div>"), WEIGHTS) == f"Head\n{TEXT}"


def test_wrappers_and_names_inside_the_article_are_no_surroundings():
    menu = "<nav><a href='/x'>Menu words</a></nav>"
    for wrapper in ("div class='layout has-sidebar'", "div class='no-comments'", "form id=aspnetForm", "div class='search'"):
        for inner in ("article", "div"):
            page = f"<body><{wrapper}>{menu}<{inner}>{BODY * 3}</{inner}><aside>Other</aside></{wrapper.split()[0]}></body>"
            assert main_text(page, WEIGHTS) == "\n".join([TEXT] * 3), page
    named = f"<article><h2 id='search'>Results</h2><section id='social-impact'>{BODY}</section><div class='share'>Send</div></article>"
    assert main_text(named, WEIGHTS) == f"Results\n{TEXT}"
    assert main_text(f"<form><p>Your mail</form><article>{BODY}</article><div class=comments>{BODY * 2}</div>", WEIGHTS) == TEXT


def test_odd_pages():
    assert [main_text(p, WEIGHTS) for p in (None, "", "<nav>menu</nav>", "<p", "just text", "a < b")] == ["", "", "", "<p", "just text", "a < b"]
    assert main_text("<article>" + "<p>word " * 20_000, WEIGHTS).count("\n") == 19_999


def test_stored_pages_give_their_articles(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    rows = pages.select("html", extracted_text(F.col("html"), learn_weights(pages)).alias("text")).collect()
    for row in rows:
        article = re.search(r"<article>(.*?)</article>", row.html, re.DOTALL)[1]
        blocks = (" ".join(html.unescape(re.sub(r"</?b>", "", b).replace("<br>", " ")).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert row.text == "\n".join(b for b in blocks if b)


def test_stored_pages_give_the_same_text_without_article_tags(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    weights = learn_weights(pages)
    for row in pages.select("html").collect():
        assert main_text(re.sub(r"(</?)(?:article|main)\b", r"\1div", row.html), weights) == main_text(row.html, weights)


def test_all_of_the_article_is_kept():
    menu = "<nav><a href='/x'>Menu words</a></nav>"
    inner = ("<header><h1>Head</h1></header><p>Energy is <math><mi>E</mi> <mo>=</mo> <mi>m</mi></math> here.</p>"
             f"<p>See <object data=x>this figure</object> and<script>no()</script> that.</p>{BODY}")
    text = f"Head\nEnergy is E = m here.\nSee this figure and that.\n{TEXT}"
    page = f"<body><header><h1>Site</h1></header>{menu}<article>{inner}</article><footer>Us</footer></body>"
    assert main_text(page, WEIGHTS) == text
    assert main_text(f"<body>{menu}<article>{inner}</article><article>{BODY}</article></body>", WEIGHTS) == f"{text}\n{TEXT}"
    parts = f"<body>{menu}<div><h1>Head</h1></div><div>{BODY * 3}</div><div>The end.</div><div><a href='/y'>Next story</a></div></body>"
    assert main_text(parts, WEIGHTS).startswith("Head\n") and "The end." in main_text(parts, WEIGHTS)


def test_empty_table_and_repeated_rows(spark):
    pages = spark.createDataFrame([(f"<article>{BODY}</article>",)] * 2 + [(None,)], "html string")
    got = pages.select(extracted_text(F.col("html"), learn_weights(pages)).alias("text")).collect()
    assert sorted(r.text for r in got) == ["", TEXT, TEXT]
    assert learn_weights(pages.limit(0)) == {}
