"""Token ids against the tokenizers library, and article text of small pages."""

from __future__ import annotations

import random
import time

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cooccur.llm.bpe import decoded, default_tokenizer_path, encode_texts, load_vocabulary, with_token_ids, with_tokenized_text
from cooccur.llm.pages import main_text, with_main_text


def test_ids_match_the_library():
    path = default_tokenizer_path()
    vocabulary, library = load_vocabulary(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["", "it's  a\n\n test<|endoftext|>x", "a" * 3000, " " * 500 + "b", "日本語 🙂 é\x00\x1c\x85"]
    texts += ["".join(chr(rng.choice((rng.randrange(1, 0x500), rng.randrange(97, 123), 32))) for _ in range(40)) for _ in range(500)]
    for text, ids in zip(texts, encode_texts(vocabulary, texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_tokens_decode_to_the_text(spark):
    vocabulary = load_vocabulary(default_tokenizer_path())
    rows = [(1, "Grüße\n<|endoftext|>", "own"), (2, None, "own"), (2, None, "own"), (3, "x " * 50_000, "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    encoded = with_token_ids(documents, vocabulary)
    back = encoded.select("text", decoded(F.col("token_ids"), encoded, vocabulary).alias("back")).collect()
    assert [row["back"] for row in back] == [text or "" for _, text, _ in rows]
    assert with_token_ids(documents.limit(0), vocabulary).isEmpty()
    both = with_tokenized_text(documents.withColumn("about", F.lit("own")), vocabulary)
    assert both.columns == ["doc_id", "text", "token_ids", "about"]
    assert both.drop("about").collect() == encoded.withColumn("text", F.coalesce("text", F.lit(""))).collect()
    assert with_tokenized_text(documents.limit(0), vocabulary).isEmpty()


def test_article_without_what_surrounds_it():
    page = """<!doctype html><head><title>T</title><style>p{}</style></head><body>
      <header>Site name</header><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies, as all do.</div>
      <article><h1>Caf&eacute; &amp; more</h1><p>First,   with <b>bold<br>text</b>.<p>Second one.
      <script>var a = "</p>";</script><blockquote>Said, so</blockquote><form><input>Sign up</form></article>
      <aside>Aside</aside><section id="comments"><p>I like it, a lot, really, yes.</p></section>
      <footer>&copy; us</footer></body>"""
    assert main_text(page) == "Café & more\n\nFirst, with bold text.\n\nSecond one.\n\nSaid, so"


def test_odd_pages(spark):
    rows = [(1, None, "own"), (2, "", "own"), (3, "<p>a", "own"), (3, "<p>a", "own"), (4, "plain < text", "own")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    found = with_main_text(pages).collect()
    assert [(r["text"], r["n_chars"]) for r in found] == [("", 0), ("", 0), ("a", 1), ("a", 1), ("plain < text", 12)]
    assert main_text("<div>" * 3000 + "deep") == "deep"
    assert with_main_text(pages.limit(0)).isEmpty()


def test_pages_with_broken_markup():
    # Markup that is deliberately wrong; text around it must survive.
    for markup in ("<![%]>", "<![foo[x]]>", "<![CDATA[x]]>", "<!x>", "<?x>", "</>", "<![ x>"):
        assert main_text(f"<p>before</p>{markup}<p>after</p>") == "before\n\nafter"
    for markup in ("<![ x", "<!-- open", "<a href='", "&#99999999999;"):
        assert main_text(f"<p>before</p>{markup}").startswith("before")


def test_article_inside_elements_named_like_menus():
    text = "<h1>Title</h1><p>One, two, three.</p><p>Four, five, six and seven.</p>"
    menu = "<div class=menu><a href=/>Home page of this site</a></div><div class=sidebar>Aside</div>"
    for start, end in (
        ("<div class='page has-sidebar'>", "</div>"),
        ("<div class=elementor-widget-container>", "</div>"),
        ("<form action=/page>", "</form>"),
        ("<div class='has-menu comments-open'>", "</div>"),
    ):
        page = f"<body>{start}{menu}{text}<footer>us</footer>{end}</body>"
        assert main_text(page) == "Title\n\nOne, two, three.\n\nFour, five, six and seven."
    long = "<div id=comments><p>" + "I like it, a lot, really. " * 50 + "</p></div><footer>" + "Our terms, all of them. " * 90 + "</footer>"
    assert main_text(f"<article>{text}</article>{long}") == "Title\n\nOne, two, three.\n\nFour, five, six and seven."


def test_lead_beside_a_long_body():
    body = "".join(f"<p>Paragraph {k}, with some words, and more of them.</p>" for k in range(40))
    found = main_text(f"<main><article><h1>Title</h1><p>The lead.</p><div>{body}</div></article><p>Next</p></main>")
    assert found.startswith("Title\n\nThe lead.\n\nParagraph 0,") and found.endswith("Paragraph 39, with some words, and more of them.")


def test_very_deep_pages():
    started = time.monotonic()
    assert main_text("<div>" * 100_000 + "</span>" * 100_000 + "deep") == "deep"
    assert time.monotonic() - started < 20
