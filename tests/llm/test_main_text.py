"""Main texts of made-up pages, and minimum cuts against a trial of all labellings."""

import itertools
import random
import re

from chirpline.llm.main_text import _cut, extract_main_text, fit_blocks, page_blocks

SENTENCES = "The boats were slow. Nobody had seen the river so low, not even in the dry years. Seven houses stood there. It rained. The mill was sold last spring, and so was the orchard.".split(". ")


def page(seed):
    """A page whose elements state what they are, and its main text."""
    draw = random.Random(seed)
    paragraphs = [". ".join(draw.choices(SENTENCES, k=draw.randrange(1, 6))) + "." for _ in range(draw.randrange(3, 9))]
    menu = "".join(f'<li><a href="/{i}">Topic {i}</a></li>' for i in range(draw.randrange(3, 9)))
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    html = f"<html><head><title>News</title></head><body><nav><ul>{menu}</ul></nav><article><h1>Low water</h1>{body}</article><footer>&copy; The paper</footer></body></html>"
    return html, "\n\n".join(["Low water", *paragraphs])


def text_of(spark, html, odds=None):
    return extract_main_text(spark.createDataFrame([(html,)], "html string"), odds or {}).first().text


def test_minimum_cuts():
    draw = random.Random(1)
    for _ in range(300):
        size = draw.randrange(1, 8)
        costs = [draw.randrange(-9, 10) for _ in range(size)]
        edges = [(*sorted(draw.sample(range(size), 2)), draw.randrange(1, 8)) for _ in range(draw.randrange(2 * size))] if size > 1 else []

        def price(kept):
            return sum(abs(c) for c, k in zip(costs, kept) if (c > 0) != k and c) + sum(w for a, b, w in edges if kept[a] != kept[b])

        least = min(map(price, itertools.product((False, True), repeat=size)))
        assert price(_cut(costs, edges)) == least


def test_learns_pages_that_state_nothing(spark):
    odds = fit_blocks(spark.createDataFrame([page(i)[:1] for i in range(60)], "html string"))
    plain, wanted = [], []
    for seed in range(100, 140):
        html, text = page(seed)
        plain.append((seed, re.sub("(</?)(nav|article|footer)", r"\1div", html)))
        wanted.append(text)
    found = extract_main_text(spark.createDataFrame(plain, "id int, html string"), odds).orderBy("id").collect()
    assert sum(r.text == text for r, text in zip(found, wanted)) >= 36


def test_leaves_out_what_pages_state(spark):
    html = """<!doctype html><body class="with-sidebar"><header><h1>The paper</h1></header><div class="cookie-notice">We use cookies.</div>
    <main><article class="post tag-share"><header><h1>Low &amp; slow</h1></header><p>One  <b>two</b><br>three&nbsp;four <button>Share</button>five.<p>Six &lt;b&gt; &am seven
    <div id="adTop">Buy now!</div><ul><li>Eight<li>Nine</ul><table><tr><td>Ten<td>Eleven</table><script>if (a < b) write("</p>")</script>
    <form>Your name <input></form><!-- <p>No --><blockquote>Twelve</blockquote><footer>By me</footer></article>
    <section id="comments"><article class="comment"><p>Nice text, thank you.</p></article></section></main><aside>More</aside><footer>End"""
    assert text_of(spark, html) == "Low & slow\n\nOne two three four five.\n\nSix <b> &am seven\n\nEight\n\nNine\n\nTen\n\nEleven\n\nTwelve"


def test_odd_rows(spark):
    schema = "page_id long, html string, text int, _ string"
    assert fit_blocks(spark.createDataFrame([], schema)) == {} and extract_main_text(spark.createDataFrame([], schema), {}).count() == 0
    rows = [(1, None), (1, ""), (None, "only words"), (2, "a < b <p"), (3, "<p>x" * 20_000), (4, "<div>" * 5000 + "deep"), (5, "<a '" * 3), (6, "</p></div>y</li>")]
    out = extract_main_text(spark.createDataFrame([(*r, 7, "z") for r in rows], schema), {})
    assert out.columns == ["page_id", "html", "_", "text"]
    assert [r.text for r in out.collect()] == ["", "", "only words", "a < b", "\n\n".join("x" * 20_000), "deep", "", "y"]


def test_blocks_know_their_links():
    first, second = page_blocks("<ul><li><a href=x>All</a></li><li>Half <a>half</a></li></ul>")
    assert (first.linked, second.linked) == (3, 4) and first.element == "li"
