"""Article text of made-up web pages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from hrlake.llm.main_text import common_lines, main_text, text_lines

TEMPLATE = "<div>Home</div><div>All stories</div>{}<div>Imprint</div><div>Contact us</div>"


def texts(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {(r.page_id, r.url): r.text for r in main_text(pages).collect()}


def test_common_lines_equal_plain_dynamic_programming():
    def longest(a, b):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        return table[-1, -1]

    rng = random.Random(3)
    for _ in range(400):
        a, b = (np.array([rng.randrange(5) for _ in range(rng.randrange(12))], np.int64) for _ in "ab")
        for table in (1 << 28, 8):  # at once, and cut into small tables
            common = common_lines(a, b, table)
            rest = iter(b.tolist())
            assert common.sum() == longest(a, b)
            assert all(line in rest for line in a[common].tolist())


@pytest.mark.parametrize("html", ["<" * 10**5, '<a href="' * 10**5, "<!--" * 10**5, "<div>" * 10**5 + "</p>" * 10**5, "</x" * 10**5])
def test_broken_markup_of_any_length_is_read(html):
    text_lines(html)


def test_article_without_what_surrounds_it(spark):
    html = """<html><head><title>Bay</title><style>p{}</style></head><body class="has-sidebar"><header>The Daily</header>
      <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
      <article><header><h1>Tides &amp; moons</h1></header><p>One&nbsp;<b>bold</b>\n  word &lt; two<p>Next<br>line
      <script>var a = "</p>";</script><aside>Read also</aside><form>Your mail</form><!-- note --></p>
      <section id="comments"><p>First!</p></section></article><footer>&copy; us</footer></body></html>"""
    found = texts(spark, [(1, "http://a.example/x", html), (2, None, None), (3, "http://a.example/y", ""), (4, "http://[bad", "plain")])
    assert found == {
        (1, "http://a.example/x"): "Tides & moons\nOne bold word < two\nNext line",
        (2, None): "",
        (3, "http://a.example/y"): "",
        (4, "http://[bad"): "plain",
    }


def test_lines_shared_with_the_nearest_page_go(spark):
    def page(n, path, *body):
        return n, f"http://a.example/{path}", TEMPLATE.format("".join(f"<div>{b}</div>" for b in body))

    story = ("The harbour froze.", "Ships waited.", "Ice broke in March.")
    rows = [
        page(1, "news/1", *story),
        page(2, "news/2", "Elections were held.", "Turnout rose."),
        page(3, "shop/1", "Boots.", "Gloves."),
        (4, "http://b.example/alone", TEMPLATE.format("<div>One of a kind.</div>")),
    ]
    found = {n: text for (n, _), text in texts(spark, [*rows, rows[0]]).items()}
    assert found == {
        1: "\n".join(story),
        2: "Elections were held.\nTurnout rose.",
        3: "Boots.\nGloves.",
        4: "Home\nAll stories\nOne of a kind.\nImprint\nContact us",
    }


def test_declared_articles_are_compared_with_the_nearest_page(spark):
    def page(n, *articles):
        return n, f"http://a.example/news/{n}", "".join(f"<article><p>{'<p>'.join(lines)}</article>" for lines in articles)

    teaser = ("Win a boat", "Read the full story")
    rows = [
        page(1, ("The harbour froze.", "Ships waited.", "They said: ice!"), teaser),
        page(2, ("Elections were held.", "They said: ice!", "Turnout rose."), teaser),
        (3, "http://b.example/1", "<article>All there is</article>"),
        (4, "http://b.example/2", "<article>All there is</article>"),
        (5, "http://b.example/2", "<article>All there is</article><p>More stories"),
    ]
    assert [text for _, text in sorted(texts(spark, rows[:4]).items())] == [
        "The harbour froze.\nShips waited.\nThey said: ice!",
        "Elections were held.\nThey said: ice!\nTurnout rose.",
        "All there is",
        "All there is",
    ]
    found = main_text(spark.createDataFrame([*rows, rows[4]], "page_id long, url string, html string"))
    assert sorted(r.page_id for r in found.collect()) == [1, 2, 3, 4, 5, 5]


def test_empty_table_and_clashing_columns(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string, text string, host int, lines int")
    assert main_text(pages).columns == ["page_id", "url", "text", "n_chars"]
    assert main_text(pages).count() == 0
