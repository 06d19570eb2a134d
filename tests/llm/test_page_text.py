"""Main text of pages: markup rules, and runs that a host repeats against a plain search."""

from __future__ import annotations

import pytest

from tallyframe.llm.page_text import extract_text, page_blocks


def article(html):
    return [text for standing, text in page_blocks(html) if standing == 1]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<article><header><h1>A &amp; B</h1></header><p><b>one<br>two<p>three\n four</article>", ["A & B", "one two", "three four"]),
        ("<main>a<nav>b</nav><aside>c</aside><form>d</form><script>'</p>'</script>e<!-- f --></main>g", ["a", "e"]),
        ("<ARTICLE>x <SPAN CLASS='ad'>buy</SPAN>y<div class='user-comments'><article>z</article></div></ARTICLE>", ["x y"]),
        ("<header>no</header><div class=with-sidebar><article>yes &lt;b&gt; &#233;&copy</article></div>", ["yes <b> é©"]),
        ("<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>e</p>f", ["a", "b", "c", "d", "f"]),
        ("<article><a title='a > b' href=x>link</a>ed<div style='display: none'>x</div></article><footer>f</footer>", ["linked"]),
        ("<article>" + "<div>" * 5000 + "deep", ["deep"]),
    ],
)
def test_markup_tells_the_article_apart(html, expected):
    assert article(html) == expected


def story(k):
    return f"Story {k} tells what street{k} heard of town{k} and its river{k}.\nShort {k}."


def plain_page(k):
    # Made-up pages without an article element.
    menu = "<div>Home News Weather Sport Contact</div>"
    own = "".join(f"<div>{line}</div>" for line in story(k).split("\n"))
    return f"<html><body>{menu}{own}<div>All rights reserved by the example company, see page {k}.</div></body>"


def test_what_a_host_repeats_goes_where_markup_is_silent(spark):
    rows = [(k, "http://One.example/x" if k % 2 else "http://one.example?y", plain_page(k), "x") for k in range(40)]
    rows += [(100, "http://one.example/copy", plain_page(7), "x"), (101, "http://other.example", plain_page(3), "x")]
    rows += [(200, None, None, None), (201, "no host", "", None), (202, None, "<p>Loose words</p>", None)]
    rows += [(300, "http://one.example", "<article>" + "<p>All rights reserved by the example company</p>" * 50_000 + "</article>", "x")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, page string")
    found = {r.page_id: r.text for r in extract_text(df).collect()}
    assert len(found) == len(rows)
    for k in range(40):
        assert found[k] == story(k)
    assert found[100] == found[7]
    assert found[101].startswith("Home News") and found[101].count("\n") == 3  # alone on its host
    assert (found[200], found[201], found[202]) == ("", "", "Loose words")
    assert found[300].count("\n") == 49_999
    assert extract_text(df).columns == ["page_id", "url", "page", "text"]
    assert extract_text(df.limit(0)).count() == 0
