"""Main text of pages. All pages are made up for the test, broken markup included."""

import pytest

from panelspark.llm import pages


def page(body):
    return f'<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body class="sidebar">{body}'


CASES = {
    "<nav><ul><li>Home</ul></nav><article><h1>Head</h1><p>a <b>b</b>c<br>d\n e</p></article><footer>f</footer>": "Head\na bc d e",
    '<article><p>one<script>var t="</p>";</script><!-- <p>no</p> --> two<p>&lt;p&gt; &amp &eacute;&#233;&nbsp;x</article>': "one two\n<p> & éé x",
    '<div class="ad">buy</div><article><header><h2>H</h2></header><p>t</p><section class="comments"><article>c</article></section><form>f</form></article>': "H\nt",
    '<form id=all><main><p title="a > b">in a form</p></main><p>other</p></form>': "in a form",
    "<article><p>never closed <b>bold": "never closed bold",
    "<article>a < b <": "a < b <",
    "<article></article><nav>menu</nav>": "",
    "<article>cut <a href=": "cut",
}


@pytest.mark.parametrize("body", CASES)
def test_declared_articles(spark, body):
    assert "\n".join(b.text for b in pages.blocks(page(body)) if b.role == pages.ARTICLE) == CASES[body]


def test_other_pages_of_the_host_tell_the_frame(spark):
    frame = "<div><p>Welcome to our little site about birds</p><p>Home News Shop</p></div>"
    own = {i: f"Story number {i} tells of things that only page {i} knows about" for i in range(4)}
    rows = [(i, f"https://u@Birds.example:80/{i}", page(f"{frame}<div><p>{text}</p></div><div>all rights reserved</div>"), "x") for i, text in own.items()]
    rows += [(8, "http://other.example/", page(frame), "x"), (9, None, None, "x"), (None, "", "", "x"), (10, "no address", "plain", "x"), rows[0]]
    rows += [(11, "http://long.example/", page("<article>" + "<p>again and again</p>" * 20_000), "x")]
    # Two pages with one article keep it.
    rows += [(i, "http://birds.example/copy", page("<article>A copied article is an article on both of its pages</article>"), "x") for i in (12, 13)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, host string").repartition(4)
    found = pages.main_text(df).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert {i: texts[i] for i in own} == own
    assert texts[8] == "Welcome to our little site about birds\nHome News Shop" and texts[9] == texts[None] == "" and texts[10] == "plain"
    assert texts[11].count("\n") == 19_999 and texts[12] == texts[13] != ""
    assert pages.main_text(df.limit(0)).count() == 0
