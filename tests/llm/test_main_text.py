import pytest

from blotter.llm.main_text import main_text, with_main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">A</a></li></ul></nav><!-- <p>x</p> --><div class="ad">Buy</div>
<div id="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p><b>One
 two.<br><p>Three&nbsp;four <a href='>'>five</a></p><form><input name=q>Ask</form>
<section class="comments"><p>First!</p></section></article><aside>More</aside><footer>&copy; me"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (PAGE, "A & B\nOne two.\nThree four five"),
        (None, ""),
        ("", ""),
        ("just text", "just text"),
        ("<p>a</p><div>b<span>c</span></div><p hidden>d</p>", "a\nbc"),
        ("<main><p>in</main><p>out", "in"),
        ("<article><header><h1>Title</h1></header>x</article><article class=comment>y</article>", "Title\nx"),
        ("<article>a &lt;b&gt; &#233; c</article>", "a <b> é c"),
        ("<nav>only a menu", ""),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


def test_rows_stay(spark):
    df = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (None, None, None)], "page_id long, html string, text string")
    assert sorted(r.text for r in with_main_text(df).collect()) == ["", "a", "a"]
