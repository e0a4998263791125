import re
from html import unescape

from pyspark.sql import functions as F

from kassa.llm.pages import extract_main_text, learn_weights, main_region, read_page, score

SCHEMA = "page_id long, url string, html string, text string, seen string"

#: Made-up pages: one marks its main text, the other doesn't.
MARKED = """<!DOCTYPE html><html><head><title>A &amp; b</title><style>p{margin:0}</style></head><body class="has-sidebar">
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a><li><a href="/x">News and more</a></ul></nav>
<script>var t="</p>";</script><div class="%s">Buy now, %s</div><article><header><h1>Title&nbsp;one</h1></header>
<p>First <b>par</b>agraph<br>goes on, 2 &lt; 3.<p>Second   one<div class="ad-box">Offer</div><ul><li>a<li>b</ul>
<p hidden>secret</p><aside>By the way</aside></article><section id="comments"><article><p>%s</p></article></section>
<form>Sign up <input name="x"> today</form><footer>&copy; me</footer></body></html>"""
TEXT = "Title one\nFirst paragraph goes on, 2 < 3.\nSecond one\na\nb"


def table(spark, pages: list):
    return spark.createDataFrame([(i, None, p, "x", "y") for i, p in enumerate(pages)], SCHEMA).repartition(3)


def texts(df) -> list:
    return [r["text"] for r in df.orderBy("page_id").collect()]


def test_marked_and_unmarked_pages(spark):
    pages = [MARKED % ("zone-7", "cheap " * n, "I agree. " * 50) for n in range(12)]
    unmarked = MARKED.replace("<article><header>", "<div>").replace("</header>\n<p>First", "<p>First").replace(
        "</article><section", "</div><section") % ("zone-7", "cheap " * 99, "So do I. " * 500)
    assert texts(extract_main_text(table(spark, [*pages, unmarked]))) == [TEXT] * 13


def test_best_stretch_is_that_of_trying_all():
    costs = {"p": 0.5, "/p": 0.5, "div": 3.0, "/div": 2.5, "li": 2.0}
    for n in range(60):
        html = "".join(f"<{t}>{'w ' * (n * k % 7)}</{t}>" for k, t in enumerate(["div", "p", "p", "li", "div", "p", "li"]))
        items, _ = read_page(html)
        scores = [score(i, costs) for i in items]
        sums = [sum(scores[a:z]) for a in range(len(scores)) for z in range(a, len(scores) + 1)]
        first, last = main_region(items, costs)
        assert abs(sum(scores[first:last]) - max(sums)) < 1e-9


def test_awkward_pages(spark):
    odd = [None, "", "just words", "<p>never closed", "a < b and <b", "<!-- <p>gone</p>", "<script>x<p>y</p>", "<p>a</b></i>b</p>",
           "<p>" + "word " * 200_000 + "</p>", "<div>" * 3_000 + "deep" + "</div>" * 3_000, "<p title='a>b'>c</p>", "<a \"" * 9_000 + ">",
           "<p>a</p><p>a</p>", "<p>a</p><p>a</p>", "&lt;b&gt; &amp;amp; &#233; &am", "<form><h1>Framed</h1><p>text</p></form>"]
    pages = table(spark, odd)
    found = texts(extract_main_text(pages))
    assert found[:8] == ["", "", "just words", "never closed", "a < b and <b", "", "", "ab"]
    assert found[8] == " ".join(["word"] * 200_000)
    assert found[9:] == ["deep", "c", "", "a\na", "a\na", "<b> &amp; é &am", "Framed\ntext"]
    assert extract_main_text(pages).columns == ["page_id", "url", "html", "seen", "text"]
    assert extract_main_text(pages.where(F.lit(False))).count() == 0


def test_whole_articles_of_given_pages(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    costs, outside = learn_weights(pages)
    assert costs["article"] > 20 > 1 > costs["p"] and "ad" in outside
    for row in extract_main_text(pages).collect():
        article = re.search("<article>(.*)</article>", row["html"], re.S)[1]
        blocks = [unescape(re.sub("<[^>]*>", "", b)) for b in re.split("</?(?:h1|p)>", article)]
        assert row["text"] == "\n".join(" ".join(b.split()) for b in blocks if b.split())
