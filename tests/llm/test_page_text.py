"""The main text of web pages."""

from __future__ import annotations

from patronage.llm import page_text

SCHEMA = "page_id long, url string, html string, text int, host int"


def _texts(spark, rows, **options):
    pages = spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA).repartition(3)
    found = page_text.extract_page_text(pages, **options).collect()
    assert all(r.n_chars == len(r.text) for r in found)
    return {(r.page_id, r.url): r.text for r in found}, len(found)


def test_subtrees_that_recur_on_a_host_go(spark):
    # Made-up pages without telling element names: a greeting on every page, one shared passage, one copied article.
    page = "<body><div>Welcome, <i>reader</i></div><div class=x7><p>Text number {0} is only here.</p><p>{1}</p></div></body>"
    rows = [(i, f"http://a.test/{i}", page.format(i, "More" * (i + 1))) for i in range(6)]
    rows += [(10 + i, f"http://A.test/copy{i}", page.format("of a copy", "The longest block of the copied article")) for i in range(6)]
    rows += [(20, "http://b.test/", page.format(20, "b"))]
    found, _ = _texts(spark, rows)
    assert found[3, "http://a.test/3"] == "Text number 3 is only here.\nMoreMoreMoreMore"
    assert found[12, "http://A.test/copy2"] == "Text number of a copy is only here.\nThe longest block of the copied article"
    assert found[20, "http://b.test/"] == "Welcome, reader\nText number 20 is only here.\nb"  # one page cannot tell


def test_passages_that_articles_share_stay(spark):
    page = "<nav>Home</nav><article><h1>T{0}</h1><p>Shared passage</p><div>Rate this</div><p>{0} longer words of its own</p></article>"
    found, _ = _texts(spark, [(i, f"http://a.test/{i}", page.format(i)) for i in range(8)])
    assert found[5, "http://a.test/5"] == "T5\nShared passage\n5 longer words of its own"


def test_one_page_is_judged_by_its_element_names(spark):
    html = """<!DOCTYPE html><html><head><title>No</title><script>var a = "</p><p>no";</script></head><body class="has-sidebar">
      <header>Site</header><div class="cookie-notice">We use</div><main><header><h1>A &amp;amp; B</h1></header>
      <p>One<br>two \n&nbsp; <b>three<p>Four &lt;p&gt;<ul><li>five<li>six</ul><!-- no --><aside>no</aside>
      <table><tr><td>a<td>b<tr><td>c</table><form>no <button>no</button></form><div id="comments"><p>no</div>
      <div hidden>no</div><div class="advertisement">no</div></p></main><div>outside</div><footer>no"""
    found, _ = _texts(spark, [(1, "http://a.test/", html)])
    assert found[1, "http://a.test/"] == "A &amp; B\nOne two three\nFour <p>\nfive\nsix\na b\nc"


def test_odd_pages_have_a_defined_text(spark):
    long = "<div>" * 20_000 + "<p>deep" + "<p>word " * 50_000
    rows = [
        (1, None, None), (1, None, None), (None, "", ""), (2, "no host", "plain text &lt"), (3, "http://a.test/", "<p>a</p></div></p><p>b"),
        (4, "http://a.test/", "<nav>only a menu</nav>"), (5, "http://a.test/", long), (6, "http://a.test/", "<script>never closed <p>x"),
    ]
    found, count = _texts(spark, rows)
    assert count == len(rows)
    assert found[1, None] == found[None, ""] == found[4, "http://a.test/"] == found[6, "http://a.test/"] == ""
    assert found[2, "no host"] == "plain text <" and found[3, "http://a.test/"] == "a\nb"
    assert found[5, "http://a.test/"] == "deep" + "\nword" * 50_000
    assert _texts(spark, []) == ({}, 0)
