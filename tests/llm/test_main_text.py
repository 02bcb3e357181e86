"""Main text of pages. The pages are made up for the tests."""

from starledger.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p><article>x";</script></head>
<body class="home"><nav><ul><li>Menu</li></ul></nav><div class="cookie-notice">We <b>use</b></div><!-- <p>no</p> -->
<article><h1>Head &amp; &#233;line</h1><p><b>First
  part<br>second&nbsp;part<p>Next <a href="#">link</a>&hellip;</p><div class="ad-slot ad">Buy</div>
<aside>Side</aside><form>Name</form><ul><li>one<li>two</ul><section id="comments"><div>me too</div></section>
<div class="address">End</div></article><footer>&copy; x</footer></body></html>"""


def test_article_only():
    assert main_text(PAGE).split("\n\n") == ["Head & éline", "First part second part", "Next link…", "one", "two", "End"]


def test_pages_cut_anywhere():
    for end in range(0, len(PAGE), 7):
        assert "Menu" not in main_text(PAGE[:end]) and "Buy" not in main_text(PAGE[:end])


def test_without_article():
    assert main_text("<head><title>x</title><body><p>a</p>b<footer>c</footer>") == "a\n\nb"
    assert main_text(None) == main_text("") == ""


def test_names_around_the_article():
    body = "<nav>Menu</nav><p>Skip</p>{}<div class='sidebar'>Side</div><footer>c</footer>"
    article = "<article{}><h1>Head</h1><p>Some text</p><div class='ad'>Buy</div><article class='comment'>no</article></article>"
    comments = "<section id='comments'><article>A comment longer than the text</article></section>"
    for name in ("post has-sidebar", "page nav-open", "post social", "comments-open", "header-fixed"):
        named = f" class='{name}'"
        for page in (
            f"<html{named}><body{named}>" + body.format(article.format("") + comments),
            "<body>" + body.format(article.format(named) + comments),
            f"<body><div{named}>" + body.format(article.format("") + comments) + "</div>",
            f"<body><p>Skip</p><div{named}><div{named}>" + body.format(article.format(named) + comments) + "</div></div>",
            f"<body><main{named}>" + article.format(named) + comments + "</main>",
            f"<body><p>Skip</p><div{named}><h1>Head</h1><p>Some text</p><div class='ad'>Buy</div></div>",
        ):
            assert main_text(page) == "Head\n\nSome text", page
    teasers = "<p>The text of a page without article</p><div class='related'><article>One</article><article>Two</article></div>"
    assert main_text(teasers) == "The text of a page without article"


def test_sections_about_such_things_stay():
    parts = [
        "<section id='related-work'>One</section>", "<section id='header-files'>Two</section>", "<table class='social-security'><tr><td>Three</table>",
        "<section class='ad'>Buy</section>", "<div id='comments'>me too</div>", "<div class='wide related'>Read on</div>", "four<p/>five", "<svg/>six",
    ]
    assert main_text("<article>" + "".join(parts) + "</article>").split() == ["One", "Two", "Three", "four", "five", "six"]


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, "old"), (2, None, None, "old")], "page_id int, url string, html string, text string")
    rows = extract_main_text(pages).collect()
    assert [(r.page_id, r.url, len(r.text) > 9) for r in rows] == [(1, "u", True), (2, None, False), (2, None, False)]
    assert extract_main_text(pages.limit(0)).columns == ["page_id", "url", "text"]
