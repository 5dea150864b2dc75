"""Main texts of small pages, which are made up for the test."""

from sanitas.llm.extraction import extract_pages, main_text

LONG = "This story has many words, some commas, and goes on for a while, as stories do."


def test_article_without_what_surrounds_it():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class="with-sidebar">
    <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
    <article><header><h1>Tea &amp;  milk</h1></header><p>{LONG}<p>A&nbsp;<b>short</b> one<br>of 2 &lt; 3<aside>More: {LONG}</aside>
    <script>var a = "</p>";</script><!-- <p>no</p> --><form><p>Mail?</p></form><ul><li>First<li>Second</ul></article>
    <section id="comments"><p>{LONG}</p><p>{LONG} {LONG}</p></section><div class='ad'>{LONG}</div><footer>End</footer></body></html>"""
    assert main_text(page) == "\n\n".join(["Tea & milk", LONG, "A short one of 2 < 3", "First", "Second"])


def test_page_without_article_element():
    page = f"""<body><div id=menu><a href=1>{LONG}</a></div><div><div><h2>Head</h2><p>{LONG}</p><p>{LONG}</p><p>Short.</p></div>
    <div class="comments"><p>{LONG}</p></div></div><div><a href=2>One, two, three</a></div></body>"""
    assert main_text(page) == "\n\n".join(["Head", LONG, LONG, "Short."])


def test_wrapper_named_after_what_it_holds():
    for wrapper in ('class="content has-sidebar"', 'id="share-page"'):
        for article in ("article", "main", "div"):
            page = f"<body><div {wrapper}><{article}><p>{LONG}</p><p>{LONG}</p></{article}><div class=sidebar><p>{LONG}</p></div></div></body>"
            assert main_text(page) == f"{LONG}\n\n{LONG}", (wrapper, article)


def test_long_comments_do_not_replace_a_short_article():
    comments = f"<article class=comment-body><p>{LONG}</p></article>" * 9
    assert main_text(f"<body><div><p>{LONG}</p></div><div class=comments-area>{comments}</div></body>") == LONG


def test_headings_and_short_sections_beside_the_text():
    page = f"""<body><div><h1>Head</h1><div><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><section><p>The end.</p></section>
    <div><a href=1>One</a> <a href=2>Two</a></div></div></body>"""
    assert main_text(page) == "\n\n".join(["Head", LONG, LONG, LONG, "The end."])


def test_odd_pages(spark):
    rows = [(1, "u", None, 5), (2, None, "", 5), (3, "u", "plain  text", 5), (None, "u", "<p>open <b>bold", 5), (5, "u", "<nav>x</nav><script>y", 5),
            (6, "u", "<div>" * 3000 + "deep" + "</p></span>" * 99, 5), (7, "u", "a <3 b & c", 5), (1, "u", None, 5)]
    got = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert [r.text for r in got] == ["", "", "plain text", "open bold", "", "deep", "a <3 b & c", ""]
    assert all(r.n_chars == len(r.text) for r in got)
