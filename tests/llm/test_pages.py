"""Main text of made-up pages, and verdicts on made-up URLs."""

from __future__ import annotations

from duka.llm.page_text import extract_main_text, main_text, text_between_surges
from duka.llm.url_filter import judge_urls

LONG = "A long sentence about rivers, bridges and the people who cross them every day. "


def test_article_without_what_surrounds_it():
    page = f"""<html><head><title>no</title><style>p{{}}</style></head><body><nav><a href=x>menu</a></nav>
    <div class="cookie-notice">We use cookies</div><div class=ad>Buy &amp; save</div>
    <article><h1>Title &lt;1&gt;</h1><p>First\n <b>para</b>graph&#33;<p>Hi<br>there<div class="ad">Buy<div>more</div></div>
    <form>mail: <input></form><script>var t="</p>";</script><ul><li>one<li>two</ul>
    <section id="comments"><p>Great post</section></article>
    <aside>Also read</aside><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Title <1>\nFirst paragraph!\nHi\nthere\none\ntwo"


def test_pages_that_mark_no_article_keep_the_dense_lines():
    menu = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(8))
    assert main_text(f"<body>{menu}<div>{LONG * 3}</div><div>Short.</div><div>{LONG * 2}</div>{menu}</body>").split("\n") == [
        (LONG * 3).strip(), "Short.", (LONG * 2).strip()
    ]
    assert text_between_surges([0, 0, 0, 50, 2, 40, 0, 0, 0, 0], 20) == [(3, 6)]
    assert text_between_surges([], 0) == []


def test_one_huge_block_keeps_ordinary_paragraphs():
    paragraphs = [f"{i} {LONG * 4}".strip() for i in range(12)]
    blocks = [*paragraphs[:6], (LONG * 250).strip(), *paragraphs[6:]]
    menu = "".join(f"<div><a href=/{i}>Link {i}</a></div>" for i in range(8))
    assert main_text(f"<body>{menu}{''.join(f'<p>{b}</p>' for b in blocks)}{menu}</body>").split("\n") == blocks


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<p"), (4, "plain text"), (5, "<article>cut off <b>he"), (6, "<article></article>"), (7, "<p>" + "x " * 100_000)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, html string").selectExpr("*", "1 as text")).collect()}
    assert got[1] == got[2] == got[6] == "" and got[4] == "plain text" and got[5] == "cut off he" and len(got[7]) == 199_999


def test_longest_rule_decides_and_the_model_judges_the_rest(spark):
    urls = [None, "", "no scheme.com/", "http://A.Example.COM/en/x?y=://z", "http://www.example.com/en/", "http://example.com", "http://example.com/de/",
            "http://x.net/es/1", "http://net/fr/", "http://y.net/en/", "http://notexample.com/en/", "http://x.org#://a.com/", "a\nb://c.com/\nd"]
    rows = [(i, u, "clash") for i, u in enumerate(urls)]
    got = {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string")).collect()}
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(len(urls))] == [
        ("", "", None), ("", "", None), ("", "", None), ("a.example.com", "/en/x", "example.com/en/"), ("www.example.com", "/en/", "www.example.com/en/"),
        ("example.com", "", None), ("example.com", "/de/", "com/"), ("x.net", "/es/1", "net/es/"), ("net", "/fr/", "net/fr/"), ("y.net", "/en/", None),
        ("notexample.com", "/en/", "com/"), ("x.org", "", None), ("c.com", "/\nd", "com/"),
    ]
    assert {got[i].verdict for i in range(len(urls))} == {"allow", "block"}


def test_model_learns_how_blocked_urls_look(spark):
    rows = [(i, f"http://good.example/{i}") for i in range(200)] + [(i, f"http://bad.example/{i}/{i}/{i}?a={i}&b={i}&c=1") for i in range(200)]
    rows += [(1000, "http://other.example/7"), (1001, "http://other.example/7/7/7?a=1&b=2&c=3")]
    rules = (("good.example/", "allow"), ("bad.example/", "block"))
    got = {r.page_id: r.verdict for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules).filter("rule is null").collect()}
    assert got == {1000: "allow", 1001: "block"}


def test_suffixes_outside_the_sample_keep_their_own_share(spark):
    suffixes = [a + b for a in "bcdfghj" for b in "klmnpqr"]
    rules = [(f"{s}/x/", ("allow", "block")[i % 2]) for i, s in enumerate(suffixes)]
    rows = [(-1, f"http://a.{s}/x/{n}") for s in suffixes for n in range(100, 150)] + [(i, f"http://a.{s}/y/100") for i, s in enumerate(suffixes)]
    judged = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules=rules, most_labelled=20)
    got = {r.page_id: r.verdict for r in judged.filter("rule is null").collect()}
    assert got == {i: ("allow", "block")[i % 2] for i in range(len(suffixes))}


def test_no_pages_and_no_labels(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(none).count() == 0 and extract_main_text(none).count() == 0
    assert [r.verdict for r in judge_urls(spark.createDataFrame([(1, "http://a.org/")], "page_id long, url string")).collect()] == ["allow"]
