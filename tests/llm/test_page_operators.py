"""HTML extraction and URL filters on small made-up pages."""

from __future__ import annotations

from feedlens.llm import url_filters
from feedlens.llm.html_extraction import extract_text, main_text
from feedlens.llm.queries import judged_urls
from feedlens.llm.url_filters import judge_urls

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=x>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div id=main-text><h1>Head &amp; line</h1><p>A long first paragraph with
many   words in it, long enough to stand out.<p>Short.<form><input><button>Send</button></form><aside>More</aside>
<p>A long last paragraph with <b>many</b> words in it, long enough to stand out.</div>
<div class="comments"><p>A reader wrote a comment that is rather long as well, with many words.</p></div><footer>End</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == (
        "Head & line\n\nA long first paragraph with many words in it, long enough to stand out.\n\nShort.\n\n"
        "A long last paragraph with many words in it, long enough to stand out."
    )


def test_all_parts_of_an_article_without_a_tag_of_its_own():
    long = [f"Paragraph {k} has many words in it, long enough to stand out from the menu and from the small print." for k in range(10)]
    for first in (6, 9):
        parts = ["".join(f"<p>{p}</p>" for p in half) for half in (long[:first], long[first:])]
        page = f"<body><nav>Menu</nav><div><h1>Title</h1><section>{parts[0]}</section><section>{parts[1]}</section></div><footer>End</footer>"
        assert main_text(page) == "\n\n".join(["Title", *long])
    page = f"<body><div><a href=x>One</a></div><div><h1>Title</h1><p>By A</p><div>{parts[0]}</div></div>"
    assert main_text(page) == "\n\n".join(["Title", "By A", *long[:9]])


def test_marked_wrappers_of_the_article_are_read():
    text = "A long paragraph with many words in it, long enough to stand out from the rest of the page."
    advert, comment = '<div class="ad">Buy this now</div>', f'<div class="comments"><article><p>{text * 3}</p></article></div>'
    for mark in ("content has-sidebar", "no-sidebar", "page header-fixed", "with-ads"):
        for tag in ("article", "main", "div"):
            page = f'<body><div class="{mark}"><{tag}><p>{text}</p><p>Short.</p>{advert}</{tag}>{comment}</div>'
            assert main_text(page) == f"{text}\n\nShort."
    assert main_text(f'<body><div class="ad"><p>{text}</p></div><article><p>Short.</p></article>') == "Short."
    assert main_text(f'<body><div class="no-comments"><p>{text}</p></div>') == text


def test_text_after_a_bare_sign_and_all_parts_of_an_article_stay():
    assert main_text("<article><p>This costs <5 euro and more text follows") == "This costs <5 euro and more text follows"
    first, second = "The first part has many words in it. " * 9, "The second part has some words in it. " * 5
    page = f"<body><nav>Menu</nav><article><p>{first}</p></article><article><p>{second}</p></article><footer>End</footer></body>"
    assert main_text(page) == f"{first.strip()}\n\n{second.strip()}"


def test_a_long_page_is_read_whole():
    text = "word " * 400_000
    assert main_text(f"<article><p>{text}</p></article>") == text.strip()


def test_the_exact_join_removes_false_positives_of_a_long_list(spark, monkeypatch):
    """A million listed URLs in a filter made small on purpose: it stops most URLs, the join lets the others pass."""
    monkeypatch.setattr(url_filters, "BLOCKS", 1 << 11)
    listed = spark.range(1_000_000).selectExpr("concat('site', id, '.net/page/', id) as url")
    pages = spark.range(0, 2_000_000, 1000).selectExpr("id as page_id", "concat('http://www.site', id, '.net/page/', id, '.html') as url", "'x' as host", "'y' as entry")
    hashes = [listed.limit(0).union(pages.selectExpr("concat('other', page_id)")).select(*url_filters._hashes("url")).toPandas()]
    stopped = url_filters.maybe_listed(hashes[0].iloc[:, 0].to_numpy(), hashes[0].iloc[:, 1].to_numpy(), url_filters.bloom_filter(listed))
    assert stopped.mean() > 0.5
    got = {r["page_id"]: r["verdict"] for r in judge_urls(pages, listed, rules=()).collect()}
    assert got == {k: "block" if k < 1_000_000 else "allow" for k in range(0, 2_000_000, 1000)}


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (2, None, ""), (3, "u", "<p>cut <b"), (3, "u", "<p>cut <b")], "page_id long, url string, html string")
    assert sorted(r["text"] for r in extract_text(pages).collect()) == ["", "", "cut", "cut"]
    assert extract_text(pages.limit(0)).count() == 0


def test_longest_rule_then_the_list(spark):
    urls = [
        ("https://A.Example.org/en/12?x", "a.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/en/2#t", "example.org", "/en/2", "org/", "allow"),
        ("http://notexample.com/de/", "notexample.com", "/de/", "com/de/", "block"),
        ("http://www.bad.net/a.html", "www.bad.net", "/a.html", None, "block"),
        ("http://good.net/a", "good.net", "/a", None, "allow"),
        ("good.net/a", "", "", None, "allow"), (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(k, u[0]) for k, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([("bad.net/a",), (None,), ("bad.net/a",)], "url string")
    assert sorted(tuple(r) for r in judge_urls(pages, listed).collect()) == [(k, *u[1:]) for k, u in enumerate(urls)]
    assert judge_urls(pages.limit(0), listed.limit(0)).count() == 0


def test_unwanted_hosts_of_every_kind(spark, scratch):
    hosts = {
        "adserver.site.net": "block", "m.trackers.site.net": "block", "best-pharmacy.net": "block", "free-malware.net": "block", "bet365x.net": "block",
        "torrents.site.net": "block", "payday.site.net": "block", "alphabet.net": "allow", "essex.net": "allow", "news.site.net": "allow",
    }
    urls = [(k, f"https://{host}/ads/casino") for k, host in enumerate(hosts)]
    spark.createDataFrame(urls, "page_id long, url string").write.parquet(f"{scratch}/pages.parquet")
    assert {r["host"]: r["verdict"] for r in judged_urls(spark, scratch).collect()} == hosts
