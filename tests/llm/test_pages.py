"""Page text and URL verdicts on pages and addresses invented here."""
import re

from pitlake.llm.html_text import extract_text, main_text
from pitlake.llm.url_filter import judge_urls

PAGE = """<!doctype html><html><head><title>Not this</title><style>p {}</style></head><body class="home">
<header><p>Site name</p></header><nav><ul><li><a href="/a">Menu</a></ul></nav>
<div class="cookie-notice">We use cookies</div>
<article><h1>Tea&nbsp;&amp; cake</h1><p><b>A long first paragraph about
   tea, which is&#33; long enough to stand out.<br>Second line<p>Short.</p>
<div class="ad">Buy now</div><script>var t = "</p>";</script><ul><li>one<li>two</ul>
<section class="comments"><p>A reader comment that is long as well, and says very little about the tea.</p></section></article>
<aside>More</aside><form><label>Mail</label></form><footer>(c) nobody</footer></body></html>"""


def test_main_text():
    assert main_text(PAGE) == ("Tea & cake A long first paragraph about tea, which is! long enough to stand out. Second line "
                               "Short. one two")
    divs = "<div id=x><div>menu</div></div><div><h2>T</h2><p>Words that go on for quite a while here.</p><p>Bye</p></div>"
    assert main_text(divs).endswith("T Words that go on for quite a while here. Bye")
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain <b>te</b>xt") == "plain text"
    assert main_text("<![if x]><p>a<![endif]></p></b></div>") == "a"


def test_names_on_wrappers_of_the_main_text():
    post = "<h1>Tea</h1><p>Words about <b>te</b>a that go on for quite a while here.</p>"
    text = "Tea Words about tea that go on for quite a while here."
    remarks = "<div class='comments'><p>" + "A reader has much to say. " * 20 + "</p></div>"
    for name in ("content no-sidebar", "has-sidebar", "with-comments", "share-enabled"):
        for inside in (f"<article>{post}</article>", f"<main>{post}</main>", post):
            assert main_text(f"<p>Home</p><div class='{name}'>{inside}{remarks}</div>").removeprefix("Home ") == text
        assert main_text(f"<main><div class='{name}'>{post}</div>{remarks}</main>") == text
    assert main_text(f"<form><article>{post}</article><div class='ad'>{post * 3}</div></form>") == text
    assert main_text(f"<article>{post}{remarks}</article><div class='sidebar'><article>{post}</article></div>") == text


def test_ids_made_from_headings_and_several_articles():
    first = ("<article><h2 id='share-buybacks'>Share buybacks</h2><p>Words about shares that go on for quite a while here.</p>"
             "<section id='related-work'><h3 id='comments'>Comments</h3><p>Others wrote about it too.</p></section>"
             "<div id='comments-list'><p>Nice!</p></div></article>")
    text = "Share buybacks Words about shares that go on for quite a while here. Comments Others wrote about it too."
    assert main_text(first) == text
    assert main_text(f"<nav>x</nav>{first}<article><p>Short news.</p></article><p>(c)</p>") == f"{text} Short news."


def test_text_around_the_longest_part():
    body = "".join(f"<p>{n} paragraph of the body, which is much longer than all the rest of it.</p>" for n in ("First", "Second", "Third") * 5)
    text = " ".join(re.findall("<p>(.*?)</p>", body))
    menu = "<div><a href='/a'>Home</a> <a href='/b'>News</a> <a href='/c'>Everything else there is</a></div>"
    for page, want in ((f"<div><h1>Title</h1><p>Lead</p><div>{body}</div></div>", f"Title Lead {text}"),
                       (f"<div><section>{body}</section><section><p>The end.</p></section></div>", f"{text} The end."),
                       (f"<div><div>{body}</div><div><p>The end.</p></div></div>", f"{text} The end."),
                       (f"<div><h2>Title</h2>{menu}<div><h3>Part</h3></div><div>{body}</div></div>", None)):
        got = main_text(f"<body>{menu}{page}{menu}</body>")
        assert got == want if want else got.endswith(text) and "Part" in got


def test_extract_text_of_a_table(spark):
    rows = [(1, "u", PAGE, 0), (1, "u", PAGE, 0), (2, None, None, 0), (3, "v", "<p>long " + "word " * 50_000, 0)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = extract_text(table).collect()
    assert sorted((r.page_id, r.n_chars) for r in got) == [(1, len(main_text(PAGE)))] * 2 + [(2, 0), (3, 250_004)]
    assert extract_text(table.limit(0)).count() == 0


SITES = (("net/", "block"), ("a.net/en/", "allow"), ("a.com/de/", "block"))


def slow_verdict(url):
    host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", (url or "").partition("://")[2]).groups()
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(r), r, v) for r, v in SITES for h, _, p in [r.partition("/")] if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    if fits:
        return host, path, *max(fits)[1:]
    return host, path, None, "block" if re.search(r"(?i)(^|[^a-z0-9])bad-word([^a-z0-9]|$)", host + path) else "allow"


def test_verdicts_equal_running_every_rule(spark):
    urls = ["http://x.A.net/en/1", "http://a.net/EN/1", "https://b.net", "https://b.net/?q=1", "http://na.net/en/", "http://xa.com/de/",
            "http://a.com/de/x#y", "http://a.com/de", "http://a.com/de?x", "http://c.org/bad-word/", "http://bad-word.org", "http://c.org/?bad-word",
            "http://c.org/badword", "nothing", None, "", "://a.net/en/", "http://a.com:80/de/", "x://y://a.net/", "http://a.net/en/\n2"]
    table = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, host string")
    got = judge_urls(spark, table, SITES, ["bad-word"]).collect()
    assert len(got) == len(urls) + 1
    assert {r.page_id: tuple(r)[1:] for r in got} == {i: slow_verdict(u) for i, u in enumerate(urls)}
