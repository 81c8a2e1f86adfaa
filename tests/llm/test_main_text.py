"""Main texts of made-up pages, and the style tree against its definition."""

import math
from collections import Counter, defaultdict

from tidemark.llm import main_text

SCHEMA = "page_id long, url string, html string, site string"


def texts(spark, pages):
    rows = spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA)
    return {r["page_id"]: r["text"] for r in main_text.main_text(rows).collect()}


def text_of(html):
    return "\n".join(t for node, t in main_text.page_blocks(html) if node & 3 != main_text.NOISE)


def test_a_site_without_telling_markup_loses_what_it_repeats(spark):
    story = lambda n: "".join(f"<p>Page {n} says {n * k} in paragraph {k}.</p>" for k in range(1, 2 + n % 4))
    soup = lambda n: f"<div class=c1><div>Home</div><div>About us</div></div><div class=c2>{story(n)}</div><div class=c3><p>Call us on week {n % 2}.</p></div>"
    pages = [(n, f"http://Big.example/{n}", soup(n)) for n in range(60)] + [(99, "http://small.example/", soup(7))]
    found = texts(spark, pages)
    for n in range(60):
        assert found[n] == "\n".join(f"Page {n} says {n * k} in paragraph {k}." for k in range(1, 2 + n % 4))
    assert found[99].startswith("Home\nAbout us\nPage 7") and found[99].endswith("week 1.")  # one page tells nothing of its site


def test_articles_stay_whole_even_if_all_pages_are_copies(spark):
    page = "<nav><a href=/>Home</a></nav><article><h1>Same</h1><p>Every copy.<p>Every copy.</article><footer>Imprint</footer>"
    found = texts(spark, [(n, f"http://copies.example/{n}", page) for n in range(30)])
    assert set(found.values()) == {"Same\nEvery copy.\nEvery copy."}


def test_importance_follows_its_definition(spark):
    block = lambda name, texts: f"<div class={name}>" + "".join(f"<p>{t}</p>" for t in texts) + "</div>"
    html = [block("x", ["same"] * (n % 3 + 1)) + block("y", [f"t{n % 4}", f"u{n}"]) for n in range(12)]
    rows = spark.createDataFrame([(n, "", h, "s") for n, h in enumerate(html)], SCHEMA)
    found = {r["node"]: r["importance"] for r in main_text.style_tree(rows).collect()}
    layouts, contents, pages = defaultdict(Counter), defaultdict(Counter), Counter()
    for h in html:
        blocks = main_text.page_blocks(h)
        for node, n in Counter(node for node, _ in blocks).items():
            layouts[node][n] += 1
            pages[node] += 1
        for node, text in set(blocks):
            contents[node][text] += 1
    entropy = lambda counts, m: -sum(c / m * math.log(c / m, m) for c in counts)
    assert len(found) == 2
    for node, m in pages.items():
        recurring = [entropy([1] * n, n) * math.log(n, m) if n > 1 else 0 for n in contents[node].values()]
        content, variety = 1 - sum(recurring) / len(recurring), entropy(layouts[node].values(), m)
        assert math.isclose(found[node], 0.4 * content + 0.6 * (content + variety) / 2, abs_tol=1e-8)


def test_parts_named_as_noise_go():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
      <header><h1>Site</h1></header><div id="cookieNotice">We use cookies</div><form><input>Search <select><option>all</select></form>
      <main><div class="breadcrumbs">Home &gt; News</div><article class="post-7"><header><h2>Title &amp; more</h2></header>
      <p>One <a href="/x?a=1>2">link</a>,<br>a <b>bold\n word</b>.<span class="ad">Buy!</span> Done.<script>var t="</p>";</script>
      <ul><li>first<li>second</ul><table><tr><td>a</td><td>b</td></tr></table><div class="share-buttons">Share</div>
      </article><section class="comments"><article><p>Nice post!</p></article></section></main>
      <aside>Related</aside><div>Weather: 5&deg;</div><footer>&copy; Site</footer>"""
    assert text_of(page) == "Title & more\nOne link, a bold word. Done.\nfirst\nsecond\na b"


def test_odd_markup():
    cases = {
        None: "",
        "": "",
        "no markup &lt;at&gt; all &#128512; &bogus; &amp": "no markup <at> all \U0001f600 &bogus; &",
        "<p>a<!-- x > <p>hidden</p> -->b<!-->c": "abc",
        "<p>a<!-- never closed <p>b": "a",
        "<script>lost": "",
        "a < b and c > d": "a < b and c > d",
        "</div></p>x</b></article>": "x",
        "<ARTICLE><P>Upper</P></ARTICLE>outside": "Upper",
        "<form><article>wrapped</article></form>": "wrapped",
        '<p title="never closed>x</p><p>y</p>': "x\ny",
        "<p> </p><p>\t\n</p>": "",
        "<?xml version='1.0'?><![CDATA[x]]><p>y": "y",
    }
    for html, text in cases.items():
        assert text_of(html) == text, html
    for piece in ("<div>", "<b>", "</div>", '<a "', "<!--", "<", "&", "<p>x", "<li>", '<i class="ad">', "<div></b>"):
        text_of(piece * 100_000)  # ends soon


def test_every_row_has_a_text(spark):
    found = texts(spark, [(1, None, None), (2, None, ""), (None, "no scheme", "<p>x</p>"), (3, "http://h/", "<p>" + "long " * 200_000)])
    assert found[1] == found[2] == "" and found[None] == "x" and len(found[3]) == 999_999
    rows = spark.createDataFrame([(1, "http://h/", "<p>y</p>", "")] * 3, SCHEMA)
    assert [r["text"] for r in main_text.main_text(rows).collect()] == ["y"] * 3
    assert main_text.main_text(rows.limit(0)).collect() == []
