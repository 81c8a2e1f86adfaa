"""Extract the main text of web pages by what their sites repeat.

The element trees of all pages of a host are merged into one style tree: blocks
of text with the same path of elements, classes and ids are one node. A node's
importance comes from its contents and its presentation. Contents that recur on
the site's pages carry little information, so the entropy of their spread over
the pages counts against the node. Presentation counts in favour where the
markup calls the place an article, against where it calls it a menu, an advert
or the like, and where it says neither, by how much the layout varies. Nodes of
low importance are cut out of each page.
"""

from __future__ import annotations

import html as html_standard
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.llm.text import read, stored

# On fewer pages, what they share says nothing about the site.
LEAST_PAGES = 5
LEAST_IMPORTANCE = 0.5
CONTENT_WEIGHT = 0.4

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
SEPARATORS = frozenset("br td th".split())
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
SILENT = frozenset("audio button canvas datalist math noscript object select svg template video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

NOISE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Words in classes, ids and roles that name a place of a page.
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies dialog footer header login masthead menu modal nav navbar navigation newsletter notice popup promo related"
    " respond search share sidebar signup social sponsor sponsored subscribe".split()
)
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())

NOISE, UNNAMED, ARTICLE = range(3)

_TAG = re.compile(r"<(?:(/?)([a-zA-Z][^\s/>]*)([^>]*)>|!--|[!?/][^>]*>)")
_MARKS = re.compile(r"""(?:^|[\s"'])(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_COMMENT_END = re.compile(r"--!?>")
# Longer numbers in classes and ids tend to differ from page to page.
_NUMBER = re.compile("[0-9]{3,}")
_HUMP = re.compile(r"(?<=[a-z])(?=[A-Z])")


class _Steps(dict):
    """``(path, words)`` below a path for a tag and its attributes; emptied now and then to bound its memory."""

    def __missing__(self, key: tuple[int, str, str]) -> tuple[int, frozenset]:
        if len(self) > 200_000:
            self.clear()
        path, tag, attributes = key
        marks = " ".join(map("".join, _MARKS.findall(attributes)))
        names = [n for n in marks.split() if not n.lower().startswith(("has-", "with-", "no-", "is-"))]
        words = frozenset(w for n in names for w in re.split("[^a-z]+", _HUMP.sub("-", n).lower()))
        step = f"{path} {tag} {_NUMBER.sub('0', marks)}"
        self[key] = value = xxhash.xxh64_intdigest(step.encode("utf-8", "surrogatepass")), words
        return value


_steps = _Steps()


class _Page:
    """Blocks of a page: ``(path, noise, level, text)``; level 2 inside an article element, 1 inside what is named like one."""

    def __init__(self, html: str):
        self.blocks: list[tuple] = []
        self.texts: list[str] = []
        self.place = (0, False, 0)
        self.open: list[tuple] = [("", 0, False, 0, False)]  # tag, path, noise, level, silent
        self.counts: Counter = Counter()
        at, end = 0, html.rfind(">") + 1
        while found := _TAG.search(html, at, end):
            self.text(html[at : found.start()])
            closing, tag, attributes = found.groups()
            at = found.end()
            if tag is None:
                if found[0] == "<!--":
                    # "<!-->" and "<!--->" are whole comments
                    close = _COMMENT_END.search(html, at - 2)
                    at = close.end() if close else len(html)
                continue
            while attributes.count('"') % 2 and (quote := html.find('"', at)) >= 0 and (close := html.find(">", quote)) >= 0:
                attributes, at = attributes + html[at - 1 : close], close + 1
            tag = tag.lower()
            if closing:
                self.end(tag)
            elif tag in RAW:
                close = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
                at = close.start() if close else len(html)
            else:
                self.start(tag, attributes)
        self.text(html[at:])
        self.flush()

    def text(self, text: str) -> None:
        if text and not self.open[-1][4]:
            if not self.texts:
                if text.isspace():
                    return
                self.place = self.open[-1][1:4]
            self.texts.append(text)

    def flush(self) -> None:
        if self.texts:
            text = " ".join(html_standard.unescape("".join(self.texts)).split())
            if text:
                self.blocks.append((*self.place, text))
            self.texts = []

    def start(self, tag: str, attributes: str) -> None:
        block = tag in BLOCKS
        if block:
            self.flush()
            if self.counts["p"]:
                self.end("p")
            if tag in ("li", "dt", "dd", "tr") and self.open[-1][0] in ("li", "dt", "dd", "tr"):
                self.end(self.open[-1][0])
        elif tag in SEPARATORS:
            self.text(" ")
        if tag in VOID:
            return
        _, path, noise, level, silent = self.open[-1]
        below, words = _steps[path, tag, attributes] if block else (path, _steps[0, tag, attributes][1] if attributes else ())
        named = tag not in ("html", "body") and not NOISE_WORDS.isdisjoint(words)
        if block:
            if tag in ("article", "main") and noise == "form":
                noise = False  # some sites wrap whole pages in a form
            own = 2 if tag == "article" else 1 if tag == "main" or not ARTICLE_WORDS.isdisjoint(words) else 0
            heading = level and (tag == "header" or words & NOISE_WORDS == {"header"})  # of the article itself
            if not noise and (tag in NOISE_TAGS or named) and not heading:
                noise = "form" if tag == "form" else "other"
            self.open.append((tag, below, noise, max(level, own), silent))
        elif tag in SILENT or named or self.counts[tag]:
            self.open.append((tag, path, noise, level, silent or tag in SILENT or named))
        else:
            return
        self.counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag in BLOCKS:
            self.flush()
        elif tag in SEPARATORS:
            self.text(" ")
        if self.counts[tag]:
            closed = ""
            while closed != tag:
                closed = self.open.pop()[0]
                self.counts[closed] -= 1


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """``(node, text)`` of each block in page order. The last two bits of a node say what the markup calls its place.

    On a page that has an article element, or else a part named like one, all
    text outside of it counts as noise.
    """
    blocks = _Page(html).blocks if html else []
    level = max((b[2] for b in blocks if not b[1]), default=0)
    found = []
    for path, noise, own, text in blocks:
        place = NOISE if noise or own < level else ARTICLE if level else UNNAMED
        found.append(((path >> 3 << 2) | place, text))
    return found


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page and node, its number of blocks (the layout) and its different texts."""
    for batch in batches:
        rows = []
        for site, html in zip(batch["site"], batch["html"]):
            blocks = page_blocks(html)
            rows += [(site, node, True, n) for node, n in Counter(node for node, _ in blocks).items()]
            rows += [(site, node, False, xxhash.xxh64_intdigest(t.encode("utf-8", "surrogatepass")) >> 1) for node, t in set(blocks)]
        yield pd.DataFrame(rows, columns=["site", "node", "layout", "feature"])


def style_tree(pages: DataFrame) -> DataFrame:
    """``(site, node, pages, importance)`` for every node of the merged pages of each ``site``.

    ``content`` is 1 if no text of the node recurs on another page, and 0 if all
    pages have the same. ``variety`` is the entropy of the node's layouts. Both
    take the number of the node's pages as the base of the logarithm.
    """
    features = pages.select("site", "html").mapInPandas(_features, "site string, node long, layout boolean, feature long")
    n = F.col("n")
    counted = features.groupBy("site", "node", "layout", "feature").agg(F.count("*").alias("n"))
    nodes = counted.groupBy("site", "node").agg(
        F.sum(F.when(F.col("layout"), n)).alias("pages"),
        F.avg(F.when(~F.col("layout"), F.ln(n))).alias("recurring"),
        F.sum(F.when(F.col("layout"), n * F.ln(n))).alias("spread"),
    )
    base, enough = F.ln("pages"), F.col("pages") >= LEAST_PAGES
    content = F.when(enough, 1 - F.col("recurring") / base).otherwise(1.0)
    variety = F.when(enough, 1 - F.col("spread") / F.col("pages") / base).otherwise(0.0)
    place = F.col("node").bitwiseAND(3)
    presentation = F.when(place == ARTICLE, 1.0).when(place == NOISE, 0.0).otherwise((content + variety) / 2)
    importance = F.round(CONTENT_WEIGHT * content + (1 - CONTENT_WEIGHT) * presentation, 9)
    return nodes.select("site", "node", "pages", importance.alias("importance"))


@F.pandas_udf(StringType())
def _remaining_text(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, noise in batches:
        texts = []
        for html, nodes in zip(pages, noise):
            cut = set() if nodes is None else set(np.asarray(nodes).tolist())
            texts.append("\n".join(text for node, text in page_blocks(html) if node not in cut))
        yield pd.Series(texts, dtype=object)


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty without one."""
    return F.coalesce(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``: its blocks of some importance, one to a line.

    Character references are decoded and white space within a block becomes one
    space. A page without html or main text has an empty text. Pages without a
    host form one site. A site's unimportant nodes are listed for each of its
    pages; their number depends on its templates, not on its pages.
    """
    pages = pages.select("page_id", "url", "html", host(F.col("url")).alias("site"))
    noise = style_tree(pages).where(F.col("importance") < LEAST_IMPORTANCE).groupBy("site").agg(F.collect_list("node").alias("noise"))
    # Stored lists have a known size, so that Spark sends them to the pages if they are short.
    return pages.join(stored(noise, "main_text"), "site", "left").select("page_id", "url", _remaining_text("html", "noise").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all ``pages`` and its length."""
    return main_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
