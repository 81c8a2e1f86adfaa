"""Judge URLs by many pattern rules while running few of them.

Every rule is filed under the rarest token that a matching URL must contain.
A URL fetches the rules filed under its own tokens, and only these run their
regular expressions. The longest matching rule decides.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text import read
from tidemark.session import cut_lineage

TOKEN = "[a-z0-9]+"
# Rules are broadcast up to this many (some 200 bytes each), and joined by a shuffle beyond.
MAX_BROADCAST_RULES = 100_000

# Verdict, host and beginning of the path. A rule covers subdomains of its host as well.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Patterns over host and path that tell spam, adult, gambling and advertising sites and pages without prose, each with a
# token that every match contains.
UNWANTED = [
    ("ads", r"(?:^|[./-])ads[./-]"),
    ("adult", r"^[^/]*\badult\b"),
    ("bets", r"^[^/]*\bbets\b"),
    ("cart", r"/cart(?:[/.]|$)"),
    ("casino", r"^[^/]*\bcasino\b"),
    ("login", r"/login(?:[/.]|$)"),
    ("pills", r"^[^/]*\bpills\b"),
    ("porn", r"^[^/]*\bporn\b"),
    ("spam", r"^[^/]*\bspam\b"),
]


def host(url: Column) -> Column:
    """Host in lower case (A-Z): after the first ``://`` up to a slash, question mark, hash or the end."""
    found = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s).*?://[^/?#]*([^?#]*)", 1)


def site_rules(rules: list[tuple[str, str, str]]) -> list[tuple]:
    """Rules as (rule, verdict, weight, pattern over host and path, tokens that any match contains)."""
    rows = []
    for verdict, site, start in rules:
        whole = re.findall(TOKEN, site) + re.findall(rf"(?<=/){TOKEN}(?=[^a-z0-9])", start.lower())
        pattern = rf"(?s)^(?:[^/]*\.)?{re.escape(site)}{re.escape(start)}.*"
        rows.append((site + start, verdict, len(site + start), pattern, whole))
    return rows


def pattern_rules(patterns: list[tuple[str, str]]) -> list[tuple]:
    """Blocking rules for any site, in any letter case; they weigh less than every site rule."""
    return [(None, "block", 0, f"(?i){pattern}", [token]) for token, pattern in patterns]


def judge_urls(pages: DataFrame, rules: list[tuple], default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages`` (url and other columns).

    The matching rule of the greatest weight gives ``rule`` and ``verdict``; of
    equals, the first by code point. URLs that nothing matches, NULL among
    them, have a NULL rule and the default verdict. Repeated rows stay.
    """
    spark = pages.sparkSession
    pages = pages.drop("host", "path", "rule", "verdict")
    split = pages.select("*", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    tokens = F.array_distinct(F.regexp_extract_all(F.lower(F.concat("host", "path")), F.lit(TOKEN), F.lit(0)))
    schema = "rule string, verdict string, weight int, pattern string, tokens array<string>"
    table = spark.createDataFrame(rules, schema).withColumn("n", F.monotonically_increasing_id())
    wanted = table.select(F.explode("tokens").alias("token")).distinct()
    use = split.select(F.explode(tokens).alias("token")).groupBy("token").count()
    use = wanted.join(use, "token", "left").select("token", F.coalesce("count", F.lit(0)).alias("urls"))
    filed = table.select("*", F.explode("tokens").alias("token")).join(use, "token").groupBy("n")
    filed = filed.agg(F.min(F.struct("urls", "token"))["token"].alias("token"))
    index = cut_lineage(table.join(filed, "n").select("token", "rule", "verdict", "weight", "pattern"))
    if len(rules) <= MAX_BROADCAST_RULES:
        index = F.broadcast(index)

    # Each row is numbered within the files it is read from, so that equal rows stay apart.
    rows = split.withColumn("_row", F.monotonically_increasing_id())
    fetched = rows.select("*", F.explode_outer(tokens).alias("token")).join(index, "token", "left")
    hit = F.rlike(F.concat("host", "path"), F.col("pattern"))
    choice = F.when(hit, F.struct((-F.col("weight")).alias("weight"), F.coalesce("rule", F.lit("")).alias("order"), "rule", "verdict"))
    carried = [F.first(F.col(f"`{c}`")).alias(c) for c in split.columns]
    best = fetched.groupBy("_row").agg(*carried, F.min(choice).alias("_best"))
    return best.select(
        *[f"`{c}`" for c in split.columns],
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl or keep every page, by its URL."""
    pages = read(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, site_rules(SITE_RULES) + pattern_rules(UNWANTED)).drop("url")
