"""URL rules whose block decisions follow redirects and canonical links.

Every URL is a node; a page is linked with the address its canonical link names and with the target
of its redirect.  Addresses that lead to each other form a component.  A page that no rule names is
blocked if a blocked address is in its component and no allowed one is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackloss.llm.components import connected_components
from trackloss.llm.storage import stored
from trackloss.operators.joins import shuffled

#: (host and path prefix, verdict); a rule holds for the host and its subdomains.
RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ATTRIBUTE = r"(?is)\b{}\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))"


def host_of(url: Column) -> Column:
    """Lower-cased text between ``://`` and the path; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...]) -> Column:
    """Struct of the longest rule that fits and its verdict, else null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def normalised(url: Column) -> Column:
    """Address without scheme, fragment and campaign parameters: what leads to the same page."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^#]*?(\?[^#]*)", 1), r"(?<=[?&])utm_\w+=[^&]*&?", "")
    return F.concat(host_of(url), path_of(url), F.regexp_replace(query, r"[?&]+$", ""))


def _attribute(tag: Column, name: str) -> Column:
    found = [F.regexp_extract(tag, ATTRIBUTE.format(name), i) for i in (1, 2, 3)]
    return F.concat(*found)


def absolute(link: Column, page: Column) -> Column:
    """``link`` as found on ``page``, made absolute."""
    link = F.trim(F.replace(link, F.lit("&amp;"), F.lit("&")))
    origin = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*([^?#]*/)", 1)
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link) \
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link)) \
        .when(link.startswith("/"), F.concat(origin, link)) \
        .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), link))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` of canonical links and redirects in the head of each page."""
    head = F.regexp_replace(F.split("html", r"(?i)</head|<body", 2)[0], r"(?s)<!--.*?(?:-->|$)", "")
    tag = r"""(?i)<(?:link|meta)\b(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
    tags = pages.where("url is not null and html is not null").select(
        "url", F.explode(F.regexp_extract_all(head, F.lit(tag), F.lit(0))).alias("tag"))
    canonical = F.when(F.lower(_attribute(F.col("tag"), "rel")) == "canonical", _attribute(F.col("tag"), "href"))
    redirect = F.when(F.lower(_attribute(F.col("tag"), "http-equiv")) == "refresh", F.regexp_extract(
        _attribute(F.col("tag"), "content"), r"(?i)url\s*=\s*['\"]?([^'\"]+)", 1))
    return tags.select("url", F.coalesce(canonical, redirect).alias("link")).where("link <> ''") \
        .select("url", absolute(F.col("link"), F.col("url")).alias("target"))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """Verdict on every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id``, ``host``, ``path``, ``rule`` (null if none fits) and ``verdict``: that of the
    longest rule that fits, else ``block`` if the page shares a component with a blocked address and
    with no allowed one, else ``allow``.  A null url or one without ``://`` has an empty host and
    path, fits no rule and is allowed."""
    address = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                           F.when(F.col("url").contains("://"), F.xxhash64(normalised(F.col("url")))).alias("node"))
    judged = stored(address.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
                    .select("page_id", "host", "path", "node", "found.rule", "found.verdict"), "addresses")
    links = stored(page_links(pages), "page-links")
    node = lambda c: F.xxhash64(normalised(F.col(c)))
    members = connected_components(links.select(node("url").alias("a"), node("target").alias("b")))
    targets = links.select(node("target").alias("node"),
                           matching_rule(host_of(F.col("target")), path_of(F.col("target")), rules)["verdict"].alias("verdict"))
    # Pages under one normalised address are one node, linked or not.
    named = targets.union(judged.select("node", "verdict")).where("node is not null and verdict is not null").distinct()
    place = F.coalesce("component", "node").alias("component")
    decided = named.join(shuffled(members), "node", "left").select(place, "verdict").groupBy("component") \
        .agg(F.min("verdict").alias("inherited"))  # allow comes before block
    homes = judged.join(shuffled(members), "node", "left").select("page_id", "host", "path", "rule", "verdict", place)
    return homes.join(shuffled(decided), "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit("allow")).alias("verdict"))
