"""URL filtering with many pattern rules, each indexed by its rarest literal token.

A rule can only match a URL that holds all of the rule's literal tokens. So each
rule is filed under the one token that the fewest URLs hold; a URL's tokens
fetch the few rules filed under them, and only those run their regular
expressions. The index is a constant inside the plan: URLs are judged row by
row without a shuffle, however often a host or URL repeats.
"""

from __future__ import annotations

import json
import re
import string
import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainscope.sources import tables

UPPER, LOWER = string.ascii_uppercase, string.ascii_lowercase
NOT_TOKEN = "[^0-9a-z]+"


@dataclass(frozen=True)
class UrlRule:
    """A regular expression over host and path, e.g. ``www.example.org/en/1``.

    ``literals`` are lower-case tokens (runs of letters and digits) that every
    matching URL holds as whole tokens; a rule without any runs on every URL. ``site`` rules
    outrank the others, and the longest ``name`` wins among them.
    """

    name: str
    verdict: str
    pattern: str
    literals: tuple[str, ...]
    site: bool = False


def site_rule(place: str, verdict: str) -> UrlRule:
    """A rule for a host, its subdomains and all paths that start like the given one, e.g. ``example.org/es/``."""
    host, _, path = place.partition("/")
    whole = re.findall("[0-9a-z]+", host.lower()) + re.findall("([0-9a-z]+)[^0-9a-z]", f"/{path}".lower())
    return UrlRule(place, verdict, rf"^(?:[^/]*\.)?{re.escape(host.lower())}/{re.escape(path)}", tuple(whole), True)


#: Pages that carry no prose: account and shop forms, listings, and downloads.
PAGE_RULES = (
    *(UrlRule(f"page {w}", "block", rf"(?i)/{w}(?:[/.]|$)", (w,))
      for w in ("login", "logout", "signin", "signup", "register", "cart", "checkout", "search", "sitemap")),
    *(UrlRule(f"file {w}", "block", rf"(?i)\.{w}$", (w,))
      for w in ("zip", "gz", "exe", "iso", "apk", "mp3", "mp4", "jpg", "jpeg", "png", "gif", "css", "js")),
)
SITE_RULES = (
    site_rule("org/", "allow"), site_rule("example.org/es/", "block"), site_rule("example.org/en/1", "block"),
    site_rule("com/fr/", "allow"), site_rule("com/de/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for a null or a URL without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(whole, parts, 1), UPPER, LOWER), F.regexp_extract(whole, parts, 2)


def url_tokens(address: Column) -> Column:
    return F.array_distinct(F.split(F.translate(address, UPPER, LOWER), NOT_TOKEN))


def token_counts(urls: DataFrame, url: str, tokens: set[str]) -> dict[str, int]:
    """How many URLs hold each of the given tokens."""
    address = F.concat(*host_and_path(F.col(url)))
    found = (urls.select(F.explode(url_tokens(address)).alias("token"))
             .filter(F.col("token").isin(sorted(tokens))).groupBy("token").count())
    return {r["token"]: r["count"] for r in found.collect()}


def rule_index(rules: tuple[UrlRule, ...], counts: dict[str, int]) -> tuple[list[list[dict]], list[dict]]:
    """Hash buckets of rules filed under their rarest token, and the rules without a literal token."""
    buckets: list[list[dict]] = [[] for _ in range(max(1, len(rules)))]
    always = []
    for r in rules:
        entry = {"token": "", "length": len(r.name), "name": r.name, "verdict": r.verdict, "pattern": r.pattern,
                 "site": r.site}
        if not r.literals:
            always.append(entry)
            continue
        entry["token"] = min(r.literals, key=lambda t: (counts.get(t, 0), t))
        buckets[zlib.crc32(entry["token"].encode()) % len(buckets)].append(entry)
    return buckets, always


def filter_urls(urls: DataFrame, url: str = "url", rules: tuple[UrlRule, ...] = SITE_RULES + PAGE_RULES,
                default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``page_rule`` to every row.

    ``rule`` is the longest matching site rule (of equally long ones the last by
    name) and decides the verdict. Otherwise a matching page rule does, otherwise
    ``default``. A null URL, or one without ``://``, has an empty host and path.
    Columns of these names in the input are replaced.
    """
    counts = token_counts(urls, url, {t for r in rules for t in r.literals})
    buckets, always = rule_index(rules, counts)
    entry = "struct<token:string,length:int,name:string,verdict:string,pattern:string,site:boolean>"
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<array<{entry}>>")
    general = F.from_json(F.lit(json.dumps(always)), f"array<{entry}>")
    host, path = host_and_path(F.col(url))
    address = F.concat(host, path)

    def filed(token: Column) -> Column:
        bucket = F.element_at(index, F.pmod(F.crc32(token.cast("binary")), F.lit(len(buckets))).cast("int") + 1)
        return F.filter(bucket, lambda e: e["token"] == token)

    candidates = F.concat(F.flatten(F.transform(url_tokens(address), filed)), general)
    matches = F.filter(candidates, lambda e: F.regexp_like(address, e["pattern"]))

    def best(site: bool) -> Column:
        return F.array_max(F.transform(F.filter(F.col("_matches"), lambda e: e["site"] == F.lit(site)),
                                       lambda e: F.struct(e["length"], e["name"], e["verdict"])))

    return (urls.withColumns({"_matches": matches, "host": host, "path": path})
            .withColumns({"_site": best(True), "_page": best(False)})
            .withColumns({"rule": F.col("_site.name"), "page_rule": F.col("_page.name"),
                          "verdict": F.coalesce(F.col("_site.verdict"), F.col("_page.verdict"), F.lit(default))})
            .drop("_matches", "_site", "_page"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep or block by their URL alone."""
    pages = tables.read_table(spark, data_dir, "pages", ["page_id", "url"])
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "page_rule")
