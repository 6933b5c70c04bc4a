"""URL filters: allow and block rules, carried over to the aliases of a page.

Pages that redirect to each other or name the same canonical page are one page under several
addresses. A verdict on one address then holds for the others.
"""

from __future__ import annotations

from html import unescape
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.components import connected_components
from playpulse.llm.tables import WorkTables

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_BASE = r"(?is)<base\b[^>]*\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty without ``://`` or for null."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """The path of an address, without query and fragment; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _full_address(url: str, base: str, target: str) -> str | None:
    try:
        return urljoin(urljoin(url, unescape(base)), unescape(target))
    except ValueError:
        return None


def resolve(url: Column, base: Column, target: Column) -> Column:
    """The full addresses of targets as a browser finds them; null for what is no address."""

    @F.pandas_udf("string")
    def resolved(urls: pd.Series, bases: pd.Series, targets: pd.Series) -> pd.Series:
        return pd.Series([_full_address(*row) for row in zip(urls, bases, targets, strict=True)], dtype=object)

    return resolved(url, base, target)


def page_links(pages: DataFrame) -> DataFrame:
    """``(from_url, to_url)``: the canonical link and the refresh target that ``pages(url, html)`` name.

    Relative targets are resolved against the page's address, or the base that the page names;
    HTML entities in them are decoded.
    """
    canonical = F.regexp_extract(F.regexp_extract("html", _LINK, 0), r"(?is)\bhref\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    refresh = F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), r"(?is)\burl\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
    base = F.regexp_extract("html", _BASE, 1)
    rows = pages.where(F.col("url").contains("://")).select("url", base.alias("base"), F.explode(F.array(canonical, refresh)).alias("to"))
    links = rows.where("to <> ''").select(F.col("url").alias("from_url"), resolve(F.col("url"), F.col("base"), F.col("to")).alias("to_url"))
    return links.where(F.col("to_url").contains("://"))


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, verdict)`` for the distinct ``addresses(host, path)`` that a rule fits.

    A rule ``(host, path, verdict)`` fits its host and all subdomains if the path starts with
    the rule's. The longest rule wins, of equal ones an allow rule. The addresses are joined
    with the rules by each ending of their host, so any number of rules is looked up by key.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("ending"), F.col("path").alias("start"), "verdict")
    fitting = addresses.distinct().withColumn("ending", F.explode(endings)).join(rules, "ending")
    fitting = fitting.where(F.expr("startswith(path, start)"))
    rule = F.concat("ending", "start")
    best = F.max(F.struct(F.length(rule), (F.col("verdict") == "allow").alias("allows"), rule.alias("rule"), "verdict"))
    return fitting.groupBy("host", "path").agg(best.alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, url, host, path, rule, verdict)`` for every row of ``pages(page_id, url, html)``.

    The page's own rule decides. Without one, the page is allowed if a rule allows any of its
    aliases, else blocked if a rule blocks one, else allowed. Aliases are the addresses that a
    chain of canonical links, refresh targets and known ``redirects(from_url, to_url)`` joins,
    whether the corpus holds them or not. Addresses that differ only in scheme, fragment or
    the case of the host are the same. Null addresses and those without ``://`` have an empty
    host, no rule and no alias, and are allowed.
    """
    work = WorkTables(spark, "url-filter")
    links = page_links(pages)
    if redirects is not None:
        links = links.unionByName(redirects.select("from_url", "to_url"))
    links = work.save(links.where("from_url is not null and to_url is not null").distinct(), "links")
    known = pages.select("url").unionByName(links.select(F.explode(F.array("from_url", "to_url")).alias("url")))
    addresses = known.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host <> ''")
    matched = work.save(match_rules(addresses, rules), "matched")

    groups = connected_components(spark, links.select(_page(F.col("from_url")).alias("a"), _page(F.col("to_url")).alias("b")))
    groups = work.save(groups, "groups")
    ends = links.select(F.explode(F.array("from_url", "to_url")).alias("url"))
    ends = ends.select(_page(F.col("url")).alias("node"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = ends.distinct().join(matched, ["host", "path"]).join(groups, "node").groupBy("component")
    judged = groups.join(judged.agg(F.min("verdict").alias("by_alias")), "component").select("node", "by_alias")

    url = F.col("url")
    rows = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"), _page(url).alias("node"))
    rows = rows.join(matched, ["host", "path"], "left").join(work.save(judged, "judged"), "node", "left")
    verdict = F.coalesce("verdict", "by_alias", F.lit("allow"))
    return rows.select("page_id", "url", "host", "path", "rule", verdict.alias("verdict"))


def _page(url: Column) -> Column:
    """What names the page an address leads to: host, path and query."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))
