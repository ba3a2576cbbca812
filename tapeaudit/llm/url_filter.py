"""Block or allow web pages by URL rules, and treat redirecting aliases alike."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeaudit.llm.components import connected_components
from tapeaudit.llm.storage import written

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)(\?[^#]*)?"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """struct(length, rule, verdict) of the longest rule that fits, or null.

    A rule is (``host/path``, verdict). It fits its host and all subdomains if the path
    starts with the rule's. Rules become part of the plan: keep them to some hundreds.
    """
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rest = rule.partition("/")
        in_host = (host == rule_host) | host.endswith("." + rule_host)
        found = F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(in_host & path.startswith(slash + rest), found))
    return F.array_max(F.array(*fits))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    default: str = "allow",
) -> DataFrame:
    """Decide for every page whether its URL is allowed or blocked.

    The longest fitting rule decides. Pages without one follow their aliases: URLs tied by
    canonical links and redirects (meta refresh) form connected components, and in a
    component one allowed URL allows all undecided ones; otherwise one blocked URL blocks
    them. What is left gets ``default``. Link targets count even if their page is not held.

    Returns page_id, host, path, rule (null if none fits), verdict and decided_by (rule,
    alias or default), one row per input row. Null URLs and those without ``://`` have an
    empty host and path and no aliases; null HTML has no links.
    """
    found = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    found = found.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = found.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("address", _address(F.col("url")))
    aliases = _alias_verdicts(_links(pages.select(F.col(url_col).alias("url"), F.col(html_col).alias("html"))), rules)
    return own.join(aliases, "address", "left").select(
        "page_id", "host", "path", "found.rule",
        F.coalesce("found.verdict", "alias_verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("found").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )


def _address(url: Column) -> Column:
    """A URL without scheme and fragment; null without a host."""
    host = host_of(url)
    return F.when(host != "", F.concat(host, path_of(url), F.regexp_extract(url, ADDRESS, 3)))


def _links(pages: DataFrame) -> DataFrame:
    """(url, target): canonical links and redirects of the pages, targets made absolute."""
    targets = F.array(*[F.regexp_extract("html", pattern, 1) for pattern in (CANONICAL, REFRESH)])
    links = pages.where("url like '%://%'").select("url", F.explode(targets).alias("target")).where("target <> ''")
    target, site = F.col("target"), F.concat(F.lit("http://"), host_of(F.col("url")))
    folder = F.regexp_replace(path_of(F.col("url")), "[^/]*$", "")
    absolute = (
        F.when(target.contains("://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )
    return links.select("url", absolute.alias("target"))


def _alias_verdicts(links: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(address, alias_verdict) of every linked address whose component has a verdict."""
    edges = links.select(_address(F.col("url")).alias("a"), _address(F.col("target")).alias("b"))
    members = written(connected_components(edges), "aliases")
    url = F.concat(F.lit("http://"), F.col("node"))
    verdict = matching_rule(host_of(url), path_of(url), rules)["verdict"]
    # "allow" sorts before "block": the smallest verdict of a component is the one that wins.
    verdicts = members.groupBy("component").agg(F.min(verdict).alias("alias_verdict")).where("alias_verdict is not null")
    return members.join(verdicts, "component").select(F.col("node").alias("address"), "alias_verdict")
