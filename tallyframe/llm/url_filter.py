"""Block and allow decisions for URLs, carried over to redirect and canonical-link aliases.

Rules name a host and the start of a path.  A URL that no rule fits takes the
decision of its aliases: URLs that are one page by their own form (scheme,
fragment, tracking parameters, a closing slash), or that redirect or canonical
links join, over any number of steps.  All of it is DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.columns import unused_name
from tallyframe.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """``verdict`` for the host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


def host_of(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null if none does.

    ``rules`` is a short list that becomes part of the plan.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        value = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        found = F.when(fits, value).otherwise(found)
    return found


def page_key(url: Column) -> Column:
    """Hash of what identifies a page: host, path without closing slashes, query without tracking parameters."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(?:^|&)utm_[^&]*", ""), r"^&", "")
    return F.xxhash64(host_of(url), F.regexp_replace(path_of(url), r"/+$", ""), F.coalesce(query, F.lit("")))


def resolved(target: Column, url: Column) -> Column:
    """``target``, a link found on the page ``url``, as a full URL.

    Takes full links, and those relative to the scheme (``//host/a``), the host
    (``/a``), the page's folder (``a``, ``../a``) or the page itself (``?a``).
    """
    site = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    own, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)^[^?#]*(.*)$", 1)
    folder = F.concat(F.lit("/"), F.regexp_extract(path_of(url), r"(?s)^/(.*/)", 1))
    steps = F.split(F.when(own.startswith("/"), own).otherwise(F.concat(folder, own)), "/")

    def walk(path: Column, step: Column) -> Column:
        up = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", path).otherwise(F.concat(path, F.array(step)))

    path = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(own == "", F.concat(site, path_of(url), rest))
        .otherwise(F.concat(site, path, rest))
    )


def link_edges(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirect and canonical-link edges that stored pages declare: ``from_url``, ``to_url``.

    Reads the first canonical link and the first refresh of each page;
    relative targets are resolved against the page's URL.  Pages without a URL
    or with one that has no ``://`` declare nothing.
    """
    tag = F.regexp_extract(html, r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    canonical = F.regexp_extract(tag, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    redirect = F.regexp_extract(refresh, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", 1)
    targets = pages.select(F.col(url).alias("from_url"), F.explode(F.array(canonical, redirect)).alias("to"))
    targets = targets.where(F.col("from_url").contains("://") & (F.col("to") != ""))
    full = resolved(F.replace("to", F.lit("&amp;"), F.lit("&")), F.col("from_url"))
    return targets.select("from_url", full.alias("to_url")).where(F.col("to_url").contains("://"))


def judge_urls(urls: DataFrame, edges: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by`` to every row of ``urls``.

    ``edges`` (``from_url``, ``to_url``) joins aliases.  A URL's own longest
    rule decides (``rule``).  Else its aliases do (``alias``): one explicitly
    allowed alias allows it, otherwise one blocked alias blocks it.  Else it is
    allowed (``default``).  Null URLs and those without ``://`` have an empty
    host and path and no aliases.  Rows are never dropped or merged; columns of
    ``urls`` with the names above are replaced.
    """
    added = ("host", "path", "rule", "verdict", "decided_by")
    urls = urls.drop(*(c for c in added if c != url))
    fit, page, says = (unused_name(urls, name) for name in ("_fit", "_page", "_says"))
    host, path = host_of(F.col(url)), path_of(F.col(url))
    known = F.col(url).contains("://")
    judged = urls.withColumns({"host": host, "path": path}).withColumns(
        {fit: matching_rule(F.col("host"), F.col("path"), rules), page: F.when(known, page_key(F.col(url)))}
    )

    ends = edges.select(page_key(F.col("from_url")).alias("u"), page_key(F.col("to_url")).alias("v"))
    groups = connected_components(ends)
    targets = edges.select(F.col("to_url").alias("t")).select(
        page_key(F.col("t")).alias(page), matching_rule(host_of(F.col("t")), path_of(F.col("t")), rules).alias(fit)
    )
    opinions = (
        judged.select(page, fit)
        .unionByName(targets)
        .where(F.col(page).isNotNull() & F.col(fit).isNotNull())
        .groupBy(page)
        .agg(F.min(f"{fit}.verdict").alias(says))
    )
    # "allow" sorts before "block", so the smallest verdict of a group is its decision.
    member = F.coalesce("component", page).alias("_group")
    by_page = groups.withColumnRenamed("node", page)
    decided = opinions.join(by_page, page, "left").groupBy(member).agg(F.min(says).alias(says))
    pages = judged.select(page).where(F.col(page).isNotNull() & F.col(fit).isNull()).distinct()
    inherited = pages.join(by_page, page, "left").select(page, member).join(decided, "_group").select(page, says)

    own, alias = F.col(f"{fit}.verdict"), F.col(says)
    return judged.join(inherited, page, "left").select(
        *(F.col(f"`{c}`") for c in urls.columns if c not in added),
        "host",
        "path",
        F.col(f"{fit}.rule").alias("rule"),
        F.coalesce(own, alias, F.lit(ALLOW)).alias("verdict"),
        F.when(own.isNotNull(), "rule").when(alias.isNotNull(), "alias").otherwise("default").alias("decided_by"),
    )
