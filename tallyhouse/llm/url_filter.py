"""Filter pages by host and path rules, propagating blocks to URL aliases.

Redirects and canonical links indicate that two URLs serve the same page. Each connected component
of this link graph is a set of aliases. Blocking one URL blocks its whole component, except for URLs
that a rule explicitly allows.
"""

import re
from collections.abc import Iterator
from contextlib import suppress
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import apply_in_chunks
from tallyhouse.llm.markup import Tag, tokenize_html
from tallyhouse.llm.tables import broadcast_if_small, stored
from tallyhouse.llm.urls import normalize_url, extract_host, lower_ascii, extract_path
from tallyhouse.operators.components import component_roots
from tallyhouse.operators.lookup import lookup

_REFRESH_TARGET = re.compile(r"""[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""", re.IGNORECASE)


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and `blocked_alias` for each page.

    `rules` has a `verdict` (allow or block), a `host` and a `path`. A rule matches a `url` on its
    host or any subdomain by path prefix. The longest rule takes precedence, and allow wins ties. A
    matched page gets the rule's verdict. An unmatched page is allowed unless links connect it to a
    blocked URL. The lexicographically smallest such URL is its `blocked_alias`.

    Links come from the canonical and meta refresh tags in `html`, and from the crawler's
    `redirects` (`url` to `target`). They are undirected and may pass through URLs not in `pages`.

    A URL that is null or lacks `://` has an empty host and path, has no links, and is allowed. Null
    `html` yields no links. Duplicate rows are kept. A null rule path is treated as empty. Rules
    without a host or a valid verdict are ignored, as are other columns.
    """
    candidate_html = F.when(F.col("html").rlike("(?i)canonical|refresh"), F.col("html"))
    targets = apply_in_chunks(
        _extract_alias_urls, "array<string>", F.col("url"), candidate_html
    )
    pages = stored(pages.select("page_id", "url", targets.alias("targets")))
    links = pages.selectExpr("url", "explode(targets) AS target")
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    urls = pages.select("url").union(links.selectExpr("explode(array(url, target))"))
    rule_matches = stored(_match_rules(urls, rules))
    annotated_pages = lookup(
        pages.withColumn("node", normalize_url("url")), rule_matches, "url", "left"
    )
    annotated_pages = lookup(
        annotated_pages, _blocked_aliases(links, rule_matches), "node", "left"
    )
    inherited_verdict = F.when(F.col("alias").isNull(), "allow").otherwise("block")
    return annotated_pages.select(
        "page_id",
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        "rule",
        F.coalesce("verdict", inherited_verdict).alias("verdict"),
        F.when(F.col("rule").isNull(), F.col("alias")).alias("blocked_alias"),
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence `rule` and its `verdict` for each distinct matching `url`."""
    rules = rules.filter("host <> '' AND verdict IN ('allow', 'block')").select(
        lower_ascii("host").alias("domain"),
        F.expr("coalesce(path, '') AS prefix"),
        "verdict",
    )
    # Limit the suffixes generated per host: one with more labels than any rule can't match.
    (max_labels,) = rules.selectExpr(
        r"coalesce(max(size(split(domain, '\\.'))), 1)"
    ).first()
    domains = f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(host, '.', -n)))"
    urls = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    urls = urls.selectExpr("url", "path", f"explode({domains}) AS domain")
    rules = broadcast_if_small(rules, "64 + octet_length(domain || prefix)")
    matches = urls.join(rules, "domain").filter("startswith(path, prefix)")
    matches = matches.selectExpr("url", "domain || prefix AS rule", "verdict")
    best_match = F.expr(
        "max(struct(length(rule), verdict = 'allow', rule, verdict)) AS best"
    )
    return (
        matches.groupBy("url")
        .agg(best_match)
        .select("url", "best.rule", "best.verdict")
    )


def _blocked_aliases(links: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Map each `node` in a component with blocked URLs to the smallest of them, as `alias`."""
    edges = links.select(
        normalize_url("url").alias("one"), normalize_url("target").alias("other")
    )
    members = component_roots(edges.dropna(), "one", "other")
    members = members.union(members.selectExpr("root AS node", "root").distinct())
    blocked = rule_matches.filter("verdict = 'block'").select(
        normalize_url("url").alias("node"), "url"
    )
    blocked_roots = (
        lookup(blocked, members, "node")
        .groupBy("root")
        .agg(F.min("url").alias("alias"))
    )
    return lookup(members, blocked_roots, "root").drop("root")


def _extract_alias_urls(urls: pa.Array, pages: pa.Array) -> pa.Array:
    rows = zip(urls.to_pylist(), pages.to_pylist())
    aliases = [
        list(_declared_aliases(url, html)) if url and html else [] for url, html in rows
    ]
    return pa.array(aliases, pa.list_(pa.string()))


def _declared_aliases(url: str, html: str) -> Iterator[str]:
    """Yield the canonical and meta refresh URLs in the HTML head.

    The body is skipped because it may contain user-generated markup.
    """
    for tag in (token for token in tokenize_html(html) if isinstance(token, Tag)):
        if tag.name == "body":
            return
        attributes = tag.attributes
        # Skip URLs that can't be parsed.
        with suppress(ValueError):
            if tag.name == "base":
                url = urljoin(url, attributes.get("href", "").strip())
            elif (
                tag.name == "link"
                and "canonical" in attributes.get("rel", "").lower().split()
            ):
                yield urljoin(url, attributes.get("href", "").strip())
            elif (
                tag.name == "meta"
                and attributes.get("http-equiv", "").lower() == "refresh"
            ):
                if target := _REFRESH_TARGET.search(attributes.get("content", "")):
                    yield urljoin(url, target[1].strip())
