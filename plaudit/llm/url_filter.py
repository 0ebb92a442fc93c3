"""Allow or block pages by their URL and its aliases, using only DataFrame operations.

A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes
precedence, then the one with the longer host, then ``allow``. Redirects and canonical links mark two URLs as
aliases of the same page. Aliases form connected components, which also include uncrawled link targets.

A page that matches a rule gets that rule's verdict, so an explicit ``allow`` overrides a blocked alias. Any other
page is blocked if a rule blocks a URL in its component, and is allowed otherwise. An ``allow`` does not
propagate, because a blocked site could then unblock its mirrors by linking to an allowed site.

A URL that is null or lacks ``://`` has an empty host and path, no rule and no aliases. Alias matching ignores
the scheme and fragment. Each input page row produces one output row, and rules with a null field are ignored.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.components import connected_components
from plaudit.llm.relations import join_dimension
from plaudit.session import store

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched too, so that tags inside them are skipped.
_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref"""
_REFRESH_PATTERN = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl"""
_ATTRIBUTE_VALUE_PATTERN = r"""\s*=\s*["']?\s*([^"'\s#]*)"""


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of ``(verdict, host, path)`` tuples."""
    structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    named_structs = structs.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(named_structs))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_alias)`` for each ``(page_id, url, html)`` row.

    ``rules`` is a ``(verdict, host, path)`` table of any size. Canonical links and meta refresh redirects are
    extracted from the HTML, and ``redirects`` may add a crawler's ``(from_url, to_url)`` pairs. ``blocked_alias``
    is the smallest blocked URL in the page's component, and is set only for pages that have aliases.
    """
    url = F.coalesce("url", F.lit(""))
    parsed_pages = pages.select(
        "page_id",
        *_split_url(url),
        _normalize_url(url).alias("address"),
        _extract_alias_links("html").alias("links"),
    )
    parsed_pages = store(parsed_pages, "page-urls")

    links = parsed_pages.withColumn("link", F.explode("links"))
    edges = links.select(
        "address",
        _normalize_url(_resolve_url(F.col("link"), F.col("host"), F.col("path"))),
    )
    if redirects is not None:
        edges = edges.union(
            redirects.select(
                _normalize_url(F.col("from_url")), _normalize_url(F.col("to_url"))
            )
        )
    components = connected_components(edges)
    aliases = components.union(
        components.select("component", "component").distinct()
    ).toDF("address", "component")
    aliases = aliases.withColumn("place", F.substring_index("address", "?", 1))

    parsed_pages = parsed_pages.withColumn("place", F.concat("host", "path"))
    rule_matches = store(
        _match_best_rules(
            parsed_pages.select("place").union(aliases.select("place")), rules
        ),
        "ruled-urls",
    )
    blocked = join_dimension(
        aliases, rule_matches.filter(F.col("verdict") == BLOCK), "place"
    )
    blocked = store(
        blocked.groupBy("component").agg(F.min("address").alias("blocked_alias")),
        "blocked-classes",
    )
    blocked_aliases = store(
        join_dimension(aliases, blocked, "component").select(
            "address", "blocked_alias"
        ),
        "blocked-aliases",
    )

    verdict = F.coalesce(
        "verdict", F.when(F.col("blocked_alias").isNull(), ALLOW).otherwise(BLOCK)
    )
    enriched_pages = join_dimension(
        join_dimension(parsed_pages, rule_matches, "place", "left"),
        blocked_aliases,
        "address",
        "left",
    )
    return enriched_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "blocked_alias"
    )


def _ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _split_url(url: Column) -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and query, resolving dot segments. Return null if it has no host."""
    host, path = _split_url(url)

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.regexp_replace(F.substr(path, F.lit(2)), r"(^|/)\.\.?$", "$0/"), "/"
    )
    resolved_path = F.concat(
        F.lit("/"),
        F.array_join(
            F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
        ),
    )
    normalized_path = (
        F.when(path.rlike(r"/\.\.?(/|$)"), resolved_path)
        .when(path == "", "/")
        .otherwise(path)
    )
    return F.when(
        host != "",
        F.concat(host, normalized_path, F.regexp_extract(url, r"://[^?#]*([^#]*)", 1)),
    )


def _extract_alias_links(html: Column | str) -> Column:
    """Extract the unresolved targets of a page's canonical links and meta refresh redirects."""

    def extract_target(tag: Column) -> Column:
        raw_target = F.concat(
            *(
                F.regexp_extract(tag, pattern + _ATTRIBUTE_VALUE_PATTERN, 1)
                for pattern in (_CANONICAL_PATTERN, _REFRESH_PATTERN)
            )
        )
        return F.replace(raw_target, F.lit("&amp;"), F.lit("&"))

    return F.array_remove(
        F.transform(F.regexp_extract_all(html, F.lit(_TAG_PATTERN), 1), extract_target),
        "",
    )


def _resolve_url(link: Column, host: Column, path: Column) -> Column:
    """Resolve a link to an absolute URL, or return null if it has a scheme other than HTTP(S)."""
    base_url = F.concat(F.lit("://"), host)
    return (
        F.when(link.rlike("(?i)^https?://"), link)
        .when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(link.startswith("//"), F.concat(F.lit(":"), link))
        .when(link.startswith("/"), F.concat(base_url, link))
        .when(link.startswith("?"), F.concat(base_url, path, link))
        .otherwise(
            F.concat(
                base_url, F.regexp_extract(path, "(?s)^(.*)/", 1), F.lit("/"), link
            )
        )
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``(place, rule, verdict)`` with the best rule for each ``place`` (host and path) that has a match.

    Each URL is exploded into its parent domains, and then into the path prefixes that have the same length as
    a rule path for that domain. Both steps use equi-joins, regardless of how many rules a host has.
    """
    rules = rules.select(
        "verdict", _ascii_lower("host").alias("domain"), "path"
    ).dropna()
    rules = rules.filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != ""))
    verdicts = rules.groupBy(F.concat("domain", "path").alias("rule")).agg(
        F.min("verdict").alias("verdict")
    )
    prefix_lengths = store(
        rules.groupBy("domain").agg(F.collect_set(F.length("path")).alias("lengths")),
        "rule-lengths",
    )
    max_labels = (
        prefix_lengths.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    )

    host = F.substring_index("place", "/", 1)
    domains = F.array_distinct(
        F.array(*(F.substring_index(host, ".", -n) for n in range(1, max_labels + 1)))
    )
    path = F.substr("place", F.length(host) + 1)
    candidates = join_dimension(
        urls.select("place", path.alias("path"), F.explode(domains).alias("domain")),
        prefix_lengths,
        "domain",
    )
    prefixes = F.transform(
        "lengths", lambda length: F.concat("domain", F.left("path", length))
    )
    matches = join_dimension(
        candidates.withColumn("rule", F.explode(prefixes)),
        store(verdicts, "rules"),
        "rule",
    )
    best_match = F.max(
        F.struct(F.length("rule"), F.length("domain"), "rule", "verdict")
    ).alias("best")
    return (
        matches.groupBy("place")
        .agg(best_match)
        .select("place", "best.rule", "best.verdict")
    )
