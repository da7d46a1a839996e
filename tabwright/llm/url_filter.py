"""Apply allow and block rules to URLs, propagating blocks to each page's aliases.

Two URLs are aliases if they are connected by redirects or canonical links, in either direction. A
URL that matches a rule gets that rule's verdict, so an explicit allow is never overridden. Any other
URL is blocked if a rule blocks one of its aliases, and allowed otherwise.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    unhex,
    when,
)

from tabwright.functions.columns import column
from tabwright.llm.components import connected_components
from tabwright.sources.workspace import materialize, staging

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)([^#]*)"
# Match comments and scripts without capturing them, so that tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*)>)"
)
_CANONICAL = (
    r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?([^"'\s]+)"""
)
_REFRESH = r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b).*?\burl\s*=\s*["']?([^"'\s]+)"""


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Classify each page, returning ``key``, host, path, rule, verdict and blocked_alias.

    See :func:`match_rules` for the ``rules`` schema. ``links`` holds absolute ``source`` and
    ``target`` URLs, such as crawler redirects or the output of :func:`extract_declared_links`; they
    need not appear in ``pages``. URLs that differ only in scheme or fragment are the same node.
    blocked_alias is the URL from which a page inherits its block.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Duplicate rows
    are removed.
    """
    urls = pages.select(column(key).alias("key"), column(url).alias("url"))
    with_rules = match_rules(urls, rules).withColumn("node", _node("url"))
    with_aliases = with_rules.join(_find_blocked_nodes(links, rules), "node", "left")
    blocked_alias = when(col("action").isNull(), col("blocked_alias"))
    fallback_verdict = when(blocked_alias.isNull(), "allow").otherwise("block")
    return with_aliases.select(
        col("key").alias(key),
        _host("url").alias("host"),
        _path("url").alias("path"),
        "rule",
        coalesce("action", fallback_verdict).alias("verdict"),
        blocked_alias.alias("blocked_alias"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Deduplicate rows and add the longest ``rule`` matching each ``url``, with its ``action``.

    ``rules`` has host, path and action (``allow`` or ``block``) columns. A rule matches URLs on its
    host or any subdomain whose path starts with the rule's path. Ties on length go to ``allow``.
    Rules with a null field are ignored. Both joins are equi-joins, so large rule sets scale.
    """
    rules = rules.dropna(subset=["host", "path", "action"]).select(
        _ascii_lower(col("host")).alias("domain"), col("path").alias("prefix"), "action"
    )
    prefix_lengths = rules.select("domain", length("prefix").alias("length")).distinct()
    max_labels = rules.agg(F.max(_n_labels("domain"))).first()[0] or 1

    with_host = urls.select(struct("*").alias("row"), _host("url").alias("host"))
    depths = sequence(lit(1), least(_n_labels("host"), lit(max_labels)))
    candidates = (
        with_host.withColumn("depth", explode(depths))
        .withColumn("domain", expr("substring_index(host, '.', -depth)"))
        .join(prefix_lengths, "domain", "left")
        .withColumn("prefix", left(_path("row.url"), "length"))
        .join(
            rules.withColumn("rule", concat("domain", "prefix")),
            ["domain", "prefix"],
            "left",
        )
    )
    precedence = struct(length("rule"), col("action") == "allow", "rule", "action")
    best_matches = candidates.groupBy("row").agg(F.max(precedence).alias("best"))
    return best_matches.select("row.*", "best.rule", "best.action")


def extract_declared_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract the ``source`` and absolute ``target`` of each canonical link and meta refresh."""
    tags = array_remove(regexp_extract_all(column(html), lit(_LINK_OR_META)), "")
    page_tags = pages.select(column(url).alias("source"), explode(tags).alias("tag"))
    raw_href = concat(
        regexp_extract("tag", _CANONICAL, 1), regexp_extract("tag", _REFRESH, 1)
    )
    links = page_tags.select(
        "source", replace(raw_href, lit("&amp;"), lit("&")).alias("href")
    )
    return links.where("href <> ''").select(
        "source", _resolve_url("source", "href").alias("target")
    )


def _find_blocked_nodes(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each node whose connected component has a blocked URL, with the smallest such URL."""
    with staging(links.sparkSession, "aliases") as stage:
        links = stage(links.select("source", "target"))
        components = connected_components(
            links.select(_node("source"), _node("target"))
        )
        endpoints = links.select(explode(array("source", "target")).alias("url"))
        members = stage(
            match_rules(endpoints, rules)
            .withColumn("node", _node("url"))
            .join(components, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        blocked_by_component = members.where("action = 'block'").groupBy("component")
        blocked_aliases = stage(
            blocked_by_component.agg(F.min("url").alias("blocked_alias"))
        )
        blocked_nodes = members.join(blocked_aliases, "component").select(
            "node", "blocked_alias"
        )
        return materialize(blocked_nodes.distinct(), "blocked-aliases")


def _resolve_url(base: str, href: str) -> Column:
    """Resolve ``href`` against the ``base`` URL to get an absolute URL."""
    link = col(href)
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = regexp_extract(_path(base), r"(?s)^(.*)/", 1)
    link_path = regexp_extract(link, r"^[^?#]*", 0)
    path = (
        when(link_path == "", _path(base))
        .when(link_path.startswith("/"), link_path)
        .otherwise(concat(base_dir, lit("/"), link_path))
    )
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), concat(substring_index(base, "//", 1), link))
        .when(link.startswith("#"), col(base))
        .otherwise(
            concat(
                origin, _remove_dot_segments(path), substr(link, length(link_path) + 1)
            )
        )
    )


def _remove_dot_segments(path: Column) -> Column:
    """Normalize a path by resolving its ``.`` and ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_extract(acc, r"(?s)^(.*)/", 1)
        child = concat(acc, lit("/"), segment)
        return when(segment == "..", parent).when(segment == ".", acc).otherwise(child)

    terminated_path = regexp_replace(path, r"/(\.\.?)$", "/$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), apply_segment
    )


def _node(url: str) -> Column:
    """Hash a URL's host, path and query into a node ID, or return null if it has no host."""
    path = coalesce(nullif(_path(url), lit("")), lit("/"))
    normalized_url = concat(_host(url), path, _url_part(url, 3))
    return when(_host(url) != "", unhex(sha2(normalized_url, 256)))


def _host(url: str) -> Column:
    return _ascii_lower(_url_part(url, 1))


def _path(url: str) -> Column:
    return _url_part(url, 2)


def _url_part(url: str, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _n_labels(host: str) -> Column:
    return size(split(host, r"\."))
