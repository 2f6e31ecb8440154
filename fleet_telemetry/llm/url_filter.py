"""URL allowlist and blocklist filtering that also blocks the aliases of a blocked page.

Redirects and canonical links group URLs into connected components of aliases. A block on any URL propagates to its
component, but never overrides an allow rule that matches a URL directly. Uses only DataFrame and SQL functions.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    greatest,
    inline,
    left,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    translate,
    when,
)

from fleet_telemetry.llm.common import attach_lookup, let, read_table
from fleet_telemetry.operators.components import connected_components
from fleet_telemetry.operators.joins import join_lookup
from fleet_telemetry.sources.scratch import materialize

CRAWL_POLICY = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Also match comments, scripts and styles so that tags inside them are skipped.
_LINK_OR_META_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|style\b.*?(?:</style|\z)|((?:link|meta)\s[^<>]*+)>)"
_CANONICAL_PATTERN = r"""(?is)^link(?=.*\srel\s*=\s*["']?canonical\b).*?\shref\s*=\s*["']?\s*([^"'\s]+)"""
_META_REFRESH_PATTERN = (
    r"""(?is)^meta(?=.*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r""".*?\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s]+)"""
)
# Query parameters used only for tracking.
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(?:utm_\w+|gclid|fbclid)=[^&]*&?"


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if the URL has no host part."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(action, rule)`` pairs. Read large blocklists from storage instead."""
    rule_array = array(*(struct(lit(action), lit(rule)) for action, rule in rules))
    return spark.sql("SELECT 1").select(
        inline(rule_array.cast("array<struct<action: string, rule: string>>"))
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``url``, ``rule`` and ``action`` for each distinct URL that matches a rule.

    A rule such as ``example.org/es/`` matches that host and its subdomains when the path starts with ``/es/``. The
    longest rule takes precedence, and ties go to allow rules. Rules that are null, have no host or have an action
    other than allow or block are ignored. Two equi-joins avoid comparing each URL with every rule for its host:
    the first finds the prefix lengths of the host's rules, and the second looks up path prefixes of those lengths.
    """
    domain = substring_index("rule", "/", 1)
    precedence = struct(length("rule"), col("action") == "allow", "rule", "action")
    parsed_rules = materialize(
        rules.filter(col("action").isin("allow", "block") & (domain != ""))
        .groupBy(
            _ascii_lower(domain).alias("domain"),
            substr("rule", length(domain) + 1).alias("prefix"),
        )
        .agg(max_by(struct("rule", "action"), precedence).alias("best"))
        .select("domain", "prefix", "best.*")
    )
    max_depth = parsed_rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    suffixes = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    parsed_urls = urls.select(
        "url", url_host(col("url")).alias("host"), url_path(col("url")).alias("path")
    )
    domains = parsed_urls.select("url", "path", explode(suffixes).alias("domain"))
    prefix_lengths = parsed_rules.select(
        "domain", length("prefix").alias("length")
    ).distinct()
    prefixes = join_lookup(domains, prefix_lengths, ["domain"], "inner").withColumn(
        "prefix", left("path", "length")
    )
    matches = join_lookup(prefixes, parsed_rules, ["domain", "prefix"], "inner")
    return (
        matches.groupBy("url")
        .agg(F.max(precedence).alias("best"))
        .select("url", "best.rule", "best.action")
    )


def extract_declared_aliases(pages: DataFrame) -> DataFrame:
    """Return ``(url, target)`` for each canonical link and meta refresh redirect in ``pages`` (``url``, ``html``).

    Pages with neither get a null target. Pages whose URL has no host are dropped.
    """
    tags = regexp_extract_all("html", lit(_LINK_OR_META_PATTERN), 1)
    reference = concat(
        regexp_extract("tag", _CANONICAL_PATTERN, 1),
        regexp_extract("tag", _META_REFRESH_PATTERN, 1),
    )
    return (
        pages.filter(url_host(col("url")) != "")
        .select("url", explode_outer(array_remove(tags, "")).alias("tag"))
        .select("url", replace(reference, lit("&amp;"), lit("&")).alias("reference"))
        .select("url", _resolve_url(col("url"), col("reference")).alias("target"))
    )


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` to an absolute URL. Null if it is empty, fragment-only or not an HTTP(S) link."""
    origin = regexp_extract(base, r"(?s)^.*?://[^/?#]*", 0)
    base_dir = coalesce(
        nullif(regexp_extract(url_path(base), r"(?s)^.*/", 0), lit("")), lit("/")
    )
    absolute_path = when(reference.startswith("/"), reference).otherwise(
        concat(base_dir, reference)
    )
    return (
        when(reference.rlike(r"(?i)^https?://[^/?#]"), reference)
        .when(reference.rlike(r"^(?:[A-Za-z][\w+.-]*:|#|\z)"), lit(None))
        .when(
            reference.startswith("//"),
            concat(substring_index(base, "//", 1), reference),
        )
        .when(reference.startswith("?"), concat(origin, url_path(base), reference))
        .otherwise(concat(origin, let(absolute_path, _remove_dot_segments)))
    )


def _remove_dot_segments(address: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        return (
            when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(array_append(acc, segment))
        )

    path = regexp_extract(address, r"^[^?#]*", 0)
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized_segments = aggregate(
        segments, array().cast("array<string>"), apply_segment
    )
    return concat(
        array_join(normalized_segments, "/"), substr(address, length(path) + 1)
    )


def _canonicalize_url(url: Column) -> Column:
    """Return the https form of a URL without its fragment or tracking parameters, used as an implicit alias."""
    path_and_query = regexp_replace(
        regexp_extract(url, r"://[^/?#]*/?([^#]*)", 1), _TRACKING_PARAM_PATTERN, ""
    )
    return concat(
        lit("https://"),
        url_host(url),
        lit("/"),
        regexp_replace(path_and_query, r"[?&]\z", ""),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` to each row of ``pages`` (``url``, ``html``).

    ``rules`` has ``action`` and ``rule`` (see ``match_rules``); ``redirects`` has the ``url`` and ``target`` of a
    crawler's HTTP redirects. A URL that matches a rule gets that rule's action. An unmatched URL is blocked if a
    chain of aliases, in either direction and whether crawled or not, connects it to a URL that a rule blocks;
    ``blocked_alias`` is then the smallest such URL. All other URLs are allowed, including null and malformed ones,
    whose host and path are empty. Null html declares no aliases, cycles are supported, duplicate rows get the same
    verdict, and the new columns overwrite existing columns of the same name.
    """
    alias_pairs = extract_declared_aliases(pages)
    if redirects is not None:
        alias_pairs = alias_pairs.union(redirects.select("url", "target"))
    endpoints = (
        when(url_host(col(name)) != "", col(name)) for name in alias_pairs.columns
    )
    alias_pairs = materialize(alias_pairs.select(*endpoints).toDF("a", "b"))
    urls = materialize(
        alias_pairs.select(explode(array("a", "b")).alias("url")).dropna().distinct()
    )
    edges = alias_pairs.dropna().union(
        urls.select("url", _canonicalize_url(col("url")))
    )
    components = join_lookup(
        urls, connected_components(edges).toDF("url", "aliases"), ["url"]
    )
    url_rules = materialize(join_lookup(components, match_rules(urls, rules), ["url"]))

    blocked = (
        url_rules.filter("action = 'block' AND aliases IS NOT NULL")
        .groupBy("aliases")
        .agg(F.min("url").alias("via"))
    )
    propagated_blocks = join_lookup(
        url_rules.filter("rule IS NULL"), blocked, ["aliases"], "inner"
    )
    verdicts = (
        url_rules.filter("rule IS NOT NULL")
        .selectExpr("url", "rule", "action AS verdict", "string(NULL) AS blocked_alias")
        .union(propagated_blocks.selectExpr("url", "rule", "'block'", "via"))
    )
    parsed_pages = pages.withColumns(
        {"host": url_host(col("url")), "path": url_path(col("url"))}
    )
    return attach_lookup(parsed_pages, verdicts, ["url"]).withColumn(
        "verdict", coalesce("verdict", lit("allow"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl policy's verdict for each page, with the rule or alias that determined it."""
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, CRAWL_POLICY)
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "blocked_alias"
    )
