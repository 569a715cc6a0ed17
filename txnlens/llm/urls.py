"""Rule-based URL filtering, with blocks propagated to URL aliases.

Redirects and canonical links identify two URLs as the same resource. The connected components of
those links form alias groups, and a block on one member propagates to all members with no matching
rule of their own, so an explicit allow is never overridden.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    translate,
    when,
)

from txnlens.functions.columns import prevent_inlining, unique_column_name
from txnlens.llm.components import connected_components
from txnlens.workspace import materialize, materialize_and_measure

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Also match comments and scripts, so that tag-like text inside them is skipped.
_HTML_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+)>)"
)


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, _UPPER, _UPPER.lower())


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def create_rules_df(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Create a rules DataFrame from pairs such as ``("block", "example.com/ads/")``."""
    return spark.createDataFrame(list(rules), "action string, rule string")


def _address(url: Column) -> Column:
    """Normalize a URL to a struct of host, path and query, ignoring the scheme and fragment."""
    query = regexp_extract(coalesce(url, lit("")), r"://[^?#]*\?([^#]*)", 1)
    return struct(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        query.alias("query"),
    )


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1)
    return btrim(value, lit("\"' "))


def _resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL."""
    origin = regexp_extract(base, r"^(.*?://[^/?#]*)", 1)
    levels_up = regexp_count(regexp_extract(link, r"^([./]*/)", 1), lit(r"\.\./"))
    segments = split(extract_path(base), "/")
    directory = F.slice(segments, 1, greatest(size(segments) - 1 - levels_up, lit(1)))
    relative_path = regexp_replace(link, r"^[./]*/", "")
    return (
        when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(
            link.startswith("//"), concat(regexp_extract(base, r"^(.*?:)//", 1), link)
        )
        .when(link.startswith("/"), concat(origin, link))
        .when(link.startswith("?"), concat(origin, extract_path(base), link))
        .when(link.startswith("#"), base)
        .otherwise(concat(origin, array_join(directory, "/"), lit("/"), relative_path))
    )


def extract_url_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in ``html``."""
    tag = col("tag")
    refresh_url = regexp_extract(
        _extract_attribute(tag, "content"), r"(?is)url\s*=\s*['\"]?(.*)", 1
    )
    link = when(
        _extract_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b"),
        _extract_attribute(tag, "href"),
    ).when(lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh_url)
    return (
        pages.select(
            "url",
            explode(regexp_extract_all("html", lit(_HTML_TAG_PATTERN))).alias("tag"),
        )
        .filter(tag.rlike("(?i)canonical|refresh"))
        .withColumn("link", prevent_inlining(replace(link, lit("&amp;"), lit("&"))))
        .filter(col("link") != "")
        .select("url", _resolve_url(col("url"), col("link")).alias("target"))
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_alias`` and ``verdict`` to rows with a ``url``.

    ``rules`` has an ``action`` and a ``rule``, which is a host plus a path prefix. A rule matches
    its host and all subdomains. The longest match takes precedence, with ties going to allow.
    ``aliases`` has ``url`` and ``target``, e.g. from crawler redirects or ``extract_url_aliases``;
    these URLs need not appear in ``pages``. A URL with no matching rule is blocked if a rule blocks
    any of its aliases, and ``blocked_alias`` is the first of those in sort order. Otherwise it gets
    the ``default`` verdict.

    A null URL or one without ``://`` has an empty host and path, no aliases and the default
    verdict. Rules containing a null are ignored. Returns one row per input row.
    """
    edges = aliases.select(
        _address(col("url")).alias("a"), _address(col("target")).alias("b")
    )
    components = connected_components(edges.filter("a.host != '' AND b.host != ''"))
    components = materialize(
        components.union(components.select("component", "component").distinct())
    )
    components = components.withColumnRenamed("node", "address")
    addresses = materialize(
        pages.select(_address(col("url")).alias("address"))
        .unionByName(components, allowMissingColumns=True)
        .groupBy("address")
        .agg(F.min("component").alias("component"))
    )
    address_rules = materialize(
        addresses.join(_match_longest_rules(addresses, rules), "address", "left")
    )
    blocked_components = materialize(
        address_rules.filter(col("component").isNotNull() & (col("action") == BLOCK))
        .groupBy("component")
        .agg(F.min(concat("address.host", "address.path")).alias("blocked_alias"))
    )
    inherited_blocks = address_rules.filter("rule IS NULL").join(
        blocked_components, "component"
    )
    decisions = address_rules.filter("rule IS NOT NULL").unionByName(
        inherited_blocks.withColumn("action", lit(BLOCK)), allowMissingColumns=True
    )

    join_key = unique_column_name(pages, "address")
    decision_col = unique_column_name(pages, "decision")
    decisions = decisions.select(
        col("address").alias(join_key),
        struct("rule", "action", "blocked_alias").alias(decision_col),
    )
    output_columns = {
        "host": col(join_key)["host"],
        "path": col(join_key)["path"],
        "rule": col(decision_col)["rule"],
        "blocked_alias": col(decision_col)["blocked_alias"],
        "verdict": coalesce(col(decision_col)["action"], lit(default)),
    }
    keyed_pages = pages.withColumn(join_key, _address(col("url")))
    return (
        keyed_pages.join(decisions, join_key, "left")
        .withColumns(output_columns)
        .drop(join_key, decision_col)
    )


def _match_longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``action`` for each address with a match.

    Addresses are joined on each domain suffix of their host, so the rules table can be any size.
    """
    rule_url = concat(lit("://"), "rule")
    rules, metrics = materialize_and_measure(
        rules.dropna(subset=["action", "rule"]).select(
            "action",
            "rule",
            extract_host(rule_url).alias("domain"),
            extract_path(rule_url).alias("prefix"),
        ),
        labels=F.max(size(split("domain", r"\."))),
        odd_action=F.min(when(~col("action").isin(ALLOW, BLOCK), col("action"))),
    )
    if metrics["odd_action"] is not None:
        raise ValueError(
            f"a rule's action is {ALLOW} or {BLOCK}, not {metrics['odd_action']!r}"
        )
    host = col("address.host")
    max_labels = lit(metrics["labels"] or 1)
    depths = sequence(lit(1), least(size(split(host, r"\.")), max_labels))
    precedence = struct(length("rule"), col("action") == ALLOW, "rule", "action")
    return (
        addresses.select("address", explode(depths).alias("labels"))
        .filter(host != "")
        .withColumn("domain", expr("substring_index(address.host, '.', -labels)"))
        .join(rules, "domain")
        .filter(col("address.path").startswith(col("prefix")))
        .groupBy("address")
        .agg(F.max(precedence).alias("best"))
        .select("address", "best.rule", "best.action")
    )
