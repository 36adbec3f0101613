"""Rule-based URL filtering of pages and their aliases, using only DataFrame operations.

URLs connected by redirects or canonical links are aliases. They are grouped into connected
components, and a block on any URL, crawled or not, propagates to its whole component. A page that
a rule explicitly allows stays allowed. Allow verdicts do not propagate, because any page could then
bypass a block by declaring an allowed page as its canonical URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from tickwright.llm import urls
from tickwright.scaling.components import connected_components
from tickwright.scaling.groups import lookup
from tickwright.session import cut_lineage

ALLOW, BLOCK = "allow", "block"


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``blocked_alias`` and ``url``.

    ``pages`` has ``page_id``, ``url`` and ``html``; the HTML is read once and never shuffled.
    ``redirects`` has the absolute ``url`` and the ``target`` of each logged redirect. See
    ``match_url_rules`` for ``rules``. A page with no matching rule is blocked if a rule blocks any
    of its aliases (the smallest is reported as ``blocked_alias``) and is allowed otherwise. A page
    whose URL is null or has no host has no aliases and is allowed. Duplicate rows and ids each get
    a result.
    """
    url = col("url")
    declared_aliases = urls.extract_aliases(col("html")).alias("targets")
    crawled = cut_lineage(pages.select("page_id", "url", declared_aliases))
    links = crawled.select("url", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = cut_lineage(
        links.distinct().withColumn("target", urls.resolve_url(col("target"), url))
    )

    link_urls = links.select(explode(array("url", "target")))
    all_urls = cut_lineage(crawled.select("url").union(link_urls).dropna().distinct())
    rule_verdicts = all_urls.join(match_url_rules(all_urls, rules), "url", "left")
    edges = links.select(*map(urls.address_of, (url, col("target")))).toDF(
        "source", "target"
    )
    components = connected_components(edges).toDF("address", "group")
    with_components = lookup(
        rule_verdicts.withColumn("address", urls.address_of(url)),
        components,
        ["address"],
        "left",
    )
    grouped_urls = cut_lineage(
        with_components.withColumn("group", coalesce("group", "address")).drop(
            "address"
        )
    )

    blocked_urls = grouped_urls.filter((col("verdict") == BLOCK) & isnotnull("group"))
    blocked_groups = blocked_urls.groupBy("group").agg(
        F.min("url").alias("blocked_alias")
    )
    blocked_alias = when(isnull("rule"), col("blocked_alias"))
    url_verdicts = lookup(grouped_urls, blocked_groups, ["group"], "left").withColumn(
        "blocked_alias", blocked_alias
    )
    fallback_verdict = when(isnotnull("blocked_alias"), BLOCK).otherwise(ALLOW)
    return lookup(
        crawled.drop("targets"), url_verdicts.drop("group"), ["url"], "left"
    ).select(
        "page_id",
        urls.extract_host(url).alias("host"),
        urls.extract_path(url).alias("path"),
        "rule",
        coalesce("verdict", fallback_verdict).alias("verdict"),
        "blocked_alias",
        "url",
    )


def match_url_rules(urls_df: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the ``rule`` and ``verdict`` for each distinct ``url`` that matches a rule.

    ``rules`` has ``verdict``, ``host`` and ``path`` columns and can be any size. A rule matches its
    host and all subdomains when its path is a prefix of the URL's path; a null path is treated as
    empty. A rule's name is its host and path concatenated. The longest match takes precedence, and
    allow rules win ties.
    """
    rules = rules.select(
        "verdict",
        urls.lower_ascii(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    is_valid = col("verdict").isin(ALLOW, BLOCK) & (col("domain") != "")
    max_depth, n_invalid = rules.agg(
        F.max(size(split("domain", r"\."))), count("*") - count_if(is_valid)
    ).first()
    if n_invalid:
        raise ValueError(f"every rule needs a host, and the verdict {ALLOW} or {BLOCK}")

    url = col("url")
    rule = concat("domain", "prefix")
    parsed_urls = urls_df.select(
        url, urls.extract_host(url).alias("host"), urls.extract_path(url).alias("path")
    )
    host_suffixes = (
        substring_index("host", ".", -n_labels)
        for n_labels in range(1, (max_depth or 1) + 1)
    )
    urls_by_domain = parsed_urls.withColumn(
        "domain", explode(array_distinct(array(*host_suffixes)))
    )
    matches = lookup(urls_by_domain, rules, ["domain"]).filter(
        startswith("path", "prefix")
    )
    best_match = F.max(
        struct(length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict")
    )
    return (
        matches.groupBy("url")
        .agg(best_match.alias("best"))
        .select("url", "best.rule", "best.verdict")
    )
