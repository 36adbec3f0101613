"""Column functions for parsing URLs and extracting the URL aliases that a page declares."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    greatest,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|gclid|fbclid)=|^$"

# Comments and scripts are matched too, so that tags inside them are skipped.
_HEAD_TAG_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|(<(?:link|meta)\s[^<>]*>)"
)
_CANONICAL_LINK_PATTERN = (
    r"""(?i)^<link(?=[^>]*\srel\s*=\s*["']?canonical\b)[^>]*?\shref"""
)
_META_REFRESH_PATTERN = (
    r"""(?i)^<meta(?=[^>]*\shttp-equiv\s*=\s*["']?refresh\b)[^>]*?[\s;,]url"""
)
_ATTRIBUTE_VALUE_PATTERN = r"""\s*=\s*["']?\s*([^"'\s>]+)"""


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Return the lowercased host (after the first ``://``, up to ``/``, ``?`` or ``#``), or ""."""
    return lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the path (after the host, up to ``?`` or ``#``), or "" if there is no ``://``."""
    return _extract_url_part(url, 2)


def address_of(url: Column) -> Column:
    """Normalize a URL by dropping its scheme, port 80 or 443, tracking parameters and fragment.

    Return null if the URL has no host.
    """
    host = nullif(regexp_replace(extract_host(url), r":(80|443)\z", ""), lit(""))
    path = regexp_replace(extract_path(url), "^/?", "/")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: ~p.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    return concat(host, path, lit("?"), array_join(parameters, "&"))


def extract_aliases(html: Column) -> Column:
    """Return the distinct, unresolved targets of a page's canonical links and meta refresh tags."""
    tags = regexp_extract_all(html, lit(_HEAD_TAG_PATTERN), 1)
    pattern = f"(?:{_CANONICAL_LINK_PATTERN}|{_META_REFRESH_PATTERN}){_ATTRIBUTE_VALUE_PATTERN}"
    links = array_remove(
        transform(tags, lambda tag: regexp_extract(tag, pattern, 1)), ""
    )
    return array_distinct(
        transform(links, lambda link: regexp_replace(link, "&amp;", "&"))
    )


def resolve_url(reference: Column, base: Column) -> Column:
    """Resolve a link against ``base`` to an absolute URL; null for schemes such as ``mailto:``."""

    def extract_from_base(pattern: str) -> Column:
        return regexp_extract(base, pattern, 0)

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, greatest(size(acc) - 1, lit(1)))
        dot_cases = when(segment == "..", parent).when(segment == ".", acc)
        return dot_cases.otherwise(array_append(acc, segment))

    base_dir = concat(regexp_replace(extract_path(base), r"/[^/]*+\z", ""), lit("/"))
    ref_path, suffix = (
        regexp_extract(reference, r"(?s)^([^?#]*)(.*)", n) for n in (1, 2)
    )
    path = when(reference.startswith("/"), ref_path).otherwise(
        concat(base_dir, ref_path)
    )
    segments = split(regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return (
        when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), reference)
        .when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(
            reference.startswith("//"), concat(extract_from_base("^[^:]*:"), reference)
        )
        .when(reference.startswith("#"), base)
        .when(
            reference.startswith("?"), concat(extract_from_base("^[^?#]*"), reference)
        )
        .otherwise(
            concat(extract_from_base("^[^:]*://[^/?#]*"), normalized_path, suffix)
        )
    )
