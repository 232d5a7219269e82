"""URL parsing and link resolution, with no implicit changes to case or percent-encoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    concat,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    url_decode,
    when,
)

from gleanery.functions.expressions import let

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ROOT = rf"\A(?:{_SCHEME})?(?://[^/?#]*+)?"


def origin(url: Column | str) -> Column:
    """Return the lowercase scheme://authority prefix, or '' if the URL has none."""
    return lower(regexp_extract(url, rf"\A{_SCHEME}//[^/?#]*", 0))


def request_target(url: Column | str) -> Column:
    """Return everything after the authority, or '/' if nothing follows it."""
    return let(
        regexp_replace(url, _ROOT, ""),
        lambda target: when(target == "", "/").otherwise(target),
    )


def is_web_url(url: Column) -> Column:
    """Check whether the URL starts with http:// or https://, ignoring case."""
    return url.rlike(r"(?i)\Ahttps?://")


def is_local_url(url: Column) -> Column:
    """Check whether the URL refers to a file: it has no scheme, the file scheme or a drive letter."""
    return ~url.rlike(rf"(?i)\A(?!file:|[a-z]:){_SCHEME}")


def strip_fragment(url: Column | str) -> Column:
    """Remove the first '#' and everything after it."""
    return substring_index(url, "#", 1)


def normalize_url(url: Column) -> Column:
    """Remove the URL's fragment and lowercase its origin."""

    def lowercase_origin(stripped_url: Column) -> Column:
        return concat(
            origin(stripped_url),
            regexp_replace(stripped_url, rf"\A{_SCHEME}//[^/?#]*", ""),
        )

    return let(strip_fragment(url), lowercase_origin)


def percent_decode(text: Column | str) -> Column:
    """Decode %XX sequences as UTF-8. Plus signs and percent signs outside a valid escape are left unchanged."""

    def decode(encoded: Column) -> Column:
        escaped = replace(
            regexp_replace(encoded, "%(?![0-9A-Fa-f]{2})", "%25"), lit("+"), lit("%2B")
        )
        return when(encoded.contains("%"), url_decode(escaped)).otherwise(encoded)

    return let(text, decode)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve a link to an absolute URL against the page URL `base` (RFC 3986, section 5.2).

    An empty link resolves to the base URL, and a null base URL returns null.
    """

    def extract_base_prefix(pattern: str) -> Column:
        return regexp_extract(base, pattern, 0)

    def resolve(link: Column) -> Column:
        has_empty_path = base.rlike(rf"\A(?:{_SCHEME})?//[^/?#]*+(?!/)")
        base_prefix = (
            when(link.startswith("//"), extract_base_prefix(rf"\A{_SCHEME}"))
            .when(link.startswith("/"), extract_base_prefix(_ROOT))
            .when(link.rlike(rf"\A{_SCHEME}"), "")
            .when(has_empty_path, concat(extract_base_prefix(_ROOT), lit("/")))
            .otherwise(extract_base_prefix(rf"{_ROOT}(?:[^?#]*/)?"))
        )
        return (
            when(base.isNull() | (link == ""), base)
            .when(link.startswith("#"), concat(strip_fragment(base), link))
            .when(link.startswith("?"), concat(extract_base_prefix(r"\A[^?#]*"), link))
            .otherwise(let(concat(base_prefix, link), _remove_dot_segments))
        )

    return let(href, resolve)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(stack: Column, segment: Column) -> Column:
        parent = F.slice(stack, 1, greatest(size(stack) - 1, lit(0)))
        return (
            when(segment == ".", stack)
            .when(segment == "..", parent)
            .otherwise(array_append(stack, segment))
        )

    root, path, suffix = (
        regexp_extract(url, rf"(?s)({_ROOT}/?)([^?#]*)(.*)", group)
        for group in (1, 2, 3)
    )
    segments = split(regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    normalized_path = array_join(
        aggregate(segments, array().cast("array<string>"), apply_segment), "/"
    )
    return when(url.contains("/."), concat(root, normalized_path, suffix)).otherwise(
        url
    )
