"""Column expressions for parsing and canonicalizing URLs.

A URL that is null or has no ``://`` has an empty host, an empty path and a null canonical form.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETERS = ("utm_[a-z_]*", "gclid", "fbclid", "msclkid")

_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)\??+([^#]*+)"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits and -._~), equivalent to their decoded form per RFC 3986.
_UNRESERVED_ESCAPE_PATTERN = "(?i)%(?:[46][1-9A-F]|[57][0-9A]|3[0-9]|2[DE]|5F|7E)"


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)


def extract_host(url: Column) -> Column:
    """Extract the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the raw path, from the end of the host to the next ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = F.substring(part, 1, 3)
        rest = F.substr(part, F.lit(4))
        return (
            F.when(
                escape.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.try_url_decode(escape), rest),
            )
            .when(
                escape.rlike(_PERCENT_ESCAPE_PATTERN), F.concat(F.upper(escape), rest)
            )
            .otherwise(part)
        )

    normalized = F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape),
        "",
    )
    return F.when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    segments = F.array_remove(F.array_remove(F.split(path, "/"), ""), ".")
    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.array_join(F.when(path.contains(".."), resolved).otherwise(segments), "/")


def canonical_url(url: Column) -> Column:
    """One spelling, like ``example.org/a/b?x=1``, for the URLs that name the same page; null without a host.

    Gone are the scheme, a user name, the ports 80 and 443, a leading ``www.`` and a closing dot of the
    host, empty and dot segments of the path, needless percent escapes, tracking parameters and the
    fragment. The other parameters are sorted. The path and the parameters keep their case.
    """
    host = F.regexp_replace(
        extract_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::80|:443|:)?\z", ""
    )
    ignored_pattern = rf"(?i)\A(?:(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|\z)|\z)"
    parameters = F.filter(
        F.split(_normalize_percent_encoding(_extract_url_part(url, 3)), "&"),
        lambda param: ~param.rlike(ignored_pattern),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)\A(?=.)", "?"
    )
    return F.concat(
        F.nullif(host, F.lit("")),
        F.lit("/"),
        _remove_dot_segments(_normalize_percent_encoding(extract_path(url))),
        query,
    )
