"""URL canonicalization, which maps equivalent URLs for a web resource to a single form."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    translate,
    unhex,
    when,
)

_URL_PATTERN = r"(?s)^\s*(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#\s]*)([^?#]*?)(?:\?([^#]*?))?(?:#.*|\s*)$"
_DEFAULT_PORT = r"^(http://.*):80$|^(https://.*):443$"
# Query parameters that track the visitor and do not affect the content.
_TRACKING_PARAMETER = r"(?i)^(?:fbclid|gclid|mc_cid|mc_eid|msclkid|utm_[a-z_]+)(?:=|$)"
# Percent-encodings of unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_CODE = r"^(?:2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def _normalise_escapes(text: Column) -> Column:
    def normalise_token(token: Column) -> Column:
        hex_code = translate(substring(token, 2, 2), "abcdef", "ABCDEF")
        suffix = substr(token, lit(4))
        decoded = when(hex_code.rlike(_UNRESERVED_CODE), unhex(hex_code).cast("string"))
        escape = coalesce(decoded, concat(lit("%"), hex_code))
        return when(token.rlike(r"^%\p{XDigit}{2}"), concat(escape, suffix)).otherwise(
            token
        )

    return array_join(transform(split(text, "(?=%)"), normalise_token), "")


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, "/[^/]*$", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    # A path that is empty or ends in a dot segment refers to a directory, so it gets a trailing slash.
    segments = regexp_extract_all(
        regexp_replace(path, r"(^|/\.\.?)$", "$1/"), lit("/[^/]*"), 0
    )
    return aggregate(segments, lit(""), apply_segment)


def canonical_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, removing credentials, the fragment and tracking parameters.

    The remaining query parameters are sorted, and the scheme defaults to ``http``. Differences in scheme,
    ``www.`` prefix and trailing slash are preserved, since servers may respond to them differently.
    Returns null if the URL is null or has no host.
    """
    scheme, host, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat_ws("://", when(scheme == "", "http").otherwise(scheme), host))
    origin = regexp_replace(
        regexp_replace(origin, r"\.(?=:\d*$|$)|:$", ""), _DEFAULT_PORT, "$1$2"
    )
    params = array_remove(split(_normalise_escapes(query), "&"), "")
    canonical_query = array_join(
        sort_array(F.filter(params, lambda param: ~param.rlike(_TRACKING_PARAMETER))),
        "&",
    )
    normalised_url = concat(
        origin,
        _remove_dot_segments(_normalise_escapes(path)),
        regexp_replace(canonical_query, "^(?=.)", "?"),
    )
    return when(host != "", normalised_url)
