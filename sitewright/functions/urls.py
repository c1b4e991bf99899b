"""URL expressions: authority, internal/external, relative form, absolute form, site check.

Regexes use only syntax shared by Java and RE2 (no look-around, no back-references) so the
same rules can be stated in other SQL engines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*:"
# Optional scheme, then '//' and the authority (host[:port]) up to the path.
AUTHORITY = rf"^(?:{SCHEME})?//([^/?#]*)"
ORIGIN = rf"^(?:{SCHEME})?//[^/?#]*"
# Accepted old-site address: scheme, then host characters only (no path, no slash).
SITE_URL = r"^https?://[a-zA-Z0-9.\-:]+\z"


def has_authority(url: Column) -> Column:
    return url.rlike(rf"^(?:{SCHEME})?//")


def authority(url: Column) -> Column:
    """host[:port] of a URL with an authority, lower-cased; null without one."""
    return F.when(has_authority(url), F.lower(F.regexp_extract(url, AUTHORITY, 1)))


def has_scheme(url: Column) -> Column:
    return url.rlike(rf"^{SCHEME}")


def host(url: Column) -> Column:
    """Host of a URL with an authority (no user info, no port), lower-cased."""
    return F.when(has_authority(url), F.lower(F.regexp_extract(
        url, rf"^(?:{SCHEME})?//(?:[^/?#@]*@)?([^/?#:]*)", 1)))


def link_kind(url: Column, site_authority: str) -> Column:
    """'mail', 'fragment', 'external' (another authority) or 'internal'."""
    return (F.when(url.startswith("mailto:"), F.lit("mail"))
            .when(url.startswith("#"), F.lit("fragment"))
            .when(has_authority(url) & (authority(url) != F.lit(site_authority.lower())),
                  F.lit("external"))
            .otherwise(F.lit("internal")))


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes when the text has a '%'; '+' stays a plus sign.

    A '%' that starts no escape stays as it is, whatever else the text holds.
    """
    escaped = F.regexp_replace(F.replace(text, F.lit("+"), F.lit("%2B")), r"%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.try_url_decode(escaped)
    return F.when(text.contains("%"), F.coalesce(decoded, text)).otherwise(text)


def ensure_leading_slash(path: Column) -> Column:
    return F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))


def relative_url(url: Column) -> Column:
    """URL without scheme and authority, percent-decoded, with a leading '/'."""
    return ensure_leading_slash(percent_decode(F.regexp_replace(url, ORIGIN, "")))


def absolute_url(url: Column, site_url: str) -> Column:
    """Join a reference to the old site: scheme kept, '//' gets 'http:', else site + path."""
    return (F.when(has_scheme(url), url)
            .when(url.startswith("//"), F.concat(F.lit("http:"), url))
            .when(url.startswith("/"), F.concat(F.lit(site_url), url))
            .otherwise(F.concat(F.lit(site_url + "/"), url)))


def last_segment(url: Column) -> Column:
    """Text after the last '/' (file name of a download URL)."""
    return F.substring_index(url, "/", -1)


def valid_site_url(url: Column) -> Column:
    return url.rlike(SITE_URL)


def url_path(url: Column) -> Column:
    """Text before the first '?'."""
    return F.substring_index(url, "?", 1)


def query_params(url: Column, unescape_amp: bool = False) -> Column:
    """Map of query parameters: text after the first '?', split on '&' into name=value.

    Parts without '=' are skipped; a name given twice keeps its last value.  With
    ``unescape_amp``, '&amp;' is read as '&' first (links copied out of HTML).
    """
    text = F.regexp_extract(url, r"^[^?]*\?(.*)$", 1)
    if unescape_amp:
        text = F.replace(text, F.lit("&amp;"), F.lit("&"))
    pairs = F.filter(F.split(text, "&", -1), lambda p: p.contains("="))
    names = F.transform(pairs, lambda p: F.substring_index(p, "=", 1))
    keys = F.array_distinct(names)
    return F.map_from_arrays(keys, F.transform(keys, lambda k: F.element_at(
        F.transform(F.filter(pairs, lambda p: F.substring_index(p, "=", 1) == k),
                    lambda p: F.regexp_extract(p, r"^[^=]*=(.*)$", 1)), -1)))
