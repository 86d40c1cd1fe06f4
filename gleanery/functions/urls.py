"""URL handling as column expressions. Unlike ``parse_url``, these accept spaces and accented characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.binding import ColumnOrName
from gleanery.functions.text import extract_group

_SCHEME_PATTERN = "[A-Za-z][A-Za-z0-9+.-]*:"
# Captures scheme, authority, path, query and fragment. Each includes its delimiter and is empty when absent.
_URL_PARTS_PATTERN = f"(?s)^({_SCHEME_PATTERN})?(//[^/?#]*)?([^?#]*)([?][^#]*)?(.*)"


def resolve_url(base: str, link: str) -> Column:
    """Resolve ``link`` against the ``base`` URL (RFC 3986, section 5.2). Both are SQL expressions.

    Dot segments are removed; no percent-encoding or case normalization is applied.
    """
    directory = (
        "if(b.host != '' AND b.path = '', '/', regexp_extract(b.path, '(?s)^.*/', 0))"
    )
    path = f"""CASE WHEN r.scheme != '' OR r.host != '' OR startswith(r.path, '/') THEN r.path
                    WHEN r.path = '' THEN b.path
                    ELSE {directory} || r.path END"""
    target = f"""
        CASE WHEN r.scheme != '' THEN r.scheme || r.host ELSE b.scheme || if(r.host = '', b.host, r.host) END
        || {_remove_dot_segments(path)}
        || if(r.scheme || r.host || r.path || r.query = '', b.query, r.query) || r.fragment"""
    # Single-element arrays bind each URL's components to a lambda variable, so they are extracted only once.
    resolved = (
        f"zip_with(array({_parts(base)}), array({_parts(link)}), (b, r) -> {target})[0]"
    )
    return F.expr(f"if({base} IS NULL OR {link} IS NULL, NULL, {resolved})")


def _parts(url: str) -> str:
    names = ["scheme", "host", "path", "query", "fragment"]
    parts = [
        f"regexp_extract({url}, '{_URL_PARTS_PATTERN}', {group}) AS {name}"
        for group, name in enumerate(names, 1)
    ]
    return f"struct({', '.join(parts)})"


def _remove_dot_segments(path: str) -> str:
    # A trailing "." or ".." refers to a directory, so append a slash before splitting.
    segments = rf"split(regexp_replace({path}, r'(/\.\.?)\z', '$1/'), '/')"
    merge_expr = """CASE segment WHEN '.' THEN kept
                           WHEN '..' THEN slice(kept, 1, greatest(size(kept) - 1, 1))
                           ELSE array_append(kept, segment) END"""
    return f"array_join(aggregate({segments}, cast(array() as array<string>), (kept, segment) -> {merge_expr}), '/')"


def url_host(url: ColumnOrName) -> Column:
    """Extract the lowercase hostname, without user info or port; null if there is none."""
    return F.lower(
        extract_group(
            url, rf"^(?:{_SCHEME_PATTERN})?//(?:[^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)"
        )
    )


def path_segment(url: ColumnOrName, index: int) -> Column:
    """Return the slash-separated segment of the URL at zero-based ``index``, ignoring the query string."""
    return F.get(F.split(F.substring_index(url, "?", 1), "/"), index)


def query_parameter(url: ColumnOrName, name: str) -> Column:
    """Return the first non-empty value of a query parameter, URL-decoded. An unescaped ``%`` is preserved."""
    value = extract_group(
        extract_group(url, r"^[^?#]*\?([^#]*)"), rf"(?:^|&)\Q{name}\E=([^&]+)"
    )
    return F.try_url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def encode_path(text: str) -> Column:
    """Percent-encode everything except letters, digits and ``_.-~/`` by adjusting Spark's form encoding."""
    encoded = f"url_encode({text})"
    for form_encoded, path_encoded in {
        "+": "%20",
        "*": "%2A",
        "%7E": "~",
        "%2F": "/",
    }.items():
        encoded = f"replace({encoded}, '{form_encoded}', '{path_encoded}')"
    return F.expr(encoded)
