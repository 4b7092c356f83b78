"""Column expressions for parsing URLs and HTML. All run in time linear in the input length."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# The last two labels of a hostname, or three under second-level registries such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
_INVISIBLE = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)
_ROOT_LANGUAGE = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*+=\s*+["']?([\w-]+)"""
_META_LANGUAGE = (
    r"""(?i)<meta\b(?=[^<>]*?content-language)[^<>]*?\scontent\s*+=\s*+["']?([\w-]+)"""
)


def url_host(url: Column | str) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path without the query or fragment, or an empty string if there is no host."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def host_name(host: Column | str) -> Column:
    """Strip the userinfo, port and trailing dot from a host."""
    return regexp_replace(host, r"(?s)^.*@|\.?(?::\d*+)?\z", "")


def host_domain(hostname: Column | str) -> Column:
    """Extract the registered domain. A single-label hostname is returned unchanged."""
    return coalesce(nullif(regexp_extract(hostname, _DOMAIN, 1), lit("")), hostname)


def host_suffix(hostname: Column | str) -> Column:
    """Extract the top-level domain (last label) of a hostname."""
    return substring_index(hostname, ".", -1)


def visible_text(html: Column | str) -> Column:
    """Strip tags, entities, comments, scripts and styles from HTML."""
    return regexp_replace(html, _INVISIBLE, " ")


def declared_language(html: Column | str) -> Column:
    """Extract the root element's language tag, falling back to the content-language meta tag.

    Returns an empty string if neither is present.
    """
    root_lang = regexp_extract(html, _ROOT_LANGUAGE, 1)
    return when(root_lang != "", root_lang).otherwise(
        regexp_extract(html, _META_LANGUAGE, 1)
    )
