"""Column expressions for parsing URLs. Malformed URLs never raise an error."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    regexp_extract,
    reverse,
    split,
    translate,
    when,
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_PORT_PATTERN = r"(?s)^(?:.*@)?([^:]*)(.*)"


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. The result is empty if there is no ``://``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path after the host, up to ``?`` or ``#``; empty if there is no ``://``."""
    return _extract_url_part(url, 2)


def sort_key(url: Column) -> Column:
    """Build a SURT-style key: ``org,example,www)/a?b`` for ``https://www.example.org/a?b#c``.

    Reversing the host makes a domain and all its subdomains sort together. The port follows the
    host, and user info is dropped. A URL without ``://`` is returned unchanged, and null becomes
    an empty string.
    """
    host, port = (
        regexp_extract(extract_host(url), _HOST_PORT_PATTERN, group) for group in (1, 2)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    key = concat(
        reversed_host, port, lit(")"), extract_path(url), _extract_url_part(url, 3)
    )
    return when(url.contains("://"), key).otherwise(coalesce(url, lit("")))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
