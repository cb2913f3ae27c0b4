"""URL parsing helpers. Unlike `parse_url`, these accept any string, with or without a scheme."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Skips the scheme and user info. Group 1 captures the host, and group 2 the path and query string.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^#]*)"


def _part(url_col: str, group: int) -> Column:
    return F.regexp_extract(F.col(url_col).cast("string"), _URL_PATTERN, group)


def extract_host(url_col: str) -> Column:
    """Return the lowercased host without its port or a leading `www.`, or null if there is no host."""
    return F.nullif(
        F.regexp_replace(F.lower(F.trim(_part(url_col, 1))), r"^www\.", ""), F.lit("")
    )


def extract_path(url_col: str) -> Column:
    """Return the path and query string, excluding any fragment."""
    return _part(url_col, 2)
