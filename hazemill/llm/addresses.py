"""URL parsing expressions. Missing components are null, and malformed URLs never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Second-level domains used under country-code TLDs, as in example.co.uk.
_SECOND_LEVEL_DOMAINS = "ac|co|com|edu|gob|gouv|gov|net|org"


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def extract_host(url: Column) -> Column:
    """Extract the lowercase host, without user info, port or trailing dot."""
    host = _extract_or_null(
        url,
        r"^\s*+(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?+(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*[^/?#:\s.])",
    )
    return F.lower(host)


def extract_registered_domain(host: Column) -> Column:
    """Extract the host's registered domain. IP addresses and single-label hosts are returned unchanged."""
    return F.coalesce(
        _extract_or_null(
            host,
            rf"(?<![^.])([^.]++\.(?:(?:{_SECOND_LEVEL_DOMAINS})\.[a-z]{{2}}|[a-z][^.]*+))$",
        ),
        host,
    )


def extract_tld(host: Column) -> Column:
    """Extract the host's top-level domain."""
    return _extract_or_null(host, r"\.([a-z][^.]*+)$")
