"""Text cleaning expressions, all JVM-side (no Python in the hot path)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.rules import NULL_TOKENS, TICKETING_DOMAINS


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (tabs and newlines included)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def is_null_token(c: Column | str) -> Column:
    """True when the value is NULL or a null token after stripping."""
    s = strip(c)
    return col(c).isNull() | s.isin(NULL_TOKENS)


def clean(c: Column | str) -> Column:
    """Stripped text, with null tokens turned into NULL."""
    return F.when(is_null_token(c), F.lit(None).cast("string")).otherwise(strip(c))


def url_key(c: Column | str) -> Column:
    """Deduplication key of a URL: strip, cut at '?' and '#', drop trailing
    slashes, lowercase.  NULL for a missing URL."""
    s = clean(c)
    s = F.substring_index(F.substring_index(s, "?", 1), "#", 1)
    return F.lower(F.regexp_replace(s, r"/+$", ""))


def website_repair(c: Column | str) -> Column:
    """Stripped website with 'http://' in front unless it starts with a
    lowercase http or https scheme."""
    s = clean(c)
    return F.when(s.startswith("http://") | s.startswith("https://"), s) \
        .otherwise(F.concat(F.lit("http://"), s))


def url_host(c: Column | str) -> Column:
    """Lowercased host: the text after the first '://' up to '/', ':', '?' or
    '#'.  NULL without a scheme separator."""
    s = F.lower(strip(c))
    return F.when(s.contains("://"), F.regexp_extract(s, r"^.*?://([^/:?#]*)", 1))


def blocklisted_domain(host: Column, domains: list[str] = TICKETING_DOMAINS) -> Column:
    """First list entry that is a substring of the host, else NULL."""
    return F.coalesce(*[F.when(host.contains(d), F.lit(d)) for d in domains])


def first_match(c: Column | str, pattern: str, group: int = 0) -> Column:
    """First regex match (or group), NULL when nothing matches."""
    c = col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def split_items(c: Column | str, sep: str) -> Column:
    """Trimmed, non-blank items of a separated list; empty for NULL."""
    parts = F.split(F.coalesce(col(c), F.lit("")), sep)
    trimmed = F.transform(parts, lambda x: strip(x))
    return F.filter(trimmed, lambda x: x != "")
