"""SQL fragments for the DuckDB reference queries that the tests compare jobs against.

These SQL statements restate each job's rules in plain SQL over the raw
collections (registered as views under their names), independently of the
DataFrame code.
"""

from __future__ import annotations

ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?(Z|\+00:00)?$"
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
BLANK_PATTERN = (r"^[\s\x{000B}\x{001C}-\x{001F}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
                 r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$")


def iso(x: str) -> str:
    """ISO text (Z, +00:00 or no zone) as a UTC timestamp, else NULL."""
    return (f"(CASE WHEN regexp_matches({x}, '{ISO_PATTERN}') THEN try_cast(regexp_replace("
            f"regexp_replace({x}, '(Z|\\+00:00)$', ''), '(\\.\\d{{6}})\\d+$', '\\1') AS TIMESTAMP) END)")


def not_blank(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT regexp_matches({x}, '{BLANK_PATTERN}'))"


def number(x: str) -> str:
    """Decimal text truncated toward zero, else NULL."""
    return (f"(CASE WHEN regexp_matches({x}, '{DECIMAL_PATTERN}') THEN "
            f"try_cast(trunc(try_cast(trim({x}) AS DOUBLE)) AS BIGINT) END)")


def epoch(x: str) -> str:
    """Epoch-seconds text as a timestamp truncated to microseconds."""
    return (f"(CASE WHEN regexp_matches({x}, '{DECIMAL_PATTERN}') THEN make_timestamp(CAST(trunc("
            f"CASE WHEN regexp_matches({x}, '[eE]') THEN try_cast(trim({x}) AS DOUBLE) * 1000000 "
            f"ELSE try_cast(trim({x}) AS DECIMAL(38,9)) * 1000000 END) AS BIGINT)) END)")


def scrub_unicode(x: str) -> str:
    return (f"regexp_replace(regexp_replace({x}, '\\r\\n?', chr(10), 'g'), "
            f"'[\\x00-\\x08\\x0B-\\x1F]', ' ', 'g')")


def chapter_id() -> str:
    return "coalesce(nullif(id, ''), _id)"
