"""Text scrubs and small text rules as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# C0 control characters other than tab (U+0009) and line feed (U+000A).
_CONTROLS_BUT_TAB_LF = "[\\x00-\\x08\\x0B-\\x1F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scrub_unicode(c: Column | str) -> Column:
    """Keep all letters; CR LF and lone CR become LF, other C0 controls but tab become a space.

    No trimming and no collapsing, so the scrub is idempotent and NULL stays NULL.
    """
    c = _col(c)
    c = F.regexp_replace(c, "\\r\\n?", "\n")
    return F.regexp_replace(c, _CONTROLS_BUT_TAB_LF, " ")


def scrub_ascii(c: Column | str) -> Column:
    """ASCII-only scrub for targets that cannot take Unicode.

    CR LF, CR, LF and tab each become one space, every character outside
    U+0020..U+007E becomes one space, then edge spaces are trimmed.
    """
    c = _col(c)
    c = F.regexp_replace(c, "\\r\\n|[\\r\\n\\t]", " ")
    c = F.regexp_replace(c, "[^\\x20-\\x7E]", " ")
    return F.trim(c)


# Unicode white space (no-break spaces included) plus the C0 separators U+001C..U+001F.
WHITE_SPACE_CLASS = "[\\s\\x1C-\\x1F]"


def is_blank(c: Column | str) -> Column:
    """NULL, empty, or only white space (Unicode white space, no-break space included)."""
    c = _col(c)
    return c.isNull() | c.rlike(f"(?U)^{WHITE_SPACE_CLASS}*$")


def not_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def collapse_spaces(c: Column | str) -> Column:
    """Strip and turn every run of Unicode white space into one space."""
    c = _col(c)
    c = F.regexp_replace(c, f"(?U){WHITE_SPACE_CLASS}+", " ")
    return F.regexp_replace(c, "^ | $", "")


def localized(m: Column | str, lang: str | tuple[str, ...] = "en",
              fallback: Column | None = None) -> Column:
    """The value of the first language in ``lang`` whose key exists, else the first entry.

    With several languages (for example ``("en", "vi")``) they are tried in
    order.  When the map has no entry at all, ``fallback`` is used if given,
    else ''.
    """
    m = _col(m)
    langs = (lang,) if isinstance(lang, str) else tuple(lang)
    first = F.try_element_at(F.map_values(m), F.lit(1))
    out = F.coalesce(first, fallback if fallback is not None else F.lit(""))
    for code in reversed(langs):
        out = F.when(F.map_contains_key(m, F.lit(code)), F.element_at(m, F.lit(code))).otherwise(out)
    return out


def map_get(m: Column | str, key: str) -> Column:
    """Null-safe map lookup."""
    return F.try_element_at(_col(m), F.lit(key))
