"""Reading integers out of loosely typed text ('2010.0', '7.9', ' 12 ', 'unknown')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def truncated_long(c: Column | str) -> Column:
    """A decimal text truncated toward zero; NaN, infinities, junk and overflow give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    text = F.when(c.rlike(DECIMAL_PATTERN), F.regexp_replace(c, r"\s", ""))
    whole = F.regexp_extract(text, r"^[+-]?\d*", 0)  # cut as text, since a decimal type would round
    return (F.when(text.rlike("[eE]"), text.try_cast("double").try_cast("bigint"))
            .when(whole.rlike(r"\d"), whole.try_cast("bigint"))
            .when(text.isNotNull(), F.lit(0).cast("bigint")))


def guarded_double(c: Column | str) -> Column:
    """A decimal text as a double (ratings and scores); NaN, infinities and junk give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(DECIMAL_PATTERN), F.trim(c).try_cast("double"))
