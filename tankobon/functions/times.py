"""Readers for the mixed time texts of landed documents.

Accepted: an ISO date ``YYYY-MM-DD``, optionally ``T hh:mm:ss`` with an
optional fraction, then optionally ``Z`` or ``+00:00``; all read as UTC (a
bare date is midnight).  Anything else (``soon``, other offsets, blanks,
edge spaces) is NULL.  Epoch texts (``1736895600.5``, ``1.75E9``) are read
exactly as decimals and truncated to microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?)?(Z|\+00:00)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_utc(c: Column | str) -> Column:
    """ISO text to a UTC timestamp, NULL when the text is not an accepted ISO time.

    Accepted texts are rewritten to ``YYYY-MM-DDThh:mm:ss[.ffffff]Z`` (a bare
    date gets midnight, fractions keep microseconds) and cast, so the result
    does not depend on the session time zone.
    """
    c = _col(c)
    text = F.regexp_replace(c, r"^(\d{4}-\d{2}-\d{2})(Z|\+00:00)?$", "$1T00:00:00")
    text = F.regexp_replace(
        text, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})(\.\d{1,6})?\d*(Z|\+00:00)?$", "$1$2Z")
    return F.when(c.rlike(ISO_UTC_PATTERN), text.try_cast("timestamp"))


def epoch_seconds(c: Column | str) -> Column:
    """Epoch-seconds text (decimal or exponent form) to a timestamp; NaN and junk give NULL.

    Digits beyond microseconds are cut off as text, since a cast would round.
    """
    c = _col(c)
    guarded = F.when(c.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), F.trim(c))
    plain = F.when(guarded.rlike("[eE]"), guarded.try_cast("decimal(38,18)").cast("string")).otherwise(guarded)
    cut = F.regexp_replace(plain, r"(\.\d{6})\d+$", "$1")
    return F.timestamp_micros((cut.try_cast("decimal(38,6)") * F.lit(1000000)).try_cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_iso_text(ts: Column | str) -> Column:
    """A timestamp as ``YYYY-MM-DDThh:mm:ssZ`` in UTC, whatever the session time zone."""
    ts = _col(ts)
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    d = utc_date(ts)
    return F.when(ts.isNotNull(), F.concat(
        F.lpad(F.year(d).cast("string"), 4, "0"), F.lit("-"), two(F.month(d)), F.lit("-"),
        two(F.dayofmonth(d)), F.lit("T"), two(F.floor(secs / 3600)), F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"), two(F.pmod(secs, F.lit(60))),
        F.lit("Z")))
