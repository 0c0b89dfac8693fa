"""Parsing of the text fields found in census exports, feed records and forecasts.

Every parser returns NULL for text it cannot read, so callers decide whether
that means "reject the row" (strict) or "treat as missing" (lenient).
Timestamps come out as midnight UTC; the session time zone must be UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census day text: the three forms found in the export.
_MDY = r"^\d{2}/\d{2}/\d{4}$"
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"
_ISO_MIDNIGHT = r"^\d{4}-\d{2}-\d{2}T00:00:00\.000$"

# Feed day text: a day, optionally a time with optional fraction and zone.
_FEED_INSTANT = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2}:\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"

# Tokens read as "no value" in count and forecast text.
MISSING_TOKENS = ("", "N/A")

_WHOLE = r"^(-?\d+)(?:\.0+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def census_day(text: str | Column) -> Column:
    """Census day text (MM/dd/yyyy, yyyy-MM-dd or yyyy-MM-ddT00:00:00.000) as midnight UTC.

    Text in any other form, impossible dates and NULL give NULL.
    """
    t = _col(text)
    return (
        F.when(t.rlike(_MDY), F.try_to_timestamp(t, F.lit("MM/dd/yyyy")))
        .when(t.rlike(_ISO_DAY), F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
        .when(t.rlike(_ISO_MIDNIGHT), F.try_to_timestamp(F.substring(t, 1, 10), F.lit("yyyy-MM-dd")))
    )


def feed_day(text: str | Column) -> Column:
    """Feed day text as the UTC day of its instant, kept as midnight UTC.

    Accepts ``yyyy-MM-dd`` optionally followed by ``T``, ``HH:mm:ss``, a
    fraction and a zone (``Z`` or ``+hh:mm``/``-hh:mm``). Text without a zone
    is UTC. The fraction never moves the instant across a day boundary, so
    it is dropped before parsing.
    """
    t = _col(text)
    day = F.regexp_extract(t, _FEED_INSTANT, 1)
    clock = F.regexp_extract(t, _FEED_INSTANT, 2)
    zone = F.regexp_extract(t, _FEED_INSTANT, 3)
    normalised = F.concat(
        day,
        F.lit("T"),
        F.when(clock == "", F.lit("00:00:00")).otherwise(clock),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    instant = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(t.rlike(_FEED_INSTANT), F.date_trunc("DAY", instant))


def shelter_id_text(text: str | Column) -> Column:
    """Decimal digits after trimming white space, as a long; anything else is NULL."""
    trimmed = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^\d+$"), trimmed.try_cast("bigint"))


def _strip_marks(text: Column) -> Column:
    return F.regexp_replace(text, '[,"]', "")


def is_missing_text(text: str | Column) -> Column:
    """NULL, empty or 'N/A' once commas and double quotes are removed."""
    cleaned = _strip_marks(_col(text))
    return cleaned.isNull() | cleaned.isin(*MISSING_TOKENS)


def whole_number(text: str | Column) -> Column:
    """Count text as a long: commas and quotes removed, a zero fraction allowed.

    NULL for missing text and for text that is not a whole number; use
    :func:`count_status` to tell the two apart.
    """
    cleaned = _strip_marks(_col(text))
    return F.when(cleaned.rlike(_WHOLE), F.regexp_extract(cleaned, _WHOLE, 1).try_cast("bigint"))


def count_status(text: str | Column) -> Column:
    """'missing', 'ok' or 'bad' for one count's text."""
    return (
        F.when(is_missing_text(text), F.lit("missing"))
        .when(whole_number(text).isNotNull(), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )


def clean_decimal(text: str | Column, strict: bool = True) -> Column:
    """Forecast text as a double: quotes and commas removed; NULL, empty and 'N/A' are missing.

    With ``strict`` any other unreadable text raises an error, as a failed
    number parse should; otherwise it becomes NULL. NaN is treated as missing.
    """
    t = _col(text)
    cleaned = _strip_marks(t)
    value = cleaned.try_cast("double")
    value = F.when(~F.isnan(value), value)
    if strict:
        value = F.when(
            ~is_missing_text(t) & value.isNull() & ~F.lower(cleaned).isin("nan"),
            F.raise_error(F.concat(F.lit("unreadable number: "), t)).cast("double"),
        ).otherwise(value)
    return F.when(~is_missing_text(t), value)
