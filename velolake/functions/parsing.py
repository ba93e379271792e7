"""Strict parsers for the text fields of raw journey lines and weather days.

Raw values arrive as text and are often dirty.  Each parser validates the
whole text against an exact layout with a regular expression, rewrites it into
ISO order and lets ``try_cast`` reject impossible calendar values, so a bad
value becomes NULL instead of failing the job (Spark's ANSI mode raises on a
plain cast).  Times are wall-clock values without a zone: they are cast to
``timestamp_ntz``, so the session time zone never shifts them (a London clock
change gap such as 01:30 on 2012-03-25 keeps its 01:30).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TimeLayout:
    """A text layout: a whole-text regex and the ISO rewrite of its groups."""

    name: str
    pattern: str
    iso: str


# The extract's standard layout: two-digit day, month, hour and minute, four-digit year.
DAY_FIRST_MINUTES = TimeLayout(
    "dd/MM/yyyy HH:mm",
    r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z",
    "$3-$2-$1 $4:$5:00",
)
DAY_FIRST_SECONDS = TimeLayout(
    "dd/MM/yyyy HH:mm:ss",
    r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z",
    "$3-$2-$1 $4:$5:$6",
)
DAY_FIRST_UNPADDED = TimeLayout(
    "d/M/yyyy H:mm",
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z",
    "$3-$2-$1 $4:$5:00",
)
ISO_MINUTES = TimeLayout(
    "yyyy-MM-dd HH:mm",
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2})\z",
    "$1-$2-$3 $4:$5:00",
)
DAY_FIRST_DASHED = TimeLayout(
    "dd-MM-yyyy HH:mm",
    r"^([0-9]{2})-([0-9]{2})-([0-9]{4}) ([0-9]{2}):([0-9]{2})\z",
    "$3-$2-$1 $4:$5:00",
)

STANDARD_LAYOUTS: tuple[TimeLayout, ...] = (DAY_FIRST_MINUTES,)
# Layouts tried in order by the tolerant parser, after trimming outer spaces.
TOLERANT_LAYOUTS: tuple[TimeLayout, ...] = (
    DAY_FIRST_MINUTES,
    DAY_FIRST_SECONDS,
    DAY_FIRST_UNPADDED,
    ISO_MINUTES,
    DAY_FIRST_DASHED,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _layout_value(text: Column, layout: TimeLayout) -> Column:
    iso = F.regexp_replace(text, F.lit(layout.pattern), F.lit(layout.iso))
    return F.when(text.rlike(layout.pattern), iso.try_cast("timestamp_ntz"))


def parse_wallclock(
    c: Column | str,
    layouts: tuple[TimeLayout, ...] = STANDARD_LAYOUTS,
    trim: bool = False,
) -> Column:
    """Parse text into a ``timestamp_ntz``; the first layout that matches the
    whole text and names a real calendar time wins, anything else is NULL."""
    text = _col(c)
    if trim:
        text = F.trim(text)
    values = [_layout_value(text, layout) for layout in layouts]
    return values[0] if len(values) == 1 else F.coalesce(*values)


def is_unparsed(raw: Column | str, parsed: Column | str) -> Column:
    """True where a raw text is present but its parsed value is NULL."""
    return _col(raw).isNotNull() & _col(parsed).isNull()


# Patterns end in \z: $ would also match before a final line break.
# An optional sign and ASCII digits; the 32-bit range is enforced by try_cast.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def parse_int(c: Column | str) -> Column:
    """Parse whole-number text (``+433``, ``-12``) into an int; NULL otherwise."""
    text = _col(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


# A leading ISO date, optionally followed by a time part after ``T`` or a space.
LEADING_ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([T ].*)?\z"


def parse_leading_date(c: Column | str) -> Column:
    """The calendar date in a text's leading ``yyyy-MM-dd``; NULL if invalid."""
    text = _col(c)
    return F.when(
        text.rlike(LEADING_ISO_DATE),
        F.regexp_extract(text, LEADING_ISO_DATE, 1).try_cast("date"),
    )


def wallclock_literal(value: str) -> Column:
    """A ``timestamp_ntz`` literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.lit(value).cast("timestamp_ntz")
