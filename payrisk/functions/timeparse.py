"""Strict parsing of the time texts found in messages and uploaded files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload times: date, then 'T' or one space, then time with 0 to 6 fraction digits.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# Upload times: the four accepted layouts, as (shape check, parse format).
UPLOAD_TIME_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$", "yyyy-MM-dd'T'HH:mm:ss"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$", "yyyy-MM-dd HH:mm"),
    (r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$", "dd/MM/yyyy HH:mm"),
]


def parse_event_time(text: Column) -> Column:
    """Payload time text as a UTC timestamp; anything else, or an impossible date, is NULL."""
    normalised = F.regexp_replace(text, " ", "T")
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def strip_blanks(text: Column) -> Column:
    """Remove surrounding white space, Unicode spaces included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def parse_upload_time(text: Column) -> Column:
    """Upload time text in one of the accepted layouts, read as UTC wall time."""
    trimmed = strip_blanks(text)
    expr = None
    for shape, fmt in UPLOAD_TIME_FORMATS:
        branch = F.try_to_timestamp(trimmed, F.lit(fmt))
        expr = (F.when(trimmed.rlike(shape), branch) if expr is None
                else expr.when(trimmed.rlike(shape), branch))
    return expr
