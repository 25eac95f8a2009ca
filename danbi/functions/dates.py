"""Order-date parsing and the month label derived from it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date forms found in order workbooks. A text matches a form only when the
# whole text (after trimming) has that shape.
ORDER_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/MM/dd",
    "yyyy.MM.dd",
    "yyyyMMdd",
)

# Label of a month whose order date is missing or unreadable; it sorts after
# every yyyy-MM label.
MISSING_MONTH = "NaT"


# Each accepted form as a strict pattern, and how to rewrite a match into the
# ISO text ``yyyy-MM-dd[ HH:mm:ss]`` that a cast reads. Dispatching on the
# pattern first means one parse per row and no failed parse attempts.
_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?$"
_SLASH_OR_DOT = r"^\d{4}([/.])\d{2}\1\d{2}$"
_COMPACT = r"^\d{8}$"


# Every character that counts as white space, such as tabs, no-break and full-width spaces.
WHITE_SPACE = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def trim_white_space(col: Column | str) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE))


def parse_order_date(col: Column | str) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an order-date text, null when unreadable.

    Accepts, after trimming white space, exactly the forms of ``ORDER_DATE_FORMATS``.
    Each row is parsed on its own, so mixed formats in one table are fine and
    the result never depends on row order. Impossible calendar dates such as
    2024-02-30 give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = trim_white_space(c)
    iso = (F.when(text.rlike(_ISO), text)
           .when(text.rlike(_SLASH_OR_DOT), F.translate(text, "/.", "--"))
           .when(text.rlike(_COMPACT), F.concat_ws("-", F.substring(text, 1, 4), F.substring(text, 5, 2),
                                                   F.substring(text, 7, 2))))
    return iso.try_cast("timestamp_ntz")


def order_month(ts: Column | str) -> Column:
    """yyyy-MM label of an order timestamp, or ``NaT`` when it is null."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit(MISSING_MONTH))


def utc_time(col: Column | str) -> Column:
    """Wall-clock time in UTC of an instant, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
