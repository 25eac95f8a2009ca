"""Display formats of the dashboard cards, charts and tables.

Every format rounds the double's exact binary value half to even, as the
dashboard's own number formatting does: ``format_number`` keeps that rule,
while ``format_string`` and ``bround`` do not. Decimal sums are turned into
doubles first so that 2.5 shows as 2 and 0.25 as 0.2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WON = "₩"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _fixed(c: Column, pattern: str) -> Column:
    """Plain decimal text of a double with a DecimalFormat pattern, no separators."""
    return F.call_function("format_number", c.cast("double"), F.lit(pattern))


def format_won(c: Column | str) -> Column:
    """'₩ 1,234,568': whole won with thousands separators, minus after the blank."""
    v = _col(c).cast("double")
    return F.concat(F.lit(WON + " "), F.format_number(v, 0))


def format_millions(c: Column | str) -> Column:
    """'₩558.7M': millions of won with one decimal and no separators."""
    v = _col(c).cast("double") / F.lit(1e6)
    return F.concat(F.lit(WON), _fixed(v, "0.0"), F.lit("M"))


def format_percent(c: Column | str) -> Column:
    """'78.9%': one decimal and a percent sign."""
    return F.concat(_fixed(_col(c), "0.0"), F.lit("%"))


def format_count(c: Column | str, unit: str) -> Column:
    """'12,345 건': an integer with thousands separators, a blank and its unit."""
    return F.concat(F.format_number(_col(c).cast("long"), 0), F.lit(" " + unit))


def format_temperature(c: Column | str) -> Column:
    """'21.4 °C': one decimal, a blank and the unit."""
    return F.concat(_fixed(_col(c), "0.0"), F.lit(" °C"))


def format_marker(c: Column | str) -> Column:
    """'현재 21.4°C': the chart's current-hour marker text."""
    return F.concat(F.lit("현재 "), _fixed(_col(c), "0.0"), F.lit("°C"))


def format_location(lat: Column | str, lon: Column | str) -> Column:
    """'37.57°N 126.98°E': two decimals each; negative values keep the minus."""
    return F.concat(_fixed(_col(lat), "0.00"), F.lit("°N "), _fixed(_col(lon), "0.00"), F.lit("°E"))
