"""Column expressions: order dates, display formats and weather labels."""

from danbi.functions.dates import order_month, parse_order_date
from danbi.functions.formats import (
    format_count,
    format_location,
    format_marker,
    format_millions,
    format_percent,
    format_temperature,
    format_won,
)
from danbi.functions.weather import weather_label

__all__ = [
    "format_count", "format_location", "format_marker", "format_millions", "format_percent",
    "format_temperature", "format_won", "order_month", "parse_order_date",
]
