"""WMO weather code to dashboard label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dashboard weather labels by upper code bound, first match wins:
# 0 clear, <=3 cloudy, <=49 fog, <=69 rain, <=79 snow, <=82 showers,
# <=99 thunderstorm; anything else (null included) is unknown.
CLEAR_LABEL = "맑음 ☀️"
UPPER_BOUND_LABELS = (
    (3, "구름 많음 ⛅"),
    (49, "안개 🌫️"),
    (69, "비 🌧️"),
    (79, "눈 🌨️"),
    (82, "소나기 🌦️"),
    (99, "뇌우 ⛈️"),
)
UNKNOWN_LABEL = "알 수 없음"


def weather_label(code: Column | str) -> Column:
    """Label of a weather code; negative codes fall in the cloudy band."""
    c = F.col(code) if isinstance(code, str) else code
    expr = F.when(c == 0, F.lit(CLEAR_LABEL))
    for bound, label in UPPER_BOUND_LABELS:
        expr = expr.when(c <= bound, F.lit(label))
    return expr.otherwise(F.lit(UNKNOWN_LABEL))
