"""Display formats checked against Python's own number formatting, value by value."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from danbi.functions import (
    format_count,
    format_location,
    format_marker,
    format_millions,
    format_percent,
    format_temperature,
    format_won,
    weather_label,
)

EDGE = [2.5, 0.25, 0.35, 12.25, -0.04, 1234567.5, -1500.0, 0.0, 0.05, 1e15 + 0.5, -2.5, 999999.5]


def _values():
    rng = random.Random(11)
    vals = EDGE + [rng.uniform(-1e9, 1e9) for _ in range(300)] + [round(rng.uniform(-100, 100), 3) for _ in range(300)]
    return vals


def test_formats_match_python(spark):
    vals = _values()
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = df.select("x", format_won("x").alias("won"), format_millions("x").alias("mil"),
                     format_percent("x").alias("pct"), format_temperature("x").alias("temp"),
                     format_marker("x").alias("mark"), format_location("x", "x").alias("loc")).collect()
    for r in rows:
        v = r.x
        assert r.won == f"₩ {v:,.0f}", v
        assert r.mil == f"₩{v / 1e6:.1f}M", v
        assert r.pct == f"{v:.1f}%", v
        assert r.temp == f"{v:.1f} °C", v
        assert r.mark == f"현재 {v:.1f}°C", v
        assert r.loc == f"{v:.2f}°N {v:.2f}°E", v


def test_counts_match_python(spark):
    vals = [0, 7, 12345, -1524135, 10**12]
    df = spark.createDataFrame([(v,) for v in vals], "n long")
    for r in df.select("n", format_count("n", "건").alias("t")).collect():
        assert r.t == f"{r.n:,} 건"


def test_weather_labels(spark):
    codes = [None, -1, 0, 3, 4, 49, 50, 69, 70, 79, 80, 82, 83, 99, 100]

    def python_label(code):
        if code is None:
            return "알 수 없음"
        if code == 0:
            return "맑음 ☀️"
        for bound, label in ((3, "구름 많음 ⛅"), (49, "안개 🌫️"), (69, "비 🌧️"), (79, "눈 🌨️"),
                             (82, "소나기 🌦️"), (99, "뇌우 ⛈️")):
            if code <= bound:
                return label
        return "알 수 없음"

    df = spark.createDataFrame([(c,) for c in codes], "c int")
    for r in df.select("c", weather_label("c").alias("l")).collect():
        assert r.l == python_label(r.c)


def test_null_gives_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    r = df.select(format_won("x").alias("a"), format_percent("x").alias("b"),
                  format_temperature(F.col("x")).alias("c")).first()
    assert (r.a, r.b, r.c) == (None, None, None)
