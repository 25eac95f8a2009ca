"""Delivery-region text folded to the short region name the dashboard lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Official names of Korea's first-level administrative divisions (with the
# older names of provinces renamed recently) and their short names.
OFFICIAL_TO_SHORT = {
    "서울특별시": "서울", "부산광역시": "부산", "대구광역시": "대구", "인천광역시": "인천",
    "광주광역시": "광주", "대전광역시": "대전", "울산광역시": "울산", "세종특별자치시": "세종",
    "경기도": "경기", "강원도": "강원", "강원특별자치도": "강원", "충청북도": "충북", "충청남도": "충남",
    "전라북도": "전북", "전북특별자치도": "전북", "전라남도": "전남", "경상북도": "경북", "경상남도": "경남",
    "제주특별자치도": "제주", "제주도": "제주",
}


def short_region(col: Column | str) -> Column:
    """First word of the trimmed region text, official names mapped to short names.

    '서울 ', '서울특별시' and a street address starting with '서울특별시' all give
    '서울'; null and blank texts give null.
    """
    c = F.col(col) if isinstance(col, str) else col
    first = F.split(F.trim(c), " ").getItem(0)
    pairs = []
    for official, short in OFFICIAL_TO_SHORT.items():
        pairs += [F.lit(official), F.lit(short)]
    mapped = F.coalesce(F.try_element_at(F.create_map(*pairs), first), first)
    return F.when(F.length(first) > 0, mapped)
