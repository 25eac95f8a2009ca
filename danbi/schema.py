"""Column contracts of the order table, the product master and forecasts.

The dashboard's workbooks carry Korean headers; the tables carry English
names. Both spellings are accepted wherever a table is conformed.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SUM_MONEY = T.DecimalType(38, 2)

# Order table: English name, Spark type, required by the reports.
ORDER_COLUMNS = [
    ("order_id", T.LongType(), False),
    ("customer_id", T.LongType(), False),
    ("product_id", T.StringType(), True),
    ("order_date", T.StringType(), True),
    ("quantity", T.LongType(), True),
    ("amount", MONEY, True),
    ("region", T.StringType(), True),
    ("status", T.StringType(), True),
]

# Product master: supplier is required because the product report groups by it.
PRODUCT_COLUMNS = [
    ("product_id", T.StringType(), True),
    ("product_name", T.StringType(), True),
    ("category", T.StringType(), True),
    ("brand", T.StringType(), True),
    ("supplier", T.StringType(), True),
    ("unit_price", MONEY, False),
    ("stock", T.LongType(), False),
]

REQUIRED_ORDER = [name for name, _, required in ORDER_COLUMNS if required]
REQUIRED_PRODUCT = [name for name, _, required in PRODUCT_COLUMNS if required]

# Workbook headers of the order workbook, with the accepted aliases, mapped to
# table names. Header order is the canonical order used in messages.
ORDER_HEADERS = [
    ("주문ID", ("주문ID",), "order_id"),
    ("고객ID", ("고객ID",), "customer_id"),
    ("상품ID", ("상품ID",), "product_id"),
    ("주문일자", ("주문일자", "주문날짜"), "order_date"),
    ("주문수량(EA)", ("주문수량(EA)",), "quantity"),
    ("결제금액(원)", ("결제금액(원)",), "amount"),
    ("배송지역", ("배송지역", "지역"), "region"),
    ("배송상태", ("배송상태",), "status"),
]
ORDER_REQUIRED_HEADERS = ["주문ID", "상품ID", "주문일자", "주문수량(EA)", "결제금액(원)", "배송지역", "배송상태"]

# Workbook headers of the product workbook.
PRODUCT_HEADERS = [
    ("상품ID", ("상품ID",), "product_id"),
    ("상품명", ("상품명",), "product_name"),
    ("카테고리", ("카테고리",), "category"),
    ("브랜드", ("브랜드",), "brand"),
    ("단가(원)", ("단가(원)",), "unit_price"),
    ("공급사", ("공급사",), "supplier"),
    ("재고수량(EA)", ("재고수량(EA)",), "stock"),
]
PRODUCT_REQUIRED_HEADERS = ["상품ID", "상품명", "카테고리", "브랜드"]


def header_aliases(headers) -> dict[str, str]:
    """Map every accepted header spelling to its English column name."""
    return {alias: name for _, aliases, name in headers for alias in aliases}


# Stored forecast response body, as far as the dashboard reads it.
FORECAST_BODY = T.StructType([
    T.StructField("current", T.StructType([
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("weathercode", T.IntegerType()),
    ])),
    T.StructField("hourly", T.StructType([
        T.StructField("time", T.ArrayType(T.StringType())),
        T.StructField("temperature_2m", T.ArrayType(T.DoubleType())),
    ])),
])
