"""Check that a table has its required columns, then give each column its type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.functions.dates import parse_order_date
from danbi.schema import (
    ORDER_COLUMNS,
    ORDER_HEADERS,
    PRODUCT_COLUMNS,
    PRODUCT_HEADERS,
    REQUIRED_ORDER,
    REQUIRED_PRODUCT,
    header_aliases,
)


class MissingColumns(ValueError):
    """A table lacks columns the reports need."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")


def rename_headers(df: DataFrame, headers) -> DataFrame:
    """Rename workbook headers (Korean, aliases, stray blanks) to table names."""
    aliases = header_aliases(headers)
    columns = df.columns
    taken = set(columns)
    renames = {}
    for name in columns:
        target = aliases.get(name.strip())
        if target and target != name and target not in taken:
            renames[name] = target
            taken.add(target)
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, required: list[str], table: str) -> None:
    """Fail with a message naming every required column that is absent."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumns(table, missing)


def _typed(df: DataFrame, columns) -> list:
    out = []
    for name, dtype, _ in columns:
        if name in df.columns:
            c = F.col(name)
            out.append((c if df.schema[name].dataType == dtype else c.try_cast(dtype)).alias(name))
        else:
            out.append(F.lit(None).cast(dtype).alias(name))
    return out


def check_orders(df: DataFrame) -> DataFrame:
    df = rename_headers(df, ORDER_HEADERS)
    require_columns(df, REQUIRED_ORDER, "order table")
    return df


def check_products(df: DataFrame) -> DataFrame:
    df = rename_headers(df, PRODUCT_HEADERS)
    require_columns(df, REQUIRED_PRODUCT, "product master")
    return df


def conform_orders(df: DataFrame) -> DataFrame:
    """Typed order rows with the parsed ``order_ts``; repeats are kept."""
    df = check_orders(df)
    typed = df.select(*_typed(df, ORDER_COLUMNS))
    return typed.select(
        "order_id", "customer_id", "product_id",
        parse_order_date("order_date").alias("order_ts"),
        "quantity", "amount", "region", "status",
    )


def conform_products(df: DataFrame) -> DataFrame:
    """Typed product rows; values are not trimmed or case-folded."""
    df = check_products(df)
    return df.select(*_typed(df, PRODUCT_COLUMNS))
