"""The merged sales table and the dashboard's selection of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from danbi.functions.dates import order_month, parse_order_date
from danbi.operators.conform import check_orders, check_products

KEY = "product_id"

# Parts that the order rows without a product code are dealt into. They all match the same product
# rows, so their merged rows are pairs of both, too many for one task.
NULL_PARTS = 32
# Merged rows without a product code that one task writes, and the most product rows sent to every task for them.
ROWS_PER_TASK = 4_000_000
MOST_SENT = 100_000

# Columns of the detail view, in the order it shows them.
DETAIL_COLUMNS = ["order_id", "order_date", "product_name", "brand", "region", "status", "quantity", "amount"]


def enrich_orders(orders: DataFrame, products: DataFrame, null_parts: int = NULL_PARTS) -> DataFrame:
    """Left-join each order row to every product row with an equal product code.

    Codes compare exactly and null matches null; duplicate codes on the
    product side multiply order rows, and unmatched orders keep null product
    columns. Columns other than the key that both sides carry get ``_x`` and
    ``_y`` suffixes.
    """
    o_schema, p_schema = orders.schema, products.schema
    o_type, p_type = o_schema[KEY].dataType, p_schema[KEY].dataType
    if o_type != p_type:
        raise TypeError(f"product_id is {o_type.simpleString()} in orders but {p_type.simpleString()} in products")
    o_cols, p_cols = o_schema.names, p_schema.names
    shared = (set(o_cols) & set(p_cols)) - {KEY}
    # Most readers need the amount anyway, so no other column is read for this.
    spread = F.xxhash64(F.lit(0), *[F.col(c) for c in o_cols if c == "amount"])
    part = F.when(F.col(KEY).isNull(), F.pmod(spread, F.lit(null_parts))).otherwise(0)
    left = orders.select(*[F.col(c).alias(c + "_x" if c in shared else c) for c in o_cols], part.alias("_part"))
    parts = F.when(F.col(KEY).isNull(), F.sequence(F.lit(0), F.lit(null_parts - 1))).otherwise(F.array(F.lit(0)))
    right = products.select(F.col(KEY).alias("_pid"), F.explode(parts.cast("array<long>")).alias("_in_part"),
                            *[F.col(c).alias(c + "_y" if c in shared else c) for c in p_cols if c != KEY])
    same = F.col(KEY).eqNullSafe(F.col("_pid")) & (F.col("_part") == F.col("_in_part"))
    return left.join(right, same, "left").drop("_pid", "_part", "_in_part")


def prepare_sales(orders: DataFrame, products: DataFrame, null_parts: int = NULL_PARTS) -> DataFrame:
    """Merged sales rows: every order and product column, ``order_ts`` and ``month``.

    Both inputs are checked for their required columns before the join.
    """
    orders = check_orders(orders)
    products = check_products(products)
    ts = parse_order_date("order_date")
    # Dates are read before the merge, where each order row is there once.
    dated = orders.select("*", ts.alias("_order_ts"), order_month(ts).alias("_month"))
    merged = enrich_orders(dated, products, null_parts)
    return merged.select(*[c for c in merged.columns if c not in ("_order_ts", "_month")],
                         F.col("_order_ts").alias("order_ts"), F.col("_month").alias("month"))


def prepare_sales_by_month(orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``prepare_sales`` for a table in folders by month: those with a product code, and those without.

    Rows without a code all match each other, so their merged rows are many times the order rows. These
    order rows are dealt by month before the merge, and their merged rows need not be moved again.
    """
    orders, products = check_orders(orders), check_products(products)
    coded = prepare_sales(orders.where(F.col(KEY).isNotNull()), products.where(F.col(KEY).isNotNull()))
    orders, products = orders.where(F.col(KEY).isNull()), products.where(F.col(KEY).isNull())
    matches = products.count()
    tasks = orders.count() * max(matches, 1) // ROWS_PER_TASK + 1
    dealt = orders.repartitionByRange(tasks, order_month(parse_order_date("order_date")), F.xxhash64(*orders.columns))
    if matches > MOST_SENT:
        return coded, prepare_sales(dealt, products)
    return coded, prepare_sales(dealt, F.broadcast(products), null_parts=1)


def _member(col: str, values) -> F.Column:
    if values is None:
        return F.col(col).isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col(col).isin(values)


def _selection_condition(categories=None, regions=None, statuses=None) -> F.Column:
    return _member("category", categories) & _member("region", regions) & _member("status", statuses)


def selection(categories=None, regions=None, statuses=None) -> F.Column:
    """True for rows whose category, region and status are each in the chosen list.

    ``None`` means every non-null value of that column; an empty list selects
    nothing. Values compare exactly, so case and blanks matter. Never null.
    """
    return F.coalesce(_selection_condition(categories, regions, statuses), F.lit(False))


def filter_sales(sales: DataFrame, categories=None, regions=None, statuses=None) -> DataFrame:
    """Rows whose category, region and status are each in the chosen list (see ``selection``).

    The condition stays a plain conjunction so that each part reaches the
    Parquet scan of its table.
    """
    return sales.where(_selection_condition(categories, regions, statuses))


def has_sales(selected: DataFrame) -> DataFrame:
    """One row, ``has_rows``: whether the selection holds any row (reads at most one)."""
    return selected.select(F.lit(1).alias("_one")).limit(1).agg((F.count("*") > 0).alias("has_rows"))


def sales_detail(selected: DataFrame, columns=DETAIL_COLUMNS) -> DataFrame:
    """Every selected row with the chosen columns, values unchanged, no row limit."""
    return selected.select(*columns)


def sample_sales(selected: DataFrame, fraction: float = 0.01, seed: int | None = 17) -> DataFrame:
    """Bernoulli sample: each row, repeats counted separately, kept with probability ``fraction``."""
    return selected.sample(withReplacement=False, fraction=fraction, seed=seed)
