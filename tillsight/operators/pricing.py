"""Pairing sales lines with catalogue prices.

The catalogue does not grow with the sales, so the join broadcasts it, but only
after counting that it is below a row bound; a larger catalogue falls back to a
shuffle join, where adaptive execution splits the partition of a very common
product code (a carrier bag can be on a twelfth of all lines).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most catalogue rows that are broadcast to every executor. A row here is a
# product code and a price, well under 100 bytes, so the bound keeps the
# broadcast below about 200 MB.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows, so the check stays cheap
    however large ``df`` is. Above the bound the planner keeps a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def known_customer_lines(pos: DataFrame, customer_col: str = "customer_id") -> DataFrame:
    """Sales lines with a customer; anonymous sales carry no loyalty card."""
    return pos.filter(F.col(customer_col).isNotNull())


def catalogue_prices(product: DataFrame, code_col: str = "product_code",
                     price_col: str = "price", details: tuple[str, ...] = ()) -> DataFrame:
    """Every catalogue row as (code, price) and any further ``details``; repeated
    codes stay repeated."""
    return product.select(F.col(code_col).alias("product_code"),
                          F.col(price_col).alias("price"), *details)


def line_value(quantity: Column | str, price: Column | str) -> Column:
    """Quantity times price, exact in decimals; NULL if either is NULL."""
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    price = F.col(price) if isinstance(price, str) else price
    return quantity * price


def valued_lines(pos: DataFrame, product: DataFrame,
                 columns: tuple[str, ...] = ("line_id", "customer_id", "product_code",
                                             "quantity", "purchase_time"),
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                 details: tuple[str, ...] = ()) -> DataFrame:
    """Lines of known customers paired with every catalogue row of equal code.

    Codes compare exactly (case and spaces count) and a NULL code matches
    nothing, so unpaired lines drop out; a code listed twice in the catalogue
    pairs twice. Adds ``price``, ``transaction_value`` and the catalogue's ``details``.
    """
    prices = bounded_broadcast(catalogue_prices(product, details=details), max_broadcast_rows)
    lines = known_customer_lines(pos).select(*columns)
    paired = lines.join(prices, "product_code", "inner")
    if "quantity" not in columns:
        return paired.select(*columns, "price", *details)
    return paired.select(*columns, "price",
                         line_value("quantity", "price").alias("transaction_value"), *details)


def unpaired_lines(pos: DataFrame, product: DataFrame,
                   max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Lines of known customers whose code matches no catalogue row."""
    codes = bounded_broadcast(product.select("product_code").distinct(),
                              max_broadcast_rows)
    return known_customer_lines(pos).join(codes, "product_code", "left_anti")
