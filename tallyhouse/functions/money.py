"""SQL expressions for exact money arithmetic.

Amounts are stored as decimals and summed as integer cents. Both types sum exactly in any order, but
Spark widens a sum of decimals beyond 64 bits, which makes it several times slower.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"


def to_cents(amount: str) -> str:
    return f"bigint(({amount}) * 100)"


def from_cents(cents: str) -> str:
    return f"cast(({cents}) * 0.01 AS {AMOUNT_TYPE})"


def line_total_cents(price: str = "priceeach") -> str:
    """Return SQL for an order line's total in cents, by default at the price charged.

    The total is null if the quantity or the price is null.
    """
    return f"quantityordered * {to_cents(price)}"


def total(cents: str) -> Column:
    """Sum an expression in cents and convert it to a decimal amount. Nulls count as zero."""
    return F.expr(from_cents(f"coalesce(sum({cents}), 0)"))
