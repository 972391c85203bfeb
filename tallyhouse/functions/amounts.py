"""SQL expressions for exact arithmetic on ``decimal(20,4)`` quantities and monetary amounts."""

from __future__ import annotations


def total(amount: str) -> str:
    """Build SQL that sums a group's amounts, treating nulls as 0."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(30, 4))"


def rounded_product_sql(quantity: str, price: str) -> str:
    """Build SQL for ``quantity * price``, rounded once (half away from zero) to four places.

    The full product needs a precision of 40, so Spark would first round it to a scale of 6.
    Multiplying the quantity's integer and fractional parts separately avoids that precision loss.
    """
    integer_part = f"CAST({quantity} - {quantity} % 1 AS DECIMAL(16, 0))"
    fractional_part = f"CAST({quantity} % 1 AS DECIMAL(4, 4))"
    return f"CAST({integer_part} * {price} + round({fractional_part} * {price}, 4) AS DECIMAL(37, 4))"


def month_start_sql(timestamp: str) -> str:
    """Build SQL that truncates a timestamp to the first day of its month."""
    return f"trunc(CAST({timestamp} AS DATE), 'month')"
