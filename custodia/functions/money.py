"""Exact money arithmetic on decimals.

A sale's net amount is quantity times unit price less a whole-number discount
percentage, computed exactly in decimal and rounded half away from zero to
cents. Sums stay exact; averages are taken in whole cents with integer
division so that large groups never round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(38,2)"


def net_total(
    quantity: str = "cantidad",
    price: str = "precio_unitario",
    discount_pct: str = "descuento_pct",
) -> Column:
    """Net amount of a sale, ``round(q * p * (100 - d) / 100, 2)`` as decimal(18,2).

    Null when any input is null. Under ANSI mode an amount that does not fit
    decimal(18,2) fails the job rather than being truncated.
    """
    exact = F.col(quantity) * F.col(price) * (F.lit(100) - F.col(discount_pct)) / F.lit(100)
    return F.round(exact, 2).cast(MONEY)


def money_sum(column: str) -> Column:
    """Exact sum of a money column; null when it has no non-null value."""
    return F.sum(F.col(column)).cast(MONEY_SUM)


def exact_mean_sql(column: str) -> str:
    """SQL for the mean of a money column in whole cents, rounded half away from zero.

    With S the sum in cents and n the count of non-null values, the mean is
    ``sign(S) * ((2|S| + n) div (2n))`` cents. Null when n is 0.
    """
    c = "`" + column.replace("`", "``") + "`"
    cents = f"CAST(sum({c}) * 100 AS DECIMAL(38,0))"
    n = f"count({c})"
    magnitude = f"((2 * abs({cents}) + {n}) div (2 * {n}))"
    signed = f"CASE WHEN {cents} < 0 THEN -{magnitude} ELSE {magnitude} END"
    return f"CAST(CAST({signed} AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))"


def exact_mean(column: str) -> Column:
    """Aggregate column for :func:`exact_mean_sql`."""
    return F.expr(exact_mean_sql(column))
