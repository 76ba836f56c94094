"""Summaries for readers who may see aggregates but no single sale."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.money import exact_mean, money_sum
from custodia.operators.sales import SUMMARY_KEYS


def protected_summary(fact: DataFrame, smallest: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Sales summary whose every row rests on at least ``smallest`` different sales.

    Groups by region, category and seller come first (``nivel`` 0). Rows of smaller groups are
    pooled by region and category, then by region, then all together; columns that a row pools
    are null. Rows that stay below the limit even then are withheld. ``keep`` stores what a level
    passes on, so that each level reads only the rows left over by the one before.
    """
    if smallest < 1:
        raise ValueError("a group needs at least one sale")
    rest, levels = fact.select("id_venta", *SUMMARY_KEYS, "total"), []
    for level in range(len(SUMMARY_KEYS) + 1):
        keys = SUMMARY_KEYS[: len(SUMMARY_KEYS) - level]
        groups = keep(rest.groupBy(*keys).agg(
            F.count_distinct("id_venta").alias("_sales"), F.count(F.lit(1)).alias("num_ventas"),
            money_sum("total").alias("total_vendido"), exact_mean("total").alias("ticket_promedio")))
        pooled = [F.lit(None).cast("string").alias(c) for c in SUMMARY_KEYS[len(keys):]]
        levels.append(groups.where(F.col("_sales") >= smallest).select(
            F.lit(level).alias("nivel"), *keys, *pooled, "num_ventas", "total_vendido", "ticket_promedio"))
        if keys:
            small = groups.where(F.col("_sales") < smallest).select(*[F.col(c).alias(f"_{c}") for c in keys])
            rest = keep(rest.join(small, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left_semi"))
    shown = levels[0]
    for groups in levels[1:]:
        shown = shown.unionByName(groups)
    return shown
