"""Sales fact rows and the reports served from them.

Every report is a plain ``groupBy`` so that Spark aggregates partially on the
map side before shuffling: a seller or region holding a large share of all
rows sends one partial row per task, not its rows, through the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.money import exact_mean, money_sum, net_total

# The nine columns of a sale, in table order.
SALE_COLUMNS = [
    "id_venta",
    "fecha",
    "region",
    "categoria",
    "producto",
    "cantidad",
    "precio_unitario",
    "descuento_pct",
    "vendedor",
]
SUMMARY_KEYS = ["region", "categoria", "vendedor"]
FACT_COLUMNS = SALE_COLUMNS + ["total"]


def fact_rows(staged: DataFrame, processed_at: dt.datetime | Column | None = None,
              with_processed_at: bool = False) -> DataFrame:
    """Fact rows: the nine sale columns unchanged plus the exact net ``total``.

    No row is filtered or deduplicated. With ``with_processed_at`` a
    ``_procesado_at`` column is added: ``processed_at`` when given, else the
    query's start instant, which Spark evaluates once per query.
    """
    cols = [F.col(c) for c in SALE_COLUMNS] + [net_total().alias("total")]
    if with_processed_at:
        if processed_at is None:
            stamp = F.current_timestamp()
        elif isinstance(processed_at, Column):
            stamp = processed_at
        else:
            stamp = F.lit(processed_at).cast("timestamp")
        cols.append(stamp.alias("_procesado_at"))
    return staged.select(*cols)


def sales_by_region(fact: DataFrame) -> DataFrame:
    """Sales count and exact total per region, ordered by region (null first)."""
    return (
        fact.groupBy("region")
        .agg(F.count(F.lit(1)).alias("ventas"), money_sum("total").alias("total_ventas"))
        .orderBy(F.col("region").asc_nulls_first())
    )


def sales_summary(fact: DataFrame) -> DataFrame:
    """Per region, category and seller: sale count, exact total and mean sale."""
    return fact.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("num_ventas"),
        money_sum("total").alias("total_vendido"),
        exact_mean("total").alias("ticket_promedio"),
    )


def top_groups(summary: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` summary groups with the largest total sold.

    Ties break on the group keys so the result is deterministic; Spark plans
    this as a single top-k per task followed by a merge of ``k`` rows each.
    """
    order = [F.col("total_vendido").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in SUMMARY_KEYS
    ]
    return summary.orderBy(*order).limit(k)


def daily_sales(fact: DataFrame) -> DataFrame:
    """Sales count and exact total per sale day, null day as its own row."""
    return fact.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("ventas"), money_sum("total").alias("total_ventas")
    )


def monthly_sales_by_region(fact: DataFrame) -> DataFrame:
    """Count, exact total and mean sale per calendar month and region."""
    return (
        fact.where(F.col("fecha").isNotNull())
        .withColumn("mes", F.trunc("fecha", "month"))
        .groupBy("mes", "region")
        .agg(
            F.count(F.lit(1)).alias("ventas"),
            money_sum("total").alias("total_ventas"),
            exact_mean("total").alias("ticket_promedio"),
        )
    )


def sales_by_seller(fact: DataFrame) -> DataFrame:
    """Sales count, units and exact total per seller."""
    return fact.groupBy("vendedor").agg(
        F.count(F.lit(1)).alias("ventas"),
        F.sum("cantidad").cast("bigint").alias("unidades"),
        money_sum("total").alias("total_vendido"),
    )


def sales_rollup(fact: DataFrame) -> DataFrame:
    """Summary with subtotals per seller, category, region and a grand total.

    The finest level is aggregated first; the rollup then runs over those
    groups, so Spark's expand step multiplies group rows rather than sales.
    ``nivel`` counts the rolled-up keys, which tells a rolled-up null from a
    null stored in the data.
    """
    finest = fact.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("total").alias("_s")
    )
    nivel = sum((F.grouping(c) for c in SUMMARY_KEYS), F.lit(0)).cast("int")
    return finest.rollup(*SUMMARY_KEYS).agg(
        nivel.alias("nivel"),
        F.sum("_n").cast("bigint").alias("num_ventas"),
        F.sum("_s").cast("decimal(38,2)").alias("total_vendido"),
    ).select("nivel", *SUMMARY_KEYS, "num_ventas", "total_vendido")


def region_share(fact: DataFrame) -> DataFrame:
    """Each region's exact total and its share of the grand total as a double.

    The grand total is a window over the per-region rows, which number one per
    region, so no sales row leaves its task for it.
    """
    regional = fact.groupBy("region").agg(money_sum("total").alias("total_ventas"))
    grand = F.sum("total_ventas").over(Window.partitionBy())
    share = F.when(grand != 0, F.col("total_ventas").cast("double") / grand.cast("double"))
    return regional.select("region", "total_ventas", share.alias("share"))


def top_products_per_region(fact: DataFrame, k: int = 3, buckets: int = 64) -> DataFrame:
    """The ``k`` products with the largest exact total in each region.

    Products are first ranked inside (region, hash bucket of product) and only
    the best ``k`` of each bucket reach the final per-region ranking, so a
    region with very many products is split across tasks.
    """
    per_product = (
        fact.where(F.col("producto").isNotNull())
        .groupBy("region", "producto")
        .agg(F.sum("total").cast("decimal(38,2)").alias("total_vendido"),
             F.count(F.lit(1)).alias("ventas"))
        .where(F.col("total_vendido").isNotNull())
    )
    order = [F.col("total_vendido").desc(), F.col("producto").asc()]
    bucket = F.pmod(F.hash("producto"), F.lit(buckets))
    local = (
        per_product.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(Window.partitionBy("region", "_b").orderBy(*order)))
        .where(F.col("_r") <= k)
    )
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("region").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select(
        "region", F.col("rank").cast("int").alias("rank"), "producto", "total_vendido", "ventas"
    )


def discount_mix(fact: DataFrame) -> DataFrame:
    """Sales count and exact total per discount percentage, as stored."""
    return fact.groupBy("descuento_pct").agg(
        F.count(F.lit(1)).alias("ventas"), money_sum("total").alias("total_vendido")
    )


def returns_report(fact: DataFrame) -> DataFrame:
    """Returns (negative quantity) per region with units, value and return rate."""
    is_return = F.col("cantidad") < 0
    return (
        fact.groupBy("region")
        .agg(
            F.count(F.when(is_return, 1)).alias("devoluciones"),
            F.sum(F.when(is_return, F.col("cantidad"))).alias("_u"),
            F.sum(F.when(is_return, F.col("total"))).alias("_v"),
            F.count(F.lit(1)).alias("_rows"),
        )
        .where(F.col("devoluciones") > 0)
        .select(
            "region",
            "devoluciones",
            (-F.col("_u")).cast("bigint").alias("unidades_devueltas"),
            (-F.col("_v")).cast("decimal(38,2)").alias("importe_devuelto"),
            (F.col("devoluciones") / F.col("_rows")).cast("double").alias("tasa"),
        )
    )


def summary_reconciliation(fact: DataFrame) -> DataFrame:
    """Check per region that the summary's counts and totals add up to the regional report."""
    regional = fact.groupBy("region").agg(
        F.count(F.lit(1)).alias("ventas"), money_sum("total").alias("total_ventas")
    )
    rolled = sales_summary(fact).groupBy("region").agg(
        F.sum("num_ventas").cast("bigint").alias("num_ventas_sum"),
        F.sum("total_vendido").cast("decimal(38,2)").alias("total_vendido_sum"),
    ).withColumnRenamed("region", "_region")
    joined = regional.join(rolled, regional["region"].eqNullSafe(rolled["_region"]), "full")
    region = F.coalesce(F.col("region"), F.col("_region"))
    cuadra = F.coalesce(
        (F.col("ventas") == F.col("num_ventas_sum"))
        & F.col("total_ventas").eqNullSafe(F.col("total_vendido_sum")),
        F.lit(False),
    )
    return joined.select(
        region.alias("region"), "ventas", "num_ventas_sum", "total_ventas",
        "total_vendido_sum", cuadra.alias("cuadra"),
    )
