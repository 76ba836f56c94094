"""Checks and clean-up of staged sales before the fact build."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.functions.text import normal_form
from custodia.functions.money import net_total
from custodia.operators.sales import SALE_COLUMNS
from custodia.session import stored

STAGED_COLUMNS = SALE_COLUMNS + ["_archivo", "_cargado_at"]
DIMENSION_COLUMNS = ["region", "categoria", "producto", "vendedor"]


def quarantine_reason():
    """The first rule a staged row breaks, or null for a clean row."""
    c = F.col
    return (
        F.when(c("fecha").isNull(), "null_fecha")
        .when(c("region").isNull() | c("categoria").isNull() | c("producto").isNull()
              | c("vendedor").isNull(), "null_key")
        .when(c("cantidad").isNull() | (c("cantidad") == 0), "bad_cantidad")
        .when(c("precio_unitario").isNull() | (c("precio_unitario") <= 0), "bad_precio")
        .when(c("descuento_pct").isNull() | (c("descuento_pct") < 0) | (c("descuento_pct") > 100),
              "bad_descuento")
    )


def split_quarantine(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split staged rows into (clean rows, quarantined rows with ``reason``).

    Both halves come from one projection of the input, so together they hold
    every input row exactly once.
    """
    judged = staged.select(*STAGED_COLUMNS, quarantine_reason().alias("reason"))
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    quarantined = judged.where(F.col("reason").isNotNull())
    return clean, quarantined


def dealt_by_sale(rows: DataFrame) -> DataFrame:
    """``rows`` dealt to tasks by sale id, for groupings whose keys include ``id_venta``.

    Spark would otherwise group each task's input before the shuffle. Nearly every sale id is
    there once, so that keeps the whole input in memory, or spills it, and combines next to nothing.
    """
    return rows.repartition("id_venta")


def distinct_rows(staged: DataFrame) -> DataFrame:
    """Staged rows with exact repeats removed; corrections sharing an id all stay."""
    return dealt_by_sale(staged.select(*STAGED_COLUMNS)).distinct()


def duplicate_ids(staged: DataFrame) -> DataFrame:
    """Sale ids held by more than one staged row, with their distinct versions.

    Rows are shuffled once, by sale id: exact repeats collapse first, then
    the versions of each id are counted where they are.
    """
    versions = dealt_by_sale(staged.select(*STAGED_COLUMNS)).groupBy(*STAGED_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("id_venta")
        .agg(
            F.sum("_n").cast("bigint").alias("filas"),
            F.count(F.lit(1)).alias("versiones"),
            F.min("_cargado_at").alias("first_cargado_at"),
            F.max("_cargado_at").alias("last_cargado_at"),
        )
        .where(F.col("filas") > 1)
    )


def text_variants(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Dimension values stored in several spellings with one normal form.

    Values are counted per column first; the normal form is computed once per
    distinct stored value and the variants of one form are gathered from
    those few rows.
    """
    columns = columns or DIMENSION_COLUMNS
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in columns
    ]))
    counted = (
        staged.select(pairs.alias("p"))
        .select("p.columna", "p.valor")
        .where(F.col("valor").isNotNull())
        .groupBy("columna", "valor")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        counted.withColumn("forma", normal_form(F.col("valor")))
        .groupBy("columna", "forma")
        .agg(F.sort_array(F.collect_list("valor")).alias("variantes"),
             F.sum("_n").cast("bigint").alias("filas"))
        .where(F.size("variantes") >= 2)
    )


def seller_region_conflicts(staged: DataFrame) -> DataFrame:
    """Sellers recorded in more than one region, with their main region."""
    per_pair = (
        staged.where(F.col("vendedor").isNotNull() & F.col("region").isNotNull())
        .groupBy("vendedor", "region")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("_n")).alias("neg"), F.col("region").alias("r"))))
    return (
        per_pair.groupBy("vendedor")
        .agg(
            F.sort_array(F.collect_list("region")).alias("regiones"),
            ranked.alias("_ranked"),
            F.sum("_n").alias("_rows"),
        )
        .where(F.size("regiones") > 1)
        .select(
            "vendedor",
            "regiones",
            F.col("_ranked")[0]["r"].alias("region_principal"),
            (F.col("_rows") + F.col("_ranked")[0]["neg"]).cast("bigint").alias("filas_fuera"),
        )
    )


def column_profile(staged: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Row count, nulls and exact distinct non-null values of every column.

    One aggregation per column, each reading only its own column from the
    columnar files, stacked into one row per column.
    """
    columns = columns or staged.columns
    parts = [
        staged.agg(
            F.lit(c).alias("columna"),
            F.count(F.lit(1)).alias("filas"),
            F.count(F.when(F.col(c).isNull(), 1)).alias("nulos"),
            F.count_distinct(F.col(c)).alias("distintos"),
        )
        for c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def utc_date(column: str):
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(column)) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(staged: DataFrame) -> DataFrame:
    """Per sale month: rows, rows loaded more than 2 and 90 days late, and the greatest lag."""
    lag = F.datediff(utc_date("_cargado_at"), F.col("fecha"))
    return (
        staged.where(F.col("fecha").isNotNull())
        .select(F.trunc("fecha", "month").alias("mes"), lag.alias("_lag"))
        .groupBy("mes")
        .agg(
            F.count(F.lit(1)).alias("filas"),
            F.count(F.when(F.col("_lag") > 2, 1)).alias("tardias"),
            F.count(F.when(F.col("_lag") > 90, 1)).alias("tardias_90"),
            F.max("_lag").cast("int").alias("max_lag_days"),
        )
    )


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge staged rows into the latest-version table keyed by ``id_venta``.

    Each id keeps its row with the greatest ``_cargado_at``; rows tied at
    that instant resolve to the one that sorts last over the nine sale
    columns with nulls first. The choice is one ``max`` over a struct, an
    associative aggregate, so merging in any batches or order, or merging a
    batch twice, gives the same table.
    """
    keep = ["_cargado_at"] + SALE_COLUMNS
    rows = batch.select(*keep)
    if current is not None:
        rows = current.select(*keep).unionByName(rows)
    latest = dealt_by_sale(rows).groupBy("id_venta").agg(
        F.max(F.struct(*[F.col(c) for c in ["_cargado_at"] + SALE_COLUMNS[1:]])).alias("_w")
    )
    return latest.select("id_venta", *[F.col("_w")[c].alias(c) for c in ["_cargado_at"] + SALE_COLUMNS[1:]]) \
        .select(*keep)


def latest_fact(merged: DataFrame) -> DataFrame:
    """The nine sale columns and exact total of each id's latest version."""
    return merged.select(*SALE_COLUMNS, net_total().alias("total"))


def preferred_spellings(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """(columna, valor, preferido) for every stored value that has a more usual spelling.

    Of the spellings with one normal form, the one with most rows is preferred, ties to the
    smallest by code point.
    """
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("columna"), F.col(c).alias("valor")) for c in columns or DIMENSION_COLUMNS]))
    counted = (sales.select(pairs.alias("p")).select("p.*").where(F.col("valor").isNotNull())
               .groupBy("columna", "valor").agg(F.count(F.lit(1)).alias("n"))
               .withColumn("forma", normal_form(F.col("valor"))))
    best = counted.groupBy("columna", "forma").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "valor"))["valor"].alias("preferido"))
    return counted.join(best, ["columna", "forma"]).where("valor <> preferido").select("columna", "valor", "preferido")


def clean_sales(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Current versions of all sales, as (clean sales, quarantined sales with ``reason``).

    An invalid current version goes to the quarantine; no earlier one takes its place. The
    versions are stored once, and both halves read them from there.
    """
    judged = stored(merge_latest(None, staged).withColumn("reason", quarantine_reason()), "judged")
    return judged.where("reason is null").select(*SALE_COLUMNS), judged.where("reason is not null")


def respelt(sales: DataFrame, spellings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``sales`` with every value of ``columns`` in its preferred spelling."""
    names, out = sales.columns, sales
    for c in columns or DIMENSION_COLUMNS:
        own = spellings.where(F.col("columna") == c).select(F.col("valor").alias(c), F.col("preferido").alias("_preferido"))
        out = out.join(own, c, "left").withColumn(c, F.coalesce("_preferido", c)).drop("_preferido")
    return out.select(*names)


def quarantine_trend(staged: DataFrame) -> DataFrame:
    """Quarantined staged rows per UTC load day and reason, with the upload files involved.

    A rising count for one reason on one day points at a broken upstream export.
    """
    judged = staged.select(utc_date("_cargado_at").alias("dia_carga"), "_archivo",
                           quarantine_reason().alias("reason"))
    return (
        judged.where(F.col("reason").isNotNull())
        .groupBy("dia_carga", "reason")
        .agg(F.count(F.lit(1)).alias("filas"), F.count_distinct("_archivo").alias("archivos"))
    )
