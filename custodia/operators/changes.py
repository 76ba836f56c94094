"""How sales and reports changed between loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.functions.money import net_total
from custodia.operators.sales import SALE_COLUMNS
from custodia.operators.staging import dealt_by_sale, utc_date


def fact_changes(staged: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Sales that are new or different in the latest-version table of ``until``, against that of ``since``.

    Both versions of a sale come from one aggregation, so only one pair per sale and task is
    shuffled. Putting the rows into the older table by ``id_venta`` gives the newer one, however
    often it is done. ``cambio`` is ``insert`` or ``update``.
    """
    values = SALE_COLUMNS[1:]
    version = F.struct("_cargado_at", *values)
    before, after = (F.lit(t).cast("timestamp") for t in (since, until))
    states = staged.where(F.col("_cargado_at") < after).groupBy("id_venta").agg(
        F.max(F.when(F.col("_cargado_at") < before, version)).alias("old"), F.max(version).alias("new"))
    same = F.struct(*[F.col("old")[c] for c in values]).eqNullSafe(F.struct(*[F.col("new")[c] for c in values]))
    kind = F.when(F.col("old").isNull(), "insert").otherwise("update")
    changed = states.where(F.col("old").isNull() | ~same).select(
        kind.alias("cambio"), "id_venta", *[F.col("new")[c].alias(c) for c in values])
    return changed.select("cambio", *SALE_COLUMNS, net_total().alias("total"))


def restated_reports(staged: DataFrame, late_days: int = 2) -> DataFrame:
    """Per load day, the sale days and regions that late rows changed, with their report as it then stood.

    Rows are summed per load day, sale day and region first; running totals over load days then
    work on those sums.
    """
    loaded = staged.where(F.col("fecha").isNotNull()).select(
        utc_date("_cargado_at").alias("dia_carga"), "fecha", "region", net_total().alias("total"))
    late = F.datediff("dia_carga", "fecha") > late_days
    daily = loaded.groupBy("dia_carga", "fecha", "region").agg(
        F.count(F.when(late, 1)).alias("filas_tardias"),
        F.sum(F.when(late, F.col("total"))).cast("decimal(38,2)").alias("importe_tardio"),
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    so_far = Window.partitionBy("fecha", "region").orderBy("dia_carga").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "dia_carga", "fecha", "region", "filas_tardias", "importe_tardio", F.sum("n").over(so_far).cast("bigint").alias("ventas"),
        F.sum("s").over(so_far).cast("decimal(38,2)").alias("total_ventas")).where("filas_tardias > 0")


def monthly_postings(staged: DataFrame, close_day: int = 6) -> DataFrame:
    """Figures of each sale month and region as posted at every monthly close.

    A month closes at 00:00 UTC on ``close_day`` of the next one. Its first posting holds the
    figures of that instant; later closes post what late and corrected sales changed since. Each
    version of a sale counts from the first close after its load until a newer one replaces it,
    so a close never depends on what is loaded after it. Rows are shuffled once, by sale id.
    """
    # The month that closes first after a load: loads before the close day still belong to the month before.
    days = F.floor(F.unix_micros("_cargado_at") / F.lit(86_400_000_000)).cast("int") - (close_day - 1)
    cierre = F.trunc(F.date_from_unix_date(days), "month")
    version = F.struct("_cargado_at", *SALE_COLUMNS[1:])
    latest = dealt_by_sale(staged.select(*SALE_COLUMNS, "_cargado_at")).withColumn("cierre", cierre).groupBy("id_venta", "cierre").agg(F.max(version).alias("v"))
    by_close = Window.partitionBy("id_venta").orderBy("cierre")
    entries = latest.select("cierre", "v", F.lag("v").over(by_close).alias("old"))

    def entry(source: str, sign: int) -> DataFrame:
        columns = {c: F.col(source)[c] for c in ("cantidad", "precio_unitario", "descuento_pct", "fecha", "region")}
        rows = entries.where(F.col(source).isNotNull()).select("cierre", *[v.alias(c) for c, v in columns.items()])
        return rows.select("cierre", F.trunc("fecha", "month").alias("mes"), "region", F.lit(sign).alias("n"),
                           (net_total() * sign).alias("s"))

    moved = entry("v", 1).unionByName(entry("old", -1)).where(F.col("mes").isNotNull())
    # A sale month has no figures before its own close.
    posted = F.greatest("cierre", "mes")
    return moved.groupBy(posted.alias("cierre"), "mes", "region").agg(
        F.sum("n").cast("bigint").alias("ventas"), F.coalesce(F.sum("s"), F.lit(0)).cast("decimal(38,2)").alias("importe")
    ).where("ventas <> 0 or importe <> 0")
