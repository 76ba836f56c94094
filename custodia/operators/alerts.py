"""Region days whose number of sales breaks the region's usual pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.operators.sales import SALE_COLUMNS
from custodia.operators.staging import dealt_by_sale

#: Same weekdays before and after a day that tell what is usual for it.
NEIGHBOURS = 8
#: Deviations, in usual ones, from which a day is reported.
UNUSUAL = 5.0
#: Share of repeated rows, beyond the region's usual one, from which an upload counts as doubled.
REPEATED = 0.4


def sales_day_alerts(staged: DataFrame, unusual: float = UNUSUAL) -> DataFrame:
    """Days on which a region has far fewer or more sales than usual, or many rows twice.

    What is usual is the median of the nearest same weekdays, so seasons, growth and single bad
    days don't distort it; days without any row count as zero. Deviations are taken between
    square roots of counts, where chance alone spreads a day by about one half whatever the
    region's size; a region that varies more is allowed more. Repeated rows are set apart first:
    a doubled upload is named as such and not mistaken for a busy day.

    One row per alert: ``alerta`` is ``sin_ventas``, ``pocas``, ``muchas`` or ``duplicadas``;
    ``ventas`` counts different rows, ``repetidas`` the further copies, ``habitual`` is the usual
    count and ``desviacion`` how unusual the day is. Rows without a day or region are left out.
    """
    rows = staged.where("fecha is not null and region is not null")
    versions = dealt_by_sale(rows.select(*SALE_COLUMNS)).groupBy(*SALE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    daily = versions.groupBy("region", "fecha").agg(
        F.count(F.lit(1)).alias("ventas"), (F.sum("n") - F.count(F.lit(1))).alias("repetidas"))
    # Every region's days from its first to its last sale, one row each.
    spans = rows.groupBy("region").agg(F.min("fecha").alias("a"), F.max("fecha").alias("b"))
    calendar = spans.select("region", F.explode(F.sequence("a", "b")).alias("fecha"))
    filled = calendar.join(daily, ["region", "fecha"], "left").fillna(0, ["ventas", "repetidas"])
    weekday = Window.partitionBy("region", F.dayofweek("fecha")).orderBy("fecha").rowsBetween(-NEIGHBOURS, NEIGHBOURS)
    usual = filled.withColumn("habitual", F.percentile("ventas", F.lit(0.5)).over(weekday)) \
        .withColumn("_d", 2 * (F.sqrt("ventas") - F.sqrt("habitual")))
    region = Window.partitionBy("region")
    # 1.4826 turns a median absolute deviation into a standard deviation.
    spread = F.greatest(F.lit(1.0), 1.4826 * F.percentile(F.abs("_d"), F.lit(0.5)).over(region))
    twice = F.col("repetidas") / F.greatest(F.lit(1), F.col("ventas"))
    scored = usual.withColumns({
        "desviacion": F.col("_d") / spread,
        "_twice": twice - F.sum("repetidas").over(region) / F.sum("ventas").over(region)})
    enough = F.col("repetidas") >= F.lit(unusual)
    alert = (F.when(enough & (F.col("_twice") >= REPEATED), "duplicadas")
             .when((F.col("desviacion") <= -unusual) & (F.col("ventas") == 0), "sin_ventas")
             .when(F.col("desviacion") <= -unusual, "pocas")
             .when(F.col("desviacion") >= unusual, "muchas"))
    return scored.select("region", "fecha", alert.alias("alerta"), "ventas", "repetidas", "habitual", "desviacion") \
        .where("alerta is not null")
