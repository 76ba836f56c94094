"""Sales whose quantity or price cannot be right for their product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.session import stored

#: Prices this many times above or below their product's median are implausible.
PRICE_FACTOR = 5
#: Quantities this many times above the 99th percentile are implausible: bulk orders stay below.
QUANTITY_FACTOR = 20
#: A product with fewer sales is too rare for a percentile of its own; its category's counts.
COMMON = 1000


def implausible_sales(staged: DataFrame) -> DataFrame:
    """Staged rows with a quantity or price far from what their product usually shows.

    Medians and percentiles resist the very errors they are to find, and Spark merges their
    summaries, so a product with a third of all rows costs one summary per task. Returned goods
    count by their absolute quantity. Missing values and those that are zero or less in price
    break basic rules instead and are left to the quarantine.

    One row per implausible value: the sale, its upload, ``medida`` (the column), ``valor``,
    ``habitual`` (the median price or the 99th percentile of quantities) and ``veces``, how many
    times one is the other.
    """
    sales = staged.select("id_venta", "fecha", "producto", "categoria", "_archivo", "_cargado_at",
                          F.abs("cantidad").cast("double").alias("cantidad"),
                          F.when(F.col("precio_unitario") > 0, F.col("precio_unitario").cast("double")).alias("precio_unitario"))
    high = F.percentile_approx("cantidad", 0.99, 1000)
    products = sales.groupBy("producto").agg(
        F.percentile_approx("precio_unitario", 0.5, 1000).alias("precio"),
        F.when(F.count("cantidad") >= COMMON, high).alias("cantidad_producto")).where("producto is not null")
    # Stored, so that Spark knows how small it is and sends it to the sales: a product with a third of
    # all rows would otherwise be sorted in one task.
    products = stored(products, "products")
    categories = stored(sales.groupBy("categoria").agg(high.alias("cantidad_categoria")).where("categoria is not null"), "categories")
    overall = sales.agg(high.alias("cantidad_total"))
    usual = (sales.join(products, "producto", "left").join(categories, "categoria", "left").join(F.broadcast(overall))  # one row
             .withColumn("alta", F.greatest(F.coalesce("cantidad_producto", "cantidad_categoria", "cantidad_total"), F.lit(1.0))))
    measures = F.explode(F.array(
        F.struct(F.lit("cantidad").alias("medida"), F.col("cantidad").alias("valor"), F.col("alta").alias("habitual"),
                 (F.col("cantidad") / F.col("alta") > QUANTITY_FACTOR).alias("raro")),
        F.struct(F.lit("precio_unitario").alias("medida"), F.col("precio_unitario").alias("valor"), F.col("precio").alias("habitual"),
                 (F.abs(F.ln("precio_unitario") - F.ln("precio")) > F.ln(F.lit(float(PRICE_FACTOR)))).alias("raro"))))
    return usual.select("id_venta", "fecha", "producto", "_archivo", "_cargado_at", measures.alias("m")).where("m.raro").select(
        "id_venta", "fecha", "producto", "_archivo", "_cargado_at", "m.medida", "m.valor", "m.habitual",
        (F.col("m.valor") / F.col("m.habitual")).alias("veces"))
