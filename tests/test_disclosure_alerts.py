"""The summary without single sales, and alerts on unusual region days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from custodia.operators import alerts, disclosure
from custodia.operators.sales import fact_rows
from custodia.plans import loading, reference_sql
from custodia.plans.warehouse import Warehouse
from custodia.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_protected_summary_matches_sql(spark, data_root, scratch, folder):
    src = f"{data_root}/{folder}"
    wh = Warehouse(spark, scratch)
    got = spark_rows(loading.protected_summary(spark, src, warehouse=wh))
    assert_same_rows(got, duckdb_rows(reference_sql("protected_summary"), src, ["ventas_stage"]))
    assert spark_rows(wh.table(*loading.PROTECTED)) == got


@pytest.mark.parametrize("smallest", [1, 25, 10**9])
def test_few_sales_are_withheld(spark, sf_small, smallest):
    fact = fact_rows(read_table(spark, sf_small, "ventas_stage")).cache()
    shown = disclosure.protected_summary(fact, smallest, lambda df: df).agg(F.sum("num_ventas")).first()[0] or 0
    # A sale has few rows, so fewer than ``smallest`` sales are few rows as well.
    most = fact.groupBy("id_venta").count().agg(F.max("count")).first()[0]
    assert 0 <= fact.count() - shown < smallest * most
    assert shown == fact.count() if smallest == 1 else True
    assert shown == 0 if smallest == 10**9 else True


def test_alerts_name_missing_and_doubled_days(spark):
    # Made-up sales: 100 a day in one region, 9 in another, with planted bad days.
    days = spark.range(200).select(F.expr("date_add(DATE '2024-01-01', int(id))").alias("fecha"), F.col("id").alias("d"))
    count = F.expr("CASE WHEN region = 'Sur' THEN 9 WHEN d = 50 THEN 0 WHEN d = 90 THEN 20 WHEN d = 120 THEN 260 ELSE 95 + d % 10 END")
    sales = days.withColumn("region", F.explode(F.array(F.lit("Norte"), F.lit("Sur")))).withColumn("n", count).where("n > 0") \
        .withColumn("i", F.explode(F.expr("sequence(1, n)")))
    staged = sales.select(
        F.expr("d * 100000 + i * 10 + IF(region = 'Sur', 1, 0)").alias("id_venta"), "fecha", "region", F.lit("Café").alias("categoria"),
        F.lit("Molido").alias("producto"), F.lit(1).alias("cantidad"), F.lit("1.00").cast("decimal(18,2)").alias("precio_unitario"),
        F.lit(0).alias("descuento_pct"), F.lit("V").alias("vendedor"))
    doubled = staged.where("fecha = DATE '2024-06-01'")
    unplaced = staged.limit(50).withColumn("region", F.lit(None).cast("string"))
    found = alerts.sales_day_alerts(staged.unionByName(doubled).unionByName(unplaced)).collect()
    day = dt.date(2024, 1, 1)
    assert {(r.region, (r.fecha - day).days, r.alerta) for r in found} == {
        ("Norte", 50, "sin_ventas"), ("Norte", 90, "pocas"), ("Norte", 120, "muchas"), ("Norte", 152, "duplicadas"),
        ("Sur", 152, "duplicadas")}
    assert alerts.sales_day_alerts(staged.limit(0)).count() == 0
