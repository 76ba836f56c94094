"""Sales reports against the SQL that states them, plus their laws."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.operators import sales
from custodia.plans import reports

STAGE = ["ventas_stage"]
BENCH = ["lineitem", "part", "supplier", "nation", "region"]

CASES = [
    ("sales_by_region", reports.sales_by_region, STAGE),
    ("sales_summary", reports.sales_summary, STAGE),
    ("top_sales_groups", reports.top_sales_groups, STAGE),
    ("daily_sales", reports.daily_sales, STAGE),
    ("monthly_sales_by_region", reports.monthly_sales_by_region, STAGE),
    ("sales_by_seller", reports.sales_by_seller, STAGE),
    ("sales_rollup", reports.sales_rollup, STAGE),
    ("region_share", reports.region_share, STAGE),
    ("top_products_per_region", reports.top_products_per_region, STAGE),
    ("discount_mix", reports.discount_mix, STAGE),
    ("returns_report", reports.returns_report, STAGE),
    ("summary_reconciliation", reports.summary_reconciliation, STAGE),
    ("tpch_sales_by_region", reports.tpch_sales_by_region, BENCH),
    ("tpch_sales_summary", reports.tpch_sales_summary, BENCH),
]


def test_benchmark_asia_total(spark, sf_mid):
    rows = {r.region: r for r in reports.tpch_sales_by_region(spark, sf_mid).collect()}
    assert rows["ASIA"].ventas == 12096
    assert rows["ASIA"].total_ventas == Decimal("277388908.55")


# Invented sales rows covering accents, half-cent ties, nulls, full discounts,
# negative quantities and letter case.
EDGE_ROWS = [
    (1, dt.date(2023, 3, 1), "Norte", "Café", "Molido", 2, Decimal("10.00"), 0, "V1"),
    (2, dt.date(2023, 3, 1), "Norte", "Café", "Grano", 1, Decimal("0.05"), 10, "V1"),
    (3, dt.date(2023, 3, 2), "Sur", "Té", "Verde", 13, Decimal("923.90"), 5, "V2"),
    (4, dt.date(2023, 3, 2), "Sur", "Té", "Negro", 3, Decimal("4.00"), 100, "V2"),
    (5, dt.date(2023, 4, 1), "Sur", "Té", "Rojo", 1, Decimal("8.00"), None, "V2"),
    (6, None, None, "Café", "Molido", 1, Decimal("10.00"), 0, "V3"),
    (7, dt.date(2023, 4, 2), "norte", "Café", "Molido", -1, Decimal("0.05"), 10, "V1"),
]
EDGE_SCHEMA = (
    "id_venta bigint, fecha date, region string, categoria string, producto string, "
    "cantidad bigint, precio_unitario decimal(18,2), descuento_pct bigint, vendedor string"
)


@pytest.fixture()
def edge_fact(spark):
    return sales.fact_rows(spark.createDataFrame(EDGE_ROWS, EDGE_SCHEMA))


def test_edge_totals(edge_fact):
    totals = {r.id_venta: r.total for r in edge_fact.collect()}
    assert totals == {
        1: Decimal("20.00"), 2: Decimal("0.05"), 3: Decimal("11410.17"), 4: Decimal("0.00"),
        5: None, 6: Decimal("10.00"), 7: Decimal("-0.05"),
    }


def test_edge_summary(edge_fact):
    got = {(r.region, r.categoria, r.vendedor): (r.num_ventas, r.total_vendido, r.ticket_promedio)
           for r in sales.sales_summary(edge_fact).collect()}
    assert got == {
        ("Norte", "Café", "V1"): (2, Decimal("20.05"), Decimal("10.03")),
        ("Sur", "Té", "V2"): (3, Decimal("11410.17"), Decimal("5705.09")),
        (None, "Café", "V3"): (1, Decimal("10.00"), Decimal("10.00")),
        ("norte", "Café", "V1"): (1, Decimal("-0.05"), Decimal("-0.05")),
    }


def test_regional_order_and_law(spark, sf_mid):
    report = reports.sales_by_region(spark, sf_mid).collect()
    regions = [r.region for r in report]
    assert regions == sorted(regions, key=lambda s: (s is not None, (s or "").encode("utf-8")))
    staged = spark.read.parquet(f"{sf_mid}/ventas_stage.parquet").count()
    assert sum(r.ventas for r in report) == staged


def test_rollup_levels_add_up(spark, sf_mid):
    rollup = reports.sales_rollup(spark, sf_mid)
    staged = spark.read.parquet(f"{sf_mid}/ventas_stage.parquet").count()
    per_level = {r.nivel: r.n for r in rollup.groupBy("nivel").agg(F.sum("num_ventas").alias("n")).collect()}
    assert per_level == {0: staged, 1: staged, 2: staged, 3: staged}


def test_reconciliation_holds(spark, sf_mid):
    assert reports.summary_reconciliation(spark, sf_mid).where(~F.col("cuadra")).count() == 0


def test_top_groups_plan_is_top_k(spark, sf_mid):
    plan = reports.top_sales_groups(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
