"""Streaming jobs on small landing folders built by the tests, with stops and restarts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from custodia.operators.sales import FACT_COLUMNS, fact_rows, sales_by_region
from custodia.plans.loading import FACT, STAGING, publish_fact
from custodia.plans.warehouse import Warehouse
from tests.compare import spark_rows

STAGED_SCHEMA = (
    "id_venta bigint, fecha date, region string, categoria string, producto string, cantidad bigint, "
    "precio_unitario decimal(18,2), descuento_pct bigint, vendedor string, _archivo string, _cargado_at timestamp"
)


def _sale(i, fecha, cargado, region="Norte", cantidad=1):
    return (i, fecha, region, "Café", "Molido", cantidad, Decimal("10.00"), 0, "V1", "a.csv", cargado)


D = dt.date(2024, 3, 1)
WAVE_1 = [_sale(1, D, dt.datetime(2024, 3, 1, 9)), _sale(2, D, dt.datetime(2024, 3, 8, 23, 59)),
          _sale(2, D, dt.datetime(2024, 3, 8, 23, 59)), _sale(3, None, dt.datetime(2024, 3, 2), region=None)]
WAVE_2 = [_sale(4, D, dt.datetime(2024, 3, 9, 0, 0)), _sale(5, D, dt.datetime(2025, 1, 1), region="Sur"),
          _sale(6, dt.date(2024, 3, 2), dt.datetime(2024, 3, 3), cantidad=None)]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, STAGED_SCHEMA).write.parquet(folder)


def test_fact_ingest_adds_to_a_built_table_and_ignores_replays(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/warehouse")
    publish_fact(wh, spark.createDataFrame(WAVE_1, STAGED_SCHEMA))
    late = fact_rows(spark.createDataFrame(WAVE_2, STAGED_SCHEMA), dt.datetime(2025, 1, 2), with_processed_at=True)
    for batch in ("a-1", "a-1", "a-2"):
        wh.append_batch(*FACT, late, batch)
    expected = spark_rows(fact_rows(spark.createDataFrame(WAVE_1 + WAVE_2 + WAVE_2, STAGED_SCHEMA)))
    assert spark_rows(wh.table(*FACT).select(*FACT_COLUMNS)) == expected
