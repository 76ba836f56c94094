"""Staged-sales checks against the SQL that states them, plus edge rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from custodia.operators import staging
from custodia.operators.sales import fact_rows
from custodia.plans import quality, reference_sql, upserts
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    ("staging_dedup", quality.staging_dedup),
    ("duplicate_id_report", quality.duplicate_id_report),
    ("seller_region_conflicts", quality.seller_region_conflicts),
    ("column_profile", quality.column_profile),
    ("late_arrivals_report", quality.late_arrivals_report),
    ("text_variant_report", quality.text_variant_report),
    ("fact_upsert_latest", upserts.fact_upsert_latest),
    ("quarantine_trend", quality.quarantine_trend),
]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job):
    src = f"{data_root}/{folder}"
    expected = duckdb_rows(reference_sql(name), src, ["ventas_stage"])
    assert_same_rows(spark_rows(job(spark, src)), expected)


STAGED_SCHEMA = (
    "id_venta bigint, fecha date, region string, categoria string, producto string, cantidad bigint, "
    "precio_unitario decimal(18,2), descuento_pct bigint, vendedor string, _archivo string, "
    "_cargado_at timestamp"
)
T0 = dt.datetime(2024, 1, 1, 8, 0)
T1 = dt.datetime(2024, 1, 2, 8, 0)


def _row(i, cargado, **kw):
    base = dict(id_venta=i, fecha=dt.date(2024, 1, 1), region="Norte", categoria="Café", producto="Molido",
                cantidad=1, precio_unitario=Decimal("10.00"), descuento_pct=0, vendedor="V1",
                _archivo="a.csv", _cargado_at=cargado)
    base.update(kw)
    return tuple(base.values())


def test_quarantine_reasons_and_partition(spark):
    rows = [
        _row(1, T0),
        _row(2, T0, fecha=None, region=None),
        _row(3, T0, vendedor=None),
        _row(4, T0, cantidad=0),
        _row(5, T0, cantidad=-2),
        _row(6, T0, precio_unitario=Decimal("0.00")),
        _row(7, T0, descuento_pct=100),
        _row(8, T0, descuento_pct=101),
        _row(9, T0, descuento_pct=None),
        _row(9, T0, descuento_pct=None),
    ]
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    clean, quarantined = staging.split_quarantine(staged)
    reasons = sorted((r.id_venta, r.reason) for r in quarantined.collect())
    assert reasons == [(2, "null_fecha"), (3, "null_key"), (4, "bad_cantidad"), (6, "bad_precio"),
                       (8, "bad_descuento"), (9, "bad_descuento"), (9, "bad_descuento")]
    assert sorted(r.id_venta for r in clean.collect()) == [1, 5, 7]


def test_merge_latest_is_order_free_and_idempotent(spark):
    rows = [
        _row(1, T0, cantidad=1),
        _row(1, T1, cantidad=2),
        _row(2, T0, region="Sur"),
        _row(2, T0, region=None),
        _row(2, T0, region="Sur"),
        _row(3, T0),
    ]
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    first, second = staged.where("id_venta <> 1 OR cantidad = 2"), staged.where("id_venta = 1 AND cantidad = 1")
    once = staging.merge_latest(None, staged)
    split = staging.merge_latest(staging.merge_latest(None, first), second)
    reversed_ = staging.merge_latest(staging.merge_latest(None, second), first)
    again = staging.merge_latest(once, staged)
    expected = spark_rows(once)
    for other in (split, reversed_, again):
        assert spark_rows(other) == expected
    got = {r.id_venta: r for r in staging.latest_fact(once).collect()}
    assert got[1].cantidad == 2
    assert got[2].region == "Sur"
    assert len(got) == 3


def test_text_variants_edge(spark):
    # Decomposed accent (e + combining acute), padding and case variants of one value.
    rows = [_row(1, T0, region="Café"), _row(2, T0, region="Café"), _row(3, T0, region=" café "),
            _row(4, T0, region="Otro"), _row(5, T0, region="Café")]
    got = staging.text_variants(spark.createDataFrame(rows, STAGED_SCHEMA), ["region"]).collect()
    assert len(got) == 1
    assert got[0].forma == "café"
    assert got[0].variantes == sorted(["Café", "Café", " café "], key=lambda s: [ord(c) for c in s])
    assert got[0].filas == 4


def test_segmentation_covers_every_seller(spark, sf_mid):
    seg = quality.seller_segmentation(spark, sf_mid)
    staged = spark.read.parquet(f"{sf_mid}/ventas_stage.parquet")
    sellers = staged.where("vendedor IS NOT NULL").select("vendedor").distinct().count()
    rows = seg.collect()
    assert len(rows) == sellers
    assert {r.segmento for r in rows} <= {0, 1, 2, 3}
