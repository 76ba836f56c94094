"""Change feeds, restated reports, monthly closes, clean sales and implausible values."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.operators import changes, plausibility, staging
from custodia.operators.sales import SALE_COLUMNS
from custodia.plans import quality, reference_sql, upserts
from custodia.plans.warehouse import Warehouse
from custodia.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [("fact_change_feed", quality.fact_change_feed), ("restated_reports", quality.restated_reports),
         ("monthly_close", upserts.monthly_close)]


@pytest.mark.parametrize("name,job", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, name, job):
    src = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, src)), duckdb_rows(reference_sql(name), src, ["ventas_stage"]))


def test_feed_brings_a_copy_up_to_date(spark, sf_mid):
    staged = read_table(spark, sf_mid, "ventas_stage")

    def table(until):
        rows = staged.where(F.col("_cargado_at") < F.lit(until).cast("timestamp"))
        return {r.id_venta: r for r in staging.latest_fact(staging.merge_latest(None, rows)).collect()}

    copy = table(quality.FEED_START)
    feed = quality.fact_change_feed(spark, sf_mid).collect()
    for _ in range(2):
        for r in feed:
            copy[r.id_venta] = r[1:]
        assert {i: tuple(r) for i, r in copy.items()} == {i: tuple(r) for i, r in table(quality.FEED_END).items()}


def test_closed_months_stay_closed(spark, sf_small, scratch):
    staged = read_table(spark, sf_small, "ventas_stage")
    early = staged.where("_cargado_at < TIMESTAMP '2024-03-06 00:00:00'")
    before = changes.monthly_postings(early).where("cierre <= DATE '2024-02-01'")
    after = changes.monthly_postings(staged).where("cierre <= DATE '2024-02-01'")
    assert spark_rows(before) == spark_rows(after) != []
    wh = Warehouse(spark, scratch)
    assert spark_rows(upserts.monthly_close(spark, sf_small, warehouse=wh)) == spark_rows(upserts.monthly_close(spark, sf_small, warehouse=wh))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_facts_match_brute_force(spark, data_root, scratch, folder):
    src = f"{data_root}/{folder}"
    wh = Warehouse(spark, scratch)
    got = {r.id_venta: r for r in upserts.clean_fact_build(spark, src, wh).collect()}
    current = staging.merge_latest(None, read_table(spark, src, "ventas_stage"))
    rows = current.withColumn("reason", staging.quarantine_reason()).collect()
    clean = [r for r in rows if r.reason is None]
    names = ["region", "categoria", "producto", "vendedor"]

    def form(value):
        return unicodedata.normalize("NFC", value).strip().lower()

    spelt = {c: defaultdict(Counter) for c in names}
    for r in clean:
        for c in names:
            spelt[c][form(r[c])][r[c]] += 1
    best = {c: {f: min(n, key=lambda v: (-n[v], v.encode())) for f, n in spelt[c].items()} for c in names}
    assert set(got) == {r.id_venta for r in clean}
    for r in clean:
        for c in SALE_COLUMNS:
            assert got[r.id_venta][c] == (best[c][form(r[c])] if c in names else r[c])
    rejected = wh.table(*upserts.CLEAN_QUARANTINE).select("id_venta", "reason").collect()
    assert sorted(map(tuple, rejected)) == sorted((r.id_venta, r.reason) for r in rows if r.reason)


def test_implausible_values_are_found_and_bulk_orders_stay(spark):
    # Made-up sales: a common and a rare product, honest bulk orders, and planted typing errors.
    day, loaded = dt.date(2024, 1, 5), dt.datetime(2024, 1, 6)

    def sale(i, product, units, price):
        return (i, day, "Norte", "Café", product, units, Decimal(price), 0, "V", "a.csv", loaded)

    rows = [sale(i, "Molido", 1 + i % 4 if i % 50 else 300, "10.00" if i % 7 else "12.50") for i in range(3000)]
    rows += [sale(5000 + i, "Raro", 1 + i % 3, "80.00") for i in range(20)]
    rows += [sale(9001, "Molido", 1_000_000, "10.00"), sale(9002, "Molido", 2, "1000.00"), sale(9003, "Raro", -900_000, "80.00"),
             sale(9004, "Raro", 2, "0.80"), sale(9005, "Raro", 250, "80.00"), sale(9006, None, None, "0.00")]
    schema = ("id_venta bigint, fecha date, region string, categoria string, producto string, cantidad bigint, "
              "precio_unitario decimal(18,2), descuento_pct bigint, vendedor string, _archivo string, _cargado_at timestamp")
    staged = spark.createDataFrame(rows, schema)
    found = plausibility.implausible_sales(staged)
    assert {(r.id_venta, r.medida) for r in found.collect()} == {
        (9001, "cantidad"), (9002, "precio_unitario"), (9003, "cantidad"), (9004, "precio_unitario")}
    assert plausibility.implausible_sales(staged.limit(0)).count() == 0
