"""CSV uploads, staging loads, the fact table and its partitions."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from custodia.operators.sales import SALE_COLUMNS
from custodia.plans import loading, reference_sql
from custodia.plans.warehouse import Layout, Warehouse
from tests import csv_brute
from tests.compare import assert_same_rows, duckdb_rows, normalized, spark_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def uploads(request, spark, data_root):
    src = f"{data_root}/{request.param}"
    rows = spark.read.parquet(f"{src}/ventas_csv.parquet").select(
        "file_id", "archivo", "cargado_at", "linea", "texto").collect()
    return src, csv_brute.uploads([tuple(r) for r in rows])


def test_ingest_brute_force(spark, uploads):
    src, up = uploads
    expected = []
    for fid, u in up.items():
        if u["accepted"]:
            expected += [csv_brute.typed(v) + (fid, n) for n, v in u["data"].items()]
    assert_same_rows(spark_rows(loading.csv_ingest(spark, src)), normalized(expected))


def test_quarantine_brute_force(spark, uploads, scratch):
    src, up = uploads
    expected = []
    for fid, u in up.items():
        if not u["header_ok"]:
            expected.append((fid, u["archivo"], 1, "bad_header", u["lines"][1]))
        else:
            expected += [(fid, u["archivo"], n, r, u["lines"][n]) for n, r in u["bad"].items()]
    got = loading.csv_quarantine(spark, src, Warehouse(spark, scratch))
    assert_same_rows(spark_rows(got), normalized(expected))


def test_file_report_brute_force(spark, uploads):
    src, up = uploads
    expected = []
    for fid, u in up.items():
        bad = len(u["bad"]) if u["header_ok"] else 0
        expected.append((fid, u["archivo"], u["cargado_at"], len(u["lines"]), len(u["data"]), u["header_ok"],
                         bad, u["header_ok"] and bad == 0))
    assert_same_rows(spark_rows(loading.csv_file_report(spark, src)), normalized(expected))


def test_header_drift_brute_force(spark, uploads):
    src, up = uploads
    expected = []
    for fid, u in up.items():
        line = csv_brute.prepare(u["lines"][1], 1)
        if line != csv_brute.HEADER:
            cols = [c.strip(" ") for c in line.split(",")]
            same = sorted(c.lower() for c in cols) == sorted(csv_brute.NAMES)
            expected.append((fid, u["archivo"], u["lines"][1], tuple(cols), same))
    assert_same_rows(spark_rows(loading.csv_header_drift(spark, src)), normalized(expected))


def test_infer_schema_brute_force(spark, uploads):
    src, up = uploads
    expected = []
    for fid, u in up.items():
        head = csv_brute.fields(csv_brute.prepare(u["lines"][1], 1))
        rows = [v for v in u["data"].values() if len(v) == len(head)]
        for i, name in enumerate(head):
            vals = [r[i] for r in rows if r[i] is not None]
            if vals and all(csv_brute.is_int(v) for v in vals):
                kind = "bigint"
            elif vals and all(__import__("re").fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in vals):
                kind = "double"
            elif vals and all(csv_brute.is_date(v) for v in vals):
                kind = "date"
            else:
                kind = "string"
            expected.append((fid, i + 1, name, kind))
    assert_same_rows(spark_rows(loading.csv_infer_schema(spark, src)), normalized(expected))


def test_staging_overwrite_latest_and_idempotent(spark, uploads, scratch):
    src, up = uploads
    latest = {}
    for fid, u in up.items():
        if u["accepted"]:
            best = latest.get(u["archivo"])
            if best is None or (u["cargado_at"], fid) > (up[best]["cargado_at"], best):
                latest[u["archivo"]] = fid
    expected = normalized(csv_brute.typed(v) + (fid, n) for fid in latest.values()
                          for n, v in up[fid]["data"].items())
    wh = Warehouse(spark, scratch)
    first = spark_rows(loading.staging_overwrite(spark, src, wh))
    assert_same_rows(first, expected)
    assert_same_rows(spark_rows(loading.staging_overwrite(spark, src, wh)), expected)


# Invented upload lines: a good upload, one with a bad date, one with a wrong header.
LINES = [
    (1, "a.csv", dt.datetime(2024, 1, 1), 1, "﻿" + csv_brute.HEADER + "\r"),
    (1, "a.csv", dt.datetime(2024, 1, 1), 2, '1,2024-01-05,Norte,Café,"Caja, ""grande""",2,10.5,0,V1\r'),
    (1, "a.csv", dt.datetime(2024, 1, 1), 3, ""),
    (1, "a.csv", dt.datetime(2024, 1, 1), 4, "2,,Sur,,,,,,"),
    (2, "b.csv", dt.datetime(2024, 1, 2), 1, csv_brute.HEADER),
    (2, "b.csv", dt.datetime(2024, 1, 2), 2, "3,2024-02-30,Sur,Té,Verde,1,1.00,0,V2"),
    (2, "b.csv", dt.datetime(2024, 1, 2), 3, "4,2024-02-29,Sur,Té,Verde,1,1.001,0,V2"),
    (2, "b.csv", dt.datetime(2024, 1, 2), 4, "5,2024-02-29,Sur,Té,Verde, 1,1.00,0,V2"),
    (2, "b.csv", dt.datetime(2024, 1, 2), 5, "6,2024-02-29,Sur,Té"),
    (3, "c.csv", dt.datetime(2024, 1, 3), 1, csv_brute.HEADER.upper()),
    (3, "c.csv", dt.datetime(2024, 1, 3), 2, "7,2024-02-29,Sur,Té,Verde,1,1.00,0,V2"),
]
LINE_SCHEMA = "file_id bigint, archivo string, cargado_at timestamp, linea bigint, texto string"


STAGE_CASES = [("staging_quarantine", loading.staging_quarantine)]


@pytest.fixture(scope="module")
def built(spark, data_root):
    """The day-partitioned, region-clustered fact table of sf0.01, built once."""
    from custodia.session import new_run_dir

    wh = Warehouse(spark, new_run_dir(spark, "test"))
    wh.ensure_layers()
    src = f"{data_root}/sf0.01"
    stamp = dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc)
    table = loading.publish_fact(wh, spark.read.parquet(f"{src}/ventas_stage.parquet"), stamp)
    return src, wh, table


def test_fact_rows_and_stamp(spark, built):
    src, wh, table = built
    staged = spark.read.parquet(f"{src}/ventas_stage.parquet")
    assert table.columns == SALE_COLUMNS + ["total", "_procesado_at"]
    assert table.count() == staged.count()
    assert table.select("_procesado_at").distinct().count() == 1
    from custodia.operators.sales import fact_rows
    assert spark_rows(table.drop("_procesado_at")) == spark_rows(fact_rows(staged))


def test_partition_layout_on_disk(spark, built):
    src, wh, table = built
    path = wh.current_path("dw_core", "fact_ventas").replace("file:", "")
    days = {d for d in os.listdir(path) if d.startswith("fecha=")}
    expected = {r.fecha for r in table.select("fecha").distinct().collect()}
    assert len(days) == len(expected)
    assert ("fecha=__HIVE_DEFAULT_PARTITION__" in days) == (None in expected)
    for day in sorted(days)[:200]:
        for name in os.listdir(os.path.join(path, day)):
            if not name.endswith(".parquet"):
                continue
            regions = pq.read_table(os.path.join(path, day, name), columns=["region"]).column(0).to_pylist()
            runs = [r for i, r in enumerate(regions) if i == 0 or regions[i - 1] != r]
            assert len(runs) == len(set(runs)), f"{day}/{name} region runs not contiguous"
            keys = [(r is not None, (r or "").encode("utf-8")) for r in runs]
            assert keys == sorted(keys)


def test_partitioned_and_clustered_counts(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    got = spark_rows(loading.clustered_write(spark, src, Warehouse(spark, scratch)))
    expected = duckdb_rows("SELECT fecha, region, count(*) FROM ventas_stage GROUP BY ALL", src, ["ventas_stage"])
    assert_same_rows(got, expected)


def test_date_range_prunes_partitions(spark, built):
    src, wh, table = built
    got = loading.read_range(table, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(fecha" in plan
    expected = duckdb_rows("SELECT count(*) FROM ventas_stage WHERE fecha BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'",
                           src, ["ventas_stage"])
    assert [(got.count(),)] == expected


def test_load_report(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    rows = {(r.layer, r.table_name): r for r in loading.load_report(spark, src, Warehouse(spark, scratch)).collect()}
    n = spark.read.parquet(f"{src}/ventas_stage.parquet").count()
    for key in [("dw_staging", "stg_ventas"), ("dw_core", "fact_ventas")]:
        assert rows[key].num_rows == n
        assert rows[key].partition_field == "fecha"
        assert rows[key].clustering_fields == ["region"]


def test_failed_publish_keeps_previous(spark, built):
    src, wh, table = built
    before = spark_rows(wh.table("dw_core", "fact_ventas").groupBy("region").count())
    bad = spark.read.parquet(f"{src}/ventas_stage.parquet").withColumn(
        "cantidad", F.lit(10**15))  # totals overflow decimal(18,2)
    with pytest.raises(Exception):
        loading.publish_fact(wh, bad)
    assert spark_rows(wh.table("dw_core", "fact_ventas").groupBy("region").count()) == before


def test_late_rows_rewrite_only_touched_days(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    wh = Warehouse(spark, scratch)
    wh.ensure_layers()
    staged = spark.read.parquet(f"{src}/ventas_stage.parquet")
    cutoff = loading.DEFAULT_CUTOFF
    loading.publish_fact(wh, staged.where(F.col("_cargado_at") < F.lit(cutoff)))
    before = {r.path: r.fecha for r in loading.partition_files(wh).collect()}
    old = wh.spark.read.parquet(wh.current_path("dw_core", "fact_ventas"))
    held = old.count()
    late = staged.where(F.col("_cargado_at") >= F.lit(cutoff))
    touched = {r.fecha for r in late.select("fecha").distinct().collect()}
    loading.overwrite_partitions(wh, late)
    after = {r.path: r.fecha for r in loading.partition_files(wh).collect()}
    assert {p for p, d in before.items() if d not in touched} == {p for p, d in after.items() if d not in touched} != set()
    assert not {p for p, d in before.items() if d in touched} & set(after)
    assert old.count() == held  # readers of the old version are undisturbed
    full = staged.select(*SALE_COLUMNS)
    assert spark_rows(wh.table("dw_core", "fact_ventas").select(*SALE_COLUMNS)) == spark_rows(full)


def test_compaction_keeps_rows_and_bounds_files(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    wh = Warehouse(spark, scratch)
    wh.ensure_layers()
    staged = spark.read.parquet(f"{src}/ventas_stage.parquet")
    loading.publish_fact(wh, staged, layout=Layout(partition_by=("fecha",), cluster_by=("region",), partitions=32))
    before = spark_rows(wh.table("dw_core", "fact_ventas"))
    target = 4096
    sizes = {r.fecha: r.b for r in loading.partition_files(wh)
             .groupBy("fecha").agg(F.sum("length").alias("b")).collect()}
    loading.compact(wh, target)
    files = {r.fecha: r.n for r in loading.partition_files(wh)
             .groupBy("fecha").agg(F.count(F.lit(1)).alias("n")).collect()}
    for day, n in files.items():
        assert n <= loading.file_budget(sizes[day], target)
    assert spark_rows(wh.table("dw_core", "fact_ventas")) == before


def test_refresh_twice_same_rows(spark, data_root, scratch):
    src = f"{data_root}/sf0.01"
    wh = Warehouse(spark, scratch)
    stamp = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    first = spark_rows(loading.warehouse_refresh(spark, src, wh, stamp))
    second = spark_rows(loading.warehouse_refresh(spark, src, wh, stamp))
    assert first == second
    staged = spark_rows(wh.table("dw_staging", "stg_ventas").select(*SALE_COLUMNS))
    assert len(first) == len(staged)


WRITE_CASES = [
    ("partitioned_write", loading.partitioned_write),
    ("partition_compaction", loading.partition_compaction),
    ("partition_overwrite_late_rows", loading.partition_overwrite_late_rows),
    ("date_range_read", loading.date_range_read),
    ("load_report", loading.load_report),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_header_drift_matches_sql(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(loading.csv_header_drift(spark, src)),
                     duckdb_rows(reference_sql("csv_header_drift"), src, ["ventas_csv"]))
