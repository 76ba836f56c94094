"""Updating a published warehouse with new uploads, and erasing a seller from it."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from custodia.functions.text import normalized
from custodia.operators.sales import FACT_COLUMNS, SALE_COLUMNS
from custodia.plans import loading, updates, upserts
from custodia.plans.warehouse import Warehouse
from tests.compare import spark_rows
from tests.csv_brute import HEADER

FACT, STAGING = loading.FACT, loading.STAGING
LINE_SCHEMA = "file_id bigint, archivo string, cargado_at timestamp, linea bigint, texto string"
T = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in range(1, 9)]


def _upload(file_id, name, at, *rows):
    return [(file_id, name, at, i, text) for i, text in enumerate((HEADER, *rows), 1)]


# Made-up uploads: b.csv is replaced and leaves 6 January, a.csv comes again unchanged, c.csv is rejected.
UPLOADS = (
    _upload(1, "a.csv", T[0], "1,2024-01-05,Norte,Café,Molido,1,10.00,0,Ana", "2,,Norte,Café,Molido,1,1.00,0,Ana")
    + _upload(2, "b.csv", T[1], "3,2024-01-06,Sur,Té,Verde,2,5.00,0,Bea", "4,2024-01-07,Sur,Té,Verde,,5.00,0,Bea")
    + _upload(3, "b.csv", T[3], "4,2024-01-07,Sur,Té,Verde,3,5.00,0,Bea")
    + _upload(4, "a.csv", T[4], "1,2024-01-05,Norte,Café,Molido,1,10.00,0,Ana", "2,,Norte,Café,Molido,1,1.00,0,Ana")
    + _upload(5, "c.csv", T[4], "9,2024-01-05,Norte,Café,Molido,x,10.00,0,Ana")
    + _upload(6, "d.csv", T[5], "5,2024-01-08,Sur,Té,Verde,1,5.00,0,Bea"))


def _state(wh):
    return spark_rows(wh.table(*FACT).select(*FACT_COLUMNS)), spark_rows(wh.table(*STAGING)), spark_rows(wh.table(*loading.SUMMARY_VIEW))


def test_only_changed_days_are_rewritten(spark, scratch):
    lines = spark.createDataFrame(UPLOADS, LINE_SCHEMA)
    wh = Warehouse(spark, f"{scratch}/a")
    loading.refresh(spark, lines.where(F.col("cargado_at") < T[2]), wh)
    files = wh.partition_folders(*FACT)
    report = updates.add_uploads(wh, lines, T[2], T[7])
    day = {d: dt.date(2024, 1, d) for d in (6, 7, 8)}
    assert {tuple(str(v) for v in r) for r in report.collect()} == {
        (str(day[6]), "1", "0", "10.00", "None"), (str(day[7]), "1", "1", "None", "15.00"), (str(day[8]), "0", "1", "None", "5.00")}
    now = wh.partition_folders(*FACT)
    assert {d for d in files if now.get(d) == files[d]} == {None, "2024-01-05"}
    assert "2024-01-06" not in now
    updated = _state(wh)

    steps = Warehouse(spark, f"{scratch}/b")
    loading.refresh(spark, lines.where(F.col("cargado_at") < T[2]), steps)
    updates.add_uploads(steps, lines, T[2], T[4])
    updates.add_uploads(steps, lines, T[4], T[7])
    assert _state(steps) == updated

    whole = Warehouse(spark, f"{scratch}/c")
    loading.refresh(spark, lines, whole)
    assert _state(whole) == updated


def test_stopped_update_completes_on_the_next_run(spark, scratch, monkeypatch):
    lines = spark.createDataFrame(UPLOADS, LINE_SCHEMA)
    wh = Warehouse(spark, scratch)
    loading.refresh(spark, lines.where(F.col("cargado_at") < T[2]), wh)
    with monkeypatch.context() as m:
        m.setattr(loading, "publish_serving", lambda wh: 1 / 0)  # after the fact table, before staging
        with pytest.raises(ZeroDivisionError):
            updates.add_uploads(wh, lines, T[2], T[7])
    assert updates.add_uploads(wh, lines, T[2], T[7]).count() == 3
    state = _state(wh)
    assert updates.add_uploads(wh, lines, T[2], T[7]).count() == 0
    assert _state(wh) == state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_update_equals_rebuild(spark, data_root, scratch, folder):
    src = f"{data_root}/{folder}"
    wh = Warehouse(spark, scratch)
    report = {r.fecha: tuple(r)[1:] for r in updates.incremental_refresh(spark, src, warehouse=wh).collect()}
    updated = _state(wh)
    lines = spark.read.parquet(f"{src}/ventas_csv.parquet")
    sides = []
    for until in (updates.LAST_RUN, updates.THIS_RUN):
        fact = loading.refresh(spark, lines.where(F.col("cargado_at") < F.lit(until)), wh).fact
        days = defaultdict(Counter)
        for r in fact.select(*FACT_COLUMNS).collect():
            days[r.fecha][tuple(r)] += 1
        sides.append(days)
    assert _state(wh) == updated

    def figures(rows):
        totals = [r[-1] for r in rows.elements() if r[-1] is not None]
        return sum(rows.values()), sum(totals) if totals else None

    expected = {}
    for d in set(sides[0]) | set(sides[1]):
        if sides[0][d] != sides[1][d]:
            (n0, t0), (n1, t1) = figures(sides[0][d]), figures(sides[1][d])
            expected[d] = (n0, n1, t0, t1)
    assert report == expected


def test_erased_seller_is_gone_from_tables_and_files(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    name, alias = "Efrén Duvall 00-00000", "Alguien, borrado"
    before = spark.read.parquet(f"{sf_small}/ventas_stage.parquet").select(*SALE_COLUMNS).collect()
    changed = updates.seller_erasure(spark, sf_small, name, alias, wh)

    def renamed(r):
        return (*r[:-1], alias if normalized(r[-1]) == normalized(name) else r[-1])

    expected = Counter(renamed(r) for r in before)
    for table in (FACT, STAGING):
        assert Counter(map(tuple, wh.table(*table).select(*SALE_COLUMNS).collect())) == expected
    assert Counter(tuple(r)[:9] for r in changed.collect()) == Counter({r: n for r, n in expected.items() if r[-1] == alias})
    # No file under the warehouse holds the name any more, old versions included.
    stored = spark.read.option("recursiveFileLookup", True).option("mergeSchema", True)
    for folder in (FACT, STAGING):
        values = stored.parquet(f"{scratch}/{'/'.join(folder)}").select("vendedor").distinct().collect()
        assert normalized(name) not in {normalized(r[0]) for r in values}
    texts = stored.parquet(f"{scratch}/{'/'.join(updates.KEPT_UPLOADS)}")
    assert not [r for r in texts.select("texto").collect() if normalized(name) in normalized(r[0])]
    assert texts.count() == spark.read.parquet(f"{sf_small}/ventas_csv.parquet").count()
    assert updates.seller_erasure(spark, sf_small, name, alias, wh).count() == 0
    sellers = loading.refresh(spark, wh.table(*updates.KEPT_UPLOADS), wh).fact.select("vendedor").distinct().collect()
    assert normalized(name) not in {normalized(r[0]) for r in sellers} and alias in {r[0] for r in sellers}


def test_small_batches_leave_other_id_ranges_alone(spark, sf_small, scratch):
    staged = spark.read.parquet(f"{sf_small}/ventas_stage.parquet")
    whole = spark_rows(upserts.fact_upsert_latest(spark, sf_small, Warehouse(spark, f"{scratch}/whole")))
    wh = Warehouse(spark, f"{scratch}/steps")
    last = F.col("id_venta") >= 4_000_013_000
    upserts.merge_into_latest(wh, staged.where(~last | (F.col("_cargado_at") < "2023-01-01")), 1000)
    files = wh.partition_folders(*upserts.LATEST_SALES)
    for _ in range(2):
        upserts.merge_into_latest(wh, staged.where(last), 1000)
        now = wh.partition_folders(*upserts.LATEST_SALES)
        assert {r for r in now if now[r] != files.get(r)} == {"4000013", "4000014"} and len(now) == 15
        assert spark_rows(wh.table(*upserts.LATEST_SALES).select(*FACT_COLUMNS)) == whole
