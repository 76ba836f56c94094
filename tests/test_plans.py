"""Where queries group and shuffle their rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from custodia.operators import alerts, changes, plausibility, staging
from custodia.operators.policies import STAGING_SCHEMA
from custodia.plans import loading, updates
from custodia.plans.warehouse import Warehouse


def sales(spark, days: int = 3):
    """Made-up staged sales, one on each day."""
    at = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([
        (i, dt.date(2024, 1, 1 + i), "Norte", "Redes", "Router", 2, Decimal("10.00"), 0, f"Ana {i}", "a.csv", at)
        for i in range(days)], STAGING_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


DEALT_BY_SALE = {
    "staging_dedup": staging.distinct_rows,
    "duplicate_id_report": staging.duplicate_ids,
    "fact_upsert_latest": lambda rows: staging.merge_latest(None, rows),
    "monthly_close": changes.monthly_postings,
    "sales_day_alerts": alerts.sales_day_alerts,
}


@pytest.mark.parametrize("name", DEALT_BY_SALE)
def test_sales_are_not_grouped_before_their_shuffle(spark, name):
    lines = plan(DEALT_BY_SALE[name](sales(spark))).splitlines()
    below = [b for a, b in zip(lines, lines[1:]) if "Exchange hashpartitioning(id_venta" in a]
    assert below and not [b for b in below if "Aggregate" in b]


def test_current_versions_are_found_once_for_both_halves(spark):
    clean, rejected = staging.clean_sales(sales(spark))
    assert "Aggregate" not in plan(clean) + plan(rejected)
    assert (clean.count(), rejected.count()) == (3, 0)


def test_usual_values_are_sent_to_the_sales(spark):
    many = spark.range(300_000).select(F.col("id").alias("n")).crossJoin(sales(spark, 1)).drop("n")
    assert "SortMergeJoin" not in plan(plausibility.implausible_sales(many))


def test_days_of_a_batch_are_sent_to_the_table(spark):
    many = spark.range(5_000_000).select(F.date_add(F.lit("2024-01-01"), (F.col("id") % 300).cast("int")).alias("fecha"), "id")
    assert "SortMergeJoin" not in plan(loading.on_days_of(many, many))


def test_compaction_leaves_days_within_their_budget(spark, scratch):
    wh = Warehouse(spark, scratch)
    loading.publish_fact(wh, sales(spark))
    before = {r.path for r in loading.partition_files(wh).collect()}
    loading.compact(wh)
    assert {r.path for r in loading.partition_files(wh).collect()} == before != set()


def test_a_name_is_erased_without_a_shuffle(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.publish(*loading.STAGING, sales(spark), loading.DAY_CLUSTERED)
    loading.publish_fact(wh, wh.table(*loading.STAGING), laid_out=True)
    lines = spark.createDataFrame([("f", "a.csv", dt.datetime(2024, 1, 9), 1, "id_venta")],
                                  "file_id string, archivo string, cargado_at timestamp, linea int, texto string")
    wh.publish(*updates.KEPT_UPLOADS, lines)

    def shuffled(*_):
        raise AssertionError("rows are dealt again")

    monkeypatch.setattr(type(lines), "repartitionByRange", shuffled)
    changed = updates.erase_seller(wh, "ana 1", "Nadie")[0]
    assert [r.vendedor for r in changed.collect()] == ["Nadie"]
    for table in (loading.STAGING, loading.FACT):
        assert sorted(r.vendedor for r in wh.table(*table).collect()) == ["Ana 0", "Ana 2", "Nadie"]
