"""Queries run as a principal, and the whole governed warehouse in one run."""

from __future__ import annotations

import datetime as dt

import pytest

from custodia.errors import AccessDeniedError, QueryRefusedError
from custodia.operators import policies
from custodia.plans import governance, principals, reference_sql
from custodia.plans.warehouse import GOVERNANCE, Warehouse
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

WHO = "analyst-hq"


@pytest.fixture(scope="module")
def published(spark, sf_small):
    wh = Warehouse.fresh(spark)
    principals.principal_query(spark, sf_small, warehouse=wh)
    return wh


def test_default_query_is_the_principals_report(spark, published, sf_small):
    whole = governance.row_security_comparison(spark, sf_small)
    expected = spark_rows(whole.where(f"principal = '{WHO}'").drop("principal"))
    assert spark_rows(principals.query_as(published, sf_small, WHO, principals.REGIONAL_REPORT)) == expected != []


@pytest.mark.parametrize("query", [
    "SELECT count(*) FROM dw_core.fact_ventas",
    "SELECT count(dw_core.fact_ventas.id_venta) FROM dw_core.fact_ventas WHERE fact_ventas.id_venta IS NOT NULL",
    "WITH fact_ventas AS (SELECT * FROM dw_core.fact_ventas) SELECT count(*) FROM fact_ventas",
    "SELECT (SELECT count(*) FROM dw_core.`fact_ventas`)",
    "SELECT count(*) FROM dw_core.fact_ventas f WHERE EXISTS (SELECT 1 FROM dw_core.fact_ventas g WHERE g.id_venta = f.id_venta)",
    "SELECT sum(num_ventas) FROM dw_serving.v_resumen_ventas"])
def test_every_reference_sees_admitted_rows_only(spark, published, sf_small, query):
    seen = governance.rls_filtered_scan(spark, sf_small, WHO).count()
    assert 0 < seen < published.table("dw_core", "fact_ventas").count()
    assert principals.query_as(published, sf_small, WHO, query).first()[0] == seen


@pytest.mark.parametrize("who,query", [
    ("nobody-at-all", "SELECT 1 FROM dw_core.fact_ventas"),
    (WHO, "SELECT 1 FROM dw_core.missing"),
    (WHO, "SELECT 1 FROM dw_governance.row_policies"),
    (WHO, "SELECT 1 WHERE EXISTS (SELECT 1 FROM dw_core.nothing)"),
    (WHO, "SELECT 1 FROM parquet.`/tmp/file`"),
    (WHO, "SELECT 1 FROM fact_ventas"),
    (WHO, "SELECT 1 FROM (WITH c AS (SELECT 1) SELECT * FROM c) JOIN c"),
    (WHO, "WITH c AS (SELECT * FROM d), d AS (SELECT 1) SELECT * FROM c")])
def test_other_sources_are_denied(published, sf_small, who, query):
    with pytest.raises(AccessDeniedError):
        principals.query_as(published, sf_small, who, query)


@pytest.mark.parametrize("query", [
    "DROP TABLE dw_core.fact_ventas", "INSERT INTO dw_core.fact_ventas SELECT * FROM dw_core.fact_ventas", "SET a = 1",
    "CREATE TABLE t AS SELECT 1", "DESCRIBE dw_core.fact_ventas", "SELECT * FROM range(5)", "EXPLAIN SELECT 1",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')", "SELECT 1 FROM IDENTIFIER('dw_core.' || 'fact_ventas')"])
def test_only_a_select_runs(published, sf_small, query):
    with pytest.raises(QueryRefusedError):
        principals.query_as(published, sf_small, WHO, query)


def test_denied_before_anything_is_published(spark, sf_small, scratch):
    wh = Warehouse(spark, scratch)
    with pytest.raises(AccessDeniedError):
        principals.principal_query(spark, sf_small, "nobody-at-all", warehouse=wh)
    assert not wh.exists("dw_core", "fact_ventas")


def test_governed_run_reports_on_the_published_table(spark, sf_small, scratch):
    wh, stamp = Warehouse(spark, scratch), dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    report = spark_rows(principals.governed_warehouse_run(spark, sf_small, wh, stamp))
    readers = {r[0] for r in report}
    catalog = governance.Catalog(spark, sf_small)
    for who in sorted(readers)[:4]:
        own = principals.query_as(wh, sf_small, who, principals.REGIONAL_REPORT)
        assert spark_rows(own) == [r[1:] for r in report if r[0] == who]
    assert wh.table(GOVERNANCE, "access_audit").count() == catalog.requests().count()
    assert {r.table_name for r in wh.table(GOVERNANCE, "refresh_report").collect()} == {"stg_ventas", "fact_ventas"}
    assert wh.table(GOVERNANCE, "grants").count() and wh.table(GOVERNANCE, "row_policies").count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unused_grants_match_sql(spark, data_root, folder):
    src = f"{data_root}/{folder}"
    tables = ["principals", "access_grants", "warehouse_objects", "access_requests"]
    assert_same_rows(spark_rows(governance.unused_grants(spark, src)), duckdb_rows(reference_sql("unused_grants"), src, tables))
    longer = governance.unused_grants(spark, src, since=dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc))
    assert longer.exceptAll(governance.unused_grants(spark, src)).isEmpty()


def test_policies_shuffle_groups_not_rows(spark, sf_mid):
    fact = governance.governed_fact(spark, sf_mid)
    rules = [policies.Policy("a", "region = 'Altavista'"), policies.Policy("b", "fecha >= DATE '2024-06-01'"),
             policies.Policy("c", "cantidad > 3 AND region IS NOT NULL")]
    totals = policies.admitted_totals(fact, rules, ["region"])
    assert totals.count() <= 8 * (fact.select("region").distinct().count())
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join LeftOuter") == 3 and plan.count("rightHint=(strategy=broadcast)") == 3
    by_row = policies.admitted_totals(fact, rules, ["region"], indexed_values=0)
    assert "Join" not in by_row._jdf.queryExecution().optimizedPlan().toString()
    assert spark_rows(totals) == spark_rows(by_row)
