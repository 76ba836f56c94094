"""Grants, access decisions, row policies and governed reads."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from custodia.errors import AccessDeniedError
from custodia.operators import access, policies
from custodia.plans import governance
from custodia.plans.warehouse import Warehouse
from tests.compare import assert_same_rows, spark_rows

CATALOG = ["principals", "access_grants", "warehouse_objects", "access_requests", "row_policies"]
SQL_CASES = [
    ("grants_merge", governance.grants_merge),
    ("access_matrix", governance.access_matrix),
    ("access_as_of", governance.access_as_of),
    ("object_readers", governance.object_readers),
    ("grant_orphans", governance.grant_orphans),
    ("layer_access_validation", governance.layer_access_validation),
    ("grant_history", governance.grant_history),
]


def test_grants_merge_is_idempotent(spark, sf_mid, scratch):
    wh = Warehouse(spark, scratch)
    first = spark_rows(governance.grants_merge(spark, sf_mid, wh))
    again = spark_rows(governance.grants_merge(spark, sf_mid, wh))
    assert first == again


OBJECTS = [
    ("dw_staging", "stg_ventas", "table", None, None),
    ("dw_core", "fact_ventas", "table", None, None),
    ("dw_serving", "v_resumen_ventas", "view", "dw_core", "fact_ventas"),
]
OBJECT_SCHEMA = "layer string, object string, kind string, base_layer string, base_object string"
POLICY_SCHEMA = ("layer string, table_name string, policy_id string, grantee_list array<string>, "
                 "filter_predicate string, defined_at timestamp")
T = [dt.datetime(2024, 1, d) for d in range(1, 8)]


def _defs(spark, rows):
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def test_policy_validation_reasons(spark):
    rows = [
        ("dw_core", "fact_ventas", "ok", ["a"], "region = 'Lima'", T[0]),
        ("dw_core", "stg_ventas", "wrong_layer", ["a"], "TRUE", T[0]),
        ("dw_core", "fact_ventas", "nobody", [], "TRUE", T[0]),
        ("dw_core", "fact_ventas", "null_list", None, "TRUE", T[0]),
        ("dw_core", "fact_ventas", "broken", ["a"], "region = 'Lima", T[0]),
        ("dw_core", "fact_ventas", "typo", ["a"], "regon = 'Lima'", T[0]),
        ("dw_core", "fact_ventas", "number", ["a"], "cantidad + 1", T[0]),
        ("dw_core", "fact_ventas", "aggregate", ["a"], "count(*) > 1", T[0]),
        ("dw_core", "fact_ventas", "dates", ["a"], "fecha >= DATE '2024-01-01' AND total > 0", T[0]),
        ("dw_core", "fact_ventas", "typo", ["a"], "regon = 'Lima'", T[0]),
    ]
    objects = spark.createDataFrame(OBJECTS, OBJECT_SCHEMA)
    got = sorted((r.policy_id, r.reason) for r in policies.rejected_definitions(_defs(spark, rows), objects).collect())
    assert got == [("aggregate", "not_boolean"), ("broken", "parse_error"), ("nobody", "no_grantees"),
                   ("null_list", "no_grantees"), ("number", "not_boolean"), ("typo", "unknown_column"),
                   ("wrong_layer", "missing_table")]


def test_policies_in_force_precedence(spark):
    rows = [
        ("dw_core", "fact_ventas", "p", ["a"], "region = 'A'", T[0]),
        ("dw_core", "fact_ventas", "p", ["a", "b"], "region = 'B'", T[1]),
        ("dw_core", "fact_ventas", "p", ["a"], "regon = 'C'", T[2]),
        ("dw_core", "fact_ventas", "q", ["c"], "region = 'Y'", T[3]),
        ("dw_core", "fact_ventas", "q", ["c"], "region = 'Z'", T[3]),
        ("dw_core", "fact_ventas", "q", ["c"], "region = 'X'", T[3]),
        ("dw_core", "fact_ventas", "r", ["d"], "TRUE", T[4]),
        ("dw_core", "fact_ventas", "r", ["d"], "TRUE", T[4]),
    ]
    objects = spark.createDataFrame(OBJECTS, OBJECT_SCHEMA)
    defs = _defs(spark, rows)
    in_force = {r.policy_id: (r.filter_predicate, r.grantee_list) for r in
                policies.policies_in_force(defs, objects).collect()}
    assert in_force == {"p": ("region = 'B'", ["a", "b"]), "q": ("region = 'Z'", ["c"]), "r": ("TRUE", ["d"])}
    again = policies.policies_in_force(defs.unionByName(defs), objects)
    assert spark_rows(again) == spark_rows(policies.policies_in_force(defs, objects))
    history = sorted((r.policy_id, r.desde, r.hasta, r.filter_predicate)
                     for r in policies.policy_history(defs, objects).collect())
    assert history == [("p", T[0], T[1], "region = 'A'"), ("p", T[1], None, "region = 'B'"),
                       ("q", T[3], None, "region = 'Z'"), ("r", T[4], None, "TRUE")]


FACT_VIEW = """
CREATE VIEW fact AS
WITH c AS (
  SELECT *, CAST(cantidad AS HUGEINT) * CAST(precio_unitario * 100 AS HUGEINT) * (100 - CAST(descuento_pct AS HUGEINT)) AS x
  FROM read_parquet('{src}/ventas_stage.parquet')
)
SELECT *, CAST(CAST(CASE WHEN x < 0 THEN -((-x + 50) // 100) ELSE (x + 50) // 100 END AS DECIMAL(38,0))
          * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total
FROM c
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def brute(spark, data_root, request):
    """Brute-force visibility: DuckDB evaluates each principal's policies over every fact row."""
    src = f"{data_root}/{request.param}"
    con = duckdb.connect()
    con.execute(FACT_VIEW.format(src=src))
    catalog = governance.Catalog(spark, src)
    on_fact = policies.on_table(catalog.in_force(), "dw_core", "fact_ventas").collect()
    core = {r.principal for r in access.layer_readers(catalog.principals, catalog.grants, "dw_core").collect()}

    def where(principal: str) -> str:
        if not on_fact:
            return "TRUE"
        mine = [f"({p.filter_predicate})" for p in on_fact if principal in (p.grantee_list or [])]
        return " OR ".join(mine) if mine else "FALSE"

    return src, con, where, core


def test_row_security_comparison_brute_force(spark, brute):
    src, con, where, core = brute
    got = spark_rows(governance.row_security_comparison(spark, src))
    expected = []
    for p in sorted(core):
        sql = f"SELECT '{p}', region, count(*), CAST(sum(total) AS DECIMAL(38,2)) FROM fact WHERE {where(p)} GROUP BY region"
        expected += con.execute(sql).fetchall()
    from tests.compare import normalized
    assert_same_rows(got, normalized(expected))


@pytest.mark.parametrize("principal", ["analyst-hq", "engineer-hq", "analyst-00-00001", "analyst-00-00006"])
def test_rls_scan_brute_force(spark, brute, principal):
    src, con, where, core = brute
    if principal not in core:
        with pytest.raises(AccessDeniedError):
            governance.rls_filtered_scan(spark, src, principal)
        return
    scan = governance.rls_filtered_scan(spark, src, principal)
    expected = con.execute(f"SELECT count(*) FROM fact WHERE {where(principal)}").fetchone()[0]
    assert scan.count() == expected


def test_engineer_sees_everything(spark, sf_mid):
    scan = governance.rls_filtered_scan(spark, sf_mid, "engineer-hq")
    assert scan.count() == spark.read.parquet(f"{sf_mid}/ventas_stage.parquet").count()


def test_filter_reaches_the_scan(spark, sf_mid):
    plan = governance.rls_filtered_scan(spark, sf_mid, "analyst-hq")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region), EqualTo(region," in plan


def test_denied_before_reading_sales(spark, data_root, scratch):
    # A folder holding only the catalog tables: a denied read must not need the sales.
    for t in ["principals", "access_grants", "warehouse_objects", "row_policies"]:
        spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    with pytest.raises(AccessDeniedError):
        governance.rls_filtered_scan(spark, scratch, "nobody-at-all")
    with pytest.raises(AccessDeniedError):
        governance.rls_serving_view(spark, scratch, "nobody-at-all")


def test_visible_row_counts_brute_force(spark, brute):
    src, con, where, core = brute
    got = {r.request_id: (r.outcome, r.filas) for r in governance.visible_row_counts(spark, src).collect()}
    decided = governance.layer_access_validation(spark, src).collect()
    views = {
        "fact_ventas": "SELECT count(*) FROM fact WHERE {w}",
        "v_resumen_ventas": "SELECT count(*) FROM (SELECT DISTINCT region, categoria, vendedor FROM fact WHERE {w})",
        "v_ventas_region": "SELECT count(*) FROM (SELECT DISTINCT region FROM fact WHERE {w})",
        "v_ventas_mes": "SELECT count(*) FROM (SELECT DISTINCT date_trunc('month', fecha), region FROM fact WHERE {w})",
        "stg_ventas": "SELECT count(*) FROM fact",
    }
    cache = {}
    for r in decided:
        outcome, filas = got[r.request_id]
        assert outcome == r.outcome
        if outcome == "denied":
            assert filas is None
            continue
        key = (r.principal, r.object)
        if key not in cache:
            cache[key] = con.execute(views[r.object].format(w=where(r.principal))).fetchone()[0]
        assert filas == cache[key], key


def test_redundant_entries_brute_force(spark, brute):
    src, con, _, _ = brute
    catalog = governance.Catalog(spark, src)
    on_fact = policies.on_table(catalog.in_force(), "dw_core", "fact_ventas").collect()
    expected, seen = set(), {}
    for p in on_fact:
        for principal in {g for g in p.grantee_list if g is not None}:
            others = " OR ".join(sorted(f"({q.filter_predicate})" for q in on_fact
                                        if q.policy_id != p.policy_id and principal in q.grantee_list)) or "FALSE"
            key = (p.policy_id, others)
            if key not in seen:
                seen[key] = con.execute(f"SELECT count(*), count(*) FILTER (NOT coalesce({others}, FALSE)) FROM fact "
                                        f"WHERE {p.filter_predicate}").fetchone()
            if seen[key][1] == 0:
                expected.add((p.policy_id, principal, seen[key][0]))
    assert {tuple(r) for r in governance.redundant_policy_grants(spark, src).collect()} == expected


def test_redundant_entries_cover_each_other(spark):
    # Rows counted per admitting policies: r's rows are covered by p or q together, z admits none.
    groups = spark.createDataFrame([(["p"], 5), (["p", "r"], 3), (["q", "r"], 2), (["q"], 1), ([], 9), (["t", "u"], 4)],
                                   "_admitted array<string>, _n bigint")
    pairs = spark.createDataFrame([(p, "ana") for p in "pqrztu"] + [(p, "bea") for p in "pr"] + [("t", "carla")],
                                  "policy_id string, principal string")
    assert {tuple(r) for r in policies.redundant_entries(groups, pairs).collect()} == {
        ("r", "ana", 5), ("z", "ana", 0), ("t", "ana", 4), ("u", "ana", 4)}


def test_policy_coverage_brute_force(spark, brute):
    src, con, where, core = brute
    catalog = governance.Catalog(spark, src)
    on_fact = policies.on_table(catalog.in_force(), "dw_core", "fact_ventas").collect()
    got = {r.policy_id: (r.filas, r.ventas) for r in governance.policy_coverage(spark, src).collect()}
    assert set(got) == {p.policy_id for p in on_fact}
    for p in on_fact:
        n, s = con.execute(f"SELECT count(*), CAST(sum(total) AS DECIMAL(38,2)) FROM fact WHERE {p.filter_predicate}").fetchone()
        assert got[p.policy_id] == (n, s)


def test_staging_exposure_and_without_rows(spark, brute):
    src, con, where, core = brute
    catalog = governance.Catalog(spark, src)
    staging = {r.principal for r in access.layer_readers(catalog.principals, catalog.grants, "dw_staging").collect()}
    total = con.execute("SELECT count(*) FROM fact").fetchone()[0]
    rows = {r.principal: r for r in governance.staging_exposure_report(spark, src).collect()}
    assert set(rows) == staging
    for p, r in rows.items():
        visible = con.execute(f"SELECT count(*) FROM fact WHERE {where(p)}").fetchone()[0]
        assert (r.filas_staging, r.filas_fact_visibles, r.expuestas) == (total, visible, total - visible)
    without = {r.principal for r in governance.principals_without_rows(spark, src).collect()}
    assert without == {p for p in core if where(p) == "FALSE"}


def test_serving_view_law(spark, sf_mid):
    from custodia.operators import sales

    governed = spark_rows(governance.rls_serving_view(spark, sf_mid, "analyst-hq"))
    scan = governance.rls_filtered_scan(spark, sf_mid, "analyst-hq")
    assert governed == spark_rows(sales.sales_summary(scan))
    top = governance.governed_top_groups(spark, sf_mid, "analyst-hq").collect()
    best = sorted((r.total_vendido for r in sales.sales_summary(scan).collect()
                   if r.total_vendido is not None), reverse=True)[:5]
    assert [r.total_vendido for r in top] == best


def test_listing_and_effective(spark, sf_mid):
    listing = governance.policy_listing(spark, sf_mid).collect()
    upserted = governance.policy_upsert(spark, sf_mid)
    on_fact = upserted.where("layer = 'dw_core' AND table_name = 'fact_ventas'").collect()
    assert {(r.policy_id, r.aplica_a) for r in listing} == {(r.policy_id, ", ".join(r.grantee_list)) for r in on_fact}
    eff = governance.effective_policies(spark, sf_mid).collect()
    expected = {}
    for r in upserted.collect():
        for who in set(r.grantee_list) - {None}:
            expected.setdefault((who, r.layer, r.table_name), []).append(r.policy_id)
    assert {(r.principal, r.layer, r.table_name): r.policy_ids for r in eff} == {k: sorted(v) for k, v in expected.items()}


def test_grouped_evaluation_equals_per_row(spark, data_root):
    fact = governance.governed_fact(spark, f"{data_root}/odd")
    pols = [
        policies.Policy("a", "region = 'Costa Verde'"),
        policies.Policy("b", "region IN ('Altavista', 'Río Claro') AND categoria = 'Juegos'"),
        policies.Policy("c", "fecha >= DATE '2024-06-01'"),
        policies.Policy("d", "TRUE"),
        policies.Policy("e", "FALSE"),
        policies.Policy("f", "region IS NULL OR cantidad > 30"),
        policies.Policy("g", "id_venta > 100 AND \"region\" = 'Altavista'"),
        policies.Policy("h", "_procesado_at > TIMESTAMP '2020-01-01 00:00:00'"),
    ]
    totals = policies.admitted_totals(fact, pols, ["region"]).select(F.explode("_admitted").alias("p"), "region", "_n", "_s")
    got = totals.groupBy("p", "region").agg(F.sum("_n"), F.sum("_s"))
    expected = [r for p in pols for r in spark_rows(
        fact.where(policies.predicate(p.filter_predicate)).groupBy("region").agg(F.count("*"), F.sum("total"))
        .select(F.lit(p.policy_id), "region", "count(1)", "sum(total)"))]
    assert spark_rows(got) == sorted(expected, key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.mark.parametrize("text, reason", [
    ('region = "Lima"', "unknown_column"), ("\"region\" = 'Lima'", None), ("region = 'Lima' foo", "parse_error"),
    ("exists(select 1)", "not_boolean"), ("rand() > 0.5", "not_boolean"), ("count(*) > 1", "not_boolean"),
    ("TRUE) OR (FALSE", "parse_error"), ("region = 'select \"x\"'", None), ("cantidad", "not_boolean")])
def test_predicates_are_standard_sql(spark, text, reason):
    assert policies._check_predicates(spark, "fact_ventas", [text, "TRUE"]) == {text: reason, "TRUE": None}


def test_warehouses_share_no_state(spark, data_root):
    small, odd = f"{data_root}/sf0.001", f"{data_root}/odd"
    for job in (governance.grants_merge, governance.policy_upsert):
        first = spark_rows(job(spark, small))
        job(spark, odd)
        assert spark_rows(job(spark, small)) == first


def test_policy_impact_brute_force(spark, brute):
    src, con, where, core = brute
    catalog = governance.Catalog(spark, src)
    as_of = governance.DEFAULT_AS_OF
    before = policies.on_table(policies.policies_in_force(
        catalog.definitions.where(F.col("defined_at") <= F.lit(as_of).cast("timestamp")), catalog.objects),
        "dw_core", "fact_ventas").collect()

    def where_before(p):
        if not before:
            return "TRUE"
        mine = [f"({x.filter_predicate})" for x in before if p in (x.grantee_list or [])]
        return " OR ".join(mine) if mine else "FALSE"

    got = {r.principal: r for r in governance.policy_impact(spark, src).collect()}
    assert set(got) == core
    for p in sorted(core)[:12]:
        old, new = where_before(p), where(p)
        n_old, n_new, gained, lost = con.execute(
            f"SELECT count(*) FILTER (WHERE {old}), count(*) FILTER (WHERE {new}), "
            f"count(*) FILTER (WHERE ({new}) AND NOT coalesce({old}, FALSE)), "
            f"count(*) FILTER (WHERE ({old}) AND NOT coalesce({new}, FALSE)) FROM fact").fetchone()
        r = got[p]
        assert (r.filas_antes, r.filas_ahora, r.filas_ganadas, r.filas_perdidas) == (n_old, n_new, gained, lost), p


def test_published_tables_read_as_a_principal(spark, sf_small, scratch):
    from custodia.operators.sales import FACT_COLUMNS
    from custodia.plans import loading

    wh = Warehouse(spark, scratch)
    loading.serving_view(spark, sf_small, wh)
    fact = governance.read_published(wh, sf_small, "analyst-hq", *loading.FACT)
    seen = spark_rows(fact.select(*FACT_COLUMNS))
    assert 0 < len(seen) < wh.table(*loading.FACT).count()
    assert seen == spark_rows(governance.rls_filtered_scan(spark, sf_small, "analyst-hq"))
    summary = governance.read_published(wh, sf_small, "analyst-hq", *loading.SUMMARY_VIEW)
    assert spark_rows(summary) == spark_rows(governance.rls_serving_view(spark, sf_small, "analyst-hq"))
    with pytest.raises(AccessDeniedError):
        governance.read_published(wh, sf_small, "nobody-at-all", *loading.FACT)


def test_policies_are_loaded_without_their_grantees(spark):
    in_force = spark.createDataFrame([("b", "TRUE"), ("a", "region IS NULL")], "policy_id string, filter_predicate string")
    assert policies.load_policies(in_force) == [policies.Policy("a", "region IS NULL"), policies.Policy("b", "TRUE")]


def test_thousands_of_predicates_are_judged(spark):
    texts = [f"vendedor = 'Ana {i}'" for i in range(6000)] + ["regon = 'Lima'", "region = 'Lima", "cantidad"]
    reasons = policies._check_predicates(spark, "fact_ventas", texts)
    assert len(reasons) == len(texts)
    assert {t: r for t, r in reasons.items() if r} == {
        "regon = 'Lima'": "unknown_column", "region = 'Lima": "parse_error", "cantidad": "not_boolean"}


def test_a_principal_with_thousands_of_policies(spark):
    rows = spark.createDataFrame([("Ana 7", 1), ("Eva", 2)], "vendedor string, id_venta long")
    mine = [policies.Policy(f"p{i}", f"vendedor = 'Ana {i}'") for i in range(3000)]
    assert [r.id_venta for r in rows.where(policies.principal_filter(mine)).collect()] == [1]


def test_unrelated_policies_do_not_multiply(spark):
    # Each row has values of its own, and policies on one column know nothing of the others.
    names = ["region", "categoria", "vendedor"]
    fact = spark.range(4096).select(*[(F.shiftright("id", 4 * i) % 16).cast("string").alias(c) for i, c in enumerate(names)],
                                    F.lit(1).cast("decimal(18,2)").alias("total"))
    rules = [policies.Policy(f"{c}{v}", f"{c} = '{v}'") for c in names for v in range(16)] + [policies.Policy("all", "TRUE")]
    parts = policies.related_parts(fact, rules)
    assert sum(policies.admitted_totals(fact, p.policies, [], sizes=p.sizes).count() for p in parts) == 3 * 16
    got = {r.policy_id: (r._n, r._s) for r in policies.totals_per_policy(fact, parts, []).collect()}
    assert got == {p.policy_id: (4096, 4096) if p.policy_id == "all" else (256, 256) for p in rules}


def test_redundant_predicates_over_several_columns(spark):
    # ana's policies lie in one part of the work and bea's in another; ids and texts hold quotes and backslashes.
    fact = spark.createDataFrame([("A", "x", 1), ("A", "y", 2), ("O'B\\", "x", 3)], "region string, vendedor string, total long")
    of_ana, of_bea = ["region = 'A'", "vendedor = 'y'"], ["region = 'O''B\\\\'", "region IS NOT NULL"]
    pairs = spark.createDataFrame([(t, "ana") for t in of_ana] + [(t, "bea") for t in of_bea], "policy_id string, principal string")
    assert {tuple(r) for r in policies.redundant_predicates(fact, pairs).select("policy_id", "principal", "filas").collect()} == {
        ("vendedor = 'y'", "ana", 1), (of_bea[0], "bea", 1)}
