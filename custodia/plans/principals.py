"""SQL of a principal's own on the published warehouse, and the whole project as one run.

Spark's parser tells which relations a query names and where. Each name is bound to a view that
holds what the principal may see of that object; nothing else can be read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from custodia.errors import AccessDeniedError, QueryRefusedError
from custodia.operators import access, policies
from custodia.operators.sales import sales_summary
from custodia.plans import governance, loading
from custodia.plans.warehouse import GOVERNANCE, Warehouse
from custodia.sources.tables import CSV_LINES, STAGED_SALES, read_table

REGIONAL_REPORT = """
SELECT region, count(*) AS filas, CAST(sum(total) AS DECIMAL(38,2)) AS ventas
FROM dw_core.fact_ventas GROUP BY region ORDER BY region NULLS FIRST
"""
#: What a parsed SELECT may consist of. Everything else is refused: commands, writes, files by path.
QUERY_NODES = frozenset(
    "Aggregate Distinct Except Filter Generate GlobalLimit Intersect Join LateralJoin LocalLimit LocalRelation Offset "
    "OneRowRelation Pivot Project Sample Sort SubqueryAlias Union UnresolvedHaving UnresolvedInlineTable UnresolvedRelation "
    "UnresolvedSubqueryColumnAliases UnresolvedWith Unpivot WithWindowDefinition".split())
#: Functions that run Java methods and so reach beyond the query's relations.
OUTSIDE_FUNCTIONS = frozenset({"reflect", "java_method", "try_reflect"})


@dataclass(frozen=True)
class _Name:
    """A relation or column that a query names: its parts, its place in the text, and what goes behind it."""

    parts: tuple[str, ...]
    start: int
    end: int
    alias: str = ""
    relation: bool = True


def _items(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _named(node, parts, relation: bool = True, alias: str = "") -> _Name:
    return _Name(tuple(parts), node.origin().startIndex().get(), node.origin().stopIndex().get() + 1, alias, relation)


def _columns(expression) -> Iterator[_Name]:
    kind = expression.nodeName()
    if kind == "UnresolvedFunction" and _items(expression.nameParts())[-1].lower() in OUTSIDE_FUNCTIONS:
        raise QueryRefusedError("the query calls a function that reaches outside the warehouse")
    if kind == "UnresolvedAttribute" and len(parts := _items(expression.nameParts())) > 2:
        yield _named(expression, parts, relation=False)
    for child in _items(expression.children()):
        yield from _columns(child)


def _names(node, known: frozenset[str] = frozenset(), parent: str = "") -> Iterator[_Name]:
    """Relations, subqueries included, and qualified columns of a parsed query; refuses all but a SELECT.

    ``known`` holds the common table expressions in scope, which are no relations.
    """
    kind = node.nodeName()
    if kind == "UnresolvedTableValuedFunction" or kind == "PlanWithUnresolvedIdentifier":
        raise QueryRefusedError("a query reads tables and views of the warehouse by name only")
    if kind not in QUERY_NODES:
        raise QueryRefusedError(f"only a SELECT may run as a principal, not {kind}")
    if kind == "UnresolvedRelation":
        parts = _items(node.multipartIdentifier())
        if len(parts) > 1 or parts[0].lower() not in known:
            yield _named(node, parts, alias="" if parent in ("SubqueryAlias", "Sample") else parts[-1])
        return
    inner = _items(node.innerChildren())
    if kind == "UnresolvedWith":
        for definition in inner:  # each sees those before it
            yield from _names(definition, known, kind)
            known = known | {definition.alias().lower()}
        inner = []
    for expression in _items(node.expressions()):
        yield from _columns(expression)
    for child in _items(node.children()) + inner:
        yield from _names(child, known, kind)


def query_as(wh: Warehouse, source_dir: str, principal: str, query: str) -> DataFrame:
    """Run one SELECT on the published warehouse as ``principal``.

    Every object that the query names, subqueries included, needs a grant on its layer; otherwise
    :class:`AccessDeniedError` is raised before any sales are read. So are missing objects, files
    and other sources. The fact table shows the rows that the principal's stored policies admit,
    and the serving summary is computed over those rows. Statements other than SELECT raise
    :class:`QueryRefusedError`. Names compare exactly.
    """
    spark = wh.spark
    names = list(_names(spark._jsparkSession.sessionState().sqlParser().parsePlan(query)))
    catalog = governance.Catalog(spark, source_dir)
    objects = {n.parts for n in names if n.relation}
    for parts in sorted(objects):
        if len(parts) != 2:
            raise AccessDeniedError(principal, *(("", *parts) if len(parts) == 1 else (parts[0], ".".join(parts[1:]))))
        catalog.require(principal, *parts)
    if wh.exists(GOVERNANCE, "row_policies"):
        catalog.use_policies(wh.table(GOVERNANCE, "row_policies"))

    views = {parts: f"as_principal_{uuid.uuid4().hex}" for parts in objects}
    text = query
    for n in sorted(names, key=lambda n: -n.start):
        if n.relation:
            shown = f"`{views[n.parts]}`" + (f" AS `{n.alias}`" if n.alias else "")
        elif n.parts[:2] in objects:  # layer.object.column: the object's name is its alias
            shown = ".".join(f"`{p}`" for p in n.parts[1:])
        else:
            continue
        text = text[: n.start] + shown + text[n.end :]
    try:
        for parts, view in views.items():
            _visible(wh, catalog, principal, parts).createOrReplaceTempView(view)
        return spark.sql(text)
    finally:
        for view in views.values():
            spark.catalog.dropTempView(view)


def _visible(wh: Warehouse, catalog: governance.Catalog, principal: str, name: tuple[str, str]) -> DataFrame:
    """What ``principal`` sees of a published object that it may read."""
    fact = governance.FACT_LAYER, governance.FACT_NAME
    if name == governance.SERVING_VIEW:
        return sales_summary(governance.visible_rows(catalog, wh.table(*fact), principal))
    if not wh.exists(*name):
        raise AccessDeniedError(principal, *name)
    return governance.visible_rows(catalog, wh.table(*name), principal) if name == fact else wh.table(*name)


def principal_query(spark: SparkSession, source_dir: str, principal: str = "analyst-hq", query: str = REGIONAL_REPORT,
                    warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the warehouse from the staged sales, unless it is there, and run ``query`` on it as ``principal``."""
    wh = warehouse or Warehouse.fresh(spark)
    if not wh.exists(*loading.FACT):
        catalog = governance.Catalog(spark, source_dir)
        for name in _names(spark._jsparkSession.sessionState().sqlParser().parsePlan(query)):
            if name.relation and len(name.parts) == 2:
                catalog.require(principal, *name.parts)
        staged = read_table(spark, source_dir, STAGED_SALES)
        wh.publish(*loading.STAGING, staged)
        loading.publish_fact(wh, staged)
        loading.publish_serving(wh)
        governance.policy_upsert(spark, source_dir, wh)
    return query_as(wh, source_dir, principal, query)


def governed_warehouse_run(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                           processed_at: dt.datetime | None = None) -> DataFrame:
    """Publish the warehouse from its uploads, store grants, audit and policies, and report as each principal.

    The report counts the published fact rows of each region that the principal may see. All
    principals share one pass over the table.
    """
    wh = warehouse or Warehouse.fresh(spark)
    fact = loading.refresh(spark, read_table(spark, source_dir, CSV_LINES), wh, processed_at).fact
    catalog = governance.Catalog(spark, source_dir)
    grants = governance.grants_merge(spark, source_dir, wh)
    wh.publish(GOVERNANCE, "access_audit",
               access.validate_requests(catalog.requests(), catalog.principals, grants, catalog.objects))
    on_fact = policies.on_table(governance.policy_upsert(spark, source_dir, wh), *loading.FACT)
    readers = access.layer_readers(catalog.principals, grants, governance.FACT_LAYER)
    return wh.publish(GOVERNANCE, "row_security_report", governance.regional_reports(fact, on_fact, readers))
