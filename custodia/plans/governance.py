"""Governance jobs: grants, access decisions, row policies and governed reads.

Access decisions read only the catalog tables (principals, grants, objects,
policies); sales rows are read after a read has been allowed, through a
filter that Spark places on the scan itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.errors import AccessDeniedError
from custodia.operators import access, policies, sales
from custodia.plans.warehouse import GOVERNANCE, Warehouse
from custodia.session import stored
from custodia.sources.tables import (
    ACCESS_GRANTS,
    ACCESS_REQUESTS,
    PRINCIPALS,
    ROW_POLICIES,
    STAGED_SALES,
    WAREHOUSE_OBJECTS,
    read_table,
)

FACT_LAYER, FACT_NAME = policies.FACT_TABLE
SERVING_VIEW = ("dw_serving", "v_resumen_ventas")
DEFAULT_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
REVIEW_START = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
REVIEW_END = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


class Catalog:
    """The governance tables of one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.principals = read_table(spark, source_dir, PRINCIPALS)
        self.grants = read_table(spark, source_dir, ACCESS_GRANTS)
        self.objects = read_table(spark, source_dir, WAREHOUSE_OBJECTS)
        self.definitions = read_table(spark, source_dir, ROW_POLICIES)
        self._in_force: DataFrame | None = None
        self._fact: tuple[list[policies.Policy], DataFrame] | None = None

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.source_dir, ACCESS_REQUESTS)

    def in_force(self) -> DataFrame:
        """Policies in force, judged once per catalog and kept in memory (one row per policy)."""
        if self._in_force is None:
            self._in_force = policies.policies_in_force(self.definitions, self.objects).cache()
        return self._in_force

    def use_policies(self, in_force: DataFrame) -> None:
        """Take the policies in force from a stored table instead of judging the definitions again."""
        self._in_force, self._fact = in_force, None

    def fact_policies(self) -> tuple[list[policies.Policy], DataFrame]:
        """Policies in force on the fact table, on the driver and as a DataFrame."""
        if self._fact is None:
            on_fact = policies.on_table(self.in_force(), FACT_LAYER, FACT_NAME)
            self._fact = (policies.load_policies(on_fact), on_fact)
        return self._fact

    def require(self, principal: str, layer: str, obj: str) -> None:
        """Raise :class:`AccessDeniedError` unless ``principal`` may read ``layer.obj``."""
        if not access.may_read(self.principals, self.grants, self.objects, principal, layer, obj):
            raise AccessDeniedError(principal, layer, obj)


def governed_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows as row policies see them, with every fact column a predicate may name.

    ``_procesado_at`` is one literal instant, the same wherever the plan evaluates it.
    """
    now = dt.datetime.now(dt.timezone.utc)
    return sales.fact_rows(read_table(spark, source_dir, STAGED_SALES), now, with_processed_at=True)


def visible_rows(catalog: Catalog, fact: DataFrame, principal: str) -> DataFrame:
    """Rows of ``fact`` visible to ``principal`` under the policies in force (no grant check).

    Only the predicates of policies that list the principal reach the driver.
    """
    on_fact = policies.on_table(catalog.in_force(), FACT_LAYER, FACT_NAME)
    mine = policies.load_policies(on_fact.where(F.array_contains("grantee_list", principal)))
    if not mine and on_fact.isEmpty():
        return fact
    return fact.where(policies.principal_filter(mine))


def visible_fact(catalog: Catalog, principal: str) -> DataFrame:
    """Fact rows of the staged sales visible to ``principal``."""
    return visible_rows(catalog, governed_fact(catalog.spark, catalog.source_dir), principal)


# --- grants and access -------------------------------------------------------

def grants_merge(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the access log into the warehouse's grants table and return the table."""
    wh = warehouse or Warehouse.fresh(spark)
    current = wh.table(GOVERNANCE, "grants") if wh.exists(GOVERNANCE, "grants") else None
    merged = access.merge_grants(current, read_table(spark, source_dir, ACCESS_GRANTS))
    return wh.publish(GOVERNANCE, "grants", merged)


def access_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective access of every principal to every layer."""
    c = Catalog(spark, source_dir)
    return access.access_matrix(c.principals, c.grants, c.objects)


def access_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Effective access as it stood at ``as_of``."""
    c = Catalog(spark, source_dir)
    return access.access_as_of(c.principals, c.grants, c.objects, as_of)


def object_readers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Principals allowed to read each warehouse table or view."""
    c = Catalog(spark, source_dir)
    return access.object_readers(c.principals, c.grants, c.objects)


def grant_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grant entries naming unknown principals or layers."""
    c = Catalog(spark, source_dir)
    return access.grant_orphans(c.principals, c.grants, c.objects)


def layer_access_validation(spark: SparkSession, source_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the grants, then decide every read probe and compare it with the expectation."""
    wh = warehouse or Warehouse.fresh(spark)
    merged = grants_merge(spark, source_dir, wh)
    c = Catalog(spark, source_dir)
    grants = merged.select("principal", "layer", "role")
    return access.validate_requests(c.requests(), c.principals, grants, c.objects)


# --- row policies -------------------------------------------------------------

def policy_upsert(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Apply the policy definitions to the warehouse's policy table and return the policies in force.

    Definitions already in the table are merged with the new ones, so
    applying the same definitions again changes nothing.
    """
    wh = warehouse or Warehouse.fresh(spark)
    c = Catalog(spark, source_dir)
    defs = c.definitions.select(*policies.POLICY_COLUMNS)
    if wh.exists(GOVERNANCE, "row_policies"):
        defs = wh.table(GOVERNANCE, "row_policies").select(*policies.POLICY_COLUMNS).unionByName(defs)
    in_force = policies.policies_in_force(defs, c.objects)
    return wh.publish(GOVERNANCE, "row_policies", in_force.select(*policies.POLICY_COLUMNS))


def policy_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected policy definitions with the reason."""
    c = Catalog(spark, source_dir)
    return policies.rejected_definitions(c.definitions, c.objects)


def policy_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which definition of each policy was in force over which span."""
    c = Catalog(spark, source_dir)
    return policies.policy_history(c.definitions, c.objects)


def effective_policies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per principal and protected table, the policies in force that apply."""
    return policies.effective_policies(Catalog(spark, source_dir).in_force())


def policy_listing(spark: SparkSession, source_dir: str, layer: str = FACT_LAYER,
                   table_name: str = FACT_NAME) -> DataFrame:
    """Policies in force on one table with predicate and grantees."""
    return policies.policy_listing(Catalog(spark, source_dir).in_force(), layer, table_name)


def principals_without_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Core readers that no policy in force on the fact table lists.

    Empty when no policy is in force, because then every reader sees every row.
    """
    c = Catalog(spark, source_dir)
    on_fact = policies.on_table(c.in_force(), FACT_LAYER, FACT_NAME)
    core = access.layer_readers(c.principals, c.grants, FACT_LAYER)
    if on_fact.limit(1).count() == 0:
        return core.limit(0)
    return core.join(policies.grantee_pairs(on_fact).select("principal"), "principal", "left_anti")


def policy_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per policy in force on the fact table, the rows and value it admits."""
    return _coverage(Catalog(spark, source_dir), governed_fact(spark, source_dir))


def _coverage(catalog: Catalog, fact: DataFrame) -> DataFrame:
    in_force, on_fact = catalog.fact_policies()
    texts = [policies.Policy(t, t) for t in sorted({p.filter_predicate for p in in_force})]
    totals = policies.totals_per_policy(fact, policies.related_parts(fact, texts), [])
    per_text = totals.withColumnRenamed("policy_id", "filter_predicate")
    return on_fact.select("policy_id", "filter_predicate").join(per_text, "filter_predicate", "left").select(
        "policy_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("filas"),
        F.col("_s").cast("decimal(38,2)").alias("ventas"))


def redundant_policy_grants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Policy entries on the fact table that could be dropped without hiding a row from anyone.

    Of several policies with one predicate, each covers the others.
    """
    c = Catalog(spark, source_dir)
    on_fact = c.fact_policies()[1]
    entries = policies.grantee_pairs(on_fact).join(on_fact.select("policy_id", "filter_predicate"), "policy_id")
    pairs = entries.select(F.col("filter_predicate").alias("policy_id"), "principal").distinct()
    fact = governed_fact(spark, source_dir)
    spare = policies.redundant_predicates(fact, pairs).select(
        F.col("policy_id").alias("filter_predicate"), "principal", F.lit(True).alias("_spare"))
    coverage = _coverage(c, fact).select("policy_id", "filas")
    same = entries.groupBy("filter_predicate", "principal").agg(F.count(F.lit(1)).alias("_same"))
    return (entries.join(same, ["filter_predicate", "principal"])
            .join(spare, ["filter_predicate", "principal"], "left")
            .where((F.col("_same") > 1) | F.col("_spare")).join(coverage, "policy_id")
            .select("policy_id", "principal", "filas"))


def row_security_comparison(spark: SparkSession, source_dir: str,
                            warehouse: Warehouse | None = None) -> DataFrame:
    """Regional report per core reader over the rows that reader may see; written as a table."""
    wh = warehouse or Warehouse.fresh(spark)
    on_fact = policies.on_table(policy_upsert(spark, source_dir, wh), FACT_LAYER, FACT_NAME)
    c = Catalog(spark, source_dir)
    readers = access.layer_readers(c.principals, c.grants, FACT_LAYER)
    return wh.publish(GOVERNANCE, "row_security_report", regional_reports(governed_fact(spark, source_dir), on_fact, readers))


def regional_reports(fact: DataFrame, on_fact: DataFrame, readers: DataFrame) -> DataFrame:
    """One regional report over ``fact`` per principal in ``readers``, under the policies ``on_fact``.

    Principals with the same predicates share one report, and rows are summed by region before
    they reach a report, so the work does not grow with rows times readers.
    """
    seen = policies.per_principal(fact, policies.visibility_pairs(on_fact, readers), ["region"])
    return seen.select("principal", "region", F.col("_n").cast("bigint").alias("filas"),
                       F.col("_s").cast("decimal(38,2)").alias("ventas"))


def visible_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per read probe, the row count the principal would get from counting the object.

    Readers with the same policies share their counts.
    """
    c = Catalog(spark, source_dir)
    decided = access.decide_requests(c.requests(), c.principals, c.grants, c.objects)
    on_fact = c.fact_policies()[1]
    askers = decided.where(F.col("outcome") == "allowed").select("principal").distinct()
    shared, views = policies.shared_views(policies.visibility_pairs(on_fact, askers))
    fact = governed_fact(spark, source_dir).withColumn("mes", F.trunc("fecha", "month"))
    parts = policies.related_parts(fact, policies.view_policies(shared))
    counts = {
        "fact_ventas": policies.totals_per_policy(fact, parts, []),
        "v_resumen_ventas": policies.distinct_per_policy(fact, parts, ["region", "categoria", "vendedor"]),
        "v_ventas_region": policies.distinct_per_policy(fact, parts, ["region"]),
        "v_ventas_mes": policies.distinct_per_policy(fact, parts, ["mes", "region"]),
    }
    metrics = reduce(DataFrame.unionByName, [
        n.select(F.col("policy_id").alias("view"), F.col("_n").cast("bigint").alias("filas"), F.lit(obj).alias("object"))
        for obj, n in counts.items()]).join(views, "view").drop("view")
    staged_total = fact.agg(F.count(F.lit(1)).alias("_staged")).withColumn("object", F.lit("stg_ventas"))
    out = (
        decided.join(metrics, ["principal", "object"], "left")
        .join(staged_total, "object", "left")
    )
    filas = (
        F.when(F.col("outcome") != "allowed", F.lit(None).cast("bigint"))
        .when(F.col("object") == "stg_ventas", F.coalesce("_staged", F.lit(0)))
        .otherwise(F.coalesce(F.col("filas"), F.lit(0)).cast("bigint"))
    )
    return out.select("request_id", "outcome", filas.alias("filas"))


def staging_exposure_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per staging reader: staged rows readable versus rows the fact policies would show."""
    c = Catalog(spark, source_dir)
    in_force, on_fact = c.fact_policies()
    staging_readers = access.layer_readers(c.principals, c.grants, "dw_staging")
    if not in_force:
        return spark.createDataFrame(
            [], "principal string, filas_staging bigint, filas_fact_visibles bigint, expuestas bigint")
    fact = governed_fact(spark, source_dir)
    visible = policies.per_principal(fact, policies.visibility_pairs(on_fact, staging_readers), []) \
        .withColumnRenamed("_n", "_v")
    total = fact.agg(F.count(F.lit(1)).alias("filas_staging"))
    out = staging_readers.join(visible, "principal", "left").crossJoin(F.broadcast(total))  # one row
    seen = F.coalesce(F.col("_v"), F.lit(0)).cast("bigint")
    return out.select("principal", "filas_staging", seen.alias("filas_fact_visibles"),
                      (F.col("filas_staging") - seen).alias("expuestas"))


# --- governed reads -----------------------------------------------------------

def rls_filtered_scan(spark: SparkSession, source_dir: str, principal: str = "analyst-hq") -> DataFrame:
    """The fact rows ``principal`` may see; denied before any sales data is read."""
    c = Catalog(spark, source_dir)
    c.require(principal, FACT_LAYER, FACT_NAME)
    return visible_fact(c, principal).select(*sales.FACT_COLUMNS)


def read_published(wh: Warehouse, source_dir: str, principal: str, layer: str, name: str) -> DataFrame:
    """A published warehouse table or view as ``principal`` may read it.

    The fact table shows the rows that the principal's policies admit; the serving summary is
    computed over those rows. Other tables need the layer's grant only.
    """
    c = Catalog(wh.spark, source_dir)
    c.require(principal, layer, name)
    if (layer, name) == SERVING_VIEW:
        return sales.sales_summary(visible_rows(c, wh.table(FACT_LAYER, FACT_NAME), principal))
    table = wh.table(layer, name)
    return visible_rows(c, table, principal) if (layer, name) == (FACT_LAYER, FACT_NAME) else table


def rls_serving_view(spark: SparkSession, source_dir: str, principal: str = "analyst-hq") -> DataFrame:
    """The serving summary over only the fact rows ``principal``'s policies admit."""
    c = Catalog(spark, source_dir)
    c.require(principal, *SERVING_VIEW)
    return sales.sales_summary(visible_fact(c, principal))


def governed_top_groups(spark: SparkSession, source_dir: str, principal: str = "analyst-hq",
                        k: int = 5) -> DataFrame:
    """The ``k`` best summary groups ``principal`` is allowed to see."""
    return sales.top_groups(rls_serving_view(spark, source_dir, principal), k)


def unused_grants(spark: SparkSession, source_dir: str, since: dt.datetime = REVIEW_START,
                  until: dt.datetime = REVIEW_END) -> DataFrame:
    """Grants that no allowed read probe used between two instants."""
    c = Catalog(spark, source_dir)
    return access.unused_grants(c.requests(), c.principals, c.grants, c.objects, since, until)


def grant_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spans over which each principal held read or write access to each layer."""
    return access.grant_history(read_table(spark, source_dir, ACCESS_GRANTS))


def policy_impact(spark: SparkSession, source_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per core reader: fact rows and value visible under the policies of ``as_of`` and under today's.

    Also counts the rows each reader gained and lost between the two, to
    review a policy change before or after it takes effect. Readers with the
    same predicates at both times are counted once: what they saw, what they
    see, and what they saw and still see.
    """
    c = Catalog(spark, source_dir)
    instant = F.lit(as_of).cast("timestamp")
    before = policies.on_table(
        policies.policies_in_force(c.definitions.where(F.col("defined_at") <= instant), c.objects),
        FACT_LAYER, FACT_NAME)
    now = c.fact_policies()[1]
    readers = access.layer_readers(c.principals, c.grants, FACT_LAYER)

    def predicates(on_fact: DataFrame, name: str) -> DataFrame:
        pairs = policies.visibility_pairs(on_fact, readers)
        return pairs.groupBy("principal").agg(F.sort_array(F.collect_set("policy_id")).alias(name))

    both = readers.join(predicates(before, "_old"), "principal", "left").join(predicates(now, "_new"), "principal", "left")
    both = stored(both.withColumn("view", F.sha2(F.to_json(F.struct("_old", "_new")), 256)), "views")
    counted = []
    for r in both.select("view", "_old", "_new").distinct().collect():
        old, new = policies.any_of(r._old or []), policies.any_of(r._new or [])
        kept = old if old == new else f"({old}) AND ({new})"
        counted += [policies.Policy(f"{tag}:{r.view}", text) for tag, text in (("antes", old), ("ahora", new), ("siempre", kept))]
    fact = governed_fact(spark, source_dir)
    totals = policies.totals_per_policy(fact, policies.related_parts(fact, counted), [])
    tag = F.substring_index("policy_id", ":", 1)

    def of(name: str, value: str) -> Column:
        return F.max(F.when(tag == name, F.col(value)))

    per_view = totals.groupBy(F.substring_index("policy_id", ":", -1).alias("view")).agg(
        of("antes", "_n").alias("_antes"), of("antes", "_s").cast("decimal(38,2)").alias("ventas_antes"),
        of("ahora", "_n").alias("_ahora"), of("ahora", "_s").cast("decimal(38,2)").alias("ventas_ahora"),
        of("siempre", "_n").alias("_siempre"))
    old, new, kept = [F.coalesce(n, F.lit(0)).cast("bigint") for n in ("_antes", "_ahora", "_siempre")]
    return both.join(per_view, "view", "left").select(
        "principal", old.alias("filas_antes"), "ventas_antes", new.alias("filas_ahora"), "ventas_ahora",
        (new - kept).alias("filas_ganadas"), (old - kept).alias("filas_perdidas"))
