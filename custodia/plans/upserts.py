"""Merge staged sales into a latest-version fact table keyed by sale id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.money import net_total
from custodia.operators import changes, staging
from custodia.operators.sales import FACT_COLUMNS
from custodia.plans.warehouse import Layout, Warehouse
from custodia.session import stored
from custodia.sources.tables import STAGED_SALES, read_table

#: Partition column of the current sales, and how many sale ids share a partition.
ID_RANGE = "_rango"
IDS_PER_RANGE = 1 << 24
LATEST_SALES = ("dw_core", "fact_ventas_latest")
CLEAN_SALES = ("dw_core", "fact_ventas_clean")
CLEAN_QUARANTINE = ("dw_core", "fact_ventas_quarantine")
POSTINGS = ("dw_core", "asientos_mensuales")


def merge_into_latest(wh: Warehouse, batch: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> DataFrame:
    """Merge ``batch`` by ``id_venta`` into the fact table of current sales and return it.

    That table holds one row per sale, its latest version, beside ``fact_ventas``, which holds
    every staged row. It is partitioned by ranges of ids, and only the ranges that the batch
    touches are rewritten; keep ``ids_per_range`` the same for all merges into one table.
    Merging a batch again, or batches in another order, gives the same table.
    """
    id_range = F.expr(f"id_venta div {ids_per_range}")

    def merged(current: DataFrame | None) -> DataFrame:
        return staging.merge_latest(current, batch).withColumns({"total": net_total(), ID_RANGE: id_range})

    if not wh.exists(*LATEST_SALES):
        return wh.publish(*LATEST_SALES, merged(None), Layout(partition_by=(ID_RANGE,)))
    touched = batch.select(id_range.alias(ID_RANGE)).distinct()
    current = wh.table(*LATEST_SALES).where(F.col(ID_RANGE).isin([r[0] for r in touched.collect()]))
    return wh.replace_partitions(*LATEST_SALES, merged(current), touched)


def fact_upsert_latest(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge the staged sales; return each sale id's latest version with its exact total."""
    wh = warehouse or Warehouse.fresh(spark)
    return merge_into_latest(wh, read_table(spark, source_dir, STAGED_SALES)).select(*FACT_COLUMNS)


def clean_fact_build(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Publish one valid, uniformly spelt row per sale, and a quarantine of the others; return the clean table."""
    wh = warehouse or Warehouse.fresh(spark)
    clean, rejected = staging.clean_sales(read_table(spark, source_dir, STAGED_SALES))
    wh.publish(*CLEAN_QUARANTINE, rejected)
    return wh.publish(*CLEAN_SALES, staging.latest_fact(staging.respelt(clean, stored(staging.preferred_spellings(clean), "clean"))))


def monthly_close(spark: SparkSession, source_dir: str, close_day: int = 6, warehouse: Warehouse | None = None) -> DataFrame:
    """Post the monthly figures that are not posted yet; earlier closes stay as they are."""
    wh = warehouse or Warehouse.fresh(spark)
    postings = changes.monthly_postings(read_table(spark, source_dir, STAGED_SALES), close_day)
    if wh.exists(*POSTINGS):
        posted = wh.table(*POSTINGS)
        last = posted.agg(F.max("cierre")).first()[0]
        postings = posted.unionByName(postings.where(F.col("cierre") > last) if last else postings)
    return wh.publish(*POSTINGS, postings)
