"""Jobs that change a published warehouse instead of rebuilding it: new uploads, erased names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.text import normal_form, normalized
from custodia.operators.sales import FACT_COLUMNS, SALE_COLUMNS, fact_rows
from custodia.plans import loading
from custodia.plans.loading import FACT, STAGING
from custodia.plans.warehouse import GOVERNANCE, Warehouse
from custodia.session import stored
from custodia.sources import csv_uploads
from custodia.sources.tables import CSV_LINES, STAGED_SALES, read_table

UPDATE_REPORT = (GOVERNANCE, "update_report")
KEPT_UPLOADS = ("dw_staging", "cargas_csv")
LAST_RUN = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
THIS_RUN = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def add_uploads(wh: Warehouse, lines: DataFrame, since: dt.datetime, until: dt.datetime,
                processed_at: dt.datetime | None = None) -> DataFrame:
    """Bring the warehouse up to date with the uploads from ``since`` until ``until``.

    Only these uploads are parsed. The latest accepted upload of each file name takes the place
    of its earlier rows. Sale days whose rows differ afterwards are rewritten in the fact table
    and returned with their figures before and after; all other days keep their files.

    The staging table is switched last. A run that stops before that can be repeated with the
    same result, as the staging table still tells what has changed.
    """
    at = F.col("cargado_at")
    before = at < F.lit(until).cast("timestamp")
    judged = stored(csv_uploads.judge_lines(lines.where(before & (at >= F.lit(since).cast("timestamp")))), "csv")
    newest = csv_uploads.latest_accepted_uploads(judged)
    names = judged.join(newest, "file_id", "left_semi").select("archivo").distinct()
    replaced = stored(lines.where(before).join(names, "archivo", "left_semi")
                      .select(F.col("file_id").alias("_file_id")).distinct(), "uploads")
    staged = wh.table(*STAGING)
    added = csv_uploads.accepted_rows(judged, newest).select(*staged.columns)
    current = staged.join(replaced, "_file_id", "left_anti").select(*staged.columns).unionByName(added)
    moved = stored(added.withColumn("_n", F.lit(1)).unionByName(
        staged.join(replaced, "_file_id", "left_semi").withColumn("_n", F.lit(-1))), "moved")
    days = stored(moved.groupBy(*SALE_COLUMNS).agg(F.sum("_n").alias("_n")).where("_n <> 0").select("fecha").distinct(), "days")

    report = wh.publish(*UPDATE_REPORT, _figures(loading.on_days_of(staged, days), loading.on_days_of(moved, days)))
    stamp = processed_at or dt.datetime.now(dt.timezone.utc)
    wh.replace_partitions(*FACT, fact_rows(loading.on_days_of(current, days), stamp, with_processed_at=True), days)
    loading.publish_serving(wh)
    wh.replace_partitions(*STAGING, loading.on_days_of(current, moved), moved.select("fecha"))
    wh.publish(*loading.REFRESH_REPORT, loading.table_report(wh, [STAGING, FACT]))
    return report


def _figures(staged: DataFrame, moved: DataFrame) -> DataFrame:
    """Rows and value per day, before and after the ``moved`` rows came (1) or went (-1)."""
    rows = fact_rows(staged).select("fecha", "total", F.lit(1).alias("a"), F.lit(1).alias("b")).unionByName(
        fact_rows(moved.where("_n = 1")).select("fecha", "total", F.lit(0).alias("a"), F.lit(1).alias("b"))).unionByName(
        fact_rows(moved.where("_n = -1")).select("fecha", "total", F.lit(0).alias("a"), F.lit(-1).alias("b")))

    def value(side: str):
        valued = F.sum(F.when(F.col("total").isNotNull(), F.col(side)))
        return F.when(valued > 0, F.sum(F.col("total") * F.col(side))).cast("decimal(38,2)")

    return rows.groupBy("fecha").agg(
        F.sum("a").cast("bigint").alias("filas_antes"), F.sum("b").cast("bigint").alias("filas_despues"),
        value("a").alias("total_antes"), value("b").alias("total_despues"))


def incremental_refresh(spark: SparkSession, source_dir: str, since: dt.datetime = LAST_RUN, until: dt.datetime = THIS_RUN,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Add the uploads since the last run to the warehouse and report the sale days that changed.

    A warehouse without tables is first built from the uploads before ``since``.
    """
    wh = warehouse or Warehouse.fresh(spark)
    lines = read_table(spark, source_dir, CSV_LINES)
    if not (wh.exists(*STAGING) and wh.exists(*FACT)):
        loading.refresh(spark, lines.where(F.col("cargado_at") < F.lit(since).cast("timestamp")), wh)
    return add_uploads(wh, lines, since, until)


def erase_seller(wh: Warehouse, seller: str, alias: str) -> tuple[DataFrame, list[str]]:
    """Replace a seller's name, in all its spellings, by ``alias`` in staging, facts and kept uploads.

    Only days with the seller's sales are rewritten, each row where it is read. Older versions of the tables are dropped.
    Returns the changed fact rows as they now stand, and the folders with old files that earlier
    runs wrote: the name is gone from disk once the operator has deleted them.
    """
    changed, left = None, []
    for table in (FACT, STAGING):
        rows = wh.table(*table)
        # Kept in memory only: a stored copy would hold the name.
        spellings = rows.select("vendedor").distinct().where(normal_form(F.col("vendedor")) == normalized(seller)).cache()
        spellings.count()
        theirs = stored(rows.join(spellings, "vendedor", "left_semi").select(*rows.columns).withColumn("vendedor", F.lit(alias)), "erased")
        if not theirs.isEmpty():
            names = F.broadcast(spellings.withColumn("_theirs", F.lit(True)))  # the few spellings of one name
            renamed = loading.on_days_of(rows, theirs).join(names, "vendedor", "left").withColumn(
                "vendedor", F.when(F.col("_theirs"), F.lit(alias)).otherwise(F.col("vendedor")))
            wh.replace_partitions(*table, renamed, theirs.select("fecha"), laid_out=True)
        spellings.unpersist()
        left += wh.retire_versions(*table)
        changed = theirs if table == FACT else changed
    lines = csv_uploads.with_value_replaced(wh.table(*KEPT_UPLOADS), seller, alias)
    if not lines.where("_replaced").isEmpty():
        wh.publish(*KEPT_UPLOADS, lines.drop("_replaced"))
    return changed.select(*FACT_COLUMNS), left + wh.retire_versions(*KEPT_UPLOADS)


def seller_erasure(spark: SparkSession, source_dir: str, seller: str = "Efrén Duvall 00-00000", alias: str = "Vendedor borrado",
                   warehouse: Warehouse | None = None) -> DataFrame:
    """Erase a seller's name from the warehouse; return the fact rows that changed.

    Tables that the warehouse lacks are first published from the raw ones.
    """
    wh = warehouse or Warehouse.fresh(spark)
    wh.ensure_layers()
    if not wh.exists(*STAGING):
        wh.publish(*STAGING, read_table(spark, source_dir, STAGED_SALES), loading.DAY_CLUSTERED)
    if not wh.exists(*FACT):
        laid_out = wh.layout_of(*STAGING) == ("fecha", ["region"])
        loading.publish_fact(wh, wh.table(*STAGING), laid_out=laid_out)
    if not wh.exists(*KEPT_UPLOADS):
        wh.publish(*KEPT_UPLOADS, read_table(spark, source_dir, CSV_LINES))
    return erase_seller(wh, seller, alias)[0]
