"""Warehouse loading jobs: CSV uploads into staging, staging into the fact table, the serving view.

Each job publishes through :class:`~custodia.plans.warehouse.Warehouse`, so
a failed step leaves the previous tables readable and a rerun rebuilds the
same rows.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.functions.money import exact_mean_sql
from custodia.operators import disclosure, staging
from custodia.operators.sales import FACT_COLUMNS, SALE_COLUMNS, SUMMARY_KEYS, fact_rows
from custodia.plans.warehouse import GOVERNANCE, Layout, Warehouse
from custodia.session import stored
from custodia.sources import csv_uploads
from custodia.sources.tables import CSV_LINES, STAGED_SALES, read_table

DAY_CLUSTERED = Layout(partition_by=("fecha",), cluster_by=("region",))
DAY_PARTITIONED = Layout(partition_by=("fecha",))
STAGING = ("dw_staging", "stg_ventas")
CSV_QUARANTINE = ("dw_staging", "csv_quarantine")
FACT = ("dw_core", "fact_ventas")
SUMMARY_VIEW = ("dw_serving", "v_resumen_ventas")
PROTECTED = ("dw_serving", "resumen_protegido")
REFRESH_REPORT = (GOVERNANCE, "refresh_report")
DEFAULT_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
DEFAULT_TARGET_BYTES = 256 * 1024 * 1024


def _warehouse(spark: SparkSession, warehouse: Warehouse | None) -> Warehouse:
    wh = warehouse or Warehouse.fresh(spark)
    wh.ensure_layers()
    return wh


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


# --- CSV uploads ----------------------------------------------------------------

def csv_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed staging rows of every accepted upload, with ``_file_id`` and ``_linea``."""
    return csv_uploads.accepted_rows(csv_uploads.judge_lines(read_table(spark, source_dir, CSV_LINES)))


def csv_quarantine(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the quarantine of unloadable lines and uploads, and return it."""
    wh = _warehouse(spark, warehouse)
    rejected = csv_uploads.quarantine(stored(csv_uploads.judge_lines(read_table(spark, source_dir, CSV_LINES)), "csv"))
    return wh.publish(*CSV_QUARANTINE, rejected)


def csv_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per upload: lines, data lines, header check, rejected lines and acceptance."""
    lines = read_table(spark, source_dir, CSV_LINES)
    return csv_uploads.upload_verdicts(csv_uploads.judge_lines(lines))


def csv_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploads whose header differs from the expected one."""
    return csv_uploads.header_drift(read_table(spark, source_dir, CSV_LINES))


def csv_infer_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column names and inferred types of each upload."""
    return csv_uploads.infer_schema(read_table(spark, source_dir, CSV_LINES))


def load_staging(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Replace ``dw_staging.stg_ventas`` with the latest accepted upload of each file name.

    The lines are parsed once and stored; verdicts, latest uploads and rows come from that.
    """
    judged = stored(csv_uploads.judge_lines(lines), "csv")
    rows = csv_uploads.accepted_rows(judged, csv_uploads.latest_accepted_uploads(judged))
    return wh.publish(*STAGING, rows, DAY_CLUSTERED)


def staging_overwrite(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Truncate-and-load staging from the uploads and return the staging table."""
    wh = _warehouse(spark, warehouse)
    return load_staging(wh, read_table(spark, source_dir, CSV_LINES))


# --- staged sales -----------------------------------------------------------------

def staging_quarantine(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the clean staging table and the quarantine; return the quarantined rows."""
    wh = _warehouse(spark, warehouse)
    clean, quarantined = staging.split_quarantine(read_table(spark, source_dir, STAGED_SALES))
    wh.publish("dw_staging", "stg_ventas_clean", clean, DAY_CLUSTERED)
    return wh.publish("dw_staging", "stg_ventas_quarantine", quarantined)


# --- fact table -------------------------------------------------------------------

def publish_fact(wh: Warehouse, staged: DataFrame, processed_at: dt.datetime | None = None,
                 layout: Layout = DAY_CLUSTERED, laid_out: bool = False) -> DataFrame:
    """Replace ``dw_core.fact_ventas`` with the fact rows of ``staged``.

    ``laid_out`` tells that ``staged`` is a table with the same ``layout``, which saves the shuffle.

    ``_procesado_at`` is one instant for the whole run. Row policies live in
    their own table and so survive the replacement.
    """
    stamp = processed_at or _now()
    fact = fact_rows(staged, stamp, with_processed_at=True)
    return wh.publish(*FACT, fact, layout, laid_out)


def fact_replace(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                 processed_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the fact table from the staged sales and return it."""
    wh = _warehouse(spark, warehouse)
    return publish_fact(wh, read_table(spark, source_dir, STAGED_SALES), processed_at)


def partitioned_write(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the fact rows with one partition per sale day; return the row count per partition read back."""
    wh = _warehouse(spark, warehouse)
    table = publish_fact(wh, read_table(spark, source_dir, STAGED_SALES), layout=DAY_PARTITIONED)
    return table.groupBy("fecha").agg(F.count(F.lit(1)).alias("filas"))


def clustered_write(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the day-partitioned, region-clustered fact table; return rows per (day, region) read back."""
    wh = _warehouse(spark, warehouse)
    table = publish_fact(wh, read_table(spark, source_dir, STAGED_SALES))
    return table.groupBy("fecha", "region").agg(F.count(F.lit(1)).alias("filas"))


def summary_view_sql(source: str) -> str:
    """SQL of the serving summary over a fact table or view named ``source``."""
    keys = ", ".join(SUMMARY_KEYS)
    return (
        f"SELECT {keys}, count(1) AS num_ventas, CAST(sum(total) AS DECIMAL(38,2)) AS total_vendido, "
        f"{exact_mean_sql('total')} AS ticket_promedio FROM {source} GROUP BY {keys}"
    )


def publish_serving(wh: Warehouse) -> DataFrame:
    """Create or replace the serving summary view over the current fact table."""
    return wh.publish_view(*SUMMARY_VIEW, summary_view_sql(wh.name(*FACT)))


def serving_view(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Build the fact table, publish the serving summary view over it and return the view."""
    wh = _warehouse(spark, warehouse)
    publish_fact(wh, read_table(spark, source_dir, STAGED_SALES))
    return publish_serving(wh)


def protected_summary(spark: SparkSession, source_dir: str, smallest: int = 10,
                      warehouse: Warehouse | None = None) -> DataFrame:
    """Publish the summary for readers of aggregates only: no row reveals fewer than ``smallest`` sales."""
    wh = _warehouse(spark, warehouse)
    fact = fact_rows(read_table(spark, source_dir, STAGED_SALES))
    return wh.publish(*PROTECTED, disclosure.protected_summary(fact, smallest, lambda df: stored(df, "protected")))


def table_report(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """Row count, partition column and cluster columns of published tables."""
    parts = []
    for layer, name in tables:
        part, cluster = wh.layout_of(layer, name)
        parts.append(wh.table(layer, name).agg(F.count(F.lit(1)).alias("num_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "num_rows",
            F.lit(part).cast("string").alias("partition_field"),
            F.array(*[F.lit(c) for c in cluster]).cast("array<string>").alias("clustering_fields"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_report(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the staged sales as staging, build the fact table, and report both tables."""
    wh = _warehouse(spark, warehouse)
    staged = read_table(spark, source_dir, STAGED_SALES)
    wh.publish(*STAGING, staged, DAY_CLUSTERED)
    publish_fact(wh, wh.table(*STAGING))
    return table_report(wh, [STAGING, FACT])


@dataclass
class Refresh:
    """What a warehouse refresh published."""

    fact: DataFrame
    report: DataFrame


def refresh(spark: SparkSession, lines: DataFrame, warehouse: Warehouse,
            processed_at: dt.datetime | None = None) -> Refresh:
    """Rebuild the warehouse: uploads into staging, staging into the fact table, the serving view.

    Every step publishes a new version only after its write commits, so a
    stop at any step leaves the previous tables readable and a rerun
    completes with the same rows.
    """
    warehouse.ensure_layers()
    stamp = processed_at or _now()
    staged = load_staging(warehouse, lines)
    fact = publish_fact(warehouse, staged.select(*SALE_COLUMNS), stamp)
    publish_serving(warehouse)
    report = warehouse.publish(*REFRESH_REPORT, table_report(warehouse, [STAGING, FACT]))
    return Refresh(fact=fact, report=report)


def warehouse_refresh(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                      processed_at: dt.datetime | None = None) -> DataFrame:
    """Rebuild the whole warehouse from the CSV uploads and return the fact table.

    Row counts, partition and cluster fields of the new tables are stored as ``refresh_report``.
    """
    wh = warehouse or Warehouse.fresh(spark)
    return refresh(spark, read_table(spark, source_dir, CSV_LINES), wh, processed_at).fact


# --- partition maintenance ----------------------------------------------------------

def on_days_of(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of ``df`` on the days that ``batch`` touches; a null day matches null.

    Spark prunes the other partitions of ``df`` once it knows the batch's days. These are few
    whatever the number of rows, so they are sent to ``df``, whose rows stay where they are.
    """
    days = batch.select(F.col("fecha").alias("_dia")).distinct()
    return df.join(F.broadcast(days), F.col("fecha").eqNullSafe(F.col("_dia")), "left_semi")


def overwrite_partitions(wh: Warehouse, batch: DataFrame) -> None:
    """Add ``batch`` to the fact table, rewriting only the day partitions that it touches.

    A touched day gets its current rows plus the batch's in a new folder; other days keep their
    files. Readers see the old days until all new ones are complete.
    """
    incoming = fact_rows(batch, _now(), with_processed_at=True)
    rows = on_days_of(wh.table(*FACT), batch).unionByName(incoming)
    wh.replace_partitions(*FACT, rows, batch.select("fecha"))


def partition_overwrite_late_rows(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                                  warehouse: Warehouse | None = None) -> DataFrame:
    """Build the fact table from rows loaded before ``cutoff``, then apply later rows by partition.

    Returns one row per rewritten day with its row count after the write.
    """
    wh = _warehouse(spark, warehouse)
    staged = read_table(spark, source_dir, STAGED_SALES)
    instant = F.lit(cutoff).cast("timestamp")
    publish_fact(wh, staged.where(F.col("_cargado_at") < instant))
    late = staged.where(F.col("_cargado_at") >= instant)
    overwrite_partitions(wh, late)
    return on_days_of(wh.table(*FACT), late).groupBy("fecha").agg(F.count(F.lit(1)).alias("filas"))


def partition_files(wh: Warehouse) -> DataFrame:
    """Data files of the fact table: (fecha, file path, bytes), listed by Spark."""
    files = wh.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet") \
        .load(list(wh.partition_folders(*FACT).values()) or wh.current_path(*FACT))
    day = F.regexp_extract("path", "/fecha=([^/]+)/[^/]+$", 1)
    return files.select(F.try_to_date(day, "yyyy-MM-dd").alias("fecha"), "path", "length")


def compact(wh: Warehouse, target_bytes: int = DEFAULT_TARGET_BYTES) -> DataFrame:
    """Rewrite the days that hold more than ceil(bytes / target_bytes) files, so that none does.

    Each of their rows gets a bucket below its day's file budget and the rewrite is
    partitioned on (day, bucket), so one task writes each (day, bucket) and a
    large day spreads over several tasks. Days within their budget keep their files.
    The result is published as a new version: readers see the old files or the new
    ones, never both.
    """
    held = partition_files(wh).groupBy("fecha").agg(F.sum("length").alias("_bytes"), F.count(F.lit(1)).alias("_held"))
    budget = held.withColumn("_files", F.greatest(F.lit(1), F.ceil(F.col("_bytes") / F.lit(target_bytes))).cast("int"))
    scattered = {r.fecha: r._files for r in budget.where("_held > _files").collect()}  # one row per day
    table = wh.table(*FACT)
    if not scattered:
        return table
    days = wh.spark.createDataFrame(list(scattered.items()), "_dia date, _files int")
    bucketed = table.join(F.broadcast(days), F.col("fecha").eqNullSafe(F.col("_dia"))) \
        .withColumn("_bucket", F.pmod(F.xxhash64(*table.columns), F.col("_files")))
    out = bucketed.repartition("fecha", "_bucket").sortWithinPartitions("fecha", "region").select(*table.columns)
    new_path = wh.version_path(*FACT)
    out.write.mode("errorifexists").partitionBy("fecha").parquet(new_path)
    types = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    rewritten = {None if day is None else str(day) for day in scattered}
    kept = {day: folder for day, folder in wh.partition_folders(*FACT).items() if day not in rewritten}
    wh.point(*FACT, new_path, table.columns, types, DAY_CLUSTERED, kept)
    return wh.table(*FACT)


def partition_compaction(spark: SparkSession, source_dir: str, target_bytes: int = DEFAULT_TARGET_BYTES,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Build the day-partitioned fact table, compact its files, and return rows per day."""
    wh = _warehouse(spark, warehouse)
    publish_fact(wh, read_table(spark, source_dir, STAGED_SALES))
    table = compact(wh, target_bytes)
    return table.groupBy("fecha").agg(F.count(F.lit(1)).alias("filas"))


def read_range(table: DataFrame, desde: dt.date, hasta: dt.date) -> DataFrame:
    """Fact rows of a sale-date range; on a day-partitioned table Spark reads only those days."""
    return table.where((F.col("fecha") >= F.lit(desde)) & (F.col("fecha") <= F.lit(hasta))) \
        .select(*FACT_COLUMNS)


def date_range_read(spark: SparkSession, source_dir: str, desde: dt.date = dt.date(2024, 1, 1),
                    hasta: dt.date = dt.date(2024, 1, 31), warehouse: Warehouse | None = None) -> DataFrame:
    """Build the day-partitioned fact table and read the rows of one date range from it."""
    wh = _warehouse(spark, warehouse)
    table = publish_fact(wh, read_table(spark, source_dir, STAGED_SALES))
    return read_range(table, desde, hasta)


def file_budget(bytes_: int, target_bytes: int) -> int:
    """Files a partition of ``bytes_`` may hold after compaction."""
    return max(1, math.ceil(bytes_ / target_bytes))
