"""Jobs that check and clean staged sales, and exploratory statistics over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import alerts, approximate, changes, insights, plausibility, staging
from custodia.operators.sales import fact_rows
from custodia.sources.tables import STAGED_SALES, read_table


def _staged(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, STAGED_SALES)


def staging_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rows with exact repeats removed, corrections kept."""
    return staging.distinct_rows(_staged(spark, source_dir))


def duplicate_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale ids held by several staged rows, with how many versions differ."""
    return staging.duplicate_ids(_staged(spark, source_dir))


def text_variant_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension values stored in several spellings of one normal form."""
    return staging.text_variants(_staged(spark, source_dir))


def seller_region_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sellers recorded in more than one region."""
    return staging.seller_region_conflicts(_staged(spark, source_dir))


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and distinct values of each staged column."""
    return staging.column_profile(_staged(spark, source_dir))


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, how many staged sales arrived late and how late."""
    return staging.late_arrivals(_staged(spark, source_dir))


def approx_distinct_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct products per region."""
    return approximate.distinct_products(_staged(spark, source_dir))


def approx_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quantiles of the sale total per region."""
    return approximate.total_quantiles(fact_rows(_staged(spark, source_dir)))


def approx_top_sellers(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Sellers with the most rows, with their counts."""
    return approximate.top_sellers(_staged(spark, source_dir), k)


def seller_segmentation(spark: SparkSession, source_dir: str, k: int = 4) -> DataFrame:
    """Sellers grouped into segments by sales profile."""
    return insights.seller_segments(fact_rows(_staged(spark, source_dir)), k)


def daily_sales_forecast(spark: SparkSession, source_dir: str, horizon: int = 28) -> DataFrame:
    """Each region's forecast daily total for the days after the last sale day."""
    return insights.daily_forecast(fact_rows(_staged(spark, source_dir)), horizon)


def quarantine_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined staged rows per load day and reason."""
    return staging.quarantine_trend(_staged(spark, source_dir))


FEED_START = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
FEED_END = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)


def fact_change_feed(spark: SparkSession, source_dir: str, since: dt.datetime = FEED_START,
                     until: dt.datetime = FEED_END) -> DataFrame:
    """Inserts and updates that bring a copy of the latest sales from ``since`` to ``until``."""
    return changes.fact_changes(_staged(spark, source_dir), since, until)


def restated_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day, the daily regional reports that late rows changed, with their new figures."""
    return changes.restated_reports(_staged(spark, source_dir))


def implausible_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantities and prices that look like typing errors."""
    return plausibility.implausible_sales(_staged(spark, source_dir))


def sales_day_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Region days with missing, doubled or otherwise unusual sales, to check before reports go out."""
    return alerts.sales_day_alerts(_staged(spark, source_dir))
