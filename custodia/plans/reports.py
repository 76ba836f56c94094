"""Sales report jobs over the staged sales and over the shared benchmark tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custodia.operators import sales
from custodia.sources.benchmark_sales import benchmark_sales
from custodia.sources.tables import STAGED_SALES, read_table


def _fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales.fact_rows(read_table(spark, source_dir, STAGED_SALES))


def sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional report: sale count and exact total per region, ordered by region."""
    return sales.sales_by_region(_fact(spark, source_dir))


def sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary per region, category and seller: count, exact total, mean sale."""
    return sales.sales_summary(_fact(spark, source_dir))


def top_sales_groups(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` summary groups with the largest total sold."""
    return sales.top_groups(sales.sales_summary(_fact(spark, source_dir)), k)


def tpch_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional report over sales built from the shared benchmark tables."""
    return sales.sales_by_region(sales.fact_rows(benchmark_sales(spark, source_dir)))


def tpch_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary report over sales built from the shared benchmark tables."""
    return sales.sales_summary(sales.fact_rows(benchmark_sales(spark, source_dir)))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and exact total per sale day."""
    return sales.daily_sales(_fact(spark, source_dir))


def monthly_sales_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count, exact total and mean sale per calendar month and region."""
    return sales.monthly_sales_by_region(_fact(spark, source_dir))


def sales_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count, units and exact total per seller."""
    return sales.sales_by_seller(_fact(spark, source_dir))


def sales_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary with subtotals per seller, category, region and a grand total."""
    return sales.sales_rollup(_fact(spark, source_dir))


def region_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's share of all sales value."""
    return sales.region_share(_fact(spark, source_dir))


def top_products_per_region(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The three best-selling products of each region by exact total."""
    return sales.top_products_per_region(_fact(spark, source_dir), k)


def discount_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and exact total per discount percentage."""
    return sales.discount_mix(_fact(spark, source_dir))


def returns_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returns per region: count, units, value and return rate."""
    return sales.returns_report(_fact(spark, source_dir))


def summary_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region, whether the summary adds up to the regional report."""
    return sales.summary_reconciliation(_fact(spark, source_dir))
