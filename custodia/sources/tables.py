"""Raw input tables, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw inputs of the governed warehouse.
STAGED_SALES = "ventas_stage"
CSV_LINES = "ventas_csv"
PRINCIPALS = "principals"
ACCESS_GRANTS = "access_grants"
ROW_POLICIES = "row_policies"
ACCESS_REQUESTS = "access_requests"
WAREHOUSE_OBJECTS = "warehouse_objects"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet``; Spark prunes columns and pushes filters into it."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
