"""Sales rows built from the shared benchmark tables.

Each lineitem row becomes one sale: part gives category and product, supplier
gives the seller, and the supplier's nation gives the region, so a seller
always sells in one region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.sources.tables import read_table


def benchmark_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The nine sale columns over lineitem joined to part, supplier, nation and region.

    The dimension tables are small next to lineitem; adaptive execution turns
    these joins into broadcasts once their measured size is under the
    broadcast threshold and keeps shuffled joins otherwise.
    """
    lineitem = read_table(spark, source_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_quantity",
        "l_discount", "l_shipdate",
    )
    part = read_table(spark, source_dir, "part").select("p_partkey", "p_type", "p_name", "p_retailprice")
    supplier = read_table(spark, source_dir, "supplier").select("s_suppkey", "s_name", "s_nationkey")
    nation = read_table(spark, source_dir, "nation").select("n_nationkey", "n_regionkey")
    region = read_table(spark, source_dir, "region").select("r_regionkey", "r_name")
    seller_region = (
        supplier.join(nation, supplier["s_nationkey"] == nation["n_nationkey"])
        .join(region, nation["n_regionkey"] == region["r_regionkey"])
        .select("s_suppkey", "s_name", "r_name")
    )
    joined = (
        lineitem.join(part, lineitem["l_partkey"] == part["p_partkey"])
        .join(seller_region, lineitem["l_suppkey"] == seller_region["s_suppkey"])
    )
    return joined.select(
        (F.col("l_orderkey").cast("bigint") * 10 + F.col("l_linenumber")).cast("bigint").alias("id_venta"),
        F.to_date("l_shipdate").alias("fecha"),
        F.col("r_name").alias("region"),
        F.col("p_type").alias("categoria"),
        F.col("p_name").alias("producto"),
        F.col("l_quantity").cast("bigint").alias("cantidad"),
        F.col("p_retailprice").cast("decimal(18,2)").alias("precio_unitario"),
        F.round(F.col("l_discount") * 100).cast("bigint").alias("descuento_pct"),
        F.col("s_name").alias("vendedor"),
    )
