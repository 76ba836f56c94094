"""Per-layer access: grants are rows, and access decisions are joins and aggregates.

A principal may read a layer when it holds the project-wide right to run
queries (``can_query`` true) and a READER or WRITER entry on that layer;
WRITER implies read. Names compare exactly, case included. A view needs a
grant on its own layer only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READ_ROLES = ["READER", "WRITER"]
ROLE_RANK = {"READER": 1, "WRITER": 2}


def merge_grants(current: DataFrame | None, log: DataFrame) -> DataFrame:
    """Current grants plus every entry of ``log`` not yet there, one row per entry.

    ``first_granted_at`` is the earliest instant an entry was seen. The merge
    is a ``min`` per (principal, layer, role): idempotent, order-free, and it
    never removes an entry.
    """
    entries = log.select("principal", "layer", "role", F.col("granted_at").alias("first_granted_at"))
    if current is not None:
        entries = current.select("principal", "layer", "role", "first_granted_at").unionByName(entries)
    return entries.groupBy("principal", "layer", "role").agg(F.min("first_granted_at").alias("first_granted_at"))


def _rank() -> Column:
    return F.when(F.col("role") == "WRITER", 2).when(F.col("role") == "READER", 1)


def layer_access(grants: DataFrame) -> DataFrame:
    """Highest role per (principal, layer): 2 for WRITER, 1 for READER."""
    return (
        grants.where(F.col("role").isin(READ_ROLES))
        .groupBy("principal", "layer")
        .agg(F.max(_rank()).alias("_rank"))
    )


def query_enabled(principals: DataFrame) -> DataFrame:
    """Principals holding the right to run queries."""
    return principals.where(F.col("can_query") == F.lit(True)).select("principal").distinct()


def readers(principals: DataFrame, grants: DataFrame) -> DataFrame:
    """(principal, layer, _rank) for every principal that may read the layer."""
    return layer_access(grants).join(query_enabled(principals), "principal", "left_semi")


def layer_readers(principals: DataFrame, grants: DataFrame, layer: str) -> DataFrame:
    """Principals that may read ``layer``."""
    return readers(principals, grants).where(F.col("layer") == layer).select("principal")


def access_matrix(principals: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Every principal against every catalog layer: 'write', 'read' or 'none'.

    The result is the full product of principals and layers, so it is built as one.
    """
    layers = objects.where(F.col("layer").isNotNull()).select("layer").distinct()
    expanded = principals.select("principal", "can_query").crossJoin(layers)
    joined = expanded.join(layer_access(grants), ["principal", "layer"], "left")
    access = (
        F.when(F.col("can_query") != F.lit(True), "none")
        .when(F.col("can_query").isNull(), "none")
        .when(F.col("_rank") == 2, "write")
        .when(F.col("_rank") == 1, "read")
        .otherwise("none")
    )
    return joined.select("principal", "layer", access.alias("access"))


def access_as_of(principals: DataFrame, grants: DataFrame, objects: DataFrame,
                 as_of: dt.datetime) -> DataFrame:
    """The access matrix as it stood at ``as_of``; ``can_query`` is taken as it stands now."""
    instant = F.lit(as_of).cast("timestamp")
    return access_matrix(
        principals.where(F.col("created_at") <= instant),
        grants.where(F.col("granted_at") <= instant),
        objects,
    )


def object_readers(principals: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """(layer, object, principal, access) for every object and principal that may read it."""
    catalog = objects.select("layer", "object").distinct()
    allowed = readers(principals, grants)
    return catalog.join(allowed, "layer").select(
        "layer", "object", "principal",
        F.when(F.col("_rank") == 2, "write").otherwise("read").alias("access"),
    )


def grant_orphans(principals: DataFrame, grants: DataFrame, objects: DataFrame) -> DataFrame:
    """Distinct grant entries naming unknown principals or layers, with their repeat count."""
    entries = grants.groupBy("principal", "layer", "role").agg(F.count(F.lit(1)).alias("veces"))
    known_p = principals.select("principal").distinct().withColumn("_kp", F.lit(True))
    known_l = objects.select("layer").distinct().withColumn("_kl", F.lit(True))
    flagged = entries.join(known_p, "principal", "left").join(known_l, "layer", "left")
    problem = (
        F.when(F.col("_kp").isNull() & F.col("_kl").isNull(), "both")
        .when(F.col("_kp").isNull(), "unknown_principal")
        .when(F.col("_kl").isNull(), "unknown_layer")
    )
    return flagged.select("principal", "layer", "role", problem.alias("problema"), "veces") \
        .where(F.col("problema").isNotNull())


def decide_requests(requests: DataFrame, principals: DataFrame, grants: DataFrame,
                    objects: DataFrame) -> DataFrame:
    """Each request with ``outcome`` 'allowed' or 'denied', decided from catalog tables only.

    Allowed iff the object exists in its layer, the principal may run
    queries, and it holds READER or WRITER on that layer. Unknown principals
    and missing objects are denied alike.
    """
    exists = objects.select("layer", "object").distinct().withColumn("_exists", F.lit(True))
    allowed = readers(principals, grants).select("principal", "layer").withColumn("_granted", F.lit(True))
    decided = requests.join(exists, ["layer", "object"], "left").join(allowed, ["principal", "layer"], "left")
    outcome = F.when(F.col("_exists") & F.col("_granted"), "allowed").otherwise("denied")
    return decided.withColumn("outcome", outcome).drop("_exists", "_granted")


def validate_requests(requests: DataFrame, principals: DataFrame, grants: DataFrame,
                      objects: DataFrame) -> DataFrame:
    """Decided requests with the expected outcome and whether they match."""
    decided = decide_requests(requests, principals, grants, objects)
    matches = F.when(F.col("expected").isNull(), F.lit(None).cast("boolean")) \
        .otherwise(F.col("outcome") == F.col("expected"))
    return decided.select("request_id", "principal", "layer", "object", "outcome", "expected",
                          matches.alias("matches"))


def unused_grants(requests: DataFrame, principals: DataFrame, grants: DataFrame, objects: DataFrame,
                  since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Grants given before ``until`` that no allowed request used from ``since`` on.

    A request uses the grants of its principal on its layer that exist by then. Whether one did is
    seen from the latest allowed request of the period alone, so no range join is needed.
    """
    start, end = (F.lit(t).cast("timestamp") for t in (since, until))
    held = merge_grants(None, grants).where(F.col("first_granted_at") < end)
    used = (decide_requests(requests, principals, grants, objects)
            .where((F.col("outcome") == "allowed") & (F.col("requested_at") >= start) & (F.col("requested_at") < end))
            .groupBy("principal", "layer").agg(F.max("requested_at").alias("_last")))
    serves = F.col("role").isin(READ_ROLES) & (F.col("_last") >= F.col("first_granted_at"))
    return held.join(used, ["principal", "layer"], "left").where(~F.coalesce(serves, F.lit(False))) \
        .select("principal", "layer", "role", "first_granted_at")


def may_read(principals: DataFrame, grants: DataFrame, objects: DataFrame,
             principal: str, layer: str, obj: str) -> bool:
    """Whether ``principal`` may read ``layer.obj``; reads only the catalog tables."""
    spark = principals.sparkSession
    probe = spark.createDataFrame([(principal, layer, obj)], "principal string, layer string, object string")
    row = decide_requests(probe, principals, grants, objects).select("outcome").first()
    return row is not None and row.outcome == "allowed"


def grant_history(grants: DataFrame) -> DataFrame:
    """Spans over which each (principal, layer) held read or write access, from the grants log.

    The log only adds entries, so access only rises: read from the first
    READER entry until the first WRITER entry, write from then on. A span
    with a null ``hasta`` is still in force.
    """
    firsts = grants.where(F.col("role").isin(READ_ROLES)).groupBy("principal", "layer").agg(
        F.min(F.when(F.col("role") == "READER", F.col("granted_at"))).alias("_r"),
        F.min(F.when(F.col("role") == "WRITER", F.col("granted_at"))).alias("_w"),
    )
    read = firsts.where(F.col("_r").isNotNull() & (F.col("_w").isNull() | (F.col("_r") < F.col("_w")))) \
        .select("principal", "layer", F.lit("read").alias("access"), F.col("_r").alias("desde"),
                F.col("_w").alias("hasta"))
    write = firsts.where(F.col("_w").isNotNull()).select(
        "principal", "layer", F.lit("write").alias("access"), F.col("_w").alias("desde"),
        F.lit(None).cast("timestamp").alias("hasta"))
    return read.unionByName(write)
