"""The layered warehouse: versioned table folders published behind catalog views.

Every publish writes a new version folder under the warehouse root and only
then points the stable name ``layer.table`` at it with ``CREATE OR REPLACE
VIEW``. Readers therefore see the old or the new version, never a mix; a
failed write leaves the previous version readable; and a table can be
rebuilt from itself. Older versions are kept until they are retired.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.session import new_run_dir

LAYERS = ("dw_staging", "dw_core", "dw_serving")
GOVERNANCE = "dw_governance"
PARTITION_PROP = "custodia.partition_field"
CLUSTER_PROP = "custodia.clustering_fields"
VERSION_PROP = "custodia.version_path"
VERSION_TABLE_PROP = "custodia.version_table"
#: How a null value is spelt in the name of its partition's folder.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: Partition column of tables that streams append to; their views leave it out.
BATCH = "_lote"


@dataclass(frozen=True)
class Layout:
    """Physical layout of a published table."""

    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    partitions: int | None = None


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """A warehouse rooted at a shared folder, published through the session catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """A new, empty warehouse under the session's shared folder."""
        return cls(spark, new_run_dir(spark, "warehouse"))

    def ensure_layers(self, extra: tuple[str, ...] = (GOVERNANCE,)) -> None:
        """Create the layers that are missing; existing ones are kept as they are."""
        for layer in LAYERS + extra:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(layer)}")

    def name(self, layer: str, table: str) -> str:
        return f"{_quote(layer)}.{_quote(table)}"

    def version_path(self, layer: str, table: str) -> str:
        version = f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}"
        self._written.add(version)
        return f"{self.root}/{layer}/{table}/{version}"

    def write_version(self, df: DataFrame, path: str, layout: Layout = Layout(), laid_out: bool = False) -> None:
        """Write one immutable version folder with the given layout.

        Partitioned tables are range-partitioned on (partition, cluster,
        sale id) so a large day or a hot region spreads over several tasks
        while every file still holds each cluster value contiguously, in
        ascending order with nulls first. Rows that come straight from a table
        with the same layout are ``laid_out`` already: they are sorted where
        they are read instead of being shuffled again.
        """
        out = df
        order = list(layout.partition_by) + list(layout.cluster_by)
        if order:
            spread = order + [c for c in ("id_venta",) if c in df.columns and c not in order]
            if laid_out:
                pass
            elif layout.partitions:
                out = out.repartitionByRange(layout.partitions, *spread)
            else:
                out = out.repartitionByRange(*spread)
            out = out.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order])
        writer = out.write.mode("errorifexists")
        if layout.partition_by:
            writer = writer.partitionBy(*layout.partition_by)
        writer.parquet(path)

    def point(self, layer: str, table: str, path: str, df_columns: list[str], types: dict[str, str],
              layout: Layout = Layout(), kept: dict[str | None, str] | None = None) -> None:
        """Point ``layer.table`` at a written version, restoring column order and types.

        The version is registered as a catalog table over its folder, with its
        day partitions recorded in the catalog, so reads take the schema and
        the partition list from the catalog instead of inferring and listing
        them each time; the stable name is a view over that table. ``kept`` names further
        partitions that stay in the folders of earlier versions.
        """
        version = f"{table}__{path.rstrip('/').rsplit('/', 1)[-1].replace('-', '_')}"
        data_cols = [c for c in df_columns if c not in layout.partition_by]
        ddl = ", ".join(f"{_quote(c)} {types[c]}" for c in data_cols + list(layout.partition_by))
        partitioned = f" PARTITIONED BY ({', '.join(_quote(c) for c in layout.partition_by)})" \
            if layout.partition_by else ""
        self.spark.sql(
            f"CREATE TABLE {self.name(layer, version)} ({ddl}) USING parquet{partitioned} "
            f"LOCATION {_literal(path)}"
        )
        if layout.partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(layer, version)} RECOVER PARTITIONS")
        if kept:
            column = _quote(layout.partition_by[0])
            parts = " ".join(f"PARTITION ({column} = {'NULL' if value is None else _literal(value)}) LOCATION {_literal(folder)}"
                             for value, folder in kept.items())
            self.spark.sql(f"ALTER TABLE {self.name(layer, version)} ADD {parts}")
        props = {VERSION_PROP: path, VERSION_TABLE_PROP: version}
        if layout.partition_by:
            props[PARTITION_PROP] = ",".join(layout.partition_by)
        if layout.cluster_by:
            props[CLUSTER_PROP] = ",".join(layout.cluster_by)
        tblprops = ", ".join(f"{_literal(k)} = {_literal(v)}" for k, v in props.items())
        select = ", ".join(_quote(c) for c in df_columns)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(layer, table)} TBLPROPERTIES ({tblprops}) AS "
            f"SELECT {select} FROM {self.name(layer, version)}"
        )

    def partition_folders(self, layer: str, table: str) -> dict[str | None, str]:
        """Folder of each partition of a table with one partition column; a null value's key is None."""
        folders = self._folders(layer, self.properties(layer, table)[VERSION_TABLE_PROP])
        values = {f: f.rsplit("/", 1)[1].split("=", 1)[1] for f in folders}
        return {None if v == NULL_PARTITION else v: f for f, v in values.items()}

    def _folders(self, layer: str, version: str) -> set[str]:
        """Folders that hold the data files of one version."""
        return {unquote(f).rsplit("/", 1)[0] for f in self.spark.table(self.name(layer, version)).inputFiles()}

    def retire_versions(self, layer: str, table: str) -> list[str]:
        """Drop all older versions of ``layer.table``, with the files that only they use.

        Files are deleted only if this object wrote them. The folders that earlier runs wrote are
        returned, for the operator to delete.
        """
        current = self.properties(layer, table)[VERSION_TABLE_PROP]
        used, left = self._folders(layer, current), set()
        names = [r.tableName for r in self.spark.sql(f"SHOW TABLES IN {_quote(layer)}").collect()]
        for version in names:
            if not version.startswith(f"{table}__v") or version == current:
                continue
            folders = self._folders(layer, version)
            if not all(urlsplit(f).path.startswith(urlsplit(self.root).path + "/") for f in folders):
                continue  # another warehouse's table of the same name
            self.spark.sql(f"DROP TABLE {self.name(layer, version)}")
            left |= folders - used
        for folder in [f for f in left if self._written & set(f.split("/"))]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            left.remove(folder)
        return sorted(left)

    def replace_partitions(self, layer: str, table: str, rows: DataFrame, values: DataFrame,
                           laid_out: bool = False) -> DataFrame:
        """Publish a version that holds ``rows`` in the partitions in ``values`` and is unchanged elsewhere.

        For tables with one partition column, such as the sale day. Only the new rows are written;
        other partitions point at the files that they have, so the work grows with what changes.
        Readers see the old version until the new one is complete. ``values`` has one column; its
        distinct values reach the driver, no rows. Give ``laid_out`` where ``rows`` are the table's
        own, changed one by one, see :meth:`write_version`.
        """
        names, column = self.table(layer, table).columns, self.layout_of(layer, table)
        layout = Layout(partition_by=(column[0],), cluster_by=tuple(column[1]))
        changed = {None if r[0] is None else str(r[0]) for r in values.distinct().collect()}
        kept = {v: f for v, f in self.partition_folders(layer, table).items() if v not in changed}
        path = self.version_path(layer, table)
        self.write_version(rows.select(*names), path, layout, laid_out)
        types = {f.name: f.dataType.simpleString() for f in self.table(layer, table).schema.fields}
        self.point(layer, table, path, names, types, layout, kept)
        return self.table(layer, table)

    def publish(self, layer: str, table: str, df: DataFrame, layout: Layout = Layout(), laid_out: bool = False) -> DataFrame:
        """Write ``df`` as a new version of ``layer.table`` and switch readers to it.

        ``laid_out`` is explained at :meth:`write_version`.
        """
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(layer)}")
        path = self.version_path(layer, table)
        self.write_version(df, path, layout, laid_out)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        self.point(layer, table, path, df.columns, types, layout)
        return self.table(layer, table)

    def append_batch(self, layer: str, table: str, rows: DataFrame, batch: str) -> None:
        """Append ``rows`` to ``layer.table`` once, however often the same ``batch`` is given.

        Each batch is a catalog partition, added when its files are complete: readers see all
        of it or nothing, and a batch that is there already is left alone. A table that is not
        laid out by batch yet is published again so, with the rows that it holds. Exactly-once
        appends across restarts need a catalog that outlives the session. Publishing the table
        anew forgets its batches, so do that only when the stream has ended by itself: a batch
        that was cut off before its checkpoint would be added again.
        """
        if not self.exists(layer, table) or self.layout_of(layer, table)[0] != BATCH:
            self._lay_out_by_batch(layer, table, rows)
        version = self.name(layer, self.properties(layer, table)[VERSION_TABLE_PROP])
        partition = f"PARTITION ({_quote(BATCH)} = {_literal(batch)})"
        if self.spark.sql(f"SHOW PARTITIONS {version} {partition}").isEmpty():
            path = self.version_path(layer, table)
            rows.write.mode("errorifexists").parquet(path)
            self.spark.sql(f"ALTER TABLE {version} ADD {partition} LOCATION {_literal(path)}")
            self.spark.sql(f"REFRESH TABLE {version}")

    def _lay_out_by_batch(self, layer: str, table: str, like: DataFrame) -> None:
        """Publish ``layer.table``, empty if missing, partitioned by batch with the columns of ``like``."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(layer)}")
        held = self.table(layer, table).select(*like.columns) if self.exists(layer, table) \
            else self.spark.createDataFrame([], like.schema)
        path = self.version_path(layer, table)
        held.withColumn(BATCH, F.lit("before")).write.mode("errorifexists").partitionBy(BATCH).parquet(path)
        types = {f.name: f.dataType.simpleString() for f in like.schema.fields} | {BATCH: "string"}
        self.point(layer, table, path, like.columns, types, Layout(partition_by=(BATCH,)))

    def publish_view(self, layer: str, view: str, sql: str) -> DataFrame:
        """Create or replace a logical view; it is not stored and reads its tables when queried."""
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {_quote(layer)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, view)} AS {sql}")
        return self.table(layer, view)

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def exists(self, layer: str, table: str) -> bool:
        """Whether this warehouse has published ``layer.table``.

        The catalog's names are shared by the whole session, so a name may point at a
        version that another warehouse wrote.
        """
        if not self.spark.catalog.tableExists(f"{layer}.{table}"):
            return False
        return (self.current_path(layer, table) or "").startswith(f"{self.root}/")

    def properties(self, layer: str, table: str) -> dict[str, str]:
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.name(layer, table)}").collect()
        return {r[0]: r[1] for r in rows}

    def current_path(self, layer: str, table: str) -> str | None:
        return self.properties(layer, table).get(VERSION_PROP)

    def layout_of(self, layer: str, table: str) -> tuple[str | None, list[str]]:
        props = self.properties(layer, table)
        part = props.get(PARTITION_PROP)
        cluster = props.get(CLUSTER_PROP)
        return part, (cluster.split(",") if cluster else [])
