"""Layered table storage: bronze, silver and gold schemas in the session catalog.

Each layer is a database whose files live under one root folder, so the
tables of a run are ordinary catalog tables that SQL can query by
two-part name (``silver.order_items``). Tables are Parquet and are
replaced in full; a Parquet overwrite is not atomic, so a run that stops
part-way is repaired by running it again, which yields the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold")


class SchemaConflict(ValueError):
    """A new column's type differs from the stored column of the same name."""


class Lakehouse:
    """Tables grouped into layers under ``root``.

    ``namespace`` prefixes the layer databases so that several independent
    stores can share one session catalog.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    def database(self, layer: str) -> str:
        return f"{self.namespace}{layer}"

    def name(self, layer: str, table: str) -> str:
        return f"{self.database(layer)}.{table}"

    def location(self, layer: str, table: str | None = None) -> str:
        base = f"{self.root}/{layer}"
        return base if table is None else f"{base}/{table}"

    def ensure_layers(self, *layers: str) -> None:
        """Create the layer databases that are absent."""
        for layer in layers or LAYERS:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} "
                f"LOCATION '{self.location(layer)}'"
            )

    def exists(self, layer: str, table: str) -> bool:
        """Whether the table is stored; one that an earlier session wrote is named in this session's catalog."""
        if self.spark.catalog.tableExists(self.name(layer, table)):
            return True
        if not path_exists(self.spark, f"{self.location(layer, table)}/_SUCCESS"):
            return False
        self.register(layer, table, self.location(layer, table))
        return True

    def table(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def replace(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Replace a table's rows and schema with ``df``; returns the stored table. No ``rows_per_file`` means no limit."""
        self.ensure_layers(layer)
        writer = df.write.mode("overwrite").format("parquet")
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.option("path", self.location(layer, table)).saveAsTable(self.name(layer, table))
        return self.table(layer, table)

    def replace_merging_schema(self, df: DataFrame, layer: str, table: str, rows_per_file: int = 0) -> DataFrame:
        """Replace a table's rows while keeping stored columns the new rows lack.

        Stored columns keep their order and types and are NULL in the new
        rows; new columns are appended. A column whose type changed is
        refused before anything is written, so the old table stays as it was.
        """
        if self.exists(layer, table):
            df = align_to_schema(df, self.table(layer, table).schema)
        return self.replace(df, layer, table, rows_per_file=rows_per_file)

    def register(self, layer: str, table: str, path: str, fmt: str = "parquet") -> DataFrame:
        """Name files written elsewhere (say, by a streaming file sink) as a table of a layer.

        A folder written by Spark's file sink is read through its metadata
        log, so the table shows only committed micro-batches.
        """
        self.ensure_layers(layer)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(layer, table)} USING {fmt} LOCATION '{path}'")
        return self.table(layer, table)

    def append(self, df: DataFrame, layer: str, table: str) -> None:
        self.ensure_layers(layer)
        df.write.mode("append").format("parquet").saveAsTable(self.name(layer, table))


def align_to_schema(df: DataFrame, stored: T.StructType) -> DataFrame:
    """Lay ``df`` out in ``stored``'s column order, adding stored-only columns as NULL."""
    new = {f.name: f.dataType for f in df.schema.fields}
    clashes = [
        f"{f.name}: stored {f.dataType.simpleString()}, new {new[f.name].simpleString()}"
        for f in stored.fields
        if f.name in new and new[f.name] != f.dataType
    ]
    if clashes:
        raise SchemaConflict("column types changed: " + "; ".join(clashes))
    kept = {f.name for f in stored.fields}
    columns = [
        F.col(f.name) if f.name in new else F.lit(None).cast(f.dataType).alias(f.name)
        for f in stored.fields
    ] + [F.col(n) for n in df.columns if n not in kept]
    return df.select(*columns)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster's file system."""
    hadoop_path, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))
