"""Reading source tables and writing layer tables.

Source tables are Parquet files named ``<name>.parquet`` in one folder.  Layer
tables (bronze, silver, gold, quarantine) are catalog tables whose files live
under the lakehouse root; each layer is a database of the session catalog.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from emporia.session import lakehouse_root

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")
#: Of the Parquet files of layer tables; about a third smaller than with Spark's default.
COMPRESSION = "zstd"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table from ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Lakehouse:
    """Catalog tables grouped in layers under one root folder.

    ``prefix`` goes before every database name, so several lakehouses fit in one catalog.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, prefix: str = ""):
        self.spark = spark
        self.root = (root or lakehouse_root(spark)).rstrip("/")
        self.prefix = prefix

    def table(self, layer: str, name: str) -> str:
        """The quoted name of a table in the catalog."""
        return f"`{self.prefix}{layer}`.`{name}`"

    def layer_path(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def ensure_layer(self, layer: str, comment: str | None = None) -> None:
        """Create the layer database once; rerunning changes nothing."""
        ddl = f"CREATE DATABASE IF NOT EXISTS `{self.prefix}{layer}`"
        if comment:
            ddl += " COMMENT '" + comment.replace("'", "\\'") + "'"
        ddl += f" LOCATION '{self.layer_path(layer)}'"
        self.spark.sql(ddl)

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> str:
        """Write ``df`` as table ``layer.name`` with a Spark save mode; returns the name.

        Files go to ``<root>/<layer>/<name>`` as an external table, so a fresh
        session can re-register the same folder.  ``ignore`` leaves an existing
        table untouched and ``error`` fails when it exists.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        self.ensure_layer(layer)
        writer = df.write.format("parquet").option("compression", COMPRESSION).mode(mode)
        if mode != "append" or not self.exists(layer, name):  # rows are added where the table is, see swap
            writer = writer.option("path", self.path(layer, name))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table(layer, name))
        return f"{layer}.{name}"

    def version(self, df: DataFrame, layer: str, name: str) -> str:
        """Write ``df`` to a new folder beside the table, which stays as it is; returns the folder."""
        path = f"{self.path(layer, name)}-{uuid.uuid4().hex}"
        df.write.parquet(path, compression=COMPRESSION)
        return path

    def folder(self, layer: str, name: str) -> str | None:
        """The name of the folder that holds a table's files now; None without such a table."""
        if not self.exists(layer, name):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table(layer, name)}").filter("col_name = 'Location'")
        return described.first()["data_type"].rstrip("/").rsplit("/", 1)[-1]

    def publish(self, layer: str, name: str, path: str) -> DataFrame:
        """Point table ``layer.name`` to the Parquet files in ``path`` and return it.

        With unchanged columns this is one step of the catalog: readers see the old
        rows or the new ones.  Earlier folders stay, so a table can be pointed back.
        """
        self.ensure_layer(layer)
        table = self.table(layer, name)
        if self.folder(layer, name) == path.rsplit("/", 1)[-1]:
            return self.read(layer, name)
        if self.exists(layer, name) and self.read(layer, name).schema == self.spark.read.parquet(path).schema:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")  # its files stay
            self.spark.catalog.createTable(table, path=path, source="parquet")
        self.spark.catalog.refreshTable(table)
        return self.read(layer, name)

    def swap(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table's rows at once, also by rows made from the table itself.

        The new rows are complete in a folder of their own before the table points
        there; a write that fails or is killed leaves the old rows in place.
        """
        return self.publish(layer, name, self.version(df, layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    def write_and_read(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> DataFrame:
        """Write, then return the stored table: later steps read files, not lineage."""
        self.write(df, layer, name, mode)
        return self.read(layer, name)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite", max_records_per_file: int | None = None) -> str:
    """Write JSON Lines (null fields omitted); the first batch overwrites, later ones append."""
    writer = df.write.mode(mode)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.json(path)
    return path


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """A few rows to look at; ordered when ``order_by`` is given, otherwise any ``n`` rows."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
