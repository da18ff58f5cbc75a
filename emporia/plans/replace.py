"""Replacing a group of stored tables by a newer export while they are being read, and going back.

All new rows are complete in folders of their own before the first table is pointed
to them, so a load that breaks off changes nothing.  One line in a log says which
folders the tables have after each load; it is written before they are pointed there,
and the next call finishes what a killed one left half done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporia.sources.tables import Lakehouse

LOG = "number int, tables map<string,string>"


class Exports:
    """The exports that one layer's tables have held, newest last.

    Loads of one layer must not run at the same time.  Folders of earlier exports
    stay until storage is cleaned; only exports whose folders are left can be restored.
    """

    def __init__(self, lake: Lakehouse, layer: str = "bronze"):
        self.lake, self.layer = lake, layer
        self.path = f"{lake.root}/{layer}-exports"
        lake.spark.createDataFrame([], LOG).write.mode("append").json(self.path)  # makes the folder

    def history(self) -> list[dict[str, str]]:
        """Folder by table after every load that counts; one short line each."""
        lines = self.lake.spark.read.schema(LOG).json(self.path).collect()
        return [line.tables for line in sorted(lines, key=lambda line: line.number)]

    def settle(self) -> None:
        """Point all tables to the newest export; changes nothing if they are there."""
        for name, folder in (self.history() or [{}])[-1].items():
            self.lake.publish(self.layer, name, folder)

    def _add(self, tables: dict[str, str]) -> None:
        line = [(len(self.history()) + 1, tables)]
        self.lake.spark.createDataFrame(line, LOG).coalesce(1).write.mode("append").json(self.path)
        self.settle()

    def replace(self, tables: dict[str, DataFrame]) -> None:
        """Replace the rows of the named tables, each at once, after all new rows are written.

        Tables that the export lacks keep their rows.
        """
        self.settle()
        written = {name: self.lake.version(rows, self.layer, name) for name, rows in tables.items()}
        self._add((self.history() or [{}])[-1] | written)

    def restore(self) -> None:
        """Go back to the export before the newest one.  This is a load too: restoring again undoes it."""
        history = self.history()
        if len(history) < 2:
            raise ValueError("there is no earlier export")
        self._add(history[-1] | history[-2])
