"""Landing-zone utilities as Spark jobs: listing, CSV profiling, archives, workbooks, capped copies.

File listings come from the ``binaryFile`` source selecting only ``path`` and
``length``, so contents are never read for a listing.  Archives and workbooks
are opened on executors with ``mapInPandas``, one file per task; each file
must fit in an executor's memory.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.operators.indexing import global_position

LISTING_COLUMNS = ["path", "folder", "file_name", "extension", "size_bytes", "is_csv"]


# Scheme and host before a path, as in file:///x, file:/x or hdfs://host/x.
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _plain_root(root: str) -> str:
    return re.sub(_SCHEME, "", root.rstrip("/"))


def list_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every non-empty file under ``root`` (recursively) with folder, name, extension and size."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length"))
    base = _plain_root(root)
    plain = F.regexp_replace("path", _SCHEME, "")
    rel = F.substring(plain, F.instr(plain, base) + len(base) + 1, F.length(plain))
    name = F.substring_index(rel, "/", -1)
    folder = F.regexp_extract(rel, r"^(.*)/[^/]*$", 1)
    ext = F.when(F.instr(name, ".") > 0, F.lower(F.substring_index(name, ".", -1))).otherwise(F.lit(""))
    return (files.filter(F.col("length") > 0)
            .select("path", folder.alias("folder"), name.alias("file_name"), ext.alias("extension"),
                    F.col("length").alias("size_bytes"), name.endswith(".csv").alias("is_csv")))


def profile_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per CSV file under ``folder``: table name from the stem, data rows and header width.

    Rows are counted with the CSV parser itself (quoted newlines stay inside a
    record); each file is one task.  Fails when the folder holds no CSV file.
    """
    listing = list_landing(spark, folder).filter("is_csv")
    paths = [r.path for r in listing.select("path").collect()]
    if not paths:
        raise FileNotFoundError(f"no CSV file under {folder}")
    # A record with more fields than the schema keeps its whole text; the first one of a file is its header.
    records = (spark.read.option("quote", '"').option("escape", '"').option("multiLine", "true")
               .option("columnNameOfCorruptRecord", "record").schema("field string, record string").csv(paths)
               .select(F.col("_metadata.file_path").alias("fp"), F.monotonically_increasing_id().alias("at"), F.coalesce("record", "field", F.lit("")).alias("text")))
    files = records.groupBy("fp").agg(F.min_by("text", "at").alias("header"), (F.count(F.lit(1)) - 1).alias("row_count"))
    outside_quotes = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
    width = F.size(F.split(F.col("header"), outside_quotes)).cast("int")
    stem = F.regexp_replace(F.substring_index(F.col("fp"), "/", -1), r"\.[^.]*$", "")
    return files.select(F.col("fp").alias("path"), stem.alias("table_name"), "row_count", width.alias("column_count"))


# --------------------------------------------------------------------------- archives

ARCHIVE_SCHEMA = "archive string, member string, size_bytes long, content binary"


def _members(content: bytes, member: str | None) -> Iterator[tuple[str, bytes]]:
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        infos = [i for i in zf.infolist() if not i.is_dir()]
        if member is None:
            wanted = [i for i in infos if i.filename.lower().endswith((".csv", ".xlsx"))]
        else:
            exact = [i for i in infos if i.filename == member]
            top = [i for i in infos if "/" not in i.filename and i.filename.lower() == member.lower()]
            wanted = exact[:1] or top[:1]
            if not wanted:
                raise FileNotFoundError(f"member {member!r} not in archive")
        for i in wanted:
            yield i.filename, zf.read(i)


def explode_archives(spark: SparkSession, path: str, member: str | None = None) -> DataFrame:
    """One row per CSV or workbook member of each ZIP archive, with its full member path and bytes."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
                .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                for name, data in _members(content, member):
                    yield pd.DataFrame([(archive, name, len(data), data)], columns=["archive", "member", "size_bytes", "content"])

    return archives.mapInPandas(unpack, ARCHIVE_SCHEMA)


# --------------------------------------------------------------------------- workbooks

WORKBOOK_SCHEMA = "file string, sheet string, row_number long, cells array<string>"


def sheet_table_name(sheet: str) -> str:
    """Sheet name as a table name: spaces and hyphens become underscores."""
    return sheet.replace(" ", "_").replace("-", "_")


def explode_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """One row per data row of every sheet of every .xlsx file: text cells aligned to the header."""
    from emporia.sources.xlsx import read_workbook

    books = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[xX][lL][sS][xX]")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                for sheet, table in read_workbook(bytes(content)):
                    if not table:
                        continue
                    rows = []
                    header_row, header = table[0]
                    width = len(header)
                    for r, cells in table[1:]:
                        aligned = (cells + [None] * width)[:width]
                        if any(c is not None for c in aligned):
                            rows.append((file, sheet_table_name(sheet), r - header_row, aligned))
                    if rows:
                        yield pd.DataFrame(rows, columns=["file", "sheet", "row_number", "cells"])

    return books.mapInPandas(parse, WORKBOOK_SCHEMA)


# --------------------------------------------------------------------------- text nulls and capped copies

def normalize_text_nulls(df: DataFrame) -> DataFrame:
    """Nulls in string columns become ''; other columns keep their nulls."""
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna("", subset=text) if text else df


def head_jsonl(spark: SparkSession, path: str, max_records: int | None = 100_000,
               output_path: str | None = None) -> DataFrame:
    """The first ``max_records`` non-blank lines in file order, unparsed, numbered from 1.

    0 or None keeps every line.  Positions come from a distributed global
    order (file, block, position in block).  When ``output_path`` is given the
    lines are also written there as a new JSON Lines text folder (it must not
    exist yet); nothing is written when no line qualifies.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("fp"), F.col("_metadata.file_block_start").alias("bs"),
                     F.monotonically_increasing_id().alias("mid"), F.col("value").alias("line"))
             .filter(~F.col("line").rlike(r"^\s*$")))
    ranked = global_position(lines, ["fp", "bs", "mid"], "pos")
    if max_records:
        ranked = ranked.filter(F.col("pos") < max_records)
    out = ranked.select((F.col("pos") + 1).alias("line_number"), "line")
    if output_path is not None and not out.isEmpty():
        # A new copy: an existing folder at ``output_path`` is an error, never replaced.
        out.orderBy("line_number").select("line").write.mode("errorifexists").text(output_path)
    return out


def run_normalize_text_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retail lines ready for text export: string nulls as ''."""
    from emporia.session import use_utc
    from emporia.sources.tables import read_source

    use_utc(spark)
    return normalize_text_nulls(read_source(spark, source_dir, "retail_lines"))
