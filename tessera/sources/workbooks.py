"""Spreadsheet workbooks (.xlsx) read in parallel into one cell table.

Spark lists the files (``binaryFile``) and each task decodes the workbooks of
its rows with the standard library's zip and XML modules: sheet order and
names from the workbook part, shared strings, inline strings and cached cell
values. Formulas are not evaluated; their cached value is read. The result is
``(file, sheet, sheet_index, row, col, value)``, one row per non-empty cell,
which the statement reports take as input.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

CELL_SCHEMA = "file string, sheet string, sheet_index int, row int, col int, value string"

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_REF = re.compile(r"^([A-Z]+)(\d+)$")


def column_number(letters: str) -> int:
    """'A' -> 1, 'Z' -> 26, 'AA' -> 27."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def workbook_cells(name: str, content: bytes) -> list[tuple]:
    """Decode one workbook into (file, sheet, sheet_index, row, col, value) tuples."""
    out: list[tuple] = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in root.iter(f"{_MAIN}si")]
        rels = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for r in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL}Relationship"):
                target = r.get("Target", "")
                rels[r.get("Id")] = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for index, sheet in enumerate(book.iter(f"{_MAIN}sheet")):
            part = rels.get(sheet.get(f"{_REL}id"))
            if part is None or part not in names:
                continue
            root = ElementTree.fromstring(z.read(part))
            for c in root.iter(f"{_MAIN}c"):
                m = _REF.match(c.get("r", ""))
                if not m:
                    continue
                kind = c.get("t")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    node = c.find(f"{_MAIN}is")
                    value = _text(node) if node is not None else None
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                else:
                    value = v.text
                if value is not None and value != "":
                    out.append((name, sheet.get("name"), index, int(m.group(2)), column_number(m.group(1)), value))
    return out


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["file", "sheet", "sheet_index", "row", "col", "value"]
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            try:
                rows = workbook_cells(name, bytes(content))
            except (zipfile.BadZipFile, KeyError, EOFError, zlib.error, ElementTree.ParseError):
                rows = [(name, None, -1, -1, -1, None)]
            yield pd.DataFrame(rows, columns=cols).astype({"sheet_index": "int32", "row": "int32", "col": "int32"})


def decode_workbooks(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The cells of all workbooks (``file``, ``content``), and the names of files that aren't whole workbooks."""
    cells = files.select(F.col("file").alias("name"), "content").mapInPandas(_decode, CELL_SCHEMA)
    return cells.where("row > 0"), cells.where("row < 0").select("file")


def run_workbook_cells(spark: SparkSession, base: str) -> DataFrame:
    """One row per cell of all landed workbooks; files that can't be read are left out."""
    return decode_workbooks(read_table(spark, base, "workbook_files"))[0]


def read_workbook_cells(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Every workbook matching ``glob`` below ``path`` as one cell table.

    One workbook is one input row, so workbooks are spread over all tasks; a
    task holds at most one file split's worth of workbooks
    (``spark.sql.files.maxPartitionBytes``) in memory.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", True)
        .load(path)
        .select(
            F.url_decode(F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\+", "%2B")).alias("name"),
            "content",
        )
    )
    return decode_workbooks(files.withColumnRenamed("name", "file"))[0]
