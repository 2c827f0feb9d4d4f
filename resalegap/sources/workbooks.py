"""Reading landed catalogue workbooks (.xlsx) into workbook rows.

A workbook cannot be split, so each file is read by one task, with the
standard library (an .xlsx file is a zip of XML parts).  The sheet is
parsed as a stream of events and its rows leave in blocks, so memory grows
with the texts that cells share, not with the sheet.  Cells are read as
text, with the header in row 1; the sheet row number is kept, so "first row
of a product" stays well defined.  A file that cannot be read gives one row
that says why and no others.  Land the result as Parquet once, so later
scans get filter pushdown.
"""

from __future__ import annotations

import io
import logging
import posixpath
import re
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resalegap.schemas import EXPORT_ROWS

log = logging.getLogger(__name__)

NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}

# Export headers and the columns they load into.
HEADERS = {
    "SPU ID": "spu_id",
    "Style ID": "style_id",
    "Item Name": "item_name",
    "Brand": "brand",
    "Primary Category": "primary_category",
    "Secondary Category": "secondary_category",
    "SPU Image": "spu_image",
    "SKU ID": "sku_id",
    "Size/Spec/Color": "size_spec",
    "SKU Image": "sku_image",
    "Listing Status: 0: Not Listed; 1: Listed": "listing_status",
    "30-Day Average": "avg_30_day",
    "CN Lowest": "cn_lowest",
    "Est. payout:": "est_payout",
    "Total Sales": "total_sales",
    "Barcode/UPC": "barcode",
}

# Cell texts read as missing.
NA_TOKENS = {"", "N/A", "NA", "NaN", "null", "None"}
BLOCK_ROWS = 5000
PARSED = T.StructType([T.StructField("path", T.StringType()), *[f for f in EXPORT_ROWS.fields if f.name != "file_name"],
                       T.StructField("problem", T.StringType())])

_COL = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(el) -> str:
    """The text of a shared or inline string: its own or that of its formatted runs, without reading aids."""
    return "".join(t.text or "" for path in ("m:t", "m:r/m:t") for t in el.findall(path, NS))


def _number(text: str) -> str:
    """A number cell's plain decimal text: 1 for 1.0, 1200 for 1.2E3."""
    try:
        plain = format(Decimal(text.strip()), "f")
    except InvalidOperation:
        return text
    return plain.rstrip("0").rstrip(".") if "." in plain else plain


def _first_sheet(z: zipfile.ZipFile) -> str:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rid = book.find("m:sheets/m:sheet", NS).get(f"{{{NS['r']}}}id")
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", NS) if r.get("Id") == rid)
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def _elements(part, tag: str) -> Iterator[ElementTree.Element]:
    """The elements of a name, each dropped from memory once the next one is asked for."""
    parents = []
    for event, el in ElementTree.iterparse(part, events=("start", "end")):
        if event == "start":
            parents.append(el)
            continue
        parents.pop()
        if el.tag == f"{{{NS['m']}}}{tag}":
            yield el
            parents[-1].remove(el)


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: cell text}) for the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            with z.open("xl/sharedStrings.xml") as part:
                shared = [_text(si) for si in _elements(part, "si")]
        number = 0
        with z.open(_first_sheet(z)) as part:
            for row in _elements(part, "row"):
                number = int(row.get("r") or number + 1)
                cells: dict[int, str] = {}
                column = -1
                for c in row.findall("m:c", NS):
                    ref = _COL.match(c.get("r") or "")
                    column = _col_index(ref.group(1)) if ref else column + 1
                    kind, v = c.get("t", "n"), c.find("m:v", NS)
                    inline = c.find("m:is", NS)
                    if kind == "inlineStr":
                        value = None if inline is None else _text(inline)
                    else:
                        value = None if v is None else (v.text or "")
                    if value is not None and kind == "s":
                        value = shared[int(value)]
                    elif value and kind == "n":
                        value = _number(value)
                    if value is not None:
                        cells[column] = value
                yield number, cells


def _identifier(text: str | None) -> int | None:
    """A whole number within 64 bits, however many digits; else nothing."""
    try:
        value = Decimal(text.strip()) if text else None
    except InvalidOperation:
        return None
    if value is None or not value.is_finite() or value != value.to_integral_value() or not -(2**63) <= value < 2**63:
        return None
    return int(value)


def _records(content: bytes) -> Iterator[dict]:
    header: dict[int, str] = {}
    for n, cells in sheet_rows(content):
        if not header:
            header = {i: HEADERS[h.strip()] for i, h in cells.items() if h.strip() in HEADERS}
            if n != 1 or not header:
                raise ValueError("row 1 names no known column")
            continue
        record = {col: cells.get(i) for i, col in header.items() if cells.get(i) not in (None, *NA_TOKENS)}
        yield record | {"row_no": n, "spu_id": _identifier(record.get("spu_id")), "sku_id": _identifier(record.get("sku_id"))}


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def block(path: str, rows: list[dict]) -> pd.DataFrame:
        frame = pd.DataFrame([{"path": path, **r} for r in rows], columns=PARSED.names, dtype=object)
        return frame.astype({"row_no": "Int64", "spu_id": "Int64", "sku_id": "Int64"})

    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            rows: list[dict] = []
            try:
                for record in _records(content):
                    rows.append(record)
                    if len(rows) == BLOCK_ROWS:
                        yield block(path, rows)
                        rows = []
            except Exception as e:  # whatever is wrong with a file, the other files go on
                rows = [{"problem": f"{type(e).__name__}: {e}"}]
            yield block(path, rows)


def parse_workbooks(files: DataFrame) -> DataFrame:
    """The rows of all workbooks in ``files`` (path, content), with path; an unreadable file ends with a row
    whose ``problem`` says why.

    Files are dealt to tasks by path, as a few large ones often stand together.
    """
    return files.select("path", "content").repartition("path").mapInPandas(_read_files, PARSED)


def readable_rows(parsed: DataFrame) -> DataFrame:
    """Rows of the files that could be read to the end; the others are logged with what is wrong.

    ``parsed`` should be stored, as it is read twice.
    """
    broken = parsed.filter(F.col("problem").isNotNull()).select("path", "problem")
    for r in broken.orderBy("path").toLocalIterator():
        log.warning("workbook could not be read: %s (%s)", r.path, r.problem)
    return parsed.join(broken.select("path"), "path", "left_anti").drop("problem")


def read_workbooks(spark: SparkSession, path: str, glob: str = "*.xlsx") -> DataFrame:
    """Workbook rows of every readable matching workbook under ``path``, in the ``export_rows`` shape."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)
    name = F.url_decode(F.regexp_replace(F.regexp_extract("path", r"([^/]*)$", 1), r"\+", "%2B"))
    return readable_rows(parse_workbooks(files)).withColumn("file_name", name).select(*EXPORT_ROWS.names)
