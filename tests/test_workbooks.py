"""Reading .xlsx workbooks built here with the standard library (contents made up for the test)."""

from __future__ import annotations

import io
import os
import re
import tempfile
import zipfile
from xml.etree import ElementTree

import duckdb

from resalegap.operators.cleaning import clean_export
from resalegap.plans import jobs
from resalegap.sources.workbooks import read_workbooks

WORKBOOK = """<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"
 xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">
<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>"""
RELS = """<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">
<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>"""
HEADERS = ["SPU ID", "Style ID", "Item Name", "Brand", "Primary Category", "SKU ID", "Size/Spec/Color",
           "30-Day Average", "CN Lowest", "Est. payout:", "Total Sales", "Tertiary Category"]


def _cell(ref, value):
    if isinstance(value, int):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, tuple):
        return f'<c r="{ref}" t="s"><v>{value[0]}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


def _write(path, rows, shared):
    letters = "ABCDEFGHIJKL"
    body = "".join(
        f'<row r="{n}">' + "".join(_cell(f"{letters[i]}{n}", v) for i, v in enumerate(r) if v is not None) + "</row>"
        for n, r in rows
    )
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'
    sst = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
           + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


def test_reads_shared_inline_and_sparse_cells(spark):
    folder = tempfile.mkdtemp()
    name = "Export item search results20261130.xlsx"
    shared = ["Shoes", "KRW100,000"]
    _write(os.path.join(folder, name), [
        (1, HEADERS),
        (2, [101, "AB1234-001", "Court &amp; Low", "Acme", (0,), 1011, "EU 42 KR 265", "KRW85,000", (1,),
             "KRW90,000", "1,500+", "x"]),
        (4, [102, None, "Sparse", "Acme", (0,), 1021, None, "N/A", (1,), "KRW90,000", "57"]),
    ], shared)
    rows = {r.row_no: r for r in read_workbooks(spark, folder).collect()}
    assert sorted(rows) == [2, 4]
    first = rows[2]
    assert (first.file_name, first.spu_id, first.sku_id) == (name, 101, 1011)
    assert (first.item_name, first.primary_category, first.cn_lowest) == ("Court & Low", "Shoes", "KRW100,000")
    assert rows[4].style_id is None and rows[4].avg_30_day is None and rows[4].size_spec is None
    [clean] = clean_export(read_workbooks(spark, folder)).collect()
    assert clean.cn_lowest == 100000 and str(clean.load_date) == "2026-11-30"


def test_unreadable_workbooks_are_reported_and_give_no_rows(spark, caplog):
    folder = tempfile.mkdtemp()
    name = "Export item search results202611{}.xlsx"
    rows = [(1, HEADERS)] + [(n, [1 if n % 2 else "2", "AB", "Long name " * 9, "Acme", "Shoes", "12345678901234567", "x", "1", "1", "1", "50+"])
                             for n in range(2, 6100)]
    for day in (28, 29, 30):
        _write(os.path.join(folder, name.format(day)), rows, [])
    with open(os.path.join(folder, name.format(29)), "r+b") as f:  # a download cut short, made for the test
        f.truncate(5000)
    with zipfile.ZipFile(os.path.join(folder, name.format(28)), "a") as z:  # a later part of the same name that ends early, made for the test
        sheet = z.read("xl/worksheets/sheet1.xml")
        z.writestr("xl/worksheets/sheet1.xml", sheet[: len(sheet) - 2000])
    found = read_workbooks(spark, folder).collect()
    assert {r.file_name for r in found} == {name.format(30)} and len(found) == 6098
    assert {(r.spu_id, r.sku_id) for r in found} == {(1, 12345678901234567), (2, 12345678901234567)}
    assert sum("could not be read" in r.message for r in caplog.records) == 2


def _plain_reading(content):
    """Sheet row number to {header: text} of the sheet named Items, from whole XML trees."""
    m = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        tree = lambda name: ElementTree.fromstring(z.read(name))
        sheet = next(s for s in tree("xl/workbook.xml").iter(f"{m}sheet") if s.get("name") == "Items")
        rid = next(v for k, v in sheet.attrib.items() if k.endswith("}id"))
        target = next(r.get("Target") for r in tree("xl/_rels/workbook.xml.rels") if r.get("Id") == rid)
        text = lambda el: "".join(t.text or "" for t in el.iter(f"{m}t"))
        shared = [text(si) for si in tree("xl/sharedStrings.xml").iter(f"{m}si")] if "xl/sharedStrings.xml" in z.namelist() else []
        rows = {}
        for row in tree("xl/" + target.removeprefix("/xl/")).iter(f"{m}row"):
            cells = {re.match("[A-Z]+", c.get("r"))[0]: c for c in row}
            value = lambda c: text(c) if c.get("t") == "inlineStr" else shared[int(c[0].text)] if c.get("t") == "s" else c[0].text if len(c) else None
            rows[int(row.get("r"))] = {k: value(c) for k, c in cells.items()}
    header = rows.pop(1)
    missing = ("", "N/A", "NA", "NaN", "null", "None")
    return {n: {header[k]: v for k, v in r.items() if v not in missing} for n, r in rows.items()}


def test_landed_workbooks_match_a_plain_reading(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    found = {(r.path, r.row_no): r for r in jobs.workbook_ingest(spark, root).collect()}
    files = duckdb.sql(f"select path, file_name, content from '{root}/export_workbooks.parquet'").fetchall()
    seen = set()
    for path, name, content in files:
        if not re.fullmatch(r"Export item search results\d{8}\.xlsx", name) or not zipfile.is_zipfile(io.BytesIO(content)):
            continue
        for n, cells in _plain_reading(content).items():
            kept = (cells.get("30-Day Average") is not None and "+" in (cells.get("Total Sales") or "") and cells.get("Primary Category") != "Underwear"
                    and not (cells.get("Size/Spec/Color") or "").strip().startswith("A/"))
            r = found.get((path, n))
            if r is None:
                assert not kept or not re.search(r"\d", cells["Total Sales"]) or "<" in cells["Total Sales"]
                continue
            seen.add((path, n))
            assert kept and (r.item_name, r.style_id, r.brand, r.size_spec) == tuple(cells.get(k) for k in ("Item Name", "Style ID", "Brand", "Size/Spec/Color"))
            assert r.spu_id == int(float(cells["SPU ID"])) if cells.get("SPU ID") else r.spu_id is None
    assert seen == set(found) and seen
