"""Decoding sales-export workbooks on executors."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from cartwise.plans import prepare
from cartwise.sources.tables import SCHEMAS
from cartwise.sources.workbooks import read_workbooks

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def write_workbook(path: str) -> None:
    # a made-up two-line export with a shared-string table, an inline string,
    # a missing customer and a date serial with a time of day
    strings = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
               "Customer ID", "Country", "536365", "85123A", "WHITE HANGING HEART", "United Kingdom"]
    sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
    header = "".join(f'<c r="{c}1" t="s"><v>{i}</v></c>' for i, c in enumerate("ABCDEFGH"))
    row2 = ('<c r="A2" t="s"><v>8</v></c><c r="B2" t="s"><v>9</v></c><c r="C2" t="s"><v>10</v></c>'
            '<c r="D2"><v>6</v></c><c r="E2"><v>40148.5</v></c><c r="F2"><v>2.55</v></c>'
            '<c r="G2"><v>17850</v></c><c r="H2" t="s"><v>11</v></c>')
    row3 = ('<c r="A3" t="inlineStr"><is><t>C536379</t></is></c><c r="B3"><v>22633</v></c>'
            '<c r="D3"><v>-1</v></c><c r="E3"><v>40149</v></c><c r="F3"><v>1.25</v></c>'
            '<c r="H3" t="s"><v>11</v></c>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                   f'<sheet name="Year 2009" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">'
                   f'<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{sst}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{MAIN}"><sheetData>'
                   f'<row r="1">{header}</row><row r="2">{row2}</row><row r="3">{row3}</row>'
                   f'</sheetData></worksheet>')


def test_workbook_rows_become_export_lines(spark):
    folder = tempfile.mkdtemp(prefix="workbooks-")
    write_workbook(os.path.join(folder, "export_200912_a.xlsx"))
    rows = sorted(read_workbooks(spark, folder).collect(), key=lambda r: r["row_no"])
    assert [tuple(r) for r in rows] == [
        ("536365", "85123A", "WHITE HANGING HEART", 6, dt.datetime(2009, 12, 1, 12, 0), 2.55, 17850.0,
         "United Kingdom", "export_200912_a.xlsx", "Year 2009", 2),
        ("C536379", "22633", None, -1, dt.datetime(2009, 12, 2), 1.25, None, "United Kingdom",
         "export_200912_a.xlsx", "Year 2009", 3),
    ]


def made_up_workbook(sheets: dict[str, list[str]]) -> bytes:
    """A workbook whose sheets hold the given rows of cells as XML, below a header."""
    header = "".join(f'<c t="inlineStr"><is><t>{h}</t></is></c>' for h in ("Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price"))
    target = io.BytesIO()
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
        names = "".join(f'<sheet name="{n}" sheetId="{k}" r:id="r{k}"/>' for k, n in enumerate(sheets))
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}">' + "".join(
            f'<Relationship Id="r{k}" Target="/xl/worksheets/s{k}.xml"/>' for k in range(len(sheets))) + "</Relationships>")
        for k, rows in enumerate(sheets.values()):
            body = "".join(f"<row>{row}</row>" for row in (header, *rows))
            z.writestr(f"xl/worksheets/s{k}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{body}</sheetData></worksheet>')
    return target.getvalue()


def test_all_sheets_are_read_and_damaged_workbooks_are_set_aside(spark, tmp_path):
    text = lambda t: f'<c t="inlineStr"><is><r><t xml:space="preserve">{t}</t></r><rPh><t>hint</t></rPh></is></c>'
    number = lambda n: f"<c><v>{n}</v></c>"
    line = number("5.36E5") + number("60043") + text(" mug &amp; Tée ") + number("-3") + number("45292.000011") + number("0.1")
    good = made_up_workbook({"Year 2023": [line, line], "Year 2024": ["", text("C1") + text("x") + "<c/>" + number(2)], "Empty": []})
    spoilt = made_up_workbook({"Good": [line], "Bad": ["<c><v>1</v>"]})  # the second sheet is no XML
    flipped = bytearray(good)
    flipped[good.index(b"s1.xml") + 12] ^= 0xFF  # one byte of a packed sheet
    files = [(1, "a/one.xlsx", good), (2, "two.xlsx", good[:-40]), (3, "three.xlsx", spoilt), (4, "four.xlsx", b""), (5, "five.xlsx", bytes(flipped))]
    prepare.store_workbooks(spark.createDataFrame(files, SCHEMAS["sales_workbooks"]), f"{tmp_path}/lines")
    lines, damaged = prepare.read_workbook_lines(spark, f"{tmp_path}/lines")
    assert {(r.workbook_id, r.export_file) for r in damaged.collect()} == {(2, "two.xlsx"), (3, "three.xlsx"), (4, "four.xlsx"), (5, "five.xlsx")}
    assert damaged.where("reason IS NULL OR reason = ''").count() == 0
    first = ("536000", "60043", " mug & Tée ", -3, dt.datetime(2024, 1, 1, 0, 0, 1), 0.1, None, None, "one.xlsx", "Year 2023")
    assert sorted(map(tuple, lines.collect()), key=lambda r: r[-2:]) == [
        (1, *first, 2), (1, *first, 3), (1, *[None] * 8, "one.xlsx", "Year 2024", 2),
        (1, "C1", "x", None, 2, *[None] * 4, "one.xlsx", "Year 2024", 3)]
    prepare.store_workbooks(spark.createDataFrame([], SCHEMAS["sales_workbooks"]), f"{tmp_path}/none")
    assert [t.count() for t in prepare.read_workbook_lines(spark, f"{tmp_path}/none")] == [0, 0]
