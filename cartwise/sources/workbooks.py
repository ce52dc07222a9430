"""Ingest of sales workbooks (``.xlsx``) as export lines.

Workbooks are decoded on the executors, several per task and one at a time, so a large collection is read in
parallel and never passes through the driver. A workbook is a zip of XML parts; the decoder reads the shared
strings and streams every sheet, turning each row below the header into an export line with its file, sheet
and row number. A workbook that cannot be read to its end gives no lines but one row with the reason, and the
others go on.
"""

from __future__ import annotations

import io
import os
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwise.sources.tables import SCHEMAS

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PACKAGE = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# header text in the export -> column of export_lines
HEADERS = {"Invoice": "invoice", "StockCode": "stock_code", "Description": "description",
           "Quantity": "quantity", "InvoiceDate": "invoice_date", "Price": "price",
           "Customer ID": "customer_id", "Country": "country"}
TEXTS = ("invoice", "stock_code", "description", "country")
COLUMNS = SCHEMAS["export_lines"].fieldNames()

#: What a damaged file raises while it is unzipped and parsed.
DAMAGE = (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, LookupError, ValueError, RuntimeError)
#: Lines that are turned into columns at a time.
_CHUNK = 50_000


def _column_index(ref: str) -> int:
    index = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        index = index * 26 + (ord(ch) - 64)
    return index - 1


def _text(item: ET.Element) -> str:
    """Text of a string item: its own, or that of its formatted runs; phonetic hints are left out."""
    return "".join(t.text or "" for t in (*item.findall(f"{_MAIN}t"), *item.findall(f"{_MAIN}r/{_MAIN}t")))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    strings = []
    with book.open("xl/sharedStrings.xml") as part:
        for _, item in ET.iterparse(part):
            if item.tag == f"{_MAIN}si":
                strings.append(_text(item))
                item.clear()
    return strings


def _sheets(workbook: ET.Element, book: zipfile.ZipFile) -> Iterator[tuple[str, str]]:
    """Name and zip part of each sheet, in order."""
    links = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target").lstrip("/") for r in links.findall(f"{_PACKAGE}Relationship")}
    for sheet in workbook.findall(f"{_MAIN}sheets/{_MAIN}sheet"):
        target = targets[sheet.get(f"{_REL}id")]
        yield sheet.get("name"), target if target.startswith("xl/") else f"xl/{target}"


def _plain_number(raw: str) -> str:
    """A number cell as text: whole numbers without point or exponent."""
    try:
        number = Decimal(raw)
    except InvalidOperation as error:
        raise ValueError(f"not a number: {raw!r}") from error
    return f"{number:.0f}" if number == number.to_integral_value() else raw


def _rows(part: io.BufferedIOBase, strings: list[str]) -> Iterator[tuple[int, dict[int, tuple[bool, str]]]]:
    """Number of each row and its filled cells by column: whether the cell is a number, and its text."""
    number = 0
    for _, row in ET.iterparse(part):
        if row.tag != f"{_MAIN}row":
            continue
        number, at, cells = int(row.get("r") or number + 1), -1, {}
        for cell in row.findall(f"{_MAIN}c"):
            at = _column_index(cell.get("r")) if cell.get("r") else at + 1
            kind, raw = cell.get("t", "n"), cell.findtext(f"{_MAIN}v")
            if kind == "inlineStr":
                cells[at] = (False, _text(cell.find(f"{_MAIN}is")))
            elif raw is not None and (raw or kind == "str"):
                cells[at] = (kind == "n", strings[int(raw)] if kind == "s" else raw)
        yield number, cells
        row.clear()


def _lines(records: list[dict], epoch: str) -> pd.DataFrame:
    frame = pd.DataFrame.from_records(records, columns=[*HEADERS.values(), "row_no"])
    for column in TEXTS:
        frame[column] = pd.Series([None if c is None or isinstance(c, float) else _plain_number(c[1]) if c[0] else c[1]
                                   for c in frame[column]], dtype=object)
    for column in ("quantity", "invoice_date", "price", "customer_id"):
        values = pd.Series([c[1] if isinstance(c, tuple) else None for c in frame[column]], dtype=object)
        frame[column] = pd.to_numeric(values, errors="coerce").astype("float64")
    frame["quantity"] = frame["quantity"].round().astype("Int64")
    frame["invoice_date"] = pd.Timestamp(epoch) + pd.to_timedelta((frame["invoice_date"] * 86400).round(), unit="s")
    return frame


def decode_workbook(name: str, content: bytes, sheet: str | None = None) -> list[pd.DataFrame]:
    """Export lines of all sheets of one workbook, or of the named one; row 1 of a sheet is its header.

    Dates are day numbers with a fraction and come out to the nearest second. Whole numbers in text columns
    become their digits. Raises one of ``DAMAGE`` if any part is damaged.
    """
    frames = []
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        workbook, strings = ET.fromstring(book.read("xl/workbook.xml")), _shared_strings(book)
        settings = workbook.find(f"{_MAIN}workbookPr")
        from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
        for title, target in _sheets(workbook, book):
            if sheet not in (None, title):
                continue
            header, records = {}, []

            def finish() -> None:
                frame = _lines(records, "1904-01-01" if from_1904 else "1899-12-30")
                frames.append(frame.assign(export_file=os.path.basename(name), sheet_name=title)[COLUMNS])
                records.clear()

            with book.open(target) as part:
                for number, cells in _rows(part, strings):
                    if number == 1:
                        header = {at: HEADERS.get(text.strip()) for at, (_, text) in cells.items()}
                        continue
                    records.append({header[at]: cell for at, cell in cells.items() if header.get(at)} | {"row_no": number})
                    if len(records) == _CHUNK:
                        finish()
            finish()
    return frames


def decode_workbooks(files: DataFrame, name: str = "path", content: str = "content", key: str | None = None,
                     sheet: str | None = None) -> DataFrame:
    """Lines of all workbooks in ``files`` in one pass, with ``key`` when given and a ``reason``.

    Lines have no reason. A damaged workbook has one row, with its file name and the reason.
    """
    keys = [files.schema[key]] if key else []
    schema = T.StructType([*keys, *SCHEMAS["export_lines"].fields, T.StructField("reason", T.StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                own = {key: row[key]} if key else {}
                try:
                    frames = [frame.assign(reason=None) for frame in decode_workbook(row[name], bytes(row[content]), sheet)]
                except DAMAGE as error:
                    damaged = {"export_file": os.path.basename(row[name]), "reason": f"{type(error).__name__}: {error}"}
                    frames = [pd.DataFrame([dict.fromkeys(COLUMNS) | damaged])]
                for frame in frames:
                    yield frame.assign(**own)[schema.fieldNames()]

    return files.select(*(c for c in (key, name, content) if c)).mapInPandas(decode, schema)


def read_workbooks(spark: SparkSession, folder: str, sheet: str | None = None) -> DataFrame:
    """Export lines of every readable ``.xlsx`` file under ``folder``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(folder))
    return decode_workbooks(files, sheet=sheet).where("reason IS NULL").drop("reason")
