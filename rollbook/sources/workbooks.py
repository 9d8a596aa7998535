"""Parse the first sheet of ``.xlsx`` workbooks on the executors."""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LINES_PER_BATCH = 4096

# Built-in Office Open XML number format IDs for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_LITERAL_IN_FORMAT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# Exceptions raised when parsing a truncated, unsupported or malformed archive.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def workbook_records(uploads: DataFrame) -> DataFrame:
    """Parse ``content`` into one record per non-empty row, with a zero-based ``line`` and its ``cells``.

    ``width`` is the number of fields in the first row. An empty sheet or an unreadable workbook
    produces a single record with null cells.
    """
    parsed_schema = StructType.fromDDL("width INT, line INT, cells ARRAY<STRING>")
    return uploads.mapInArrow(
        _read_batches, StructType([*uploads.drop("content").schema, *parsed_schema])
    )


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Workbooks are much larger once decompressed, so yield each in chunks as soon as it has fully parsed.
    for batch in batches:
        metadata = batch.drop_columns("content")
        for index, content in enumerate(batch["content"]):
            lines = _read_first_sheet(content.as_py()) or [None]
            for start in range(0, len(lines), _LINES_PER_BATCH):
                chunk = lines[start : start + _LINES_PER_BATCH]
                yield (
                    metadata.take([index] * len(chunk))
                    .append_column(
                        "width",
                        pa.array([len(lines[0] or ())] * len(chunk), pa.int32()),
                    )
                    .append_column(
                        "line", pa.array(range(start, start + len(chunk)), pa.int32())
                    )
                    .append_column("cells", pa.array(chunk, pa.list_(pa.string())))
                )


def _read_first_sheet(content: bytes | None) -> list[list[str]] | None:
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            return list(_Workbook(archive).lines())
    except _CORRUPT_FILE_ERRORS:
        return None


class _Workbook:
    def __init__(self, archive: zipfile.ZipFile):
        self._archive = archive
        workbook = self._part("workbook.xml")
        relationships = self._part("_rels/workbook.xml.rels")
        targets_by_id = {
            rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships
        }
        targets_by_type = {
            posixpath.basename(rel.attrib["Type"]): rel.attrib["Target"]
            for rel in relationships
        }

        sheet = workbook.findall("{*}sheets/{*}sheet")[0]
        self._sheet = [
            targets_by_id[value]
            for name, value in sheet.items()
            if name.endswith("}id")
        ][0]
        self._strings = [
            _join_text_runs(item)
            for item in self._part(targets_by_type.get("sharedStrings"))
        ]
        self._date_styles = _date_styles(self._part(targets_by_type.get("styles")))
        uses_1904_epoch = any(
            element.get("date1904") in ("1", "true") for element in workbook
        )
        self._day_zero = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )

    def lines(self) -> Iterator[list[str]]:
        """Yield each non-empty row up to its last non-empty cell, filling gaps with empty strings."""
        with self._archive.open(_resolve_member_path(self._sheet)) as sheet:
            for _, element in ElementTree.iterparse(sheet):
                if element.tag.endswith("}row"):
                    if cell_values := dict(self._filled_cells(element)):
                        yield [
                            cell_values.get(column, "")
                            for column in range(1, max(cell_values) + 1)
                        ]
                    element.clear()

    def _filled_cells(self, row: Element) -> Iterator[tuple[int, str]]:
        column = 0
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            if text := self._text(cell):
                yield column, text

    def _text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, _children(cell, "is")))
        value = "".join(element.text or "" for element in _children(cell, "v"))
        if value and cell_type == "s":
            return self._strings[int(value)]
        if value and cell_type == "n" and int(cell.get("s", 0)) in self._date_styles:
            # Fall back to the raw value if it is not a valid date serial number.
            with suppress(OverflowError, ValueError):
                seconds = (float(value) * 86_400 + 0.5) // 1
                return (self._day_zero + timedelta(seconds=seconds)).isoformat(" ")
        return value

    def _part(self, target: str | None) -> Element:
        if target is None:
            return Element("absent")
        return ElementTree.fromstring(self._archive.read(_resolve_member_path(target)))


def _resolve_member_path(target: str) -> str:
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


def _children(element: Element, name: str) -> list[Element]:
    return element.findall(element.tag[: element.tag.find("}") + 1] + name)


def _join_text_runs(item: Element) -> str:
    runs = (item, *_children(item, "r"))
    return "".join(
        element.text or "" for run in runs for element in _children(run, "t")
    )


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789")[:3]:
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _date_styles(styles: Element) -> set[int]:
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _LITERAL_IN_FORMAT.sub("", custom_format.get("formatCode", ""))
        is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
            re.search("[dmyhs]", format_code.lower())
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }
