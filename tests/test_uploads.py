"""Tests for decoding uploads. The malformed files defined here are synthetic."""

from __future__ import annotations

import csv
import io
import zipfile
from random import Random
from xml.sax.saxutils import escape

import pyarrow.parquet as parquet

from rollbook.bronze.exports import NULL_MARKERS
from rollbook.plans.ingestion import scan_csv, scan_workbooks
from rollbook.sources.dataset import UPLOADS_DDL
from rollbook.sources.landing import read_landing_folder, with_content
from rollbook.sources.uploads import decode_uploads
from tests.support import data_dir, make_df, sort_rows, collect_sorted, utc

PARSE_ERROR_RECORDS = [(-1, None, "parse_error")]


def decoded(spark, files: dict[str, bytes | None]) -> dict[str, list[tuple]]:
    uploads_df = make_df(
        spark,
        UPLOADS_DDL,
        [(path, utc("2026-06-01"), data) for path, data in files.items()],
    )
    return group_by_file(decode_uploads(uploads_df))


def group_by_file(records_df) -> dict[str, list[tuple]]:
    grouped = {}
    for path, *record in collect_sorted(
        records_df, "source_file", "row_idx", "cells", "file_error"
    ):
        grouped.setdefault(path, []).append(tuple(record))
    return grouped


def as_records(lines: list[list[str]]) -> list[tuple]:
    width = len(lines[0])
    padded = ((line + [""] * width)[:width] for line in lines[1:])
    rows = [
        [None if cell in NULL_MARKERS else cell for cell in line] for line in padded
    ]
    return [
        (index, cells, None) for index, cells in enumerate([lines[0], *rows], start=-1)
    ]


def read_character_by_character(content: bytes | None) -> list[tuple]:
    if content is None:
        return [(-1, None, "download_error")]
    text = content.decode("utf-8", errors="replace").removeprefix(
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    )
    lines, state = [], "line start"
    for offset, character in enumerate(text):
        if state != "quoted" and text.startswith(("\n", "\r\n"), offset):
            state = "line start"
            continue
        if state == "line start":
            lines.append([""])
            state = "field start"
        if character == '"' and state in ("field start", "quoted"):
            state = "quoted" if state == "field start" else "closed"
        elif character == "," and state != "quoted":
            lines[-1].append("")
            state = "field start"
        else:
            lines[-1][-1] += character
            state = (
                "quoted"
                if state == "quoted" or (state, character) == ("closed", '"')
                else "plain"
            )
    if not lines or state == "quoted" or max(map(len, lines)) > len(lines[0]):
        return PARSE_ERROR_RECORDS
    return as_records(lines)


def test_fuzzed_csv_decoding_matches_reference_parser(spark):
    rng = Random(1)
    tokens = [
        b"a",
        b"a",
        b",",
        b'"',
        b'""',
        b"\n",
        b"\r\n",
        b"\r",
        b" ",
        b"NA",
        b"\xe9",
        b"\xef\xbb\xbf",
    ]
    tokens += ["é".encode(), "\N{LINE SEPARATOR}".encode(), b"\xf0\x9f\x99", b"\x00"]
    files = {
        f"{i}.csv": rng.choice([b"", b"a,b,c\n"])
        + b"".join(rng.choices(tokens, k=i % 14))
        for i in range(3000)
    }
    assert decoded(spark, files) == {
        path: read_character_by_character(data) for path, data in files.items()
    }


def test_csv_round_trip_with_long_cells_and_wide_rows(spark):
    lines = [
        ["a", "b,b", ""],
        ['say "hi"', "two\r\nlines", " x "],
        ['"\n' * 50_000, "é" * 200_000, "N/A"],
    ]
    sheets = {"long.CSV": lines, "wide.csv": [["x,y"] * 20_000] * 2}
    files = {}
    for path, sheet in sheets.items():
        buffer = io.StringIO()
        csv.writer(buffer).writerows(sheet)
        files[path] = buffer.getvalue().encode("utf-8-sig")
    assert decoded(spark, files) == {
        path: as_records(sheet) for path, sheet in sheets.items()
    }


def sample_uploads(*extensions: str) -> dict[str, bytes | None]:
    uploads = parquet.read_table(f"{data_dir('sf0.01')}/uploads.parquet").to_pylist()
    files = {upload["source_file"]: upload["content"] for upload in uploads}
    return {
        path: content
        for path, content in files.items()
        if path.lower().endswith(extensions)
    }


def test_sample_csv_decoding_matches_reference_parser(spark):
    expected = {
        path: read_character_by_character(data)
        for path, data in sample_uploads(".csv").items()
    }
    assert group_by_file(scan_csv(spark, data_dir("sf0.01"))) == expected


def workbook(rows_xml: str, shared_strings: str = "", properties: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, with a dummy sheet as sheet1.xml."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    relationships = {
        "worksheets/sheet1": "worksheet",
        "/xl/worksheets/sheet2": "worksheet",
    }
    relationships |= {"styles": "styles", "sharedStrings": "sharedStrings"}
    rels_xml = "".join(
        f'<Relationship Id="r{i}" Type="{rels_ns}/{rel_type}" Target="{target}.xml"/>'
        for i, (target, rel_type) in enumerate(relationships.items())
    )
    sheet_template = f"<worksheet {main_xmlns}><sheetData>{{}}</sheetData></worksheet>"
    parts = {
        "workbook.xml": f"""<workbook {main_xmlns} xmlns:r="{rels_ns}">{properties}
            <sheets><sheet name="Data" r:id="r1"/><sheet name="Decoy" r:id="r0"/></sheets></workbook>""",
        "_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
        "worksheets/sheet1.xml": sheet_template.format("<row><c><v>0</v></c></row>"),
        "worksheets/sheet2.xml": sheet_template.format(rows_xml),
        "sharedStrings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>",
        "styles.xml": f"""<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="m/d/yy h:mm"/>
            <numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>
            <xf/><xf numFmtId="164"/><xf numFmtId="14"/><xf numFmtId="165"/></cellXfs></styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def test_workbook_round_trip(spark):
    rng = Random(2)
    cell_values = ["", "", "N/A", " padded ", "a<b&c", "two\nlines", "🙂", "_x0092_"]
    sheets = {
        f"{i}.xlsx": [[*rng.choices(cell_values, k=i), "end"] for _ in range(5)]
        for i in range(30)
    }

    def render_cell(col_idx: int, text: str) -> str:
        col_letters = ("A" if col_idx >= 26 else "") + chr(ord("A") + col_idx % 26)
        return (
            f'<c r="{col_letters}1" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            if text
            else ""
        )

    files = {
        path: workbook(
            "".join(
                f"<row>{''.join(map(render_cell, range(99), line))}</row>"
                for line in lines
            )
        )
        for path, lines in sheets.items()
    }
    assert decoded(spark, files) == {
        path: as_records(lines) for path, lines in sheets.items()
    }


def test_decodes_workbook_with_rich_text_dates_numbers_gaps_and_extra_cells(spark):
    shared_strings = "<si><r><t>Start </t></r><r><t>time</t></r><rPh><t>hint</t></rPh></si><si><t>Score</t></si>"
    rows_xml = """<row r="1"><c r="A1" s="1"/></row>
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2"/></row>
        <row r="5"><c r="A5" s="1"><v>45838.99999999</v></c><c s="2"><v>45838.5</v></c>
            <c s="3"><v>3.50</v></c><c><v>9</v></c></row>
        <row r="6"><c r="E6"><v>9</v></c></row>"""
    files = {
        "a.xlsx": workbook(rows_xml, shared_strings),
        "b.XLSX": workbook(
            '<row><c s="2"><v>1</v></c></row>', properties='<workbookPr date1904="1"/>'
        ),
    }
    assert decoded(spark, files) == {
        "a.xlsx": as_records(
            [
                ["Start time", "", "Score"],
                ["2025-07-01 00:00:00", "2025-06-30 12:00:00", "3.50"],
                [],
            ]
        ),
        "b.XLSX": as_records([["1904-01-02 00:00:00"]]),
    }


def test_out_of_range_date_cell_keeps_raw_value(spark):
    xlsx = workbook(
        '<row><c s="2"><v>20250630</v></c><c s="2"><v>-1e9</v></c><c s="2"><v>2</v></c></row>'
    )
    assert decoded(spark, {"a.xlsx": xlsx}) == {
        "a.xlsx": as_records([["20250630", "-1e9", "1900-01-01 00:00:00"]])
    }


def test_large_sheet_preserves_row_order_across_batches(spark):
    xlsx = workbook("".join(f"<row><c><v>{i}</v></c></row>" for i in range(9000)))
    assert decoded(spark, {"a.xlsx": xlsx}) == {
        "a.xlsx": as_records([[str(i)] for i in range(9000)])
    }


def test_unreadable_workbook_yields_single_error_row(spark):
    valid_xlsx = workbook("<row><c><v>1</v></c></row>")
    files = {
        "cut_off.xlsx": valid_xlsx[:-30],
        "old.xls": b"\xd0\xcf\x11\xe0" + bytes(60),
        "no_bytes.xlsx": b"",
        "no_rows.xlsx": workbook(""),
        "bad_xml.xlsx": workbook("<row>"),
        "lost_string.xlsx": workbook('<row><c t="s"><v>5</v></c></row>'),
    }
    assert decoded(spark, {**files, "lost.xlsx": None}) == {
        **dict.fromkeys(files, PARSE_ERROR_RECORDS),
        "lost.xlsx": [(-1, None, "download_error")],
    }


def test_valid_sample_workbook_rows_match_header_width(spark):
    records = group_by_file(scan_workbooks(spark, data_dir("sf0.01")))
    files = sample_uploads(".xlsx", ".xls")
    assert records.keys() == files.keys()
    for path, content in files.items():
        indexes, rows, errors = zip(*records[path])
        assert indexes == tuple(range(-1, len(rows) - 1))
        assert (errors[0] is None) == zipfile.is_zipfile(io.BytesIO(content or b""))
        assert errors[0] or {len(cells) for cells in rows} == {len(rows[0])}


def test_source_file_is_relative_to_landing_root(spark, tmp_path):
    root = tmp_path / "landing zone"
    names = ["forms/2025-05/Law 100% é.csv", "top.csv", "_late/.hidden.csv"]
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(b"a\n")
    uploads_df = with_content(read_landing_folder(spark, f"{root}/"))
    assert collect_sorted(uploads_df, "source_file", "content") == sort_rows(
        (name, b"a\n") for name in names
    )


def test_file_deleted_after_listing_yields_download_error(spark, tmp_path):
    (tmp_path / "gone.csv").write_text("a")
    uploads_df = read_landing_folder(spark, str(tmp_path))
    (tmp_path / "gone.csv").unlink()
    assert group_by_file(decode_uploads(uploads_df)) == {
        "gone.csv": [(-1, None, "download_error")]
    }
