"""Build small workbooks from raw XML and read them independently of the production parser."""

import html
import io
import re
import zipfile
from datetime import datetime, timedelta

import numpy as np

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="rId{number}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for number, (rel_type, target) in enumerate(relationships, start=1)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{entries}</Relationships>'


def build_workbook(
    rows_xml, strings=(), formats=("dd/mm/yyyy",), from_1904=False, **part_overrides
):
    """Build a workbook with ``rows_xml`` in its first sheet, which is stored as sheet2.xml.

    Style n uses the n-th entry of ``formats``, counting from 1.
    """
    custom_formats_xml = "".join(
        f'<numFmt numFmtId="{164 + i}" formatCode="{html.escape(code)}"/>'
        for i, code in enumerate(formats)
        if isinstance(code, str)
    )
    format_ids = [
        0,
        *(164 + i if isinstance(code, str) else code for i, code in enumerate(formats)),
    ]
    styles_xml = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in format_ids)
    shared_strings_xml = "".join(f"<si>{item}</si>" for item in strings)
    sheet_template = (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{{}}</sheetData></worksheet>'
    )
    parts = {
        "_rels/.rels": _relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="b" sheetId="2" r:id="rId2"/>'
            '<sheet name="a" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("styles", "styles.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": sheet_template.format(
            '<row r="1"><c r="A1"><v>999</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": part_overrides.get(
            "sheet", sheet_template.format(rows_xml)
        ),
        "xl/styles.xml": (
            f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>{custom_formats_xml}</numFmts>'
            f"<cellXfs>{styles_xml}</cellXfs></styleSheet>"
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook_of(rows):
    """Build a workbook from rows of Python values, given as a list or a dict keyed by row number."""
    numbered_rows = rows.items() if isinstance(rows, dict) else enumerate(rows, start=1)
    return build_workbook(
        "".join(
            f'<row r="{row_no}">{"".join(map(_cell_xml, row))}</row>'
            for row_no, row in numbered_rows
        )
    )


def _cell_xml(value):
    if value is None:
        return "<c/>"
    if isinstance(value, str):
        return f'<c t="inlineStr"><is><t xml:space="preserve">{html.escape(value)}</t></is></c>'
    if isinstance(value, bool):
        return f'<c t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        return f'<c s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    return f"<c><v>{value}</v></c>"


def read_cells(content):
    """Return the first sheet as ``{(row_no, col_no): (type, text)}``, or None for a corrupt file."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    parts = {name: archive.read(name).decode() for name in archive.namelist()}
    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    sheet_file = re.search(
        rf'Id="{rel_id}"[^>]*/(\w+\.xml)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    date_format_ids = {
        "14",
        *re.findall(r'numFmtId="(\d+)" formatCode="dd/', parts["xl/styles.xml"]),
    }
    style_format_ids = re.findall(r'<xf numFmtId="(\d+)"', parts["xl/styles.xml"])
    from_1904 = 'date1904="1"' in parts["xl/workbook.xml"]
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    cells = {}
    sheet_xml = parts[f"xl/worksheets/{sheet_file}"]
    for row_no, row_xml in re.findall(r'<row r="(\d+)">(.*?)</row>', sheet_xml, re.S):
        col_no = 0
        for attrs_xml, inner_xml in re.findall(
            r"<c\b([^>]*?)(?:/>|>(.*?)</c>)", row_xml, re.S
        ):
            attrs = dict(re.findall(r'(\w+)="(\w+)"', attrs_xml))
            col_letters = attrs.get("r", "").rstrip("0123456789")[::-1]
            col_no = (
                sum((ord(c) - 64) * 26**i for i, c in enumerate(col_letters))
                or col_no + 1
            )
            raw_value = "".join(re.findall(r"<v>(.*?)</v>", inner_xml, re.S))
            if attrs.get("t") in ("s", "inlineStr"):
                string_xml = shared_strings[int(raw_value)] if raw_value else inner_xml
                text_runs = re.findall(r"<t\b[^>]*>(.*?)</t>", string_xml, re.S)
                parsed_cell = "s", html.unescape("".join(text_runs))
            elif not raw_value or attrs.get("t") == "e":
                continue
            elif attrs.get("t") == "str":
                parsed_cell = "s", html.unescape(raw_value)
            elif attrs.get("t") == "b":
                parsed_cell = "b", str(raw_value == "1").upper()
            elif style_format_ids[int(attrs.get("s", 0))] in date_format_ids:
                parsed_cell = "d", str(
                    epoch + timedelta(seconds=round(float(raw_value) * 86400))
                )
            else:
                parsed_cell = "n", np.format_float_positional(
                    float(raw_value), trim="-"
                )
            if parsed_cell[1]:
                cells[int(row_no), col_no] = parsed_cell
    return cells
