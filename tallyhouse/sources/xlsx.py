"""Executor-side XLSX parser that converts a workbook's bytes into rows of strings."""

from __future__ import annotations

import io
import math
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, lru_cache, partial
from string import ascii_letters, digits
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

# Large sheets are split across tasks in stripes of this many rows.
STRIPE_ROWS = 4096

_CHUNK_BYTES = 1 << 17
_MAX_COLUMNS = 16384

# IDs of the built-in date and time number formats (ECMA-376, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_ROW_START_PATTERN = re.compile(rb'<(?:\w+:)?row r="(\d+)"')


def read_first_sheet_rows(
    content: bytes, share: int = 0, shares: int = 1
) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
    """Yield ``(row_no, values, kinds)`` for each non-empty row in split ``share`` of ``shares``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_part = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_part))
        links = _read_relationships(archive, workbook_part)
        sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_part = links[
            {key.rpartition("}")[2]: value for key, value in sheet.items()}["id"]
        ]
        decoder = _CellDecoder(archive, workbook, links)

        def is_in_split(row_no: int) -> bool:
            return row_no // STRIPE_ROWS % shares == share

        chunks = _read_chunks(archive, sheet_part)
        if shares > 1:
            chunks = _skip_rows_outside_split(chunks, is_in_split)
        row_no = 0
        for row in _iter_child_elements(chunks, "*/{*}sheetData"):
            row_no = int(row.get("r") or _get_row_number_from_cells(row) or row_no + 1)
            if is_in_split(row_no):
                values, kinds = decoder.row(row)
                if values:
                    yield row_no, values, kinds


class _CellDecoder:
    """Decode cells to strings using a workbook's shared strings, date styles and epoch."""

    def __init__(
        self, archive: zipfile.ZipFile, workbook: Element, links: dict[str, str]
    ) -> None:
        namespace = workbook.tag.removesuffix("workbook")
        self._v, self._is, self._t, self._r = (
            namespace + tag for tag in ("v", "is", "t", "r")
        )
        properties = workbook.find("{*}workbookPr")
        from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date = lru_cache(4096)(partial(_format_serial_date, from_1904))
        self._position = cache(_parse_column_index)
        self._strings, self._date_styles = [], set()
        if "sharedStrings" in links:
            items = _iter_child_elements(
                _read_chunks(archive, links["sharedStrings"]), "*"
            )
            self._strings = [self._text(item) for item in items]
        if "styles" in links:
            self._date_styles = _date_styles(
                ElementTree.fromstring(archive.read(links["styles"]))
            )

    def row(self, row: Element) -> tuple[list[str | None], list[str | None]]:
        """Return a row's values and type codes, from column A to the last non-empty cell."""
        values, kinds, column_index = {}, {}, -1
        for cell in row:
            address = cell.get("r")
            column_index = (
                self._position(address.rstrip(digits)) if address else column_index + 1
            )
            text, kind = self._cell(cell)
            if text:
                values[column_index], kinds[column_index] = text, kind
        column_indices = range(max(values, default=-1) + 1)
        return list(map(values.get, column_indices)), list(
            map(kinds.get, column_indices)
        )

    def _cell(self, cell: Element) -> tuple[str | None, str | None]:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._is)
            return (None, None) if item is None else (self._text(item), "s")
        raw_value = cell.findtext(self._v)
        if not raw_value or cell_type == "e":
            return None, None
        if cell_type == "s":
            return self._strings[int(raw_value)], "s"
        if cell_type == "n":
            if cell.get("s", "0") in self._date_styles:
                return self._date(raw_value), "d"
            return _format_number(raw_value), "n"
        if cell_type == "b":
            return ("TRUE" if raw_value.strip() in ("1", "true") else "FALSE"), "b"
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value).replace(
                tzinfo=None
            ) + timedelta(seconds=0.5)
            return timestamp.isoformat(" ", "seconds"), "d"
        return _unescape_control_characters(raw_value), "s"

    def _text(self, item: Element) -> str:
        """Return the plain text or concatenated rich-text runs, excluding phonetic hints."""
        text = item.findtext(self._t, "")
        for run in item.findall(self._r):
            text += run.findtext(self._t, "")
        return _unescape_control_characters(text) if "_x" in text else text


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    relationships_xml = archive.read(posixpath.join(folder, "_rels", name + ".rels"))
    links = {}
    for link in ElementTree.fromstring(relationships_xml):
        target = posixpath.normpath(
            posixpath.join("/", folder, link.get("Target"))
        ).lstrip("/")
        links[link.get("Id")] = links[posixpath.basename(link.get("Type"))] = target
    return links


def _read_chunks(archive: zipfile.ZipFile, part: str) -> Iterator[bytes]:
    with archive.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            yield chunk


def _iter_child_elements(chunks: Iterable[bytes], path: str) -> Iterator[Element]:
    """Stream the children of the element at ``path``, buffering only one chunk at a time."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    for chunk in chunks:
        parser.feed(chunk)
        for parent in document.findall(path):
            yield from parent[:-1]
            del parent[:-1]
    parser.close()
    for parent in document.findall(path):
        yield from parent


def _skip_rows_outside_split(
    chunks: Iterable[bytes], is_in_split: Callable[[int], bool]
) -> Iterator[bytes]:
    """Drop runs of complete rows that belong to other splits to avoid parsing them."""
    is_safe_to_skip = True
    for chunk in chunks:
        is_safe_to_skip = is_safe_to_skip and b"<!" not in chunk
        row_starts = list(_ROW_START_PATTERN.finditer(chunk)) if is_safe_to_skip else []
        if row_starts and not any(is_in_split(int(match[1])) for match in row_starts):
            chunk = chunk[: row_starts[0].start()] + chunk[row_starts[-1].start() :]
        yield chunk


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of date-formatted styles, as strings matching a cell's ``s`` attribute."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        symbols = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).partition(";")[0]
        is_date[int(custom_format.get("numFmtId"))] = not set("dmyhs").isdisjoint(
            symbols.lower()
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _get_row_number_from_cells(row: Element) -> str | None:
    """Return the row number from the row's first cell address, if any."""
    addresses = (cell.get("r") for cell in row)
    return next(
        (address.lstrip(ascii_letters) for address in addresses if address), None
    )


def _parse_column_index(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + (ord(letter) & 31)
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"no such column: {letters}")
    return number - 1


def _unescape_control_characters(text: str) -> str:
    """Unescape control characters that XML cannot represent, such as ``_x000D_``."""
    return _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str) -> str | None:
    """Return the shortest decimal without an exponent that round-trips to the same double."""
    if len(raw_value) < 16 and raw_value.isdigit() and raw_value[0] != "0":
        return raw_value
    number = float(raw_value)
    if not math.isfinite(number):
        return None
    text = repr(number or 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def _format_serial_date(from_1904: bool, raw_value: str) -> str | None:
    """Format an Excel serial date as a timestamp, or return None (empty cell) if out of range."""
    days = float(raw_value)
    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        datetime(1904, 1, 1)
        if from_1904
        else datetime(1899, 12, 31 if 0 <= days < 60 else 30)
    )
    try:
        return (epoch + timedelta(0, math.floor(days * 86400 + 0.5))).isoformat(" ")
    except (OverflowError, ValueError):
        return None
