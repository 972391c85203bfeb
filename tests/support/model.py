"""Pure-Python, row-by-row reference implementation of sheet validation and the load modes."""

import re
from collections import defaultdict
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal

from tallyhouse.catalog import LOOKUPS, REPORTS
from tallyhouse.functions.values import MISSING_TOKENS
from tests.support.rows import table_rows
from tests.support.xlsx_files import read_cells

DATE_FORMAT_PATTERNS = {
    "M/d/yyyy HH:mm": (
        r"(?P<month>\d\d?)/(?P<day>\d\d?)/(?P<year>\d{4}) (?P<hour>\d\d):(?P<minute>\d\d)"
    ),
    "d/M/yyyy": r"(?P<day>\d\d?)/(?P<month>\d\d?)/(?P<year>\d{4})",
    "dd.MM.yy": r"(?P<day>\d\d)\.(?P<month>\d\d)\.(?P<year>\d\d)",
}


@dataclass
class Sheet:
    status: str
    last_row: int | None = None
    width: int | None = None
    rows: list = field(default_factory=list)


def parse_cell(text, dtype, date_formats=()):
    """Parse cell text as ``dtype``, returning None if it is invalid for that type."""
    if dtype == "string":
        return text
    if dtype == "bigint":
        return int(text) if re.fullmatch(r"-?[0-9]{1,18}", text) else None
    if dtype == "double":
        return float(text)
    if dtype == "boolean":
        return text == "TRUE"
    if dtype == "dec":
        if not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
            return None
        value = Decimal(text).quantize(
            Decimal("0.0001"), ROUND_HALF_UP, Context(prec=200)
        )
        return value if abs(value) < 10**16 else None
    try:
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d:\d\d)?", text, re.ASCII
        ):
            return datetime.fromisoformat(text)
        if re.fullmatch(r"\d\d?/\d\d?/\d{4}", text, re.ASCII):
            month, day, year = map(int, text.split("/"))
            return datetime(year, month, day)
    except ValueError:
        pass
    for date_format in date_formats:
        with suppress(ValueError):
            if match := re.fullmatch(DATE_FORMAT_PATTERNS[date_format], text, re.ASCII):
                fields = {
                    name: int(digits) for name, digits in match.groupdict().items()
                }
                fields["year"] += 0 if "yyyy" in date_format else 2000
                return datetime(**fields)
    return None


def read_sheet(cells, spec):
    """Parse and validate a sheet given as ``{(row_no, col_no): text}``."""
    if not cells:
        return Sheet("empty", 0, 0)
    sheet = Sheet("accepted", *(max(indices) for indices in zip(*cells)))
    if spec is None or sheet.width < len(spec.names):
        sheet.status = "narrow" if spec else "unknown"
        return sheet
    missing_tokens = {*MISSING_TOKENS, *spec.missing_tokens}
    for row_no in range(spec.header_rows + 1, sheet.last_row - spec.footer_rows + 1):
        texts = [
            cells.get((row_no, col_no)) for col_no in range(1, len(spec.names) + 1)
        ]
        texts = [None if text in missing_tokens else text for text in texts]
        if not any(texts) or (spec.cleanup.total_column and texts[0] == "Tổng cộng"):
            continue
        row = {}
        for text, (name, dtype) in zip(texts, spec.types.items()):
            row[name] = text and parse_cell(text, dtype.value, spec.date_spellings)
            if text and row[name] is None and name not in spec.cleanup.lenient_columns:
                sheet.status = "misfit"
        sheet.rows.append(row)
    return sheet


def read_workbook(content, spec):
    cells = read_cells(content)
    if cells is None:
        return Sheet("unreadable")
    return read_sheet({position: text for position, (_, text) in cells.items()}, spec)


def read_raw_files(data_dir):
    return [file for file in table_rows(data_dir, "workbooks") if file["area"] == "raw"]


def get_report_files(files, spec):
    """Return a report's files in batch order: by modification time, then path."""
    report_files = [file for file in files if file["file_name"] == spec.file_name]
    return sorted(report_files, key=lambda file: (file["modified_at"], file["path"]))


def read_report_sheets(files, spec):
    return [
        read_workbook(file["content"], spec) for file in get_report_files(files, spec)
    ]


def read_backlog_runs(data_dir, spec):
    """Return a report's backlog as ``{run_at: sheets}``, ordered by run time and sheet ID."""
    cells_by_sheet = defaultdict(dict)
    for row in table_rows(data_dir, "sheet_rows"):
        if row["report"] == spec.report:
            row_cells = enumerate(row["cells"], start=1)
            sheet_cells = cells_by_sheet[row["run_at"], row["sheet_id"]]
            sheet_cells.update(
                {(row["row_no"], col_no): text for col_no, text in row_cells if text}
            )
    runs = defaultdict(list)
    for run_at, sheet_id in sorted(cells_by_sheet):
        runs[run_at].append(read_sheet(cells_by_sheet[run_at, sheet_id], spec))
    return runs


def get_staged_file_name(download):
    return download["rename_to"] or download["src_path"].split("/")[-1]


def simulate_staging(data_dir):
    """Return the raw files that staging does not overwrite, and the staged files."""
    files_by_path = {file["path"]: file for file in table_rows(data_dir, "workbooks")}
    staged = {}
    for download in sorted(
        table_rows(data_dir, "downloads"), key=lambda download: download["seq"]
    ):
        if download["src_path"] in files_by_path:
            destination = {
                "book_id": download["book_id"],
                "file_name": get_staged_file_name(download),
            }
            staged[tuple(destination.values())] = (
                files_by_path[download["src_path"]] | destination
            )
    unchanged = [
        f
        for f in read_raw_files(data_dir)
        if (f["book_id"], f["file_name"]) not in staged
    ]
    return unchanged, list(staged.values())


def simulate_backlog_replay(data_dir):
    """Replay the backlog runs in order and return the resulting tables and load log."""
    tables, load_log = {}, []
    for spec in REPORTS:
        table = tables[spec.report] = Table.stored(data_dir, spec)
        sheets_by_run = read_backlog_runs(data_dir, spec)
        for run_at in sorted(
            {row["run_at"] for row in table_rows(data_dir, "sheet_rows")}
        ):
            log_entry = table.load(sheets_by_run[run_at], spec, run_at)
            load_log.append({"run_at": run_at, "report": spec.report} | log_entry)
    return tables, load_log


class Table:
    """In-memory model of a warehouse table, stored as a list of dicts."""

    def __init__(self, column_names, rows):
        self.names = column_names
        self.rows = [{name: row[name] for name in column_names} for row in rows]

    @classmethod
    def stored(cls, data_dir, spec):
        rows = table_rows(data_dir, "dim_lookups" if spec in LOOKUPS else spec.report)
        report_rows = [
            row for row in rows if row.get("report", spec.report) == spec.report
        ]
        return cls(spec.table_schema.names, report_rows)

    def load(self, sheets, spec, load_time):
        """Load the sheets as a single batch and return its load log entry."""
        accepted = [sheet for sheet in sheets if sheet.status == "accepted"]
        log_entry = {
            "status": "loaded",
            "sheets": len(sheets),
            "rejected": len(sheets) - len(accepted),
        }
        log_entry |= dict.fromkeys(("rows_read", "inserted", "updated", "lost"), 0)
        rows_by_key = defaultdict(list)
        for row in self.rows:
            rows_by_key[tuple(row[name] for name in spec.keys)].append(row)
        has_duplicate_keys = any(
            len(rows) > 1 and None not in key for key, rows in rows_by_key.items()
        )
        if not sheets:
            log_entry["status"] = "skipped"
        elif not accepted or {
            "truncate": log_entry["rejected"],
            "conflict": has_duplicate_keys,
        }.get(spec.mode):
            log_entry["status"] = "failed"
        else:
            if spec.mode == "truncate":
                self.rows, rows_by_key = [], {}
            for row in (row for sheet in accepted for row in sheet.rows):
                self._apply(row, spec, load_time, rows_by_key, log_entry)
        return log_entry | {"rows_after": len(self.rows)}

    def _apply(self, row, spec, load_time, rows_by_key, log_entry):
        key = tuple(row[name] for name in spec.keys)
        log_entry["rows_read"] += 1
        if key not in rows_by_key or (spec.mode == "conflict" and None in key):
            log_entry["inserted"] += 1
            self.rows.append(dict.fromkeys(self.names) | row)
            if spec.mode == "conflict":
                rows_by_key[key] = [self.rows[-1]]
            return
        log_entry["updated"] += 1
        if None in key:
            log_entry["lost"] += 1
            return
        for existing_row in rows_by_key[key]:
            existing_row.update(
                row | ({"updated_at": load_time} if spec.stamped else {})
            )
