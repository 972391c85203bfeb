"""Load specifications that define how each export is loaded into its target table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from tallyhouse.functions.values import CellType, date_format_to_regex

UPSERT = "upsert"
CONFLICT = "conflict"
TRUNCATE = "truncate"
MODES = (UPSERT, CONFLICT, TRUNCATE)

# Audit column holding each row's last update time in tables with ``stamped=True``.
UPDATED_AT_COLUMN = "updated_at"

# Columns that identify the source of each row. Batches are ordered by these columns.
LINEAGE_COLUMNS = ("run_at", "sheet_id", "row_no")

# The label ("total") that marks subtotal and total rows in the exports.
TOTAL_MARKER = "Tổng cộng"

Hook = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CleanupRules:
    """Report-specific cleanup applied in addition to header and footer removal.

    Attributes:
        total_column: rows with the total marker in this column are dropped before casting.
        lenient_columns: columns where invalid values become null instead of rejecting the sheet.
        hook: final transformation, applied after casting. It must preserve all columns, including
            ``LINEAGE_COLUMNS``.
    """

    total_column: str | None = None
    lenient_columns: tuple[str, ...] = ()
    hook: Hook | None = None


NAMED_CLEANUPS = {
    "stock_in": CleanupRules(
        total_column="bank_code",
        lenient_columns=(
            "order_date",
            "expected_deliver_date",
            "payment_due_date",
            "storage_due_date",
        ),
    ),
    "stock_out": CleanupRules(total_column="order_date"),
}


@dataclass(frozen=True)
class LoadSpec:
    """Configuration for loading a report into its target table, validated on construction.

    Attributes:
        report: the load name used in logs, and the table name unless ``table`` is set.
        file_name: the exact file name of the report's workbooks.
        columns: the sheet's leading columns in order, as a name-to-type mapping or a list of
            names. Untyped columns use the table's type, falling back to inference from the cells.
        header_rows, footer_rows: the number of rows to skip at the top and bottom of each sheet.
        mode: ``upsert``, ``conflict`` or ``truncate``; see :mod:`tallyhouse.operators.merge`.
        keys: the merge key columns for the ``upsert`` and ``conflict`` modes.
        stamped: whether to set ``updated_at`` to the load time on updated rows.
        preprocess: a :class:`CleanupRules` instance, a key of ``NAMED_CLEANUPS``, or a hook.
        day_first: whether to parse ``3/4/2024`` as 3 April rather than 4 March.
        profiled: whether the load reports the longest value of each text column.
        date_spellings: additional date formats, such as ``dd.MM.yy`` or ``M/d/yyyy HH:mm``.
        missing_tokens: additional strings to treat as null, matched exactly in every column.
    """

    report: str
    file_name: str
    columns: Mapping[str, CellType | None] | Sequence[str]
    header_rows: int = 0
    footer_rows: int = 0
    mode: str = UPSERT
    keys: Sequence[str] = ()
    stamped: bool = False
    preprocess: CleanupRules | str | Hook | None = None
    day_first: bool = False
    profiled: bool = False
    table: str | None = None
    date_spellings: Sequence[str] = ()
    missing_tokens: Sequence[str] = ()

    def __post_init__(self) -> None:
        if errors := self._problems():
            raise ValueError(f"load spec {self.report!r}: {'; '.join(errors)}")

    def _problems(self) -> list[str]:
        if isinstance(self.preprocess, str) and self.preprocess not in NAMED_CLEANUPS:
            return [
                f"unknown preprocess {self.preprocess!r}, expected {sorted(NAMED_CLEANUPS)}"
            ]
        errors = []
        lowercase_names = [name.lower() for name in self.names]
        referenced_columns = {
            *self.keys,
            *self.cleanup.lenient_columns,
            self.cleanup.total_column,
        } - {None}
        if self.mode not in MODES:
            errors.append(f"unknown mode {self.mode!r}, expected {list(MODES)}")
        elif self.mode != TRUNCATE and not self.keys:
            errors.append(f"mode {self.mode!r} needs key columns")
        if min(self.header_rows, self.footer_rows) < 0:
            errors.append("header and footer rows cannot be negative")
        if not lowercase_names or len(set(lowercase_names)) < len(lowercase_names):
            errors.append("columns must be given, each name once")
        if reserved_names := [
            name
            for name in lowercase_names
            if name in (*LINEAGE_COLUMNS, UPDATED_AT_COLUMN) or name[:1] == "_"
        ]:
            errors.append(f"column names {reserved_names} are reserved")
        if unknown_columns := sorted(referenced_columns - set(self.names)):
            errors.append(f"{unknown_columns} are not among the columns")
        if not all(
            cell_type is None or isinstance(cell_type, CellType)
            for cell_type in self.types.values()
        ):
            errors.append("column types must be CellType members")
        if isinstance(self.missing_tokens, str) or isinstance(self.date_spellings, str):
            return [*errors, "date spellings and missing tokens must be lists of texts"]
        for date_format in self.date_spellings:
            try:
                date_format_to_regex(date_format)
            except ValueError as error:
                errors.append(str(error))
        return errors

    @property
    def table_name(self) -> str:
        return self.table or self.report

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def types(self) -> dict[str, CellType | None]:
        if isinstance(self.columns, Mapping):
            return dict(self.columns)
        return dict.fromkeys(self.columns)

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, cell_type in self.types.items() if cell_type is CellType.TEXT
        ]

    @property
    def value_columns(self) -> list[str]:
        """The non-key columns."""
        return [name for name in self.names if name not in self.keys]

    @property
    def cleanup(self) -> CleanupRules:
        if isinstance(self.preprocess, CleanupRules):
            return self.preprocess
        if isinstance(self.preprocess, str):
            return NAMED_CLEANUPS[self.preprocess]
        return CleanupRules(hook=self.preprocess)

    @property
    def table_schema(self) -> StructType:
        """The target table schema. Requires every column to have a declared type."""
        fields = [
            StructField(name, cell_type.spark_type)
            for name, cell_type in self.types.items()
        ]
        if self.stamped:
            fields.append(StructField(UPDATED_AT_COLUMN, TimestampNTZType()))
        return StructType(fields)


def require_distinct(specs: Sequence[LoadSpec], attribute: str) -> None:
    """Raise ``ValueError`` if ``attribute`` (``report`` or ``table_name``) has duplicate values."""
    counts = Counter(getattr(spec, attribute) for spec in specs)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"several load specs have the {attribute} {duplicates}")
