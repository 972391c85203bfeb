"""Generate small input tables in which nearly every row is an edge case.

All data is synthetic, including the tokens, login codes and corrupt files.
"""

import base64
import random
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.catalog import LOOKUPS, REPORTS
from tallyhouse.sources.tables import SCHEMAS
from tests.support.xlsx_files import workbook_of

# 02:30 on this date falls in the DST gap in New York, the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)

CODES = [
    "A1",
    "A1",
    "A1",
    "A1 ",
    "a1",
    "B2",
    "B2",
    "C3",
    "ế4",
    "e\u0302\u03014",
    "𝐀5",
    "～6",
    None,
]
TEXTS = [
    "x",
    "Kho Đầu",
    " ",
    "na",
    "0090",
    'it\'s "q" \\',
    "two\nlines",
    "📦",
    "y" * 300,
    None,
]
PHONES = ["090-1", "0901", "(090) 2", "0902", "0903", "000", "n/a ", "１２", None, None]
STORED_VALUES_BY_TYPE = {
    "bigint": [1, 1, 2, 3, 4, 5, 6, None],
    "dec": [
        *map(Decimal, ("0", "-2.5", "1", "7", "0.0005", "0.0999", "123456.7891")),
        None,
    ],
    "ts": [
        *(
            datetime(2023, *month_day)
            for month_day in ((3, 1), (10, 2), (10, 3), (12, 1), (12, 2))
        ),
        *(
            datetime(2023, 3, 1, 0, 0, 0, 1),
            datetime(2024, 1, 1, 9),
            DST_GAP_TIMESTAMP,
            None,
        ),
    ],
}
EXPORTED_VALUES_BY_TYPE = {
    "bigint": [1, 2, 2, 3, "4", "-0", "007", 8, 8, "NA", None],
    "dec": [
        0,
        1,
        7,
        -2.5,
        "0.00005",
        "-0.00005",
        "0.000049",
        "0012.50",
        1e-7,
        "#N/A",
        None,
    ],
    "ts": [
        DST_GAP_TIMESTAMP,
        "2024-02-29",
        "2023-01-02T03:04:05",
        "3/4/2024",
        "0001-01-01",
        "null",
        None,
    ],
}
INVALID_VALUES_BY_TYPE = {
    "bigint": [1.5, " 1", "1234567890123456789", "１", "1\n"],
    "dec": ["1,5", "1e3", ".5", "9999999999999999.99995", " ", "+1", True],
    "ts": [
        45292,
        "31/02/2024",
        "13/4/2024",
        "2023-02-29",
        "0000-01-01",
        "2024-1-2",
        "2024-01-02 ",
    ],
}
NEAR_MISS_FOOTER_MARKERS = [
    "tổng cộng",
    "Tổng cộng ",
    unicodedata.normalize("NFD", "Tổng cộng"),
]
FAULT_TYPES = ["none"] * 7 + [
    "misfit",
    "narrow",
    "empty",
    "no_footer",
    "swapped",
    "only_header",
]

URLS = [
    "/api/a",
    "/api/a",
    "/api/a?p=1",
    "/api/tìm?q=/x?y",
    "/API/a",
    "/apis/",
    "/in?to=/api/",
]
BODIES = [
    *(
        '{"access_token":"made-up-1"}',
        '{"access\\u005ftoken":null}',
        '{"a":{"access_token":1}}',
    ),
    *(
        '["access_token"]',
        '"access_token"',
        '{"k":1,"k":"1"}',
        '{"k":"[1]","":null,"\\"":{}}',
    ),
    ' {"rows":[{"n":1.5},{"n":2}],"ok":true}\n',
    *("{}", "[]", "[[1],2]", "-1.5e3", "null", "false"),
    *("", " ", None, "{'a':1}", '{"a":1,}', '{"a":1} x'),
    *("1]", '1,"2"', "NaN", "01", '{"a":', "<p>"),
]
MAIL_TEXTS = [
    "code 012345.",
    "1234567 then 654321",
    "mã123456",
    "_123456",
    "１２３４５６",
    "",
    "no",
]


def write_tables(output_dir, empty=False, seed=1):
    generator = _TestDataGenerator(random.Random(seed))
    workbooks = generator.workbooks()
    tables = {
        "workbooks": workbooks,
        "sheet_rows": generator.sheet_rows(),
        "downloads": generator.downloads([file["path"] for file in workbooks]),
        "http_events": generator.http_events(),
        "mail_messages": generator.mail_messages(),
        "dim_lookups": [
            row | {"report": spec.report}
            for spec in LOOKUPS
            for row in generator.stored(spec)
        ],
        **{
            spec.report: generator.stored(spec)
            for spec in REPORTS
            if spec not in LOOKUPS
        },
    }
    for name, rows in tables.items():
        generator.random.shuffle(rows)
        table = pa.Table.from_pylist(
            [] if empty else rows, _to_arrow_schema(SCHEMAS[name])
        )
        pq.write_table(table, output_dir / f"{name}.parquet")


def _to_arrow_schema(schema):
    if not isinstance(schema, str):
        return to_arrow_schema(schema)
    arrow_types = {
        "bigint": "int64",
        "int": "int32",
        "boolean": "bool",
        "timestamp_ntz": "timestamp[us]",
    }
    arrow_types["array<string>"] = pa.list_(pa.string())
    columns = (column.split() for column in schema.split(", "))
    return pa.schema([(name, arrow_types.get(dtype, dtype)) for name, dtype in columns])


def _to_cell_text_and_type(value):
    if value is None or isinstance(value, str):
        return value, "s" if value else None
    if isinstance(value, bool):
        return str(value).upper(), "b"
    return (
        (str(value), "d")
        if isinstance(value, datetime)
        else (f"{Decimal(str(value)):f}", "n")
    )


class _TestDataGenerator:
    def __init__(self, source):
        self.random = source
        self.pick = source.choice

    def value(self, column_name, dtype, values_by_type):
        if dtype.value != "string":
            return self.pick(values_by_type[dtype.value])
        if column_name.endswith("_number"):
            return self.pick(PHONES + [None] * 20)
        if column_name in ("order_id", "sale_contract"):
            return self.pick(["M1", "M1", "M2", None])
        is_code = column_name.endswith(("_code", "_unit", "storage_name", "group_name"))
        return self.pick(CODES if is_code else TEXTS)

    def stored(self, spec):
        row_count = {"stock_in": 80, "stock_out": 60, "stock_remaining": 30}.get(
            spec.report, 8
        )
        rows = [
            {
                name: self.value(name, dtype, STORED_VALUES_BY_TYPE)
                for name, dtype in spec.types.items()
            }
            | (
                {"updated_at": self.pick(STORED_VALUES_BY_TYPE["ts"])}
                if spec.stamped
                else {}
            )
            for _ in range(row_count)
        ]
        if spec.mode == "conflict":
            return list({row[spec.keys[0]]: row for row in rows}.values())
        return rows + rows[:2]

    def sheet(self, spec, fault):
        """Generate a sheet with the given fault, as ``{row_no: values}``."""
        width = len(spec.names)
        dtypes = list(spec.types.values())
        headers = [name.title() for name in spec.names]
        if fault == "swapped":
            headers[:2] = headers[1], None
        rows = [["Banner"]] * (spec.header_rows - 1) + [headers]
        for _ in range(0 if fault == "only_header" else self.random.randint(2, 12)):
            row = [
                self.value(name, dtype, EXPORTED_VALUES_BY_TYPE)
                for name, dtype in spec.types.items()
            ]
            if spec.report == "stock_in":
                row[0] = self.pick([row[0]] * 9 + NEAR_MISS_FOOTER_MARKERS)
                row[9] = self.pick([row[9]] * 9 + INVALID_VALUES_BY_TYPE["ts"])
            edge_case_rows = [
                [],
                ["N/A", ""],
                [None] * width + ["aside"],
                row[:2],
                row + ["extra"],
            ]
            if spec.cleanup.total_column:
                edge_case_rows += [["Tổng cộng", None, *row[2:]]] * 2
            rows.append(self.pick([row] * 15 + edge_case_rows))
        if fault == "misfit":
            col_index = self.pick(
                [i for i, dtype in enumerate(dtypes) if dtype.value != "string"] or [0]
            )
            rows.append(
                [None] * col_index
                + [
                    self.pick(
                        INVALID_VALUES_BY_TYPE.get(dtypes[col_index].value, TEXTS)
                    )
                ]
            )
        if fault not in ("no_footer", "only_header"):
            rows += [self.pick([["Rows: many"], ["Tổng cộng"]])] * spec.footer_rows
        rows.append([None, ""])
        max_columns = {"narrow": width - 1, "empty": 0}.get(fault)
        return {
            row_no: row[:max_columns] for row_no, row in enumerate(rows, start=1) if row
        }

    def fault(self, spec):
        """Pick a fault to inject. Snapshots get fewer, since one rejected sheet fails the load."""
        return self.pick(
            FAULT_TYPES + ["none"] * (15 if spec.mode == "truncate" else 0)
        )

    def sheet_rows(self):
        rows, sheet_ids = [], count(500, -1)
        for day, spec in ((day, spec) for day in range(4) for spec in REPORTS):
            for _ in range(self.pick([0, 1, 1, 2, 3])):
                sheet = {
                    "sheet_id": next(sheet_ids),
                    "run_at": DST_GAP_TIMESTAMP + timedelta(days=day - 1),
                }
                sheet["report"] = self.pick([spec.report] * 20 + [spec.report.upper()])
                for row_no, values in self.sheet(spec, self.fault(spec)).items():
                    cells = [_to_cell_text_and_type(value) for value in values]
                    texts = [text for text, _ in cells]
                    cell_types = [cell_type for _, cell_type in cells]
                    cell_types = self.pick([cell_types] * 30 + [[]])
                    rows.append(
                        sheet | {"row_no": row_no, "cells": texts, "kinds": cell_types}
                    )
        return rows

    def workbooks(self):
        files = []
        for book_id, spec in (
            (book_id, spec) for book_id in range(8, 14) for spec in REPORTS
        ):
            content = workbook_of(self.sheet(spec, self.fault(spec)))
            area, file_name = self.pick(
                [("raw", spec.file_name)] * 8
                + [("raw", f"_{spec.file_name.upper()}")]
                + [("download", f"Bảng {spec.report}+%.xlsx")]
                + [("download", spec.file_name)]
            )
            if spec.mode != "truncate":
                content = self.pick([content] * 15 + [b"", b"<html>", content[:-40]])
            files.append(
                {
                    "path": f"{area}/book_{book_id}/{file_name}",
                    "area": area,
                    "book_id": book_id,
                    "file_name": file_name,
                    "modified_at": DST_GAP_TIMESTAMP
                    + timedelta(microseconds=self.pick([0, 0, 1, 10**9])),
                    "content": content,
                }
            )
        return files

    def downloads(self, paths):
        source_paths = self.random.sample(paths, 12) + [
            "download/gone.xlsx",
            "gone",
            "",
            None,
        ]
        target_names = (
            [spec.file_name for spec in REPORTS[:8]] + ["../up.xlsx"] + ["", None] * 6
        )
        return [
            {
                "seq": seq,
                "run_id": self.pick(range(8)),
                "book_id": self.pick([8, 9, 10, 99]),
                "finished_at": DST_GAP_TIMESTAMP,
                "label": self.pick(
                    ["Tổng cộng (kho)", NEAR_MISS_FOOTER_MARKERS[2], "a_𝐀½ 📦", ""]
                ),
                "url": self.pick(URLS),
                "export_index": self.pick([0, 1]),
                "attempt": self.pick([1, 1, 2]),
                "suggested_name": self.pick(["Bảng.xlsx", "", None]),
                "rename_to": self.pick(target_names),
                "src_path": self.pick(source_paths),
            }
            for seq in range(60)
        ]

    def http_events(self):
        events = [
            {
                "event_id": event_id,
                "run_id": self.pick([1, 1, 2]),
                "kind": self.pick(["request"] * 4 + ["response"] * 8 + ["Response"]),
                "ts": DST_GAP_TIMESTAMP
                + timedelta(seconds=self.pick([0, 1e-6, 0.12, 100, -10_000])),
                "method": self.pick(["GET", None]),
                "url": self.pick(URLS),
                "payload": self.pick([*TEXTS, "", "a\r\nb"]),
                "status": self.pick([200, 399, 400, 499, 500, None]),
                "body": BODIES[event_id % len(BODIES)],
            }
            for event_id in range(10 * len(BODIES))
        ]
        return events + events[:30]

    def mail_messages(self):
        def generate_raw_message():
            body = self.pick(MAIL_TEXTS).encode()
            plain = b"Subject: 999999\r\n\r\n" + body
            encoded = b"Content-Transfer-Encoding: base64\r\n\r\n" + base64.b64encode(
                body
            )
            return self.pick([plain, encoded, b"", b"\xff\x00"])

        return [
            {
                "mailbox": mailbox,
                "seq": seq,
                "received_at": DST_GAP_TIMESTAMP - timedelta(days=seq),
                "seen": mailbox == "read" or self.pick([False, False, True]),
                "raw": generate_raw_message(),
            }
            for mailbox in ("a", "A", "a ", "b", "read")
            for seq in self.random.sample(range(50), self.random.randint(1, 9))
        ]
