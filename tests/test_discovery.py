"""Layout and schema inference for unknown sheets and JSON bodies. All tokens are fake test data."""

import json
from datetime import date, datetime
from decimal import Decimal

from tallyhouse.catalog import REPORTS
from tallyhouse.jobs.sheets.workbooks import infer_report_layout
from tallyhouse.jobs.traffic.bodies import api_bodies_to_tables, read_endpoint_table
from tallyhouse.operators.layout import infer_layouts, spec_from_layout
from tallyhouse.scratch import ScratchDir
from tallyhouse.sources.tables import read_workbooks
from tallyhouse.sources.workbooks import scan_workbooks
from tests.support import model
from tests.support.rows import assert_same_rows, collect_rows, create_df, table_rows
from tests.support.xlsx_files import workbook_of


def test_inferred_layout_converts_to_valid_spec(spark):
    lines = [
        [
            n,
            f"order {n // 3}",
            f"good {n % 3}",
            n / 4,
            datetime(2024, 1, 1),
            f"090{n % 2}",
        ]
        for n in range(12)
    ]
    header = ["No.", "Số đơn", "Good", "Unit price (đ)", "Date", "Date"]
    total = ["Tổng cộng", None, None, 9.5]
    sheets = {
        "report": [
            ["Purchases"],
            [],
            header,
            *lines[:6],
            total,
            *lines[6:],
            total,
            ["Signed"],
        ],
        "bare": [[1, 2], [1, 2]],
    }
    files_df = create_df(
        spark, sheet_id=list(sheets), content=list(map(workbook_of, sheets.values()))
    )

    layouts = infer_layouts(scan_workbooks(files_df), ScratchDir(spark)).collect()

    bare, report = (spec_from_layout(row, "t", "t.xlsx") for row in sorted(layouts))
    assert (report.header_rows, report.footer_rows, report.cleanup.total_column) == (
        3,
        1,
        "no",
    )
    assert {name: cell_type.value for name, cell_type in report.types.items()} == {
        "no": "bigint",
        "số_đơn": "string",
        "good": "string",
        "unit_price_đ": "dec",
        "date": "ts",
        "date_6": "string",
    }
    assert report.keys == ("số_đơn", "good")
    assert (bare.header_rows, bare.footer_rows, bare.mode) == (0, 0, "truncate")


def test_inferred_layouts_match_known_report_specs(spark, sample_dir):
    specs = {spec.file_name: spec for spec in REPORTS}
    matches = {"header": [], "footer": [], "name": [], "type": []}
    for row in collect_rows(infer_report_layout(spark, sample_dir)):
        spec = specs.get(row["path"].split("/")[-1])
        if spec and row["col_no"] <= len(spec.names):
            name, cell_type = list(spec.types.items())[row["col_no"] - 1]
            matches["header"].append(row["header_rows"] == spec.header_rows)
            matches["footer"].append(row["footer_rows"] == spec.footer_rows)
            matches["name"].append(row["column_name"] == name)
            matches["type"].append(row["column_type"] == cell_type.value)
    accuracy = {
        aspect: sum(results) / len(results) for aspect, results in matches.items()
    }
    assert min(accuracy.values()) >= 0.85, accuracy


def test_infers_key_column_at_any_position(spark):
    def build_sheet(key_name, make_key):
        return [
            [*"abcdefg", key_name],
            *([n + 1, *"xxxxx", n + 0.5, make_key(n)] for n in range(20)),
        ]

    sheets = [
        build_sheet("code", lambda n: f"C{n}"),
        build_sheet("number", lambda n: 7000 + 3 * n),
    ]
    files_df = create_df(
        spark, sheet_id=["a", "b"], content=list(map(workbook_of, sheets))
    )
    layouts = (
        infer_layouts(scan_workbooks(files_df), ScratchDir(spark))
        .orderBy("sheet_id")
        .collect()
    )
    assert [(row.key_columns, row.key_share) for row in layouts] == [
        (["code"], 1),
        (["number"], 1),
    ]


def test_accepted_workbooks_pass_validation_with_inferred_spec(spark, large_sample_dir):
    known_specs = {spec.file_name: spec for spec in REPORTS}
    files_df = read_workbooks(spark, large_sample_dir).selectExpr(
        "path AS sheet_id", "content"
    )
    scratch = ScratchDir(spark)
    layouts = infer_layouts(scratch.keep(scan_workbooks(files_df)), scratch).collect()
    inferred_specs = {
        row.sheet_id: spec_from_layout(row, "t", "t.xlsx") for row in layouts
    }

    for file in table_rows(large_sample_dir, "workbooks"):
        spec, inferred = known_specs.get(file["file_name"]), inferred_specs.get(
            file["path"]
        )
        sheet = model.read_workbook(file["content"], spec)
        if sheet.status == "accepted" and sheet.rows:
            assert (
                model.read_workbook(file["content"], inferred).status == "accepted"
            ), file["path"]
            if spec.report == "stock_in":
                assert {"order_id", "good_code"} & set(inferred.names) <= set(
                    inferred.keys
                )
                assert len(inferred.keys) == 2


def test_infers_layouts_for_edge_case_workbooks(spark, data_dir):
    rows = collect_rows(infer_report_layout(spark, data_dir))
    assert len({(row["path"], row["column_name"]) for row in rows}) == len(rows)
    assert all(None not in row.values() and row["footer_rows"] >= 0 for row in rows)


def test_infers_lossless_schema_per_endpoint(spark, tmp_path, warehouse):
    bodies = {
        "/api/goods?page=1": (
            '{"total":"2","rows":[{"code":"007","price":1},{"price":2.5,"tags":["a"]}]}'
        ),
        "/api/goods?page=2": '{"total":9,"total":0,"rows":[],"a":{"b":{"c":{"d":{"e":true}}}}}',
        "/api/orders": '{"code":7,"id":12345678901234567891,"day":"2024-01-02","x":1e-7,"ts":null}',
        "/api/login": (
            '{"help":"send access_token","access_token":42,"list":[[{"Access_Token":[1]},2]]}'
        ),
        "/api/wide": json.dumps({f"f{n}": n for n in range(150)}),
        "/api/ping": '"pong"',
    }
    events_df = create_df(
        spark, event_id=range(len(bodies)), url=list(bodies), body=list(bodies.values())
    )
    events_df.selectExpr("*", "'response' AS kind").write.parquet(
        f"{tmp_path}/http_events.parquet"
    )

    result_df = api_bodies_to_tables(spark, str(tmp_path), warehouse.path)

    def read_records(endpoint):
        endpoint_df = read_endpoint_table(warehouse, endpoint).orderBy(
            "event_id", "record_no"
        )
        rows = collect_rows(endpoint_df.drop("event_id", "ts", "status", "record_no"))
        return [
            {name: value for name, value in row.items() if value is not None}
            for row in rows
        ]

    assert read_records("/api/goods") == [
        {"total": 2, "rows_code": "007", "rows_price": Decimal(1)},
        {"total": 2, "rows_price": Decimal("2.5"), "rows_tags": '["a"]'},
        {"total": 0, "a_b_c_d_e": True},
    ]
    assert read_records("/api/orders") == [
        {"code": 7, "id": 12345678901234567891, "day": date(2024, 1, 2), "x": 1e-7}
    ]
    assert read_records("/api/login") == [
        {
            "help": "send access_token",
            "access_token": "***",
            "list": '[{"Access_Token":"***"},2]',
        }
    ]
    assert read_records("/api/wide") == [json.loads(bodies["/api/wide"])]
    assert_same_rows(
        result_df.filter("endpoint = '/api/ping'").select("columns", "row"),
        [{"columns": "value string", "row": '{"value":"pong"}'}],
    )


def test_valid_bodies_produce_records_without_leaking_tokens(spark, data_dir):
    def is_valid_json(body):
        try:
            return json.loads(body, parse_constant=int) is not NotImplemented
        except (TypeError, ValueError):
            return False

    responses = [
        e for e in table_rows(data_dir, "http_events") if e["kind"] == "response"
    ]
    expected_ids = {
        e["event_id"]
        for e in responses
        if "/api/" in e["url"] and is_valid_json(e["body"])
    }
    rows = collect_rows(api_bodies_to_tables(spark, data_dir))
    assert {row["event_id"] for row in rows} == expected_ids
    assert len({(row["event_id"], row["record_no"]) for row in rows}) == len(rows)
    assert "made-up" not in repr(rows)
