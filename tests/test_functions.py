"""Compare column functions with plain Python equivalents. Messages and codes are fake test data."""

import json
from decimal import ROUND_HALF_UP, Context, Decimal

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, concat_ws, expr, transform, when

from tallyhouse.functions import json_text
from tallyhouse.functions.amounts import rounded_product_sql
from tallyhouse.functions.json_tokens import tokenize
from tallyhouse.functions.sql_text import literal
from tallyhouse.functions.text import safe_label, standalone_code
from tallyhouse.functions.values import CellType, cast_cell_sql
from tallyhouse.sources.mail import message_text
from tests.support import awkward_tables, model
from tests.support.rows import collect_column, create_df

batch_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def apply(spark, function, values):
    return collect_column(
        create_df(spark, x=values).select(function(col("x")).alias("y")), "y"
    )


def text_batches(*fragments):
    text_strategy = st.lists(st.sampled_from(fragments), min_size=1, max_size=7).map(
        "".join
    )
    return st.lists(text_strategy, min_size=150, max_size=150)


@pytest.mark.parametrize(
    "kind", [CellType.INTEGER, CellType.DECIMAL, CellType.TIMESTAMP]
)
@batch_test_settings
@given(
    text_batches(
        *"059-./ T:\n", "12", "02", "29", "2024", "99999999", "2023-02-", " 23:59:"
    )
)
@example(
    [
        "2024-01-02 24:00:00",
        "2024-01-02 23:59:60",
        "1/2/0000",
        "9999-12-31T23:59:59",
        "45292",
    ]
)
@example(
    [
        "0." + "0" * 4 + "4" + "9" * 60,
        "0" * 50 + "1",
        "-9999999999999999.99994",
        "9" * 18,
    ]
)
def test_cell_casts_match_reference_model(spark, kind, texts):
    actual = apply(spark, lambda _: expr(cast_cell_sql("x", kind)), texts)
    assert actual == [model.parse_cell(text, kind.value) for text in texts]


def try_parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


@batch_test_settings
@given(
    text_batches(
        *'{}[],:" \\\n01-.e', '"k"', '{"k":', "null", "true", "NaN", "[1]", "{}"
    )
)
@example([body for body in awkward_tables.BODIES if body is not None])
@example(
    ['"' + "x\\n" * 50_000 + '"', "1" * 2000, '"a\tb"', '["\\x"]', "\ufeff1", "1e400"]
)
def test_json_validation_is_strict(spark, texts):
    assert apply(spark, json_text.is_json, texts) == [
        bool(try_parse_json(text)) for text in texts
    ]


def test_json_members_distinguishes_strings_from_other_literals(spark):
    long_value = "\\\\" * 50_000
    body = f'{{"a":"1","b":1e400,"c":"null","d":null,"\\u0065":"{long_value}","f":[],"g":true}}'

    def get_member_types(text):
        return transform(
            json_text.json_members(text), lambda m: concat_ws(" ", m.key, m.json_type)
        )

    expected = [
        "a string",
        "b number",
        "c string",
        "d null",
        "e string",
        "f array",
        "g boolean",
    ]
    assert apply(spark, get_member_types, [body]) == [expected]


@batch_test_settings
@given(
    text_batches(
        *'{}[],:" \\\n01-.e', '"k"', '{"k":', "null", "true", "NaN", "[1]", "{}"
    )
)
@example([body for body in awkward_tables.BODIES if body is not None])
@example(
    [
        '{"a":1,}',
        "[1,]",
        "[,1]",
        "[}",
        '{"a"}',
        '{"a":}',
        "{1:2}",
        "1 2",
        "[1]]",
        '"\\u12"',
    ]
)
def test_tokenizer_validation_is_strict(texts):
    def is_valid_json(text):
        try:
            return bool(list(tokenize(text)))
        except ValueError:
            return False

    assert list(map(is_valid_json, texts)) == [
        bool(try_parse_json(text)) for text in texts
    ]


def test_handles_json_exceeding_parser_limits(spark):
    nested_array = "[" * 1500 + "]" * 1500
    token = '"access\\u005ftoken":1'
    cases = {
        f'{{"file":"{"x" * 21_000_000}",{token}}}': (2, True, ["string", "number"]),
        f'{{"a":{nested_array},"a":1,{token}}}': (
            2,
            True,
            ["array", "number", "number"],
        ),
        f'{{"{"k" * 50_001}":{{{token}}}}}': (1, False, ["object"]),
        f'{{"{"k" * 50_000}":null}}': (1, False, ["null"]),
        f'{{"n":{"1" * 1200},{token}}}': (2, True, ["number", "number"]),
        f'[{nested_array},"access_token",2]': (3, False, None),
        f"{nested_array}]": None,
    }

    def summarize_json(text):
        size = json_text.json_size(text)
        has_token = json_text.has_key(text, "access_token")
        summary = size, has_token, json_text.json_members(text).json_type
        return when(json_text.is_json(text), json_text.to_json_record(*summary))

    actual = apply(spark, summarize_json, list(cases))
    assert [
        summary and tuple(json.loads(summary).values()) for summary in actual
    ] == list(cases.values())


@batch_test_settings
@given(
    text_batches(*"013./ :", "15", "02", "29", "24", "2024", "/2024", " 23:59", "3/4/")
)
@example(
    ["3/4/2024", "15/1/2024", "1/15/2024 10:30", "15/1/2024 10:30", "1/2/2024 24:00"]
)
@example(
    [
        "29.02.24",
        "29.02.23",
        "1.02.24",
        "01.02.00",
        "01x02x24",
        "13/1/0000",
        "1/2/2024 9:30",
    ]
)
def test_parses_additional_date_formats(spark, texts):
    cast_sql = cast_cell_sql(
        "x", CellType.TIMESTAMP, date_spellings=list(model.DATE_FORMAT_PATTERNS)
    )
    actual = apply(spark, lambda _: expr(cast_sql), texts)
    assert actual == [
        model.parse_cell(text, "ts", model.DATE_FORMAT_PATTERNS) for text in texts
    ]


def test_products_are_rounded_once(spark):
    max_value = "9999999999999999.9999"
    pairs = [
        ("0.0005", "0.0999"),
        ("-0.0005", "0.1"),
        ("-2.5", "0.0001"),
        (max_value, f"-{max_value}"),
    ]
    a, b = (
        pa.array(map(Decimal, operands), pa.decimal128(20, 4))
        for operands in zip(*pairs)
    )
    ctx = Context(prec=50, rounding=ROUND_HALF_UP)
    expected = [
        ctx.quantize(ctx.multiply(*map(Decimal, p)), Decimal("1e-4")) for p in pairs
    ]
    result_df = create_df(spark, a=a, b=b).selectExpr(
        f"{rounded_product_sql('a', 'b')} AS product"
    )
    assert collect_column(result_df, "product") == expected


def test_sql_literals_round_trip_special_characters(spark):
    texts = ["it's", "back\\slash\\", "two\nlines", "${env:HOME}", "\\u0041", "100%_"]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_standalone_code_respects_unicode_word_boundaries(spark):
    cases = {
        "012345": "012345",
        "1234567 654321.": "654321",
        "mã123456 _123456 123456² 𝐀123456": None,
        "📦１２３４５６": "１２３４５６",
        "𝟏𝟐𝟑𝟒𝟓𝟔𝟕": None,
        "e\u0301123456": "123456",
    }
    assert apply(spark, standalone_code, list(cases)) == list(cases.values())


def test_safe_label_preserves_length(spark):
    cases = {"Tổng cộng (kho)": "Tổng_cộng__kho_", "e\u0301📦𝐀½": "e__𝐀½"}
    assert apply(spark, safe_label, list(cases)) == list(cases.values())


def build_multipart_message(boundary, *parts):
    header = b"Content-Type: multipart/mixed; boundary=" + boundary + b"\r\n"
    delimiter = b"\r\n--" + boundary
    return (
        header
        + b"".join(delimiter + b"\r\n" + part for part in parts)
        + delimiter
        + b"--"
    )


def test_message_text(spark):
    html = b"Content-Type: text/html\r\n\r\n<b>1</b>"
    quoted = b"Content-Type: TEXT/Plain\r\nContent-Transfer-Encoding: quoted-printable\r\n\r\n"
    forwarded = b"Content-Type: message/rfc822\r\n\r\n"
    cases = {
        html: "<b>1</b>",
        build_multipart_message(b"a", html): "",
        build_multipart_message(
            b"a",
            b"\r\n123",
            build_multipart_message(b"b", html, quoted + b"4=\r\n56\r\n"),
        ): "123456\r\n",
        build_multipart_message(b"a", forwarded + b"Subject: x\r\n\r\ninner"): "inner",
        b"Content-Type: text/plain; charset=latin-1\r\n\r\nm\xe3 m\xc3\xa3": "m mã",
        b"Content-Transfer-Encoding: BASE64 \r\n\r\nYWJj": "abc",
        forwarded * 5000: "",
        b"": "",
    }
    assert apply(spark, message_text, list(cases)) == list(cases.values())
