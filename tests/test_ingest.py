"""Tests for parsing CSV and JSON export lines. All records, valid and malformed, are synthetic."""

import json
import random

from orderloom import Warehouse
from orderloom.plans.load.ingest import ingest_customer_json, ingest_order_csv
from orderloom.sources.exports import parse_customer_lines, parse_order_lines
from orderloom.sources.schemas import CUSTOMER_SCHEMA, ORDER_SCHEMA
from orderloom.sources.tables import read_table
from tests.helpers import make_source_df, sort_rows, query, collect_tuples


def run_parser(spark, parser, lines):
    lines_df = make_source_df(
        spark,
        "order_export_lines",
        [(line_id, "file", line) for line_id, line in enumerate(lines)],
    )
    return collect_tuples(
        parser(lines_df).orderBy("line_id").drop("line_id", "file_name")
    )


class IntegerLiteral(str):
    """The original text of a JSON integer literal."""


def parse_with_python(line):
    def reject_constant(constant):
        raise ValueError(constant)

    corrupt_row = (*[None] * len(CUSTOMER_SCHEMA), line)
    try:
        record = json.loads(
            line, parse_int=IntegerLiteral, parse_constant=reject_constant
        )
    except ValueError:
        return corrupt_row
    if not isinstance(record, dict):
        return corrupt_row
    customer_id, *string_fields = map(record.get, CUSTOMER_SCHEMA)
    if customer_id is not None and not (
        isinstance(customer_id, IntegerLiteral) and -(2**63) <= int(customer_id) < 2**63
    ):
        return corrupt_row
    if not all(value is None or isinstance(value, str) for value in string_fields):
        return corrupt_row
    return (
        customer_id and int(customer_id),
        *[value and str(value) for value in string_fields],
        None,
    )


def test_valid_csv_fields_are_unquoted_but_not_trimmed(any_session):
    long_status = 'x"",' * 50_000
    cases = {
        "1,2,2024-01-05,9.50,EUR,COMPLETED": (
            1,
            2,
            "2024-01-05",
            9.5,
            "EUR",
            "COMPLETED",
        ),
        '"-007","",junk,"-3", EUR ,"a,""b"""': (
            -7,
            None,
            "junk",
            -3.0,
            " EUR ",
            'a,"b"',
        ),
        ",,,,,": (None,) * 6,
        '9223372036854775807,-9223372036854775808,\\,,#,""""': (
            2**63 - 1,
            -(2**63),
            "\\",
            None,
            "#",
            '"',
        ),
        f'1,2,,,,"{long_status}"': (
            1,
            2,
            None,
            None,
            None,
            long_status.replace('""', '"'),
        ),
    }
    lines = ["", ",".join(ORDER_SCHEMA), *cases]
    assert run_parser(any_session, parse_order_lines, lines) == [
        (*values, None) for values in cases.values()
    ]


def test_malformed_csv_lines_are_preserved_verbatim(any_session):
    lines = [
        "1,2,3,4,5",
        "1,2,3,4,5,6,7",
        "1;2;3;4;5;6",
        " ",
        '1,2,3,4,5,"open',
        '1,2,3,4,5,a"b',
        '1,2,3,4,5,"a"b',
    ]
    lines += [
        f"{order_id},2,3,4,5,6"
        for order_id in ("9223372036854775808", "+1", " 1", "1.0", "\u0661", "-")
    ]
    lines += [
        f"1,2,3,{amount},5,6"
        for amount in ("1e3", ".5", "5.", '"1,5"', "NaN", "4d", "4 ")
    ]
    lines.append(",".join(ORDER_SCHEMA).upper())
    assert run_parser(any_session, parse_order_lines, lines) == [
        (*[None] * 6, line) for line in lines
    ]


def test_json_parsing_matches_strict_python_parser(any_session):
    lines = [
        "{}",
        " {} ",
        "{} {}",
        "{},{}",
        "{}]}",
        "{},{}]}",
        "[{}]",
        "null",
        "7",
        '"text"',
        " ",
        "{'phone':1}",
    ]
    lines += [
        '{"last":true}',
        '{},{"last":true}]}',
        '{"Phone":1.5}',
        '{"phone":[],"phone":"2"}',
        '{"\\u0070hone" : 3}',
    ]
    literals = [
        "-0",
        "01",
        "1.0",
        "1e3",
        "9" * 2000,
        str(2**63 - 1),
        str(2**63),
        "true",
        "null",
        "NaN",
        "[1]",
        "{}",
    ]
    literals += [
        '""',
        '"12"',
        '"12:"',
        '":"',
        '"a\\"b\\\\"',
        '"\\ud83d\\ude00\\n"',
        '"\\q"',
        '"a\tb"',
        '"x: 1, y"',
    ]
    lines += [
        f'{{"{key}":{literal}}}'
        for key in ("customer_id", "phone", "other")
        for literal in literals
    ]
    lines.append(json.dumps({"full_name": 'q"' * 50_000}))
    rng = random.Random(1)
    valid_line = (
        '{"customer_id": 12,"email":"a\\"b","x":{"phone":[1,2.5]},"phone":-30 }'
    )
    for _ in range(3000):
        line = valid_line
        for _ in range(rng.choice([1, 1, 2])):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice([*'{}[]",:\\ 0-.e\t\f', ""])
                + line[position + rng.randrange(2) :]
            )
        lines.append(line)
    assert run_parser(any_session, parse_customer_lines, ["", *lines]) == [
        parse_with_python(line) for line in lines
    ]


def test_sample_customer_ingest_matches_strict_python_parser(spark, shop):
    lines = collect_tuples(
        query(shop, "SELECT line_text FROM customer_export_lines WHERE line_text <> ''")
    )
    expected = [parse_with_python(line) for (line,) in lines]
    assert sort_rows(ingest_customer_json(spark, shop)) == sort_rows(expected)


def test_ingest_from_folder_writes_raw_and_quarantine_tables(spark, tmp_path, target):
    contents = {
        "orders/a.csv": f"{','.join(ORDER_SCHEMA)}\r\n1,2,,3,,\r\n\r\noops\r\n",
        "customers/b.jsonl": '{"phone":5}\n',
    }
    for name, text in contents.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_bytes(text.encode())
    for _ in range(2):
        ingest_order_csv(spark, tmp_path / "orders", target, from_files=True)
    ingest_customer_json(spark, tmp_path / "customers", target, from_files=True)

    assert collect_tuples(read_table(spark, target, "raw_orders")) == [
        (1, 2, None, 3.0, None, None)
    ]
    assert collect_tuples(read_table(spark, target, "raw_customers")) == [
        (None, None, None, "5", None)
    ]
    assert collect_tuples(Warehouse(spark, target).read("broken_order_lines")) == [
        ("a.csv", "oops")
    ]
    assert Warehouse(spark, target).read("broken_customer_lines").isEmpty()
