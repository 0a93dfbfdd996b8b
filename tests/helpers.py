"""Helpers for writing small test datasets and comparing results."""

import json
import math
import random
import tempfile
import uuid
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema

from orderloom.expected import load_expected_sql, build_standalone_sql
from orderloom.sources.schemas import SOURCE_TABLES

NAN = float("nan")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table, rows):
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in SOURCE_TABLES[table].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_source_df(spark, table, rows):
    """Create a DataFrame from rows using a source table's schema."""
    return _from_arrow(spark, make_arrow_table(table, rows))


def make_df_from_columns(spark, **columns):
    """Create a DataFrame from one list of values per column."""
    return _from_arrow(spark, pa.table(columns))


def _from_arrow(spark, table):
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def append_source_file(folder, table, rows):
    """Add one Parquet file to a source table."""
    table_dir = Path(folder) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def write_source_tables(folder, files_per_table=1, **tables):
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    for table in SOURCE_TABLES:
        for file_index in range(files_per_table):
            append_source_file(
                folder, table, tables.get(table, [])[file_index::files_per_table]
            )
    return str(folder)


def query(folder, statement):
    """Run SQL in DuckDB over a folder's source tables and the shared relations."""
    return run_sql(folder, build_standalone_sql(statement))


def compute_expected(job, folder, part=None):
    return run_sql(folder, load_expected_sql(job, part))


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for table in SOURCE_TABLES:
            path = Path(folder) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, preserving row order."""
    return list(zip(*[column.to_pylist() for column in as_arrow(result).columns]))


def sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            repr(value + 0.0 if isinstance(value, float) else value)
            for value in floats_last
        ]

    return sorted(
        rows if isinstance(rows, list) else collect_tuples(rows), key=sort_key
    )


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = as_arrow(actual), as_arrow(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for got, want in zip(
        collect_tuples(actual.sort_by(sort_keys)),
        collect_tuples(expected.sort_by(sort_keys)),
    ):
        assert got == want or all(map(_is_close, got, want)), f"{got} is not {want}"


def _is_close(got, want):
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12)
    return got == want


@contextmanager
def measured(spark):
    """Yield the block's task metrics, such as ``rows_read``, populated from Spark's event log on exit."""
    jvm = spark._jvm
    sc = spark.sparkContext._jsc.sc()
    metrics = SimpleNamespace()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as folder:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(folder).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        events = map(json.loads, Path(folder, "events").read_text().split("\n")[:-1])
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    metrics.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    metrics.rows_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    metrics.bytes_shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
    )
    metrics.rows_written = sum(
        task["Output Metrics"]["Records Written"] for task in tasks
    )
    metrics.most_rows_dealt = max(
        (task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks),
        default=0,
    )
    metrics.most_bytes_read = max(
        (task["Input Metrics"]["Bytes Read"] for task in tasks), default=0
    )


def create_session(spark, conf):
    """Create an isolated session with the given configuration."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def make_valid_tables(n_orders, n_customers):
    """Generate valid source tables with orders assigned to customers round-robin."""
    return {
        "raw_customers": [
            (n, "Ida Moss", None, None, "2023-01-01") for n in range(n_customers)
        ],
        "raw_orders": [
            (n, n % n_customers, f"2024-11-{n % 20 + 1:02d}", 10.0, "EUR", "PENDING")
            for n in range(n_orders)
        ],
    }


def make_messy_tables(seed=1):
    """Generate small synthetic source tables with low-cardinality values to force ties and key collisions.

    Customer 1 is a hot key with over a third of the rows, and about a tenth of the rows are exact duplicates.
    """
    rng = random.Random(seed)
    pick = rng.choice
    days = [
        "2023-05-01",
        "2023-05-02",
        "2023-05-09",
        "2023-06-30",
        "2024-04-29",
        "2024-05-01",
        "2024-03-10",
    ]
    days += ["2024-09-30", "2024-10-01", "2024-11-15", "2024-12-31", "2025-01-01"]
    edge_case_dates = [
        None,
        "",
        " ",
        "2023-02-30",
        "0000-01-01",
        "2023-5-1",
        "2023-05-01\n",
        "01.05.2023",
        "02/30/2023",
    ]
    edge_case_dates += [
        "05/01/2023",
        "2023-05-01T00:00:00",
        "2023-05-01 23:00:00",
        "2023-05-02 01:00:00",
    ]
    edge_case_dates += [
        "2024-03-10 02:30:00",
        "2024-12-31 23:59:59",
        "2023-05-01 24:00:00",
        "1969-12-31",
        "2099-12-31",
    ]
    names = [
        None,
        "",
        "Ann Oak",
        "ann oak",
        "Zoë",
        "Zoë",
        "Ａ",
        "\U0001f600",
        'A "B"\tC',
    ]
    emails = [
        None,
        None,
        "",
        " ",
        "none",
        "unknown@domain.com",
        "a@b",
        "a@.b",
        "a@b.",
        "a@.b.c",
        "a b@c.de",
        "a@@b.c",
    ]
    phones = [None, "", "n/a", "12345", "١٢٣٤٥٦٧", "1" * 16]
    amounts = [
        None,
        NAN,
        0.0,
        -5.0,
        0.35,
        0.43,
        0.005,
        10.0,
        10.0,
        10.0,
        19.99,
        19.99,
        25.125,
        4000.0,
        0.00001,
    ]
    currencies = ["USD", "EUR", "EUR", "EUR", "JPY", "NZD", "eur", "", None]
    statuses = [
        "COMPLETED",
        "COMPLETED",
        "PENDING",
        "PENDING",
        "CANCELLED",
        "SYSTEM_ERROR",
        "pending",
        "",
        None,
    ]
    rates = [1.085, 1.085, 1.1, 1.0, 10.85, 0.007, None, NAN, 0.0, -1.0]

    def make_customer_id(id_limit):
        return (
            1
            if rng.random() < 0.36
            else pick([None, None, -7, 2**40, *range(id_limit)])
        )

    def make_date():
        return pick(days) if rng.random() < 0.7 else pick(edge_case_dates)

    def make_customer(id_limit):
        email_formats = ["user%d@x.example", " USER%d@x.example "]
        email = pick(
            [
                pick(emails),
                "none@shop.example",
                pick(email_formats) % rng.randrange(300),
            ]
        )
        phone = pick(
            [
                pick(phones),
                pick(["555-010-%04d", "(555) 010 %04d"]) % rng.randrange(200),
            ]
        )
        return make_customer_id(id_limit), pick(names), email, phone, make_date()

    def make_order(id_limit):
        order_id = (
            7 if rng.random() < 0.2 else pick([None] * 10 + list(range(id_limit)))
        )
        return (
            order_id,
            make_customer_id(90),
            make_date(),
            pick(amounts),
            pick(currencies),
            pick(statuses),
        )

    def make_timestamp():
        hours = pick([0, 2, 24]) + 24 * rng.randrange(6)
        return datetime(2025, 3, 6) + timedelta(
            hours=hours, minutes=15 * rng.randrange(9)
        )

    def make_change(update_id, row):
        change_type = pick(["INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE", "delete"])
        changed_at = make_timestamp()
        row = (
            (row[0], *[None] * (len(row) - 1))
            if change_type == "DELETE" and rng.random() < 0.8
            else row
        )
        return (
            update_id,
            change_type,
            changed_at,
            changed_at + timedelta(hours=pick([0, 1, 30]), microseconds=pick([0, 1])),
            *row,
        )

    def add_duplicates(rows):
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        return rows

    def make_feed(rows):
        return add_duplicates([make_change(n, row) for n, row in enumerate(rows)])

    def make_csv_line():
        fields = [
            "" if value is None else str(value).replace("\n", "")
            for value in make_order(700)
        ]
        return pick(
            [",".join(fields)] * 5
            + [",".join(f'"{field}"' for field in fields), ";".join(fields), ""]
        )

    customer_changes = [make_customer(80) for _ in range(100)]
    rate_currencies = ["EUR", "EUR", "JPY", "", None]
    tables = {
        "raw_customers": add_duplicates([make_customer(60) for _ in range(220)]),
        "raw_orders": add_duplicates([make_order(400) for _ in range(700)]),
        "exchange_rates": add_duplicates(
            [(pick(rate_currencies), pick(rates), make_date()) for _ in range(50)]
        ),
        "rate_corrections": [
            (n, make_timestamp(), pick(currencies), pick(rates), make_date())
            for n in range(60)
        ],
        "customer_updates": make_feed(customer_changes + customer_changes[:40]),
        "order_updates": make_feed(
            [make_order(150) for _ in range(400)]
            + [make_order(500) for _ in range(100)]
        ),
        "order_export_lines": [
            (n, f"orders_{n // 60}.csv", make_csv_line()) for n in range(300)
        ],
    }
    # Regardless of the seed, include a duplicated rate that is later corrected and a header-only file.
    tables["exchange_rates"] += [
        ("EUR", rate, "2024-11-15") for rate in (1.1, 1.1, None)
    ]
    tables["rate_corrections"].append(
        (60, datetime(2025, 1, 9), "EUR", 1.07, "2024-11-15")
    )
    tables["order_export_lines"].append(
        (300, "none.csv", ",".join(SOURCE_TABLES["raw_orders"]))
    )
    return tables
