"""Small synthetic product tables with far more data quality issues than production data."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.times import OPEN_END, start_of_day
from snapledger.queries.checks.feeds import DETAILS_CONTRACT
from snapledger.queries.inputs import SCHEMAS, table_path

OPEN_END_TIME = datetime.fromisoformat(OPEN_END)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

TEXTS = [
    *[
        "",
        " ",
        "a",
        "A",
        "a ",
        '"a"',
        '"a""b"',
        'a"b',
        "a\\",
        "#a",
        "a;b",
        "a|b",
        "\t",
        "null",
    ],
    *[
        "\u00e9",
        "e\u0301",
        "\U0001f4e6",
        "\uffee",
        "a\u2028b",
        "a\x85",
        "a\x00b",
        "\u212a k",
    ],
]
VALID_INTEGERS = [
    "7",
    "07",
    "+7",
    "-7",
    "0",
    "-0",
    "2147483647",
    "-2147483648",
    "0" * 40 + "7",
]
INVALID_INTEGERS = [
    *[
        "",
        "-",
        "7.0",
        "7e0",
        " 7",
        "7 ",
        '"7"',
        "\u0667",
        "7\u2028",
        "1_0",
        "2147483648",
    ],
    *["-9223372036854775808", "9223372036854775808"],
]
VALID_NUMBERS = [
    *[
        "5.5",
        "5.50",
        "+5.5",
        "55e-1",
        ".5",
        "5.",
        "0",
        "-0",
        "0.000",
        "0.007",
        "4.375e1",
        "0e50",
    ],
    *[
        "-3",
        "1e39",
        "1e400",
        "-1e400",
        "5e-30",
        "5e-19",
        "-5e-19",
        "9" * 20,
        "1" + "0" * 20,
    ],
    *["1e999999999", "1e-999999999"],
]
INVALID_NUMBERS = [
    *[
        "",
        ".",
        "1e",
        "NaN",
        "Infinity",
        "3d",
        "0x1F",
        " 5.5",
        "5.5\t",
        '"5.5"',
        "1e1234567890",
    ],
    *[
        "7.000",
        "48.155",
        "-9.995",
        "0.00123",
        "0.00512",
        "123e-3",
        "123e-999999999",
        "1.2.3",
    ],
]
LITERALS_BY_TYPE = {
    "int": (VALID_INTEGERS, INVALID_INTEGERS),
    "long": (VALID_INTEGERS, INVALID_INTEGERS),
    "decimal": (VALID_NUMBERS, INVALID_NUMBERS),
    "float": (VALID_NUMBERS, INVALID_NUMBERS),
    "double": (VALID_NUMBERS, INVALID_NUMBERS),
    "boolean": (["true", "TRUE", "fAlse"], ["", "t", "1", " true", "fal\u017fe"]),
    "string": (["", "a", "a-b", "b-c", "c"], TEXTS),
    "Text": (["x", "y "], TEXTS),
    "date<yyyy-MM-dd>": (
        ["2024-02-29", "0001-01-01", "1582-10-10", "9999-12-31"],
        [
            "2023-02-29",
            "2021-04-31",
            "2021-7-4",
            "0000-01-01",
            "2021-13-01",
            "2021-01-00",
            "",
        ],
    ),
    "date<dd.MM.yyyy>": (["29.02.2024"], ["29x02x2024", "30.02.2024", "2024-02-29"]),
    "date<yyyyMMdd 'at' HH:mm:ss>": (
        ["20240310 at 02:30:00", "20241103 at 01:30:00"],
        ["20240310 at 24:00:00", "20240310 at 23:59:60", "20240310"],
    ),
    "timestamp<yyyy-MM-dd'T'HH:mm:ss.SSSXXX>": (
        [
            "2024-03-10T02:30:00.250Z",
            "2024-03-10T02:00:00.001-00:30",
            "2024-01-01T00:00:00.000+18:00",
        ],
        [
            "2024-01-01T00:00:00.000+18:01",
            "2024-01-01T00:00:00.25Z",
            "2024-01-01T00:00:00.000+0200",
        ],
    ),
}
PRICES = [
    1.5,
    1.5,
    2.25,
    12.3456789,
    1e7,
    0.0,
    -0.0,
    -4.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
]
DATES = [date(2025, 3, day) for day in (3, 4, 5, 7, 9, 10, 11, 17, 18, 19, 20)]


def _make_arrow_table(ddl: str, rows: list[tuple]) -> pa.Table:
    columns = [column.split() for column in ddl.split(",")]
    schema = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in columns])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of rows."""
    return spark.createDataFrame(_make_arrow_table(ddl, rows), ddl)


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet, using an empty table for any missing from ``tables``."""
    for name, ddl in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(ddl, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, in random order."""
    rng = Random(seed)
    tables = {
        "product_lines": _generate_product_lines(rng),
        **_generate_run_tables(rng),
        **_generate_feed_tables(rng),
        "product_rows": _generate_product_rows(rng),
        "product_history": history(rng),
        "product_changes": _generate_changes(rng),
        "product_orders": _generate_orders(rng),
        "lineitem": _generate_order_lines(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _add_row_ids(rng: Random, rows: list[tuple]) -> list[tuple]:
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _random_literal(rng: Random, declared_type: str, invalid_rate: float) -> str:
    valid, invalid = LITERALS_BY_TYPE[declared_type]
    return rng.choice(invalid if rng.random() < invalid_rate else valid)


def _maybe_corrupt_line(rng: Random, line: str) -> str:
    corrupted_lines = [
        line + ",",
        line + ",,",
        line + ",x",
        line.replace(",", ";"),
        line[:5],
        "",
        ",,,",
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.12 else line


def _random_product_line(rng: Random) -> str:
    descr = rng.choice([*TEXTS, '"a, b"', '"open', '"a"b'])
    key, price = (
        _random_literal(rng, declared_type, 0.25) for declared_type in ("int", "double")
    )
    return _maybe_corrupt_line(rng, f"{key},{rng.choice(TEXTS[:4])},{descr},{price}")


def _generate_product_lines(rng: Random) -> list[tuple]:
    words = "red green blue tall wide flat dry wet".split()
    catalog = {
        100 + n: (rng.choice("AB"), " ".join(rng.sample(words, 5))) for n in range(40)
    }
    rows, next_id = [], 1000
    for day in DATES:
        for key in rng.sample(sorted(catalog), 3):
            next_id -= 1
            catalog[next_id] = catalog.pop(key)
        lines = [
            _random_product_line(rng) for _ in range(60 if day in DATES[::5] else 4)
        ]
        lines += [f"50,A,stuck,{'1' if day == DATES[4] else 'n/a'}"]
        for key, (prod, descr) in catalog.items():
            if rng.random() > (0.4 if day == DATES[3] else 0.06):
                lines.append(
                    f"{key},{prod},{descr},{rng.choice(['2', '2.0', '2', '3.5', '0'])}"
                )
        if day == DATES[7]:
            lines = ["id,prod,descr,price", "50;A;stuck;1"]
        for line in lines:
            sender = rng.choice(
                ["north", "south", "North", ""][: 3 if day == DATES[2] else 4]
            )
            delay = timedelta(hours=rng.choice([2.5, 2.5, 2.5, 3, 24, 50.5, 98.5]))
            rows.append((day, sender, f"{sender}.csv", start_of_day(day) + delay, line))
    for day, file_name, repeats in [(0, "x", 1), (1, "y", 1), (1, "z", 1), (2, "x", 2)]:
        for line in ["1,A,again,1", *["2,A,again,1"] * repeats]:
            rows.append((DATES[day], "echo", file_name, start_of_day(DATES[day]), line))
    return _add_row_ids(rng, rows)


def _generate_run_tables(rng: Random) -> dict[str, list[tuple]]:
    completed_runs = [f"2025_02_{day}_02_30_00" for day in range(20, 26)]
    invalid_names = ["2025_02_30_00_00_00", "2025_3_1_0_0_0", ".2025_03_02_00_00_00"]
    invalid_names += ["a/b c", "2025_03_01"]
    folders = [(name, True) for name in completed_runs + invalid_names] + [
        ("2025_03_02_09_00_00", False)
    ]
    lines = []
    for name in [
        *completed_runs[:2],
        *completed_runs[3:],
        *invalid_names,
        folders[-1][0],
        "2025_03_02_10_00_00",
    ]:
        products = [_random_product_line(rng) for _ in range(40)]
        products += [f"{100 + n},A,steady,{rng.choice('112')}" for n in range(15)]
        for product in products:
            start = rng.choice(
                ["2025-02-20_02:30:00"] * 12 + ["2025-02-30_00:00:00", OPEN_END]
            )
            end = rng.choice(
                [OPEN_END] * 9 + ["2025-02-21_02:30:00", "9999-12-31_23:59:59", ""]
            )
            op = rng.choice("IIUUUDu")
            lines.append(
                (name, _maybe_corrupt_line(rng, f"{product},{start},{end},{op}"))
            )
    return {"run_folders": folders, "run_lines": _add_row_ids(rng, lines)}


def _generate_feed_tables(rng: Random) -> dict[str, list[tuple]]:
    feed_schemas = {
        "details": [
            (name, declared_type, name == "id")
            for name, declared_type in DETAILS_CONTRACT.columns
        ],
        "stock/2 *": [
            ("a.b", "string", True),
            ("line", "long", False),
            ("c|d", "string", True),
            ("on", "date<dd.MM.yyyy>", False),
            ("at", "date<yyyyMMdd 'at' HH:mm:ss>", False),
            ("op", "Text", False),
        ],
        "tags": [("tag", "string", True)],
        "one day": [("id", "long", True), ("ok", "boolean", False)],
        "keyless": [("n", "decimal", False)],
    }
    lines = []
    for feed, schema in {
        **feed_schemas,
        "scrap": feed_schemas["details"][5:],
        "": [],
    }.items():
        days = DATES[:1] if feed == "one day" else rng.sample(DATES, 3)
        for _ in range(150 if feed == "details" else 50):
            fields = [
                _random_literal(rng, declared_type, 0.08)
                for _, declared_type, _ in schema
            ]
            line = ",".join(fields) if fields else ","
            lines.append((feed, rng.choice(days), _maybe_corrupt_line(rng, line)))
    feed_schemas["silent"] = [("id", "int", True)]
    columns = [
        (column_index * len(feed_schemas) + feed_index, feed, *column)
        for feed_index, (feed, schema) in enumerate(feed_schemas.items())
        for column_index, column in enumerate(schema)
    ]
    return {"feed_columns": columns, "feed_lines": _add_row_ids(rng, lines)}


def _random_product_id(rng: Random) -> int:
    return 1 if rng.random() < 0.35 else rng.randrange(2, 60)


def _random_product_values(rng: Random) -> tuple:
    if rng.random() < 0.5:
        return "A", "usual", 1.5
    descr = rng.choice([*TEXTS, None, "a,b", "a\nb", "a\rb"])
    return rng.choice(["A", "a", "", None]), descr, rng.choice(PRICES)


def _random_timestamp(rng: Random) -> datetime:
    """Pick from a few timestamps so ties are common. 02:30 on 10 March is in a DST gap in some zones."""
    if rng.random() < 0.6:
        month = rng.randrange(1, 15)
        return datetime(2024 + month // 12, month % 12 + 1, 1)
    return datetime(2024, 3, 10, 2, 30) + timedelta(hours=211 * rng.randrange(42))


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.06 else value


def history(rng: Random) -> list[tuple]:
    """Generate valid SCD Type 2 history mixed with overlapping, nested, duplicate and inverted intervals."""
    rows = []
    for key in range(1, 40):
        starts = sorted({_random_timestamp(rng) for _ in range(30 if key == 1 else 4)})
        for start, end in zip(starts, [*starts[1:], OPEN_END_TIME]):
            rows.append(
                (key, *_random_product_values(rng), start, end, rng.choice("IUUUD"))
            )
    for _ in range(220):
        end = OPEN_END_TIME if rng.random() < 0.15 else _random_timestamp(rng)
        key, values = _random_product_id(rng), _random_product_values(rng)
        rows.append((key, *values, _random_timestamp(rng), end, rng.choice("IUUD")))
    return _add_row_ids(rng, rows + rows[:10])


def _generate_product_rows(rng: Random) -> list[tuple]:
    days = [rng.choice(DATES[:3]) for _ in range(300)]
    rows = [
        (day, _maybe_null(rng, _random_product_id(rng)), *_random_product_values(rng))
        for day in days
    ]
    return _add_row_ids(rng, rows)


def _random_arrival_time(rng: Random) -> datetime:
    return datetime(2025, 3, 9, 2, 30) + timedelta(hours=rng.randrange(100))


def _generate_changes(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(220):
        key = _maybe_null(rng, _random_product_id(rng) * rng.choice([1, 1, 3]))
        op = rng.choice([*"IUUUDD", "u", "U ", None])
        rows.append(
            (
                key,
                op,
                *_random_product_values(rng),
                _maybe_null(rng, _random_timestamp(rng)),
                _random_arrival_time(rng),
            )
        )
    rows_with_ids = _add_row_ids(rng, rows)
    return rows_with_ids + rows_with_ids[:30] + rows_with_ids[:1] * 60


def _generate_orders(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        key = _maybe_null(rng, _random_product_id(rng) * rng.choice([1, 1, 3]))
        quantity = rng.choice([1, 2, 3, 0, -1, None])
        rows.append(
            (
                key,
                quantity,
                _maybe_null(rng, _random_timestamp(rng)),
                _random_arrival_time(rng),
            )
        )
    rows_with_ids = _add_row_ids(rng, rows)
    return rows_with_ids + rows_with_ids[:30] + rows_with_ids[:1] * 60


def _generate_order_lines(rng: Random) -> list[tuple]:
    int_values = [1, 2, None]
    return [
        (*rng.choices(int_values, k=4), *rng.choices(PRICES, k=2)) for _ in range(60)
    ]
