"""Generate edge-case data for the banking tables. All values are synthetic and intentionally corrupted."""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"

EDGE_CASE_STRINGS = [
    *[
        "",
        " ",
        "plain",
        " plain  ",
        "NULL",
        "null",
        "\\N",
        "\\",
        "#first",
        '"',
        '""',
        'a "b", c',
    ],
    *[
        "\n",
        "\r",
        "a\r\nb",
        "a\rb\n",
        "\ttab ",
        f"{NO_BREAK_SPACE}x",
        "straße",
        "жел",
        "🙂",
        "ﬀ",
    ],
    "long " * 5_000,
]
VALID_DATES = [
    *[
        "2024-03-05",
        "2024-3-5",
        " 2023-12-31 ",
        "2024",
        "2024-12",
        "2024-12-30 junk",
        "+2021-1-1",
    ],
    *[
        "2024-02-29T23:30:00-05:00",
        "\t2022-06-01\n",
        "1900-01-01",
        "0000-02-29",
        "-0044-03-15",
    ],
    *["1582-10-10", "12024-01-01"],
]
INVALID_DATES = [
    "",
    "unknown",
    "2024/03/05",
    "20240305",
    "2023-02-29",
    "2024-03-05?",
    "9999999",
]
VALID_AMOUNTS = [
    "0",
    "-0.00",
    "0012.50",
    "7",
    "9" * 40,
    "9" * 400,
    "5\n",
    f"5{LINE_SEPARATOR}",
]
INVALID_AMOUNTS = [
    *[
        "-5",
        "-5\r\n",
        f"-5{LINE_SEPARATOR}",
        "-" + "9" * 400,
        "+1",
        ".5",
        "1.",
        "1e3",
        "NaN",
        "",
    ],
    *["$1,200.00", " 5.00", "(12.50)", "$-3", "n/a", "١٢٣", "5\n\n"],
]
CUSTOMERS = ["C1", " C1", "c1", "C2", "C3 ", "\t", NO_BREAK_SPACE, "🙂", "ﬀ"]
BRANCHES = ["007", "7", "n/a", "hq=1", "", " north ", "NORTH", "straße", "50%", "a:b"]
CURRENCIES = ["USD", "usd", "Gbp", "US$", "€", "E U R", " EUR ", "ß"]
NAMES = [
    "Ann Lee",
    "ANN LEA",
    "An Le",
    "Nan Lee",
    "Strauß",
    "STRAUS",
    "é",
    "🙂x",
    "ab",
    "",
    " ",
]
DOUBLES = [
    0.0,
    -0.0,
    math.nan,
    math.inf,
    21.07,
    1e7,
    12345678.9,
    2e23,
    1e-3,
    4.5e-4,
    2.82879384e17,
]

# Non-nullable columns per table. In some tables, the first column is also a unique key.
_NON_NULL_COLUMNS = {
    "bank_transactions": ["transaction_id"],
    "transaction_corrections": ["correction_id", "transaction_id"],
    "card_payments": ["payment_id"],
    "loan_contracts": ["loan_id"],
    "wire_transfers": ["transfer_ref"],
    "accounts": ["account_id"],
    "account_holders": ["holder_id"],
    "branches": ["branch_id", "branch_code", "branch_name", "district", "opened_date"],
    "lineitem": ["l_orderkey"],
}
_MASTER_TABLES = ("accounts", "account_holders", "branches")
_FEED_TABLES = ("transaction_corrections", "wire_transfers")


def _random_text(rng: random.Random, column_name: str) -> str:
    should_corrupt = rng.random() < 0.1
    if column_name == "change_kind":
        return (
            "Replace " if should_corrupt else rng.choice(["replace", "replace", "void"])
        )
    if column_name == "email":
        user_id = rng.randrange(400)
        return rng.choice(
            [
                "none@x",
                f" A{user_id}@x",
                f"a{user_id}@X",
                f"É{user_id}@x",
                f"é{user_id}@x",
            ]
        )
    if column_name == "phone":
        return rng.choice(
            ["n/a", "١٢٣", f"+1 {rng.randrange(500)}", f"(1){rng.randrange(500)}"]
        )
    for keyword, values in [
        ("_date", INVALID_DATES if should_corrupt else VALID_DATES),
        ("amount", INVALID_AMOUNTS if should_corrupt else VALID_AMOUNTS),
        ("total", INVALID_AMOUNTS if should_corrupt else VALID_AMOUNTS),
        (
            "cust",
            ["", "   ", f"C{rng.randrange(10**6)}"] if should_corrupt else CUSTOMERS,
        ),
        ("branch", BRANCHES),
        ("currency", CURRENCIES),
        ("full_name", NAMES),
    ]:
        if keyword in column_name:
            return rng.choice(values)
    return rng.choice(EDGE_CASE_STRINGS)


def _random_value(rng: random.Random, field: pa.Field, nullable: bool = True):
    dtype = field.type
    sign = -1 if rng.random() < 0.05 else 1
    if nullable and rng.random() < 0.03:
        return None
    if pa.types.is_string(dtype):
        return _random_text(rng, field.name)
    if pa.types.is_integer(dtype):
        base = 2**62 if dtype == pa.int64() and rng.random() < 0.3 else 0
        return sign * (base + rng.randrange(300))
    if pa.types.is_decimal(dtype):
        return Decimal(
            sign * rng.choice([0, 1250, rng.randrange(10**dtype.precision)])
        ).scaleb(-2)
    if pa.types.is_floating(dtype):
        return sign * rng.choice(DOUBLES)
    if pa.types.is_timestamp(dtype):
        offset = timedelta(
            days=3 * rng.randrange(-20, 80), microseconds=rng.choice([-1, 0, 1])
        )
        return rng.choice([datetime(2024, 1, 1)] * 9 + [datetime(1970, 1, 1)]) + offset
    if pa.types.is_date(dtype):
        return date(2021, 1, 1) + timedelta(days=rng.choice([-400, -1, 0, 3, 1459]))
    if pa.types.is_struct(dtype):
        return {child.name: _random_value(rng, child) for child in dtype}
    if pa.types.is_list(dtype):
        return [_random_value(rng, dtype.value_field) for _ in range(rng.randrange(3))]
    return (
        rng.randbytes(rng.randrange(3))
        if pa.types.is_binary(dtype)
        else rng.random() < 0.5
    )


def _generate_rows(table: str, schema: pa.Schema, size: int) -> list[dict]:
    rng, key_field = random.Random(table), schema[0]
    rows = [
        {
            field.name: _random_value(
                rng, field, field.name not in _NON_NULL_COLUMNS[table]
            )
            for field in schema
        }
        for _ in range(min(size, 6) if table == "branches" else size)
    ]
    if table in _MASTER_TABLES + _FEED_TABLES:
        for index, row in enumerate(rows):
            row[key_field.name] = (
                f" W{index}" if pa.types.is_string(key_field.type) else index
            )
    else:
        for row in rows[: size // 3]:
            field = rng.choice(list(schema)[1:])
            rows.append(row | {field.name: _random_value(rng, field)})
    if table not in _MASTER_TABLES:
        rows += rows[: size // 10] + rows[:1] * (size // 2)
    rng.shuffle(rows)
    return rows


def write_edge_case_tables(schemas_dir: str, folder: Path, size: int) -> str:
    """Write each table with about `size` distinct rows, heavily duplicating one row in non-master tables."""
    for table in _NON_NULL_COLUMNS:
        schema = pq.read_schema(Path(schemas_dir) / f"{table}.parquet")
        arrow_table = pa.Table.from_pylist(_generate_rows(table, schema, size), schema)
        pq.write_table(arrow_table, folder / f"{table}.parquet")
    return str(folder)
