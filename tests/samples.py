"""A small synthetic payments dataset that violates every validation rule at least once."""

from decimal import Decimal

SCHEMA = (
    "transaction_id int, customer_id string, branch_name string, currency string, amount string,"
    " total_price decimal(12,2), transaction_date string"
)


def make_payment(
    number,
    customer="C1",
    branch="west",
    currency="USD",
    amount="1",
    price="1",
    day="2024",
):
    return number, customer, branch, currency, amount, Decimal(price), day


VALID_ROWS = [
    make_payment(1, branch=" north ", amount="10.50", day="2024-03-05"),
    make_payment(1, branch="north", amount="10.50", day="2024-03-05"),
    make_payment(
        2, branch="South", currency="usd", amount="0", price="0", day="2021-01-01"
    ),
    make_payment(
        3, branch="east", currency="Gbp", amount="-0.00", day="2024-12-30 23:59:59"
    ),
]
REJECTION_REASONS = {
    make_payment(4, customer=None): "Null values; Missing customer id",
    make_payment(5, customer="   "): "Missing customer id",
    make_payment(6, branch=None): "Null values",
    make_payment(7, amount="$1,200.00"): "Invalid numeric data",
    make_payment(8, amount=" 5.00"): "Invalid numeric data",
    make_payment(9, amount="-5", price="-5"): "Negative amounts; Negative amounts",
    make_payment(10, day="2024-02-30"): "Invalid dates",
    make_payment(
        11, customer="", currency=None, amount="abc", price="-1", day="nope"
    ): (
        "Null values; Invalid dates; Invalid numeric data; Negative amounts; Missing customer id"
    ),
}
REJECTED_ROWS_WITH_REASONS = [
    (*row, reasons) for row, reasons in REJECTION_REASONS.items()
]
ROWS = [*VALID_ROWS, *REJECTION_REASONS, VALID_ROWS[0], make_payment(4, customer=None)]

CORRECTION_SCHEMA = f"correction_id int, change_kind string, submitted_at int, {SCHEMA}"


def make_replacement(correction_id, submitted_at, row):
    return correction_id, "replace", submitted_at, *row


def make_void(correction_id, submitted_at, number):
    return correction_id, "void", submitted_at, number, *[None] * 6


def create_payments_df(spark, rows=ROWS):
    return spark.createDataFrame(rows, SCHEMA)


def create_corrections_df(spark, rows):
    return spark.createDataFrame(rows, CORRECTION_SCHEMA)
