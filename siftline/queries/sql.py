"""DuckDB SQL fragments used to build the reference queries.

They implement the rules without Spark's parsers, so they provide an independent cross-check.
"""

from collections.abc import Iterable

_PADDING_PATTERN = r"[\x00-\x20\x7f]*"
_DATE_PATTERN = (
    rf"(?s)^{_PADDING_PATTERN}([+-]?[0-9]{{4,7}})"
    rf"(?:-([0-9]{{1,2}})(?:-([0-9]{{1,2}})(?:[ T].*)?)?)?{_PADDING_PATTERN}$"
)
_NUMBER_PATTERN = r"^(-?[0-9]+(?:\.[0-9]+)?)(?:\r\n|[\n\r\x{85}\x{2028}\x{2029}])?$"

COLUMNS = {
    "bank_transactions": (
        "transaction_id account_id customer_id branch_name channel currency amount total_price"
        " transaction_date note created_at"
    ).split(),
    "card_payments": (
        "payment_id account_id merchant terminal_code currency_code billed_amount unit_price"
        " approved card_token swiped_at"
    ).split(),
    "loan_contracts": (
        "loan_id customer_id payer_cust_id branch_code currency principal_amount fee_amount"
        " interest_total collateral_price total_instalments start_date maturity_date review_date"
        " terms"
    ).split(),
    "wire_transfers": (
        "transfer_ref customer_id currency amount value_date beneficiary route details"
    ).split(),
    "accounts": (
        "account_id customer_key branch_id product currency overdraft_amount balance total_locked"
        " opened_date last_activity_at row_id"
    ).split(),
    "account_holders": (
        "holder_id customer_id full_name email phone street_address home_branch custom_tag"
        " updated_by birth_date updated_at"
    ).split(),
    "branches": "branch_id branch_code branch_name district opened_date".split(),
    "lineitem": (
        "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax"
        " l_returnflag l_linestatus l_shipdate"
    ).split(),
}


def union(selects: Iterable[str]) -> str:
    """Combine SELECT statements with UNION ALL."""
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def trimmed(expr: str) -> str:
    """Trim leading and trailing spaces. DuckDB's default would also strip non-breaking spaces."""
    return f"trim({expr}, ' ')"


def upper(expr: str) -> str:
    """Uppercase a string, mapping sharp s to `SS`. DuckDB's default is a capital sharp s."""
    return f"upper(replace({expr}, 'ß', 'SS'))"


def money_text(expr: str) -> str:
    """Cast to a string, keeping only uppercase letters, digits, periods and minus signs."""
    return f"regexp_replace(CAST({expr} AS VARCHAR), '[^A-Z0-9.-]', '', 'g')"


def is_number(expr: str) -> str:
    """Check whether a string is a plain decimal number."""
    return f"regexp_matches({expr}, '{_NUMBER_PATTERN}')"


def number(expr: str) -> str:
    """Parse a plain decimal number, returning null for any other string."""
    return f"TRY_CAST(regexp_extract({expr}, '{_NUMBER_PATTERN}', 1) AS DOUBLE)"


def date(expr: str) -> str:
    """Parse a string as a date, returning null if it is invalid."""
    year, month, day = (
        f"TRY_CAST(regexp_extract({expr}, '{_DATE_PATTERN}', {group}) AS INTEGER)"
        for group in (1, 2, 3)
    )
    formatted = (
        f"printf('%07d-%d-%d', {year}, coalesce({month}, 1), coalesce({day}, 1))"
    )
    return f"TRY_CAST({formatted} AS DATE)"


def is_invalid_date(expr: str) -> str:
    """Check whether a string is non-null but does not parse as a date."""
    return f"({expr} IS NOT NULL AND {date(expr)} IS NULL)"


def is_missing(expr: str) -> str:
    """Check whether a value is null, empty or all spaces."""
    return f"coalesce({trimmed(f'CAST({expr} AS VARCHAR)')}, '') = ''"


def utc_day(timestamp: str) -> str:
    """Convert a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def utc_month(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its month in UTC."""
    return f"CAST(date_trunc('month', {utc_day(timestamp)}) AS DATE)"


def total(amount: str) -> str:
    """Sum a monetary amount, returning zero if there are no values."""
    return f"CAST(coalesce(sum({amount}), 0) AS DECIMAL(38, 2))"


def calendar(date_expr: str) -> str:
    """Derive the `Year`, `Month`, `Quarter`, `Week` and `Day` columns from a date."""
    parts = ("Year", "Month", "Quarter", "Week", "Day")
    return ", ".join(
        f'CAST({part.lower()}({date_expr}) AS INTEGER) AS "{part}"' for part in parts
    )


Check = tuple[str, str, str]


def _text_date_checks(column: str) -> list[Check]:
    return [(column, "Invalid dates", is_invalid_date(column))]


def _amount_checks(column: str) -> list[Check]:
    return [(column, "Negative amounts", f"{column} < 0")]


def _text_amount_checks(column: str) -> list[Check]:
    return [
        (column, "Invalid numeric data", f"NOT {is_number(column)}"),
        (column, "Negative amounts", f"{number(column)} < 0"),
    ]


def _customer_checks(column: str) -> list[Check]:
    return [(column, "Missing customer id", is_missing(column))]


# Each table's checks other than the null rule, as (column, label, condition) in label order.
CHECKS: dict[str, list[Check]] = {
    "bank_transactions": [
        *_text_date_checks("transaction_date"),
        *_text_amount_checks("amount"),
        *_amount_checks("total_price"),
        *_customer_checks("customer_id"),
    ],
    "card_payments": [*_amount_checks("billed_amount"), *_amount_checks("unit_price")],
    "loan_contracts": [
        *_text_date_checks("start_date"),
        *_text_date_checks("maturity_date"),
        *_text_amount_checks("principal_amount"),
        *_amount_checks("fee_amount"),
        *_text_amount_checks("interest_total"),
        *_amount_checks("collateral_price"),
        *_amount_checks("total_instalments"),
        *_customer_checks("customer_id"),
        *_customer_checks("payer_cust_id"),
    ],
    "wire_transfers": [*_amount_checks("amount"), *_customer_checks("customer_id")],
    "accounts": [
        *_amount_checks("overdraft_amount"),
        *_customer_checks("customer_key"),
    ],
    "account_holders": [
        *_text_date_checks("updated_by"),
        *_text_date_checks("birth_date"),
        *_customer_checks("customer_id"),
        *_customer_checks("custom_tag"),
    ],
    "branches": [],
    "lineitem": _amount_checks("l_extendedprice"),
}


def reasons(table: str) -> str:
    """Build the `validation_errors` expression for rows with this table's schema."""
    any_null = " OR ".join(f"{column} IS NULL" for column in COLUMNS[table])
    checks = [("", "Null values", any_null), *CHECKS[table]]
    labels = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END" for _, label, condition in checks
    )
    return f"concat_ws('; ', {labels})"


def validated(table: str) -> str:
    """Deduplicate a table and add `copies`, `validation_errors` and `is_valid`."""
    return f"""(
        SELECT *, {reasons(table)} AS validation_errors, validation_errors = '' AS is_valid
        FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL))"""


def valid(table: str) -> str:
    """Select a table's distinct valid rows."""
    return (
        f"(SELECT {', '.join(COLUMNS[table])} FROM {validated(table)} WHERE is_valid)"
    )


def invalid(table: str) -> str:
    """Select a table's distinct invalid rows with their validation errors."""
    return f"(SELECT * EXCLUDE (copies, is_valid) FROM {validated(table)} WHERE NOT is_valid)"


def cleansed_transactions(relation: str) -> str:
    """Cleanse a relation that has the transaction schema and add the calendar columns."""
    return f"""(
        SELECT *, {calendar("transaction_date")} FROM (
            SELECT transaction_id, account_id, {trimmed("customer_id")} AS customer_id,
                {upper(trimmed("branch_name"))} AS branch_name, {trimmed("channel")} AS channel,
                {money_text("currency")} AS currency, {money_text("amount")} AS amount, total_price,
                {date("transaction_date")} AS transaction_date, {trimmed("note")} AS note,
                {utc_day("created_at")} AS created_at
            FROM {relation}))"""


VALIDATION_COUNTS = """
    CAST(coalesce(sum(copies), 0) AS BIGINT) AS total_records,
    count(*) FILTER (is_valid) AS valid_records,
    count(*) FILTER (NOT is_valid) AS invalid_records,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates_removed"""

VALIDATED_TRANSACTIONS = validated("bank_transactions")
VALID_TRANSACTIONS = valid("bank_transactions")
INVALID_TRANSACTIONS = invalid("bank_transactions")
PUBLISHED_TRANSACTIONS = cleansed_transactions(VALID_TRANSACTIONS)
