"""Small billing tables for tests. All customers, invoices and export lines are synthetic."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from payrisk.sources.schemas import SCHEMAS_BY_TABLE

LARGE_CUSTOMER = 5_000_000_000
CUSTOMER_WITHOUT_AMOUNTS = 7
MISTYPED_MONTH = 1 + 12 * (202 - 2023)


def month_start(month_no: int) -> date:
    """Return the first day of the given month, where month 1 is January 2023."""
    return date(2023 + (month_no - 1) // 12, (month_no - 1) % 12 + 1, 1)


def make_invoice(
    invoice_id: int,
    customer_id: int = 1,
    month_no: int = 1,
    amount: float | None = 100.0,
    delay: int | None = 0,
    rate: float | None = 4.5,
    term: int = 20,
) -> tuple:
    issue_date = month_start(month_no) + timedelta(invoice_id % 28)
    due_date = issue_date + timedelta(term)
    paid_date = None if delay is None else due_date + timedelta(delay)
    return (
        invoice_id,
        customer_id,
        month_start(month_no),
        issue_date,
        due_date,
        paid_date,
        amount,
        rate,
    )


def unpaid(row: tuple) -> tuple:
    """Drop the paid date from an invoice row to match the open_invoices schema."""
    return row[:5] + row[6:]


def sent_timestamp(hour: int) -> datetime:
    return datetime(2024, 12, 1, tzinfo=timezone.utc) + timedelta(hours=hour)


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every billing table to Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS_BY_TABLE.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def make_edge_case_ledger(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate billing tables with key skew, consecutive nulls, ties, gaps, orphan records and unusual strings.

    One customer has a third of the invoices. Invoice ids span the full 64-bit range, and open invoices overlap
    historical ones in both dates and ids.
    """
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [LARGE_CUSTOMER, -3, 0, *range(1, 25)]

    def random_invoice(invoice_id: int, months: range) -> tuple:
        customer_id = (
            LARGE_CUSTOMER if rng.random() < 1 / 3 else choice(customer_ids[1:-2])
        )
        amounts = [
            None,
            None,
            None,
            0.0,
            -40.0,
            100.0,
            100.0,
            round(rng.lognormvariate(5, 2), 2),
            rng.uniform(1, 300),
        ]
        amount = choice(amounts)
        is_slow_payment = rng.random() < 0.1 + 0.1 * (customer_id % 4)
        delay = choice(
            [5, 6, 40, 4] if is_slow_payment else [None, -3, -1, 0, 0, 0, 2, 4]
        )
        rate = choice([None, 4.5, 4.5, 4.99, 10.25])
        amount = None if customer_id == CUSTOMER_WITHOUT_AMOUNTS else amount
        return make_invoice(
            invoice_id,
            customer_id,
            choice(months),
            amount,
            delay,
            rate,
            term=choice([-345, 14, 30]),
        )

    def random_profile_values() -> tuple:
        return choice(
            [None, 0.0, 900.0, float(round(rng.lognormvariate(7, 1.5)))]
        ), choice([None, 0.0, 3.0, 3.0, 40.0])

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(rows, len(rows))

    invoice_ids = [rng.randrange(-(2**63), 2**63) for _ in range(300)] + [
        2**63 - 1 - i for i in range(303)
    ]
    invoices = [
        random_invoice(invoice_id, range(1, 15)) for invoice_id in invoice_ids[:-1]
    ]
    invoices.append(make_invoice(invoice_ids[-1], LARGE_CUSTOMER, MISTYPED_MONTH))
    open_ids = invoice_ids[:20] + list(range(100))
    registry = [
        (
            customer_id,
            choice([None, date(2020, 1, 31), date(2022, 6, 15), date(2024, 2, 29)]),
            choice([None, "", " 11", "(1", "20", "52", "11", "41", "INVÁLIDO"]),
            choice([None, None, "X", "x"]),
            choice(
                [None, "", "Indústria", "Indu\u0301stria", "retail", "Retail ", "total"]
            ),
            choice(
                [
                    None,
                    "a.example",
                    "A.EXAMPLE",
                    'semi;colon, "quote" \\ and\nline break',
                    "\uffff",
                    "\U0001f600",
                ]
            ),
            choice([None, "SMALL", "LARGE", "small"]),
            choice([None, "na", "00", "05", "13", "4-", "7\n", "٣٤", "0" * 25 + "9"]),
        )
        for customer_id in customer_ids
        if customer_id not in (4, 5)
    ]
    profiles = [
        (customer_id, month_start(i), *random_profile_values())
        for customer_id in customer_ids[:-1]
        for i in range(-1, 18)
        if rng.random() < 0.7
    ]
    scorers = {
        "fine": lambda: rng.random(),
        "grades": lambda: choice([None, 0.0, 0.1, 0.2, 0.3, 0.45, 0.5, 0.7, 0.9, 1.0]),
        "Grades": lambda: 0.5,
        "silent": lambda: None,
    }
    scores = [
        (i, name, score_fn())
        for name, score_fn in scorers.items()
        for i in rng.sample([*invoice_ids, 1, 2], 200)
    ]
    for name, delay in ("only good", 0), ("only bad", 40):
        scores += [
            (row[0], name, rng.random())
            for row in invoices[:200]
            if row[5] == row[4] + timedelta(delay)
        ]
    updates = [
        (
            i,
            choice(customer_ids),
            month_start(rng.randrange(16, 20)),
            *random_profile_values(),
            sent_timestamp(rng.randrange(4)),
        )
        for i in range(150)
    ]
    notices = [
        (
            i,
            choice([*open_ids, -77]),
            choice([None, month_start(9), month_start(14), month_start(20)]),
            sent_timestamp(rng.randrange(4)),
        )
        for i in range(200)
    ]
    return {
        "registry": registry,
        "monthly_profile": profiles,
        "invoices": invoices,
        "open_invoices": [
            unpaid(random_invoice(invoice_id, range(9, 19))) for invoice_id in open_ids
        ],
        "export_lines": add_duplicates_and_shuffle(export_lines()),
        "bureau_scores": add_duplicates_and_shuffle(scores),
        "profile_updates": add_duplicates_and_shuffle(updates),
        "payment_notices": add_duplicates_and_shuffle(notices),
    }


def make_null_ledger() -> dict[str, list[tuple]]:
    """Return the edge-case tables with every nullable column set to null."""
    required_suffixes = (
        "_id",
        "ref_month",
        "issue_date",
        "due_date",
        "sent_at",
        "scorer",
        "file_kind",
        "file_name",
    )

    def nullify_optional_columns(name: str, row: tuple) -> tuple:
        return tuple(
            value if column.endswith(required_suffixes) else None
            for column, value in zip(SCHEMAS_BY_TABLE[name].names, row)
        )

    return {
        name: [nullify_optional_columns(name, row) for row in rows]
        for name, rows in make_edge_case_ledger().items()
    }


# Synthetic export lines, many deliberately malformed, each with its expected rejection reason (None if valid).
LINES_AND_REASONS = [
    ("invoices", "1;2023-01;2023-01-05;2023-01-25;2023-02-01;100.50;4.5", None),
    ("invoices", "1;2023-01;2023-01-05;2023-01-25;2023-02-01;100.50;4.5", None),
    ("invoices", "0000000000000000000000007;2023-02-15;;;;-3;", None),
    ("invoices", "9223372036854775807;2024-02;2024-02-29;9999-12-31;;0;0", None),
    ("invoices", "2;2023-03;0202-03-01;1582-10-10;;1;1", None),
    ("invoices", "9223372036854775808;2023-01;;;;;", "customer_id"),
    ("invoices", "-1;2023-13;;;;x;", "customer_id"),
    ("invoices", ";2023-01;;;;;", "customer_id"),
    ("invoices", "١;2023-01;;;;;", "customer_id"),
    ("invoices", " 1;2023-01;;;;;", "customer_id"),
    ("invoices", "1;;;;;;", "date"),
    ("invoices", "1;2023-1;;;;;", "date"),
    ("invoices", "1;2023-01;2023-02-29;;;1,5;", "date"),
    ("invoices", "1;2023-01;2023-01;;;;", "date"),
    ("invoices", "1;2023-01;;25/01/2023;;;", "date"),
    ("invoices", "1;2023-01;;;0000-01-01;;", "date"),
    ("invoices", "1;2023-01;;;;1e3;", "number"),
    ("invoices", "1;2023-01;;;;.5;", "number"),
    ("invoices", "1;2023-01;;;;NaN;", "number"),
    ("invoices", "1;2023-01;;;;1;4.5 ", "number"),
    ("invoices", "1;2023-01;;;;1;4.5\u2028", "number"),
    ("invoices", "1,2023-01,,,,1,4.5", "field_count"),
    ("invoices", "1;2023-01;;;;1;4.5;", "field_count"),
    ("invoices", " ", "field_count"),
    ("profile", "1;2023-01;;3", None),
    ("profile", "2;2023-01-01;99999999999999999999;4", None),
    ("profile", "Customer_id;ref_month;prev_income;headcount", "customer_id"),
    ("registry", '1;2020-01-31;05;X; "retail;;small;na', None),
    ("registry", "2;;;;;;;07", None),
    ("registry", "3;2020-01;;;;;;", "date"),
]
SKIPPED_LINES = [
    ("invoices", None),
    ("invoices", ""),
    ("invoices", "customer_id;ref_month;issue_date;due_date;paid_date;amount;rate"),
    ("profile", "customer_id;ref_month;prev_income;headcount"),
    ("memo", "not a billing file"),
]


def export_lines() -> list[tuple]:
    lines = [(kind, text) for kind, text, _ in LINES_AND_REASONS] + SKIPPED_LINES
    return [
        (line_id, kind, f"branch/{kind}.csv", text)
        for line_id, (kind, text) in enumerate(lines)
    ]
