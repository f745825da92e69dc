"""Test row-level column functions on boundary values."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from payrisk.functions import codes, numbers
from payrisk.functions.dates import month_index
from payrisk.functions.outcomes import default_label, is_flagged, risk_band
from payrisk.operators.small import create_local_df
from payrisk.sources import schemas
from tests.ledgers import make_invoice


@pytest.fixture
def apply(spark):
    """Return a helper that maps each input to a rule's result. Tuple inputs are unpacked into multiple arguments."""

    def evaluate_rule(rule, inputs, data_type):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        df = create_local_df(
            spark, rows, ", ".join(f"c{i} {data_type}" for i in range(len(rows[0])))
        )
        return dict(
            zip(
                inputs,
                [
                    value
                    for (value,) in df.select(rule(*map(F.col, df.columns))).collect()
                ],
            )
        )

    return evaluate_rule


@pytest.mark.parametrize(
    "rule, data_type, expected",
    [
        (codes.individual_flag, "string", {"X": 1, None: 0, "x": None, "": None}),
        (codes.flag_text, "int", {1: "SIM", 0: "NÃO", None: "NÃO"}),
        (
            codes.clean_area_code,
            "string",
            {"11": "11", "(1": "INVÁLIDO", "20": "INVÁLIDO", " 20": " 20", None: None},
        ),
        (
            codes.area_region,
            "string",
            {"52": "5", " 1": " ", "": None, "INVÁLIDO": None, None: None},
        ),
        (codes.clean_postal_prefix, "string", {"na": None, "NA": "NA", "05": "05"}),
        (
            codes.postal_region,
            "string",
            {"13": "1", "05": "5", "00": "0", "4-": None, "7\n": None, "": None},
        ),
        (
            lambda prefix: codes.postal_region(prefix, keep_leading_zero=True),
            "string",
            {"05": "0", "13": "1"},
        ),
        (
            risk_band,
            "double",
            {
                0.19: "low",
                0.2: "moderate",
                0.45: "high",
                0.7: "high",
                0.71: "critical",
                None: None,
            },
        ),
        (is_flagged, "double", {0.5: False, 0.51: True}),
        (
            numbers.ratio_or_zero,
            "double",
            {(100, 50): 2, (100, 0): 0, (0, 0): 0, (1, None): 0, (1e300, 1e-300): 0},
        ),
        (
            lambda value: numbers.clip(value, 1.0, 2.0),
            "double",
            {0.5: 1, 1.5: 1.5, 9: 2, None: None},
        ),
        (
            partial(numbers.rounded_percent, decimals=2),
            "bigint",
            {(1, 800): 0.12, (107, 4000): 2.68, (0, 0): None},
        ),
        (
            partial(numbers.round_half_even, decimals=2),
            "double",
            {0.125: 0.12, 0.12500000000000003: 0.12, 0.135: 0.14},
        ),
        (
            lambda value: numbers.format_category(value, "double"),
            "double",
            {4.5: "4.50", 1200: "1200.00", None: None},
        ),
        (
            lambda start, end: month_index(end) - month_index(start),
            "date",
            {
                (date(2020, 1, 31), date(2020, 2, 1)): 1,
                (date(2020, 1, 31), date(2019, 12, 1)): -1,
            },
        ),
    ],
)
def test_rule_returns_expected_values(apply, rule, data_type, expected):
    assert apply(rule, list(expected), data_type) == expected


def test_default_label_starts_at_five_days_late_and_unpaid_label_is_configurable(spark):
    invoices_df = create_local_df(
        spark,
        [make_invoice(1, delay=delay) for delay in (-1, 4, 5, None)],
        schemas.INVOICES,
    )
    labels_df = invoices_df.select(
        default_label(),
        default_label(unpaid=1),
        default_label(unpaid=None),
        default_label(4),
    )
    assert list(zip(*labels_df.collect())) == [
        (0, 0, 1, 0),
        (0, 0, 1, 1),
        (0, 0, 1, None),
        (0, 1, 1, 0),
    ]
