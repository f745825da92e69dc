"""Validation and cleaning of coded fields in the customer registry. Strings are compared exactly, without trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two-digit dialling codes that are not assigned to any area.
UNASSIGNED_AREA_CODES = (
    "00 20 23 25 26 29 30 36 39 40 50 56 57 58 59 60 70 72 76 78 80 90".split()
)

# Sentinel values used in the raw registry and in the cleaned tables.
INDIVIDUAL_FLAG = "X"
UNKNOWN_POSTAL_PREFIX = "na"
INVALID_AREA_CODE = "INVÁLIDO"
YES, NO = "SIM", "NÃO"


def individual_flag(raw_flag: Column) -> Column:
    """Return 1 for an individual, 0 for a company (null flag), and null for any other value."""
    return F.when(raw_flag == INDIVIDUAL_FLAG, 1).when(raw_flag.isNull(), 0)


def flag_text(flag: Column) -> Column:
    """Format a flag as ``YES`` or ``NO`` for reports; null maps to ``NO``."""
    return F.when(flag == 1, YES).otherwise(NO)


def area_code_fault(
    code: Column, unassigned: list[str] = UNASSIGNED_AREA_CODES
) -> Column:
    """Return the reason an area code is invalid, or null if it is valid or missing."""
    return F.when(code.startswith("("), "parenthesis").when(
        code.isin(unassigned), "unassigned"
    )


def clean_area_code(
    code: Column, unassigned: list[str] = UNASSIGNED_AREA_CODES
) -> Column:
    """Replace invalid area codes with ``INVALID_AREA_CODE``."""
    return F.when(area_code_fault(code, unassigned).isNull(), code).otherwise(
        INVALID_AREA_CODE
    )


def area_region(clean_code: Column) -> Column:
    """Return the first character of a cleaned area code, or null if the code is empty or invalid."""
    return F.when(
        ~clean_code.isin("", INVALID_AREA_CODE), F.substring(clean_code, 1, 1)
    )


def postal_prefix_fault(prefix: Column) -> Column:
    return F.when(prefix == UNKNOWN_POSTAL_PREFIX, "placeholder")


def clean_postal_prefix(prefix: Column) -> Column:
    return F.when(prefix != UNKNOWN_POSTAL_PREFIX, prefix)


def postal_region(prefix: Column, keep_leading_zero: bool = False) -> Column:
    """Extract the first digit of an all-digit prefix. Leading zeros are skipped by default, so '05' maps to '5'."""
    leading_zeros = "" if keep_leading_zero else "0*"
    return F.nullif(
        F.regexp_extract(prefix, rf"\A{leading_zeros}([0-9])[0-9]*\z", 1), F.lit("")
    )
