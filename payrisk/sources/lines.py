"""Parse raw export lines into typed rows and report an error reason for each malformed line.

The input has ``line_id``, ``file_kind``, ``file_name`` and ``line_text`` columns. Rows that share a ``line_id`` are
duplicates and are counted once. Fields are semicolon-delimited and are neither quoted nor trimmed.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from payrisk.functions import parsing
from payrisk.sources import schemas

SEPARATOR = ";"
SCHEMAS_BY_KIND = {
    "registry": schemas.REGISTRY,
    "profile": schemas.MONTHLY_PROFILE,
    "invoices": schemas.without(schemas.INVOICES, "invoice_id"),
}
REQUIRED_FIELDS = ("customer_id", "ref_month")
# Error reason reported for a parse failure of each data type, most severe first.
PARSE_ERROR_REASONS = {
    schemas.ID: "customer_id",
    schemas.DATE: "date",
    schemas.NUMBER: "number",
}
PARSERS = {
    schemas.ID: parsing.parse_id,
    schemas.DATE: parsing.parse_date,
    schemas.NUMBER: parsing.parse_number,
}


def validate_lines(
    lines: DataFrame, kinds: Iterable[str] = tuple(SCHEMAS_BY_KIND)
) -> DataFrame:
    """Return data lines of the given file kinds with their ``fields`` and an error ``reason`` (null if valid)."""
    kinds = list(kinds)
    return _split_lines(lines, kinds).withColumn(
        "reason",
        _case_by_file_kind(
            {kind: _error_reason(SCHEMAS_BY_KIND[kind]) for kind in kinds}
        ),
    )


def parse_valid_lines(validated_df: DataFrame, kind: str) -> DataFrame:
    """Parse the valid lines of a file kind into deduplicated, typed rows with ``line_id`` and ``file_name``."""
    return _parse_fields(
        validated_df.where((F.col("file_kind") == kind) & F.col("reason").isNull()),
        kind,
    ).distinct()


def parse_lines_excluding(
    lines: DataFrame, kind: str, invalid_df: DataFrame
) -> DataFrame:
    """Parse unvalidated lines, excluding those already identified by ``get_invalid_lines``.

    Returns the same rows as ``parse_valid_lines``. The anti join and deduplication share a single shuffle.
    """
    parsed_df = _parse_fields(_split_lines(lines, [kind]), kind).repartition("line_id")
    return parsed_df.join(
        invalid_df.where(F.col("file_kind") == kind), "line_id", "left_anti"
    ).distinct()


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the deduplicated invalid lines with their error reason and original text."""
    invalid_df = validated_df.where(F.col("reason").isNotNull())
    return invalid_df.select(
        "line_id", "file_kind", "file_name", "reason", "line_text"
    ).distinct()


def infer_field_types(lines: DataFrame) -> DataFrame:
    """Count each field's values by type and infer the narrowest data type that fits them all."""
    field_names = _case_by_file_kind(
        {kind: F.lit(schema.names) for kind, schema in SCHEMAS_BY_KIND.items()}
    )
    values = (
        _split_lines(
            lines.select("line_id", "file_kind", "line_text").distinct(),
            list(SCHEMAS_BY_KIND),
        )
        .where(F.size("fields") == F.size(field_names))
        .select("file_kind", F.posexplode("fields").alias("place", "text"))
    )
    counts = (
        values.withColumn("form", parsing.infer_value_type(F.col("text")))
        .groupBy("file_kind", "place")
        .agg(
            *[
                F.count_if(F.col("form") == value_type).alias(f"n_{value_type}")
                for value_type in parsing.VALUE_TYPES
            ]
        )
    )
    has_numbers = F.col("n_integer") + F.col("n_decimal") > 0
    has_dates = F.col("n_date") > 0
    inferred_type = (
        F.when((F.col("n_text") > 0) | (has_numbers == has_dates), "string")
        .when(has_dates, "date")
        .when(F.col("n_decimal") > 0, "double")
        .otherwise("bigint")
    )
    return counts.select(
        "file_kind",
        field_names[F.col("place")].alias("column_name"),
        *[f"n_{value_type}" for value_type in parsing.VALUE_TYPES],
        inferred_type.alias("inferred_type"),
    )


def _split_lines(lines: DataFrame, kinds: list[str]) -> DataFrame:
    text = F.col("line_text")
    header = _case_by_file_kind(
        {kind: F.lit(SEPARATOR.join(SCHEMAS_BY_KIND[kind].names)) for kind in kinds}
    )
    data_lines = lines.where(
        F.col("file_kind").isin(kinds) & (text != "") & (text != header)
    )
    # The explode blocks predicate pushdown, so each line is split once rather than once per validated field.
    return data_lines.withColumn("fields", F.explode(F.array(F.split(text, SEPARATOR))))


def _parse_fields(split_df: DataFrame, kind: str) -> DataFrame:
    fields = [
        parsing.parse_text(F.get("fields", index))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(SCHEMAS_BY_KIND[kind])
    ]
    return split_df.select("line_id", "file_name", *fields)


def _case_by_file_kind(exprs_by_kind: dict[str, Column]) -> Column:
    return F.coalesce(
        *[
            F.when(F.col("file_kind") == kind, expr)
            for kind, expr in exprs_by_kind.items()
        ]
    )


def _is_invalid_field(field: StructField, index: int) -> Column:
    text = F.get("fields", index)
    parse = (
        parsing.parse_month if field.name == "ref_month" else PARSERS[field.dataType]
    )
    return (
        parse(text).isNull()
        if field.name in REQUIRED_FIELDS
        else (text != "") & parse(text).isNull()
    )


def _error_reason(schema: StructType) -> Column:
    reason_expr = F.when(F.size("fields") != len(schema), "field_count")
    for data_type, reason in PARSE_ERROR_REASONS.items():
        checks = [
            _is_invalid_field(field, index)
            for index, field in enumerate(schema)
            if field.dataType == data_type
        ]
        reason_expr = reason_expr.when(reduce(or_, checks, F.lit(False)), reason)
    return reason_expr
