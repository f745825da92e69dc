"""Read and write delimited text files with a header row."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from payrisk.sources import files


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    sep: str = ";",
    headers: Mapping[str, str] | None = None,
    optional: Collection[str] = (),
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited files, matching columns to ``schema`` by name, or inferring the schema if none is given.

    ``headers`` maps schema column names to file header names where they differ. Malformed values and missing columns
    not listed in ``optional`` raise an error. Empty fields and NaN are read as null, and quoted empty fields as empty
    strings. Large files are split across tasks, unless ``multi_line`` allows line breaks in quoted strings.
    """
    has_strings = schema is None or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    options = {
        "sep": sep,
        "header": True,
        "escape": '"',
        "nullValue": "\0",
        "multiLine": multi_line and has_strings,
    }
    if schema is None:
        return _nan_to_null(spark.read.csv(path, inferSchema=True, **options))

    expected_fields = {
        (headers or {}).get(field.name, field.name): field for field in schema
    }
    file_columns = spark.read.csv(path, **options).columns
    if missing := [
        name
        for name, field in expected_fields.items()
        if name not in file_columns and field.name not in optional
    ]:
        raise ValueError(
            f"{path} lacks the columns {missing}; its header, split at {sep!r}, has {file_columns}"
        )
    file_fields = [
        StructField(
            name,
            expected_fields[name].dataType if name in expected_fields else StringType(),
        )
        for name in file_columns
    ]
    df = spark.read.csv(
        path, StructType(file_fields), enforceSchema=False, mode="FAILFAST", **options
    )
    columns = [
        F.col(f"`{name}`").alias(field.name)
        for name, field in expected_fields.items()
        if name in file_columns
    ]
    return _nan_to_null(df.select(columns))


def write_delimited(df: DataFrame, output_dir: str, name: str, sep: str = ",") -> str:
    """Overwrite ``<output_dir>/<name>.csv`` with delimited part files, each with a header, and return its path."""
    path = f"{output_dir}/{name}.csv"
    files.check_safe_to_overwrite(df.sparkSession, path)
    df.write.csv(
        path,
        mode="overwrite",
        sep=sep,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return path


def _nan_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(~F.isnan(name), F.col(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )
