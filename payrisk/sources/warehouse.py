"""Named tables in a raw zone (delimited text) and a processed zone (Parquet)."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources import files, schemas
from payrisk.sources.delimited import read_delimited

ZONE_FORMATS = {"raw": "csv", "processed": "parquet"}


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables at ``<zone folder>/<name>.<format>``, each a single file or a directory of files.

    ``raw_names`` maps table and column names to the names used in the raw files. ``multi_line`` allows line
    breaks in quoted fields, but makes files with string columns unsplittable, so each is read by a single task.
    """

    spark: SparkSession
    processed: str
    raw: str | None = None
    raw_names: Mapping[str, str] = field(default_factory=dict)
    multi_line: bool = False

    def path(
        self, name: str, zone: str = "processed", file_format: str | None = None
    ) -> str:
        if zone not in ZONE_FORMATS:
            raise ValueError(
                f"Unknown zone {zone!r}; use one of {sorted(ZONE_FORMATS)}"
            )
        file_format = file_format or ZONE_FORMATS[zone]
        if file_format not in ZONE_FORMATS.values():
            raise ValueError(
                f"Unknown format {file_format!r}; use one of {sorted(ZONE_FORMATS.values())}"
            )
        folder = self.raw if zone == "raw" else self.processed
        if not folder:
            raise ValueError(f"This warehouse has no {zone} folder")
        stem = self.raw_names.get(name, name) if zone == "raw" else name
        return f"{folder}/{stem}.{file_format}"

    def read(
        self,
        name: str,
        zone: str = "processed",
        file_format: str | None = None,
        sep: str = ";",
    ) -> DataFrame:
        """Read a table, defaulting to the zone's file format. All columns in its declared schema are required."""
        path = self._existing_path(name, zone, file_format)
        schema = schemas.SCHEMAS_BY_TABLE.get(name)
        if path.endswith(".csv"):
            return read_delimited(
                self.spark,
                path,
                schema,
                sep,
                self.raw_names,
                ["invoice_id"],
                self.multi_line,
            )
        df = self.spark.read.parquet(path)
        if schema is None:
            return df
        actual_cols = [column.lower() for column in df.columns]
        if missing_cols := [
            column for column in schema.names if column not in actual_cols
        ]:
            raise ValueError(
                f"{path} lacks the columns {missing_cols}; it has {df.columns}"
            )
        # The registry's is_individual column is a string before cleaning and numeric after, so use the file schema.
        return (
            df if name == "registry" else self.spark.read.schema(schema).parquet(path)
        )

    def read_as_stored(self, name: str) -> DataFrame:
        """Read a processed table using its file schema instead of the declared schema."""
        return self.spark.read.parquet(self._existing_path(name))

    def _existing_path(
        self, name: str, zone: str = "processed", file_format: str | None = None
    ) -> str:
        path = self.path(name, zone, file_format)
        if not files.exists(self.spark, path):
            raise FileNotFoundError(f"Table {name!r} not found at {path}")
        return path

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a processed table and return the written rows."""
        path = self.path(name)
        files.check_safe_to_overwrite(self.spark, path)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @property
    def registry(self) -> DataFrame:
        return self.read("registry")

    @property
    def profile(self) -> DataFrame:
        return self.read("monthly_profile")

    @property
    def invoices(self) -> DataFrame:
        return self.read("invoices")

    @property
    def open_invoices(self) -> DataFrame:
        return self.read("open_invoices")
