"""Ingestion of raw export lines, source tables and incremental updates.

Tables are written to ``output_dir``, or to a new directory under the shared checkpoint directory.
"""

from pyspark.sql import DataFrame, SparkSession

from payrisk.jobs import staging
from payrisk.jobs.refresh import ProfileStore
from payrisk.operators import features
from payrisk.operators.reshape import union_with_source
from payrisk.sources import files, lines
from payrisk.sources.scratch import new_scratch_path
from payrisk.sources.warehouse import Warehouse


def stage_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse export lines into three typed tables and a quarantine table, and return the staged typed rows."""
    warehouse = Warehouse(spark, data_dir)
    staged = staging.stage_lines(
        warehouse.read("export_lines"), _get_target_warehouse(warehouse, output_dir)
    )
    columns = dict.fromkeys(
        name for schema in lines.SCHEMAS_BY_KIND.values() for name in schema.names
    )
    return union_with_source(staged, "file_kind").select(
        "line_id", "file_kind", *columns
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write malformed export lines and their error reasons to a quarantine table."""
    warehouse = Warehouse(spark, data_dir)
    return staging.quarantine_lines(
        warehouse.read("export_lines"), _get_target_warehouse(warehouse, output_dir)
    )


def branch_training_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the branch offices' raw export lines and compute invoice labels and engineered features."""
    warehouse = Warehouse(spark, data_dir)
    staged = staging.stage_lines(
        warehouse.read("export_lines"), _get_target_warehouse(warehouse, output_dir)
    )
    return features.engineered_table(
        staged["invoices"], staging.get_staged_customers(staged)
    )


def raw_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type of each field in the export files from all of its values."""
    return lines.infer_field_types(Warehouse(spark, data_dir).read("export_lines"))


def clean_and_stage_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and stage the three source tables, and return row, customer and unregistered customer counts."""
    warehouse = Warehouse(spark, data_dir)
    return staging.clean_and_stage(
        warehouse.registry,
        warehouse.profile,
        warehouse.invoices,
        _get_target_warehouse(warehouse, output_dir),
    )


def profile_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming profile updates into the stored profile table and return the result."""
    warehouse = Warehouse(spark, data_dir)
    store = ProfileStore(spark, output_dir or new_scratch_path(spark, "profile"))
    registry = warehouse.registry
    store.create(warehouse.profile, registry)
    store.merge(warehouse.read("profile_updates"), registry)
    return store.read()


def _get_target_warehouse(source: Warehouse, output_dir: str | None) -> Warehouse:
    """Return the staging warehouse. It needs a separate directory because staged tables reuse source table names."""
    if output_dir and files.is_same_path(source.spark, output_dir, source.processed):
        raise ValueError(f"Staging into {output_dir} would replace the source tables")
    return Warehouse(
        source.spark, output_dir or new_scratch_path(source.spark, "staged")
    )
