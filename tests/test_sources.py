"""I/O tests for tables, raw lines and scratch data. All file contents, including malformed ones, are synthetic."""

from dataclasses import replace
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from payrisk import Warehouse
from payrisk.plans import quality, splits
from payrisk.sources import files, lines, scratch
from payrisk.sources.delimited import write_delimited
from tests.compare import assert_same_rows
from tests.ledgers import LINES_AND_REASONS, make_invoice, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "processed"), str(tmp_path))


@pytest.mark.parametrize(
    "name", ["registry", "monthly_profile", "invoices", "payment_notices"]
)
def test_delimited_text_round_trip_is_exact(awkward, warehouse, name):
    original_df = awkward.read(name)
    warehouse = replace(warehouse, multi_line=True)
    write_delimited(original_df.repartition(2), warehouse.raw, name, sep=";")
    assert warehouse.read(name, "raw").dtypes == original_df.dtypes
    assert_same_rows(warehouse.read(name, "raw"), original_df, abs_tol=0)


def test_large_csv_with_quoted_text_is_read_in_multiple_partitions(
    warehouse, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "8k"})
    records = [
        f'{i};2020-01-31;11;;"retail; food";a.example;SMALL;05' for i in range(1_000)
    ]
    (tmp_path / "registry.csv").write_text(
        "\n".join([";".join(lines.SCHEMAS_BY_KIND["registry"].names), *records])
    )
    registry_df = warehouse.read("registry", "raw")
    assert registry_df.rdd.getNumPartitions() > 4
    assert_same_rows(
        registry_df.select("customer_id", "segment"),
        [(i, "retail; food") for i in range(1_000)],
    )


def test_parquet_table_with_missing_column_is_rejected_but_can_be_profiled(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, {"invoices": [make_invoice(1, delay=9)]})
    path = tmp_path / "invoices.parquet"
    pq.write_table(
        pq.read_table(path).rename_columns({"paid_date": "settled_on"}), path
    )
    with pytest.raises(ValueError, match=r"lacks the columns \['paid_date'\]"):
        splits.default_labels(spark, data_dir)
    profile_df = quality.table_profile(spark, data_dir).where(
        "table_name = 'invoices' AND column_no = 6"
    )
    assert profile_df.select("column_name", "n_filled").collect() == [("settled_on", 1)]


def test_temporary_tables_are_deleted_on_exit_and_stored_tables_remain(spark):
    with scratch.temporary_tables(spark) as store_temp:
        temp_df = store_temp(spark.range(3).selectExpr("'007' AS code", "id"))
        stored_df = scratch.store(temp_df, ["code"])
        temp_paths = temp_df.inputFiles()
    assert temp_paths and not any(files.exists(spark, path) for path in temp_paths)
    assert_same_rows(stored_df, [("007", i) for i in range(3)])


def test_raw_read_supports_name_mapping_and_reordered_or_extra_columns(spark, tmp_path):
    text = "STAFF;note;ref_month;CLIENT.NO;prev_income\n3;x;2023-01;1;NaN\n;;2023-02-01;2;9.5\n"
    (tmp_path / "monthly.csv").write_text(text)
    name_mapping = {
        "monthly_profile": "monthly",
        "headcount": "STAFF",
        "customer_id": "CLIENT.NO",
    }
    profile_df = Warehouse(spark, "unused", str(tmp_path), name_mapping).read(
        "monthly_profile", "raw"
    )
    assert profile_df.columns == [
        "customer_id",
        "ref_month",
        "prev_income",
        "headcount",
    ]
    assert_same_rows(
        profile_df, [(1, date(2023, 1, 1), None, 3.0), (2, date(2023, 2, 1), 9.5, None)]
    )


def test_schema_is_inferred_for_undeclared_table(warehouse, tmp_path):
    (tmp_path / "notes.csv").write_text("n,text\n1,a\n")
    assert warehouse.read("notes", "raw", sep=",").dtypes == [
        ("n", "int"),
        ("text", "string"),
    ]


def test_raw_read_raises_on_missing_column_or_malformed_value(warehouse, tmp_path):
    (tmp_path / "registry.csv").write_text("customer_id,signup_date\n1,2020-01-01\n")
    with pytest.raises(ValueError, match="lacks the columns"):
        warehouse.read("registry", "raw")
    (tmp_path / "monthly_profile.csv").write_text(
        "customer_id;ref_month;prev_income;headcount\n1;2023-13;1;1\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        warehouse.read("monthly_profile", "raw").collect()


@pytest.mark.parametrize(
    "arguments, error, message",
    [
        (("invoices",), FileNotFoundError, "invoices.parquet"),
        (("invoices", "raw"), FileNotFoundError, "invoices.csv"),
        (("invoices", "raw", "xlsx"), ValueError, "Unknown format"),
        (("invoices", "archive"), ValueError, "Unknown zone"),
    ],
)
def test_read_raises_descriptive_errors(warehouse, arguments, error, message):
    with pytest.raises(error, match=message):
        warehouse.read(*arguments)


@pytest.mark.parametrize("foreign", ["report.parquet", "report.parquet/notes.txt"])
def test_write_does_not_overwrite_unrelated_files(spark, tmp_path, foreign):
    (tmp_path / foreign).parent.mkdir(exist_ok=True)
    (tmp_path / foreign).write_text("keep me")
    with pytest.raises(FileExistsError, match="not replaced"):
        Warehouse(spark, str(tmp_path)).write("report", spark.range(1))
    assert (tmp_path / foreign).read_text() == "keep me"


def test_line_validation_reports_first_matching_reason(awkward):
    validated_df = (
        lines.validate_lines(awkward.read("export_lines"))
        .select("line_id", "reason")
        .distinct()
    )
    assert_same_rows(
        validated_df,
        [(line_id, reason) for line_id, (_, _, reason) in enumerate(LINES_AND_REASONS)],
    )


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    checkpoint_dir = scratch.get_checkpoint_folder(spark)
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_dir
    assert scratch.new_scratch_path(spark, "job").startswith(f"{checkpoint_dir}/job-")


def make_session_without_checkpoint_dir(master: str, settings: dict):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    configured_session = make_session_without_checkpoint_dir(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.new_scratch_path(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(make_session_without_checkpoint_dir("yarn", {}), "job")
