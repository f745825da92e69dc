"""Streaming ingestion of raw invoice lines into staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.small import try_broadcast_keys
from payrisk.sources import lines, schemas
from payrisk.sources.buckets import SEQUENTIAL_ID_RUN_LENGTH
from payrisk.streaming.base import TableStream


class InvoiceStagingStream(TableStream):
    """Appends valid invoice lines to a typed table and invalid ones to a quarantine table, deduplicated by line ID.

    Lines are deduplicated against the target tables, so duplicates are detected however late they arrive, without
    unbounded streaming state. The lookup reads only the buckets containing the batch's line IDs.
    """

    input_schema = schemas.EXPORT_LINES
    table_schema = (
        "line_id bigint, file_name string, customer_id bigint, ref_month date, issue_date date, due_date date, "
        "paid_date date, amount double, rate double"
    )
    quarantine_schema = "line_id bigint, file_kind string, file_name string, reason string, line_text string"
    bucket_by, bucket_run = "line_id", SEQUENTIAL_ID_RUN_LENGTH

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = self._stored_table("quarantine", self.quarantine_schema)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_df = batch_df.where(F.col("file_kind") == "invoices")
        line_ids = try_broadcast_keys(batch_df, ["line_id"])
        validated_df = lines.validate_lines(batch_df, ["invoices"])
        valid_df = lines.parse_valid_lines(validated_df, "invoices")
        invalid_df = lines.get_invalid_lines(validated_df)
        for table, df in (self.table, valid_df), (self.quarantine, invalid_df):
            existing_df = table.read(before=version, matching=line_ids, near=batch_df)
            table.commit(version, df.join(existing_df, "line_id", "left_anti"))
