"""Split rows into contiguous shards of nearly equal byte size using a distributed prefix sum over DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.slicing import SLICE, Slicing
from payrisk.operators.small import collect_bounded, create_local_df


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 if null) plus one byte for a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def compute_prefix_sums(
    df: DataFrame, order: Sequence[str], size: Column
) -> tuple[DataFrame, int]:
    """Return a DataFrame of ``row`` (a struct), ``size``, ``bytes_before`` and ``rows_before``, and the total bytes.

    Rows are range-partitioned by ``order`` into a bounded number of slices. Each slice computes its own running
    totals, offset by the totals of the preceding slices.
    """
    sized_df = df.select(
        F.struct("*").alias("row"), F.struct(*order).alias("key"), size.alias("size")
    )
    sliced_df = Slicing.of(sized_df, [], [F.col("key"), F.col("size")]).assign(sized_df)
    slice_totals = collect_bounded(
        sliced_df.groupBy(SLICE).agg(F.sum("size"), F.count("*")), "ranges"
    )
    slice_offsets, total_bytes, total_rows = [], 0, 0
    for slice_id, n_bytes, n_rows in sorted(slice_totals):
        slice_offsets.append((slice_id, total_bytes, total_rows))
        total_bytes = total_bytes + n_bytes
        total_rows = total_rows + n_rows
    slice_offsets = create_local_df(
        df.sparkSession, slice_offsets, f"{SLICE} int, first_byte long, first_row long"
    )

    running_window = (
        Window.partitionBy(SLICE)
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    bytes_before = (
        F.col("first_byte") + F.sum("size").over(running_window) - F.col("size")
    )
    rows_before = F.col("first_row") + F.row_number().over(running_window) - 1
    joined_df = sliced_df.join(F.broadcast(slice_offsets), SLICE)
    return (
        joined_df.select(
            "row",
            "size",
            bytes_before.alias("bytes_before"),
            rows_before.alias("rows_before"),
        ),
        total_bytes,
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    order: Sequence[str] = ("doc_id",),
    size: Column | None = None,
) -> DataFrame:
    """Add or replace the columns ``size``, ``shard`` and ``slot`` (the zero-based row number within each shard).

    Rows are sorted by ``order`` and split into equal byte ranges. Each row goes to the shard containing its
    midpoint, so a shard deviates from the target size by at most the largest row, and a very large row can leave
    shards empty. Nulls sort first and ties are broken by size; remaining ties, such as duplicate rows, each get
    their own slot. ``size`` must be positive and defaults to ``record_size``. All other columns are preserved, and
    empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    prefix_sums, total_bytes = compute_prefix_sums(
        df, order, record_size() if size is None else size
    )
    shard = F.expr(
        f"CAST(2 * bytes_before + size AS DECIMAL(20)) * {n_shards} DIV {2 * max(total_bytes, 1)}"
    )
    prefix_sums = prefix_sums.withColumn("shard", shard.cast("int"))
    shard_offsets = prefix_sums.groupBy("shard").agg(
        F.min("rows_before").alias("opening")
    )
    slot = F.col("rows_before") - F.col("opening")
    row = (
        F.col("row")
        .withField("size", F.col("size"))
        .withField("shard", F.col("shard"))
        .withField("slot", slot)
    )
    return (
        prefix_sums.join(F.broadcast(shard_offsets), "shard")
        .select(row.alias("row"))
        .select("row.*")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard to a new path. A shard can span many tasks; files are sorted by slot."""
    file_idx = F.expr(f"slot DIV {rows_per_file}")
    sorted_df = sharded_df.repartition("shard", file_idx).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
