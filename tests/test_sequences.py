"""Check that sliced windows and joins match their unsliced equivalents regardless of slice boundaries."""

import random
from dataclasses import replace
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from payrisk.operators.sequences import Sequences, lag_names, with_rank
from payrisk.operators.slicing import MIN_SLICE_ROWS_SETTING, SLICE, Slicing
from payrisk.operators.small import create_local_df
from tests.compare import assert_same_rows

SCHEMA = "grp string, step int, value bigint"
GROUPS = ["large"] * 6 + [None, None, "a", "b"]


@pytest.fixture(params=[1, 2, 11, 1_000], ids="slices of {}".format)
def rows(request, settings):
    """Return randomly ordered rows with a skewed group, a null group key and long runs of null values."""
    settings(
        {
            MIN_SLICE_ROWS_SETTING: str(request.param),
            "spark.sql.shuffle.partitions": "32",
        }
    )
    rng = random.Random(request.param)
    data = [
        (
            rng.choice(GROUPS),
            step,
            None if step % 40 < 17 or rng.random() < 0.3 else step,
        )
        for step in range(120)
    ]
    return rng.sample(data, len(data))


def sort_and_group_rows(rows):
    sorted_rows = sorted(rows, key=lambda row: (str(row[0]), row[1]))
    return [
        list(group_rows)
        for _, group_rows in groupby(sorted_rows, key=lambda row: row[0])
    ]


def test_lookback_matches_python_reference(spark, rows):
    expected = []
    for group_rows in sort_and_group_rows(rows):
        forward_filled = [None] * 3
        for position, (group, step, value) in enumerate(group_rows, start=1):
            forward_filled.append(forward_filled[-1] if value is None else value)
            expected.append((group, step, position, *forward_filled[:-5:-1]))
    result = (
        Sequences.of(create_local_df(spark, rows, SCHEMA), ["grp"], ["step"])
        .with_lookback("value", 3)
        .to_frame()
    )
    assert_same_rows(
        result.select("grp", "step", "position", "value", *lag_names("value", 3)),
        expected,
    )


def test_running_sums_match_python_reference(spark, rows):
    expected = []
    for group_rows in sort_and_group_rows(rows):
        steps = [step for _, step, _ in reversed(group_rows)]
        expected += [
            (group_rows[0][0], step, cumsum, sum(steps))
            for step, cumsum in zip(steps, accumulate(steps))
        ]
    descending = Sequences.of(
        create_local_df(spark, rows, SCHEMA), ["grp"], [-F.col("step")]
    )
    result = descending.with_running_sums({"so_far": F.col("step")}).to_frame()
    assert_same_rows(result.select("grp", "step", "so_far", "so_far_total"), expected)


def test_salted_join_matches_unsalted_join(spark, rows):
    df = create_local_df(spark, rows, SCHEMA)
    lookup_df = create_local_df(
        spark,
        [("large", "L"), ("a", "A"), ("absent", "X"), (None, "N")],
        "grp string, name string",
    )
    assert_same_rows(
        Sequences.of(df, ["grp"], ["step"]).join(lookup_df).to_frame(),
        df.join(lookup_df, "grp", "left"),
    )


def test_salted_join_accepts_narrower_key_type(spark):
    fact_df = spark.range(200).select(F.lit(7).cast("bigint").alias("key"), "id")
    lookup_df = create_local_df(spark, [(7, "seven")], "key int, name string")
    assert (
        Sequences.of(fact_df, ["key"], ["id"])
        .join(lookup_df, how="inner")
        .to_frame()
        .count()
        == 200
    )


def test_only_skewed_group_is_split_into_slices(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") < 30_000, -1).otherwise(F.col("id") % 5_000).alias("grp"),
        "id",
    )
    slice_sizes_df = (
        Sequences.of(df, ["grp"], [F.xxhash64("id")]).rows.groupBy("grp", SLICE).count()
    )
    max_slice_size, n_small_slices = slice_sizes_df.agg(
        F.max("count"), F.count_if(F.col("grp") >= 0)
    ).first()
    assert max_slice_size < 90_000 / 16
    assert n_small_slices == 5_000


def test_large_slice_boundary_list_is_not_inlined_in_plan(spark):
    df = spark.range(80_000).select((F.col("id") % 3).alias("grp"), "id")
    bounds_df = df.select(
        F.struct(
            F.xxhash64(F.lit(0), "grp").alias("hash"), F.col("id").alias("by0")
        ).alias("key")
    )
    hashes, keys = zip(
        *bounds_df.orderBy("key").select("key.hash", F.to_json("key")).collect()
    )
    slicing = replace(
        Slicing.of(df, ["grp"], [F.col("id")]), cuts=keys, cut_hashes=hashes
    )
    numbered_df = (
        Sequences(slicing.assign(df), ["grp"], [F.col("id")], slicing)
        .with_position("number")
        .rows
    )
    assert len(numbered_df._jdf.queryExecution().executedPlan().toString()) < 200_000
    actual = numbered_df.toArrow().to_pandas()
    assert (actual.number == actual.id // 3 + 1).all() and sorted(
        actual[SLICE]
    ) == list(range(1, 80_001))


def test_slices_are_deterministic_after_shuffle_output_loss(spark):
    df = spark.range(5_000, numPartitions=7).select(F.xxhash64("id").alias("step"))
    numbered_df = Sequences.of(df, [], ["step"]).with_position("number").rows
    original_rows = numbered_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df, original_rows)
    assert [row.number for row in sorted(original_rows)] == list(range(1, 5_001))


def test_rank_breaks_ties_by_code_point(spark):
    names = ["B", "a", "é", "\uffff", "\U0001f600"]
    summary_df = create_local_df(
        spark,
        [(name, 1) for name in reversed(names)] + [("z", 2)],
        "name string, n int",
    )
    ranked_df = with_rank(summary_df, [], [-F.col("n"), "name"])
    assert [row.name for row in ranked_df.orderBy("place").collect()] == ["z", *names]
