"""Encode DataFrame columns as a feature vector, using statistics fitted on the training data only.

MLlib's built-in stages would give different results: its imputer uses an approximate median and can't impute strings,
and its scaler divides by the sample standard deviation.
"""

import math
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.numbers import format_category, to_canonical_string
from payrisk.operators.lookups import CategoryTable
from payrisk.operators.quantiles import compute_column_quantiles
from payrisk.operators.reshape import aggregate_by_feature, summarise_columns, union_all
from payrisk.operators.sequences import with_row_number
from payrisk.operators.small import collect_bounded, join_small, create_local_df
from payrisk.session import run_concurrently
from payrisk.sources.scratch import materialize, store

CATEGORIES_SCHEMA = (
    "feature string, category string, n_obs bigint, value int, name string"
)
CATALOG_SCHEMA = (
    "feature_no int, feature string, source_column string, "
    "fill_value double, center double, spread double, is_mode boolean"
)

# Vectors up to this length are dense, which makes them much faster to build and for trees to read.
MAX_DENSE_INPUTS = 128

# Computing moments for more columns at once would need too many partial aggregates for Spark's code generation.
COLUMNS_PER_SCAN = 8

# Training makes many short passes, so a partition should justify the task overhead and still fit in memory. MLlib
# samples split candidates per partition, so the partition count depends only on the row count, never on the cluster.
MIN_PARTITION_ROWS = 8_000
USUAL_PARTITIONS = 8
MAX_PARTITION_ROWS = 250_000


class ScalerStats(NamedTuple):
    """Imputation and scaling statistics for a numeric column. They are None if all training values were missing."""

    column: str
    fill_value: float | None = None
    center: float | None = None
    spread: float | None = None

    def standardized(self) -> Column:
        if self.fill_value is None:
            return F.lit(0.0)
        return (
            _impute_missing(self.column, self.fill_value) - self.center
        ) / self.spread


class Vocabulary(NamedTuple):
    """A categorical column's training cardinality and the index of its mode, which is used to impute nulls."""

    column: str
    data_type: str
    size: int = 0
    mode_no: int = 0

    @property
    def number_column(self) -> str:
        return f"{self.column}_no"

    def indicators(self) -> Column:
        """Return the row's category as a one-hot array, which is all zeros for a value unseen in training."""
        index = F.col(self.number_column)
        runs = [
            (0.0, index),
            (1.0, (index < self.size).cast("int")),
            (0.0, self.size - 1 - index),
        ]
        return F.concat(*[F.array_repeat(F.lit(value), count) for value, count in runs])


class EncodedRows(NamedTuple):
    """Features as plain columns: the standardised numeric columns (``numbers``) and one index per categorical column.

    ``categories`` maps each index column to its cardinality. ``rows`` also contains ``invoice_id`` and ``label``.
    """

    rows: DataFrame
    n_rows: int
    numbers: list[str]
    categories: dict[str, int]

    @property
    def n_inputs(self) -> int:
        return len(self.numbers) + sum(self.categories.values())


def repartition_for_training(rows: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition by invoice to avoid skew and make training independent of the input's storage layout."""
    n_parts = max(
        min(USUAL_PARTITIONS, math.ceil(n_rows / MIN_PARTITION_ROWS)),
        math.ceil(n_rows / MAX_PARTITION_ROWS),
    )
    return (
        rows.repartition(n_parts, "invoice_id")
        .sortWithinPartitions("invoice_id")
        .drop("invoice_id")
    )


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the ``features`` vector: the standardised numeric columns, then the one-hot encoded categorical columns.

    ``categories`` is kept and saved as a lookup table that maps each category to its index in ascending order.
    """

    scaleValues = Param(
        Params._dummy(), "scaleValues", "the fields of each numeric column's Scale"
    )
    vocabularyValues = Param(
        Params._dummy(),
        "vocabularyValues",
        "the fields of each categorical column's Vocabulary",
    )

    def __init__(
        self,
        scales: Sequence[ScalerStats] = (),
        vocabularies: Sequence[Vocabulary] = (),
        categories: CategoryTable | None = None,
    ):
        super().__init__()
        self._set(scaleValues=list(scales), vocabularyValues=list(vocabularies))
        self.categories = categories

    @property
    def scales(self) -> list[ScalerStats]:
        return [ScalerStats(*fields) for fields in self.getOrDefault(self.scaleValues)]

    @property
    def vocabularies(self) -> list[Vocabulary]:
        return [
            Vocabulary(*fields) for fields in self.getOrDefault(self.vocabularyValues)
        ]

    def input_columns(self) -> list[str]:
        return [spec.column for spec in (*self.scales, *self.vocabularies)]

    def numbers(self) -> dict[str, Column]:
        """Return the imputed and standardised numeric features, keyed by output column name."""
        if non_finite_cols := [
            stats.column
            for stats in self.scales
            if not math.isfinite(stats.center or 0)
        ]:
            raise ValueError(
                f"Infinite training values cannot be standardised, in {non_finite_cols}"
            )
        return {f"{stats.column}_z": stats.standardized() for stats in self.scales}

    def source_of(self, feature_no: int) -> tuple[int, int | None]:
        """Map a feature index to its index in ``input_columns`` and its category index (None if numeric)."""
        column_index = len(self.scales)
        offset = feature_no - len(self.scales)
        if offset < 0:
            return feature_no, None
        for vocab in self.vocabularies:
            if offset < vocab.size:
                return column_index, offset
            column_index = column_index + 1
            offset = offset - vocab.size
        raise IndexError(f"The feature vector has no position {feature_no}")

    def with_category_numbers(self, rows: DataFrame) -> DataFrame:
        """Add each vocabulary's ``number_column``: the category index, or the vocabulary size for unseen values."""
        for vocab in self.vocabularies:
            column, data_type, size, mode_index = vocab
            index_col = vocab.number_column
            category = to_canonical_string(F.col(column).cast(data_type), data_type)
            index = F.when(F.col(column).isNull(), mode_index).otherwise(
                F.coalesce(index_col, F.lit(size))
            )
            rows = self.categories.attach(rows, column, category, index_col).withColumn(
                index_col, index
            )
        return rows

    def encode(self, train_df: DataFrame, n_rows: int) -> EncodedRows:
        """Encode the same features as ``transform`` without assembling a vector for each row."""
        numeric = self.numbers()
        sizes = {vocab.number_column: vocab.size for vocab in self.vocabularies}
        df = self.with_category_numbers(train_df).withColumns(
            {**numeric, "label": F.col("label").cast("int")}
        )
        return EncodedRows(
            df.select("invoice_id", "label", *numeric, *sizes),
            n_rows,
            list(numeric),
            sizes,
        )

    def catalog(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature index, with the feature's name and training statistics."""
        numeric_rows = [
            (index, stats.column, *stats, None)
            for index, stats in enumerate(self.scales)
        ]
        starts = accumulate(
            [len(self.scales), *[vocab.size for vocab in self.vocabularies]]
        )
        offsets = [
            (vocab.column, start, vocab.mode_no)
            for vocab, start in zip(self.vocabularies, starts)
        ]
        offsets = create_local_df(
            spark, offsets, "feature string, first_no int, mode_no int"
        )
        one_hot_df = join_small(self.categories.entries, offsets, ["feature"]).select(
            (F.col("first_no") + F.col("value")).alias("feature_no"),
            F.concat_ws("=", "feature", "name").alias("feature"),
            F.col("feature").alias("source_column"),
            (F.col("value") == F.col("mode_no")).alias("is_mode"),
        )
        return union_all(
            [create_local_df(spark, numeric_rows, CATALOG_SCHEMA), one_hot_df]
        )

    def write(self) -> DefaultParamsWriter:
        return _EncoderWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EncoderReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric = self.numbers()
        df = self.with_category_numbers(dataset).withColumns(numeric)
        vocabs = [vocab for vocab in self.vocabularies if vocab.size]
        n_features = len(numeric) + sum(vocab.size for vocab in vocabs)
        if n_features <= MAX_DENSE_INPUTS:
            one_hot = [
                (F.col(vocab.number_column) == i).cast("double")
                for vocab in vocabs
                for i in range(vocab.size)
            ]
            df = df.withColumn(
                "_assembled", array_to_vector(F.array(*numeric, *one_hot))
            )
        else:
            df = _with_sparse_vector(df, list(numeric), vocabs, "_assembled")
        # Declare only the vector size so that every classifier treats all features as continuous.
        metadata = {"ml_attr": {"num_attrs": n_features}}
        passthrough_cols = [name for name in dataset.columns if name != "features"]
        return df.select(
            *passthrough_cols, F.col("_assembled").alias("features", metadata=metadata)
        )


def _with_sparse_vector(
    rows: DataFrame, numeric: Sequence[str], vocabs: Sequence[Vocabulary], name: str
) -> DataFrame:
    one_hot_cols = [f"{vocab.column}_hot" for vocab in vocabs]
    if vocabs:
        # Size metadata lets OneHotEncoder fit without a scan. It drops the last index, reserved for unseen values.
        for vocab in vocabs:
            rows = rows.withMetadata(
                vocab.number_column,
                {"ml_attr": {"type": "nominal", "num_vals": vocab.size + 1}},
            )
        encoder = OneHotEncoder(
            inputCols=[vocab.number_column for vocab in vocabs], outputCols=one_hot_cols
        )
        rows = encoder.fit(rows).transform(rows)
    return VectorAssembler(
        inputCols=[*numeric, *one_hot_cols], outputCol=name
    ).transform(rows)


class _EncoderWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.categories.entries.write.parquet(f"{path}/categories")


class _EncoderReader(DefaultParamsReader):
    def load(self, path: str) -> FeatureEncoderModel:
        model = super().load(path)
        # Copy the table so the loaded model still works after a newer model overwrites its directory.
        model.categories = CategoryTable.measured(
            store(self.sparkSession.read.parquet(f"{path}/categories"))
        )
        return model


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits medians, means and standard deviations for numeric columns, and vocabularies and modes for categorical ones.

    The training data is scanned several times, so materialize it if it is expensive to compute.
    """

    numericCols = Param(
        Params._dummy(),
        "numericCols",
        "columns to fill with their median and standardise",
    )
    categoricalCols = Param(
        Params._dummy(),
        "categoricalCols",
        "columns to fill with their mode and one-hot encode",
    )

    def __init__(self, numeric: Sequence[str] = (), categorical: Sequence[str] = ()):
        super().__init__()
        self._set(numericCols=list(numeric), categoricalCols=list(categorical))

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        jobs = [
            lambda: _fit_scales(dataset, numeric),
            lambda: _fit_vocabularies(dataset, categorical),
        ]
        scales, (vocabularies, categories) = run_concurrently(
            dataset.sparkSession, jobs
        )
        return FeatureEncoderModel(scales, vocabularies, categories)


def _impute_missing(column: str, fill_value: float) -> Column:
    return F.nanvl(
        F.coalesce(F.col(column).cast("double"), F.lit(fill_value)), F.lit(fill_value)
    )


def _moments(column: str) -> dict[str, Column]:
    has_variance = F.min(column) < F.max(column)
    return {
        "center": F.when(has_variance, F.avg(column)).otherwise(F.min(column)),
        "spread": F.when(has_variance, F.stddev_pop(column)).otherwise(1.0),
    }


def _fit_scales(train_df: DataFrame, columns: Sequence[str]) -> list[ScalerStats]:
    quantiles = compute_column_quantiles(train_df, columns, [0.5]) if columns else {}
    medians = {
        name: median for name, (n_values, (median,)) in quantiles.items() if n_values
    }
    if not medians:
        return [ScalerStats(name) for name in columns]
    imputed_df = train_df.select(
        *[_impute_missing(name, median).alias(name) for name, median in medians.items()]
    )
    batches = [
        imputed_df.columns[i : i + COLUMNS_PER_SCAN]
        for i in range(0, len(medians), COLUMNS_PER_SCAN)
    ]
    moments = union_all(
        summarise_columns(imputed_df, batch, _moments) for batch in batches
    )
    stats = {
        name: ScalerStats(name, medians[name], *values)
        for name, *values in collect_bounded(moments, "numeric inputs")
    }
    return [stats.get(name, ScalerStats(name)) for name in columns]


def _fit_vocabularies(
    train_df: DataFrame, columns: Sequence[str]
) -> tuple[list[Vocabulary], CategoryTable]:
    if not columns:
        return [], CategoryTable(
            create_local_df(train_df.sparkSession, [], CATEGORIES_SCHEMA), {}
        )
    dtypes = dict(train_df.dtypes)
    counts = materialize(
        aggregate_by_feature(train_df, columns, {"_rows": F.count("*")})
    )
    entries = store(
        with_row_number(counts, ["feature"], columns, "_place").select(
            "feature",
            F.coalesce(
                *[to_canonical_string(F.col(name), dtypes[name]) for name in columns]
            ).alias("category"),
            F.col("_rows").alias("n_obs"),
            (F.col("_place") - 1).cast("int").alias("value"),
            F.coalesce(
                *[format_category(F.col(name), dtypes[name]) for name in columns]
            ).alias("name"),
        )
    )
    # Break ties for the mode by choosing the smallest category.
    summary = entries.groupBy("feature").agg(
        F.count("*"), F.min_by("value", F.struct(-F.col("n_obs"), "value"))
    )
    jobs = [
        lambda: collect_bounded(summary, "categorical inputs"),
        lambda: CategoryTable.measured(entries),
    ]
    summary, categories = run_concurrently(train_df.sparkSession, jobs)
    stats = {name: values for name, *values in summary}
    return [
        Vocabulary(name, dtypes[name], *stats.get(name, ())) for name in columns
    ], categories
