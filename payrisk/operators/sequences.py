"""Ordered window functions and joins that stay parallel on skewed groups.

Each window runs within a slice (see ``slicing``). State carried over from a group's earlier slices, such as a
running sum or the last non-null value, is computed from one summary row per slice and broadcast back. Only split
groups have summaries, so their number is bounded by the number of slice boundaries, regardless of table size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from payrisk.operators.reshape import alias_columns
from payrisk.operators.slicing import SLICE, Slicing
from payrisk.operators.small import join_small
from payrisk.sources.scratch import materialize


@dataclass(frozen=True)
class Sequences:
    """The rows of each group in ascending order. Chained operations share one shuffle by group and slice."""

    rows: DataFrame
    group: Sequence[str]
    order: Sequence[Column]
    slicing: Slicing

    @classmethod
    def of(
        cls, df: DataFrame, group: Sequence[str], order: Sequence[str | Column]
    ) -> "Sequences":
        """Slice ``df`` by ``order``, which must be unique per group. ``df`` is rescanned; materialize it if costly."""
        order = [F.col(key) if isinstance(key, str) else key for key in order]
        slicing = Slicing.of(df, group, order)
        return cls(slicing.assign(df), group, order, slicing)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(SLICE)

    def materialized(self) -> "Sequences":
        """Materialize the rows, preserving their slice assignments."""
        return replace(self, rows=materialize(self.rows))

    def with_columns(self, columns: Mapping[str, Column]) -> "Sequences":
        return replace(self, rows=self.rows.withColumns(dict(columns)))

    def where(self, condition: Column) -> "Sequences":
        return replace(self, rows=self.rows.where(condition))

    def join(self, other: DataFrame, how: str = "left") -> "Sequences":
        """Left or inner join on the group keys, salted by slice: ``other`` is replicated to each slice of its group."""
        return replace(
            self,
            rows=self.rows.join(self.slicing.replicate(other), self._slice_keys, how),
        )

    def join_monthly(
        self, other: DataFrame, month_column: str = "ref_month"
    ) -> "Sequences":
        """Left join a table that has at most one row per group and month.

        Each group's months are packed into one map, whose size is bounded by the date range. Adding the month as a
        join key would shuffle and sort all rows a second time.
        """
        values = F.struct(
            *[name for name in other.columns if name not in (*self.group, month_column)]
        )
        values_by_month = F.map_from_entries(
            F.collect_list(F.struct(month_column, values))
        )
        joined = self.join(
            other.groupBy(*self.group).agg(values_by_month.alias("_months"))
        ).rows
        enriched = joined.withColumn("_found", F.col("_months")[F.col(month_column)])
        return replace(self, rows=enriched.select(*self.rows.columns, "_found.*"))

    def with_position(self, name: str) -> "Sequences":
        """Add a 1-based row number within each group."""
        numbered = self.with_running_sums({name: F.lit(1)})
        return replace(self, rows=numbered.rows.drop(f"{name}_total"))

    def with_running_sums(self, exprs: Mapping[str, Column]) -> "Sequences":
        """For each non-null expression, add its running sum as ``name`` and its group total as ``name_total``."""
        slice_sums = {}
        local_sums = {}
        carry_sums = {}
        global_sums = {}
        for name, expr in exprs.items():
            total_name = f"{name}_total"
            slice_sums[name] = F.sum(expr)
            local_sums[name] = F.sum(expr).over(self._rows_up_to(0))
            local_sums[total_name] = F.sum(expr).over(
                self._rows_up_to(Window.unboundedFollowing)
            )
            carry_sums[name] = F.sum(name).over(self._earlier_slices)
            carry_sums[total_name] = F.sum(name).over(self._all_slices)
            global_sums[name] = F.col(name) + F.coalesce(
                F.col("_carry")[name], F.lit(0)
            )
            global_sums[total_name] = F.coalesce(
                F.col("_carry")[total_name], F.col(total_name)
            )
        carry = self._summarise(self.rows, slice_sums).withColumn(
            "_carry", F.struct(*alias_columns(carry_sums))
        )
        return self._combine(self.rows.withColumns(local_sums), carry, global_sums)

    def with_lookback(
        self, column: str, depth: int = 0, initial_state: Column | None = None
    ) -> "Sequences":
        """Forward-fill nulls in ``column`` within each group.

        Also adds the row's 1-based ``position``, and the filled values of the ``depth`` previous rows as
        ``<column>_lag1``, ``<column>_lag2`` and so on. If a group's earlier rows were omitted, ``initial_state``
        holds their ``aggregate_end_state``.
        """
        names = [column, *lag_names(column, depth)]
        lags = {
            name: F.last(column, ignorenulls=True).over(self._rows_up_to(-lag))
            for lag, name in enumerate(names)
        }
        windowed = self.rows.withColumns(
            {**lags, "position": F.row_number().over(self._rows_up_to(0))}
        )

        # A slice can be shorter than the lookback, so concatenate the tails of several earlier slices.
        tail_length = max(depth, 1)
        if tail_length > 1:
            states = self._summarise(
                windowed, {"end": aggregate_end_state(column, tail_length)}
            )
        else:
            # A single value needs only a plain aggregate, which avoids shuffling the rows again.
            last_non_null = F.max_by(
                column, F.when(F.col(column).isNotNull(), self.slicing.row_key)
            )
            end_state = F.struct(
                F.count("*").alias("n"), F.array(last_non_null).alias("tail")
            )
            states = self._summarise(self.rows, {"end": end_state})
        previous_value = F.last(F.col("end.tail")[0], ignorenulls=True).over(
            self._earlier_slices
        )
        filled_tail = F.array(
            *[
                F.coalesce(F.col("end.tail")[i], previous_value)
                for i in range(tail_length)
            ]
        )
        states = states.withColumn("tail", F.slice(filled_tail, 1, F.col("end.n")))
        tails = [
            F.coalesce(F.lag("tail", i + 1).over(self._slices), F.array())
            for i in range(tail_length)
        ]
        carry = F.struct(
            F.sum("end.n").over(self._earlier_slices).alias("n"),
            F.concat(*tails).alias("tail"),
        )

        result = self._combine(
            windowed,
            states.withColumn("_carry", carry),
            _lookback_from_state(names, F.col("_carry")),
        )
        return (
            result
            if initial_state is None
            else result.with_columns(_lookback_from_state(names, initial_state))
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.group, SLICE]

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy(SLICE)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._slices.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def _all_slices(self) -> WindowSpec:
        return self._slices.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def _rows_up_to(self, offset: int) -> WindowSpec:
        return (
            Window.partitionBy(*self._slice_keys)
            .orderBy(*self.order)
            .rowsBetween(Window.unboundedPreceding, offset)
        )

    def _summarise(self, df: DataFrame, aggregates: Mapping[str, Column]) -> DataFrame:
        return (
            df.where(self.slicing.is_cut)
            .groupBy(*self._slice_keys)
            .agg(*alias_columns(aggregates))
        )

    def _combine(
        self, df: DataFrame, carry: DataFrame, columns: dict[str, Column]
    ) -> "Sequences":
        joined = join_small(
            df, carry.select(*self._slice_keys, "_carry"), self._slice_keys, "left"
        )
        return replace(self, rows=joined.withColumns(columns).drop("_carry"))


def lag_names(column: str, depth: int) -> list[str]:
    return [f"{column}_lag{lag}" for lag in range(1, depth + 1)]


def aggregate_end_state(column: str, tail_length: int) -> Column:
    """Aggregate lookback rows into the last position ``n`` and a ``tail`` of the last filled values, latest first."""
    tail = [
        F.max_by(name, "position")
        for name in [column, *lag_names(column, tail_length - 1)]
    ]
    return F.struct(F.max("position").alias("n"), F.array(*tail).alias("tail"))


def _lookback_from_state(
    names: Sequence[str], previous_state: Column
) -> dict[str, Column]:
    """Build lookback columns that continue from ``previous_state``, which is null if there are no earlier rows."""
    position = F.col("position")
    filled = {
        name: F.coalesce(
            name, F.get(previous_state["tail"], F.greatest(lag - position, F.lit(0)))
        )
        for lag, name in enumerate(names)
    }
    return {**filled, "position": position + F.coalesce(previous_state["n"], F.lit(0))}


def with_row_number(
    df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a 1-based row number per group, ascending with nulls first. Negate a numeric key to sort descending."""
    return Sequences.of(df, group, order).with_position(name).to_frame()


def with_rank(
    summary: DataFrame, group: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Rank the rows of an aggregated table, materializing it first to avoid recomputation."""
    ranked = with_row_number(materialize(summary), group, order, "place")
    return ranked.withColumn("place", F.col("place").cast("int"))
