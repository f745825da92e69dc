"""Synthetic training data generated from a known risk function."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.sources.scratch import store

NUMERIC = ["x", "y", "few"]
CATEGORICAL = ["kind", "size"]


def make_synthetic_df(spark: SparkSession, n_rows: int) -> DataFrame:
    def uniform(salt: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**6)) / 10**6

    risk = (
        0.1 + 0.5 * uniform(1) * uniform(2) + F.when(uniform(4) < 0.2, 0.3).otherwise(0)
    )
    columns = {
        "invoice_id": F.col("id"),
        "ref_month": F.make_date(
            F.lit(2024), (1 + F.col("id") % 6).cast("int"), F.lit(1)
        ),
        "x": uniform(1),
        "y": F.when(uniform(7) > 0.1, uniform(2)),
        "few": F.floor(5 * uniform(3)),
        "kind": F.floor(5 * uniform(4)).cast("string"),
        "size": F.when(uniform(8) > 0.1, F.floor(40 * uniform(5))),
        "label": (uniform(6) < risk).cast("int"),
    }
    return store(spark.range(0, n_rows, 1, 2).withColumns(columns).drop("id"))


def refuse_to_store(rows: DataFrame) -> DataFrame:
    raise AssertionError(f"A copy of {rows.columns} would be stored")
