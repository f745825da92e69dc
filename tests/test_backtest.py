from pyspark.sql import functions as F

from payrisk.jobs.training import backtest
from payrisk.models import variants
from payrisk.models.classifiers import RidgeLogistic
from tests.planted import make_synthetic_df, refuse_to_store


def test_monthly_refits_do_not_materialize_training_data(spark, monkeypatch):
    monkeypatch.setattr(variants, "materialize", refuse_to_store)
    df = make_synthetic_df(spark, 1_200).withColumn(
        "split", F.when(F.month("ref_month") > 4, "test").otherwise("train")
    )
    monthly_metrics = sorted(
        backtest(
            df, variants.ModelVariant("monthly", ["x", "y"], [], RidgeLogistic)
        ).collect()
    )
    assert [(row.n_train, row.n_scored) for row in monthly_metrics] == [
        (800, 200),
        (1_000, 200),
    ]
    assert all(row.auc > 0.5 for row in monthly_metrics)


def test_scores_are_not_checkpointed_as_uncompressed_rows(spark, monkeypatch):
    df = make_synthetic_df(spark, 1_200).withColumn(
        "split", F.when(F.month("ref_month") > 5, "test").otherwise("train")
    )
    original_checkpoint = type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: (
            refuse_to_store(self)
            if "score" in self.columns
            else original_checkpoint(self)
        ),
    )
    (metrics,) = backtest(
        df, variants.ModelVariant("monthly", ["x", "y"], [], RidgeLogistic)
    ).collect()
    assert (metrics.n_train, metrics.n_scored) == (1_000, 200) and metrics.auc > 0.5


def test_modelling_table_uses_zstd_compression(quick_fit):
    assert {path.split(".")[-2] for path in quick_fit[0].inputFiles()} == {"zstd"}
