"""Check that scoring jobs use more shuffle partitions for their windows as input tables grow."""

import pytest

from payrisk import Warehouse, session
from payrisk.jobs.scoring import RAW_TABLES, score_raw_files
from payrisk.operators.slicing import Slicing
from payrisk.plans import models
from payrisk.plans.tables import load_customers
from payrisk.sources.delimited import write_delimited
from payrisk.streaming.open_invoices import ScoringStream
from tests.stand_ins import FAST_BOOSTED_VARIANT


@pytest.fixture
def is_widened(spark, monkeypatch):
    """Record whether each per-customer window used more shuffle partitions than the session default."""
    monkeypatch.setattr(session, "SHUFFLE_TASK_ROWS", 5)
    exceeded_default = []
    original_assign = Slicing.assign

    def recording_assign(slicing, df):
        if "customer_id" in slicing.group_hash:
            n_partitions = int(spark.conf.get(session.INITIAL_PARTITIONS, None) or 0)
            exceeded_default.append(
                n_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
            )
        return original_assign(slicing, df)

    monkeypatch.setattr(Slicing, "assign", recording_assign)
    return exceeded_default


def test_raw_file_scoring_scales_shuffle_partitions(
    spark, awkward, model_folder, is_widened, tmp_path
):
    warehouse = Warehouse(
        spark, f"{tmp_path}/processed", f"{tmp_path}/raw", multi_line=True
    )
    for name in RAW_TABLES:
        write_delimited(awkward.read(name), warehouse.raw, name, sep=";")
    assert (
        score_raw_files(warehouse, model_folder, f"{tmp_path}/scores").count()
        == awkward.open_invoices.count()
    )
    assert set(is_widened) == {True}


def test_collection_worklist_scales_shuffle_partitions(
    spark, awkward, quick_fit, is_widened, monkeypatch
):
    df, model = quick_fit
    monkeypatch.setattr(
        models,
        "fit_on_earlier_invoices",
        lambda *_: (df, {FAST_BOOSTED_VARIANT.name: model}),
    )
    assert (
        models.collection_worklist(
            spark, awkward.processed, FAST_BOOSTED_VARIANT
        ).count()
        == awkward.open_invoices.count()
    )
    assert set(is_widened) == {True}


def test_scoring_stream_history_scales_shuffle_partitions(
    spark, awkward, model_folder, is_widened, tmp_path
):
    stream = ScoringStream(
        spark, str(tmp_path), model_folder, awkward.invoices, load_customers(awkward)
    )
    assert (
        stream.month_ends.read().count()
        == awkward.invoices.select("customer_id", "ref_month").distinct().count()
    )
    assert set(is_widened) == {True}
