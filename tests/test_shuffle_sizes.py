"""Check that large tables get more shuffle partitions than the session default, keeping data per task bounded."""

import pytest

from payrisk import session
from payrisk.jobs.training import build_modelling_table
from payrisk.plans.tables import load_customers
from tests.stand_ins import SimulatedJobKill


def test_large_table_gets_more_shuffle_partitions_and_config_is_restored(
    spark, settings, monkeypatch
):
    monkeypatch.setattr(session, "SHUFFLE_TASK_ROWS", 100)
    settings({session.MERGED_PARTITION_BYTES: "48m"})
    df = spark.range(2_000)
    original_conf = spark.conf.getAll
    with session.shuffles_sized_for(df.limit(500)):
        assert spark.conf.getAll == original_conf
    with pytest.raises(SimulatedJobKill), session.shuffles_sized_for(df):
        assert (
            ", 20), ENSURE_REQUIREMENTS"
            in df.groupBy(df.id % 99).count()._jdf.queryExecution().toString()
        )
        raise SimulatedJobKill
    assert spark.conf.getAll == original_conf


def test_modelling_table_write_parallelism_scales_with_size(
    spark, awkward, settings, monkeypatch
):
    monkeypatch.setattr(session, "SHUFFLE_TASK_ROWS", 30)
    monkeypatch.setattr(session, "SHUFFLE_TASK_BYTES", 1)
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    df = build_modelling_table(
        awkward.invoices, load_customers(awkward), ["amount", "segment"]
    )
    partition_ids = {path.rpartition("/part-")[2][:5] for path in df.inputFiles()}
    assert len(partition_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert df.count() == awkward.invoices.count()
