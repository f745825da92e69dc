import os

import pytest

from payrisk import Warehouse, build_session
from payrisk.models.variants import save_model
from payrisk.operators.slicing import MIN_SLICE_ROWS_SETTING
from payrisk.plans.models import fit_on_earlier_invoices
from payrisk.sources.stored import VersionedTable
from tests import ledgers
from tests.stand_ins import FAST_BOOSTED_VARIANT, SimulatedJobKill


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a minimal slice size, so groups are split across slices even in small tables."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        # Match cluster behavior: Python workers can't import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        MIN_SLICE_ROWS_SETTING: "1",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the Spark configuration for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return ledgers.write_tables(
        tmp_path_factory.mktemp("awkward"), ledgers.make_edge_case_ledger()
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    return ledgers.write_tables(
        tmp_path_factory.mktemp("blank"), ledgers.make_null_ledger()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return ledgers.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir):
    return Warehouse(spark, awkward_dir)


@pytest.fixture(scope="session")
def quick_fit(spark, awkward_dir):
    """Return the edge-case ledger's feature table and a small boosted model fitted on it."""
    table, models = fit_on_earlier_invoices(spark, awkward_dir, [FAST_BOOSTED_VARIANT])
    return table, models[FAST_BOOSTED_VARIANT.name]


@pytest.fixture(scope="session")
def model_folder(spark, quick_fit, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("saved"))
    save_model(spark, quick_fit[1], folder)
    return folder


@pytest.fixture
def stop_after_commit(monkeypatch):
    """Return a function that injects a one-time failure after a table matching a path suffix commits a version."""

    def inject_failure(path_suffix: str, fail_at_version: int) -> None:
        original_commit = VersionedTable.commit

        def commit_then_fail(table, version, df):
            committed_df = original_commit(table, version, df)
            if table.path.endswith(path_suffix) and version == fail_at_version:
                monkeypatch.setattr(VersionedTable, "commit", original_commit)
                raise SimulatedJobKill("stopped after a commit")
            return committed_df

        monkeypatch.setattr(VersionedTable, "commit", commit_then_fail)

    return inject_failure
