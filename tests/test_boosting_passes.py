"""Test that reducing boosting passes, or the work per pass, leaves the trees unchanged. All data is synthetic."""

import gc

import pytest
from pyspark import RDD

from payrisk.models import histograms
from payrisk.models.classifiers import boosted_trees
from payrisk.models.encoding import FeatureEncoder
from tests.planted import CATEGORICAL, NUMERIC, make_synthetic_df


@pytest.fixture(scope="module")
def encoded(spark):
    df = make_synthetic_df(spark, 25_000)
    return FeatureEncoder(NUMERIC, CATEGORICAL).fit(df).encode(df, 25_000)


def test_sample_estimates_reduce_passes_and_wrong_estimates_do_not_change_trees(
    encoded, monkeypatch
):
    passes = []
    original_totals = histograms.BinnedRows.totals
    original_of_sample = histograms.HistogramEstimator._of_sample
    monkeypatch.setattr(
        histograms.BinnedRows,
        "totals",
        lambda *args: passes.append(1) or original_totals(*args),
    )

    def fit_and_count_passes() -> tuple[list[str], int]:
        passes.clear()
        return boosted_trees(12).fit_columns(encoded).toDebugString.splitlines()[
            1:
        ], len(passes)

    trees, n_passes = fit_and_count_passes()
    assert n_passes <= 36
    monkeypatch.setattr(
        histograms.HistogramEstimator,
        "_of_sample",
        lambda *args: -50 * original_of_sample(*args),
    )
    assert fit_and_count_passes()[0] == trees
    monkeypatch.setattr(histograms, "REMEMBERED_BYTES", 0)
    assert fit_and_count_passes() == (trees, 48)


def test_histogram_pass_freezes_existing_objects_and_gc_still_collects_new_cycles():
    try:
        list(
            histograms._compute_partition_histograms(
                [2], [], None, [histograms.ROOT], blocks=iter([])
            )
        )
        assert len(gc.get_objects()) < histograms.MAX_COLLECTED_OBJECTS
        cycle = []
        cycle.append(cycle)
        del cycle
        assert gc.collect() > 0
    finally:
        gc.unfreeze()


def test_node_row_counts_are_computed_only_once(encoded, monkeypatch):
    reduce_results, original_reduce = [], RDD.reduce
    monkeypatch.setattr(
        RDD,
        "reduce",
        lambda *args: reduce_results.append(original_reduce(*args))
        or reduce_results[-1].copy(),
    )
    binned_rows = histograms.BinnedRows(encoded, [[0.0]] * len(encoded.numbers))
    left, right = (frozenset({(0, 1, 1, side)}) for side in (False, True))
    try:
        first_totals = binned_rows.totals([histograms.ROOT, left])
        second_totals = binned_rows.totals([right, histograms.ROOT])
    finally:
        binned_rows.release()
    assert [
        result[:, : sum(binned_rows.sizes)].any(1).tolist() for result in reduce_results
    ] == [[True, True], [True, False]]
    assert (
        first_totals[0].tolist()
        == second_totals[1].tolist()
        == (first_totals[1] + second_totals[0]).tolist()
    )
