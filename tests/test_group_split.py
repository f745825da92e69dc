import pytest

from payrisk.operators import splits
from payrisk.operators.small import create_local_df
from payrisk.sources.scratch import store
from tests.compare import assert_same_rows

SORTED_KEYS = [
    (None, 1),
    (None, 2),
    (1, 1),
    (2, None),
    (2, 1),
    (2, 1),
    (2, 2),
    (3, 1),
    (3, 2),
    (4, 1),
]


@pytest.mark.parametrize(
    "n_train, n_cut",
    [(1, 2), (5, 4), (7, 2)],
    ids=["null group", "copies", "between groups"],
)
def test_only_split_boundary_group_is_ranked_and_materialized(
    spark, monkeypatch, n_train, n_cut
):
    stored_dfs = []
    monkeypatch.setattr(
        splits, "store", lambda df: stored_dfs.append(store(df)) or stored_dfs[-1]
    )
    input_df = create_local_df(
        spark, SORTED_KEYS[::-1], "customer_id bigint, invoice_id bigint"
    )
    split_df = splits.split_by_group(
        input_df, "customer_id", ["invoice_id"], (10 - n_train) / 10
    )
    assert_same_rows(
        split_df,
        [
            (*row, "train" if i < n_train else "test")
            for i, row in enumerate(SORTED_KEYS)
        ],
    )
    assert [df.count() for df in stored_dfs] == [n_cut]
