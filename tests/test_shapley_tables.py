import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from payrisk.models import shapley
from payrisk.operators.small import create_local_df
from tests import brute_force

NODE_ROW = Row(
    *"tree_no node_no left_child right_child feature_no threshold leaf_value training_weight".split()
)


def make_full_tree(rng: random.Random, tree_no: int) -> dict[int, Row]:
    nodes = {
        i: NODE_ROW(tree_no, i, *[None] * 4, rng.gauss(0, 1), rng.randint(1, 50))
        for i in range(15, 31)
    }
    for i in reversed(range(15)):
        weight = nodes[2 * i + 1].training_weight + nodes[2 * i + 2].training_weight
        nodes[i] = NODE_ROW(
            tree_no,
            i,
            2 * i + 1,
            2 * i + 2,
            rng.randrange(6),
            float(rng.randrange(4)),
            None,
            weight,
        )
    return nodes


def test_sixteen_leaf_trees_need_at_most_two_lookups_each_and_handle_threshold_values(
    spark,
):
    rng = random.Random(0)
    trees = [make_full_tree(rng, tree_no) for tree_no in range(5)]
    leaves = shapley.extract_leaves([node for tree in trees for node in tree.values()])
    assert len(shapley.group_leaves(leaves)) <= 2 * len(trees)
    df = create_local_df(
        spark,
        [([rng.randrange(9) / 2 for _ in range(6)],) for _ in range(30)],
        "inputs array<double>",
    )
    for inputs, attributions in df.select(
        "inputs", shapley.shapley_values(F.col("inputs"), leaves, 6)
    ).collect():
        assert attributions == pytest.approx(
            brute_force.shapley_values(trees, inputs), abs=1e-9
        )
