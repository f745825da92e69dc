"""Test doubles for slow models and fatal job failures."""

from dataclasses import replace
from functools import partial

from payrisk.models.classifiers import boosted_trees
from payrisk.models.variants import BOOSTED_BASELINE, BOOSTED_ENGINEERED

# Boosted variants with only a few trees, for tests of the surrounding pipeline rather than the model itself.
FAST_BOOSTED_VARIANT = replace(
    BOOSTED_ENGINEERED, classifier=partial(boosted_trees, n_trees=6, learning_rate=0.3)
)
FAST_BASELINE_VARIANT = replace(
    BOOSTED_BASELINE, classifier=FAST_BOOSTED_VARIANT.classifier
)


class SimulatedJobKill(Exception):
    """Raised to simulate a job being killed."""
