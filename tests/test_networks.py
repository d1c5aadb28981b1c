import numpy as np
import pytest
from shelfrank.models.networks import RANK, DenseWeights, ranker

LABELS = np.array([[1, 0], [1, 1], [0, 0], [1, 0], [0, 0]], float)


def test_large_inputs_produce_finite_logits():
    logits, _ = ranker(
        DenseWeights.fresh(RANK, 0), np.ones((2, 7, 16)), np.full((2, 11), 1e12)
    )
    assert np.isfinite(logits).all()
