"""Tests for dropout mask generation."""

import numpy as np
import pytest

from tiercraft.ml.layers import Dropout


@pytest.mark.parametrize("n_drawn", [0, 1, 2])
def test_mask_from_raw_rng_words_matches_per_unit_sampling(n_drawn):
    rng = np.random.default_rng(0)
    reference_rng = np.random.default_rng(0)
    for generator in (rng, reference_rng):
        generator.random(n_drawn, np.float32)
    dropout = Dropout(rng)
    for shape, rate in [
        ((64, 128), 0.3),
        ((63, 5), 0.2),
        ((1, 1), 0.3),
        ((1, 1), 0.5),
        ((64, 64), 0.2),
    ]:
        expected = (reference_rng.random(shape, np.float32) >= rate) / np.float32(
            1 - rate
        )
        np.testing.assert_array_equal(
            dropout.factors(np.ones(shape, np.float32), rate), expected, strict=True
        )
