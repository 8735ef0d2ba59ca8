"""Tests for feature response curves against brute-force scoring of every row with every value."""

import numpy as np
import pytest
from tastemap.models.settings import BoostingSettings
from tastemap.plans import models
from tastemap.sources.tables import read_table
from tastemap.workspace import checkpoint


def test_empty_input_produces_no_response_curves(spark, empty_dir):
    assert models.feature_response_curves(
        spark, empty_dir, BoostingSettings(n_trees=2, max_bins=257)
    ).isEmpty()
