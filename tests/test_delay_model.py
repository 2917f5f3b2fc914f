"""The delay model on the sf0.01 tables: it must beat the mean and find the planted signal."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tramline.plans import delays


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(path):
        pytest.skip("sf0.01 not present")
    return path


def test_forest_beats_mean_and_uses_weather(spark, folder):
    metrics = {r.split: r for r in delays.regression_metrics(spark, folder).collect()}
    assert metrics["test"].r2 > 0
    imp = delays.feature_importance(spark, folder).collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-6
    assert "weather_condition" in [r.feature for r in imp[:3]]


def test_encodings_are_sorted_codes(spark, folder):
    codes = delays.encode_categories(spark, folder).collect()
    for feature in ("time_period", "route_type_name"):
        labels = sorted((r.code, r.label) for r in codes if r.feature == feature)
        assert [c for c, _ in labels] == list(range(len(labels)))
        assert [lab for _, lab in labels] == sorted(lab for _, lab in labels)
