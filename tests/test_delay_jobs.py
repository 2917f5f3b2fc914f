"""Jobs that save, load and choose delay models, with small ensembles."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from tramline.plans import delays

SMALL = {"random_forest": {"num_trees": 4, "max_depth": 4}, "gradient_boosting": {"max_iter": 3, "max_depth": 3}, "mean": {}}


@pytest.fixture(scope="module")
def feed(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_a_missing_model_raises(spark, feed, tmp_path):
    with pytest.raises(FileNotFoundError, match="no saved delay model"):
        delays.timetable_delay_scoring(spark, feed, f"{tmp_path}/none")
