"""Sums of numpy arrays over all tasks of a job."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SLICES = 16
_GROUPS = 64
_SCHEMA = "slice int, salt int, data binary"


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the slices that reach a task, one in memory for each slice."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, data in zip(batch["slice"], batch["data"]):
            values = np.frombuffer(data, dtype=np.float64 if len(data) % 8 == 0 else np.uint8)
            sums[part] = sums[part] + values if part in sums else values.copy()
    yield pd.DataFrame({"slice": list(sums), "salt": 0, "data": [v.tobytes() for v in sums.values()]})


def summed_over_tasks(rows: DataFrame, size: int,
                      count: Callable[[Iterator[pd.DataFrame]], np.ndarray]) -> np.ndarray:
    """The sum of the ``size`` doubles that ``count`` makes of each task's rows.

    The arrays are added in two steps of slices, the first one spread by the
    number of the task, so neither a task nor the driver holds more than a few
    arrays however many tasks there are.
    """
    padded = -(-size // _SLICES) * _SLICES

    def sliced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values = np.zeros(padded)
        values[:size] = count(batches)
        if values.any():
            parts = [part.tobytes() for part in np.split(values, _SLICES)]
            salt = TaskContext.get().partitionId() % _GROUPS
            yield pd.DataFrame({"slice": range(_SLICES), "salt": salt, "data": parts})

    sums = rows.mapInPandas(sliced, _SCHEMA)
    for keys in (["slice", "salt"], ["slice"]):
        sums = sums.repartition(*[F.col(k) for k in keys]).mapInPandas(_added, _SCHEMA)
    total = np.zeros(padded)
    for row in sums.collect():
        width = padded // _SLICES
        total[row["slice"] * width:(row["slice"] + 1) * width] += np.frombuffer(row["data"])
    return total[:size]


def bounded_sample(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows by ascending hash of doc_id: the same ones however the table is split."""
    return rows.orderBy(F.xxhash64("doc_id", F.lit(17)), "doc_id").limit(most)
