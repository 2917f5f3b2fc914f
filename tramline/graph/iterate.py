"""Helpers for iterative DataFrame algorithms.

Each round of a graph algorithm is a join and an aggregation. Its result is
written to the shared work folder (``spark.checkpoint.dir``) and read back,
which cuts the lineage: plans stay short however many rounds run, and a lost
executor costs one round, not a recomputation from the start. The write also
reports the round's convergence figures (how many states changed, by how
much) through observed metrics, so a round is one Spark job and only those
few scalars reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tramline.session import new_output_dir


class RoundLimitExceeded(RuntimeError):
    """An iterative algorithm did not converge within its round limit."""


def _save(spark: SparkSession, df: DataFrame, path: str, label: str,
          bucket_by: tuple[str, ...] | None) -> tuple[str | None, DataFrame]:
    """Write ``df`` to ``path`` and read it back; bucketed by ``bucket_by`` when set.

    A bucketed table keeps its hash partitioning when read back, so a later
    join on those keys with a side hash-partitioned the same way (for example
    by its own aggregation) does not shuffle the table again. Returns the
    table's catalog name (None when not bucketed) and the data.
    """
    if not bucket_by:
        df.write.parquet(path)
        return None, spark.read.schema(df.schema).parquet(path)
    name = f"tramline_{label.replace('-', '_')}_{uuid.uuid4().hex[:12]}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df = df.repartition(buckets, *bucket_by)  # one file for each bucket
    df.write.bucketBy(buckets, *bucket_by).option("path", path).saveAsTable(name)
    return name, spark.table(name)


def materialize(spark: SparkSession, df: DataFrame, label: str,
                bucket_by: tuple[str, ...] | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder under the work folder and read it back."""
    return _save(spark, df, new_output_dir(spark, label), label, bucket_by)[1]


def materialize_with(spark: SparkSession, df: DataFrame, label: str,
                     metrics: dict[str, Column],
                     bucket_by: tuple[str, ...] | None = None) -> tuple[DataFrame, dict]:
    """:func:`materialize`, also returning aggregate ``metrics`` computed during the write."""
    obs = Observation(label)
    observed = df.observe(obs, *[col.alias(name) for name, col in metrics.items()])
    _, state = _save(spark, observed, new_output_dir(spark, label), label, bucket_by)
    return state, obs.get


def _delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this library wrote earlier in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


class RoundStore:
    """Writes the state of successive rounds of one loop.

    Each round's state replaces the previous one: once a round is committed,
    the folder of the round before it (written by this store in this run) is
    removed, so a long loop keeps two states on disk, not all of them. The
    last state stays for the caller.
    """

    def __init__(self, spark: SparkSession, label: str,
                 bucket_by: tuple[str, ...] | None = None):
        self.spark, self.label, self.bucket_by = spark, label, bucket_by
        self._previous: tuple[str, str | None] | None = None

    def write(self, df: DataFrame, metrics: dict[str, Column] | None = None
              ) -> tuple[DataFrame, dict]:
        path = new_output_dir(self.spark, self.label)
        stats: dict = {}
        obs = None
        if metrics:
            obs = Observation(self.label)
            df = df.observe(obs, *[col.alias(name) for name, col in metrics.items()])
        table, state = _save(self.spark, df, path, self.label, self.bucket_by)
        if obs is not None:
            stats = obs.get
        self._release()
        self._previous = (path, table)
        return state, stats

    def _release(self) -> None:
        if self._previous is not None:
            path, table = self._previous
            if table is not None:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            _delete(self.spark, path)
            self._previous = None

    def keep(self, df: DataFrame) -> DataFrame:
        """Hand ``df`` (read from the last state) to the caller; its folder stays."""
        self._previous = None
        return df

    def close(self) -> None:
        """Remove the last state when the caller does not need it."""
        self._release()


class Scratch:
    """Stores the tables of one computation and removes them, and nothing else, when it is closed."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.label = spark, label
        self._paths: list[str] = []

    def save(self, df: DataFrame) -> DataFrame:
        self._paths.append(new_output_dir(self.spark, self.label))
        return _save(self.spark, df, self._paths[-1], self.label, None)[1]

    def save_with(self, df: DataFrame, metrics: dict[str, Column]) -> tuple[DataFrame, dict]:
        """:meth:`save`, also returning aggregate ``metrics`` computed during the write."""
        obs = Observation(self.label)
        return self.save(df.observe(obs, *[col.alias(name) for name, col in metrics.items()])), obs.get

    def close(self) -> None:
        for path in self._paths:
            _delete(self.spark, path)
        self._paths = []
