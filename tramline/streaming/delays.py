"""Structured Streaming jobs over delay observations.

Observations arrive as files in any order, some late and some delivered
twice. Both jobs read them with ``readStream`` and keep their progress in a
checkpoint folder, so a restart resumes exactly where the last committed
micro-batch ended.

* :func:`run_current_delays` keeps one current delay per (trip, call,
  service date). Each micro-batch reduces its rows to the latest per key and
  appends them to an update log partitioned by batch id; the current table
  is the latest row per key over the log (merge on read). Appending is
  idempotent under replay because a replayed batch writes identical rows and
  the reduction picks one of them, and nothing is ever deleted. Rows whose
  key has a null are appended to a quarantine table instead.
* :func:`run_hourly_delays` keeps, per route type and hour window of
  ``recorded_at``, the observation count and delay sum in Spark's state
  store, after exact de-duplication by ``obs_id`` (also state-store backed).
  No watermark drops late rows. Every micro-batch appends the groups it
  changed, tagged with the batch id; the result is the last version of each
  group. The de-duplication state grows with the number of observations; the
  aggregation state is bounded by route types times hours.

For large state, configure the RocksDB state store provider on the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.sources.feed import ALL_SCHEMAS, conform, table_path
from tramline.session import path_join

KEY = ("trip_id", "stop_sequence", "service_date")


def _schema(table: str) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in ALL_SCHEMAS[table])


def observation_stream(spark: SparkSession, source_dir: str, table: str = "delay_observations",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet data of ``table`` in ``source_dir``; new files are picked up.

    The table may be one file or a folder of part files. The path is given as
    a glob that matches exactly the table's name (its last letter as a
    one-letter class), which the file source accepts in both layouts.
    """
    path = table_path(source_dir, table)
    reader = spark.readStream.schema(_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(f"{path[:-1]}[{path[-1]}]"), table)


def latest_per_key(rows: DataFrame) -> DataFrame:
    """The row with the latest recorded_at (ties: largest obs_id) per key."""
    best = F.max_by(F.struct("obs_id", "recorded_at", "delay_minutes", "weather_condition"),
                    F.struct("recorded_at", "obs_id"))
    return (rows.groupBy(*KEY).agg(best.alias("r"))
            .select(*KEY, "r.obs_id", "r.recorded_at", "r.delay_minutes", "r.weather_condition"))


def _upsert_batch(target_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = F.col("trip_id").isNotNull() & F.col("stop_sequence").isNotNull() \
            & F.col("service_date").isNotNull()
        rows = batch.dropDuplicates(["obs_id"])
        (rows.where(~keyed).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(path_join(target_dir, "quarantine")))
        (latest_per_key(rows.where(keyed)).withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(path_join(target_dir, "updates")))
    return write


def run_current_delays(spark: SparkSession, source_dir: str, target_dir: str,
                       checkpoint_dir: str, available_now: bool = True):
    """Start (or resume) the upsert stream; with ``available_now`` process what exists and stop."""
    query = (observation_stream(spark, source_dir).writeStream
             .foreachBatch(_upsert_batch(target_dir))
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def current_delays(spark: SparkSession, target_dir: str) -> DataFrame:
    """The upserted table: one current row per (trip_id, stop_sequence, service_date)."""
    updates = spark.read.parquet(path_join(target_dir, "updates"))
    return latest_per_key(updates).select(*KEY, "obs_id", "recorded_at", "delay_minutes",
                                          "weather_condition")


def quarantined_delays(spark: SparkSession, target_dir: str) -> DataFrame:
    """Observations set aside because their key has a null."""
    return spark.read.parquet(path_join(target_dir, "quarantine")).dropDuplicates(["obs_id"])


def hourly_delay_stream(observations: DataFrame, trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Streaming count and delay sum per route type and UTC hour window of recorded_at.

    Repeated deliveries (same ``obs_id``) count once, and observations count
    however late they arrive, so every id seen is remembered.
    """
    valid = observations.where(F.col("delay_minutes").isNotNull()
                               & F.col("recorded_at").isNotNull())
    rows = (valid.dropDuplicates(["obs_id"])
            .join(trips.select("trip_id", "route_id"), "trip_id")
            .join(routes.select("route_id", "route_type"), "route_id"))
    return (rows.groupBy("route_type", F.window("recorded_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("num_observations"),
                 F.sum("delay_minutes").alias("sum_delay"))
            .select("route_type", F.col("w.start").alias("window_start"),
                    "num_observations", "sum_delay"))


def run_hourly_delays(spark: SparkSession, source_dir: str, feed_dir: str, target_dir: str,
                      checkpoint_dir: str, available_now: bool = True):
    """Start (or resume) the hourly stream, appending changed groups per batch."""
    trips = conform(spark.read.parquet(table_path(feed_dir, "trips")), "trips")
    routes = conform(spark.read.parquet(table_path(feed_dir, "routes")), "routes")
    agg = hourly_delay_stream(observation_stream(spark, source_dir), trips, routes)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").partitionBy("batch_id").parquet(target_dir))

    query = (agg.writeStream.outputMode("update").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir))
    query = query.trigger(availableNow=True) if available_now else query
    handle = query.start()
    if available_now:
        handle.awaitTermination()
    return handle


def hourly_delays(spark: SparkSession, target_dir: str) -> DataFrame:
    """Final count and mean delay per route type and hour window."""
    log = spark.read.parquet(target_dir)
    last = F.max_by(F.struct("num_observations", "sum_delay"), "batch_id")
    return (log.groupBy("route_type", "window_start").agg(last.alias("r"))
            .select("route_type", "window_start", F.col("r.num_observations").cast("bigint")
                    .alias("num_observations"),
                    (F.col("r.sum_delay") / F.col("r.num_observations"))
                    .alias("mean_delay_minutes")))
