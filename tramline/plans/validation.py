"""Runnable quality check of a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.graph.iterate import RoundStore
from tramline.operators import validation as rules
from tramline.session import new_output_dir, path_join
from tramline.sources.feed import read_table


def feed_validation(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Find the faulty rows of a feed, set them apart, and publish the others.

    Returns table_name, rule, num_rows and num_faulty, one row per rule of
    :data:`~tramline.operators.validation.RULES`. Writes for each checked table
    ``clean/<table>.parquet``, which other queries read like any feed, and
    ``quarantine/<table>.parquet``, whose column broken_rules names the rules
    that a row breaks. Rules judge the tables as given: a call of a
    quarantined trip still counts as one of a known trip.
    """
    out = output_dir or new_output_dir(spark, "feed-validation")
    routes, stops, trips, stop_times = (read_table(spark, data_dir, t) for t in ("routes", "stops", "trips", "stop_times"))
    transfers, calendar, calendar_dates = (
        read_table(spark, data_dir, t, required=False) for t in ("transfers", "calendar", "calendar_dates"))
    checked = {"stop_times": rules.checked_stop_times(stop_times, trips, stops),
               "trips": rules.checked_trips(trips, routes, calendar, calendar_dates),
               "routes": rules.checked_routes(routes), "stops": rules.checked_stops(stops),
               "transfers": None if transfers is None else rules.checked_transfers(transfers, stops)}
    report = []
    for table, rows in checked.items():
        counts = {"num_rows": 0}
        if rows is not None:
            # Marked once, counted on the way, and removed after both parts are written.
            store = RoundStore(spark, f"checked-{table}")
            marked, counts = store.write(rows, {"num_rows": F.count(F.lit(1)), **{
                rule: F.count_if(F.array_contains(rules.BROKEN, rule)) for rule in rules.RULES[table]}})
            faulty = F.size(rules.BROKEN) > 0
            marked.where(~faulty).drop(rules.BROKEN).write.mode("overwrite").parquet(path_join(out, "clean", f"{table}.parquet"))
            marked.where(faulty).write.mode("overwrite").parquet(path_join(out, "quarantine", f"{table}.parquet"))
            store.close()
        report += [(table, rule, counts["num_rows"], counts.get(rule, 0)) for rule in rules.RULES[table]]
    # One row per rule, from the counts that Spark took while writing.
    return spark.createDataFrame(report, "table_name string, rule string, num_rows bigint, num_faulty bigint")
