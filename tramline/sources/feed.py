"""Reading a GTFS feed and its companion tables into typed DataFrames.

Tables are bound **by column name**: every declared column is cast to its
declared type with ``try_cast`` (bad text becomes null instead of failing the
job), a declared column the file lacks is added as null, and columns the
schema does not know are kept as text. Identifiers are always strings, so
``007`` and ``7`` stay different ids.

A feed directory holds one entry per table, named ``<table>.parquet`` for
Parquet or ``<table>.txt`` for GTFS CSV text. A missing table is not an error
(its slot is ``None``); an unreadable one raises.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tramline.session import path_join

S, I, D, L, DT, TS = "string", "int", "double", "bigint", "date", "timestamp"

#: Declared column types of the eight GTFS tables, in GTFS column order.
FEED_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "agency": [("agency_id", S), ("agency_name", S), ("agency_url", S),
               ("agency_timezone", S), ("agency_lang", S), ("agency_phone", S)],
    "routes": [("route_id", S), ("agency_id", S), ("route_short_name", S),
               ("route_long_name", S), ("route_type", I), ("route_color", S),
               ("route_text_color", S)],
    "stops": [("stop_id", S), ("stop_code", S), ("stop_name", S), ("stop_desc", S),
              ("stop_lat", D), ("stop_lon", D), ("zone_id", S), ("location_type", I),
              ("parent_station", S), ("wheelchair_boarding", I), ("platform_code", S)],
    "trips": [("trip_id", S), ("route_id", S), ("service_id", S), ("trip_headsign", S),
              ("direction_id", I), ("block_id", S), ("shape_id", S),
              ("wheelchair_accessible", I)],
    "stop_times": [("trip_id", S), ("arrival_time", S), ("departure_time", S),
                   ("stop_id", S), ("stop_sequence", I), ("stop_headsign", S),
                   ("pickup_type", I), ("drop_off_type", I), ("shape_dist_traveled", D),
                   ("timepoint", I)],
    "transfers": [("from_stop_id", S), ("to_stop_id", S), ("transfer_type", I),
                  ("min_transfer_time", I)],
    "calendar": [("service_id", S), ("monday", I), ("tuesday", I), ("wednesday", I),
                 ("thursday", I), ("friday", I), ("saturday", I), ("sunday", I),
                 ("start_date", S), ("end_date", S)],
    "calendar_dates": [("service_id", S), ("date", S), ("exception_type", I)],
}

#: Observation tables that feed the delay, demand and routing jobs.
OBSERVATION_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "delay_observations": [("obs_id", L), ("trip_id", S), ("stop_sequence", I),
                           ("stop_id", S), ("service_date", DT), ("recorded_at", TS),
                           ("received_at", TS), ("delay_minutes", D),
                           ("weather_condition", I), ("vehicle_id", S)],
    "ridership": [("date", DT), ("hour", I), ("stop_id", S), ("route_id", S),
                  ("ridership", L), ("reported_at", TS)],
    "route_requests": [("request_id", L), ("start_stop", S), ("end_stop", S),
                       ("requested_at", TS)],
    "delay_scenarios": [("scenario_id", S), ("hour", I), ("is_rush_hour", I),
                        ("route_type", I), ("stop_sequence", I), ("weather_condition", I),
                        ("time_period", S), ("route_type_name", S)],
}

ALL_SCHEMAS = {**FEED_SCHEMAS, **OBSERVATION_SCHEMAS}

FEED_TABLES = tuple(FEED_SCHEMAS)

_SUFFIX = {"parquet": ".parquet", "csv": ".txt"}


def conform(df: DataFrame, table: str) -> DataFrame:
    """Bind ``df`` to the declared schema of ``table`` by column name.

    Declared columns come first in declared order, cast with ``try_cast``;
    missing ones are null; unknown columns follow as text. Text NaN-like
    doubles are turned into nulls so that comparisons never see NaN.
    """
    declared = ALL_SCHEMAS[table]
    present = {c.lower(): c for c in df.columns}
    types = dict(df.dtypes)
    cols = []
    for name, dtype in declared:
        src = present.get(name)
        if src is None:
            col = F.lit(None).cast(dtype)
        elif types[src] == dtype:
            col = F.col(f"`{src}`")
        else:
            col = F.col(f"`{src}`").try_cast(dtype)
        if dtype == D:
            col = F.when(~F.isnan(col), col)
        cols.append(col.alias(name))
    known = {n for n, _ in declared}
    extra = [F.col(f"`{c}`").cast("string").alias(c) for c in df.columns if c.lower() not in known]
    return df.select(*cols, *extra)


def table_path(root: str, table: str, fmt: str = "parquet") -> str:
    return path_join(root, table + _SUFFIX[fmt])


def input_version(spark: SparkSession, root: str, *tables: str) -> tuple:
    """Names the files of some tables as they are now, for results kept while a session runs.

    It changes when a file is added, replaced or removed, and between
    sessions. Works in any store that Spark reads.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    found = []
    for table in tables:
        path = hadoop(table_path(root, table))
        store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        files = store.listStatus(path) if store.exists(path) else []
        found += [(f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files]
    return (spark.sparkContext.applicationId, root, *sorted(found))


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               required: bool = True) -> DataFrame | None:
    """Read one table of a feed directory, typed by name.

    Returns ``None`` for a missing table unless ``required``, in which case a
    ``FileNotFoundError`` names the table. Any other read failure propagates.
    """
    path = table_path(root, table, fmt)
    try:
        if fmt == "csv":
            raw = (spark.read.option("header", True).option("escape", '"')
                   .option("multiLine", False).option("inferSchema", False).csv(path))
        else:
            raw = spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            if required:
                raise FileNotFoundError(f"table '{table}' not found at {path}") from exc
            return None
        raise
    if fmt == "csv":
        # A byte-order mark may cling to the first header name.
        raw = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    return conform(raw, table)


@dataclass(frozen=True)
class Feed:
    """The eight GTFS tables of one feed; a table the feed lacks is ``None``."""

    agency: DataFrame | None = None
    routes: DataFrame | None = None
    stops: DataFrame | None = None
    trips: DataFrame | None = None
    stop_times: DataFrame | None = None
    transfers: DataFrame | None = None
    calendar: DataFrame | None = None
    calendar_dates: DataFrame | None = None

    def require(self, *names: str) -> tuple[DataFrame, ...]:
        """Return the named tables, raising a clear error naming any that is absent."""
        missing = [n for n in names if getattr(self, n) is None]
        if missing:
            raise ValueError(f"the feed lacks table(s): {', '.join(missing)}")
        return tuple(getattr(self, n) for n in names)

    def present(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)
                if getattr(self, f.name) is not None}


def load_feed(spark: SparkSession, root: str, fmt: str = "parquet",
              tables: tuple[str, ...] = FEED_TABLES) -> Feed:
    """Load the requested feed tables that exist under ``root``."""
    return Feed(**{t: read_table(spark, root, t, fmt, required=False) for t in tables})


def load_observations(spark: SparkSession, root: str, table: str,
                      fmt: str = "parquet") -> DataFrame:
    """Load one observation table (delays, ridership, requests or scenarios)."""
    return read_table(spark, root, table, fmt, required=True)
