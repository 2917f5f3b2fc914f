"""Reference SQL (DuckDB dialect) for the timetable, route, map and delay queries.

Each statement reads the feed tables (and ``delay_observations``) directly
and states what the matching query returns with default parameters. Tests
run both and compare.
"""

from tramline.functions.times import _TIME_PATTERN

_P = _TIME_PATTERN.replace("'", "''")


def _seconds(col: str) -> str:
    return (f"CASE WHEN regexp_matches({col}, '{_P}') THEN "
            f"CAST(regexp_extract({col}, '{_P}', 1) AS INTEGER) * 3600 + "
            f"CAST(regexp_extract({col}, '{_P}', 2) AS INTEGER) * 60 + "
            f"CAST(regexp_extract({col}, '{_P}', 3) AS INTEGER) END")


_PERIOD = """CASE WHEN hour BETWEEN 6 AND 9 THEN 'Morning Rush'
     WHEN hour BETWEEN 10 AND 15 THEN 'Midday'
     WHEN hour BETWEEN 16 AND 19 THEN 'Evening Rush'
     WHEN hour BETWEEN 20 AND 23 THEN 'Evening'
     WHEN hour BETWEEN 0 AND 5 THEN 'Night' END"""

_TYPE_NAME = """CASE route_type WHEN 0 THEN 'Tram' WHEN 1 THEN 'Subway' WHEN 2 THEN 'Rail'
     WHEN 3 THEN 'Bus' WHEN 4 THEN 'Ferry' WHEN 5 THEN 'Cable car' WHEN 6 THEN 'Gondola'
     WHEN 7 THEN 'Funicular' END"""

_TIMED = f"""
timed AS (
  SELECT *, {_seconds('arrival_time')} AS arrival_seconds,
         {_seconds('departure_time')} AS departure_seconds
  FROM stop_times),
clocked AS (
  SELECT *, arrival_seconds % 86400 AS arrival_clock, departure_seconds % 86400 AS departure_clock,
         CAST((arrival_seconds % 86400) // 3600 AS INTEGER) AS hour
  FROM timed)"""

NORMALIZE_TIMES = f"""WITH {_TIMED}
SELECT trip_id, stop_sequence, stop_id, arrival_time, departure_time,
       CAST(arrival_seconds AS INTEGER) AS arrival_seconds,
       CAST(departure_seconds AS INTEGER) AS departure_seconds,
       CAST(arrival_clock AS INTEGER) AS arrival_clock,
       CAST(departure_clock AS INTEGER) AS departure_clock
FROM clocked"""

RUSH_HOUR_FLAG = f"""WITH {_TIMED}
SELECT trip_id, stop_sequence, stop_id, hour,
       CASE WHEN hour IS NULL THEN NULL WHEN hour IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END
         AS is_rush_hour
FROM clocked"""

TIME_PERIOD = f"""WITH {_TIMED}
SELECT trip_id, stop_sequence, hour, {_PERIOD} AS time_period FROM clocked"""

TERMINAL_STOP_FLAGS = """
SELECT trip_id, stop_sequence, stop_id,
       CAST(stop_sequence = 1 AS INTEGER) AS is_first_stop,
       CAST(stop_sequence = max(stop_sequence) OVER (PARTITION BY trip_id) AS INTEGER)
         AS is_last_stop
FROM stop_times"""

ROUTE_TYPE_NAMES = f"""
SELECT route_id, route_type, {_TYPE_NAME} AS route_type_name FROM routes"""

ROUTE_TYPE_COUNTS = f"""
WITH c AS (SELECT route_type, count(*) AS num_routes FROM routes
           WHERE route_type IS NOT NULL GROUP BY route_type)
SELECT route_type, {_TYPE_NAME} AS route_type_name, num_routes,
       num_routes / (SELECT sum(num_routes) FROM c) AS share
FROM c"""

FEED_SUMMARY = """
SELECT (SELECT count(*) FROM agency) AS num_agencies, (SELECT count(*) FROM routes) AS num_routes,
       (SELECT count(*) FROM stops) AS num_stops, (SELECT count(*) FROM trips) AS num_trips,
       (SELECT count(*) FROM stop_times) AS num_stop_times"""

LOCATED_STOPS = """
SELECT stop_id, coalesce(stop_name, stop_id) AS label, stop_lat, stop_lon
FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
  AND NOT isnan(stop_lat) AND NOT isnan(stop_lon)"""

NETWORK_CENTER = """
SELECT avg(stop_lat) AS center_lat, avg(stop_lon) AS center_lon
FROM stops WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
  AND NOT isnan(stop_lat) AND NOT isnan(stop_lon)"""

ROUTE_STOPS = """
SELECT DISTINCT t.route_id, s.stop_id
FROM stop_times s JOIN trips t ON s.trip_id = t.trip_id
WHERE t.route_id IS NOT NULL AND s.stop_id IS NOT NULL"""

TOP_ROUTES_BY_TRIPS_TOP10 = """
WITH c AS (SELECT route_id, count(*) AS num_trips FROM trips
           WHERE route_id IS NOT NULL GROUP BY route_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, route_id) AS INTEGER) AS rank,
             route_id, num_trips FROM c)
SELECT * FROM r WHERE rank <= 10"""

TOP_ROUTES_BY_STOPS_TOP10 = """
WITH calls AS (SELECT trip_id, count(DISTINCT stop_sequence) AS n FROM stop_times
               WHERE trip_id IS NOT NULL GROUP BY trip_id),
m AS (SELECT t.route_id, avg(c.n) AS mean_calls FROM calls c JOIN trips t ON c.trip_id = t.trip_id
      WHERE t.route_id IS NOT NULL GROUP BY t.route_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY mean_calls DESC, route_id) AS INTEGER) AS rank,
             route_id, mean_calls FROM m)
SELECT * FROM r WHERE rank <= 10"""

_PAIRS = f"""
calls AS (SELECT DISTINCT trip_id, stop_sequence, stop_id, arrival_time, departure_time
          FROM stop_times WHERE trip_id IS NOT NULL),
paired AS (
  SELECT trip_id, stop_id AS from_stop_id, stop_sequence AS from_stop_sequence, departure_time,
         lead(stop_id) OVER w AS to_stop_id, lead(stop_sequence) OVER w AS to_stop_sequence,
         lead(arrival_time) OVER w AS arrival_time
  FROM calls WINDOW w AS (PARTITION BY trip_id ORDER BY stop_sequence)),
pairs AS (
  SELECT *, {_seconds('departure_time')} AS departure_seconds,
         {_seconds('arrival_time')} AS arrival_seconds
  FROM paired WHERE to_stop_sequence IS NOT NULL),
segments AS (
  SELECT *, (arrival_seconds - departure_seconds) / 60.0 AS travel_time_minutes
  FROM pairs WHERE departure_seconds IS NOT NULL AND arrival_seconds IS NOT NULL)"""

RUSH_HOUR_SLOWEST_ROUTES_TOP10 = f"""WITH {_PAIRS},
per_route AS (
  SELECT t.route_id, count(*) AS num_segments, avg(s.travel_time_minutes) AS mean_travel_time_minutes
  FROM segments s JOIN trips t ON s.trip_id = t.trip_id
  WHERE t.route_id IS NOT NULL
    AND (s.departure_seconds % 86400) // 3600 IN (7, 8, 9, 17, 18, 19)
  GROUP BY t.route_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY mean_travel_time_minutes DESC, route_id) AS INTEGER)
               AS rank, route_id, num_segments, mean_travel_time_minutes FROM per_route)
SELECT * FROM r WHERE rank <= 10"""

RIDE_EDGES_TRAVEL_TIME = f"""WITH {_PAIRS}
SELECT least(from_stop_id, to_stop_id) AS src, greatest(from_stop_id, to_stop_id) AS dst,
       min(coalesce((arrival_seconds - departure_seconds) / 60.0, 5.0)) AS weight
FROM pairs GROUP BY 1, 2"""

_NETWORK = f"""WITH {_PAIRS},
rides AS (
  SELECT least(from_stop_id, to_stop_id) AS src, greatest(from_stop_id, to_stop_id) AS dst,
         min(coalesce((arrival_seconds - departure_seconds) / 60.0, 5.0)) AS weight
  FROM pairs GROUP BY 1, 2),
vertex_ids AS (SELECT stop_id FROM stops UNION SELECT src FROM rides UNION SELECT dst FROM rides),
vertices AS (
  SELECT v.stop_id, s.stop_name, s.stop_lat, s.stop_lon, s.zone_id
  FROM vertex_ids v LEFT JOIN stops s ON v.stop_id = s.stop_id WHERE v.stop_id IS NOT NULL),
transfer_edges AS (
  SELECT least(from_stop_id, to_stop_id) AS src, greatest(from_stop_id, to_stop_id) AS dst,
         min(coalesce(min_transfer_time, 120) / 60.0) AS weight
  FROM transfers
  WHERE from_stop_id IN (SELECT stop_id FROM vertices) AND to_stop_id IN (SELECT stop_id FROM vertices)
  GROUP BY 1, 2),
edges AS (
  SELECT r.src, r.dst, r.weight, 'ride' AS edge_type FROM rides r
  WHERE NOT EXISTS (SELECT 1 FROM transfer_edges t WHERE t.src = r.src AND t.dst = r.dst)
  UNION ALL SELECT src, dst, weight, 'transfer' FROM transfer_edges)"""

NETWORK_VERTICES = _NETWORK + "\nSELECT * FROM vertices"

TRANSFER_EDGES_TRAVEL_TIME = _NETWORK + "\nSELECT * FROM transfer_edges"

NETWORK_EDGES_TRAVEL_TIME = _NETWORK + "\nSELECT * FROM edges"

DEGREE_CENTRALITY = _NETWORK + """,
ends AS (SELECT src AS stop_id FROM edges UNION ALL SELECT dst FROM edges)
SELECT v.stop_id, CAST(count(e.stop_id) AS BIGINT) AS degree
FROM vertices v LEFT JOIN ends e ON v.stop_id = e.stop_id GROUP BY v.stop_id"""

CONNECTED_COMPONENTS = "WITH RECURSIVE" + _NETWORK[len("WITH"):] + """,
arcs AS (SELECT src AS a, dst AS b FROM edges UNION SELECT dst, src FROM edges),
reach(a, b) AS (SELECT stop_id, stop_id FROM vertices
                UNION SELECT r.a, x.b FROM reach r JOIN arcs x ON r.b = x.a),
comp AS (SELECT a AS stop_id, min(b) AS component_id FROM reach GROUP BY a)
SELECT stop_id, component_id,
       (SELECT count(DISTINCT component_id) FROM comp) AS num_components,
       (SELECT count(DISTINCT component_id) FROM comp) = 1 AS is_connected
FROM comp"""

CLUSTERING_COEFFICIENT = _NETWORK + """,
simple AS (SELECT src, dst FROM edges WHERE src <> dst),
adj AS (SELECT src AS v, dst AS w FROM simple UNION ALL SELECT dst, src FROM simple),
deg AS (SELECT v, count(*) AS d FROM adj GROUP BY v),
tri AS (SELECT a.v, count(*) AS t2 FROM adj a JOIN adj b ON a.v = b.v AND a.w < b.w
        JOIN simple s ON s.src = least(a.w, b.w) AND s.dst = greatest(a.w, b.w) GROUP BY a.v)
SELECT avg(CASE WHEN d.d >= 2 THEN 2.0 * coalesce(t.t2, 0) / (d.d * (d.d - 1)) ELSE 0.0 END)
         AS average_clustering
FROM vertices x LEFT JOIN deg d ON x.stop_id = d.v LEFT JOIN tri t ON x.stop_id = t.v"""

_EVENTS = f"""WITH {_TIMED},
calls AS (SELECT DISTINCT * FROM clocked WHERE trip_id IS NOT NULL),
events AS (
  SELECT c.trip_id, c.stop_id, c.stop_sequence, t.route_id, r.route_type, s.stop_name,
         s.stop_lat, s.stop_lon, CAST(c.arrival_seconds AS INTEGER) AS arrival_seconds,
         CAST(c.departure_seconds AS INTEGER) AS departure_seconds, c.hour,
         CASE WHEN c.hour IS NULL THEN NULL WHEN c.hour IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END
           AS is_rush_hour,
         {_PERIOD.replace('hour', 'c.hour')} AS time_period,
         {_TYPE_NAME.replace('route_type', 'r.route_type')} AS route_type_name,
         CAST(c.stop_sequence = 1 AS INTEGER) AS is_first_stop,
         CAST(c.stop_sequence = max(c.stop_sequence) OVER (PARTITION BY c.trip_id) AS INTEGER)
           AS is_last_stop
  FROM calls c LEFT JOIN trips t ON c.trip_id = t.trip_id
  LEFT JOIN routes r ON t.route_id = r.route_id LEFT JOIN stops s ON c.stop_id = s.stop_id)"""

STOP_EVENT_FEATURES = f"""WITH {_TIMED},
events AS (
  SELECT c.trip_id, c.stop_id, c.stop_sequence, t.route_id, r.route_type, s.stop_name,
         s.stop_lat, s.stop_lon, CAST(c.arrival_seconds AS INTEGER) AS arrival_seconds,
         CAST(c.departure_seconds AS INTEGER) AS departure_seconds, c.hour,
         CASE WHEN c.hour IS NULL THEN NULL WHEN c.hour IN (7, 8, 9, 17, 18, 19) THEN 1 ELSE 0 END
           AS is_rush_hour,
         {_PERIOD.replace('hour', 'c.hour')} AS time_period,
         {_TYPE_NAME.replace('route_type', 'r.route_type')} AS route_type_name,
         CAST(c.stop_sequence = 1 AS INTEGER) AS is_first_stop,
         CAST(c.stop_sequence = max(c.stop_sequence) OVER (PARTITION BY c.trip_id) AS INTEGER)
           AS is_last_stop
  FROM clocked c LEFT JOIN trips t ON c.trip_id = t.trip_id
  LEFT JOIN routes r ON t.route_id = r.route_id LEFT JOIN stops s ON c.stop_id = s.stop_id)
SELECT * FROM events"""

_TRAINING = _EVENTS + """,
obs AS (SELECT DISTINCT ON (obs_id) obs_id, trip_id, stop_sequence, weather_condition,
               delay_minutes FROM delay_observations ORDER BY obs_id),
training AS (
  SELECT o.obs_id, o.trip_id, e.hour, e.is_rush_hour, e.route_type, e.time_period,
         e.route_type_name, o.stop_sequence, e.is_first_stop, e.is_last_stop,
         o.weather_condition, o.delay_minutes
  FROM obs o JOIN events e ON o.trip_id = e.trip_id AND o.stop_sequence = e.stop_sequence
  WHERE e.hour IS NOT NULL AND e.is_rush_hour IS NOT NULL AND e.route_type IS NOT NULL
    AND e.time_period IS NOT NULL AND e.route_type_name IS NOT NULL
    AND o.stop_sequence IS NOT NULL AND e.is_first_stop IS NOT NULL
    AND e.is_last_stop IS NOT NULL AND o.weather_condition IS NOT NULL
    AND o.delay_minutes IS NOT NULL AND NOT isnan(o.delay_minutes))"""

DELAY_TRAINING_SET = _TRAINING + "\nSELECT * FROM training"

DELAY_SUMMARY = _TRAINING + """
SELECT count(*) AS num_rows, avg(delay_minutes) AS mean_delay, median(delay_minutes) AS median_delay,
       max(delay_minutes) AS max_delay, min(delay_minutes) AS min_delay FROM training"""

DELAY_BY_HOUR = _TRAINING + """
SELECT hour, count(*) AS num_rows, avg(delay_minutes) AS mean_delay FROM training GROUP BY hour"""

DELAY_BY_ROUTE_TYPE = _TRAINING + """
SELECT route_type,
       CASE route_type WHEN 0 THEN 'Tram' WHEN 1 THEN 'Subway' WHEN 2 THEN 'Rail' WHEN 3 THEN 'Bus'
         ELSE 'Type ' || CAST(route_type AS VARCHAR) END AS label,
       count(*) AS num_rows, min(delay_minutes) AS min_delay,
       quantile_cont(delay_minutes, 0.25) AS q1_delay,
       quantile_cont(delay_minutes, 0.5) AS median_delay,
       quantile_cont(delay_minutes, 0.75) AS q3_delay, max(delay_minutes) AS max_delay
FROM training GROUP BY route_type"""

DELAY_HISTOGRAM_30 = _TRAINING + """,
st AS (SELECT min(delay_minutes) AS lo, max(delay_minutes) AS hi FROM training),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1
              ELSE least(30, CAST(floor((delay_minutes - lo) * 30 / (hi - lo)) AS INTEGER) + 1) END
           AS bin
  FROM training, st),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
grid AS (SELECT CAST(i AS INTEGER) AS bin, lo, hi FROM st, range(1, 31) AS r(i) WHERE lo IS NOT NULL)
SELECT g.bin,
       CASE WHEN g.hi = g.lo THEN g.lo ELSE g.lo + (g.bin - 1) * (g.hi - g.lo) / 30 END
         AS lower_minutes,
       CASE WHEN g.hi = g.lo THEN g.lo WHEN g.bin = 30 THEN g.hi
            ELSE g.lo + g.bin * (g.hi - g.lo) / 30 END AS upper_minutes,
       CAST(coalesce(c.n, 0) AS BIGINT) AS num_rows
FROM grid g LEFT JOIN counts c ON g.bin = c.bin"""

_PATTERNS = """
calls AS (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times
          WHERE trip_id IS NOT NULL),
trip_patterns AS (SELECT trip_id, list(stop_id ORDER BY stop_sequence) AS pattern
                  FROM calls GROUP BY trip_id),
patterns AS (SELECT t.route_id, p.pattern, count(*) AS num_trips
             FROM trip_patterns p JOIN trips t ON p.trip_id = t.trip_id
             WHERE t.route_id IS NOT NULL GROUP BY t.route_id, p.pattern)"""

ROUTE_PATTERNS = f"WITH {_PATTERNS}\nSELECT route_id, pattern, num_trips FROM patterns"

ROUTE_GEOMETRIES = f"""WITH {_PATTERNS},
positions AS (SELECT route_id, pattern, unnest(pattern) AS stop_id,
                     unnest(range(len(pattern))) AS pos FROM patterns),
located AS (SELECT stop_id, stop_lat AS lat, stop_lon AS lon FROM stops
            WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
              AND NOT isnan(stop_lat) AND NOT isnan(stop_lon)),
points AS (SELECT p.route_id, p.pattern,
                  list({{'lat': l.lat, 'lon': l.lon}} ORDER BY p.pos) AS points
           FROM positions p JOIN located l ON p.stop_id = l.stop_id
           GROUP BY p.route_id, p.pattern)
SELECT route_id, pattern, points FROM points WHERE len(points) > 1"""
