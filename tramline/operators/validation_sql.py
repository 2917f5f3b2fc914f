"""Reference SQL (DuckDB) for the feed's quality rules, over tables registered as views."""

from tramline.operators.timetable_sql import _TIMED

FEED_VALIDATION = f"""
WITH {_TIMED},
calls AS (
  SELECT DISTINCT trip_id, stop_sequence, departure_seconds FROM timed),
preceding AS (
  SELECT trip_id, stop_sequence,
         lag(departure_seconds) OVER (PARTITION BY trip_id ORDER BY stop_sequence) AS before
  FROM calls)
SELECT 'stop_times' AS table_name, 'unknown_trip' AS rule, count(*) AS num_rows,
       count(*) FILTER (trip_id NOT IN (SELECT trip_id FROM trips)) AS num_faulty FROM stop_times
UNION ALL
SELECT 'stop_times', 'unknown_stop', count(*),
       count(*) FILTER (stop_id NOT IN (SELECT stop_id FROM stops)) FROM stop_times
UNION ALL
SELECT 'stop_times', 'bad_time', count(*),
       count(*) FILTER ((arrival_time IS NOT NULL AND arrival_seconds IS NULL)
                        OR (departure_time IS NOT NULL AND departure_seconds IS NULL)) FROM timed
UNION ALL
SELECT 'stop_times', 'backward_ride', count(*), count(*) FILTER (t.arrival_seconds < p.before)
FROM timed t LEFT JOIN preceding p USING (trip_id, stop_sequence)
UNION ALL
SELECT 'stop_times', 'repeated_call', count(*),
       count(*) - count(DISTINCT (trip_id, stop_sequence)) FROM stop_times
UNION ALL
SELECT 'trips', 'unknown_route', count(*),
       count(*) FILTER (route_id NOT IN (SELECT route_id FROM routes)) FROM trips
UNION ALL
SELECT 'trips', 'unknown_service', count(*),
       count(*) FILTER (service_id NOT IN (SELECT service_id FROM calendar)
                        AND service_id NOT IN (SELECT service_id FROM calendar_dates)) FROM trips
UNION ALL
SELECT 'routes', 'missing_type', count(*), count(*) FILTER (route_type IS NULL) FROM routes
UNION ALL
SELECT 'stops', 'unlocated', count(*),
       count(*) FILTER (NOT coalesce(stop_lat BETWEEN -90 AND 90 AND stop_lon BETWEEN -180 AND 180, false)) FROM stops
UNION ALL
SELECT 'transfers', 'unknown_stop', count(*),
       count(*) FILTER (from_stop_id NOT IN (SELECT stop_id FROM stops)
                        OR to_stop_id NOT IN (SELECT stop_id FROM stops)) FROM transfers
"""
