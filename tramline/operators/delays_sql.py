"""Reference SQL (DuckDB) for the observed-delay reports, over tables registered as views."""

from tramline.operators.timetable_sql import _EVENTS

STOP_DELAY_HOTSPOTS_TOP20 = """
WITH obs AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obs_id ORDER BY obs_id) AS rn
                 FROM delay_observations)
  WHERE rn = 1 AND delay_minutes IS NOT NULL AND NOT isnan(delay_minutes)),
calls AS (SELECT DISTINCT trip_id, stop_sequence, stop_id FROM stop_times
          WHERE trip_id IS NOT NULL),
located AS (
  SELECT coalesce(o.stop_id, c.stop_id) AS stop_id, o.delay_minutes
  FROM obs o LEFT JOIN calls c ON o.trip_id = c.trip_id AND o.stop_sequence = c.stop_sequence),
per_stop AS (
  SELECT stop_id, count(*) AS num_observations, avg(delay_minutes) AS mean_delay,
         max(delay_minutes) AS max_delay,
         avg(CASE WHEN delay_minutes > 5 THEN 1.0 ELSE 0.0 END) AS share_late
  FROM located WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) >= 20),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY mean_delay DESC, stop_id) AS INTEGER) AS rank, *
  FROM per_stop)
SELECT r.rank, r.stop_id, s.stop_name, r.num_observations, r.mean_delay, r.max_delay,
       r.share_late
FROM ranked r LEFT JOIN stops s ON r.stop_id = s.stop_id
WHERE r.rank <= 20"""


ROUTE_DELAY_PROFILE = _EVENTS + """,
obs AS (SELECT DISTINCT ON (obs_id) obs_id, trip_id, stop_sequence, delay_minutes
        FROM delay_observations ORDER BY obs_id),
observed AS (
  SELECT e.route_id, e.hour, o.delay_minutes
  FROM obs o JOIN events e ON o.trip_id = e.trip_id AND o.stop_sequence = e.stop_sequence
  WHERE e.route_id IS NOT NULL AND e.hour IS NOT NULL
    AND o.delay_minutes IS NOT NULL AND NOT isnan(o.delay_minutes))
SELECT route_id, hour, count(*) AS num_observations, avg(delay_minutes) AS mean_delay,
       max(delay_minutes) AS max_delay,
       avg(CASE WHEN delay_minutes > 5 THEN 1.0 ELSE 0.0 END) AS share_late
FROM observed GROUP BY route_id, hour"""
