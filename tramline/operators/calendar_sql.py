"""Reference SQL (DuckDB) for the service-day operators, over tables registered as views."""

from tramline.operators.timetable_sql import _seconds

_ACTIVE = """
WITH cal AS (
  SELECT service_id,
         CASE WHEN regexp_full_match(start_date, '[0-9]{8}')
              THEN CAST(try_strptime(start_date, '%Y%m%d') AS DATE) END AS first_day,
         CASE WHEN regexp_full_match(end_date, '[0-9]{8}')
              THEN CAST(try_strptime(end_date, '%Y%m%d') AS DATE) END AS last_day,
         monday, tuesday, wednesday, thursday, friday, saturday, sunday
  FROM calendar WHERE service_id IS NOT NULL),
days AS (
  SELECT service_id, monday, tuesday, wednesday, thursday, friday, saturday, sunday,
         CAST(unnest(generate_series(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS DATE) AS service_date
  FROM cal WHERE first_day <= last_day),
weekly AS (
  SELECT service_id, service_date FROM days
  WHERE CASE isodow(service_date) WHEN 1 THEN monday WHEN 2 THEN tuesday WHEN 3 THEN wednesday
          WHEN 4 THEN thursday WHEN 5 THEN friday WHEN 6 THEN saturday ELSE sunday END = 1),
exc AS (
  SELECT service_id, CAST(try_strptime(date, '%Y%m%d') AS DATE) AS service_date, exception_type
  FROM calendar_dates
  WHERE service_id IS NOT NULL AND regexp_full_match(date, '[0-9]{8}')
    AND try_strptime(date, '%Y%m%d') IS NOT NULL),
runs AS (
  SELECT service_id, service_date FROM weekly
  UNION SELECT service_id, service_date FROM exc WHERE exception_type = 1),
active AS (
  SELECT service_id, service_date FROM runs
  EXCEPT SELECT service_id, service_date FROM exc WHERE exception_type = 2)"""

SERVICE_DAY_TRIPS = _ACTIVE + """,
per_service AS (
  SELECT service_id, count(*) AS n FROM trips WHERE service_id IS NOT NULL GROUP BY service_id)
SELECT a.service_date, CAST(isodow(a.service_date) - 1 AS INTEGER) AS day_of_week,
       count(*) AS num_services, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS num_trips
FROM active a LEFT JOIN per_service p ON a.service_id = p.service_id
GROUP BY a.service_date"""

ROUTE_HEADWAYS = _ACTIVE + f""",
calls AS (
  SELECT DISTINCT trip_id, stop_sequence, stop_id, {_seconds('departure_time')} AS departure,
         max(stop_sequence) OVER (PARTITION BY trip_id) AS last_sequence
  FROM stop_times),
departures AS (
  SELECT a.service_date, t.route_id, t.direction_id, c.stop_id, c.departure,
         c.departure - lag(c.departure) OVER (
           PARTITION BY a.service_date, t.route_id, t.direction_id, c.stop_id ORDER BY c.departure) AS gap
  FROM calls c JOIN trips t USING (trip_id) JOIN active a USING (service_id)
  WHERE c.departure IS NOT NULL AND c.stop_sequence < c.last_sequence)
SELECT service_date, route_id, direction_id, stop_id, count(*) AS num_departures,
       min(departure) AS first_departure, max(departure) AS last_departure,
       avg(gap) / 60 AS mean_headway_minutes, max(gap) / 60 AS max_headway_minutes
FROM departures GROUP BY service_date, route_id, direction_id, stop_id"""

#: All columns but the speed, which needs distances on the ellipsoid.
ROUTE_PERFORMANCE_WITHOUT_SPEED = _ACTIVE + """,
kept AS (
  SELECT DISTINCT * FROM ridership
  WHERE date IS NOT NULL AND hour BETWEEN 0 AND 23 AND stop_id IS NOT NULL AND ridership IS NOT NULL),
run AS (
  SELECT t.route_id, count(*) AS trips_run FROM trips t JOIN active a USING (service_id)
  WHERE a.service_date BETWEEN (SELECT min(date) FROM kept) AND (SELECT max(date) FROM kept) GROUP BY t.route_id),
riders AS (SELECT route_id, sum(ridership) AS riders FROM kept GROUP BY route_id),
late AS (
  SELECT t.route_id, avg(delay_minutes) AS mean_delay_minutes,
         avg(CASE WHEN delay_minutes > 5 THEN 1.0 ELSE 0.0 END) AS late_share
  FROM (SELECT DISTINCT obs_id, trip_id, delay_minutes FROM delay_observations WHERE delay_minutes IS NOT NULL)
  JOIN trips t USING (trip_id) GROUP BY t.route_id),
joined AS (
  SELECT r.route_id, coalesce(run.trips_run, 0) AS trips_run, CAST(coalesce(riders.riders, 0) AS BIGINT) AS riders,
         coalesce(riders.riders, 0) / nullif(coalesce(run.trips_run, 0), 0) AS riders_per_trip,
         late.mean_delay_minutes, late.late_share
  FROM routes r LEFT JOIN run USING (route_id) LEFT JOIN riders USING (route_id) LEFT JOIN late USING (route_id))
SELECT CAST(row_number() OVER (ORDER BY riders_per_trip NULLS LAST, route_id) AS INTEGER) AS rank, * FROM joined"""
