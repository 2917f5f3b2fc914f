"""Reference SQL (DuckDB dialect) for the ridership and forecast queries.

Each statement reads the ``ridership`` table directly and states what the
matching operator in :mod:`tramline.operators.demand` returns with default
parameters. Tests run both and compare.
"""

HOURLY_RIDERSHIP = """
SELECT date, hour, stop_id, CAST(sum(ridership) AS BIGINT) AS ridership
FROM (SELECT DISTINCT * FROM ridership
      WHERE date IS NOT NULL AND hour IS NOT NULL AND stop_id IS NOT NULL
        AND ridership IS NOT NULL AND hour BETWEEN 0 AND 23)
GROUP BY date, hour, stop_id
"""

RIDERSHIP_CALENDAR = """
SELECT date, hour, stop_id, ridership,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week,
       isodow(date) IN (6, 7) AS is_weekend,
       CAST(month(date) AS INTEGER) AS month,
       CASE WHEN date IS NULL THEN NULL ELSE false END AS is_holiday
FROM ridership
"""

RIDERSHIP_SUMMARY = """
WITH daily AS (
  SELECT date, coalesce(sum(ridership), 0) AS day_total
  FROM ridership WHERE date IS NOT NULL GROUP BY date)
SELECT (SELECT count(*) FROM ridership) AS num_records,
       (SELECT min(date) FROM ridership) AS first_date,
       (SELECT max(date) FROM ridership) AS last_date,
       (SELECT CAST(sum(ridership) AS BIGINT) FROM ridership) AS total_ridership,
       (SELECT avg(day_total) FROM daily) AS mean_daily_ridership
"""

DEMAND_BY_HOUR = """
SELECT hour, avg(ridership) AS mean_ridership
FROM ridership WHERE hour IS NOT NULL GROUP BY hour
"""

DEMAND_BY_WEEKDAY = """
SELECT CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, avg(ridership) AS mean_ridership
FROM ridership WHERE date IS NOT NULL GROUP BY 1
"""

DEMAND_WEEKEND_SPLIT = """
SELECT isodow(date) IN (6, 7) AS is_weekend, avg(ridership) AS mean_ridership
FROM ridership WHERE date IS NOT NULL GROUP BY 1
"""

EXPECTED_LOAD_AT_8 = """
SELECT 8 AS hour,
       coalesce((SELECT avg(ridership) FROM ridership WHERE hour = 8), 0.0) AS expected_ridership
"""

PEAK_HOURS_TOP3 = """
WITH h AS (SELECT hour, avg(ridership) AS mean_ridership FROM ridership
           WHERE hour IS NOT NULL GROUP BY hour HAVING avg(ridership) IS NOT NULL),
r AS (SELECT CAST(row_number() OVER (ORDER BY mean_ridership DESC, hour) AS INTEGER) AS rank,
             hour, mean_ridership FROM h)
SELECT rank, hour, mean_ridership FROM r WHERE rank <= 3
"""

TOP_STOPS_BY_RIDERSHIP_TOP10 = """
WITH t AS (SELECT stop_id, CAST(coalesce(sum(ridership), 0) AS BIGINT) AS total_ridership
           FROM ridership WHERE stop_id IS NOT NULL GROUP BY stop_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_ridership DESC, stop_id) AS INTEGER) AS rank,
             stop_id, total_ridership FROM t)
SELECT rank, stop_id, total_ridership FROM r WHERE rank <= 10
"""

DEMAND_PROFILE = """
SELECT hour, CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, stop_id,
       count(*) AS num_records, avg(ridership) AS avg_ridership,
       CASE WHEN count(*) = 1 THEN 0.2 * avg(ridership) ELSE stddev_samp(ridership) END
         AS std_ridership
FROM ridership
WHERE date IS NOT NULL AND hour IS NOT NULL AND stop_id IS NOT NULL AND ridership IS NOT NULL
GROUP BY 1, 2, 3
"""

_FORECAST_7_DAYS = """
WITH profile AS (""" + DEMAND_PROFILE + """),
last AS (SELECT max(date) AS d FROM ridership),
horizon AS (SELECT CAST(d + CAST(i AS INTEGER) AS DATE) AS date
            FROM last, range(1, 8) AS r(i) WHERE d IS NOT NULL),
forecast AS (
  SELECT h.date, p.hour, p.stop_id,
         CAST(greatest(0, floor(round(p.avg_ridership, 6))) AS BIGINT) AS forecasted_ridership,
         CAST(greatest(0, floor(round(p.avg_ridership - p.std_ridership, 6))) AS BIGINT)
           AS confidence_lower,
         CAST(greatest(0, floor(round(p.avg_ridership + p.std_ridership, 6))) AS BIGINT)
           AS confidence_upper,
         isodow(h.date) IN (6, 7) AS is_weekend,
         CAST(isodow(h.date) - 1 AS INTEGER) AS day_of_week
  FROM profile p JOIN horizon h ON p.day_of_week = isodow(h.date) - 1
  WHERE p.hour BETWEEN 5 AND 23)
"""

DEMAND_FORECAST_7_DAYS = _FORECAST_7_DAYS + "SELECT * FROM forecast"

DAILY_FORECAST_7_DAYS = _FORECAST_7_DAYS + """
SELECT date, CAST(sum(forecasted_ridership) AS BIGINT) AS forecasted_ridership,
       CAST(sum(confidence_lower) AS BIGINT) AS confidence_lower,
       CAST(sum(confidence_upper) AS BIGINT) AS confidence_upper
FROM forecast GROUP BY date
"""

FORECAST_TOTALS_7_DAYS = _FORECAST_7_DAYS + """,
daily AS (SELECT date, sum(forecasted_ridership) AS f FROM forecast GROUP BY date)
SELECT CAST(sum(f) AS BIGINT) AS total_forecast, avg(f) AS mean_daily_forecast,
       count(*) AS num_days
FROM daily
"""

DEMAND_FORECAST_RUN_7_DAYS = (
    "WITH cleaned AS (" + HOURLY_RIDERSHIP + ")\n"
    + DEMAND_FORECAST_7_DAYS.replace("FROM ridership", "FROM cleaned").replace(
        "WITH profile AS", ", profile AS", 1).replace("\n, profile AS", ",\nprofile AS", 1))

DEMAND_FORECAST_BACKTEST = """
WITH cleaned AS (""" + HOURLY_RIDERSHIP + """),
cutoffs AS (
  SELECT CAST(d - CAST(7 * i AS INTEGER) AS DATE) AS cutoff_date
  FROM (SELECT max(date) AS d FROM cleaned), range(1, 5) AS r(i) WHERE d IS NOT NULL),
profile AS (
  SELECT cutoff_date, hour, isodow(date) AS weekday, stop_id, avg(ridership) AS mean,
         CASE WHEN count(*) = 1 THEN 0.2 * avg(ridership) ELSE stddev_samp(ridership) END AS sd
  FROM cleaned JOIN cutoffs ON date <= cutoff_date WHERE hour BETWEEN 5 AND 23 GROUP BY ALL),
forecast AS (
  SELECT cutoff_date, CAST(cutoff_date + CAST(i AS INTEGER) AS DATE) AS date, hour, stop_id,
         greatest(0, floor(round(mean, 6))) AS f, greatest(0, floor(round(mean - sd, 6))) AS lower,
         greatest(0, floor(round(mean + sd, 6))) AS upper
  FROM profile JOIN range(1, 8) AS r(i) ON isodow(CAST(cutoff_date + CAST(i AS INTEGER) AS DATE)) = weekday),
compared AS (
  SELECT f.*, c.ridership AS y FROM forecast f LEFT JOIN cleaned c USING (date, hour, stop_id))
SELECT cutoff_date, count(f) AS num_forecasts, count(y) AS num_compared, avg(abs(y - f)) AS mae,
       sqrt(avg((y - f) ** 2)) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - f) ** 2) / var_pop(y) END AS r2,
       median(abs(y - f)) AS median_error, avg(CASE WHEN y BETWEEN lower AND upper THEN 1.0 WHEN y IS NOT NULL THEN 0.0 END) AS band_share
FROM cutoffs LEFT JOIN compared USING (cutoff_date) GROUP BY cutoff_date
"""
