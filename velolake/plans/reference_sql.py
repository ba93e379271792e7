"""Reference SQL (DuckDB dialect) stating what the reports return.

These statements run over the raw inputs registered as views named
``journeys``, ``docking_stations`` and ``weather_docs`` and serve as an
independent statement of each report's result: the test suite runs them in
DuckDB and compares with the Spark plans.  The shared common table
expressions below restate the staging, station resolution, distance and
weather flattening rules; each report appends its own final query.
"""

# Staged facts: strict parsing, the start cutoff, then one row per rental id.
STAGED_FACTS_CTE = r"""
parsed AS (
  SELECT rental_id, bike_id, start_station_id, end_station_id,
    CASE WHEN regexp_full_match(duration, '[+-]?[0-9]+') THEN TRY_CAST(duration AS INTEGER) END
      AS rental_duration_seconds,
    CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(start_date, '%d/%m/%Y %H:%M') END AS rental_start_date,
    CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(end_date, '%d/%m/%Y %H:%M') END AS rental_end_date
  FROM journeys
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY rental_id
    ORDER BY bike_id NULLS LAST, rental_duration_seconds NULLS LAST, start_station_id NULLS LAST,
             rental_start_date NULLS LAST, end_station_id NULLS LAST, rental_end_date NULLS LAST) AS rn
  FROM parsed
  WHERE rental_start_date > TIMESTAMP '2012-01-01 00:00:00'
),
facts AS (
  SELECT rental_id, bike_id, rental_duration_seconds, start_station_id, rental_start_date,
    end_station_id, rental_end_date,
    CAST(year(rental_start_date) AS INTEGER) AS rental_start_year,
    CAST(month(rental_start_date) AS INTEGER) AS rental_start_month,
    CAST(day(rental_start_date) AS INTEGER) AS rental_start_day
  FROM ranked WHERE rn = 1
)"""

# One coordinate pair per station id: the first by (latitude, longitude), NULLs last.
RESOLVED_STATIONS_CTE = r"""
station_lines AS (
  SELECT docking_station_id AS station_id, latitude AS lat, longitude AS lon,
    row_number() OVER (PARTITION BY docking_station_id ORDER BY latitude NULLS LAST, longitude NULLS LAST) AS rn
  FROM docking_stations WHERE docking_station_id IS NOT NULL
),
stations AS (SELECT station_id, lat, lon FROM station_lines WHERE rn = 1)"""

# Distance rows of located journeys (requires the facts and stations CTEs).
DISTANCES_CTE = r"""
distances AS (
  SELECT f.rental_id, f.start_station_id, s.lat AS start_lat, s.lon AS start_lon,
    f.rental_start_year, f.rental_start_month, f.rental_start_day,
    f.end_station_id, e.lat AS end_lat, e.lon AS end_lon,
    CASE WHEN s.lat = e.lat AND s.lon = e.lon THEN NULL
      ELSE round(6371.01 * acos(greatest(-1.0, least(1.0,
        sin(radians(s.lat)) * sin(radians(e.lat))
        + cos(radians(s.lat)) * cos(radians(e.lat)) * cos(radians(s.lon) - radians(e.lon))))), 2)
    END AS journey_distance_km
  FROM facts f
  JOIN stations s ON f.start_station_id = s.station_id
  JOIN stations e ON f.end_station_id = e.station_id
  WHERE f.end_station_id > 0 AND f.rental_id IS NOT NULL
    AND f.rental_start_year IS NOT NULL AND f.rental_start_month IS NOT NULL AND f.rental_start_day IS NOT NULL
    AND s.lat IS NOT NULL AND s.lon IS NOT NULL AND NOT isnan(s.lat) AND NOT isnan(s.lon)
    AND e.lat IS NOT NULL AND e.lon IS NOT NULL AND NOT isnan(e.lat) AND NOT isnan(e.lon)
)"""

# Weather dimension: one row per element of every document's days list.
WEATHER_CTE = r"""
weather_days AS (SELECT unnest(days) AS d FROM weather_docs),
weather AS (
  SELECT
    CASE WHEN regexp_full_match(d.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?')
      THEN TRY_CAST(substr(d.datetime, 1, 10) AS DATE) END AS date,
    d.conditions AS conditions, d.description AS description,
    d.temp AS avg_temp, d.tempmin AS min_temp, d.tempmax AS max_temp,
    d.precip AS precipitation, d.windspeed AS windspeed, d.sunrise AS sunrise, d.sunset AS sunset
  FROM weather_days
),
weather_dim AS (
  SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
    CAST(day(date) AS INTEGER) AS day_of_month, conditions, description, avg_temp, min_temp, max_temp,
    precipitation, windspeed, sunrise, sunset
  FROM weather
)"""


def with_ctes(*ctes: str, query: str) -> str:
    """A full statement: ``WITH`` the given common table expressions, then ``query``."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + query.strip()


FACTS_SQL = with_ctes(STAGED_FACTS_CTE, query="SELECT * FROM facts")

LOCATED = (STAGED_FACTS_CTE, RESOLVED_STATIONS_CTE, DISTANCES_CTE)

RENTALS_PER_MONTH_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_start_month, count(rental_id) AS rentals,
  CAST(sum(rental_duration_seconds // 60) // count(*) AS BIGINT) AS avg_duration_mins
FROM facts WHERE rental_duration_seconds > 60
GROUP BY rental_start_month ORDER BY rental_start_month""",
)

DISTANCE_BY_WEATHER_SQL = with_ctes(
    *LOCATED,
    WEATHER_CTE,
    query="""
SELECT f.rental_start_month AS rental_month, w.conditions AS weather_condition,
  CASE WHEN count(d.journey_distance_km) > 0 THEN
    CAST((sum(CAST(round(d.journey_distance_km * 100) AS BIGINT)) + 5 * count(d.journey_distance_km))
      // (10 * count(d.journey_distance_km)) AS DOUBLE) / 10 END AS avg_distance_km
FROM facts f
LEFT JOIN distances d ON f.rental_id = d.rental_id
LEFT JOIN weather_dim w ON f.rental_start_month = w.month AND f.rental_start_day = w.day_of_month
GROUP BY 1, 2 ORDER BY 1, 2 NULLS LAST""",
)

DISTANCE_MEAN = """CASE WHEN count({c}) > 0 THEN
    CAST((sum(CAST(round({c} * 100) AS BIGINT)) + 5 * count({c})) // (10 * count({c})) AS DOUBLE) / 10 END"""

FACT_COLUMN_LIST = """rental_id, bike_id, rental_duration_seconds, start_station_id, rental_start_date,
  end_station_id, rental_end_date, rental_start_year, rental_start_month, rental_start_day"""

STAGE_JOURNEYS_SQL = with_ctes(STAGED_FACTS_CTE, query=f"SELECT {FACT_COLUMN_LIST} FROM facts")

STATION_DIM_SQL = """
SELECT go_live AS docking_station_live_date, docking_station AS docking_station_name, docking_station_id,
  docking_points, latitude AS docking_station_latitude, longitude AS docking_station_longitude
FROM docking_stations"""

TIME_DIM_SELECT = """
SELECT rental_start_date, CAST(hour(rental_start_date) AS INTEGER) AS hour,
  CAST(day(rental_start_date) AS INTEGER) AS day,
  CAST({weekday} AS INTEGER) AS weekday,
  CAST(week(rental_start_date) AS INTEGER) AS week,
  CAST(month(rental_start_date) AS INTEGER) AS month, CAST(year(rental_start_date) AS INTEGER) AS year
FROM {source}"""

TIME_DIM_SQL = with_ctes(
    STAGED_FACTS_CTE, query=TIME_DIM_SELECT.format(weekday="dayofweek(rental_start_date) + 1", source="facts")
)

TIME_DIM_DISTINCT_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query=TIME_DIM_SELECT.format(
        weekday="dayofweek(rental_start_date) + 1", source="(SELECT DISTINCT rental_start_date FROM facts)"
    ),
)

TIME_DIM_ISO_WEEKDAY_SQL = with_ctes(
    STAGED_FACTS_CTE, query=TIME_DIM_SELECT.format(weekday="isodow(rental_start_date)", source="facts")
)

JOURNEY_DISTANCES_SQL = with_ctes(*LOCATED, query="SELECT * FROM distances")

DISTANCES_ZERO_ROUND_TRIPS_SQL = with_ctes(
    *LOCATED,
    query="""
SELECT rental_id, start_station_id, start_lat, start_lon, rental_start_year, rental_start_month,
  rental_start_day, end_station_id, end_lat, end_lon,
  CASE WHEN start_lat = end_lat AND start_lon = end_lon THEN 0.0 ELSE journey_distance_km END
    AS journey_distance_km
FROM distances""",
)

WEATHER_DIM_SQL = with_ctes(WEATHER_CTE, query="SELECT * FROM weather_dim")

BUILD_LAKE_SQL = with_ctes(
    *LOCATED,
    WEATHER_CTE,
    query="""
SELECT 'dim_docking_stations' AS table_name, (SELECT count(*) FROM docking_stations) AS row_count
UNION ALL SELECT 'fact_journeys', (SELECT count(*) FROM facts)
UNION ALL SELECT 'dim_time', (SELECT count(*) FROM facts)
UNION ALL SELECT 'dim_journey_distances', (SELECT count(*) FROM distances)
UNION ALL SELECT 'dim_daily_weather', (SELECT count(*) FROM weather_dim)""",
)

RENTALS_PER_MONTH_EXACT_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_start_month, count(rental_id) AS rentals, avg(rental_duration_seconds / 60.0) AS avg_duration_mins
FROM facts WHERE rental_duration_seconds > 60
GROUP BY rental_start_month ORDER BY rental_start_month""",
)

RENTALS_PER_YEAR_MONTH_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_start_year, rental_start_month, count(rental_id) AS rentals,
  CAST(sum(rental_duration_seconds // 60) // count(*) AS BIGINT) AS avg_duration_mins
FROM facts WHERE rental_duration_seconds > 60
GROUP BY 1, 2 ORDER BY 1, 2""",
)

DISTANCE_BY_WEATHER_FULL_DATE_SQL = with_ctes(
    *LOCATED,
    WEATHER_CTE,
    query=f"""
SELECT f.rental_start_year AS rental_year, f.rental_start_month AS rental_month,
  w.conditions AS weather_condition, {DISTANCE_MEAN.format(c="d.journey_distance_km")} AS avg_distance_km
FROM facts f
LEFT JOIN distances d ON f.rental_id = d.rental_id
LEFT JOIN weather_dim w ON CAST(f.rental_start_date AS DATE) = w.date
GROUP BY 1, 2, 3 ORDER BY 1, 2, 3 NULLS LAST""",
)

JOURNEYS_WITH_DISTANCE_SQL = with_ctes(
    *LOCATED,
    query=f"""
SELECT {", ".join("f." + c.strip() for c in FACT_COLUMN_LIST.split(","))}, d.journey_distance_km
FROM facts f LEFT JOIN distances d ON f.rental_id = d.rental_id""",
)

JOURNEYS_WITH_WEATHER_SQL = with_ctes(
    STAGED_FACTS_CTE,
    WEATHER_CTE,
    query="""
SELECT f.rental_id, f.rental_start_date, w.conditions, w.avg_temp, w.precipitation
FROM facts f LEFT JOIN weather_dim w
  ON f.rental_start_month = w.month AND f.rental_start_day = w.day_of_month""",
)

RENTALS_PER_DAY_CTE = """
daily AS (
  SELECT CAST(rental_start_date AS DATE) AS rental_date, count(*) AS rentals,
    CAST(sum(rental_duration_seconds) AS BIGINT) AS total_duration_seconds,
    avg(rental_duration_seconds) AS avg_duration_seconds
  FROM facts GROUP BY 1
)"""

DAILY_WITH_WEATHER_CTE = """
daily_weather AS (
  SELECT d.rental_date, d.rentals, w.conditions, w.avg_temp, w.precipitation, w.windspeed
  FROM daily d LEFT JOIN weather_dim w ON d.rental_date = w.date
)"""

RENTALS_PER_DAY_SQL = with_ctes(STAGED_FACTS_CTE, RENTALS_PER_DAY_CTE, query="SELECT * FROM daily")

DAILY_RENTALS_WITH_WEATHER_SQL = with_ctes(
    STAGED_FACTS_CTE, RENTALS_PER_DAY_CTE, WEATHER_CTE, DAILY_WITH_WEATHER_CTE, query="SELECT * FROM daily_weather"
)

RENTALS_BY_CONDITIONS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    WEATHER_CTE,
    query="""
SELECT w.conditions, count(*) AS rentals, avg(f.rental_duration_seconds) AS avg_duration_seconds,
  count(DISTINCT CAST(f.rental_start_date AS DATE)) AS days
FROM facts f LEFT JOIN weather_dim w ON CAST(f.rental_start_date AS DATE) = w.date
GROUP BY 1""",
)

RENTALS_BY_TEMPERATURE_BAND_SQL = with_ctes(
    STAGED_FACTS_CTE,
    RENTALS_PER_DAY_CTE,
    WEATHER_CTE,
    DAILY_WITH_WEATHER_CTE,
    query="""
SELECT CAST(floor(avg_temp / 5) * 5 AS INTEGER) AS band_low, count(*) AS day_rows,
  CAST(sum(rentals) AS BIGINT) AS rentals, sum(rentals) / count(*) AS avg_rentals_per_day
FROM daily_weather WHERE avg_temp IS NOT NULL GROUP BY 1""",
)

WEATHER_DEMAND_CORRELATION_SQL = with_ctes(
    STAGED_FACTS_CTE,
    RENTALS_PER_DAY_CTE,
    WEATHER_CTE,
    DAILY_WITH_WEATHER_CTE,
    query=" UNION ALL ".join(
        f"""SELECT '{m}' AS measure, count(*) AS days,
  CASE WHEN count(*) >= 2 AND stddev_pop(rentals) > 0 AND stddev_pop({m}) > 0 THEN corr(rentals, {m}) END AS correlation
FROM daily_weather WHERE rentals IS NOT NULL AND {m} IS NOT NULL"""
        for m in ("avg_temp", "precipitation", "windspeed")
    ),
)

RENTALS_BY_HOUR_WEEKDAY_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT CAST(dayofweek(rental_start_date) + 1 AS INTEGER) AS weekday, CAST(hour(rental_start_date) AS INTEGER) AS hour,
  count(*) AS rentals
FROM facts GROUP BY 1, 2""",
)

WEEKDAY_WEEKEND_BY_MONTH_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_start_year, rental_start_month,
  CASE WHEN dayofweek(rental_start_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type,
  count(*) AS rentals, count(DISTINCT CAST(rental_start_date AS DATE)) AS active_days,
  count(*) / count(DISTINCT CAST(rental_start_date AS DATE)) AS rentals_per_day
FROM facts GROUP BY 1, 2, 3""",
)

ROLLING_7DAY_RENTALS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    RENTALS_PER_DAY_CTE,
    query="""
SELECT a.rental_date, a.rentals, sum(b.rentals) / 7.0 AS rolling_7day_avg
FROM daily a JOIN daily b ON b.rental_date BETWEEN a.rental_date - INTERVAL 6 DAY AND a.rental_date
GROUP BY a.rental_date, a.rentals""",
)

MONTH_OVER_MONTH_CHANGE_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
monthly AS (SELECT rental_start_year, rental_start_month, count(*) AS rentals FROM facts GROUP BY 1, 2)
SELECT m.rental_start_year, m.rental_start_month, m.rentals, p.rentals AS previous_rentals,
  100.0 * (m.rentals - p.rentals) / p.rentals AS change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.rental_start_year * 12 + p.rental_start_month + 1 = m.rental_start_year * 12 + m.rental_start_month""".replace(
        "monthly AS", ", monthly AS", 1
    ),
)

DURATION_BAND_BY_MONTH_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_start_year, rental_start_month,
  CASE WHEN rental_duration_seconds IS NULL THEN 'missing'
       WHEN rental_duration_seconds < 0 THEN 'negative'
       WHEN rental_duration_seconds <= 60 THEN 'under_1m'
       WHEN rental_duration_seconds <= 1800 THEN '1_to_30m'
       WHEN rental_duration_seconds <= 3600 THEN '30_to_60m'
       WHEN rental_duration_seconds <= 86400 THEN '1_to_24h'
       ELSE 'over_24h' END AS band,
  count(*) AS journeys
FROM facts GROUP BY 1, 2, 3""",
)

WEATHER_MONTHLY_SUMMARY_SQL = with_ctes(
    WEATHER_CTE,
    query="""
SELECT year, month, count(*) AS day_rows, avg(avg_temp) AS avg_temp, sum(precipitation) AS total_precipitation,
  count(*) FILTER (WHERE precipitation > 0) AS wet_days,
  count(*) FILTER (WHERE contains(conditions, 'Snow')) AS snow_days
FROM weather_dim WHERE date IS NOT NULL GROUP BY 1, 2""",
)

MONTHLY_DISTANCE_TOTALS_SQL = with_ctes(
    *LOCATED,
    query="""
SELECT rental_start_year, rental_start_month, count(*) AS journeys, sum(journey_distance_km) AS total_km,
  sum(journey_distance_km) / count(*) AS avg_km
FROM distances WHERE journey_distance_km IS NOT NULL GROUP BY 1, 2""",
)

AVERAGE_SPEED_BY_MONTH_SQL = with_ctes(
    *LOCATED,
    query="""
SELECT f.rental_start_year, f.rental_start_month, count(*) AS journeys,
  sum(d.journey_distance_km) / (sum(f.rental_duration_seconds) / 3600.0) AS avg_speed_kmh
FROM facts f JOIN distances d ON f.rental_id = d.rental_id
WHERE d.journey_distance_km IS NOT NULL AND f.rental_duration_seconds > 60
GROUP BY 1, 2""",
)

ENDPOINTS_CTE = """
endpoints AS (
  SELECT start_station_id AS station_id, 1 AS s, 0 AS e, rental_start_date FROM facts
  UNION ALL SELECT end_station_id, 0, 1, rental_start_date FROM facts
)"""

STATION_FLOWS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    ENDPOINTS_CTE,
    query="""
SELECT station_id, CAST(sum(s) AS BIGINT) AS starts, CAST(sum(e) AS BIGINT) AS ends,
  CAST(sum(e) - sum(s) AS BIGINT) AS net_inflow
FROM endpoints WHERE station_id IS NOT NULL GROUP BY 1""",
)

STATION_DAILY_NET_FLOW_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
events AS (
  SELECT start_station_id AS station_id, CAST(rental_start_date AS DATE) AS flow_date, 1 AS d, 0 AS a FROM facts
  UNION ALL SELECT end_station_id, CAST(rental_end_date AS DATE), 0, 1 FROM facts
)
SELECT station_id, flow_date, CAST(sum(d) AS BIGINT) AS departures, CAST(sum(a) AS BIGINT) AS arrivals,
  CAST(sum(a) - sum(d) AS BIGINT) AS net_inflow
FROM events WHERE station_id IS NOT NULL AND flow_date IS NOT NULL GROUP BY 1, 2""".replace(
        "events AS", ", events AS", 1
    ),
)

ROUTE_COUNTS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT start_station_id, end_station_id, count(*) AS journeys, avg(rental_duration_seconds) AS avg_duration_seconds
FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2""",
)

ROUND_TRIP_SHARE_BY_MONTH_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_start_year, rental_start_month, count(*) AS journeys,
  count(*) FILTER (WHERE start_station_id = end_station_id) AS round_trips,
  count(*) FILTER (WHERE start_station_id = end_station_id) / count(*) AS share
FROM facts WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2""",
)

STATION_SHARE_OF_STARTS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT start_station_id, count(*) AS starts, count(*) / sum(count(*)) OVER () AS share,
  CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM facts WHERE start_station_id IS NOT NULL GROUP BY 1""",
)

STATION_DOCK_UTILISATION_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
listed AS (SELECT docking_station_id, max(docking_points) AS docking_points FROM docking_stations GROUP BY 1),
deps AS (SELECT start_station_id, count(*) AS n FROM facts GROUP BY 1)
SELECT l.docking_station_id, l.docking_points, coalesce(d.n, 0) AS departures,
  CASE WHEN l.docking_points IS NOT NULL AND l.docking_points <> 0 THEN coalesce(d.n, 0) / l.docking_points END
    AS departures_per_point
FROM listed l LEFT JOIN deps d ON l.docking_station_id = d.start_station_id""".replace("listed AS", ", listed AS", 1),
)

STATION_ACTIVITY_SPAN_SQL = with_ctes(
    STAGED_FACTS_CTE,
    ENDPOINTS_CTE,
    query="""
listed AS (SELECT docking_station_id, min(go_live) AS go_live FROM docking_stations GROUP BY 1),
use AS (SELECT station_id, CAST(sum(s) AS BIGINT) AS dep, CAST(sum(e) AS BIGINT) AS arr,
  min(rental_start_date) AS first_use, max(rental_start_date) AS last_use FROM endpoints GROUP BY 1)
SELECT l.docking_station_id, l.go_live, coalesce(u.dep, 0) AS departures, coalesce(u.arr, 0) AS arrivals,
  u.first_use, u.last_use
FROM listed l LEFT JOIN use u ON l.docking_station_id = u.station_id""".replace("listed AS", ", listed AS", 1),
)

PEAK_HOUR_BY_STATION_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
per_hour AS (SELECT start_station_id, CAST(hour(rental_start_date) AS INTEGER) AS h, count(*) AS n
  FROM facts WHERE start_station_id IS NOT NULL GROUP BY 1, 2),
peaks AS (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY n DESC, h) AS rk,
  sum(n) OVER (PARTITION BY start_station_id) AS starts FROM per_hour)
SELECT start_station_id, h AS peak_hour, n AS peak_starts, CAST(starts AS BIGINT) AS starts FROM peaks WHERE rk = 1""".replace(
        "per_hour AS", ", per_hour AS", 1
    ),
)

UNKNOWN_STATION_REFERENCES_SQL = with_ctes(
    STAGED_FACTS_CTE,
    ENDPOINTS_CTE,
    query="""
SELECT station_id, CAST(sum(s) AS BIGINT) AS as_start, CAST(sum(e) AS BIGINT) AS as_end
FROM endpoints
WHERE station_id IS NOT NULL AND station_id <> 0
  AND station_id NOT IN (SELECT docking_station_id FROM docking_stations WHERE docking_station_id IS NOT NULL)
GROUP BY 1""",
)

STATION_DIM_CONFLICTS_SQL = """
SELECT docking_station_id, count(*) AS line_count,
  count(DISTINCT (go_live, docking_station, docking_station_id, docking_points, latitude, longitude))
    AS distinct_versions,
  count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END)
    AS coordinate_pairs
FROM docking_stations GROUP BY 1 HAVING count(*) >= 2"""

BIKE_USAGE_SQL = with_ctes(
    *LOCATED,
    query="""
SELECT f.bike_id, count(*) AS journeys, CAST(sum(f.rental_duration_seconds) AS BIGINT) AS total_duration_seconds,
  sum(d.journey_distance_km) AS total_distance_km, min(f.rental_start_date) AS first_start,
  max(f.rental_start_date) AS last_start
FROM facts f LEFT JOIN distances d ON f.rental_id = d.rental_id
WHERE f.bike_id IS NOT NULL GROUP BY 1""",
)

BIKE_SEQUENCE_CTE = """
seq AS (
  SELECT *, lag(rental_id) OVER w AS prev_rental_id, lag(rental_end_date) OVER w AS prev_end,
    lag(end_station_id) OVER w AS prev_end_station, row_number() OVER w AS rn
  FROM facts WHERE bike_id IS NOT NULL
  WINDOW w AS (PARTITION BY bike_id ORDER BY rental_start_date, rental_id NULLS LAST)
)"""

BIKE_RELOCATIONS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    BIKE_SEQUENCE_CTE,
    query="""
SELECT bike_id, prev_rental_id AS from_rental_id, rental_id AS to_rental_id, prev_end_station AS from_station_id,
  start_station_id AS to_station_id, date_diff('second', prev_end, rental_start_date) AS gap_seconds
FROM seq
WHERE rn > 1 AND prev_end_station IS NOT NULL AND prev_end_station <> 0 AND start_station_id IS NOT NULL
  AND start_station_id <> 0 AND prev_end_station <> start_station_id""",
)

BIKE_IDLE_GAPS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    BIKE_SEQUENCE_CTE,
    query="""
SELECT bike_id, count(*) AS journeys, count(gap) AS gaps, avg(gap) AS mean_idle_seconds, max(gap) AS max_idle_seconds
FROM (SELECT bike_id, CASE WHEN rn > 1 THEN date_diff('second', prev_end, rental_start_date) END AS gap FROM seq)
GROUP BY 1""",
)

DURATION_MISMATCH_SQL = with_ctes(
    STAGED_FACTS_CTE,
    query="""
SELECT rental_id, rental_duration_seconds, date_diff('second', rental_start_date, rental_end_date) AS elapsed_seconds,
  rental_duration_seconds - date_diff('second', rental_start_date, rental_end_date) AS difference_seconds
FROM facts
WHERE rental_duration_seconds IS NOT NULL AND rental_start_date IS NOT NULL AND rental_end_date IS NOT NULL
  AND abs(rental_duration_seconds - date_diff('second', rental_start_date, rental_end_date)) > 120""",
)

LINES_CTE = r"""
lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(start_date, '%d/%m/%Y %H:%M') END AS parsed_start,
    CASE WHEN regexp_full_match(duration, '[+-]?[0-9]+') THEN TRY_CAST(duration AS INTEGER) END AS parsed_duration
  FROM journeys
)"""

SOURCE_FILE_PROFILE_SQL = with_ctes(
    LINES_CTE,
    query="""
SELECT source_file, count(*) AS lines, count(DISTINCT rental_id) AS distinct_rental_ids,
  count(*) FILTER (WHERE start_date IS NULL) AS null_start,
  count(*) FILTER (WHERE start_date IS NOT NULL AND parsed_start IS NULL) AS unparsed_start,
  count(*) FILTER (WHERE duration IS NOT NULL AND parsed_duration IS NULL) AS bad_duration,
  min(parsed_start) AS min_start, max(parsed_start) AS max_start, min(arrived_at) AS first_arrived_at
FROM lines GROUP BY 1""",
)

LATE_ARRIVAL_REPORT_SQL = with_ctes(
    LINES_CTE,
    query="""
SELECT CAST(year(parsed_start) AS INTEGER) AS start_year, CAST(month(parsed_start) AS INTEGER) AS start_month,
  count(*) AS lines,
  count(*) FILTER (WHERE date_diff('second', parsed_start, arrived_at) / 86400.0 > 30) AS late_lines,
  max(date_diff('second', parsed_start, arrived_at) / 86400.0) AS max_lag_days
FROM lines WHERE parsed_start IS NOT NULL GROUP BY 1, 2""",
)

WEATHER_COVERAGE_GAPS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    WEATHER_CTE,
    query="""
span AS (SELECT min(CAST(rental_start_date AS DATE)) AS lo, max(CAST(rental_start_date AS DATE)) AS hi FROM facts),
cal AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
daily AS (SELECT CAST(rental_start_date AS DATE) AS date, count(*) AS n FROM facts GROUP BY 1)
SELECT c.date, coalesce(d.n, 0) AS journeys FROM cal c LEFT JOIN daily d ON c.date = d.date
WHERE c.date NOT IN (SELECT date FROM weather_dim WHERE date IS NOT NULL)""".replace("span AS", ", span AS", 1),
)

WEATHER_DAY_CONFLICTS_SQL = with_ctes(
    WEATHER_CTE,
    query="""
SELECT date, count(*) AS rows, count(DISTINCT conditions) AS distinct_conditions,
  min(avg_temp) AS min_avg_temp, max(avg_temp) AS max_avg_temp
FROM weather_dim WHERE date IS NOT NULL GROUP BY 1 HAVING count(*) >= 2""",
)

JOURNEY_KEY_CONFLICTS_SQL = r"""
WITH versions AS (
  SELECT rental_id, arrived_at, bike_id, start_station_id, end_station_id,
    CASE WHEN regexp_full_match(duration, '[+-]?[0-9]+') THEN TRY_CAST(duration AS INTEGER) END AS d,
    CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(start_date, '%d/%m/%Y %H:%M') END AS s,
    CASE WHEN regexp_full_match(end_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
      THEN try_strptime(end_date, '%d/%m/%Y %H:%M') END AS e
  FROM journeys WHERE rental_id IS NOT NULL
)
SELECT rental_id, count(*) AS line_count,
  count(DISTINCT (bike_id, d, start_station_id, s, end_station_id, e)) AS distinct_versions,
  min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM versions GROUP BY 1
HAVING count(DISTINCT (bike_id, d, start_station_id, s, end_station_id, e)) >= 2"""

# The five lake tables as relations, for the checks below.
LAKE_TABLES_CTES = (
    *LOCATED,
    WEATHER_CTE,
    """
station_dim AS (
  SELECT go_live AS docking_station_live_date, docking_station AS docking_station_name, docking_station_id,
    docking_points, latitude AS docking_station_latitude, longitude AS docking_station_longitude
  FROM docking_stations
),
fact_dim AS (SELECT rental_id, bike_id, rental_duration_seconds, start_station_id, rental_start_date,
  end_station_id, rental_end_date, rental_start_year, rental_start_month, rental_start_day FROM facts),
time_dim AS ("""
    + TIME_DIM_SELECT.format(weekday="dayofweek(rental_start_date) + 1", source="facts")
    + ")",
)

LAKE_RELATIONS = {
    "dim_docking_stations": ("station_dim", "docking_station_id"),
    "fact_journeys": ("fact_dim", "rental_id"),
    "dim_time": ("time_dim", "rental_start_date"),
    "dim_journey_distances": ("distances", "rental_id"),
    "dim_daily_weather": ("weather_dim", "date"),
}

CHECK_RECORD_COUNTS_SQL = with_ctes(
    *LAKE_TABLES_CTES,
    query=" UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM {rel}"
        for name, (rel, _) in LAKE_RELATIONS.items()
    ),
)

CHECK_DUPLICATES_SQL = with_ctes(
    *LAKE_TABLES_CTES,
    query=" UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {rel}) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {rel})) AS distinct_count,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {rel})) = (SELECT count(*) FROM {rel}) AS passed"""
        for name, (rel, _) in LAKE_RELATIONS.items()
    ),
)

CHECK_DUPLICATE_KEYS_SQL = with_ctes(
    *LAKE_TABLES_CTES,
    query=" UNION ALL ".join(
        f"""SELECT '{name}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
  count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
  count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END) = count(*) AS passed
FROM {rel}"""
        for name, (rel, key) in LAKE_RELATIONS.items()
    ),
)

LOAD_RULES = (
    ("dim_docking_stations", "docking_station_live_date", "max_length_255"),
    ("dim_docking_stations", "docking_station_name", "max_length_255"),
    ("fact_journeys", "rental_id", "not_null"),
    ("dim_time", "rental_start_date", "not_null"),
    ("dim_time", "hour", "not_null"),
    ("dim_time", "day", "not_null"),
    ("dim_time", "weekday", "not_null"),
    ("dim_time", "week", "not_null"),
    ("dim_time", "month", "not_null"),
    ("dim_time", "year", "not_null"),
    ("dim_journey_distances", "rental_id", "not_null"),
    ("dim_daily_weather", "date", "not_null"),
    ("dim_daily_weather", "conditions", "max_length_255"),
    ("dim_daily_weather", "description", "max_length_255"),
    ("dim_daily_weather", "sunrise", "max_length_255"),
    ("dim_daily_weather", "sunset", "max_length_255"),
)

VALIDATE_LOAD_CONSTRAINTS_SQL = with_ctes(
    *LAKE_TABLES_CTES,
    query=" UNION ALL ".join(
        f"""SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule,
  count(*) FILTER (WHERE {f"{c} IS NULL" if r == "not_null" else f"length({c}) > 255"}) AS violations
FROM {LAKE_RELATIONS[t][0]}"""
        for t, c, r in LOAD_RULES
    ),
)


# Query name -> reference statement, for every report whose result SQL can state.
STATION_REBALANCING_NEEDS_SQL = with_ctes(
    STAGED_FACTS_CTE,
    """
rebalance_events AS (
  SELECT start_station_id AS station_id, rental_start_date AS event_at, -1 AS delta FROM facts
  UNION ALL SELECT end_station_id, rental_end_date, 1 FROM facts
),
rebalance_minutes AS (
  SELECT station_id, CAST(event_at AS DATE) AS flow_date, date_trunc('minute', event_at) AS minute,
    count(*) FILTER (WHERE delta < 0) AS departures, count(*) FILTER (WHERE delta > 0) AS arrivals,
    CAST(sum(delta) AS BIGINT) AS net
  FROM rebalance_events WHERE station_id > 0 AND event_at IS NOT NULL GROUP BY 1, 2, 3
),
rebalance_levels AS (
  SELECT *, sum(net) OVER (PARTITION BY station_id, flow_date ORDER BY minute) AS level FROM rebalance_minutes
),
rebalance_docks AS (
  SELECT docking_station_id, max(docking_points) AS docking_points FROM docking_stations
  WHERE docking_station_id IS NOT NULL GROUP BY 1
),
rebalance_days AS (
  SELECT l.station_id, l.flow_date, CAST(sum(l.departures) AS BIGINT) AS departures,
    CAST(sum(l.arrivals) AS BIGINT) AS arrivals, CAST(sum(l.net) AS BIGINT) AS net_inflow,
    CAST(least(min(l.level), 0) AS BIGINT) AS lowest_level, CAST(greatest(max(l.level), 0) AS BIGINT) AS highest_level,
    d.docking_points, list(l.net ORDER BY l.minute) AS steps, CAST(coalesce(d.docking_points, 0) AS BIGINT) AS cap
  FROM rebalance_levels l LEFT JOIN rebalance_docks d ON l.station_id = d.docking_station_id
  GROUP BY l.station_id, l.flow_date, d.docking_points
)""",
    query="""
SELECT station_id, flow_date, departures, arrivals, net_inflow, lowest_level, highest_level,
  CAST(docking_points AS INTEGER) AS docking_points,
  CASE WHEN docking_points >= 0 THEN list_reduce(steps, lambda acc, x:
    CASE WHEN acc.hi < -(acc.level + x) THEN
      {'level': acc.level + x, 'lo': -(acc.level + x), 'hi': -(acc.level + x),
       'moves': acc.moves + (-(acc.level + x) - acc.hi)}
    WHEN acc.lo > cap - (acc.level + x) THEN
      {'level': acc.level + x, 'lo': cap - (acc.level + x), 'hi': cap - (acc.level + x),
       'moves': acc.moves + (acc.lo - (cap - (acc.level + x)))}
    ELSE {'level': acc.level + x, 'lo': greatest(acc.lo, -(acc.level + x)), 'hi': least(acc.hi, cap - (acc.level + x)),
          'moves': acc.moves} END,
    {'level': 0::BIGINT, 'lo': 0::BIGINT, 'hi': cap, 'moves': 0::BIGINT}).moves END AS moves_needed
FROM rebalance_days""",
)

BY_QUERY = {
    "build_station_dim": STATION_DIM_SQL,
    "stage_journeys": STAGE_JOURNEYS_SQL,
    "build_fact_journeys": STAGE_JOURNEYS_SQL,
    "build_time_dim": TIME_DIM_SQL,
    "build_journey_distances": JOURNEY_DISTANCES_SQL,
    "build_weather_dim": WEATHER_DIM_SQL,
    "build_lake": BUILD_LAKE_SQL,
    "rentals_per_month": RENTALS_PER_MONTH_SQL,
    "distance_by_weather": DISTANCE_BY_WEATHER_SQL,
    "validate_load_constraints": VALIDATE_LOAD_CONSTRAINTS_SQL,
    "check_record_counts": CHECK_RECORD_COUNTS_SQL,
    "check_duplicates": CHECK_DUPLICATES_SQL,
    "check_duplicate_keys": CHECK_DUPLICATE_KEYS_SQL,
    "rentals_per_month_exact": RENTALS_PER_MONTH_EXACT_SQL,
    "rentals_per_year_month": RENTALS_PER_YEAR_MONTH_SQL,
    "distance_by_weather_full_date": DISTANCE_BY_WEATHER_FULL_DATE_SQL,
    "time_dim_distinct": TIME_DIM_DISTINCT_SQL,
    "time_dim_iso_weekday": TIME_DIM_ISO_WEEKDAY_SQL,
    "distances_zero_round_trips": DISTANCES_ZERO_ROUND_TRIPS_SQL,
    "journeys_with_distance": JOURNEYS_WITH_DISTANCE_SQL,
    "journeys_with_weather": JOURNEYS_WITH_WEATHER_SQL,
    "journey_key_conflicts": JOURNEY_KEY_CONFLICTS_SQL,
    "unknown_station_references": UNKNOWN_STATION_REFERENCES_SQL,
    "station_dim_conflicts": STATION_DIM_CONFLICTS_SQL,
    "duration_mismatch": DURATION_MISMATCH_SQL,
    "source_file_profile": SOURCE_FILE_PROFILE_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "weather_coverage_gaps": WEATHER_COVERAGE_GAPS_SQL,
    "weather_day_conflicts": WEATHER_DAY_CONFLICTS_SQL,
    "rentals_by_hour_weekday": RENTALS_BY_HOUR_WEEKDAY_SQL,
    "rentals_per_day": RENTALS_PER_DAY_SQL,
    "daily_rentals_with_weather": DAILY_RENTALS_WITH_WEATHER_SQL,
    "rentals_by_conditions": RENTALS_BY_CONDITIONS_SQL,
    "rentals_by_temperature_band": RENTALS_BY_TEMPERATURE_BAND_SQL,
    "weather_demand_correlation": WEATHER_DEMAND_CORRELATION_SQL,
    "station_flows": STATION_FLOWS_SQL,
    "station_daily_net_flow": STATION_DAILY_NET_FLOW_SQL,
    "route_counts": ROUTE_COUNTS_SQL,
    "round_trip_share_by_month": ROUND_TRIP_SHARE_BY_MONTH_SQL,
    "bike_usage": BIKE_USAGE_SQL,
    "bike_relocations": BIKE_RELOCATIONS_SQL,
    "bike_idle_gaps": BIKE_IDLE_GAPS_SQL,
    "monthly_distance_totals": MONTHLY_DISTANCE_TOTALS_SQL,
    "average_speed_by_month": AVERAGE_SPEED_BY_MONTH_SQL,
    "weekday_weekend_by_month": WEEKDAY_WEEKEND_BY_MONTH_SQL,
    "rolling_7day_rentals": ROLLING_7DAY_RENTALS_SQL,
    "month_over_month_change": MONTH_OVER_MONTH_CHANGE_SQL,
    "station_share_of_starts": STATION_SHARE_OF_STARTS_SQL,
    "station_dock_utilisation": STATION_DOCK_UTILISATION_SQL,
    "weather_monthly_summary": WEATHER_MONTHLY_SUMMARY_SQL,
    "station_activity_span": STATION_ACTIVITY_SPAN_SQL,
    "peak_hour_by_station": PEAK_HOUR_BY_STATION_SQL,
    "duration_band_by_month": DURATION_BAND_BY_MONTH_SQL,
    "station_rebalancing_needs": STATION_REBALANCING_NEEDS_SQL,
}
