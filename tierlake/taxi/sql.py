"""The taxi results stated a second time, in DuckDB's SQL. The tests compare the two."""

TAXI_VIEWS = """
WITH valid_trips AS (
    SELECT DISTINCT *, (epoch_us(dropoff_at) - epoch_us(pickup_at)) / 60e6 AS duration_minutes
    FROM taxi_trips
    WHERE dropoff_at > pickup_at AND trip_distance BETWEEN 0 AND 500
        AND fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0
), zoned_trips AS (
    SELECT *, date_trunc('month', pickup_at)::date AS pickup_month
    FROM valid_trips LEFT JOIN taxi_zones ON location_id = pu_location_id
)"""

TAXI_RULE_AUDIT = """
WITH trips AS (
    SELECT *, (dropoff_at > pickup_at) IS NOT TRUE AS times,
        (trip_distance BETWEEN 0 AND 500) IS NOT TRUE AS distance,
        (fare_amount >= 0 AND tip_amount >= 0 AND total_amount >= 0) IS NOT TRUE AS amounts
    FROM (SELECT *, count(*) AS copies FROM taxi_trips GROUP BY ALL)
)
SELECT file_month, service, sum(copies)::bigint AS raw_rows,
    sum(copies - 1)::bigint AS duplicate_rows, count(*) FILTER (times) AS bad_times,
    count(*) FILTER (distance) AS bad_distance, count(*) FILTER (amounts) AS bad_amounts,
    count(*) FILTER (NOT (times OR distance OR amounts)) AS valid_trips,
    count(*) FILTER (date_trunc('month', pickup_at) <> date_trunc('month', file_month))
        AS outside_month,
    100 * (raw_rows - valid_trips) / raw_rows AS removed_pct
FROM trips GROUP BY file_month, service
"""

TAXI_REVENUE_BY_HOUR = f"""{TAXI_VIEWS}
SELECT hour(pickup_at)::int AS hour_of_day, count(*) AS trips,
    sum(total_amount)::decimal(20,2) AS revenue, avg(total_amount) AS mean_total
FROM valid_trips GROUP BY 1
"""

TAXI_TIP_BY_ZONE = f"""{TAXI_VIEWS}
SELECT pu_location_id, zone_name, borough, count(*) AS trips, avg(tip_amount) AS mean_tip,
    sum(tip_amount)::double / nullif(sum(fare_amount), 0)::double AS tip_rate
FROM zoned_trips WHERE pu_location_id IS NOT NULL GROUP BY 1, 2, 3
"""

TAXI_DURATION_BY_WEEKDAY = f"""{TAXI_VIEWS}
SELECT isodow(pickup_at)::int AS iso_weekday, count(*) AS trips,
    avg(duration_minutes) AS mean_minutes, max(duration_minutes) AS max_minutes
FROM valid_trips GROUP BY 1
"""

TAXI_TOP_ROUTES = f"""{TAXI_VIEWS}
SELECT row_number() OVER (ORDER BY count(*) DESC, pu_location_id, do_location_id)::int
        AS route_rank,
    pu_location_id, do_location_id, t.zone_name AS pickup_zone, z.zone_name AS dropoff_zone,
    count(*) AS trips, sum(total_amount)::decimal(20,2) AS revenue
FROM zoned_trips t LEFT JOIN taxi_zones z ON z.location_id = do_location_id
WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 2, 3, 4, 5 QUALIFY route_rank <= 10
"""

TAXI_TOP_ZONES_PER_BOROUGH = f"""{TAXI_VIEWS}, months AS (
    SELECT pickup_month, borough, pu_location_id, zone_name,
        sum(total_amount)::decimal(20,2) AS revenue
    FROM zoned_trips WHERE borough IS NOT NULL GROUP BY ALL
)
SELECT pickup_month, borough,
    row_number() OVER (whole ORDER BY revenue DESC, pu_location_id)::int AS zone_rank,
    pu_location_id, zone_name, revenue,
    revenue::double / nullif(sum(revenue) OVER whole, 0)::double AS revenue_share
FROM months WINDOW whole AS (PARTITION BY pickup_month, borough) QUALIFY zone_rank <= 3
"""

TAXI_ZONE_DAILY_CHANGE = f"""{TAXI_VIEWS}, days AS (
    SELECT pu_location_id, pickup_at::date AS pickup_date, count(*) AS trips,
        sum(total_amount)::decimal(20,2) AS revenue
    FROM valid_trips WHERE pu_location_id IS NOT NULL GROUP BY ALL
)
SELECT today.*, (today.revenue - coalesce(yesterday.revenue, 0))::decimal(20,2) AS revenue_change,
    sum(today.revenue) OVER (
        PARTITION BY today.pu_location_id, date_trunc('month', today.pickup_date)
        ORDER BY today.pickup_date)::decimal(20,2) AS month_to_date
FROM days today LEFT JOIN days yesterday ON yesterday.pu_location_id = today.pu_location_id
    AND yesterday.pickup_date = today.pickup_date - 1
"""

TAXI_FARE_ANOMALIES = f"""{TAXI_VIEWS}, grouped AS (
    SELECT *, floor(trip_distance)::int AS whole_miles, (fare_amount * 100)::double AS cents
    FROM valid_trips
), quartiles AS (
    SELECT whole_miles, quantile_cont(cents, 0.25) AS q1, quantile_cont(cents, 0.75) AS q3,
        1.5 * (q3 - q1) AS margin
    FROM grouped GROUP BY whole_miles
)
SELECT pickup_at, dropoff_at, pu_location_id, do_location_id, trip_distance, fare_amount,
    whole_miles, (q1 - margin) / 100 AS lower_fence, (q3 + margin) / 100 AS upper_fence
FROM grouped JOIN quartiles USING (whole_miles) WHERE cents < q1 - margin OR cents > q3 + margin
"""

TAXI_SPEED_THREE_WAYS = f"""{TAXI_VIEWS}
SELECT unnest(['builtin', 'per_row', 'per_batch']) AS variant, * FROM (
    SELECT hour(pickup_at)::int AS hour_of_day, count(*) AS trips,
        avg(60 * trip_distance / duration_minutes) AS mean_mph,
        max(60 * trip_distance / duration_minutes) AS max_mph
    FROM valid_trips GROUP BY 1
)
"""
