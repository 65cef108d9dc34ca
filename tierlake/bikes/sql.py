"""The bike-share results stated a second time, in DuckDB's SQL. The tests compare the two."""


def _json_integer_sql(path: str) -> str:
    is_whole = f"json_type(entry, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_whole} THEN try_cast(entry->>'$.{path}' AS bigint) END"


def _json_double_sql(path: str) -> str:
    is_number = f"json_type(entry, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN try_cast(entry->>'$.{path}' AS double) END"


BIKE_VIEWS = f"""
WITH polls AS (
    SELECT poll_id, fetched_at, feed, body, count(*) AS copies,
        CASE WHEN json_valid(body) THEN json_extract(body, '$.data.stations') END AS stations,
        CASE WHEN json_type(stations) = 'ARRAY' THEN json_extract(stations, '$[*]') END AS listed
    FROM bike_feeds GROUP BY poll_id, fetched_at, feed, body
), entries AS (
    SELECT poll_id, fetched_at, feed, unnest(listed) AS entry,
        generate_subscripts(listed, 1)::int AS entry_no
    FROM polls
), status AS (
    SELECT poll_id, entry_no, fetched_at, {_json_integer_sql("station_id")} AS station_id,
        {_json_integer_sql("last_reported")} AS last_reported, {_json_integer_sql("num_bikes_available")} AS bikes,
        {_json_integer_sql("bike_types.mechanical")} AS mechanical_bikes,
        {_json_integer_sql("bike_types.ebike")} AS electric_bikes, {_json_integer_sql("num_docks_available")} AS docks,
        {_json_integer_sql("is_renting")} AS is_renting
    FROM entries WHERE feed = 'station_status'
), reports AS (
    SELECT DISTINCT station_id, last_reported, bikes, docks FROM status
    WHERE station_id >= 0 AND last_reported >= 0 AND bikes >= 0 AND docks >= 0
), directory AS (
    SELECT {_json_integer_sql("station_id")} AS station_id, entry->>'$.name' AS station_name,
        {_json_double_sql("lat")} AS latitude, {_json_double_sql("lon")} AS longitude,
        {_json_integer_sql("capacity")} AS capacity, fetched_at AS described_at
    FROM entries WHERE feed = 'station_information' AND station_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id ORDER BY fetched_at DESC, poll_id DESC, entry_no DESC) = 1
), steps AS (
    SELECT *, lead(bikes) OVER onward - bikes AS change,
        lead(last_reported) OVER onward - last_reported AS gap
    FROM reports WINDOW onward AS (PARTITION BY station_id ORDER BY last_reported, bikes, docks)
)"""

BIKE_STATUS_ENTRIES = f"{BIKE_VIEWS} SELECT * FROM status"

BIKE_STATION_DIRECTORY = f"{BIKE_VIEWS} SELECT * FROM directory"

BIKE_FEED_AUDIT = f"""{BIKE_VIEWS}
SELECT feed, CASE WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'not_json' WHEN listed IS NULL THEN 'no_station_list'
        WHEN len(listed) = 0 THEN 'empty_list' ELSE 'ok' END AS outcome,
    sum(copies)::bigint AS stored_rows, count(*) AS polls,
    coalesce(sum(len(listed)), 0)::bigint AS entries
FROM polls GROUP BY 1, 2
"""

BIKE_STATION_OCCUPANCY = f"""{BIKE_VIEWS}
SELECT station_id, station_name, capacity, count(*) AS reports, avg(bikes) AS mean_bikes,
    avg((bikes = 0)::int) AS empty_share, avg((docks = 0)::int) AS full_share,
    if(capacity > 0, avg(bikes) / capacity, NULL) AS mean_fill
FROM reports LEFT JOIN directory USING (station_id) GROUP BY 1, 2, 3
"""

BIKE_STATION_TURNOVER = f"""{BIKE_VIEWS}
SELECT station_id, count(*) AS reports, sum(greatest(-change, 0))::bigint AS bikes_taken,
    sum(greatest(change, 0))::bigint AS bikes_returned, max(gap) AS longest_gap_seconds
FROM steps GROUP BY station_id
"""

BIKE_STATION_DOWNTIME = f"""{BIKE_VIEWS}
SELECT station_id, max(last_reported) - min(last_reported) AS observed_seconds,
    coalesce(sum(gap) FILTER (bikes = 0 AND docks > 0), 0)::bigint AS empty_seconds,
    coalesce(sum(gap) FILTER (bikes > 0 AND docks = 0), 0)::bigint AS full_seconds,
    coalesce(sum(gap) FILTER (bikes = 0 AND docks = 0), 0)::bigint AS out_of_service_seconds
FROM steps GROUP BY station_id
"""

BIKE_HOURLY_TOTALS = f"""{BIKE_VIEWS}, station_hours AS (
    SELECT last_reported // 3600 * 3600 AS hour_start, station_id, count(*) AS seen,
        first(bikes ORDER BY last_reported DESC, bikes DESC) AS closing
    FROM reports GROUP BY 1, 2
)
SELECT hour_start, sum(seen)::bigint AS reports, count(*) AS stations,
    count(*) - count(directory.station_id) AS undescribed_stations,
    sum(closing)::bigint AS closing_bikes,
    coalesce(sum(capacity) FILTER (capacity > 0), 0)::bigint AS capacity
FROM station_hours LEFT JOIN directory ON directory.station_id = station_hours.station_id
GROUP BY hour_start
"""
