"""The airport results stated a second time, in DuckDB's SQL. The tests compare the two."""

_NETWORK_CTES = """
WITH RECURSIVE legs AS (
    SELECT DISTINCT source_airport_id AS src, dest_airport_id AS dst FROM flight_routes
    WHERE source_airport_id <> dest_airport_id
), airports AS (SELECT DISTINCT unnest([src, dst]) AS airport_id FROM legs)"""

AIRPORT_DEGREES = f"""{_NETWORK_CTES}
SELECT airport_id, count(*) FILTER (leaves) AS out_degree,
    count(*) FILTER (NOT leaves) AS in_degree,
    count(DISTINCT other) AS neighbours
FROM (SELECT src AS airport_id, dst AS other, true AS leaves FROM legs
    UNION ALL SELECT dst, src, false FROM legs)
GROUP BY airport_id
"""

TWO_HOP_CONNECTIONS = f"""{_NETWORK_CTES}
SELECT a.src AS source_airport_id, b.dst AS dest_airport_id, count(*) AS transfer_airports,
    min(a.dst) AS first_transfer_id, bool_or(direct.src IS NOT NULL) AS has_direct
FROM legs a JOIN legs b ON b.src = a.dst AND b.dst <> a.src
LEFT JOIN legs direct ON direct.src = a.src AND direct.dst = b.dst
GROUP BY 1, 2
"""

AIRPORT_HOPS_FROM_HUB = f"""{_NETWORK_CTES}, hub AS (
    SELECT src FROM legs GROUP BY src ORDER BY count(*) DESC, src LIMIT 1
), reached(airport_id, hops) USING KEY (airport_id) AS (
    SELECT src, 0 FROM hub
    UNION ALL
    SELECT DISTINCT dst, hops + 1 FROM reached JOIN legs ON src = airport_id
    WHERE dst NOT IN (SELECT airport_id FROM recurring.reached)
)
SELECT airport_id, (SELECT src FROM hub) AS hub_id, hops
FROM airports LEFT JOIN reached USING (airport_id)
"""

AIRPORT_COMPONENTS = f"""{_NETWORK_CTES}, links AS (
    SELECT unnest([src, dst]) AS here, unnest([dst, src]) AS there FROM legs
), labels(airport_id, component_id) USING KEY (airport_id) AS (
    SELECT airport_id, airport_id FROM airports
    UNION ALL
    SELECT there, min(changed.component_id)
    FROM labels changed JOIN links ON here = changed.airport_id
    JOIN recurring.labels known ON known.airport_id = there
    WHERE changed.component_id < known.component_id GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
"""

AIRPORT_IMPORTANCE = f"""{_NETWORK_CTES}, nodes AS (
    SELECT airport_id, count(dst) AS degree, count(*) OVER () AS n
    FROM airports LEFT JOIN legs ON src = airport_id GROUP BY airport_id
), scores(iteration, airport_id, degree, score) AS (
    SELECT 0, airport_id, degree, 1 / n FROM nodes
    UNION ALL
    SELECT (SELECT max(iteration) FROM scores) + 1 AS next, airport_id, degree,
        0.15 / n + 0.85 * (coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM scores WHERE degree = 0) / n)
    FROM nodes LEFT JOIN (
        SELECT dst AS airport_id, sum(score / degree) AS received
        FROM scores JOIN legs ON src = airport_id GROUP BY dst
    ) USING (airport_id)
    WHERE next <= 20
)
SELECT airport_id, score AS importance FROM scores WHERE iteration = 20
"""

_ROUTE_CTES = """
WITH places AS (
    SELECT DISTINCT airport_id, nullif(airport_name, '') AS name, nullif(country, '') AS land,
        CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
            AND (latitude <> 0 OR longitude <> 0) THEN [radians(latitude), radians(longitude)]
        END AS place
    FROM airports
), carriers AS (
    SELECT DISTINCT airline_id, nullif(airline_name, '') AS airline_name FROM airlines
), routes AS (
    SELECT route.*, airline_name, a.name AS source_name, a.land AS source_country,
        b.name AS dest_name, b.land AS dest_country,
        CASE WHEN a.place IS NOT NULL AND b.place IS NOT NULL THEN 2 * 6371 * asin(least(1, sqrt(
            sin((b.place[1] - a.place[1]) / 2) ^ 2
            + cos(a.place[1]) * cos(b.place[1]) * sin((b.place[2] - a.place[2]) / 2) ^ 2)))
        END AS distance_km,
        a.land <> b.land AS is_international
    FROM (SELECT DISTINCT airline_id, source_airport_id, dest_airport_id FROM flight_routes) route
    LEFT JOIN carriers USING (airline_id)
    LEFT JOIN places a ON a.airport_id = source_airport_id
    LEFT JOIN places b ON b.airport_id = dest_airport_id
    WHERE source_airport_id <> dest_airport_id
), flown AS (FROM routes WHERE airline_id IS NOT NULL)"""

FLIGHT_ROUTE_FACTS = f"{_ROUTE_CTES} FROM flown"

AIRLINE_NETWORK_PROFILES = f"""{_ROUTE_CTES}, rivalled AS (
    SELECT *, count(*) OVER (PARTITION BY source_airport_id, dest_airport_id) AS rivals,
        count(*) OVER (PARTITION BY airline_id, source_airport_id) AS departures
    FROM flown
)
SELECT airline_id, airline_name, count(*) AS routes,
    count(*) FILTER (rivals = 1) AS exclusive_routes,
    len(list_distinct(flatten(list([source_airport_id, dest_airport_id])))) AS airports,
    len(list_distinct(flatten(list([source_country, dest_country])))) AS countries,
    first(source_airport_id ORDER BY departures DESC, source_airport_id) AS hub_id,
    first(source_name ORDER BY departures DESC, source_airport_id) AS hub_name,
    max(departures) / count(*) AS hub_share
FROM rivalled GROUP BY airline_id, airline_name
"""

AIRPORT_PROFILES = f"""{_ROUTE_CTES}, longest AS (
    SELECT source_airport_id AS airport_id, max(distance_km) AS longest_leg_km
    FROM routes GROUP BY 1
), main AS (
    SELECT source_airport_id AS airport_id, airline_id, airline_name FROM flown GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY source_airport_id ORDER BY count(*) DESC, airline_id) = 1
)
SELECT airport_id, name AS airport_name, land AS country, out_degree, in_degree, longest_leg_km,
    airline_id AS main_airline_id, airline_name AS main_airline_name, component_id
FROM ({AIRPORT_DEGREES}) JOIN ({AIRPORT_COMPONENTS}) USING (airport_id)
LEFT JOIN places USING (airport_id) LEFT JOIN longest USING (airport_id)
LEFT JOIN main USING (airport_id)
"""
