"""The accident results stated a second time, in DuckDB's SQL. The tests compare the two."""

ACCIDENT_VIEWS = """
WITH dated AS (
    SELECT DISTINCT *,
        CASE WHEN regexp_full_match(latitude, '-?[0-9]+([.,][0-9]+)?')
            THEN try_cast(replace(latitude, ',', '.') AS double) END AS north,
        CASE WHEN regexp_full_match(longitude, '-?[0-9]+([.,][0-9]+)?')
            THEN try_cast(replace(longitude, ',', '.') AS double) END AS east,
        abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0) AS is_located
    FROM accidents WHERE year(occurred_at) BETWEEN 2005 AND 2030
), clean_accidents AS (
    SELECT accident_id, occurred_at, year(occurred_at)::int AS accident_year,
        department, commune, address,
        if(is_located, north, NULL) AS latitude, if(is_located, east, NULL) AS longitude,
        if(light > 0, light, -1) AS light, if(weather > 0, weather, -1) AS weather
    FROM dated
), sites AS (SELECT DISTINCT * FROM accident_sites),
vehicles AS (SELECT DISTINCT * FROM accident_vehicles),
persons AS (SELECT DISTINCT * FROM accident_persons),
facts AS (
    SELECT person_id, a.accident_id, occurred_at, department, weather, light,
        coalesce((SELECT min(road_type) FROM sites s
            WHERE s.accident_id = a.accident_id AND road_type > 0), -1) AS road_type,
        coalesce(vehicle_type, -1) AS vehicle_type,
        if(person_role > 0, person_role, -1) AS person_role,
        if(severity > 0, severity, -1) AS severity, if(sex > 0, sex, -1) AS sex,
        CASE WHEN birth_year BETWEEN accident_year - 110 AND accident_year
            THEN accident_year - birth_year END AS age
    FROM persons p JOIN clean_accidents a USING (accident_id)
    LEFT JOIN vehicles v ON v.accident_id = p.accident_id AND v.vehicle_id = p.vehicle_id
), tolls AS (
    SELECT *, (SELECT count(*) FROM persons p WHERE p.accident_id = a.accident_id AND severity = 2)
        AS deaths
    FROM clean_accidents a
), yearly AS (
    SELECT accident_year, department, count(*) AS accidents, sum(deaths)::bigint AS killed
    FROM tolls WHERE department IS NOT NULL GROUP BY ALL
)"""

_SEVERITY_COUNTS = """count(*) AS persons, count(*) FILTER (severity = 1) AS unharmed,
    count(*) FILTER (severity = 2) AS killed, count(*) FILTER (severity = 3) AS hospitalised,
    count(*) FILTER (severity = 4) AS slightly_injured,
    count(*) FILTER (severity NOT BETWEEN 1 AND 4) AS unknown_severity"""

_SERIOUS_SHARE = (
    "avg((severity IN (2, 3))::int) FILTER (severity BETWEEN 1 AND 4) AS serious_share"
)

ACCIDENT_PERSON_FACTS = f"{ACCIDENT_VIEWS} SELECT * FROM facts"

ACCIDENT_LINK_AUDIT = f"""{ACCIDENT_VIEWS}, ids AS (SELECT DISTINCT accident_id FROM accidents)
SELECT 'site_without_accident' AS check_name, count(*) AS checked_rows,
    count(*) FILTER (accident_id NOT IN (FROM ids)) AS failed_rows FROM sites
UNION ALL SELECT 'vehicle_without_accident', count(*),
    count(*) FILTER (accident_id NOT IN (FROM ids)) FROM vehicles
UNION ALL SELECT 'person_without_accident', count(*),
    count(*) FILTER (accident_id NOT IN (FROM ids)) FROM persons
UNION ALL SELECT 'person_without_vehicle', count(*), count(*) FILTER (NOT EXISTS (
    FROM vehicles v WHERE v.vehicle_id = p.vehicle_id AND v.accident_id = p.accident_id))
    FROM persons p
UNION ALL SELECT 'accident_without_site', count(*),
    count(*) FILTER (accident_id NOT IN (SELECT accident_id FROM sites)) FROM ids
UNION ALL SELECT 'accident_without_vehicle', count(*),
    count(*) FILTER (accident_id NOT IN (SELECT accident_id FROM vehicles)) FROM ids
UNION ALL SELECT 'accident_without_person', count(*),
    count(*) FILTER (accident_id NOT IN (SELECT accident_id FROM persons)) FROM ids
UNION ALL SELECT 'accident_with_several_sites', count(*), count(*) FILTER (
    accident_id IN (SELECT accident_id FROM sites GROUP BY ALL HAVING count(*) > 1)) FROM ids
"""

FILLED_ACCIDENT_SITES = """
WITH gaps AS (
    SELECT DISTINCT *, coalesce(upper(trim(road_name, ' ')), '') IN ('', '-', 'N/A') AS no_name,
        coalesce(road_type, 0) <= 0 AS no_type, coalesce(lanes, 0) <= 0 AS no_lanes,
        coalesce(surface, 0) <= 0 AS no_surface,
        coalesce(speed_limit, 0) NOT BETWEEN 1 AND 130 AS no_limit
    FROM accident_sites
)
SELECT accident_id, if(no_type, -1, road_type) AS road_type,
    if(no_name, 'unknown', trim(road_name, ' ')) AS road_name, if(no_lanes, -1, lanes) AS lanes,
    if(no_surface, -1, surface) AS surface, if(no_limit, -1, speed_limit) AS speed_limit,
    no_name::int + no_type::int + no_lanes::int + no_surface::int + no_limit::int AS filled_fields
FROM gaps
"""

SEVERITY_BY_WEATHER = f"""{ACCIDENT_VIEWS}
SELECT weather, count(DISTINCT accident_id) AS accidents, {_SEVERITY_COUNTS}, {_SERIOUS_SHARE}
FROM facts GROUP BY weather
"""

ACCIDENTS_BY_HOUR_WEEKDAY = f"""{ACCIDENT_VIEWS}
SELECT isodow(occurred_at)::int AS iso_weekday, hour(occurred_at)::int AS hour_of_day,
    count(*) AS accidents, count(*) / (SELECT count(*) FROM clean_accidents) AS accident_share
FROM clean_accidents GROUP BY 1, 2
"""

DEPARTMENT_ACCIDENT_RANKING = f"""{ACCIDENT_VIEWS}
SELECT *, rank() OVER (PARTITION BY accident_year ORDER BY accidents DESC)::int AS accident_rank,
    rank() OVER (PARTITION BY accident_year ORDER BY killed DESC)::int AS killed_rank
FROM yearly
"""

ACCIDENT_YEARLY_EVOLUTION = f"""{ACCIDENT_VIEWS}, calendar AS (
    SELECT DISTINCT department,
        unnest((SELECT generate_series(min(accident_year), max(accident_year)) FROM yearly))::int
            AS accident_year
    FROM yearly
), series AS (
    SELECT department, accident_year, coalesce(accidents, 0) AS accidents,
        coalesce(killed, 0) AS killed
    FROM calendar LEFT JOIN yearly USING (department, accident_year)
)
SELECT *, accidents - lag(accidents) OVER years AS accidents_change,
    killed - lag(killed) OVER years AS killed_change,
    100 * accidents_change / nullif(lag(accidents) OVER years, 0) AS accidents_change_pct
FROM series WINDOW years AS (PARTITION BY department ORDER BY accident_year)
"""

ROAD_USER_PROFILES = f"""{ACCIDENT_VIEWS}
SELECT person_role, sex, coalesce(age // 10 * 10, -1) AS age_band, count(*) AS persons,
    count(*) FILTER (severity = 2) AS killed, count(*) FILTER (severity = 3) AS hospitalised,
    {_SERIOUS_SHARE}
FROM facts GROUP BY 1, 2, 3
"""

ACCIDENT_FOUR_TABLE_CROSSTAB = f"""{ACCIDENT_VIEWS}
SELECT light, road_type, vehicle_type, {_SEVERITY_COUNTS} FROM facts GROUP BY 1, 2, 3
"""

DEPARTMENT_MAP_SUMMARY = f"""{ACCIDENT_VIEWS}
SELECT department, count(*) AS accidents, count(latitude) AS located,
    avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude,
    min(latitude) AS min_latitude, max(latitude) AS max_latitude,
    min(longitude) AS min_longitude, max(longitude) AS max_longitude
FROM clean_accidents WHERE department IS NOT NULL GROUP BY department
"""

ACCIDENT_DENSITY_GRID = f"""{ACCIDENT_VIEWS}
SELECT floor(latitude * 8) / 8 AS south_latitude, floor(longitude * 8) / 8 AS west_longitude,
    count(*) AS accidents, sum(deaths)::bigint AS killed
FROM tolls WHERE latitude IS NOT NULL GROUP BY 1, 2
"""

TEXT_MISSING_VALUE_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (v IS NULL) AS null_count, count(*) FILTER (v = '') AS blank_count,
        count(*) FILTER (lower(v) IN ('-', 'n/a', '(none)')) AS placeholder_count,
        count(present) AS present_count, count(DISTINCT present) AS distinct_count,
        max(length(present))::int AS max_length
    FROM (
        SELECT trim({column}, ' ') AS v,
            CASE WHEN lower(v) NOT IN ('', '-', 'n/a', '(none)') THEN v END AS present
        FROM {column.split(".")[0]}
    )
    """
    for column in (
        "accidents.commune",
        "accidents.address",
        "accident_sites.road_name",
        "movies.title",
        "movies.genres",
    )
)
