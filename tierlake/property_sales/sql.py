"""The property results stated a second time, in DuckDB's SQL. The tests compare the two."""

PROPERTY_VIEWS = r"""
WITH split AS (
    SELECT *, string_split(raw_line, ',') AS f FROM property_lines
    WHERE raw_line NOT IN ('', 'sale_date,price,postal_code,commune,department,property_type,'
        || 'built_area,rooms,longitude,latitude')
), checked AS (
    SELECT *, list_transform(f, lambda text, place: text = '' OR CASE
        WHEN place = 1 THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
            AND coalesce(year(try_cast(text AS date)), 0) BETWEEN 1900 AND 2099
        WHEN place = 2 THEN regexp_full_match(text, '-?\d{1,12}(\.\d\d?)?')
        WHEN place = 8 THEN regexp_full_match(text, '\d{1,4}')
        WHEN place IN (7, 9, 10) THEN regexp_full_match(text, '-?\d{1,9}(\.\d{1,9})?')
        ELSE true END) AS fits,
        CASE WHEN len(f) < 10 THEN 'too_few_fields' WHEN len(f) > 10 THEN 'too_many_fields'
            WHEN NOT fits[1] THEN 'bad_date' WHEN false IN fits THEN 'bad_number' END AS reason
    FROM split
), transfers AS (
    SELECT DISTINCT try_cast(f[1] AS date) AS sale_date, try_cast(f[2] AS decimal(14,2)) AS price,
        nullif(f[3], '') AS postal_code, nullif(f[4], '') AS commune,
        nullif(f[5], '') AS department, nullif(f[6], '') AS property_type,
        try_cast(f[7] AS double) AS built_area, try_cast(f[8] AS int) AS rooms,
        try_cast(f[9] AS double) AS longitude, try_cast(f[10] AS double) AS latitude,
        year(sale_date)::int AS sale_year
    FROM checked
    WHERE reason IS NULL AND sale_date IS NOT NULL AND department IS NOT NULL AND price > 0
), homes AS (
    SELECT *, price::double / built_area AS price_per_m2 FROM transfers
    WHERE property_type IN ('house', 'flat') AND built_area > 0
), fences AS (
    SELECT department, property_type,
        quantile_cont(price_per_m2, 0.25) AS q1, quantile_cont(price_per_m2, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
    FROM homes GROUP BY department, property_type
), flagged AS (
    SELECT *, price_per_m2 < lower_fence - 1e-6 OR price_per_m2 > upper_fence + 1e-6 AS is_outlier
    FROM homes JOIN fences USING (department, property_type)
)"""

PROPERTY_LINE_QUARANTINE = f"""{PROPERTY_VIEWS}
SELECT source_file, raw_line, reason, count(*) AS occurrences
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

PROPERTY_FIELD_TYPING_AUDIT = f"""{PROPERTY_VIEWS}, fields AS (
    SELECT *, unnest([1, 2, 7, 8, 9, 10]) AS place,
        unnest(['sale_date', 'price', 'built_area', 'rooms', 'longitude', 'latitude']) AS field_name
    FROM checked WHERE len(f) = 10
)
SELECT source_file, field_name, count(*) AS line_count, count(*) FILTER (f[place] = '') AS missing,
    count(*) FILTER (fits[place] AND f[place] <> '') AS parsed,
    count(*) FILTER (NOT fits[place]) AS unparsable,
    min(f[place]) FILTER (NOT fits[place]) AS example_text
FROM fields GROUP BY source_file, field_name
"""

PRICE_PER_M2_BY_COMMUNE = f"""{PROPERTY_VIEWS}
SELECT department, commune, count(*) AS transfers, count(unit_price) AS priced_transfers,
    avg(unit_price) AS mean_price_per_m2, median(unit_price) AS median_price_per_m2
FROM (SELECT *, if(built_area > 0, price::double / built_area, NULL) AS unit_price FROM transfers)
WHERE property_type IN ('house', 'flat') AND commune IS NOT NULL GROUP BY ALL
"""

DEPARTMENT_PRICE_RANKING = f"""{PROPERTY_VIEWS}, overall AS (
    SELECT property_type, median(price_per_m2) AS overall_median FROM homes GROUP BY ALL
)
SELECT property_type, department, count(*) AS homes, median(price_per_m2) AS median_price_per_m2,
    rank() OVER (PARTITION BY property_type ORDER BY median_price_per_m2 DESC)::int AS price_rank,
    median_price_per_m2 / overall_median AS ratio_to_overall
FROM homes JOIN overall USING (property_type) GROUP BY property_type, department, overall_median
"""

PROPERTY_MONTHLY_EVOLUTION = f"""{PROPERTY_VIEWS}, months AS (
    SELECT department, date_trunc('month', sale_date)::date AS sale_month, count(*) AS homes,
        sum(price)::decimal(24,2) AS total_price, median(price_per_m2) AS median_price_per_m2
    FROM homes GROUP BY ALL
)
SELECT this.*, this.median_price_per_m2 / last_month.median_price_per_m2 AS month_ratio,
    this.median_price_per_m2 / last_year.median_price_per_m2 AS year_ratio
FROM months this
LEFT JOIN months last_month ON last_month.department = this.department
    AND last_month.sale_month + INTERVAL 1 MONTH = this.sale_month
LEFT JOIN months last_year ON last_year.department = this.department
    AND last_year.sale_month + INTERVAL 1 YEAR = this.sale_month
"""

PROPERTY_PRICE_OUTLIERS = f"""{PROPERTY_VIEWS}
SELECT department, commune, property_type, sale_date, price, built_area, price_per_m2,
    lower_fence, upper_fence
FROM flagged WHERE is_outlier
"""
